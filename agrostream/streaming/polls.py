"""A streaming source of poll times, for jobs that ask a table for its new rows again and again.

Each micro-batch has one row: the time range since the last poll, in epoch microseconds. The
stream's offset is the time of the last poll, so Spark's checkpoint remembers it. The job
reads the table itself, as a plain time filter that reaches the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

MICROS = dt.timedelta(microseconds=1)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class PollTimes(DataSource):
    """Options: ``every`` (seconds between polls), and ``until``, the time of the last poll (now by default)."""

    @classmethod
    def name(cls) -> str:
        return "poll_times"

    def schema(self) -> str:
        return "after long, before long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollReader(int(float(self.options["every"]) * 1_000_000), int(self.options.get("until", 0)))


class PollReader(DataSourceStreamReader):
    def __init__(self, every: int, until: int):
        self.every, self.until = every, until

    def initialOffset(self) -> dict:
        return {"polled": 0}

    def latestOffset(self) -> dict:
        now = (dt.datetime.now(dt.timezone.utc) - EPOCH) // MICROS
        last = min(now, self.until) if self.until else now
        return {"polled": last // self.every * self.every}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["polled"], end["polled"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, int]]:
        yield partition.value


def poll_times(spark: SparkSession, every: float, until: dt.datetime | None = None) -> DataFrame:
    """The stream of poll times; with ``until`` it ends at that time."""
    spark.dataSource.register(PollTimes)
    reader = spark.readStream.format("poll_times").option("every", str(every))
    return (reader if until is None else reader.option("until", str((until - EPOCH) // MICROS))).load()

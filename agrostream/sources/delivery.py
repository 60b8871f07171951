"""Delivering a job's outputs together with its progress.

A delivery writes each output table to a folder of its own and, last of all, one progress
record. Readers follow these records, so a delivery that was cut off is never seen. A job
that starts from the recorded positions therefore loses nothing and writes nothing twice.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import fresh_dir
from .tables import end_offsets

PROGRESS = "progress"


class Outlet:
    """The outputs of one job below ``folder``: a new folder for ``job`` when none is given."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or fresh_dir(spark, job)

    def deliver(self, outputs: dict[str, DataFrame], positions: DataFrame, split_by: dict[str, str] | None = None) -> None:
        """Write ``outputs``, then record ``positions``: one row per topic partition, or one cursor.

        ``split_by`` names a column for outputs that are kept in a folder for each of its values.
        """
        delivery = f"delivery=d{uuid.uuid4().hex}"
        for name, rows in outputs.items():
            rows.write.parquet(os.path.join(self.folder, name, delivery), partitionBy=(split_by or {}).get(name))
        record = positions.agg(F.collect_list(F.struct(*positions.columns)).alias("positions"))
        record.write.parquet(os.path.join(self.folder, PROGRESS, delivery))

    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(os.path.join(self.folder, PROGRESS))
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def read(self, name: str) -> DataFrame | None:
        """All rows of output ``name`` that were delivered in full; None before the first delivery."""
        records = self._records()
        if records is None:
            return None
        rows = self.spark.read.parquet(os.path.join(self.folder, name))
        return rows.join(records.select("delivery"), "delivery", "left_semi").drop("delivery")

    def replace_days(self, name: str, rows: DataFrame, positions: DataFrame) -> None:
        """Deliver the whole content of output ``name`` for the values of ``day`` that ``rows`` has."""
        records = self._records()
        version = 0 if records is None else records.count()
        self.deliver({name: rows.withColumn("version", F.lit(version).cast("long"))}, positions, split_by={name: "day"})

    def current_days(self, name: str) -> DataFrame | None:
        """Output ``name`` as :meth:`replace_days` has left it: of each day, the rows delivered last."""
        rows = self.read(name)
        if rows is None or not {"day", "version"} <= set(rows.columns):
            return None
        newest = rows.groupBy("day").agg(F.max("version").alias("version"))
        return rows.join(newest, ["day", "version"], "left_semi").drop("version")

    def offsets(self) -> dict[int, int]:
        """The next offset to read of each topic partition that was read before."""
        records = self._records()
        return {} if records is None else offset_map(records.select(F.inline("positions")).select("partition", "next_offset"))

    def cursor(self) -> dt.datetime | None:
        """The greatest time cursor saved, or None."""
        records = self._records()
        if records is None:
            return None
        micros = records.select(F.inline("positions")).agg(F.unix_micros(F.max("cursor"))).first()[0]
        return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def offset_map(positions: DataFrame) -> dict[int, int]:
    """The greatest position per partition, from rows of a partition and an offset."""
    partition, offset = positions.columns
    return {p: o for p, o in positions.groupBy(partition).agg(F.max(offset)).collect()}


def from_offsets(starts: dict[int, int]) -> Column:
    """Whether a message lies at or after its partition's start; partitions without one are read whole.

    A plain comparison per partition, so that the scan can skip what was read before.
    """
    if not starts:
        return F.lit(True)
    known = ", ".join(str(p) for p in starts)
    return F.expr(" OR ".join([f"partition NOT IN ({known})", *[f"(partition = {p} AND `offset` >= {o})" for p, o in starts.items()]]))


def next_offsets(messages: DataFrame) -> DataFrame:
    """Per partition, the offset after the last of ``messages``."""
    return end_offsets(messages).withColumnRenamed("end_offset", "next_offset")


def deliver_checked(spark: SparkSession, job: str, topic: DataFrame, check, refused: str, folder: str | None = None) -> DataFrame:
    """Pass on the messages that ``check`` accepts and set the others aside, in one pass over ``topic``.

    ``check`` adds its findings to the messages, and the condition ``refused`` tells which of
    them go to ``state=quarantine`` instead of ``state=accepted``. Messages that an earlier run
    on ``folder`` delivered are not read again. Returns everything delivered, without ``state``.
    """
    outlet = Outlet(spark, job, folder)
    new = topic.where(from_offsets(outlet.offsets()))
    state = F.when(F.expr(refused), "quarantine").otherwise("accepted")
    outlet.deliver({"messages": check(new).withColumn("state", state)}, next_offsets(new), split_by={"messages": "state"})
    return outlet.read("messages").drop("state")

"""Landing topic messages in a lake table partitioned by publish date, once per message."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import utc_date

MESSAGE_KEY = ("partition", "offset")


def _existing_keys(spark, path: str, key) -> DataFrame | None:
    """Keys already stored at ``path`` with their publish date, or None when no table is there yet."""
    try:
        return spark.read.parquet(path).select(*key, "publish_date")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def land_once(messages: DataFrame, path: str, key=MESSAGE_KEY, time_col: str = "publish_ts") -> DataFrame:
    """Append to the table at ``path`` every message not stored there yet.

    Copies of one message (equal key) are collapsed, messages already in the table
    are skipped with an anti join on the key, which reads the publish dates of the
    messages only, and the new rows are written partitioned by ``publish_date``, so rerunning over the same or an overlapping
    stretch of the topic leaves one row per message. Returns the last stored
    offset per partition of this write (the job's progress record).
    """
    spark = messages.sparkSession
    d = messages.dropDuplicates(list(key)).withColumn("publish_date", utc_date(time_col))
    existing = _existing_keys(spark, path, key)
    if existing is not None:
        day = utc_date(time_col)
        first, last = messages.agg(F.min(day), F.max(day)).first()
        d = d.join(existing.where(F.col("publish_date").between(first, last)).select(*key), list(key), "left_anti")
    d.write.mode("append").partitionBy("publish_date").parquet(path)
    stored = spark.read.parquet(path)
    return stored.groupBy("partition").agg(F.max("offset").alias("last_offset"))


def archive(messages: DataFrame, folder: str) -> DataFrame:
    """The table ``messages`` below ``folder`` after :func:`land_once`.

    Each run adds its last stored offset per partition to ``last_offsets`` beside it.
    """
    path = os.path.join(folder, "messages")
    last = land_once(messages, path)
    last.write.mode("append").parquet(os.path.join(folder, "last_offsets"))
    return messages.sparkSession.read.parquet(path)

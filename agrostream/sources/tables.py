"""Reading the tables the jobs work on.

Every table is a Parquet folder or file named after it below a base folder; the
base folder is always an argument. Topic tables carry the message envelope
(``partition``, ``offset``, message time) next to the payload.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` below ``base`` (``name.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(base, name))


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files with a fixed schema (an offline topic).

    New files are picked up in modification order; ``max_files_per_trigger`` bounds
    the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def end_offsets(topic: DataFrame, partition_col: str = "partition", offset_col: str = "offset") -> DataFrame:
    """Per partition, the offset after the last message (greatest offset + 1)."""
    return topic.groupBy(partition_col).agg((F.max(offset_col) + 1).alias("end_offset"))

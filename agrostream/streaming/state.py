"""Per-batch versions of a job's state and output, kept as Parquet folders."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def version_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COL}={batch_id}")


def write_version(df: DataFrame, root: str, batch_id: int, split_by: str | None = None) -> None:
    """Write (or rewrite, on a replay) the version of ``batch_id``, in folders by the column ``split_by`` if given."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id), partitionBy=split_by)


def read_version(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame | None:
    """The version written by ``batch_id``, or None when there is none."""
    try:
        return spark.read.schema(schema).parquet(version_path(root, batch_id))
    except AnalysisException as error:
        if nothing_there(error):
            return None
        raise


def latest_before(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame | None:
    """The newest version older than ``batch_id`` (usually the one just before)."""
    if batch_id <= 0:
        return None
    prior = read_version(spark, root, batch_id - 1, schema)
    if prior is not None:
        return prior
    try:
        versions = spark.read.parquet(root).select(BATCH_COL).where(F.col(BATCH_COL) < batch_id)
    except AnalysisException as error:
        if nothing_there(error):
            return None
        raise
    last = versions.agg(F.max(BATCH_COL)).first()[0]
    return None if last is None else read_version(spark, root, int(last), schema)


def read_all(spark: SparkSession, root: str) -> DataFrame | None:
    """Every version, with its ``batch_id`` column."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        if nothing_there(error):
            return None
        raise


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder. Only for folders that the running job has written itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)

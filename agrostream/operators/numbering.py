"""Consecutive numbers for the rows of each group, without a task that sorts a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import fresh_dir

#: A generated id has the number of its task above these bits, and the row's place in the task in them.
PLACE_BITS = 33


def number_rows(rows: DataFrame, groups: Sequence[str], order: Sequence[str], out: str = "number") -> DataFrame:
    """Add ``out``: the place of each row in its group, from 0 without gaps, in the order of ``order``.

    Tasks sort ranges of groups and order values, so a large group is spread over many of
    them. A row's number is its place within its task and the rows that earlier tasks have
    of the group, which takes one count for each task and group. The sorted rows are
    written to the shared folder first, so that a lost executor cannot lead to other ranges.
    Groups must not be null.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "numbering")
    placed = rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    placed.withColumn("__place", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("__task", F.shiftright("__place", PLACE_BITS))
    runs = stored.groupBy(*groups, "__task").agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*groups).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    numbered = stored.join(runs, [*groups, "__task"]).withColumn(out, F.col("__before") + F.col("__place") - F.col("__first"))
    return numbered.select(*rows.columns, out)

"""Sums of floating-point numbers that do not depend on the order of rows.

A plain sum of DOUBLE values rounds after each addition, so its last digits change with the way
rows are dealt to tasks. Here values of similar size are counted in a common unit, as whole numbers,
and these are added without rounding. Only the few totals of different sizes are then added as
DOUBLE, in fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values whose sizes differ by less than this many binary places share a unit. With 53 places of
#: their own and one to spare on either side, they are whole numbers below 2 ** 63.
SIZE_STEP = 8


def _times_power(value: Column, half: Column) -> Column:
    """``value * 4 ** half`` without rounding. In two steps, as the power alone may be out of range."""
    power = F.pow(F.lit(2.0), half)
    return value * power * power


def steady_sums(df: DataFrame, keys: Sequence[str], value: Column, name: str, counts: dict[str, Column]) -> DataFrame:
    """Per ``keys``, the sum of the DOUBLE ``value`` under ``name``, and sums of the whole numbers ``counts``.

    Equal rows give equal bits, however they are partitioned. Nulls are left out, and a group without
    values has the sum null. Infinite values and NaN count as in a plain sum.
    """
    half_unit = (54 - SIZE_STEP * F.col("_size")) / 2
    finite = (F.abs("_value") < float("inf")) & (F.col("_value") != 0)
    sized = df.withColumn("_value", value.cast("double")).withColumn(
        "_size", F.when(finite, F.floor(F.log2(F.abs("_value")) / SIZE_STEP)))
    units = _times_power(F.col("_value"), half_unit).cast("long").cast("decimal(28,0)")
    by_size = sized.groupBy(*keys, "_size").agg(
        F.sum(units).alias("_units"), F.sum(F.when(F.col("_size").isNull(), F.col("_value"))).alias("_others"),
        *[F.sum(c).alias(n) for n, c in counts.items()])

    total = F.when(F.col("_size").isNotNull(), F.struct("_size", _times_power(F.col("_units").cast("double"), -half_unit).alias("total")))
    totals = F.array_sort(F.collect_list(total))            # one for each size, of which there are 263 at most
    added = F.aggregate(totals, F.lit(0.0), lambda so_far, t: so_far + t["total"])
    others = F.sum("_others")
    result = F.when(F.size(totals) == 0, others).otherwise(added + F.coalesce(others, F.lit(0.0)))
    return by_size.groupBy(*keys).agg(result.alias(name), *[F.sum(n).cast("long").alias(n) for n in counts])

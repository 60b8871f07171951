"""Order-dependent computations (running maximum, running sum, previous value) that
stay parallel when one group holds most of the rows.

A plain ``Window.partitionBy(group).orderBy(seq)`` sends a whole group to one task.
A message log usually has few partitions and one hot key can hold a third of the
rows, so each group is cut into buckets of consecutive order values:

1. the window runs inside each (group, bucket), so every task sorts one bucket;
2. a small per-bucket summary (one row per bucket) carries the result of all
   earlier buckets, computed with a window over the summary alone;
3. the summary is joined back on (group, bucket). The big side is already
   partitioned on those keys by step 1, so only the summary moves; adaptive
   execution broadcasts it when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per bucket: big enough that buckets are few, small enough that one fits a task.
DEFAULT_OFFSET_BUCKET = 1 << 20


def offset_bucket(offset_col: str = "offset", size: int = DEFAULT_OFFSET_BUCKET) -> Column:
    """Bucket of consecutive offsets (offsets of a partition start at 0 with no gaps)."""
    return F.floor(F.col(offset_col) / F.lit(size)).cast("long")


def _join_back(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [big[k].eqNullSafe(small[k]) for k in keys]
    out = big.join(small, cond, "left")
    for k in keys:
        out = out.drop(small[k])
    return out


def _running(df: DataFrame, kind: str, group_cols: Sequence[str], bucket: Column, order_col: str,
             values: dict[str, Column], inclusive: bool) -> DataFrame:
    b = "__bucket"
    d = df.withColumn(b, bucket)
    tmp = {out: f"__v_{i}" for i, out in enumerate(values)}
    for out, v in values.items():
        d = d.withColumn(tmp[out], v)
    keys = [*group_cols, b]
    agg = F.max if kind == "max" else F.sum
    per_bucket = d.groupBy(*keys).agg(*[agg(t).alias(f"{t}_b") for t in tmp.values()])
    prev_buckets = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, *[agg(f"{t}_b").over(prev_buckets).alias(f"{t}_c") for t in tmp.values()])
    frame_end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys).orderBy(order_col).rangeBetween(Window.unboundedPreceding, frame_end)
    local = d.select("*", *[agg(t).over(inside).alias(f"{t}_l") for t in tmp.values()])
    out = _join_back(local, carry, keys)
    for name, t in tmp.items():
        lo, ca = F.col(f"{t}_l"), F.col(f"{t}_c")
        if kind == "max":
            combined = F.greatest(lo, ca)
        else:
            combined = F.when(lo.isNull(), ca).when(ca.isNull(), lo).otherwise(lo + ca)
        out = out.withColumn(name, combined)
    drop = [b] + [c for t in tmp.values() for c in (t, f"{t}_l", f"{t}_c")]
    return out.drop(*drop)


def running_max(df: DataFrame, group_cols: Sequence[str], bucket: Column, order_col: str, value,
                out_col: str, inclusive: bool = True) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over rows of the same group whose
    (bucket, ``order_col``) is at most this row's (strictly before it when not
    ``inclusive``). Rows with an equal order value count as the same position."""
    value = F.col(value) if isinstance(value, str) else value
    return _running(df, "max", group_cols, bucket, order_col, {out_col: value}, inclusive)


def running_sum(df: DataFrame, group_cols: Sequence[str], bucket: Column, order_col: str,
                values: dict[str, Column], inclusive: bool = True) -> DataFrame:
    """Like :func:`running_max` with sums; ``values`` maps each output column to the
    value it sums, so several sums share one pass."""
    return _running(df, "sum", group_cols, bucket, order_col, values, inclusive)


def previous_value(df: DataFrame, group_cols: Sequence[str], bucket: Column, order_col: str,
                   out_col: str) -> DataFrame:
    """Add ``out_col``: the previous ``order_col`` value in the group (null for the first).

    Expects one row per (group, order value); ``bucket`` must not decrease as the
    order value grows (for example a time range of the order value).
    """
    b = "__bucket"
    d = df.withColumn(b, bucket)
    keys = [*group_cols, b]
    per_bucket = d.groupBy(*keys).agg(F.max(order_col).alias("__bmax"))
    carry = per_bucket.select(
        *keys, F.lag("__bmax").over(Window.partitionBy(*group_cols).orderBy(b)).alias("__carry"))
    local = d.withColumn("__local", F.lag(order_col).over(Window.partitionBy(*keys).orderBy(order_col)))
    out = _join_back(local, carry, keys)
    return out.withColumn(out_col, F.coalesce("__local", "__carry")).drop(b, "__local", "__carry")

"""Tumbling windows with a grace period, and the totals kept per key and window.

The clock is message time in epoch milliseconds. A message is late when its window
closed more than the grace period ago, measured against stream time: the greatest
clock value seen so far in its log partition, in offset order, this message
included. Late messages are dropped from the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import floor_to
from .ordered import DEFAULT_OFFSET_BUCKET, offset_bucket, running_max, running_sum

WINDOW_MS = 60_000
GRACE_MS = 60_000


def assign_window(df: DataFrame, clock_col: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (epoch ms) of the tumbling window of the clock."""
    start = floor_to(F.col(clock_col), size_ms)
    return df.withColumn("window_start", start).withColumn("window_end", start + F.lit(size_ms))


def mark_late(df: DataFrame, clock_col: str, size_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS,
              partition_col: str = "partition", offset_col: str = "offset",
              bucket_size: int = DEFAULT_OFFSET_BUCKET, prior_stream_time: DataFrame | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``stream_time`` and ``late``.

    ``stream_time`` is the running maximum of the clock per log partition in offset
    order, this message included; ``late`` is ``window_end <= stream_time - grace``.
    ``prior_stream_time`` (columns ``partition_col``, ``stream_time``) seeds each
    partition with the stream time reached before these rows, as a micro-batch needs.
    """
    d = assign_window(df, clock_col, size_ms)
    d = running_max(d, [partition_col], offset_bucket(offset_col, bucket_size), offset_col,
                    clock_col, "stream_time")
    if prior_stream_time is not None:
        prior = prior_stream_time.select(F.col(partition_col).alias("__p"), F.col("stream_time").alias("__prior"))
        d = (d.join(prior, d[partition_col].eqNullSafe(prior["__p"]), "left")
               .withColumn("stream_time", F.greatest("stream_time", "__prior")).drop("__p", "__prior"))
    return d.withColumn("late", F.col("window_end") <= F.col("stream_time") - F.lit(grace_ms))


def windowed_totals(kept: DataFrame, keys: Sequence[str], quantity: str = "quantity",
                    amount: str = "amount") -> DataFrame:
    """Per key and window: ``total_quantity`` and ``total_revenue``.

    ``amount`` is the exact (DECIMAL) quantity x price of each row; the sum stays
    exact and is converted to DOUBLE once, so the result does not depend on the
    order rows arrive in. Partial aggregation before the shuffle absorbs hot keys.
    """
    return (kept.groupBy(*keys, "window_start", "window_end")
                .agg(F.sum(quantity).cast("long").alias("total_quantity"),
                     F.sum(amount).cast("double").alias("total_revenue")))


def running_totals(kept: DataFrame, keys: Sequence[str], quantity: str = "quantity", amount: str = "amount",
                   partition_col: str = "partition", offset_col: str = "offset",
                   bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """The changelog of :func:`windowed_totals`: after each kept message, the totals of
    its key and window over the messages at or before it in (partition, offset) order."""
    group = [*keys, "window_start"]
    # order buckets by partition first, then by offset range inside the partition
    bucket = F.col(partition_col).cast("long") * F.lit(1 << 40) + offset_bucket(offset_col, bucket_size)
    ordered = kept.withColumn("__pos", F.col(offset_col))
    d = running_sum(ordered, group, bucket, "__pos",
                    {"total_quantity": F.col(quantity).cast("long"), "__amount_total": F.col(amount)})
    return (d.withColumn("total_revenue", F.col("__amount_total").cast("double"))
             .drop("__amount_total", "__pos"))

"""Windowed totals on a stream with a per-message grace period.

Spark's watermark moves between micro-batches, so it keeps some messages a
per-message rule drops. Here each micro-batch applies the rule exactly: stream time
is carried per log partition from the previous batch and continued inside the
batch in offset order (see ``operators.windows.mark_late``). Every batch emits the new
cumulative row of each window it touched, and the last row per window is the answer.
These rows are also the state: a batch looks up the windows of its own span of time, so a
partition that is first read later can still add to a window that others have closed.
Batches are merged as they add up (see ``merged``).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.windows import GRACE_MS, WINDOW_MS, mark_late
from .merged import MergedRows


@dataclass
class WindowedSpec:
    keys: Sequence[str]
    clock_col: str
    sums: dict[str, Column]                     # state column -> per-row value to add up
    sum_types: dict[str, T.DataType]
    finalize: Callable[[DataFrame], DataFrame]  # state columns -> output columns
    key_types: dict[str, T.DataType] = field(default_factory=dict)
    window_ms: int = WINDOW_MS
    grace_ms: int = GRACE_MS


class WindowedTotals:
    """The totals of one stream below ``root``. Use one object for a run of the stream."""

    def __init__(self, spark: SparkSession, root: str, spec: WindowedSpec):
        self.spec = spec
        self.group = [*spec.keys, "window_start", "window_end"]
        fields = [T.StructField(k, spec.key_types.get(k, T.StringType())) for k in spec.keys]
        fields += [T.StructField(c, T.LongType()) for c in ("window_start", "window_end")]
        fields += [T.StructField(c, t) for c, t in spec.sum_types.items()]
        times = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("stream_time", T.LongType())])
        self.updates = MergedRows(spark, os.path.join(root, "updates"), T.StructType(fields), [*spec.keys, "window_start"])
        self.times = MergedRows(spark, os.path.join(root, "stream_time"), times, ["partition"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch (rows with ``partition``, ``offset`` and the clock)."""
        spec = self.spec
        prior_times = self.times.before(batch_id)
        marked = mark_late(batch, spec.clock_col, spec.window_ms, spec.grace_ms, prior_stream_time=prior_times).persist()
        kept = marked.where(~F.col("late"))
        low, high = kept.agg(F.min("window_start"), F.max("window_start")).first()
        before = self.updates.before(batch_id, F.col("window_start").between(low, high))
        added = kept.select(*self.group, *[v.cast(spec.sum_types[c]).alias(c) for c, v in spec.sums.items()])
        totals = (added.withColumn("touched", F.lit(True)).unionByName(before.withColumn("touched", F.lit(False)))
                  .groupBy(*self.group).agg(*[F.sum(c).cast(spec.sum_types[c]).alias(c) for c in spec.sums], F.max("touched").alias("touched")))
        self.updates.add(batch_id, totals.where("touched"))

        # Written last, and for all partitions in each batch: readers take the batches that are in here.
        times = marked.select("partition", "stream_time").unionByName(prior_times)
        self.times.add(batch_id, times.groupBy("partition").agg(F.max("stream_time").alias("stream_time")).coalesce(1))
        marked.unpersist()

    def final_rows(self) -> DataFrame:
        """The last emitted row per key and window (the answer once the input is read)."""
        return self.spec.finalize(self.updates.before(self.times.next_batch()))

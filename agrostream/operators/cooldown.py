"""Thinning repeated events: keep one only if enough time has passed since the last one kept.

Which events stay depends on all earlier ones, so a plain solution walks through a whole
group in one task. Here time is cut into buckets:

1. each bucket finds, for every moment at which the pause before it may end, the last
   event that it would keep;
2. one short walk per group over these summaries tells at which moment the pause really ends;
3. each bucket then picks its own events.

Times are handled relative to the start of their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_MS = 6 * 3_600_000


def last_kept(times: np.ndarray, pause: int) -> tuple[np.ndarray, np.ndarray]:
    """``(until, last)``: if events may be kept again from a moment up to ``until`` on, ``last`` is the last one kept.

    ``times`` are those of one bucket, ascending and distinct. A moment belongs to the first
    ``until`` that is not before it; after the last ``until`` nothing is kept. Neighbours with
    the same ``last`` are one entry.
    """
    # The event before was in an earlier bucket, so its pause ends less than `pause` after this one's start.
    first = np.arange(min(np.searchsorted(times, pause), len(times) - 1) + 1)
    at = first
    while True:
        following = np.searchsorted(times, times[at] + pause)
        if (following == len(times)).all():
            break
        at = np.where(following < len(times), following, at)
    ends = np.append(at[1:] != at[:-1], True)
    return times[first[ends]], times[at[ends]]


def after_pause(events: DataFrame, keys: Sequence[str], time_col: str, order_cols: Sequence[str], pause_ms: int,
                bucket_ms: int = BUCKET_MS) -> DataFrame:
    """The events of each group that come at least ``pause_ms`` after the last one kept; the first is always kept.

    Returns ``keys``, ``time_col`` (milliseconds) and ``order_cols``, which decide between events
    of one time. ``keys`` and times must not be null. A task holds the distinct times of one
    group and bucket, and for the walk between buckets one summary per bucket.
    """
    bucket = [*keys, "_bucket"]
    first = F.min(F.struct(*order_cols)).alias("_first")
    times = events.groupBy(*keys, time_col).agg(first).select(
        *keys, F.expr(f"`{time_col}` div {bucket_ms} - int(`{time_col}` % {bucket_ms} < 0)").alias("_bucket"),
        F.pmod(time_col, F.lit(bucket_ms)).cast("long").alias("_at"), time_col, "_first.*")

    def summarise(rows: pa.Table) -> pa.Table:
        until, last = last_kept(np.sort(rows.column("_at").to_numpy()), pause_ms)
        return rows.select(bucket).take(np.zeros(len(until), np.int64)).append_column(
            "_until", pa.array(until)).append_column("_last", pa.array(last))

    def walk(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by([("_bucket", "ascending"), ("_until", "ascending")])
        buckets, until, last = (summaries.column(c).to_numpy() for c in ("_bucket", "_until", "_last"))
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        used, moments, again = [], [], None
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(buckets)]):
            begin = int(buckets[a]) * bucket_ms
            moment = 0 if again is None else max(0, again - begin)
            entry = a + int(np.searchsorted(until[a:b], moment))
            if entry < b:
                used.append(a)
                moments.append(moment)
                again = begin + int(last[entry]) + pause_ms
        return summaries.select(bucket).take(pa.array(used, pa.int64())).append_column("_moment", pa.array(moments, pa.int64()))

    def pick(rows: pa.Table, moments: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        at, kept = rows.column("_at").to_numpy(), []
        place = np.searchsorted(at, moments.column("_moment")[0].as_py()) if len(moments) else len(at)
        while place < len(at):
            kept.append(place)
            place = np.searchsorted(at, at[place] + pause_ms)
        return rows.select(result.names).take(pa.array(kept, pa.int64()))

    result = times.drop("_bucket", "_at").schema
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in times.select(*bucket).schema)
    summaries = times.groupBy(*bucket).applyInArrow(summarise, f"{kinds}, _until long, _last long")
    moments = summaries.groupBy(*keys).applyInArrow(walk, f"{kinds}, _moment long")
    return times.groupBy(*bucket).cogroup(moments.groupBy(*bucket)).applyInArrow(pick, result)

"""Publishing to a topic that numbers its messages itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from .delivery import Outlet


def publish(outlet: Outlet, topic: str, rows: DataFrame, key: str, order: Sequence[str], cursor: Column, partitions: int) -> None:
    """Append ``rows`` to ``topic`` and save the greatest ``cursor`` among them with its new offsets.

    The key's hash chooses one of ``partitions``. Each goes on where its last message ended, in
    the order of ``order``. Without rows, nothing is published and the cursor stays.
    """
    placed = rows.withColumn("partition", F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int"))
    starts = outlet.offsets()
    begin = F.coalesce(F.try_element_at(F.create_map(*[F.lit(v) for item in starts.items() for v in item]), "partition"), F.lit(0)) \
        if starts else F.lit(0)
    messages = number_rows(placed, ["partition"], order, "offset").withColumn("offset", F.col("offset") + begin)
    ends = messages.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"), F.max(cursor).alias("cursor"))
    if not ends.isEmpty():
        outlet.deliver({topic: messages}, ends)

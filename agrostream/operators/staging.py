"""Loading raw sales messages into the stored sales table.

The table's columns are VARCHAR(50) ids, VARCHAR(100) category, INT quantity,
DECIMAL(10,2) price and an insert TIMESTAMP, all NOT NULL, keyed on
(transaction_id, timestamp). Loading conforms each message to those types, stamps
the insert second, and enforces the key: a key already stored, or taken by an
earlier accepted message in log order, is refused. Refused messages go to a
quarantine with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.floats import cents_from_text
from ..functions.timeutil import utc_date, utc_second

ID_MAX_CHARS = 50
CATEGORY_MAX_CHARS = 100
PRICE_LIMIT = 10 ** 8  # DECIMAL(10,2) holds magnitudes below 10^8
KEY = ["transaction_id", "timestamp"]
STORED_COLUMNS = ["transaction_id", "product_id", "category", "quantity", "price", "timestamp"]


def collapse_rereads(raw: DataFrame) -> DataFrame:
    """One row per message (partition, offset) with ``n_copies``: consumer restarts
    re-read stretches of the log, and the copies are identical."""
    rest = [c for c in raw.columns if c not in ("partition", "offset")]
    return raw.groupBy("partition", "offset").agg(
        F.min(F.struct(*rest)).alias("__m"), F.count(F.lit(1)).alias("n_copies")).select(
        "partition", "offset", *[F.col(f"__m.{c}").alias(c) for c in rest], "n_copies")


def conform(raw: DataFrame, clock: str = "publish_ts") -> DataFrame:
    """Typed candidate rows with ``reason`` set for rows the table refuses by type.

    The insert time is ``clock`` truncated to the second. The float price is
    rounded half away from zero to cents from its shortest decimal text.
    """
    d = raw.withColumn("timestamp", utc_second(clock))
    d = d.withColumn("__cents", cents_from_text("price"))
    nulls = F.lit(False)
    for c in ("transaction_id", "product_id", "category", "quantity", "price"):
        nulls = nulls | F.col(c).isNull()
    too_long = ((F.length("transaction_id") > ID_MAX_CHARS) | (F.length("product_id") > ID_MAX_CHARS)
                | (F.length("category") > CATEGORY_MAX_CHARS))
    bad_price = F.col("__cents").isNull() | (F.abs(F.col("__cents")) >= F.lit(PRICE_LIMIT))
    reason = (F.when(nulls, F.lit("null_field")).when(too_long, F.lit("too_long"))
              .when(bad_price, F.lit("bad_price")))
    return (d.withColumn("reason", reason)
             .withColumn("price", F.when(F.col("reason").isNull(), F.col("__cents").cast("decimal(10,2)")))
             .drop("__cents"))


def mark(raw: DataFrame, known: DataFrame) -> DataFrame:
    """One row per raw message, typed, with ``accepted``, ``n_rejected`` and the ``reason`` of what is refused.

    ``known`` has the keys that are taken, with the position (``partition``, ``offset``) of the message that
    took them, or -1 for keys that cannot be lost again. Of all messages with a key, the first in
    (partition, offset) order has it. Copies of an accepted message count as refused. The
    first message of a key is found by a partial aggregation, so that a key repeated very
    often is reduced before the shuffle.
    """
    conformed = conform(collapse_rereads(raw))
    place = F.struct(*[F.col(c).cast("long").alias(c) for c in ("partition", "offset")]).alias("__place")
    takers = conformed.where("reason is null").select(*KEY, place).union(known.select(*KEY, place))
    first = takers.groupBy(*KEY).agg(F.min("__place").alias("__first"))
    won = F.col("reason").isNull() & (F.col("partition") == F.col("__first.partition")) & (F.col("offset") == F.col("__first.offset"))
    marked = conformed.join(first, KEY, "left").withColumn("accepted", F.coalesce(won, F.lit(False)))
    return marked.withColumn("n_rejected", F.col("n_copies") - F.col("accepted").cast("long")).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("n_rejected") > 0, "duplicate_key"))).drop("__first")


def accepted_rows(marked: DataFrame, *more: str) -> DataFrame:
    """The rows to append, with the columns named in ``more``."""
    return marked.where("accepted").select(*STORED_COLUMNS, *more)


def rejected_rows(marked: DataFrame) -> DataFrame:
    """The quarantine: refused messages with their reason and number of copies."""
    return marked.where("n_rejected > 0").select("partition", "offset", "reason", F.col("n_rejected").alias("n_rows"))


def lasting(keys: DataFrame) -> DataFrame:
    """``keys`` as keys that no later message can take."""
    return keys.select(*KEY, F.lit(-1).alias("partition"), F.lit(-1).alias("offset"))


def load(raw: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to append, quarantine) for a stretch of the raw sales topic."""
    marked = mark(raw, lasting(stored))
    return accepted_rows(marked), rejected_rows(marked)


def insert_span(raw: DataFrame, clock: str = "publish_ts") -> tuple[Column, Column] | None:
    """The first and last insert second that ``raw`` can have; None without rows."""
    low, high = raw.agg(F.unix_micros(F.min(clock)), F.unix_micros(F.max(clock))).first()
    return None if low is None else (utc_second(F.timestamp_micros(F.lit(low))), F.timestamp_micros(F.lit(high)))


def keys_within(table: DataFrame, span: tuple[Column, Column] | None) -> DataFrame:
    """The rows of a table whose insert time lies in ``span``, as no others can share a key with the messages.

    A table kept by ``day`` is only read for the days of the span.
    """
    if span is None:
        return table.limit(0)
    found = table.where(F.col("timestamp").between(*span))
    return found.where(F.col("day").between(*map(utc_date, span))) if "day" in table.columns else found

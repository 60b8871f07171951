"""The incremental extract of the stored sales table onto the sales topic.

A poll publishes the rows whose timestamp lies strictly between the saved cursor
and an upper bound, keyed by transaction id and routed to the topic named after
the table. The next cursor is the greatest timestamp published, or the old cursor
after an empty poll; it is saved only after the publish succeeded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE = "sales_transactions"
# Routing: destination = prefix + table name, rewritten when the whole name matches.
TOPIC_PREFIX = ""
ROUTE_PATTERN = "sales_transactions"
ROUTE_REPLACEMENT = "sales-transactions"
KEY_FIELD = "transaction_id"


def ts_literal(t: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware or UTC-naive datetime."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    micros = int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def route(table: str = TABLE, prefix: str = TOPIC_PREFIX, pattern: str = ROUTE_PATTERN,
          replacement: str = ROUTE_REPLACEMENT) -> Column:
    """Destination topic: prefix + table name, rewritten only if the whole name matches."""
    return F.regexp_replace(F.lit(prefix + table), f"^(?:{pattern})$", replacement)


def with_key(df: DataFrame, fields=(KEY_FIELD,)) -> DataFrame:
    """Copy the listed fields into a struct message key; the value keeps them."""
    return df.withColumn("key", F.struct(*fields))


def extract_key(df: DataFrame, field: str = KEY_FIELD, out: str = "msg_key") -> DataFrame:
    """Unwrap one field of the struct key into a plain key column."""
    return df.withColumn(out, F.col("key").getField(field)).drop("key")


def poll_rows(stored: DataFrame, lo: Column, hi: Column | None, column: str = "timestamp") -> DataFrame:
    """Rows with lo < column < hi (no upper bound when ``hi`` is None); the range
    filter reaches the scan."""
    cond = F.col(column) > lo
    if hi is not None:
        cond = cond & (F.col(column) < hi)
    return stored.where(cond)


def publishable(rows: DataFrame, *more: str) -> DataFrame:
    """Rows keyed by transaction id and routed, in the topic's column order, then the columns named in ``more``."""
    keyed = extract_key(with_key(rows))
    return keyed.select(route().alias("topic"), "msg_key", "transaction_id", "product_id", "category",
                        "quantity", "price", "timestamp", *more)


def next_cursor(published: DataFrame, lo: Column, column: str = "timestamp") -> DataFrame:
    """One row: the cursor after a poll (greatest published time, or ``lo`` when empty)."""
    return published.agg(F.coalesce(F.max(column), lo).alias("cursor"))


def poll_number(column: str, first_hi: dt.datetime, step: dt.timedelta, n_polls: int,
                start_cursor: dt.datetime) -> Column:
    """Number of the poll that publishes a row, for a chain of polls with upper bounds
    first_hi, first_hi + step, ... (``n_polls`` of them) and a first cursor.

    Each poll publishes every row strictly between the cursor and its bound, and
    the cursor becomes the greatest time published, so when poll k ends every row
    before its bound has been published: a row goes out in the first poll whose
    bound lies after it. Rows at or before the first cursor, or at or after the
    last bound, are never published (null).
    """
    step_us = int(step / dt.timedelta(microseconds=1))
    first_us = int((first_hi.replace(tzinfo=dt.timezone.utc) if first_hi.tzinfo is None else first_hi)
                   .timestamp() * 1_000_000)
    start = start_cursor if start_cursor.tzinfo else start_cursor.replace(tzinfo=dt.timezone.utc)
    us = F.unix_micros(F.col(column))
    k = F.when(us < first_us, F.lit(1)).otherwise(F.floor((us - F.lit(first_us)) / step_us).cast("int") + 2)
    last_us = first_us + (n_polls - 1) * step_us
    inside = (F.col(column) > ts_literal(start)) & (us < F.lit(last_us))
    return F.when(inside, k)

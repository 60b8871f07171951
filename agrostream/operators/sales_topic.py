"""Operators on the sales topic: messages published by the incremental extract of
the stored sales table, with the price as DECIMAL(10,2) bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.decimals import decimal_from_bytes, unscaled_from_bytes
from ..functions.timeutil import epoch_ms
from ..schemas import CATEGORIES


def with_price(df: DataFrame, src: str = "price", out: str = "price_dec") -> DataFrame:
    """Add ``out``: the unit price as a DECIMAL(10,2), from its bytes or from a column of numbers.

    It is null when the bytes can't be decoded, and for numbers that are not finite or too
    large. Other column types are refused.
    """
    kind = df.schema[src].dataType
    if isinstance(kind, T.BinaryType):
        return df.withColumn(out, decimal_from_bytes(F.col(src), 10, 2))
    if not isinstance(kind, T.NumericType):
        raise TypeError(f"{src} must be a number or bytes, not {kind.simpleString()}")
    finite = F.when(F.abs(F.col(src)) < F.lit(10 ** 8), F.col(src))
    return df.withColumn(out, finite.try_cast("decimal(10,2)"))


def with_amount(df: DataFrame, price_col: str = "price_dec", quantity_col: str = "quantity",
                out: str = "amount") -> DataFrame:
    """Add ``out``: the exact quantity x unit price as a DECIMAL."""
    return df.withColumn(out, F.col(quantity_col).cast("decimal(10,0)") * F.col(price_col))


def with_clock(df: DataFrame, time_col: str = "publish_ts", out: str = "clock_ms") -> DataFrame:
    """Add ``out``: the message time in epoch milliseconds, the clock of the summary."""
    return df.withColumn(out, epoch_ms(time_col))


def validate(df: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Add ``reason`` (first failing check, or null) and ``valid``.

    Checks, in order: price bytes decodable as DECIMAL(10,2); category exactly one
    of the known ones; quantity at least 1; price above zero.
    """
    price = decimal_from_bytes(F.col("price"))
    reason = (F.when(price.isNull(), F.lit("bad_price_bytes"))
              .when(~F.coalesce(F.col("category").isin(*categories), F.lit(False)), F.lit("unknown_category"))
              .when(~F.coalesce(F.col("quantity") >= 1, F.lit(False)), F.lit("bad_quantity"))
              .when(price <= 0, F.lit("bad_price")))
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def price_unscaled(df: DataFrame, src: str = "price", out: str = "price_cents") -> DataFrame:
    """Add ``out``: the price bytes as a BIGINT of cents."""
    return df.withColumn(out, unscaled_from_bytes(F.col(src)))

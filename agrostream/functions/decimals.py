"""Numbers carried as bytes: a big-endian two's-complement unscaled integer.

A DECIMAL(10,2) sent through a message log arrives as the minimal number of bytes
of its unscaled value (cents): 07CF is 19.99, FF is -0.01. Nothing here reads the
bytes as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timeutil import col


def _signed_hex16(h: Column) -> Column:
    """Sign-extend a hex string of at most 16 digits to exactly 16 digits."""
    negative = F.substring(h, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    return F.when(negative, F.lpad(h, 16, "F")).otherwise(F.lpad(h, 16, "0"))


def unscaled_from_bytes(b) -> Column:
    """BIGINT value of big-endian two's-complement bytes; null when empty or beyond 64 bits.

    Redundant sign bytes in front of the last eight are accepted.
    """
    b = col(b)
    h = F.hex(b)
    n = F.octet_length(b)
    extra = (n - 8) * 2
    lead = F.substring(h, F.lit(1), extra)
    rest = F.substring(h, extra + 1, F.lit(16))
    rest_negative = F.substring(rest, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    long_ok = ((lead.rlike("^(00)+$") & ~rest_negative) | (lead.rlike("^(FF)+$") & rest_negative))
    h16 = (F.when(n == 0, F.lit(None).cast("string"))
           .when(n <= 8, _signed_hex16(h))
           .when(long_ok, rest))
    return F.conv(h16, 16, -10).cast("long")


def decimal_from_bytes(b, precision: int = 10, scale: int = 2) -> Column:
    """DECIMAL(precision, scale) from unscaled bytes; null when empty or out of range."""
    unscaled = unscaled_from_bytes(b)
    limit = 10 ** precision - 1
    fits = unscaled.between(-limit, limit)
    value = unscaled.cast(f"decimal({precision + 1},0)") * F.lit(10 ** -scale).cast(f"decimal({scale + 1},{scale})") \
        if scale > 0 else unscaled.cast(f"decimal({precision},0)")
    return F.when(fits, value.cast(f"decimal({precision},{scale})"))


def bytes_from_unscaled(u) -> Column:
    """Minimal big-endian two's-complement bytes of a BIGINT (the inverse of ``unscaled_from_bytes``)."""
    u = col(u)
    h = F.lpad(F.hex(u), 16, "0")
    # drop leading bytes that only repeat the sign
    neg = u < 0
    trimmed_pos = F.regexp_replace(h, r"^(00)+(?=[0-7])", "")
    trimmed_neg = F.regexp_replace(h, r"^(FF)+(?=[89A-F])", "")
    t = F.when(neg, trimmed_neg).otherwise(trimmed_pos)
    return F.unhex(F.when(F.length(t) == 0, F.lit("00")).otherwise(t))

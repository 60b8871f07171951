"""Text of 32-bit floats as alert messages and price loading need it.

The text is the shortest decimal that reads back as the same 32-bit value, with at
least one digit after the point; magnitudes of 10^7 or more, or below 10^-3, use
the scientific form ``1.0E7``. Examples: 36.1, 40.0, -999.0, 1.0E7, 9.999E-4.

Spark's plain cast relies on the JVM's own float printer, which on older JVMs may
print more digits than needed (``3.31719808E8`` for ``3.317198E8``). numpy finds the
shortest digits on every platform, a whole column at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .timeutil import col

def _text(value: np.float32) -> str:
    if np.isnan(value):
        return "NaN"
    if np.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0 or 1e-3 <= abs(float(value)) < 1e7:
        return np.format_float_positional(value, unique=True, trim="0")
    mantissa, exponent = np.format_float_scientific(value, unique=True, trim="0", exp_digits=1).split("e")
    return f"{mantissa}E{int(exponent)}"


@F.pandas_udf(T.StringType())
def _shortest_text(values: pd.Series) -> pd.Series:
    """Writes each distinct value of a batch once. Values are told apart by their bits, as 0.0 and -0.0 differ."""
    distinct, places = np.unique(values.to_numpy(np.float32).view(np.uint32), return_inverse=True)
    return pd.Series(np.array([_text(v) for v in distinct.view(np.float32)], dtype=object)[places])


def with_float_text(df: DataFrame, src, out: str, only_when: Column | None = None) -> DataFrame:
    """Add column ``out``: shortest round-trip text of the FLOAT ``src``.

    Rows where ``only_when`` does not hold get null, as null values do.
    """
    wanted = col(src).isNotNull() if only_when is None else only_when & col(src).isNotNull()
    return df.withColumn(out, F.when(wanted, _shortest_text(F.when(wanted, col(src)))))


def cents_from_text(c, scale: int = 2) -> Column:
    """DECIMAL(38, scale) of a FLOAT, rounded half away from zero from its shortest text.

    Going through the text keeps 10.025 at 10.03 and 200000.1 at 200000.10, where the
    binary values (10.02499961... and 200000.09375) give 10.02 and 200000.09. The
    shortest text is the coarsest rounding of the value that reads back as the same
    float. If that needs more than ``scale`` + 1 decimals, text and value round alike,
    since a half unit between them would itself be a shorter text. Holds for values
    up to 10^9. NaN, infinities and values beyond DECIMAL(38) give null.
    """
    x = col(c)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    dec = F.when(finite, x.cast("double")).try_cast("decimal(38,18)")
    rounded = [F.bround(dec, digits).cast("decimal(38,10)") for digits in range(-2, scale + 2)]
    shortest = F.coalesce(*[F.when(r.cast("float") == x, r) for r in rounded])
    return F.coalesce(F.round(shortest, scale), F.round(dec, scale)).try_cast(f"decimal(38,{scale})")

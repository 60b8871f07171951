"""Operators on telemetry readings (decoded telemetry topic)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import MS_PER_MINUTE, floor_to

PAYLOAD = ["sensor_id", "timestamp", "temperature", "humidity", "soil_fertility"]
VALUES = ["temperature", "humidity", "soil_fertility"]
SENSOR_ID_PATTERN = r"\Asensor_[0-9]{3}\z"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only (other characters unchanged)."""
    return F.translate(c, _UPPER, _UPPER.lower())


def normalize_id(c: Column, blanks: str = " \t") -> Column:
    """Identifier with surrounding blanks removed and ASCII letters lower-cased."""
    cls = "".join({" ": " ", "\t": r"\t"}.get(ch, ch) for ch in blanks)
    return ascii_lower(F.regexp_replace(c, f"^[{cls}]+|[{cls}]+$", ""))


def usable(c: str) -> Column:
    """A measurement that is neither null nor NaN."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def validate(readings: DataFrame) -> DataFrame:
    """Add ``reason`` (the first failing check, or null) and ``valid``.

    Checks, in order: sensor id present; sensor id exactly ``sensor_`` and three
    digits; reading time present; the three measurements present; none is NaN.
    Value ranges are not checked: sentinels such as -999.0 are valid readings.
    """
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for v in VALUES:
        any_null = any_null | F.col(v).isNull()
        any_nan = any_nan | F.isnan(F.col(v))
    reason = (F.when(F.col("sensor_id").isNull(), F.lit("null_sensor_id"))
              .when(~F.col("sensor_id").rlike(SENSOR_ID_PATTERN), F.lit("bad_sensor_id"))
              .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
              .when(any_null, F.lit("null_value"))
              .when(any_nan, F.lit("nan_value")))
    return readings.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def first_copies(readings: DataFrame, payload=PAYLOAD) -> DataFrame:
    """Keep the first message of each distinct payload in (partition, offset) order.

    Grouping treats null as equal to null, NaN as equal to NaN and -0.0 as equal to
    0.0; the kept message has its own values. Each group is
    reduced by a partial aggregation before the shuffle, so a payload repeated
    millions of times costs no more than one repeated twice.
    """
    rest = [c for c in readings.columns if c not in payload and c not in ("partition", "offset")]
    first = F.min(F.struct("partition", "offset", *rest, *payload)).alias("__first")
    return readings.groupBy(*payload).agg(first).select(
        "__first.partition", "__first.offset", *[F.col(f"__first.{c}") for c in (*rest, *payload)])


def sliding_windows(readings: DataFrame, size_ms: int = 5 * MS_PER_MINUTE, step_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Per sensor and sliding window (``size_ms`` long, starting at every multiple of
    ``step_ms``): reading count and mean temperature.

    Readings are first reduced to one partial row per sensor and step, then each
    partial row is copied to the size/step windows that contain its step, so the
    copy happens after the reduction and the shuffle carries partial sums only.
    """
    t = usable("temperature").cast("double")
    step = readings.withColumn("__step", floor_to(F.col("timestamp"), step_ms)).groupBy("sensor_id", "__step").agg(
        F.count(F.lit(1)).alias("__n"), F.sum(t).alias("__sum"), F.count(t).alias("__nt"))
    k = size_ms // step_ms
    starts = F.sequence(F.col("__step") - F.lit((k - 1) * step_ms), F.col("__step"), F.lit(step_ms).cast("long"))
    d = step.select("sensor_id", F.explode(starts).alias("window_start"), "__n", "__sum", "__nt")
    out = d.groupBy("sensor_id", "window_start").agg(
        F.sum("__n").alias("n_readings"), (F.sum("__sum") / F.sum("__nt")).alias("avg_temperature"))
    return out.select("sensor_id", "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "n_readings", "avg_temperature")

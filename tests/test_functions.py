"""Column functions: float text, cent rounding, decimal bytes, the binary codec."""

import decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from agrostream.functions import avro, decimals, floats


def java_float_text(v):
    """Shortest round-trip text in the JVM layout, computed with numpy."""
    v = np.float32(v)
    if np.isnan(v):
        return "NaN"
    if np.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if np.signbit(v) else "0.0"
    if 1e-3 <= abs(float(v)) < 1e7:
        s = np.format_float_positional(v, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    m, e = np.format_float_scientific(v, unique=True, trim="0", exp_digits=1).split("e")
    m = m + "0" if m.endswith(".") else m
    m = m if "." in m else m + ".0"
    return f"{m}E{int(e)}"


def test_float_text_fixed_values(spark):
    vals = [36.1, 40.0, 0.0, -999.0, 1.0e7, 9.999e-4, 0.001, 19.9, 44.0, 10.0, 512313.625, 1e-45, 3.4028235e38]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").select(F.col("x").cast("float").alias("f"))
    got = [r.t for r in floats.with_float_text(df, "f", "t").collect()]
    assert got == [java_float_text(v) for v in vals]
    assert got[:6] == ["36.1", "40.0", "0.0", "-999.0", "1.0E7", "9.999E-4"]


def test_float_text_random_bits(spark):
    rng = np.random.default_rng(11)
    bits = rng.integers(0, 2 ** 32, size=20000, dtype=np.uint64).astype(np.uint32)
    fl = bits.view(np.float32)
    fl = np.concatenate([fl[~np.isnan(fl)], (rng.random(20000) * 60 - 10).astype(np.float32)])
    df = spark.createDataFrame(pd.DataFrame({"f": fl}), "f float")
    got = floats.with_float_text(df, "f", "t").toPandas()
    bad = [(f, t) for f, t in zip(got.f, got.t) if t != java_float_text(f)]
    assert bad == []


def test_cents_half_away_from_zero(spark):
    vals = [10.025, 10.125, 19.995, -10.025, 0.005, 99999999.99, 1.0e8]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").select(F.col("x").cast("float").alias("f"))
    got = [r.c for r in df.select(floats.cents_from_text("f").alias("c")).collect()]
    assert got[:5] == [decimal.Decimal(x) for x in ("10.03", "10.13", "20.00", "-10.03", "0.01")]
    assert got[6] == decimal.Decimal("100000000.00")


def test_decimal_from_bytes(spark):
    cases = {"07CF": "19.99", "0080": "1.28", "00": "0.00", "FF": "-0.01", "F831": "-19.99",
             "02540BE3FF": "99999999.99", "": None, "02540BE400": None}
    df = spark.createDataFrame([(bytes.fromhex(h),) for h in cases], "b binary")
    got = [r.d for r in df.select(decimals.decimal_from_bytes("b").alias("d")).collect()]
    assert got == [None if v is None else decimal.Decimal(v) for v in cases.values()]
    back = df.select(F.hex(decimals.bytes_from_unscaled(decimals.unscaled_from_bytes("b"))).alias("h")).collect()
    assert [r.h for r in back][:6] == list(cases)[:6]


def test_alert_frame_example(spark):
    df = spark.createDataFrame([("s1", "A", 1000, "x")],
                               "sensor_id string, alert_type string, timestamp long, details string")
    fields = [("sensor_id", "string"), ("alert_type", "string"), ("timestamp", "long"), ("details", "string")]
    v = avro.encode_record(df, fields, 42, "v").select(F.hex("v").alias("h")).first().h
    assert v == "000000002A" + "047331" + "0241" + "D00F" + "0278"


def test_records_round_trip(spark):
    longs = [0, 1, -1, 63, -64, 64, 1000, -1000, 2 ** 31 - 1, -2 ** 31, 2 ** 62, -2 ** 63, 2 ** 63 - 1]
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 2 ** 32, size=5000, dtype=np.uint64).astype(np.uint32)
    bits[:3] = 0x7FC00001, 0xFFC00000, 0x80000000  # two unusual NaNs and -0.0
    fields = [("s", "string"), ("x", "long"), ("f", "float"), ("d", "double")]
    rows = pa.table({"s": ["", "ñ", "a" * 200, "\U0001f33e"] * 1250, "x": pa.array((longs * 400)[:5000], pa.int64()),
                     "f": bits.view(np.float32), "d": rng.normal(size=5000)})
    df = spark.createDataFrame(rows).select(
        F.col("s").alias("s0"), F.col("x").alias("x0"), F.col("f").alias("f0"), F.col("d").alias("d0"), "*")
    enc = avro.encode_record(df, fields, 3, "v").drop("s", "x", "f", "d")
    got = avro.decode_frames(enc, "v", {3: fields}, ["s", "x", "f", "d"])
    assert got.where("error is not null or s <> s0 or x <> x0 or d <> d0 or not f <=> f0").count() == 0
    table = got.select("f0", "f").toArrow()
    assert (table["f0"].to_numpy().view(np.uint32) == table["f"].to_numpy().view(np.uint32)).all()


def test_every_kind_of_bad_frame(spark):
    fields = [("s", "string"), ("x", "long")]
    good = "0000000001" + "0278" + "02"
    # Made-up messages: each breaks one rule of the framing.
    cases = [(good, None), (None, "tombstone"), ("", "bad_magic"), ("01" + good[2:], "bad_magic"), ("000000", "corrupt"),
             ("0000000009", "unknown_schema"), ("0000000001", "corrupt"), (good + "00", "corrupt"), (good[:-2], "corrupt"),
             ("0000000001" + "02FF" + "02", "corrupt"), ("0000000001" + "01" + "02", "corrupt"),
             ("0000000001" + "FEFFFFFFFFFFFFFFFF01" + "02", "corrupt"), ("0000000001" + "FF" * 12, "corrupt")]
    df = spark.createDataFrame([(i, None if h is None else bytes.fromhex(h)) for i, (h, _) in enumerate(cases)], "i int, v binary")
    got = avro.decode_frames(df, "v", {1: fields}, ["x", "s"]).orderBy("i").collect()
    assert [r.error for r in got] == [e for _, e in cases]
    assert [(r.s, r.x) for r in got] == [("x", 1)] + [(None, None)] * (len(cases) - 1)


def test_random_bytes_never_stop_decoding(spark):
    rng = np.random.default_rng(8)
    df = spark.createDataFrame([(b"\0\0\0\0\x01" + rng.bytes(int(n)),) for n in rng.integers(0, 40, 3000)], "v binary")
    fields = [("s", "string"), ("x", "long"), ("f", "float")]
    assert avro.decode_frames(df, "v", {1: fields}, ["s", "x", "f"]).where("error is null and s is null").count() == 0

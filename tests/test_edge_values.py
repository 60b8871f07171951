"""Values and topic layouts at the edges: prices, corrupt lengths, several partitions."""

import numpy as np
from pyspark.sql import functions as F

from agrostream.functions.decimals import decimal_from_bytes
from agrostream.functions.floats import cents_from_text
from agrostream.operators import telemetry


def test_prices_are_rounded_from_their_shortest_text(spark):
    from decimal import ROUND_HALF_UP, Decimal
    rng = np.random.default_rng(1)
    values = np.concatenate([10.0 ** rng.uniform(-3, 8, 3000), [200000.1, 1234567.9, 10.025, 0.005, 131072.13]]).astype(np.float32)
    rows = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double").select("i", F.col("v").cast("float").alias("v"))
    got = {r.i: r.c for r in rows.select("i", cents_from_text("v").alias("c")).collect()}
    for i, v in enumerate(values):
        text = np.format_float_positional(v, unique=True)
        assert got[i] == Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP), text


def test_any_bytes_can_be_a_price(spark):
    rows = spark.createDataFrame([(bytearray.fromhex(h),) for h in ("8000000000000000", "7fffffffffffffff", "00", "ff", "02540be3ff")], "b binary")
    assert [None if r.d is None else int(r.d * 100) for r in rows.select(decimal_from_bytes("b").alias("d")).collect()] == [None, None, 0, -1, 9999999999]


def test_sensor_id_may_not_end_in_a_newline(spark):
    rows = spark.createDataFrame([("sensor_001\n", 1, 1.0, 1.0, 1.0), ("sensor_001", 1, 1.0, 1.0, 1.0)],
                                 "sensor_id string, timestamp long, temperature double, humidity double, soil_fertility double")
    assert [r.reason for r in telemetry.validate(rows).collect()] == ["bad_sensor_id", None]

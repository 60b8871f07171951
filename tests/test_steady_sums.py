"""Sums of floating-point numbers: the same bits for any order of rows, and no digit lost."""

import math
import random

from pyspark.sql import functions as F

from agrostream.operators.steady_sums import steady_sums


def test_equal_bits_for_any_partitioning(spark):
    rng = random.Random(5)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 9) for _ in range(3000)]
    df = spark.createDataFrame([("a", v) for v in values], "k string, v double")
    sums = set()
    for parts in (1, 7, 64):
        row = steady_sums(df.orderBy(F.rand(parts)).repartition(parts), ["k"], F.col("v"), "total", {"n": F.lit(1)}).first()
        sums.add(row.total.hex())
        assert row.n == len(values)
    assert len(sums) == 1
    assert math.isclose(float.fromhex(sums.pop()), math.fsum(values), rel_tol=1e-14)


def test_single_values_of_every_size_come_back(spark):
    """Powers of two and their neighbours lie where the sizes of units meet."""
    values = [5e-324, 1.7976931348623157e308, 0.1, -0.3, 0.0]
    for e in range(-1074, 1024):
        values += [math.nextafter(2.0 ** e, 0.0), 2.0 ** e, -math.nextafter(2.0 ** e, math.inf)]
    df = spark.createDataFrame(list(enumerate(values)), "k int, v double")
    got = {r.k: r.total for r in steady_sums(df, ["k"], F.col("v"), "total", {}).collect()}
    assert [v for k, v in enumerate(values) if got[k] != v] == []


def test_nulls_and_values_that_are_no_numbers(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("none", None), ("some", None), ("some", 2.5), ("zero", 0.0), ("nan", nan), ("nan", 1.0), ("inf", inf), ("inf", -3.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.total for r in steady_sums(df, ["k"], F.col("v"), "total", {}).collect()}
    assert math.isnan(got.pop("nan"))
    assert got == {"none": None, "some": 2.5, "zero": 0.0, "inf": inf, None: 1.0}
    assert steady_sums(df.limit(0), ["k"], F.col("v"), "total", {}).count() == 0

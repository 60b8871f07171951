"""Edge cases of the alert rules, the summary windows and the grace period."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from agrostream import schemas
from agrostream.operators import alerts, windows
from agrostream.operators.ordered import running_max
from agrostream.plans import sales_summary
from agrostream.functions.decimals import bytes_from_unscaled


def readings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SENSOR_READINGS)


def test_threshold_rules(spark):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(0, i, ts, sid, sid, 1000 + i, t, h, 50.0) for i, (sid, t, h) in enumerate([
        ("sensor_001", 25.0, 30.0), ("sensor_002", 35.0, 20.0), ("sensor_003", 36.1, 30.0),
        ("sensor_004", 20.0, 19.9), ("sensor_005", 44.0, 10.0), ("sensor_006", float("nan"), float("nan")),
        ("sensor_007", None, 5.0), (None, 40.0, 5.0)])]
    got = alerts.raise_alerts(readings_df(spark, rows)).orderBy("offset", "rule_index").collect()
    assert [(r.sensor_id, r.alert_type, r.details) for r in got] == [
        ("sensor_003", "HIGH_TEMPERATURE", "Temperatura superior a 35°C: 36.1"),
        ("sensor_004", "LOW_HUMIDITY", "Humedad inferior al 20%: 19.9"),
        ("sensor_005", "HIGH_TEMPERATURE", "Temperatura superior a 35°C: 44.0"),
        ("sensor_005", "LOW_HUMIDITY", "Humedad inferior al 20%: 10.0"),
        ("sensor_007", "LOW_HUMIDITY", "Humedad inferior al 20%: 5.0"),
    ]
    assert all(r.timestamp == 1000 + r.offset for r in got)


def sales_df(spark, rows):
    """rows: (offset, clock_ms, category, quantity, price text)"""
    data = []
    for off, ms, cat, qty, price in rows:
        cents = int(decimal.Decimal(price) * 100)
        data.append((0, off, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc), "tx", "tx", "p", cat, qty,
                     cents, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)))
    df = spark.createDataFrame(data, "partition int, offset long, publish_ts timestamp, msg_key string, "
                                     "transaction_id string, product_id string, category string, quantity int, "
                                     "cents long, timestamp timestamp")
    return df.withColumn("price", bytes_from_unscaled(F.col("cents"))).drop("cents")


def test_summary_golden_rows(spark):
    df = sales_df(spark, [(0, 1782846480000, "equipment", 72, "109.00"), (1, 1782846500000, "seeds", 3, "19.99"),
                          (2, 1782846539999, "equipment", 1, "103.27"), (3, 1782846540000, "equipment", 2, "10.50")])
    got = sorted(tuple(r) for r in sales_summary.summarize(df).collect())
    assert got == sorted([("equipment", 1782846480000, 1782846540000, 73, 7951.27),
                          ("seeds", 1782846480000, 1782846540000, 3, 59.97),
                          ("equipment", 1782846540000, 1782846600000, 2, 21.0)])


def test_grace_period_is_decided_per_message(spark):
    df = sales_df(spark, [(0, 10000, "a", 1, "1.00"), (1, 119999, "a", 2, "1.00"), (2, 20000, "a", 4, "1.00"),
                          (3, 120000, "b", 8, "1.00"), (4, 30000, "a", 16, "1.00"), (5, 40000, "a", 32, "1.00"),
                          (6, 60000, "a", 64, "1.00")])
    got = {(r.category, r.window_start): r.total_quantity for r in sales_summary.summarize(df).collect()}
    assert got == {("a", 0): 5, ("a", 60000): 66, ("b", 120000): 8}


def test_running_max_does_not_depend_on_bucket_size(spark):
    rows = [(p, o, (o * 7919) % 1000) for p in range(2) for o in range(200)]
    df = spark.createDataFrame(rows, "partition int, offset long, v long")
    exact = {(r.partition, r.offset): r.m for r in running_max(
        df, ["partition"], F.lit(0), "offset", "v", "m").collect()}
    for size in (1, 3, 16):
        b = F.floor(F.col("offset") / size)
        got = {(r.partition, r.offset): r.m for r in running_max(df, ["partition"], b, "offset", "v", "m").collect()}
        assert got == exact


def test_late_flag_with_prior_stream_time(spark):
    df = sales_summary.prepare(sales_df(spark, [(0, 10000, "a", 1, "1.00")]))
    prior = spark.createDataFrame([(0, 200000)], "partition int, stream_time long")
    row = windows.mark_late(df, "clock_ms", prior_stream_time=prior).first()
    assert row.stream_time == 200000 and row.late

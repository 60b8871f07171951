"""Thinned events against a plain walk through them."""

import os
import random
from collections import defaultdict

from agrostream.operators.cooldown import after_pause
from agrostream.plans import sensors

COLUMNS = "sensor_id string, timestamp long, partition int, offset long, temperature float"


def walk(events, pause):
    """Events ``(key, time, partition, offset)`` that a plain loop keeps."""
    last, kept = {}, set()
    for key, time, *place in sorted(events):
        if key not in last or time - last[key] >= pause:
            last[key] = time
            kept.add((key, time, *place))
    return kept


def thinned(spark, events, pause, bucket):
    table = spark.createDataFrame([(*e, 1.0) for e in events], COLUMNS)
    rows = after_pause(table, ["sensor_id"], "timestamp", ["partition", "offset"], pause, bucket).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_equal_to_a_plain_walk(spark):
    rng = random.Random(5)
    events = []
    for sensor in range(40):  # from several events a moment to one in several buckets
        span = rng.choice([50, 400, 3000, 20_000])
        events += [(f"s{sensor}", rng.randrange(-span, span), rng.randrange(3), i) for i in range(rng.randrange(1, 300))]
    for pause, bucket in ((10, 100), (10, 10), (70, 50), (1, 1000)):
        assert thinned(spark, events, pause, bucket) == walk(events, pause)


def test_limits_of_time_and_empty_tables(spark):
    top = 2**63 - 1
    events = [("a", t, 0, i) for i, t in enumerate([-top - 1, -top, -top + 20, 0, 9, 10, top - 12, top - 3, top])]
    assert thinned(spark, events, 10, 100) == walk(events, 10)
    assert thinned(spark, [], 10, 100) == set()


def test_alerts_of_a_topic(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    alerts = defaultdict(list)
    for r in sensors._alerts_without_text(spark, base).collect():
        alerts[r.alert_type].append((r.sensor_id, r.timestamp, r.partition, r.offset))
    expected = {(partition, offset, kind, sensor, time) for kind, events in alerts.items()
                for sensor, time, partition, offset in walk(events, 600_000)}
    got = [tuple(r) for r in sensors.alert_cooldown_suppression(spark, base).collect()]
    assert len(got) == len(expected) and set(got) == expected

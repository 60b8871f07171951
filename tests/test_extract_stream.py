"""The continuous extract: every stored row once, whatever stops in between, in a topic with offsets of its own."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from agrostream.operators.numbering import number_rows
from agrostream.sources.delivery import Outlet
from agrostream.sources.tables import read_table
from agrostream.streaming import jobs


def test_numbers_have_no_gaps_and_keep_the_order(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 3).alias("part"), (F.col("id") * 7919 % 5000).alias("t"), "id")
    seen = defaultdict(list)
    for r in number_rows(rows, ["part"], ["t", "id"]).collect():
        seen[r.part].append((r.number, r.t, r.id))
    for some in seen.values():
        some.sort()
        assert [n for n, _, _ in some] == list(range(len(some)))
        assert [x[1:] for x in some] == sorted(x[1:] for x in some)
    assert sum(map(len, seen.values())) == 20_000
    assert number_rows(rows.limit(0), ["part"], ["t"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_row_is_published_once(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = jobs.sales_extract_stream(spark, base).collect()
    stored = read_table(spark, base, "sales_transactions").select("transaction_id", "timestamp").collect()
    assert sorted(tuple(r)[:2] for r in rows) == sorted(map(tuple, stored))
    places, homes = defaultdict(list), defaultdict(set)
    stop = jobs.EXTRACT_STOP.timestamp()
    for r in rows:
        places[r.partition].append((r.offset, r.published_at, r.run))
        homes[r.msg_key].add(r.partition)
        stored_at = r.timestamp.timestamp()
        assert r.msg_key == r.transaction_id and r.published_at.timestamp() == stored_at // 2 * 2 + 2
        assert r.run == (1 if r.published_at.timestamp() <= stop else 2)
    assert all(len(p) == 1 for p in homes.values())
    for some in places.values():
        some.sort()
        assert [o for o, _, _ in some] == list(range(len(some)))
        assert [t for _, t, _ in some] == sorted(t for _, t, _ in some)


def test_a_poll_done_twice_publishes_nothing_twice(spark, data_dir, tmp_path):
    """A second checkpoint repeats all polls, as if the first one had been lost after the publish."""
    stored = read_table(spark, os.path.join(data_dir, "odd"), "sales_transactions")
    until = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    jobs.run_extract(stored, str(tmp_path / "out"), until)
    os.rename(tmp_path / "out" / "checkpoint", tmp_path / "lost")
    jobs.run_extract(stored, str(tmp_path / "out"), until)
    assert Outlet(spark, "", str(tmp_path / "out")).read(jobs.SALES_TOPIC).count() == stored.count()

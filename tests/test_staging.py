"""Staging load (types, insert time, composite key) and the incremental extract."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from agrostream import schemas
from agrostream.operators import extract, staging

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=UTC)


def raw(spark, rows):
    """rows: (offset, seconds after T0, transaction_id, category, price)"""
    data = [(0, o, T0 + dt.timedelta(seconds=s), tid, tid, "prod_111", cat, 1, p) for o, s, tid, cat, p in rows]
    return spark.createDataFrame(data, schemas.RAW_SALES)


def stored(spark, rows=()):
    return spark.createDataFrame(list(rows), schemas.STORED_SALE)


def test_conform_and_key(spark):
    r = raw(spark, [
        (0, 0.1, "tx11111", "seeds", 10.025), (1, 0.2, "tx11112", "seeds", 10.125), (2, 0.3, "tx11113", "seeds", 19.995),
        (3, 1.0, "tx22222", "seeds", 1.0e8), (4, 1.0, "tx33333", None, 5.0), (5, 1.0, "t" * 51, "seeds", 5.0),
        (6, 2.1, "tx11111", "soil", 7.0), (7, 2.9, "tx11111", "soil", 8.0), (8, 3.5, "tx11111", "soil", 9.0),
        (9, 4.0, "tx44444", "soil", float("nan")),
    ])
    r = r.unionByName(r.where("offset = 6"))  # a re-read copy of an accepted message
    accepted, rejects = staging.load(r, stored(spark))
    got = {(a.transaction_id, a.timestamp.second): a.price for a in accepted.collect()}
    assert got == {("tx11111", 0): decimal.Decimal("10.03"), ("tx11112", 0): decimal.Decimal("10.13"),
                   ("tx11113", 0): decimal.Decimal("20.00"), ("tx11111", 2): decimal.Decimal("7.00"),
                   ("tx11111", 3): decimal.Decimal("9.00")}
    rej = {(x.offset, x.reason): x.n_rows for x in rejects.collect()}
    assert rej == {(3, "bad_price"): 1, (4, "null_field"): 1, (5, "too_long"): 1, (6, "duplicate_key"): 1,
                   (7, "duplicate_key"): 1, (9, "bad_price"): 1}
    assert accepted.count() + sum(rej.values()) == r.count()


def test_stored_key_is_refused(spark):
    r = raw(spark, [(0, 0.5, "tx55555", "seeds", 3.0)])
    s = stored(spark, [("tx55555", "p", "seeds", 1, decimal.Decimal("3.00"), T0)])
    accepted, rejects = staging.load(r, s)
    assert accepted.count() == 0
    assert [(x.reason, x.n_rows) for x in rejects.collect()] == [("duplicate_key", 1)]


def test_extract_cursor(spark):
    secs = [10, 11, 11, 12]
    s = stored(spark, [(f"tx{i}", "p", "c", 1, decimal.Decimal("1.00"), T0 + dt.timedelta(seconds=x))
                       for i, x in enumerate(secs)])
    lo, hi = extract.ts_literal(T0 + dt.timedelta(seconds=10)), extract.ts_literal(T0 + dt.timedelta(seconds=12))
    rows = extract.poll_rows(s, lo, hi)
    assert sorted(r.timestamp.second for r in rows.collect()) == [11, 11]
    cur = extract.next_cursor(rows, lo).first().cursor
    assert cur.second == 11
    rows2 = extract.poll_rows(s, extract.ts_literal(cur), hi)
    assert rows2.count() == 0 and extract.next_cursor(rows2, extract.ts_literal(cur)).first().cursor == cur


def test_routing(spark):
    df = spark.range(1).select(extract.route().alias("a"), extract.route("old_sales_transactions").alias("b"))
    assert tuple(df.first()) == ("sales-transactions", "old_sales_transactions")


def test_poll_chain_matches_closed_form(spark):
    """Run the chain of polls one by one and compare with the poll number formula."""
    rows = [(f"tx{i}", "p", "c", 1, decimal.Decimal("1.00"), T0 + dt.timedelta(hours=h))
            for i, h in enumerate([-30, -1, 0, 0.5, 6, 6, 13.9, 24, 40, 80])]
    s = stored(spark, rows)
    first_hi, step, n = T0, dt.timedelta(hours=6), 8
    cursor = dt.datetime(1970, 1, 1, tzinfo=UTC)
    seen = {}
    for k in range(1, n + 1):
        hi = first_hi + step * (k - 1)
        out = extract.poll_rows(s, extract.ts_literal(cursor), extract.ts_literal(hi)).collect()
        for r in out:
            assert r.transaction_id not in seen
            seen[r.transaction_id] = k
        if out:
            cursor = max(r.timestamp for r in out)
    formula = s.select("transaction_id", extract.poll_number("timestamp", first_hi, step, n,
                                                             dt.datetime(1970, 1, 1, tzinfo=UTC)).alias("k"))
    assert {r.transaction_id: r.k for r in formula.collect() if r.k is not None} == seen

"""What the jobs deliver: outputs, quarantine and progress, and nothing twice."""

import os

import pytest
from pyspark.sql import functions as F

from agrostream.operators.lake import archive
from agrostream.plans import alert_store, sales_store, sales_summary, sensors
from agrostream.sources.delivery import Outlet, from_offsets
from agrostream.sources.tables import read_table

from util import sorted_rows


@pytest.fixture
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_a_cut_off_delivery_is_not_seen(spark, tmp_path):
    outlet = Outlet(spark, "job", str(tmp_path / "out"))
    row = spark.createDataFrame([(0, 7)], "partition int, next_offset long")
    assert outlet.read("rows") is None and outlet.offsets() == {}
    outlet.deliver({"rows": row}, row)
    with pytest.raises(Exception):
        outlet.deliver({"rows": row, "more": row.select(F.raise_error(F.lit("stop")).alias("x"))}, row)
    assert outlet.read("rows").count() == 1 and outlet.offsets() == {0: 7}


def test_offsets_reach_the_scan(spark, odd):
    plan = read_table(spark, odd, "raw_sales").where(from_offsets({0: 5, 3: 9}))._jdf.queryExecution().toString()
    assert "PushedFilters: [Or(" in plan


@pytest.mark.parametrize("job, outputs", [
    (sensors.sensor_alerting, ["alert_topic", "alert_docs", "rejects"]),
    (alert_store.alert_document_sink, ["documents"]),
    (sales_store.sales_staging_load, ["appended", "quarantine"]),
    (sales_store.sales_incremental_extract, ["sales_topic"]),
    (sales_store.sales_extract_polls, ["sales_topic"]),
    (sales_store.raw_sales_archive, []),
    (sensors.telemetry_archive, []),
    (alert_store.alert_docs_dedup, []),
    (sales_summary.sales_replica_upsert, []),
])
def test_running_twice_changes_nothing(spark, odd, tmp_path, job, outputs):
    folder = str(tmp_path / "out")
    first = sorted_rows(job(spark, odd, folder=folder).collect())
    counts = [Outlet(spark, "", folder).read(name).count() for name in outputs]
    assert sorted_rows(job(spark, odd, folder=folder).collect()) == first
    assert [Outlet(spark, "", folder).read(name).count() for name in outputs] == counts


def test_alerting_delivers_topic_documents_and_rejects(spark, odd, tmp_path):
    folder = str(tmp_path / "out")
    alerts = sensors.sensor_alerting(spark, odd, folder=folder).count()
    outlet = Outlet(spark, "", folder)
    assert outlet.read("alert_docs").select("_id").distinct().count() == alerts > 0
    refused = read_table(spark, odd, "sensor_readings").where("sensor_id is null or timestamp is null").count()
    assert outlet.read("rejects").count() == refused > 0


def test_a_replica_merged_in_steps_equals_one_merge(spark, odd, tmp_path):
    messages = read_table(spark, odd, "sales_messages")
    cut = messages.agg(F.expr("percentile(offset, 0.6)")).first()[0]
    for i, part in enumerate((messages.where(F.col("offset") <= cut), messages)):
        part.write.parquet(str(tmp_path / f"step{i}" / "sales_messages.parquet"))
        merged = sales_summary.sales_replica_upsert(spark, str(tmp_path / f"step{i}"), folder=str(tmp_path / "replica"))
    assert sorted_rows(merged.collect()) == sorted_rows(sales_summary.sales_replica_upsert(spark, odd).collect())


def test_an_overlapping_stretch_is_archived_once(spark, odd, tmp_path):
    raw = read_table(spark, odd, "raw_sales")
    middle = raw.agg(F.expr("percentile(offset, 0.5)")).first()[0]
    for condition in (F.col("offset") > middle, F.col("offset") < middle + 50, F.lit(True), F.lit(False)):
        landed = archive(raw.where(condition), str(tmp_path / "lake"))
    messages = raw.select("partition", "offset").distinct()
    assert landed.count() == messages.count()
    last = spark.read.parquet(str(tmp_path / "lake" / "last_offsets"))
    last = last.groupBy("partition").agg(F.max("last_offset"))
    assert sorted_rows(last.collect()) == sorted_rows(messages.groupBy("partition").agg(F.max("offset")).collect())


def test_resumed_staging_accounts_for_every_message(spark, odd, tmp_path):
    folder = str(tmp_path / "out")
    rows = sales_store.sales_staging_resume(spark, odd, folder=folder).collect()
    raw = read_table(spark, odd, "raw_sales").select("partition", "offset").distinct().collect()
    appended = Outlet(spark, "", folder).read("appended").count()
    assert sum(r.n_appended for r in rows) == appended
    for r in rows:
        read = [m.offset for m in raw if m.partition == r.partition and m.offset >= r.start_offset]
        assert (r.n_messages, r.next_offset) == (len(read), max(read, default=r.start_offset - 1) + 1)
        assert r.n_messages == r.n_appended + r.n_rejected
    again = sales_store.sales_staging_resume(spark, odd, folder=folder).collect()
    assert all(r.n_messages == r.n_appended == r.n_rejected == 0 for r in again)
    assert {(r.partition, r.next_offset) for r in again} == {(r.partition, r.next_offset) for r in rows}

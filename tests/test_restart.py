"""Streams stopped and restarted on the same checkpoint: nothing lost, nothing twice,
and the final result equals the batch job on the same messages."""

import os
import tempfile

from pyspark.sql import functions as F

from agrostream import schemas
from agrostream.operators import staging
from agrostream.plans import sales_store, sales_summary
from agrostream.sources.delivery import Outlet
from agrostream.sources.tables import read_table
from agrostream.streaming import jobs, runner, state
from agrostream.streaming.windowed import WindowedTotals

from util import sorted_rows


def split_into_files(df, folder, n_parts, schema):
    """Write the rows as ``n_parts`` files in offset order (a topic landed in pieces)."""
    rows = sorted(df.collect(), key=lambda r: (r.partition, r.offset))
    step = (len(rows) + n_parts - 1) // n_parts
    spark = df.sparkSession
    for i in range(n_parts):
        part = rows[i * step:(i + 1) * step]
        target = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return step


def piece_paths(folder):
    return sorted(os.path.join(folder, d) for d in os.listdir(folder) if d.startswith("part-"))


def run_in_two_starts(spark, src_rows, schema, run):
    """Land the first half of the pieces, run; land the rest, run again on the same checkpoint."""
    topic = tempfile.mkdtemp(prefix="topic-")
    staged = tempfile.mkdtemp(prefix="pieces-")
    split_into_files(src_rows, staged, 4, schema)
    pieces = piece_paths(staged)
    out = tempfile.mkdtemp(prefix="out-")
    for batch in (pieces[:2], pieces[2:]):
        for p in batch:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(topic, f"{os.path.basename(p)}-{f}"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(topic)
        run(stream, out)
    return out


def test_summary_stream_restart(spark, data_dir):
    msgs = read_table(spark, os.path.join(data_dir, "sf0.001"), "sales_messages")
    out = run_in_two_starts(spark, msgs, schemas.SALES_MESSAGES, jobs.run_sales_summary)
    got = jobs.summaries(spark, out)
    assert sorted_rows(got.collect()) == sorted_rows(sales_summary.summarize(msgs).collect())


def test_summary_stream_reads_a_second_partition_later(spark, data_dir):
    """Windows that the first partition has closed go on when the second one adds to them."""
    msgs = read_table(spark, os.path.join(data_dir, "sf0.001"), "sales_messages").withColumn(
        "partition", (F.crc32(F.col("transaction_id").cast("binary")) % 2).cast("int"))
    out = run_in_two_starts(spark, msgs, schemas.SALES_MESSAGES, jobs.run_sales_summary)
    got = jobs.summaries(spark, out)
    assert sorted_rows(got.collect()) == sorted_rows(sales_summary.summarize(msgs).collect())


def test_closed_windows_stay_final_over_a_restart(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = jobs.summary_window_eviction_stream(spark, base).persist()
    whole = sales_summary.summarize(read_table(spark, base, "sales_feed"))
    assert sorted_rows(got.select(*sales_summary.SUMMARY_COLUMNS).collect()) == sorted_rows(whole.collect())
    assert got.where("closed_at_stop").count() > 0
    assert got.where("closed_at_stop and not quantity_at_stop <=> total_quantity").count() == 0
    assert got.where("quantity_at_stop is null").count() > 0


def test_staging_stream_restart(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    raw = read_table(spark, base, "raw_sales")
    stored = read_table(spark, base, "sales_transactions")
    out = run_in_two_starts(spark, raw, schemas.RAW_SALES, lambda s, o: jobs.run_staging(s, stored, o))
    appended = state.read_all(spark, os.path.join(out, "appended")).select(*staging.STORED_COLUMNS)
    rejects = state.read_all(spark, os.path.join(out, "rejects"))
    batch_accepted, _ = staging.load(raw, stored)
    assert sorted_rows(appended.collect()) == sorted_rows(batch_accepted.collect())
    assert appended.count() + rejects.agg(F.sum("n_rows")).first()[0] == raw.count()


def test_the_first_message_of_a_key_wins_in_any_batch(spark, data_dir):
    """Messages dealt over two partitions, so that a later batch brings earlier positions of known keys."""
    base = os.path.join(data_dir, "odd")
    raw = read_table(spark, base, "raw_sales")
    again = raw.withColumn("partition", F.lit(1)).withColumn("price", (F.col("price") + 1).cast("float"))
    late = again.select(*raw.columns).union(raw.withColumn("offset", F.col("offset") + 1_000_000))
    late = late.withColumn("partition", F.when(F.col("offset") < 1_000_000, 1).otherwise(0).cast("int"))
    stored = read_table(spark, base, "sales_transactions")
    topic, out = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="out-")
    for partition in (1, 0):
        late.where(F.col("partition") == partition).coalesce(1).write.mode("append").parquet(topic)
        jobs.run_staging(spark.readStream.schema(schemas.RAW_SALES).parquet(topic), stored, out)
    accepted, _ = staging.load(late, stored)
    appended = jobs.appended_sales(spark, out)
    assert sorted_rows(appended.collect()) == sorted_rows(accepted.collect())
    rejects = state.read_all(spark, os.path.join(out, "rejects"))
    assert appended.count() + rejects.agg(F.sum("n_rows")).first()[0] == late.count()


def test_only_the_days_of_a_batch_are_searched(spark, data_dir, tmp_path):
    sales_store.sales_staging_load(spark, os.path.join(data_dir, "odd"), folder=str(tmp_path))
    messages = read_table(spark, os.path.join(data_dir, "odd"), "raw_sales").where("publish_ts < '2026-03-03'")
    found = staging.keys_within(Outlet(spark, "", str(tmp_path)).read("appended"), staging.insert_span(messages))
    assert "PartitionFilters: [isnotnull(day" in found._jdf.queryExecution().toString()
    assert {str(r.day) for r in found.select("day").distinct().collect()} == {"2026-03-02"}


def test_dedup_stream_restart(spark, data_dir):
    readings = read_table(spark, os.path.join(data_dir, "odd"), "sensor_readings")
    out = run_in_two_starts(spark, readings, schemas.SENSOR_READINGS, jobs.run_dedup)
    kept = state.read_all(spark, os.path.join(out, "kept")).drop(state.BATCH_COL)
    one_batch = jobs.drop_recent_repeats(readings, None).where(~F.col("dropped")).select(*readings.columns)
    assert sorted_rows(kept.collect()) == sorted_rows(one_batch.collect())


def test_table_stream_reads_a_single_file(spark, data_dir):
    s = runner.table_stream(spark, os.path.join(data_dir, "sf0.001"), "sales_messages", schemas.SALES_MESSAGES)
    assert s.isStreaming


def test_fifty_batches_leave_few_folders(spark, data_dir, tmp_path):
    """Batches cut across windows; the folders of merged batches go, and the totals stay those of one batch."""
    msgs = sales_summary.prepare(read_table(spark, os.path.join(data_dir, "sf0.001"), "sales_messages")).persist()
    totals = WindowedTotals(spark, str(tmp_path), jobs.summary_spec())
    low, high = msgs.agg(F.min("offset"), F.max("offset")).first()
    step = (high - low) // 50 + 1
    for n in range(50):
        piece = msgs.where(F.col("offset").between(low + n * step, low + (n + 1) * step - 1)).coalesce(1)
        totals.process(piece, n)
        if n in (20, 31):                       # a batch repeated after a failure
            totals.process(piece, n)
    whole = sales_summary.summarize(read_table(spark, os.path.join(data_dir, "sf0.001"), "sales_messages"))
    assert sorted_rows(jobs.summaries(spark, str(tmp_path)).collect()) == sorted_rows(whole.collect())
    assert len(totals.updates.folders(50)) == 8             # six of eight batches, two of one
    assert len(os.listdir(tmp_path / "updates")) <= 8 + 2 * 8

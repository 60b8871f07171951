"""The streaming jobs: alerting, sales summary, staging load, per-sensor minute
averages, incremental extract and redelivery removal. Each ``*_stream(spark, base)`` runs its job on the
topic table below ``base`` until the available input is consumed, in a fresh
folder under the session's checkpoint folder, and returns the final result; the
``run_*`` functions take a stream and an output folder for continuous use."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..config import fresh_dir
from ..functions.timeutil import epoch_ms, utc_date
from ..operators import alerts as al
from ..operators import extract as ex
from ..operators import staging as sg
from ..operators.ordered import offset_bucket, running_max
from ..operators.telemetry import PAYLOAD, usable
from ..plans import sales_summary as ss
from ..plans.alert_store import alert_documents, alert_messages
from ..operators.windows import GRACE_MS
from ..sources.commits import restart_offsets
from ..sources.delivery import Outlet, from_offsets, offset_map
from ..sources.tables import read_table
from ..sources.topic import publish
from . import state
from .polls import EPOCH, poll_times
from .runner import run_batches, table_stream, topic_stream
from .windowed import WindowedSpec, WindowedTotals

ALERT_COLUMNS = ["partition", "offset", "sensor_id", "alert_type", "timestamp", "details"]


# alerting ------------------------------------------------------------------

def run_alerting(stream: DataFrame, out: str, available_now: bool = True):
    """Alerts appended per batch to the alert topic (keyed, framed) and the document
    collection; a replayed batch rewrites its own output only."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = al.raise_alerts(batch).select(*ALERT_COLUMNS).persist()
        state.write_version(alert_messages(alerts), os.path.join(out, "alert_topic"), batch_id)
        alert_documents(alerts).write.mode("overwrite").json(state.version_path(os.path.join(out, "alert_docs"), batch_id))
        alerts.unpersist()
    return run_batches(stream, handle, os.path.join(out, "checkpoint"), available_now)


def sensor_alerting_stream(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of the telemetry topic, produced continuously; the final alert topic."""
    out = fresh_dir(spark, "sensor_alerting_stream")
    run_alerting(table_stream(spark, base, "sensor_readings", schemas.SENSOR_READINGS), out)
    return state.read_all(spark, os.path.join(out, "alert_topic")).select(*ALERT_COLUMNS)


# sales summary --------------------------------------------------------------

def summary_spec() -> WindowedSpec:
    """Totals per category and one-minute window of message time."""
    return WindowedSpec(
        keys=["category"], clock_col="clock_ms",
        sums={"total_quantity": F.col("quantity").cast("long"), "amount": F.col("amount")},
        sum_types={"total_quantity": T.LongType(), "amount": T.DecimalType(38, 2)},
        finalize=lambda d: d.select("category", "window_start", "window_end", "total_quantity",
                                    F.col("amount").cast("double").alias("total_revenue")))


def run_sales_summary(stream: DataFrame, out: str, available_now: bool = True):
    totals = WindowedTotals(stream.sparkSession, out, summary_spec())

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.process(ss.prepare(batch), batch_id)
    return run_batches(stream, handle, os.path.join(out, "checkpoint"), available_now)


def summaries(spark: SparkSession, out: str) -> DataFrame:
    """The totals that :func:`run_sales_summary` has reached below ``out``. Call it anew for newer ones."""
    return WindowedTotals(spark, out, summary_spec()).final_rows().select(*ss.SUMMARY_COLUMNS)


def sales_summary_stream(spark: SparkSession, base: str) -> DataFrame:
    """The summary run continuously; the last cumulative update per category and window."""
    out = fresh_dir(spark, "sales_summary_stream")
    run_sales_summary(table_stream(spark, base, "sales_messages", schemas.SALES_MESSAGES), out)
    return summaries(spark, out)


def summary_window_eviction_stream(spark: SparkSession, base: str) -> DataFrame:
    """The summary stopped at its committed offsets and restarted, over several topic partitions.

    Per category and window: the quantity when it stopped, whether the window was closed in
    every partition by then, and the totals over both runs. Closed windows must not change.
    The topic lands in two pieces that meet at the committed offsets, and both runs share one
    checkpoint, so the second one restores totals and partition clocks.
    """
    out = fresh_dir(spark, "summary_window_eviction_stream")
    topic = os.path.join(out, "topic")
    feed = read_table(spark, base, "sales_feed")
    later = from_offsets(offset_map(restart_offsets(read_table(spark, base, "summary_commits"))))
    messages = feed.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SALES_MESSAGES])

    def run(piece: DataFrame) -> DataFrame:
        piece.write.mode("append").parquet(topic)
        run_sales_summary(topic_stream(spark, topic, schemas.SALES_MESSAGES), out)
        return summaries(spark, out)

    at_stop = run(messages.where(~later)).select("category", "window_start", F.col("total_quantity").alias("quantity_at_stop"))
    final = run(messages.where(later))

    clocks = feed.groupBy("partition").agg(F.max(F.when(~later, epoch_ms("publish_ts"))).alias("clock"))
    reached = clocks.agg(F.when(F.count("clock") == F.count(F.lit(1)), F.min("clock"))).first()[0]
    closed = F.coalesce(F.col("window_end") + GRACE_MS <= F.lit(reached).cast("long"), F.lit(False))
    return final.join(at_stop, ["category", "window_start"], "left").select(
        "category", "window_start", "window_end", "quantity_at_stop", closed.alias("closed_at_stop"), "total_quantity", "total_revenue")


# incremental extract ---------------------------------------------------------

POLL_SECONDS = 2
EXTRACT_STOP = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
SALES_TOPIC = "sales-transactions"


def run_extract(stored: DataFrame, out: str, until: dt.datetime | None = None, every: int = POLL_SECONDS, partitions: int = 4,
                available_now: bool = True):
    """Polls the stored sales table and publishes its new rows to the sales topic, keyed by transaction id.

    A poll takes the rows stored after the saved cursor and before the poll's time. The
    cursor is saved with the published rows, so a poll that is repeated after a failure finds
    nothing to publish again. ``published_at`` is the time of the first poll after a row was
    stored, also when one batch catches up on many polls.
    """
    outlet = Outlet(stored.sparkSession, "sales_extract", out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = batch.agg(F.max("before")).first()[0]
        if before is None:
            return
        cursor = outlet.cursor() or EPOCH
        rows = ex.poll_rows(stored, ex.ts_literal(cursor), F.timestamp_micros(F.lit(before)))
        poll = (F.floor(F.unix_seconds("timestamp") / every) + 1) * every
        messages = ex.publishable(rows).drop("topic").withColumn("published_at", F.timestamp_seconds(poll))
        publish(outlet, SALES_TOPIC, messages, "msg_key", ["published_at", "timestamp", "msg_key"], F.col("timestamp"), partitions)

    return run_batches(poll_times(stored.sparkSession, every, until), handle, os.path.join(out, "checkpoint"), available_now,
                       processing_time=f"{every} seconds")


def sales_extract_stream(spark: SparkSession, base: str) -> DataFrame:
    """The extract stopped and started again: every stored row with its place in the topic and the run that published it."""
    out = fresh_dir(spark, "sales_extract_stream")
    stored = read_table(spark, base, "sales_transactions")
    outlet = Outlet(spark, "sales_extract", out)
    run_extract(stored, out, until=EXTRACT_STOP)
    at_stop = outlet.offsets()
    last = stored.agg(F.unix_micros(F.max("timestamp"))).first()[0] or 0
    run_extract(stored, out, until=max(EXTRACT_STOP, EPOCH + dt.timedelta(microseconds=last, seconds=POLL_SECONDS)))
    second = from_offsets(at_stop) if at_stop else F.lit(True)
    topic = outlet.read(SALES_TOPIC)
    if topic is None:
        return spark.createDataFrame([], "transaction_id string, timestamp timestamp, msg_key string, published_at timestamp, run int, partition int, offset long")
    return topic.select("transaction_id", "timestamp", "msg_key", "published_at", F.when(second, 2).otherwise(1).alias("run"), "partition", "offset")


# per-sensor minute averages -----------------------------------------------

MAX_AGE_MS = 86_400_000
MAX_AHEAD_MS = 300_000

def average_spec() -> WindowedSpec:
    """Readings and mean temperature per sensor and one-minute window of reading time."""
    return WindowedSpec(
        keys=["sensor_id"], clock_col="timestamp",
        sums={"n_readings": F.lit(1).cast("long"), "t_sum": usable("temperature").cast("double"),
              "t_n": F.when(usable("temperature").isNotNull(), 1).otherwise(0).cast("long")},
        sum_types={"n_readings": T.LongType(), "t_sum": T.DoubleType(), "t_n": T.LongType()},
        finalize=lambda d: d.select("sensor_id", "window_start", "window_end", "n_readings",
                                    F.when(F.col("t_n") > 0, F.col("t_sum") / F.col("t_n")).alias("avg_temperature")))


def plausible_readings(readings: DataFrame) -> DataFrame:
    """Readings with a sensor id and a reading time no more than a day before, or five
    minutes after, their message time."""
    pub = epoch_ms("publish_ts")
    return readings.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()
                          & (F.col("timestamp") >= pub - MAX_AGE_MS) & (F.col("timestamp") <= pub + MAX_AHEAD_MS))


def run_minute_averages(stream: DataFrame, out: str, available_now: bool = True):
    totals = WindowedTotals(stream.sparkSession, out, average_spec())

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.process(plausible_readings(batch), batch_id)
    return run_batches(stream, handle, os.path.join(out, "checkpoint"), available_now)


def sensor_minute_averages_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and minute of reading time: readings and mean temperature, with a
    one-minute grace period; the last update per sensor and window."""
    out = fresh_dir(spark, "sensor_minute_averages_stream")
    run_minute_averages(table_stream(spark, base, "sensor_readings", schemas.SENSOR_READINGS), out)
    return WindowedTotals(spark, out, average_spec()).final_rows().select(
        "sensor_id", "window_start", "window_end", "n_readings", "avg_temperature")


# staging load --------------------------------------------------------------

def run_staging(stream: DataFrame, stored: DataFrame, out: str, available_now: bool = True):
    """Append accepted rows per batch; refused ones go to the quarantine with their reason.

    A key belongs to its first message in (partition, offset) order, also if a later batch
    brings that message from another topic partition. The row appended before then gives way: it is
    quarantined, and :func:`appended_sales` leaves it out. Appended rows are kept by day, and a
    batch reads only the days that its own messages fall on.
    """
    appended_root, rejects_root = os.path.join(out, "appended"), os.path.join(out, "rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        span = sg.insert_span(batch)
        known = sg.lasting(sg.keys_within(stored, span))
        earlier = state.read_all(batch.sparkSession, appended_root)
        if earlier is not None:
            earlier = first_per_key(sg.keys_within(earlier.where(F.col(state.BATCH_COL) < batch_id), span))
            known = known.union(earlier.select(known.columns))
        marked = sg.mark(batch, known).persist()
        accepted = sg.accepted_rows(marked, "partition", "offset").withColumn("day", utc_date("timestamp"))
        state.write_version(accepted, appended_root, batch_id, split_by="day")
        rejects = sg.rejected_rows(marked)
        if earlier is not None:
            gone = earlier.select(*sg.KEY, "partition", "offset").join(accepted.select(*sg.KEY), sg.KEY, "left_semi")
            rejects = rejects.union(gone.select("partition", "offset", F.lit("duplicate_key"), F.lit(1).cast("long")))
        state.write_version(rejects, rejects_root, batch_id)
        marked.unpersist()
    return run_batches(stream, handle, os.path.join(out, "checkpoint"), available_now)


def first_per_key(appended: DataFrame) -> DataFrame:
    """Of appended rows with one key, that of the first message in (partition, offset) order."""
    rest = [c for c in sg.STORED_COLUMNS if c not in sg.KEY]
    first = F.min(F.struct("partition", "offset", *rest)).alias("first")
    return appended.groupBy(*sg.KEY).agg(first).select(*sg.KEY, "first.*")


def appended_sales(spark: SparkSession, out: str) -> DataFrame:
    """The rows that :func:`run_staging` has appended below ``out``."""
    appended = state.read_all(spark, os.path.join(out, "appended"))
    if appended is None:
        return spark.createDataFrame([], schemas.STORED_SALE)
    return first_per_key(appended).select(*sg.STORED_COLUMNS)


def sales_staging_stream(spark: SparkSession, base: str) -> DataFrame:
    """The staging load run continuously on the raw sales topic; all appended rows."""
    out = fresh_dir(spark, "sales_staging_stream")
    run_staging(table_stream(spark, base, "raw_sales", schemas.RAW_SALES), read_table(spark, base, "sales_transactions"), out)
    return appended_sales(spark, out)


# redelivery removal --------------------------------------------------------

HORIZON_MS = 600_000
CLOCK_SKEW_MS = 3_600_000


def _seen_schema() -> T.StructType:
    payload = [f for f in schemas.READING.fields]
    return T.StructType([T.StructField("partition", T.IntegerType())] + payload +
                        [T.StructField("last_us", T.LongType())])


def drop_recent_repeats(batch: DataFrame, seen: DataFrame | None, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Add ``dropped``: an equal payload of the same partition at a lower offset has a
    message time no more than ``horizon_ms`` before this message's.

    ``seen`` holds, per partition and payload, the latest message time of earlier
    batches. Inside the batch the comparison is a running maximum of message time
    over lower offsets, computed bucket by bucket so one payload repeated very often
    stays parallel."""
    d = batch.withColumn("__us", F.unix_micros("publish_ts"))
    group = ["partition", *PAYLOAD]
    d = running_max(d, group, offset_bucket("offset"), "offset", "__us", "__prev_us", inclusive=False)
    if seen is not None:
        s = seen.select(*[F.col(c).alias(f"__s_{c}") for c in group], "last_us")
        cond = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in group]
        d = d.join(s, cond, "left").drop(*[f"__s_{c}" for c in group])
        d = d.withColumn("__prev_us", F.greatest("__prev_us", "last_us")).drop("last_us")
    return d.withColumn("dropped", F.coalesce(F.col("__prev_us") >= F.col("__us") - horizon_ms * 1000, F.lit(False)))


def run_dedup(stream: DataFrame, out: str, available_now: bool = True, horizon_ms: int = HORIZON_MS,
              clock_skew_ms: int = CLOCK_SKEW_MS):
    """Kept messages per batch; the payloads seen are state, forgotten once older than
    the horizon (plus an allowance for message times stepping back)."""
    kept_root, seen_root = os.path.join(out, "kept"), os.path.join(out, "seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = state.latest_before(spark, seen_root, batch_id, _seen_schema())
        d = drop_recent_repeats(batch, seen, horizon_ms).persist()
        state.write_version(d.where(~F.col("dropped")).select(*batch.columns), kept_root, batch_id)
        group = ["partition", *PAYLOAD]
        latest = d.groupBy(*group).agg(F.max("__us").alias("last_us"))
        if seen is not None:
            latest = latest.unionByName(seen).groupBy(*group).agg(F.max("last_us").alias("last_us"))
        # Each partition forgets by its own time, as others may run far ahead of it.
        newest = latest.groupBy(F.col("partition").alias("__p")).agg(F.max("last_us").alias("__newest"))
        latest = latest.join(F.broadcast(newest), F.col("partition") == F.col("__p")).where(
            F.col("last_us") >= F.col("__newest") - (horizon_ms + clock_skew_ms) * 1000)
        state.write_version(latest.select(*_seen_schema().names), seen_root, batch_id)
        d.unpersist()
    return run_batches(stream, handle, os.path.join(out, "checkpoint"), available_now)


def telemetry_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry without redeliveries seen within ten minutes of message time."""
    out = fresh_dir(spark, "telemetry_dedup_stream")
    run_dedup(table_stream(spark, base, "sensor_readings", schemas.SENSOR_READINGS), out)
    return state.read_all(spark, os.path.join(out, "kept")).drop(state.BATCH_COL)

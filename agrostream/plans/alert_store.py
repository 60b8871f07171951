"""Jobs around the alert topic and the alert document collection: the document sink,
its restart point, validation, encoding, counts, reconciliation and clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import avro
from ..functions.timeutil import utc_date
from ..operators.documents import assign_object_ids
from ..sources.commits import restart_offsets
from ..sources.delivery import Outlet, deliver_checked, from_offsets, next_offsets, offset_map
from ..sources.tables import end_offsets, read_table

CONTENT = ["sensor_id", "alert_type", "timestamp", "details"]
ALERT_TYPES = ("HIGH_TEMPERATURE", "LOW_HUMIDITY")
ALERT_SCHEMA_ID = 42
ALERT_FIELDS = [("sensor_id", "string"), ("alert_type", "string"), ("timestamp", "long"), ("details", "string")]


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts as messages of the alert topic: keyed by sensor and framed, with their fields beside."""
    framed = avro.encode_record(alerts, ALERT_FIELDS, ALERT_SCHEMA_ID, "value")
    return framed.select("partition", "offset", F.encode("sensor_id", "UTF-8").alias("key"), "value", *CONTENT)


def alert_documents(alerts: DataFrame) -> DataFrame:
    """One document per alert, fields copied, with a new unique ``_id``."""
    return assign_object_ids(alerts).select("_id", *CONTENT)


def alert_document_sink(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Writes one document per alert message, then commits the offsets; the documents stored.

    Another run on the same ``folder`` goes on after the offsets committed there.
    """
    outlet = Outlet(spark, "alert_document_sink", folder)
    new = read_table(spark, base, "alert_events").where(from_offsets(outlet.offsets()))
    outlet.deliver({"documents": alert_documents(new)}, next_offsets(new))
    return outlet.read("documents")


def alert_sink_resume(spark: SparkSession, base: str, connector: str = "alerts-doc-sink",
                      folder: str | None = None) -> DataFrame:
    """Restarts the document sink from its last commit; the alert messages it wrote again.

    The documents are written first and the new offsets committed last.
    """
    outlet = Outlet(spark, "alert_sink_resume", folder)
    starts = offset_map(restart_offsets(read_table(spark, base, "connector_offsets"), connector)) | outlet.offsets()
    new = read_table(spark, base, "alert_events").where(from_offsets(starts))
    documents = assign_object_ids(new).select("partition", "offset", "_id", *CONTENT)
    outlet.deliver({"documents": documents}, next_offsets(new))
    return outlet.read("documents").drop("_id")


def alert_events_validation(spark: SparkSession, base: str) -> DataFrame:
    """Alert messages tagged with an unknown type or a key that disagrees with the payload.

    Valid messages are passed on; the others go to the quarantine.
    """
    ev = read_table(spark, base, "alert_events")
    reason = (F.when(~F.coalesce(F.col("alert_type").isin(*ALERT_TYPES), F.lit(False)), F.lit("unknown_type"))
              .when(F.col("msg_key").isNull() | (F.col("msg_key") != F.col("sensor_id")), F.lit("key_mismatch")))
    checked = deliver_checked(spark, "alert_events_validation", ev, lambda m: m.withColumn("reason", reason), "reason is not null")
    return checked.select("partition", "offset", F.col("reason").isNull().alias("valid"), "reason")


def alert_encode(spark: SparkSession, base: str) -> DataFrame:
    """Alert rows as keyed, framed binary messages (schema id 42)."""
    ev = read_table(spark, base, "alert_events").select("partition", "offset", *CONTENT)
    return alert_messages(ev).select("partition", "offset", "key", "value")


def alert_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of documents in the alert collection."""
    return read_table(spark, base, "alert_docs").agg(F.count(F.lit(1)).alias("n_documents"))


def alert_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents against the number of messages the alert topic holds."""
    expected = end_offsets(read_table(spark, base, "alert_events")).agg(
        F.coalesce(F.sum("end_offset"), F.lit(0)).cast("long").alias("expected"))
    stored = read_table(spark, base, "alert_docs").agg(F.count(F.lit(1)).alias("stored"))
    d = expected.join(stored, how="inner")  # one row each
    diff = F.col("stored") - F.col("expected")
    return d.select("expected", "stored", diff.alias("difference"), (diff == 0).alias("balanced"))


def alert_doc_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Alert contents whose number of documents differs from their number of messages."""
    msgs = read_table(spark, base, "alert_events").groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("n_messages"))
    docs = read_table(spark, base, "alert_docs").groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("n_documents"))
    cond = [msgs[c].eqNullSafe(docs[c]) for c in CONTENT]
    j = msgs.join(docs, cond, "full_outer")
    cols = [F.coalesce(msgs[c], docs[c]).alias(c) for c in CONTENT]
    out = j.select(*cols, F.coalesce(msgs["n_messages"], F.lit(0)).alias("n_messages"),
                   F.coalesce(docs["n_documents"], F.lit(0)).alias("n_documents"))
    return out.where(F.col("n_messages") != F.col("n_documents"))


def alert_docs_dedup(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The collection reduced to the earliest inserted document of each alert content.

    The reduced collection is written by day of insertion. Another run on the same ``folder``
    writes it anew.
    """
    docs = read_table(spark, base, "alert_docs")
    reduced = docs.groupBy(*CONTENT).agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("n_copies"))
    inserted = F.timestamp_seconds(F.conv(F.substring("_id", 1, 8), 16, 10).cast("long"))
    outlet = Outlet(spark, "alert_docs_dedup", folder)
    outlet.replace_days("alert_docs", reduced.withColumn("day", utc_date(inserted)), docs.agg(F.max("_id").alias("last_id")))
    return outlet.current_days("alert_docs").select("_id", *CONTENT, "n_copies")


def latest_alerts(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` documents inserted last (greatest object id), ranked from 1."""
    docs = read_table(spark, base, "alert_docs")
    top = docs.orderBy(F.desc("_id")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("_id"))).alias("rank"), "_id", *CONTENT)


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per sink and partition: end of the consumed topic, last commit and the lag between."""
    commits = read_table(spark, base, "connector_offsets")
    parts = []
    for connector, table in (("alerts-doc-sink", "alert_events"), ("sales-db-sink", "raw_sales")):
        ends = end_offsets(read_table(spark, base, table))
        committed = restart_offsets(commits, connector)
        parts.append(ends.join(committed, "partition", "left").select(
            F.lit(connector).alias("connector"), "partition", "end_offset", "committed_offset"))
    d = parts[0].unionByName(parts[1])
    return d.withColumn("lag", F.col("end_offset") - F.coalesce(F.col("committed_offset"), F.lit(0)))


# DuckDB statements over tables registered under their own names; each states the
# result of the job of the same name and serves as its test.
_RESTART_SQL = """
  SELECT partition, arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM connector_offsets WHERE connector = '{c}' AND committed_offset IS NOT NULL GROUP BY partition
"""

ALERT_SINK_RESUME_SQL = f"""
SELECT e.partition, e."offset", e.sensor_id, e.alert_type, e."timestamp", e.details
FROM alert_events e LEFT JOIN ({_RESTART_SQL.format(c='alerts-doc-sink')}) r ON e.partition = r.partition
WHERE e."offset" >= coalesce(r.committed_offset, 0)
"""

ALERT_EVENTS_VALIDATION_SQL = """
SELECT partition, "offset", reason IS NULL AS valid, reason FROM (
  SELECT partition, "offset",
    CASE WHEN alert_type IS NULL OR alert_type NOT IN ('HIGH_TEMPERATURE', 'LOW_HUMIDITY') THEN 'unknown_type'
         WHEN msg_key IS NULL OR msg_key <> sensor_id THEN 'key_mismatch' END AS reason
  FROM alert_events) x
"""

ALERT_COUNT_SQL = "SELECT count(*) AS n_documents FROM alert_docs"

ALERT_RECONCILIATION_SQL = """
SELECT expected, stored, stored - expected AS difference, stored = expected AS balanced FROM (
  SELECT (SELECT CAST(coalesce(sum(m), 0) AS BIGINT) FROM (SELECT max("offset") + 1 AS m FROM alert_events
                                                          GROUP BY partition) p) AS expected,
         (SELECT count(*) FROM alert_docs) AS stored) x
"""

ALERT_DOC_GAPS_SQL = """
SELECT coalesce(m.sensor_id, d.sensor_id) AS sensor_id, coalesce(m.alert_type, d.alert_type) AS alert_type,
       coalesce(m."timestamp", d."timestamp") AS "timestamp", coalesce(m.details, d.details) AS details,
       coalesce(m.n, 0) AS n_messages, coalesce(d.n, 0) AS n_documents
FROM (SELECT sensor_id, alert_type, "timestamp", details, count(*) AS n FROM alert_events GROUP BY ALL) m
FULL OUTER JOIN (SELECT sensor_id, alert_type, "timestamp", details, count(*) AS n FROM alert_docs GROUP BY ALL) d
  ON m.sensor_id IS NOT DISTINCT FROM d.sensor_id AND m.alert_type IS NOT DISTINCT FROM d.alert_type
 AND m."timestamp" IS NOT DISTINCT FROM d."timestamp" AND m.details IS NOT DISTINCT FROM d.details
WHERE coalesce(m.n, 0) <> coalesce(d.n, 0)
"""

ALERT_DOCS_DEDUP_SQL = """
SELECT min(_id) AS _id, sensor_id, alert_type, "timestamp", details, count(*) AS n_copies
FROM alert_docs GROUP BY sensor_id, alert_type, "timestamp", details
"""

LATEST_ALERTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _id DESC) AS INTEGER) AS rank, _id, sensor_id, alert_type, "timestamp",
       details
FROM alert_docs ORDER BY _id DESC LIMIT 5
"""

CONSUMER_LAG_SQL = f"""
SELECT connector, e.partition, end_offset, committed_offset, end_offset - coalesce(committed_offset, 0) AS lag
FROM (SELECT 'alerts-doc-sink' AS connector, partition, max("offset") + 1 AS end_offset FROM alert_events
      GROUP BY partition
      UNION ALL
      SELECT 'sales-db-sink', partition, max("offset") + 1 FROM raw_sales GROUP BY partition) e
LEFT JOIN (SELECT 'alerts-doc-sink' AS c, * FROM ({_RESTART_SQL.format(c='alerts-doc-sink')}) a
           UNION ALL
           SELECT 'sales-db-sink', * FROM ({_RESTART_SQL.format(c='sales-db-sink')}) b) r
  ON r.c = e.connector AND r.partition = e.partition
"""

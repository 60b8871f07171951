"""Jobs on undecoded (framed binary) telemetry messages: decoding with the writer's
schema, encoding round trips, and log compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import avro, records
from ..operators.alerts import raise_alerts
from ..sources.delivery import Outlet, next_offsets
from ..sources.tables import read_table
from .alert_store import alert_messages

# Writer schemas of telemetry messages by schema id: field order as written.
READING_WRITER_SCHEMAS = {
    1: [("sensor_id", "string"), ("timestamp", "long"), ("temperature", "float"),
        ("humidity", "float"), ("soil_fertility", "float")],
    7: [("sensor_id", "string"), ("temperature", "float"), ("humidity", "float"),
        ("soil_fertility", "float"), ("timestamp", "long")],
}
READING_FIELDS = ["sensor_id", "timestamp", "temperature", "humidity", "soil_fertility"]

# What readers of the sales topic want, whatever its writers add, leave out or reorder.
SALE_COLUMNS = "transaction_id string, product_id string, category string, quantity int, price double, timestamp timestamp"


def decode_frames(frames: DataFrame, value_col: str = "value", schemas=READING_WRITER_SCHEMAS) -> DataFrame:
    """Framed readings with their fields and, where a message cannot be decoded, an ``error``."""
    return avro.decode_frames(frames, value_col, schemas, READING_FIELDS)


def telemetry_decode(spark: SparkSession, base: str) -> DataFrame:
    """Framed telemetry decoded into typed readings; undecodable messages carry an error
    and are set aside in the quarantine."""
    frames = read_table(spark, base, "telemetry_frames").select("partition", "offset", "value")
    decoded = decode_frames(frames)
    Outlet(spark, "telemetry_decode").deliver({"quarantine": decoded.where("error is not null")}, next_offsets(frames))
    # Not read back from files, as Parquet writers replace the bits of unusual NaNs.
    return decoded.select("partition", "offset", "schema_id", *READING_FIELDS, "error")


def telemetry_to_alert_messages(spark: SparkSession, base: str) -> DataFrame:
    """The alerting job on the topics as written: framed telemetry in, keyed and framed alerts out.

    Messages that cannot be decoded raise no alert. The alerts are written to the alert topic.
    """
    frames = read_table(spark, base, "telemetry_frames").select("partition", "offset", "value")
    alerts = raise_alerts(decode_frames(frames).where("error is null"))
    outlet = Outlet(spark, "telemetry_to_alert_messages")
    outlet.deliver({"alert_topic": alert_messages(alerts)}, next_offsets(frames))
    return outlet.read("alert_topic").select("partition", "offset", "alert_type", "key", "value")


def decode_sales(frames: DataFrame, writers: dict[int, str]) -> DataFrame:
    """Framed sales messages with their fields, found by name in the schema that each was written with.

    ``writers`` has the record schemas (JSON text) by id. Works on streams as well, so the
    summary of a framed topic is the summary of ``decode_sales(stream, writers)``.
    """
    return records.decode_messages(frames, writers, SALE_COLUMNS)


def encode_readings(readings: DataFrame, schema_id: int = 1, out: str = "value") -> DataFrame:
    """Add ``out``: each reading as a framed message of the given writer schema."""
    return avro.encode_record(readings, READING_WRITER_SCHEMAS[schema_id], schema_id, out)


def frame_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Readings encoded as framed messages (schema id 1) and decoded again; the output
    must equal the input bit for bit."""
    r = read_table(spark, base, "sensor_readings").select("partition", "offset", *READING_FIELDS)
    complete = F.lit(True)
    for c in READING_FIELDS:
        complete = complete & F.col(c).isNotNull()
    enc = encode_readings(r.where(complete)).select("partition", "offset", "value")
    dec = decode_frames(enc)
    return dec.select("partition", "offset", *READING_FIELDS)


def telemetry_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The topic as log compaction leaves it: per partition and key the last message,
    keys whose last message is a tombstone removed, keyless messages dropped."""
    f = read_table(spark, base, "telemetry_frames").where(F.col("key").isNotNull())
    last = F.max(F.struct("offset", "value", "timestamp")).alias("m")
    d = f.groupBy("partition", "key").agg(last)
    return d.where(F.col("m.value").isNotNull()).select("partition", "key", "m.offset", "m.value", "m.timestamp")


# DuckDB statements stating the result of the job of the same name.
# Round trip law: the decoded readings are the complete input readings.
FRAME_ROUNDTRIP_SQL = """
SELECT partition, "offset", sensor_id, "timestamp", temperature, humidity, soil_fertility
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  AND soil_fertility IS NOT NULL
"""

TELEMETRY_COMPACTION_SQL = """
SELECT partition, key, "offset", value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn
  FROM telemetry_frames WHERE key IS NOT NULL) x
WHERE rn = 1 AND value IS NOT NULL
"""

"""Record schemas of the topics and tables the jobs read and write."""

from pyspark.sql import types as T

# A telemetry reading as the sensors send it.
READING = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.FloatType()),
    T.StructField("humidity", T.FloatType()),
    T.StructField("soil_fertility", T.FloatType()),
])

# An alert raised by a threshold rule.
ALERT = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("details", T.StringType()),
])

# A raw sale as the sales feed sends it; price is a unit price.
RAW_SALE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.FloatType()),
])

# A row of the stored sales table; (transaction_id, timestamp) is its key.
STORED_SALE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("timestamp", T.TimestampType()),
])

# One per-category, per-window summary.
SUMMARY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
])

# Envelope of a decoded topic table: position in the log and message time.
ENVELOPE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
])


def with_envelope(payload: T.StructType) -> T.StructType:
    """Schema of a decoded topic table: the envelope fields, then the payload fields."""
    return T.StructType(list(ENVELOPE.fields) + list(payload.fields))


SENSOR_READINGS = with_envelope(READING)
RAW_SALES = with_envelope(RAW_SALE)
ALERT_EVENTS = with_envelope(ALERT)
SALES_MESSAGES = T.StructType(list(ENVELOPE.fields) + [
    T.StructField("transaction_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Columns a message-log source delivers for undecoded messages.
FRAMES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ALERT_DOCS = T.StructType([T.StructField("_id", T.StringType())] + list(ALERT.fields))

CONNECTOR_OFFSETS = T.StructType([
    T.StructField("connector", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("cursor_ts", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
])

# The six product categories of the sales feed.
CATEGORIES = ("fertilizers", "seeds", "pesticides", "equipment", "supplies", "soil")

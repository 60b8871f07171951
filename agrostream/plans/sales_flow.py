"""Jobs across both sales topics: comparing what was sold with what was published, and
publishing the finished summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import fresh_dir
from ..functions import avro
from ..functions.decimals import decimal_from_bytes
from ..functions.timeutil import utc_date
from ..operators import extract as ex
from ..operators.sales_topic import with_amount, with_clock
from ..operators.steady_sums import steady_sums
from ..operators.windows import assign_window, windowed_totals
from ..sources.delivery import Outlet
from ..sources.tables import read_table
from .sales_store import CONFORMED_RAW_SQL, FIRST_CURSOR, stage
from .sales_summary import SUMMARY_COLUMNS, keyed_summaries, summarize

SUMMARY_SCHEMA_ID = 43
SUMMARY_FIELDS = [("category", "string"), ("total_quantity", "long"), ("total_revenue", "double"),
                  ("window_start", "long"), ("window_end", "long")]


def price_value(df: DataFrame, column: str = "price") -> Column:
    """The price as a DOUBLE, from any numeric column or from the bytes of a DECIMAL(10,2).

    NaN, infinities and undecodable bytes give null. Other column types are refused.
    """
    kind = df.schema[column].dataType
    if isinstance(kind, T.BinaryType):
        return decimal_from_bytes(F.col(column)).cast("double")
    if not isinstance(kind, T.NumericType):
        raise TypeError(f"{column} must be a number or bytes, not {kind.simpleString()}")
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def countable_sales(messages: DataFrame) -> DataFrame:
    """Messages with a category, a quantity and a usable price, which becomes ``value``."""
    priced = messages.withColumn("value", price_value(messages))
    return priced.where("category is not null and quantity is not null and value is not null")


def sales_flow_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Sales, quantity and revenue per day and category, as sold and as published.

    Copies of a raw message count once, and so do published messages of one stored sale,
    of which the earliest in log order counts. Revenue does not depend on the order of rows.
    """
    raw = countable_sales(read_table(spark, base, "raw_sales").dropDuplicates(["partition", "offset"]))
    first = F.min(F.struct("partition", "offset", "publish_ts", "category", "quantity", "value")).alias("m")
    published = countable_sales(read_table(spark, base, "sales_messages")).groupBy("transaction_id", "timestamp").agg(first)
    columns = ["publish_ts", "category", "quantity", "value"]
    both = raw.select(F.lit("raw").alias("side"), *columns).union(
        published.select(F.lit("published"), *[f"m.{c}" for c in columns]))

    sums = steady_sums(both.withColumn("day", utc_date("publish_ts")), ["day", "category", "side"],
                       F.col("quantity") * F.col("value"), "revenue", {"n": F.lit(1), "quantity": F.col("quantity").cast("long")})

    def total(side: str, column: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col(column)).otherwise(0))

    return sums.groupBy("day", "category").agg(
        total("raw", "n").alias("n_raw"), total("published", "n").alias("n_published"),
        total("raw", "quantity").alias("raw_quantity"), total("published", "quantity").alias("published_quantity"),
        (total("raw", "quantity") - total("published", "quantity")).alias("quantity_difference"),
        total("raw", "revenue").alias("raw_revenue"), total("published", "revenue").alias("published_revenue"))


def sales_summary_messages(spark: SparkSession, base: str) -> DataFrame:
    """The sales summaries as framed messages keyed by category, written to the summary topic.

    The topic is a new Parquet folder below the shared checkpoint folder; its rows are returned.
    """
    framed = avro.encode_record(summarize(read_table(spark, base, "sales_messages")), SUMMARY_FIELDS, SUMMARY_SCHEMA_ID, "value")
    messages = framed.select(F.encode("category", "UTF-8").alias("key"), "window_start", "value")
    topic = fresh_dir(spark, "summary_topic")
    messages.write.parquet(topic)
    return spark.read.schema(messages.schema).parquet(topic)


def raw_sales_to_summary(spark: SparkSession, base: str, poll_seconds: int = 2) -> DataFrame:
    """The whole way of a sale: stored, published by the extract, and summarised per minute.

    The stored table starts empty. The extract polls every ``poll_seconds`` and publishes what
    was stored before that second; the time of the poll is the message time that the summary
    counts by. Every step delivers its output before it saves its position.
    """
    load, extract, summary = (Outlet(spark, step) for step in ("flow_load", "flow_extract", "flow_summary"))
    stage(load, read_table(spark, base, "raw_sales"), None)

    stored = load.read("appended")
    poll = (F.floor(F.unix_seconds("timestamp") / poll_seconds) + 1) * poll_seconds
    published = ex.publishable(stored).withColumn("publish_ts", F.timestamp_seconds(poll))
    extract.deliver({"sales_topic": published}, ex.next_cursor(stored, ex.ts_literal(FIRST_CURSOR)))

    messages = extract.read("sales_topic")
    windows = assign_window(with_amount(with_clock(messages), price_col="price"), "clock_ms")
    summary.deliver({"summary_topic": keyed_summaries(windowed_totals(windows, ["category"]))},
                    messages.agg(F.max("publish_ts").alias("cursor")))
    return summary.read("summary_topic").select(*SUMMARY_COLUMNS)


# DuckDB statements stating the result of the job of the same name.
RAW_SALES_TO_SUMMARY_SQL = f"""
WITH stored AS (
  SELECT DISTINCT ON (transaction_id, ts) category, quantity, TRY_CAST(cents AS DECIMAL(10,2)) AS price,
         (epoch_us(publish_ts) // 2000000 * 2 + 2) * 1000 // 60000 * 60000 AS window_start
  FROM ({CONFORMED_RAW_SQL}) WHERE reason IS NULL ORDER BY transaction_id, ts, partition, "offset")
SELECT category, window_start, window_start + 60000 AS window_end, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price) AS DOUBLE) AS total_revenue
FROM stored GROUP BY ALL
"""

SALES_FLOW_RECONCILIATION_SQL = """
WITH raw AS (
  SELECT DISTINCT ON (partition, "offset") publish_ts, category, quantity, CAST(price AS DOUBLE) AS value FROM raw_sales),
decoded AS (
  SELECT *, CASE WHEN octet_length(price) BETWEEN 1 AND 8 THEN
      CAST(('0x' || hex(price)) AS UBIGINT)::HUGEINT
      - CASE WHEN left(hex(price), 1) >= '8' THEN (1::HUGEINT << (8 * octet_length(price))) ELSE 0 END END AS cents
  FROM sales_messages),
published AS (
  SELECT DISTINCT ON (transaction_id, "timestamp") publish_ts, category, quantity, cents / 100.0 AS value
  FROM decoded WHERE category IS NOT NULL AND quantity IS NOT NULL AND abs(cents) <= 9999999999
  ORDER BY transaction_id, "timestamp", partition, "offset"),
both_sides AS (
  SELECT 1 AS r, 0 AS p, * FROM raw WHERE category IS NOT NULL AND quantity IS NOT NULL AND isfinite(value)
  UNION ALL SELECT 0, 1, * FROM published)
SELECT CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS day, category,
       CAST(sum(r) AS BIGINT) AS n_raw, CAST(sum(p) AS BIGINT) AS n_published,
       CAST(sum(r * quantity) AS BIGINT) AS raw_quantity, CAST(sum(p * quantity) AS BIGINT) AS published_quantity,
       CAST(sum((r - p) * quantity) AS BIGINT) AS quantity_difference,
       sum(r * quantity * value) AS raw_revenue, sum(p * quantity * value) AS published_revenue
FROM both_sides GROUP BY ALL
"""

"""Jobs around the stored sales table: staging from the raw sales topic, the
incremental extract onto the sales topic, landing topics in the lake, and sales
analytics on the stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import fresh_dir
from ..functions.timeutil import utc_date, utc_hour
from ..operators import extract as ex
from ..operators import staging as sg
from ..operators.lake import archive
from ..operators.telemetry import ascii_lower
from ..sources.commits import restart_cursor, restart_offsets
from ..sources.delivery import Outlet, from_offsets, next_offsets, offset_map
from ..sources.tables import read_table

UTC = dt.timezone.utc
EXTRACT_LO = dt.datetime(2026, 3, 4, tzinfo=UTC)
EXTRACT_HI = dt.datetime(2026, 3, 6, tzinfo=UTC)
POLL_BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)
POLL_STEP = dt.timedelta(hours=6)
POLL_COUNT = 29
FIRST_CURSOR = dt.datetime(1970, 1, 1, tzinfo=UTC)
LATEST_START = dt.datetime(2026, 3, 5, tzinfo=UTC)
RAW_COLUMNS = ["partition", "offset", "publish_ts", "msg_key", "transaction_id", "product_id", "category",
               "quantity", "price"]


def _stored(spark, base):
    return read_table(spark, base, "sales_transactions")


def amount(df: DataFrame) -> DataFrame:
    """Add ``amount``: exact quantity x price in DECIMAL."""
    return df.withColumn("amount", F.col("quantity").cast("decimal(10,0)") * F.col("price"))


def _money(c):
    return F.sum(c).cast("decimal(38,2)")


# staging -----------------------------------------------------------------

def stage(outlet: Outlet, raw: DataFrame, stored: DataFrame | None, starts: dict[int, int] | None = None) -> DataFrame:
    """Load the raw sales that ``outlet`` has not taken yet; the messages read.

    Appended rows are kept by day, and only the days that the messages fall on are searched for their keys. Accepted rows are appended, refused ones quarantined with their reason, and the offsets
    committed last. ``starts`` are the positions to begin at before the first delivery.
    """
    new = raw.where(from_offsets((starts or {}) | outlet.offsets()))
    span = sg.insert_span(new)
    known = [sg.lasting(sg.keys_within(t, span)) for t in (stored, outlet.read("appended")) if t is not None]
    keys = known[0] if known else raw.sparkSession.createDataFrame([], "transaction_id string, timestamp timestamp, partition int, offset int")
    for more in known[1:]:
        keys = keys.union(more)
    marked = sg.mark(new, keys).persist()
    appended = sg.accepted_rows(marked).withColumn("day", utc_date("timestamp"))
    outlet.deliver({"appended": appended, "quarantine": sg.rejected_rows(marked)}, next_offsets(new), split_by={"appended": "day"})
    marked.unpersist()
    return new


def sales_staging_load(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Loads raw sales into the stored table; the rows appended (one per new key).

    Another run on the same ``folder`` goes on after the offsets committed there.
    """
    outlet = Outlet(spark, "sales_staging_load", folder)
    stage(outlet, read_table(spark, base, "raw_sales"), _stored(spark, base))
    return outlet.read("appended").select(*sg.STORED_COLUMNS)


def sales_staging_resume(spark: SparkSession, base: str, connector: str = "sales-db-sink", folder: str | None = None) -> DataFrame:
    """Restarts the staging load from its last committed offsets and accounts for every message.

    Per partition: where the load began, where the next one begins, and how many messages
    were appended and refused. Copies of one message count once.
    """
    outlet = Outlet(spark, "sales_staging_resume", folder)
    starts = offset_map(restart_offsets(read_table(spark, base, "connector_offsets"), connector)) | outlet.offsets()
    raw = read_table(spark, base, "raw_sales")
    earlier = outlet.read("quarantine")
    read = stage(outlet, sg.collapse_rereads(raw).drop("n_copies"), _stored(spark, base), starts)
    rejects = outlet.read("quarantine")
    if earlier is not None:
        rejects = rejects.where(from_offsets(starts))
    refused = rejects.groupBy("partition").agg(F.sum("n_rows").alias("n_rejected"))
    found = read.groupBy("partition").agg(F.count(F.lit(1)).alias("n_messages"), (F.max("offset") + 1).alias("end"))
    begin = F.coalesce(F.try_element_at(F.create_map(*[F.lit(v) for item in starts.items() for v in item]), "partition"), F.lit(0)) \
        if starts else F.lit(0)
    d = raw.select("partition").distinct().join(found, "partition", "left").join(refused, "partition", "left")
    d = d.fillna(0, ["n_messages", "n_rejected"]).withColumn("start_offset", begin.cast("long"))
    return d.select("partition", "start_offset", F.coalesce("end", "start_offset").alias("next_offset"), "n_messages",
                    (F.col("n_messages") - F.col("n_rejected")).alias("n_appended"), "n_rejected")


def sales_staging_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The staging quarantine: refused raw sales per message and reason."""
    _, rejects = sg.load(read_table(spark, base, "raw_sales"), _stored(spark, base))
    return rejects.groupBy("partition", "offset", "reason").agg(F.sum("n_rows").cast("long").alias("n_rows"))


# extract -----------------------------------------------------------------

def sales_incremental_extract(spark: SparkSession, base: str, lo: dt.datetime = EXTRACT_LO,
                              hi: dt.datetime | None = EXTRACT_HI, folder: str | None = None) -> DataFrame:
    """One poll of the extract: publishes the rows stored strictly between the cursor and the bound.

    The new cursor is saved after the publish. Another run on the same ``folder`` starts from it.
    """
    outlet = Outlet(spark, "sales_extract", folder)
    lo = max(lo, outlet.cursor() or lo)
    rows = ex.poll_rows(_stored(spark, base), ex.ts_literal(lo), None if hi is None else ex.ts_literal(hi))
    outlet.deliver({"sales_topic": ex.publishable(rows)}, ex.next_cursor(rows, ex.ts_literal(lo)))
    return outlet.read("sales_topic")


def sales_extract_polls(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Which poll of the chain (bounds every six hours) published each stored row.

    The rows are published keyed by transaction id, with the cursor that each poll leaves. Another
    run on the same ``folder`` goes on from the last cursor.
    """
    outlet = Outlet(spark, "sales_extract_polls", folder)
    poll = ex.poll_number("timestamp", POLL_BASE + POLL_STEP, POLL_STEP, POLL_COUNT, FIRST_CURSOR)
    rows = ex.poll_rows(_stored(spark, base), ex.ts_literal(outlet.cursor() or FIRST_CURSOR), None)
    rows = rows.withColumn("poll", poll).where("poll is not null")
    outlet.deliver({"sales_topic": ex.publishable(rows, "poll")}, rows.groupBy("poll").agg(F.max("timestamp").alias("cursor")))
    return outlet.read("sales_topic").select("transaction_id", "timestamp", "poll")


def sales_extract_resume(spark: SparkSession, base: str, connector: str = "sales-db-extract") -> DataFrame:
    """Everything stored after the extract's last committed cursor."""
    cursor = restart_cursor(read_table(spark, base, "connector_offsets"), connector)
    saved = cursor.select(F.unix_micros("cursor_ts")).first()
    lo = FIRST_CURSOR + dt.timedelta(microseconds=saved[0] if saved else 0)
    return sales_incremental_extract(spark, base, lo, None)


# lake ---------------------------------------------------------------------

def raw_sales_archive(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The raw sales topic landed once per message in a table partitioned by publish date.

    Another run on the same ``folder`` adds the messages that are not there yet.
    """
    landed = archive(read_table(spark, base, "raw_sales"), folder or fresh_dir(spark, "raw_sales_archive"))
    return landed.select(*RAW_COLUMNS, "publish_date")


def raw_sales_from_latest(spark: SparkSession, base: str, start: dt.datetime = LATEST_START) -> DataFrame:
    """Messages a consumer starting at 'latest' at ``start`` reads: per partition, those
    after the last message published before ``start``."""
    raw = sg.collapse_rereads(read_table(spark, base, "raw_sales")).drop("n_copies")
    before = raw.where(F.col("publish_ts") < ex.ts_literal(start)).groupBy("partition").agg(
        (F.max("offset") + 1).alias("start_offset"))
    d = raw.join(before, "partition", "left")
    return d.where(F.col("offset") >= F.coalesce("start_offset", F.lit(0))).select(*RAW_COLUMNS)


# analytics on the stored table ---------------------------------------------

def sales_daily_category_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and category: number of sales, quantity and exact revenue."""
    d = amount(_stored(spark, base)).withColumn("day", utc_date("timestamp"))
    return d.groupBy("day", "category").agg(F.count(F.lit(1)).alias("n_sales"),
                                            F.sum("quantity").cast("long").alias("total_quantity"),
                                            _money("amount").alias("total_revenue"))


def top_products_by_revenue(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest revenue in each category."""
    rev = amount(_stored(spark, base)).groupBy("category", "product_id").agg(_money("amount").alias("revenue"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id")))
    return rev.withColumn("rank", rank).where(F.col("rank") <= n).select("category", "rank", "product_id", "revenue")


def product_category_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Quantity and revenue per category and product, with subtotals and a grand total."""
    d = amount(_stored(spark, base))
    return d.rollup("category", "product_id").agg(F.count(F.lit(1)).alias("n_sales"),
                                                  F.sum("quantity").cast("long").alias("total_quantity"),
                                                  _money("amount").alias("total_revenue"))


def transaction_id_reuse(spark: SparkSession, base: str) -> DataFrame:
    """Transaction ids stored at more than one time."""
    d = _stored(spark, base).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return d.where(F.col("n_rows") > 1)


def category_variants(spark: SparkSession, base: str) -> DataFrame:
    """Categories stored under more than one spelling (case or surrounding spaces)."""
    spellings = _stored(spark, base).groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"))
    spellings = spellings.withColumn("normalized", ascii_lower(F.regexp_replace("category", r"^ +| +$", "")))
    n = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return spellings.withColumn("__n", n).where("__n > 1").select("normalized", "category", "n_rows")


def price_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of unit price per category."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (_stored(spark, base).groupBy("category").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
            .select("category", "n_prices", F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90")))


def category_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    """Each category's share of its day's revenue."""
    d = amount(_stored(spark, base)).withColumn("day", utc_date("timestamp"))
    rev = d.groupBy("day", "category").agg(_money("amount").alias("revenue"))
    day_rev = F.sum("revenue").over(Window.partitionBy("day")).cast("decimal(38,2)")
    rev = rev.withColumn("day_revenue", day_rev)
    share = F.when(F.col("day_revenue") != 0, F.col("revenue").cast("double") / F.col("day_revenue").cast("double"))
    return rev.withColumn("share", share)


def hourly_category_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Hourly revenue per category and its change since the category's previous hour with sales."""
    d = amount(_stored(spark, base)).withColumn("hour", utc_hour("timestamp"))
    rev = d.groupBy("category", "hour").agg(_money("amount").alias("revenue"))
    w = Window.partitionBy("category").orderBy("hour")
    rev = rev.withColumn("prev_hour", F.lag("hour").over(w)).withColumn("prev_revenue", F.lag("revenue").over(w))
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(38,2)")
    return rev.withColumn("change", change)


# DuckDB statements over tables registered under their own names; each states the
# result of the job of the same name and serves as its test.
CONFORMED_RAW_SQL = """
  SELECT *,
    CASE WHEN transaction_id IS NULL OR product_id IS NULL OR category IS NULL OR quantity IS NULL
              OR price IS NULL THEN 'null_field'
         WHEN length(transaction_id) > 50 OR length(product_id) > 50 OR length(category) > 100 THEN 'too_long'
         WHEN (lower(CAST(price AS VARCHAR)) LIKE '%nan%') OR isinf(price) OR cents IS NULL OR abs(cents) >= 100000000 THEN 'bad_price'
    END AS reason
  FROM (
    SELECT *, to_timestamp(epoch_us(publish_ts) // 1000000) AS ts,
           round(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)), 2) AS cents
    FROM (SELECT *, count(*) OVER (PARTITION BY partition, "offset") AS n_copies,
                 row_number() OVER (PARTITION BY partition, "offset") AS copy_no
          FROM raw_sales) r
    WHERE copy_no = 1) c
"""

_KEYED_RAW_SQL = f"""
  SELECT v.*, s.transaction_id IS NOT NULL AS stored,
         row_number() OVER (PARTITION BY v.transaction_id, v.ts, s.transaction_id IS NOT NULL
                            ORDER BY v.partition, v."offset") AS rn
  FROM ({CONFORMED_RAW_SQL}) v
  LEFT JOIN (SELECT DISTINCT transaction_id, "timestamp" FROM sales_transactions) s
    ON v.transaction_id = s.transaction_id AND v.ts = s."timestamp"
  WHERE v.reason IS NULL
"""

SALES_STAGING_LOAD_SQL = f"""
SELECT transaction_id, product_id, category, quantity, CAST(cents AS DECIMAL(10,2)) AS price, ts AS "timestamp"
FROM ({_KEYED_RAW_SQL}) k WHERE NOT stored AND rn = 1
"""

SALES_STAGING_REJECTS_SQL = f"""
SELECT partition, "offset", reason, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT partition, "offset", reason, n_copies AS n_rows FROM ({CONFORMED_RAW_SQL}) c WHERE reason IS NOT NULL
  UNION ALL
  SELECT partition, "offset", 'duplicate_key',
         n_copies - CASE WHEN NOT stored AND rn = 1 THEN 1 ELSE 0 END FROM ({_KEYED_RAW_SQL}) k) x
WHERE n_rows > 0
"""

_PUBLISHED_COLUMNS = """'sales-transactions' AS topic, transaction_id AS msg_key, transaction_id, product_id,
       category, quantity, price, "timestamp" """

SALES_INCREMENTAL_EXTRACT_SQL = f"""
SELECT {_PUBLISHED_COLUMNS} FROM sales_transactions
WHERE "timestamp" > TIMESTAMPTZ '2026-03-04 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-06 00:00:00+00'
"""

SALES_EXTRACT_POLLS_SQL = """
WITH RECURSIVE polls(k, cursor_us) AS (
  SELECT 0, CAST(0 AS BIGINT)
  UNION ALL
  SELECT k + 1, coalesce((SELECT max(epoch_us("timestamp")) FROM sales_transactions
                          WHERE epoch_us("timestamp") > cursor_us
                            AND epoch_us("timestamp") < epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')
                                + (k + 1) * 21600000000), cursor_us)
  FROM polls WHERE k < 29)
SELECT s.transaction_id, s."timestamp", CAST(p.k + 1 AS INTEGER) AS poll
FROM sales_transactions s JOIN polls p
  ON epoch_us(s."timestamp") > p.cursor_us
 AND epoch_us(s."timestamp") < epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + (p.k + 1) * 21600000000
WHERE p.k < 29
"""

SALES_EXTRACT_RESUME_SQL = f"""
SELECT {_PUBLISHED_COLUMNS} FROM sales_transactions
WHERE "timestamp" > coalesce((SELECT arg_max(cursor_ts, (committed_at, cursor_ts)) FROM connector_offsets
                              WHERE connector = 'sales-db-extract' AND cursor_ts IS NOT NULL),
                             TIMESTAMPTZ '1970-01-01 00:00:00+00')
"""

RAW_SALES_ARCHIVE_SQL = """
SELECT partition, "offset", publish_ts, msg_key, transaction_id, product_id, category, quantity, price,
       DATE '1970-01-01' + CAST(epoch_us(publish_ts) // 86400000000 AS INTEGER) AS publish_date
FROM (SELECT *, row_number() OVER (PARTITION BY partition, "offset") AS rn FROM raw_sales) r WHERE rn = 1
"""

RAW_SALES_FROM_LATEST_SQL = """
SELECT partition, "offset", publish_ts, msg_key, transaction_id, product_id, category, quantity, price
FROM (SELECT *, row_number() OVER (PARTITION BY partition, "offset") AS rn FROM raw_sales) r
WHERE rn = 1 AND "offset" >= coalesce(
  (SELECT max(b."offset") + 1 FROM raw_sales b
   WHERE b.partition = r.partition AND b.publish_ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'), 0)
"""

_DAY = """DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER)"""
_REV = "CAST(sum(quantity * price) AS DECIMAL(38,2))"

SALES_DAILY_CATEGORY_TOTALS_SQL = f"""
SELECT {_DAY} AS day, category, count(*) AS n_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {_REV} AS total_revenue
FROM sales_transactions GROUP BY ALL
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM (
  SELECT category, product_id, revenue,
         row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank
  FROM (SELECT category, product_id, {_REV} AS revenue FROM sales_transactions GROUP BY ALL) r) x
WHERE rank <= 5
"""

PRODUCT_CATEGORY_ROLLUP_SQL = f"""
SELECT category, product_id, count(*) AS n_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {_REV} AS total_revenue
FROM sales_transactions GROUP BY ROLLUP (category, product_id)
"""

TRANSACTION_ID_REUSE_SQL = """
SELECT transaction_id, count(*) AS n_rows, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM sales_transactions GROUP BY transaction_id HAVING count(*) > 1
"""

CATEGORY_VARIANTS_SQL = """
SELECT normalized, category, n_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY normalized) AS n FROM (
    SELECT category, count(*) AS n_rows,
           translate(regexp_replace(category, '^ +| +$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS normalized
    FROM sales_transactions GROUP BY category) s) x
WHERE n > 1
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT day, category, revenue, day_revenue,
       CASE WHEN day_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(day_revenue AS DOUBLE) END AS share
FROM (SELECT *, CAST(sum(revenue) OVER (PARTITION BY day) AS DECIMAL(38,2)) AS day_revenue
      FROM (SELECT {_DAY} AS day, category, {_REV} AS revenue FROM sales_transactions GROUP BY ALL) r) x
"""

HOURLY_CATEGORY_REVENUE_TREND_SQL = f"""
SELECT category, hour, revenue, lag(hour) OVER w AS prev_hour, lag(revenue) OVER w AS prev_revenue,
       CAST(revenue - lag(revenue) OVER w AS DECIMAL(38,2)) AS change
FROM (SELECT category, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour, {_REV} AS revenue
      FROM sales_transactions GROUP BY ALL) r
WINDOW w AS (PARTITION BY category ORDER BY hour)
"""

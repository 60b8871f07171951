"""The sales summary job and its audits, on the sales topic.

Quantity and revenue per category per one-minute window of message time, dropping
messages that arrive after their window's grace period. Revenue is summed exactly
in DECIMAL and converted to DOUBLE once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sales_topic as st
from ..operators.windows import GRACE_MS, WINDOW_MS, assign_window, mark_late, running_totals, windowed_totals
from ..functions.decimals import decimal_from_bytes
from ..functions.timeutil import epoch_ms, utc_date
from ..sources.delivery import Outlet, deliver_checked, from_offsets, next_offsets
from ..sources.tables import read_table

SUMMARY_COLUMNS = ["category", "window_start", "window_end", "total_quantity", "total_revenue"]


def prepare(messages: DataFrame) -> DataFrame:
    """Only the columns the summary needs, with the clock and the exact amount."""
    d = messages.select("partition", "offset", "publish_ts", "category", "quantity", "price")
    d = st.with_clock(d)
    d = st.with_price(d)
    return st.with_amount(d).drop("price", "price_dec")


def summarize(messages: DataFrame, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """Summary rows of a sales topic table (one per category and window with a kept message)."""
    marked = mark_late(prepare(messages), "clock_ms", window_ms, grace_ms)
    kept = marked.where(~F.col("late"))
    return windowed_totals(kept, ["category"]).select(*SUMMARY_COLUMNS)


def sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per category and one-minute window of publish time: total quantity and revenue.

    The rows are written to the summary topic, keyed by category.
    """
    messages = read_table(spark, base, "sales_messages")
    outlet = Outlet(spark, "sales_summary")
    outlet.deliver({"summary_topic": keyed_summaries(summarize(messages))}, next_offsets(messages))
    return outlet.read("summary_topic").select(*SUMMARY_COLUMNS)


def keyed_summaries(summaries: DataFrame) -> DataFrame:
    """Summary rows with their message key, the category."""
    return summaries.select(F.encode("category", "UTF-8").alias("key"), *SUMMARY_COLUMNS)


def sales_summary_changelog(spark: SparkSession, base: str) -> DataFrame:
    """After each kept message, the running totals of its category and window."""
    marked = mark_late(prepare(read_table(spark, base, "sales_messages")), "clock_ms")
    kept = marked.where(~F.col("late"))
    out = running_totals(kept, ["category"])
    return out.select("partition", "offset", *SUMMARY_COLUMNS)


def sales_late_messages(spark: SparkSession, base: str) -> DataFrame:
    """The messages the summary drops as later than the grace period, with the clock
    values that decided it."""
    d = read_table(spark, base, "sales_messages").select("partition", "offset", "category", "publish_ts")
    marked = mark_late(st.with_clock(d), "clock_ms")
    return marked.where("late").select("partition", "offset", "category", "clock_ms", "window_start", "stream_time")


def sales_minute_totals_by_sale_time(spark: SparkSession, base: str) -> DataFrame:
    """Per category and minute of the stored sale time, each stored sale counted once
    (the earliest message of each (transaction_id, timestamp) in log order)."""
    m = read_table(spark, base, "sales_messages").select(
        "partition", "offset", "transaction_id", "timestamp", "category", "quantity", "price")
    first = m.groupBy("transaction_id", "timestamp").agg(
        F.min(F.struct("partition", "offset", "category", "quantity", "price")).alias("m"))
    d = first.select(F.col("timestamp"), "m.category", "m.quantity", "m.price")
    d = st.with_amount(st.with_price(d))
    d = assign_window(d.withColumn("clock_ms", epoch_ms("timestamp")), "clock_ms")
    return windowed_totals(d, ["category"]).select(*SUMMARY_COLUMNS)


def sales_summary_corrections(spark: SparkSession, base: str) -> DataFrame:
    """The published summaries that late or re-published messages made wrong, and their right totals.

    Right is what counts each stored sale once, late or not, with its first message in log order.
    """
    messages = read_table(spark, base, "sales_messages")
    published = mark_late(prepare(messages), "clock_ms").where("not late")
    first = F.min(F.struct("partition", "offset", "publish_ts", "category", "quantity", "price")).alias("m")
    once = prepare(messages.groupBy("transaction_id", "timestamp").agg(first).select("m.*"))
    columns = ["category", "window_start", "window_end", "quantity", "amount"]
    both = published.select(F.lit(False).alias("right"), *columns).union(
        assign_window(once, "clock_ms").select(F.lit(True), *columns))

    def total(right: bool, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("right") == right, F.col(value))), F.lit(0))

    sums = both.groupBy("category", "window_start", "window_end").agg(
        total(False, "quantity").alias("published_quantity"), total(True, "quantity").alias("correct_quantity"),
        total(False, "amount").alias("published"), total(True, "amount").alias("correct"))
    wrong = sums.where("published_quantity <> correct_quantity or published <> correct")
    return wrong.select("category", "window_start", "window_end", "published_quantity", "correct_quantity",
                        F.col("published").cast("double").alias("published_revenue"), F.col("correct").cast("double").alias("correct_revenue"))


# DuckDB statements over tables registered under their own names; each states the
# result of the job of the same name and serves as its test.
_DECODED_SALES_SQL = """
  SELECT *,
    CASE WHEN octet_length(price) BETWEEN 1 AND 8 THEN
      CAST(('0x' || hex(price)) AS UBIGINT)::HUGEINT
      - CASE WHEN left(hex(price), 1) IN ('8','9','A','B','C','D','E','F')
             THEN (1::HUGEINT << (8 * octet_length(price))) ELSE 0 END
    END AS cents,
    epoch_us(publish_ts) // 1000 AS clock_ms
  FROM sales_messages
"""

SALES_SUMMARY_SQL = f"""
WITH d AS ({_DECODED_SALES_SQL}),
w AS (
  SELECT *, clock_ms - (clock_ms % 60000) AS window_start,
         max(clock_ms) OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time
  FROM d)
SELECT category, window_start, window_start + 60000 AS window_end,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(quantity AS HUGEINT) * CASE WHEN abs(cents) <= 9999999999 THEN cents END) / 100.0 AS DOUBLE)
         AS total_revenue
FROM w WHERE NOT (window_start + 60000 <= stream_time - 60000)
GROUP BY category, window_start
"""

SALES_LATE_MESSAGES_SQL = f"""
WITH d AS ({_DECODED_SALES_SQL}),
w AS (
  SELECT partition, "offset", category, clock_ms, clock_ms - (clock_ms % 60000) AS window_start,
         max(clock_ms) OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time
  FROM d)
SELECT partition, "offset", category, clock_ms, window_start, stream_time
FROM w WHERE window_start + 60000 <= stream_time - 60000
"""


# other jobs on the sales topic ---------------------------------------------

def sales_messages_typed(spark: SparkSession, base: str) -> DataFrame:
    """The sales topic with price bytes decoded to DECIMAL(10,2).

    Messages whose price cannot be decoded have a null price and go to the quarantine.
    """
    m = read_table(spark, base, "sales_messages")
    return deliver_checked(spark, "sales_messages_typed", m, lambda d: d.withColumn("price", decimal_from_bytes(F.col("price"))),
                           "price is null").select(*m.columns)


def sales_messages_validation(spark: SparkSession, base: str) -> DataFrame:
    """Sales messages tagged valid or with the first check they fail; the latter go to the quarantine."""
    m = read_table(spark, base, "sales_messages")
    return deliver_checked(spark, "sales_messages_validation", m, st.validate, "not valid").select(
        "partition", "offset", "valid", "reason")


REPLICA_COLUMNS = ["transaction_id", "timestamp", "product_id", "category", "quantity", "price", "partition", "offset"]


def upsert(replica: DataFrame | None, messages: DataFrame) -> DataFrame:
    """The replica rows of every day that ``messages`` have sales of, the latest message per key winning."""
    rows = st.with_price(messages, out="price").select(*REPLICA_COLUMNS).withColumn("day", utc_date("timestamp"))
    if replica is not None:
        rows = rows.union(replica.join(rows.select("day").distinct(), "day", "left_semi").select(rows.columns))
    rest = [c for c in REPLICA_COLUMNS[2:] if c not in ("partition", "offset")]
    last = F.max(F.struct("partition", "offset", *rest)).alias("m")
    return rows.groupBy("day", "transaction_id", "timestamp").agg(last).select("day", "transaction_id", "timestamp", "m.*")


def sales_replica_upsert(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """A replica of the stored sales, keyed by (transaction_id, timestamp), after merging the sales topic into it.

    The replica is kept by day, and a merge writes the days anew that it touches. Another run on
    the same ``folder`` merges only the messages that came since.
    """
    outlet = Outlet(spark, "sales_replica", folder)
    messages = read_table(spark, base, "sales_messages").where(from_offsets(outlet.offsets()))
    outlet.replace_days("replica", upsert(outlet.current_days("replica"), messages), next_offsets(messages))
    return outlet.current_days("replica").select(*REPLICA_COLUMNS)


def sales_republished_copies(spark: SparkSession, base: str) -> DataFrame:
    """Messages repeating an earlier message of the same partition with an equal payload."""
    payload = ["transaction_id", "timestamp", "product_id", "category", "quantity", "price"]
    m = read_table(spark, base, "sales_messages").select("partition", "offset", *payload)
    first = (m.groupBy("partition", *payload).agg(F.min("offset").alias("first_offset"))
              .select(*[F.col(c).alias(f"__f_{c}") for c in ("partition", *payload)], "first_offset"))
    cond = [F.col(c).eqNullSafe(F.col(f"__f_{c}")) for c in ("partition", *payload)]
    d = m.join(first, cond).where(F.col("offset") > F.col("first_offset"))
    return d.select("partition", "offset", "transaction_id", "first_offset")


def distinct_transactions_per_day_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of message time: messages (exact) and distinct transaction ids (HyperLogLog++)."""
    m = read_table(spark, base, "sales_messages")
    return m.groupBy(utc_date("publish_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.approx_count_distinct("transaction_id", rsd).alias("n_transactions"))


def product_heavy_hitters_approx(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all sales messages.

    Counts per product are exact (a partial aggregation, one row per product after
    the shuffle); the total is a single row, broadcast to the filter.
    """
    m = read_table(spark, base, "sales_messages").select("product_id")
    counts = m.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_messages"))
    total = m.agg(F.count(F.lit(1)).alias("__n"))
    d = counts.join(F.broadcast(total), how="inner")
    return d.where(F.col("n_messages") >= F.lit(share) * F.col("__n")).select("product_id", "n_messages")


_KEPT_SQL = f"""
  SELECT * FROM (
    SELECT *, clock_ms - (clock_ms % 60000) AS window_start,
           max(clock_ms) OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time,
           CASE WHEN abs(cents) <= 9999999999 THEN cents END AS p
    FROM ({_DECODED_SALES_SQL}) d) w
  WHERE NOT (window_start + 60000 <= stream_time - 60000)
"""

SALES_SUMMARY_CHANGELOG_SQL = f"""
SELECT partition, "offset", category, window_start, window_start + 60000 AS window_end,
  CAST(sum(quantity) OVER w AS BIGINT) AS total_quantity,
  CAST(sum(CAST(quantity AS HUGEINT) * p) OVER w / 100.0 AS DOUBLE) AS total_revenue
FROM ({_KEPT_SQL}) k
WINDOW w AS (PARTITION BY category, window_start ORDER BY partition, "offset" ROWS UNBOUNDED PRECEDING)
"""

SALES_MINUTE_TOTALS_BY_SALE_TIME_SQL = f"""
WITH d AS (SELECT *, CASE WHEN abs(cents) <= 9999999999 THEN cents END AS p,
                  epoch_us("timestamp") // 1000 AS sale_ms,
                  row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY partition, "offset") AS rn
           FROM ({_DECODED_SALES_SQL}) x)
SELECT category, sale_ms - (sale_ms % 60000) AS window_start, sale_ms - (sale_ms % 60000) + 60000 AS window_end,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(quantity AS HUGEINT) * p) / 100.0 AS DOUBLE) AS total_revenue
FROM d WHERE rn = 1 GROUP BY ALL
"""

SALES_MESSAGES_TYPED_SQL = f"""
SELECT partition, "offset", publish_ts, msg_key, transaction_id, product_id, category, quantity,
       CAST(CAST(CASE WHEN abs(cents) <= 9999999999 THEN cents END AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2))
         AS price, "timestamp"
FROM ({_DECODED_SALES_SQL}) d
"""

SALES_MESSAGES_VALIDATION_SQL = f"""
SELECT partition, "offset", reason IS NULL AS valid, reason FROM (
  SELECT partition, "offset",
    CASE WHEN p IS NULL THEN 'bad_price_bytes'
         WHEN category IS NULL OR category NOT IN ('fertilizers','seeds','pesticides','equipment','supplies','soil')
           THEN 'unknown_category'
         WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
         WHEN p <= 0 THEN 'bad_price' END AS reason
  FROM (SELECT *, CASE WHEN abs(cents) <= 9999999999 THEN cents END AS p FROM ({_DECODED_SALES_SQL}) d) x) y
"""

SALES_REPLICA_UPSERT_SQL = f"""
SELECT transaction_id, "timestamp", product_id, category, quantity,
       CAST(CAST(CASE WHEN abs(cents) <= 9999999999 THEN cents END AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2))
         AS price, partition, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY partition DESC, "offset" DESC)
        AS rn FROM ({_DECODED_SALES_SQL}) d) x
WHERE rn = 1
"""

SALES_REPUBLISHED_COPIES_SQL = """
SELECT partition, "offset", transaction_id, first_offset FROM (
  SELECT *, min("offset") OVER (PARTITION BY partition, transaction_id, "timestamp", product_id, category,
                                quantity, price) AS first_offset
  FROM sales_messages) x
WHERE "offset" > first_offset
"""

PRODUCT_HEAVY_HITTERS_APPROX_SQL = """
SELECT product_id, count(*) AS n_messages FROM sales_messages GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales_messages)
"""

SALES_SUMMARY_CORRECTIONS_SQL = f"""
WITH published AS (SELECT category, window_start, quantity, p FROM ({_KEPT_SQL}) k),
once AS (
  SELECT category, clock_ms - (clock_ms % 60000) AS window_start, quantity,
         CASE WHEN abs(cents) <= 9999999999 THEN cents END AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY partition, "offset") AS rn
        FROM ({_DECODED_SALES_SQL}) d) x
  WHERE rn = 1),
sums AS (
  SELECT category, window_start, sum(w * quantity) AS pq, sum(r * quantity) AS cq,
         coalesce(sum(w * CAST(quantity AS HUGEINT) * p), 0) AS pr, coalesce(sum(r * CAST(quantity AS HUGEINT) * p), 0) AS cr
  FROM (SELECT 1 AS w, 0 AS r, * FROM published UNION ALL SELECT 0, 1, * FROM once) b GROUP BY ALL)
SELECT category, window_start, window_start + 60000 AS window_end, CAST(pq AS BIGINT) AS published_quantity,
       CAST(cq AS BIGINT) AS correct_quantity, CAST(pr / 100.0 AS DOUBLE) AS published_revenue,
       CAST(cr / 100.0 AS DOUBLE) AS correct_revenue
FROM sums WHERE pq <> cq OR pr <> cr
"""

"""Jobs on the telemetry topic: alerting, validation, deduplication and per-sensor
statistics by reading time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeutil import (MS_PER_HOUR, epoch_ms, floor_to, utc_date_of_ms, utc_hour)
from ..operators import alerts as al
from ..operators import telemetry as tm
from ..operators.cooldown import after_pause
from ..operators.ordered import previous_value, running_max
from ..config import fresh_dir
from ..operators.lake import archive
from ..sources.delivery import Outlet, deliver_checked, from_offsets, next_offsets
from ..sources.tables import read_table
from .alert_store import alert_documents, alert_messages

ALERT_COLUMNS = ["partition", "offset", "sensor_id", "alert_type", "timestamp", "details"]
GAP_BUCKET_MS = 600_000


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def alert_rejects(telemetry: DataFrame) -> DataFrame:
    """Readings that cannot raise an alert (no sensor id or no reading time)."""
    return telemetry.where(~al.alertable(telemetry)).withColumn(
        "reason", F.when(F.col("sensor_id").isNull(), F.lit("null_sensor_id")).otherwise(F.lit("null_timestamp")))


def sensor_alerting(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Turns every telemetry message into zero, one or two threshold alerts and delivers them.

    Alerts go to the alert topic and, as documents, to the alert collection; readings that
    cannot be judged are set aside. Another run on the same ``folder`` handles new messages only.
    """
    outlet = Outlet(spark, "sensor_alerting", folder)
    new = readings(spark, base).where(from_offsets(outlet.offsets()))
    alerts = al.raise_alerts(new).select(*ALERT_COLUMNS).persist()
    outlet.deliver({"alert_topic": alert_messages(alerts), "alert_docs": alert_documents(alerts), "rejects": alert_rejects(new)},
                   next_offsets(new))
    alerts.unpersist()
    return outlet.read("alert_topic").select(*ALERT_COLUMNS)


def _alerts_without_text(spark: SparkSession, base: str) -> DataFrame:
    return al.raise_alerts(readings(spark, base), with_details=False)


def telemetry_validation(spark: SparkSession, base: str) -> DataFrame:
    """Each telemetry message tagged valid or with the first check it fails.

    Valid readings are passed on; the others go to the quarantine.
    """
    return deliver_checked(spark, "telemetry_validation", readings(spark, base), tm.validate, "not valid").select(
        "partition", "offset", "valid", "reason")


def telemetry_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry without redeliveries: the first message of each payload."""
    r = readings(spark, base)
    return tm.first_copies(r).select(*r.columns)


def sensor_latest_reading(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor id, its reading with the greatest reading time (ties: latest in the log)."""
    r = readings(spark, base).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    latest = F.max(F.struct("timestamp", "partition", "offset", "temperature", "humidity", "soil_fertility"))
    return r.groupBy("sensor_id").agg(latest.alias("r")).select(
        "sensor_id", "r.partition", "r.offset", "r.timestamp", "r.temperature", "r.humidity", "r.soil_fertility")


def sensor_hourly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and hour of reading time: count, min, max and mean of temperature
    and humidity (null and NaN ignored)."""
    r = readings(spark, base).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    t, h = tm.usable("temperature"), tm.usable("humidity")
    return (r.withColumn("hour_start", floor_to("timestamp", MS_PER_HOUR))
             .groupBy("sensor_id", "hour_start")
             .agg(F.count(F.lit(1)).alias("n_readings"),
                  F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
                  F.avg(t.cast("double")).alias("avg_temperature"),
                  F.min(h).alias("min_humidity"), F.max(h).alias("max_humidity"),
                  F.avg(h.cast("double")).alias("avg_humidity")))


def sensor_alert_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per sensor, hour of reading time and alert type."""
    a = _alerts_without_text(spark, base)
    return (a.withColumn("hour_start", floor_to("timestamp", MS_PER_HOUR))
             .groupBy("sensor_id", "hour_start", "alert_type").agg(F.count(F.lit(1)).alias("n_alerts")))


def top_alerting_sensors(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` sensors with the most alerts (ties by sensor id), ranked from 1."""
    counts = _alerts_without_text(spark, base).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_alerts"))
    top = counts.orderBy(F.desc("n_alerts"), F.asc("sensor_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_alerts"), F.asc("sensor_id")))
    return top.select(rank.alias("rank"), "sensor_id", "n_alerts")


def sensor_silence_gaps(spark: SparkSession, base: str, min_gap_ms: int = 600_000,
                        bucket_ms: int = GAP_BUCKET_MS) -> DataFrame:
    """Per sensor, stretches of reading time longer than ``min_gap_ms`` without a reading."""
    r = readings(spark, base).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    times = r.select("sensor_id", "timestamp").distinct()
    d = previous_value(times, ["sensor_id"], F.floor(F.col("timestamp") / bucket_ms), "timestamp", "prev")
    gaps = d.where(F.col("timestamp") - F.col("prev") > min_gap_ms)
    return gaps.select("sensor_id", F.col("prev").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                       (F.col("timestamp") - F.col("prev")).alias("gap_ms"))


def alert_episodes(spark: SparkSession, base: str, quiet_ms: int = 900_000,
                   bucket_ms: int = GAP_BUCKET_MS) -> DataFrame:
    """Per sensor and alert type, runs of alerts separated by more than ``quiet_ms``."""
    a = _alerts_without_text(spark, base)
    per_time = a.groupBy("sensor_id", "alert_type", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    keys = ["sensor_id", "alert_type"]
    bucket = F.floor(F.col("timestamp") / bucket_ms)
    d = previous_value(per_time, keys, bucket, "timestamp", "prev")
    d = d.withColumn("start_here", F.when(F.col("prev").isNull() | (F.col("timestamp") - F.col("prev") > quiet_ms),
                                          F.col("timestamp")))
    d = running_max(d, keys, bucket, "timestamp", "start_here", "episode_start")
    return (d.groupBy("sensor_id", "alert_type", "episode_start")
             .agg(F.max("timestamp").alias("episode_end"), F.sum("n").alias("n_alerts")))


def alert_cooldown_suppression(spark: SparkSession, base: str, pause_ms: int = 600_000) -> DataFrame:
    """Alerts without repetitions: per sensor and type, one at least ``pause_ms`` after the last one kept."""
    alerts = _alerts_without_text(spark, base)
    kept = after_pause(alerts, ["sensor_id", "alert_type"], "timestamp", ["partition", "offset"], pause_ms)
    return kept.select("partition", "offset", "alert_type", "sensor_id", "timestamp")


def telemetry_lag_by_hour(spark: SparkSession, base: str, late_ms: int = 60_000) -> DataFrame:
    """Per hour of message time: messages, and how many have no reading time, arrive
    more than ``late_ms`` after it, or arrive before it."""
    r = readings(spark, base)
    lag = epoch_ms("publish_ts") - F.col("timestamp")
    return (r.withColumn("lag_ms", lag).groupBy(utc_hour("publish_ts").alias("publish_hour"))
             .agg(F.count(F.lit(1)).alias("n_messages"),
                  F.count(F.when(F.col("timestamp").isNull(), 1)).alias("n_null_time"),
                  F.count(F.when(F.col("lag_ms") > late_ms, 1)).alias("n_late"),
                  F.count(F.when(F.col("lag_ms") < 0, 1)).alias("n_ahead"),
                  F.max("lag_ms").alias("max_lag_ms")))


def msg_key_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose key is missing or differs from the payload's sensor id."""
    r = readings(spark, base).where(F.col("sensor_id").isNotNull())
    kind = (F.when(F.col("msg_key").isNull(), F.lit("null_key"))
            .when(F.col("msg_key") != F.col("sensor_id"), F.lit("other_key")))
    return r.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "partition", "offset", "msg_key", "sensor_id", "kind")


def sensor_id_variants(spark: SparkSession, base: str) -> DataFrame:
    """Sensor ids written in more than one way, with the messages of each spelling."""
    r = readings(spark, base).where(F.col("sensor_id").isNotNull())
    spellings = (r.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_messages"))
                  .withColumn("normalized", tm.normalize_id(F.col("sensor_id"))))
    n_spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return spellings.withColumn("__n", n_spellings).where("__n > 1").select("normalized", "sensor_id", "n_messages")


def sliding_temperature_average(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute moving average of temperature per sensor, advancing every minute."""
    r = readings(spark, base).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    return tm.sliding_windows(r)


def temperature_zscore_anomalies(spark: SparkSession, base: str, limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` population standard deviations from their sensor's mean."""
    r = readings(spark, base).where(F.col("sensor_id").isNotNull())
    t = tm.usable("temperature").cast("double")
    stats = r.groupBy("sensor_id").agg(F.avg(t).alias("mean"), F.stddev_pop(t).alias("sd")).where("sd > 0")
    d = r.where(F.col("temperature").isNotNull() & ~F.isnan("temperature")).join(stats, "sensor_id")
    z = (F.col("temperature").cast("double") - F.col("mean")) / F.col("sd")
    return (d.where(F.abs(F.col("temperature").cast("double") - F.col("mean")) > limit * F.col("sd"))
             .select("partition", "offset", "sensor_id", "temperature", z.alias("z")))


def daily_alert_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per UTC day and type, with a subtotal per day and a grand total."""
    a = _alerts_without_text(spark, base).withColumn("day", utc_date_of_ms("timestamp"))
    return a.rollup("day", "alert_type").agg(F.count(F.lit(1)).alias("n_alerts"))


def sensor_daily_alert_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and UTC day: readings, readings raising any alert, and their share."""
    r = readings(spark, base).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    d = r.withColumn("day", utc_date_of_ms("timestamp")).withColumn("__fires", al.any_rule_fires())
    out = d.groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("n_readings"),
                                            F.count(F.when(F.col("__fires"), 1)).alias("n_alerting"))
    return out.withColumn("rate", F.col("n_alerting") / F.col("n_readings"))


def sensor_temperature_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of temperature per sensor (rank error
    at most 1/accuracy of the count; the sketches merge across partitions)."""
    r = readings(spark, base).where(F.col("sensor_id").isNotNull())
    t = tm.usable("temperature")
    q = F.percentile_approx(t, [0.5, 0.95], accuracy)
    return (r.where(t.isNotNull()).groupBy("sensor_id")
             .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
             .select("sensor_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def distinct_sensors_per_hour_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per hour of message time: messages (exact) and distinct sensor ids (HyperLogLog++)."""
    r = readings(spark, base)
    return r.groupBy(utc_hour("publish_ts").alias("publish_hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.approx_count_distinct("sensor_id", rsd).alias("n_sensors"))


def telemetry_lag_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of delivery delay per hour of message time."""
    r = readings(spark, base).where(F.col("timestamp").isNotNull())
    lag = epoch_ms("publish_ts") - F.col("timestamp")
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (r.groupBy(utc_hour("publish_ts").alias("publish_hour"))
             .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
             .select("publish_hour", "n_values", F.col("q")[0].alias("p50_lag_ms"),
                     F.col("q")[1].alias("p99_lag_ms")))


def telemetry_archive(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The telemetry topic landed once per message in a table partitioned by publish date.

    Another run on the same ``folder`` adds the messages that are not there yet.
    """
    r = readings(spark, base)
    return archive(r, folder or fresh_dir(spark, "telemetry_archive")).select(*r.columns, "publish_date")


# DuckDB statements over tables registered under their own names; each states the
# result of the job of the same name and serves as its test.

def _float_text_sql(x: str) -> str:
    """DuckDB text of a FLOAT in the layout of the alert messages (plain between 10^-3
    and 10^7, else d.dddE±x)."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    mant = f"split_part({s}, 'e', 1)"
    ip, fp = f"split_part({mant}, '.', 1)", f"split_part({mant}, '.', 2)"
    digits = f"rtrim(ltrim({ip} || {fp}, '0'), '0')"
    exp = (f"(CASE WHEN {s} LIKE '%e%' THEN CAST(split_part({s}, 'e', 2) AS INTEGER) + length({ip}) - 1 "
           f"WHEN {ip} <> '0' THEN length({ip}) - 1 "
           f"ELSE -(length({fp}) - length(ltrim({fp}, '0')) + 1) END)")
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || left({digits}, 1) || '.' || "
           f"coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || CAST({exp} AS VARCHAR)")
    return (f"(CASE WHEN abs({x}) >= 10000000 OR abs({x}) < 0.001 THEN {sci} "
            f"ELSE CAST({x} AS VARCHAR) END)")


_ALERTS_SQL = f"""
  SELECT partition, "offset", sensor_id, 'HIGH_TEMPERATURE' AS alert_type, "timestamp",
         'Temperatura superior a 35°C: ' || {_float_text_sql('temperature')} AS details
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature > 35 AND NOT (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%')
  UNION ALL
  SELECT partition, "offset", sensor_id, 'LOW_HUMIDITY', "timestamp",
         'Humedad inferior al 20%: ' || {_float_text_sql('humidity')}
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND humidity < 20 AND NOT (lower(CAST(humidity AS VARCHAR)) LIKE '%nan%')
"""

SENSOR_ALERTING_SQL = f"SELECT * FROM ({_ALERTS_SQL}) a"

_READ = """sensor_id IS NOT NULL AND "timestamp" IS NOT NULL"""
_HOUR_MS = """"timestamp" - ("timestamp" % 3600000)"""
_MS_DAY = """DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)"""
_PUB_HOUR = "to_timestamp((epoch_us(publish_ts) // 3600000000) * 3600)"
_LAG = """(epoch_us(publish_ts) // 1000 - "timestamp")"""

TELEMETRY_VALIDATION_SQL = """
SELECT partition, "offset", reason IS NULL AS valid, reason FROM (
  SELECT partition, "offset",
    CASE WHEN sensor_id IS NULL THEN 'null_sensor_id'
         WHEN NOT regexp_full_match(sensor_id, 'sensor_[0-9]{3}') THEN 'bad_sensor_id'
         WHEN "timestamp" IS NULL THEN 'null_timestamp'
         WHEN temperature IS NULL OR humidity IS NULL OR soil_fertility IS NULL THEN 'null_value'
         WHEN (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(humidity AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(soil_fertility AS VARCHAR)) LIKE '%nan%') THEN 'nan_value' END AS reason
  FROM sensor_readings) x
"""

TELEMETRY_DEDUP_SQL = """
SELECT partition, "offset", publish_ts, msg_key, sensor_id, "timestamp", temperature, humidity, soil_fertility
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, "timestamp", temperature, humidity, soil_fertility
                                   ORDER BY partition, "offset") AS rn FROM sensor_readings) x
WHERE rn = 1
"""

SENSOR_LATEST_READING_SQL = f"""
SELECT sensor_id, partition, "offset", "timestamp", temperature, humidity, soil_fertility
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp" DESC, partition DESC,
                                   "offset" DESC) AS rn
      FROM sensor_readings WHERE {_READ}) x
WHERE rn = 1
"""

SENSOR_HOURLY_STATS_SQL = f"""
SELECT sensor_id, {_HOUR_MS} AS hour_start, count(*) AS n_readings,
  min(CASE WHEN NOT (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%') THEN temperature END) AS min_temperature,
  max(CASE WHEN NOT (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%') THEN temperature END) AS max_temperature,
  avg(CASE WHEN NOT (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%') THEN CAST(temperature AS DOUBLE) END) AS avg_temperature,
  min(CASE WHEN NOT (lower(CAST(humidity AS VARCHAR)) LIKE '%nan%') THEN humidity END) AS min_humidity,
  max(CASE WHEN NOT (lower(CAST(humidity AS VARCHAR)) LIKE '%nan%') THEN humidity END) AS max_humidity,
  avg(CASE WHEN NOT (lower(CAST(humidity AS VARCHAR)) LIKE '%nan%') THEN CAST(humidity AS DOUBLE) END) AS avg_humidity
FROM sensor_readings WHERE {_READ} GROUP BY ALL
"""

SENSOR_ALERT_COUNTS_HOURLY_SQL = f"""
SELECT sensor_id, {_HOUR_MS} AS hour_start, alert_type, count(*) AS n_alerts FROM ({_ALERTS_SQL}) a GROUP BY ALL
"""

TOP_ALERTING_SENSORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_alerts DESC, sensor_id) AS INTEGER) AS rank, sensor_id, n_alerts
FROM (SELECT sensor_id, count(*) AS n_alerts FROM ({_ALERTS_SQL}) a GROUP BY sensor_id) c
ORDER BY n_alerts DESC, sensor_id LIMIT 10
"""

SENSOR_SILENCE_GAPS_SQL = f"""
SELECT sensor_id, prev AS gap_start, "timestamp" AS gap_end, "timestamp" - prev AS gap_ms FROM (
  SELECT sensor_id, "timestamp", lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS prev
  FROM (SELECT DISTINCT sensor_id, "timestamp" FROM sensor_readings WHERE {_READ}) d) x
WHERE "timestamp" - prev > 600000
"""

ALERT_EPISODES_SQL = f"""
WITH t AS (SELECT sensor_id, alert_type, "timestamp", count(*) AS n FROM ({_ALERTS_SQL}) a GROUP BY ALL),
s AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > 900000
                     THEN 1 ELSE 0 END AS is_start
      FROM t WINDOW w AS (PARTITION BY sensor_id, alert_type ORDER BY "timestamp")),
e AS (SELECT *, sum(is_start) OVER (PARTITION BY sensor_id, alert_type ORDER BY "timestamp"
                                    ROWS UNBOUNDED PRECEDING) AS ep FROM s)
SELECT sensor_id, alert_type, min("timestamp") AS episode_start, max("timestamp") AS episode_end,
       CAST(sum(n) AS BIGINT) AS n_alerts
FROM e GROUP BY sensor_id, alert_type, ep
"""

TELEMETRY_LAG_BY_HOUR_SQL = f"""
SELECT {_PUB_HOUR} AS publish_hour, count(*) AS n_messages,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS n_null_time,
       count(*) FILTER (WHERE {_LAG} > 60000) AS n_late,
       count(*) FILTER (WHERE {_LAG} < 0) AS n_ahead,
       max({_LAG}) AS max_lag_ms
FROM sensor_readings GROUP BY ALL
"""

MSG_KEY_MISMATCH_SQL = """
SELECT partition, "offset", msg_key, sensor_id,
       CASE WHEN msg_key IS NULL THEN 'null_key' ELSE 'other_key' END AS kind
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND (msg_key IS NULL OR msg_key <> sensor_id)
"""

SENSOR_ID_VARIANTS_SQL = """
SELECT normalized, sensor_id, n_messages FROM (
  SELECT *, count(*) OVER (PARTITION BY normalized) AS n FROM (
    SELECT sensor_id, count(*) AS n_messages,
           translate(regexp_replace(sensor_id, '^[ \\t]+|[ \\t]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS normalized
    FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id) s) x
WHERE n > 1
"""

SLIDING_TEMPERATURE_AVERAGE_SQL = f"""
SELECT sensor_id, window_start, window_start + 300000 AS window_end, count(*) AS n_readings,
       avg(CASE WHEN NOT (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%') THEN CAST(temperature AS DOUBLE) END) AS avg_temperature
FROM (SELECT sensor_id, temperature,
             unnest(generate_series("timestamp" - ("timestamp" % 60000) - 240000,
                                    "timestamp" - ("timestamp" % 60000), 60000)) AS window_start
      FROM sensor_readings WHERE {_READ}) x
GROUP BY ALL
"""

TEMPERATURE_ZSCORE_ANOMALIES_SQL = """
WITH s AS (SELECT sensor_id, avg(CAST(temperature AS DOUBLE)) AS mean, stddev_pop(CAST(temperature AS DOUBLE)) AS sd
           FROM sensor_readings WHERE sensor_id IS NOT NULL AND NOT (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%') GROUP BY sensor_id)
SELECT r.partition, r."offset", r.sensor_id, r.temperature, (CAST(r.temperature AS DOUBLE) - s.mean) / s.sd AS z
FROM sensor_readings r JOIN s ON r.sensor_id = s.sensor_id
WHERE s.sd > 0 AND NOT (lower(CAST(r.temperature AS VARCHAR)) LIKE '%nan%') AND abs(CAST(r.temperature AS DOUBLE) - s.mean) > 3 * s.sd
"""

DAILY_ALERT_ROLLUP_SQL = f"""
SELECT {_MS_DAY} AS day, alert_type, count(*) AS n_alerts FROM ({_ALERTS_SQL}) a
GROUP BY ROLLUP ({_MS_DAY}, alert_type)
"""

SENSOR_DAILY_ALERT_RATE_SQL = f"""
SELECT sensor_id, {_MS_DAY} AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE (temperature > 35 AND NOT (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%'))
                           OR (humidity < 20 AND NOT (lower(CAST(humidity AS VARCHAR)) LIKE '%nan%'))) AS n_alerting,
       count(*) FILTER (WHERE (temperature > 35 AND NOT (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%'))
                           OR (humidity < 20 AND NOT (lower(CAST(humidity AS VARCHAR)) LIKE '%nan%'))) / count(*) AS rate
FROM sensor_readings WHERE {_READ} GROUP BY ALL
"""

TELEMETRY_ARCHIVE_SQL = """
SELECT *, DATE '1970-01-01' + CAST(epoch_us(publish_ts) // 86400000000 AS INTEGER) AS publish_date
FROM sensor_readings
"""

SENSOR_MINUTE_AVERAGES_SQL = f"""
WITH e AS (
  SELECT *, "timestamp" - ("timestamp" % 60000) AS window_start FROM sensor_readings
  WHERE {_READ} AND "timestamp" >= epoch_us(publish_ts) // 1000 - 86400000
    AND "timestamp" <= epoch_us(publish_ts) // 1000 + 300000),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS st
      FROM e)
SELECT sensor_id, window_start, window_start + 60000 AS window_end, count(*) AS n_readings,
       avg(CASE WHEN NOT (lower(CAST(temperature AS VARCHAR)) LIKE '%nan%') THEN CAST(temperature AS DOUBLE) END)
         AS avg_temperature
FROM w WHERE NOT (window_start + 60000 <= st - 60000) GROUP BY ALL
"""

TELEMETRY_DEDUP_STREAM_SQL = """
SELECT partition, "offset", publish_ts, msg_key, sensor_id, "timestamp", temperature, humidity, soil_fertility
FROM (SELECT *, max(epoch_us(publish_ts) // 1000) OVER (
        PARTITION BY partition, sensor_id, "timestamp", temperature, humidity, soil_fertility
        ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ms
      FROM sensor_readings) x
WHERE prev_ms IS NULL OR prev_ms < epoch_us(publish_ts) // 1000 - 600000
"""

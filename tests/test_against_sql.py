"""Every query that has a DuckDB statement returns exactly the statement's rows, on
the regular tables and on the small tables with nulls, repeated rows and keys."""

import os

import pytest

from agrostream.plans import alert_store, frames, sales_store, sales_summary, sensors
from agrostream.streaming import jobs as streams

from util import duck_rows, sorted_rows

CASES = {
    "sales_summary": (sales_summary.sales_summary, sales_summary.SALES_SUMMARY_SQL),
    "sales_summary_changelog": (sales_summary.sales_summary_changelog, sales_summary.SALES_SUMMARY_CHANGELOG_SQL),
    "sales_summary_corrections": (sales_summary.sales_summary_corrections, sales_summary.SALES_SUMMARY_CORRECTIONS_SQL),
    "sales_late_messages": (sales_summary.sales_late_messages, sales_summary.SALES_LATE_MESSAGES_SQL),
    "sales_minute_totals_by_sale_time": (sales_summary.sales_minute_totals_by_sale_time,
                                         sales_summary.SALES_MINUTE_TOTALS_BY_SALE_TIME_SQL),
    "sales_messages_typed": (sales_summary.sales_messages_typed, sales_summary.SALES_MESSAGES_TYPED_SQL),
    "sales_messages_validation": (sales_summary.sales_messages_validation,
                                  sales_summary.SALES_MESSAGES_VALIDATION_SQL),
    "sales_replica_upsert": (sales_summary.sales_replica_upsert, sales_summary.SALES_REPLICA_UPSERT_SQL),
    "sales_republished_copies": (sales_summary.sales_republished_copies, sales_summary.SALES_REPUBLISHED_COPIES_SQL),
    "product_heavy_hitters_approx": (sales_summary.product_heavy_hitters_approx,
                                     sales_summary.PRODUCT_HEAVY_HITTERS_APPROX_SQL),
    "sales_staging_load": (sales_store.sales_staging_load, sales_store.SALES_STAGING_LOAD_SQL),
    "sales_staging_rejects": (sales_store.sales_staging_rejects, sales_store.SALES_STAGING_REJECTS_SQL),
    "sales_incremental_extract": (sales_store.sales_incremental_extract, sales_store.SALES_INCREMENTAL_EXTRACT_SQL),
    "sales_extract_polls": (sales_store.sales_extract_polls, sales_store.SALES_EXTRACT_POLLS_SQL),
    "sales_extract_resume": (sales_store.sales_extract_resume, sales_store.SALES_EXTRACT_RESUME_SQL),
    "raw_sales_archive": (sales_store.raw_sales_archive, sales_store.RAW_SALES_ARCHIVE_SQL),
    "raw_sales_from_latest": (sales_store.raw_sales_from_latest, sales_store.RAW_SALES_FROM_LATEST_SQL),
    "sales_daily_category_totals": (sales_store.sales_daily_category_totals,
                                    sales_store.SALES_DAILY_CATEGORY_TOTALS_SQL),
    "top_products_by_revenue": (sales_store.top_products_by_revenue, sales_store.TOP_PRODUCTS_BY_REVENUE_SQL),
    "product_category_rollup": (sales_store.product_category_rollup, sales_store.PRODUCT_CATEGORY_ROLLUP_SQL),
    "transaction_id_reuse": (sales_store.transaction_id_reuse, sales_store.TRANSACTION_ID_REUSE_SQL),
    "category_variants": (sales_store.category_variants, sales_store.CATEGORY_VARIANTS_SQL),
    "category_revenue_share": (sales_store.category_revenue_share, sales_store.CATEGORY_REVENUE_SHARE_SQL),
    "hourly_category_revenue_trend": (sales_store.hourly_category_revenue_trend,
                                      sales_store.HOURLY_CATEGORY_REVENUE_TREND_SQL),
    "sensor_alerting": (sensors.sensor_alerting, sensors.SENSOR_ALERTING_SQL),
    "telemetry_validation": (sensors.telemetry_validation, sensors.TELEMETRY_VALIDATION_SQL),
    "telemetry_dedup": (sensors.telemetry_dedup, sensors.TELEMETRY_DEDUP_SQL),
    "sensor_latest_reading": (sensors.sensor_latest_reading, sensors.SENSOR_LATEST_READING_SQL),
    "sensor_hourly_stats": (sensors.sensor_hourly_stats, sensors.SENSOR_HOURLY_STATS_SQL),
    "sensor_alert_counts_hourly": (sensors.sensor_alert_counts_hourly, sensors.SENSOR_ALERT_COUNTS_HOURLY_SQL),
    "top_alerting_sensors": (sensors.top_alerting_sensors, sensors.TOP_ALERTING_SENSORS_SQL),
    "sensor_silence_gaps": (sensors.sensor_silence_gaps, sensors.SENSOR_SILENCE_GAPS_SQL),
    "alert_episodes": (sensors.alert_episodes, sensors.ALERT_EPISODES_SQL),
    "telemetry_lag_by_hour": (sensors.telemetry_lag_by_hour, sensors.TELEMETRY_LAG_BY_HOUR_SQL),
    "msg_key_mismatch": (sensors.msg_key_mismatch, sensors.MSG_KEY_MISMATCH_SQL),
    "sensor_id_variants": (sensors.sensor_id_variants, sensors.SENSOR_ID_VARIANTS_SQL),
    "sliding_temperature_average": (sensors.sliding_temperature_average, sensors.SLIDING_TEMPERATURE_AVERAGE_SQL),
    "temperature_zscore_anomalies": (sensors.temperature_zscore_anomalies, sensors.TEMPERATURE_ZSCORE_ANOMALIES_SQL),
    "daily_alert_rollup": (sensors.daily_alert_rollup, sensors.DAILY_ALERT_ROLLUP_SQL),
    "sensor_daily_alert_rate": (sensors.sensor_daily_alert_rate, sensors.SENSOR_DAILY_ALERT_RATE_SQL),
    "telemetry_archive": (sensors.telemetry_archive, sensors.TELEMETRY_ARCHIVE_SQL),
    "frame_roundtrip": (frames.frame_roundtrip, frames.FRAME_ROUNDTRIP_SQL),
    "telemetry_compaction": (frames.telemetry_compaction, frames.TELEMETRY_COMPACTION_SQL),
    "alert_sink_resume": (alert_store.alert_sink_resume, alert_store.ALERT_SINK_RESUME_SQL),
    "alert_events_validation": (alert_store.alert_events_validation, alert_store.ALERT_EVENTS_VALIDATION_SQL),
    "alert_count": (alert_store.alert_count, alert_store.ALERT_COUNT_SQL),
    "alert_reconciliation": (alert_store.alert_reconciliation, alert_store.ALERT_RECONCILIATION_SQL),
    "alert_doc_gaps": (alert_store.alert_doc_gaps, alert_store.ALERT_DOC_GAPS_SQL),
    "alert_docs_dedup": (alert_store.alert_docs_dedup, alert_store.ALERT_DOCS_DEDUP_SQL),
    "latest_alerts": (alert_store.latest_alerts, alert_store.LATEST_ALERTS_SQL),
    "consumer_lag": (alert_store.consumer_lag, alert_store.CONSUMER_LAG_SQL),
    "sensor_alerting_stream": (streams.sensor_alerting_stream, sensors.SENSOR_ALERTING_SQL),
    "sales_summary_stream": (streams.sales_summary_stream, sales_summary.SALES_SUMMARY_SQL),
    "sales_staging_stream": (streams.sales_staging_stream, sales_store.SALES_STAGING_LOAD_SQL),
    "sensor_minute_averages_stream": (streams.sensor_minute_averages_stream, sensors.SENSOR_MINUTE_AVERAGES_SQL),
    "telemetry_dedup_stream": (streams.telemetry_dedup_stream, sensors.TELEMETRY_DEDUP_STREAM_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    fn, sql = CASES[name]
    df = fn(spark, base)
    expected, columns = duck_rows(base, sql)
    assert df.columns == columns
    assert sorted_rows(df.collect()) == sorted_rows(expected)

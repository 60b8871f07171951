"""Summaries as messages, and the comparison of both sales topics."""

import os

import pytest
from pyspark.sql import functions as F

from agrostream.functions import avro
from agrostream.plans import sales_flow, sales_summary
from agrostream.sources.tables import read_table

from util import duck_rows, sorted_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_matches_statement(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = sales_flow.sales_flow_reconciliation(spark, base)
    expected, columns = duck_rows(base, sales_flow.SALES_FLOW_RECONCILIATION_SQL)
    assert got.columns == columns
    assert sorted_rows(got.collect()) == sorted_rows(expected)


def test_revenue_keeps_its_bits_in_any_order(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    results = set()
    for parts in (1, 13):
        for name in ("raw_sales", "sales_messages"):
            table = read_table(spark, base, name)
            table.repartition(parts, F.rand(parts)).write.parquet(str(tmp_path / str(parts) / f"{name}.parquet"))
        rows = sales_flow.sales_flow_reconciliation(spark, str(tmp_path / str(parts))).collect()
        results.add(frozenset((r.day, r.category, r.raw_revenue.hex(), r.published_revenue.hex()) for r in rows))
    assert len(results) == 1


def test_whole_flow_matches_statement(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    expected, columns = duck_rows(base, sales_flow.RAW_SALES_TO_SUMMARY_SQL)
    got = sales_flow.raw_sales_to_summary(spark, base)
    assert got.columns == columns
    assert sorted_rows(got.collect()) == sorted_rows(expected)


def test_prices_of_every_kind_agree(spark):
    df = spark.createDataFrame([(2,)], "i int")
    kinds = {"int": F.lit(2), "float": F.lit(2.0).cast("float"), "decimal": F.lit(2).cast("decimal(10,2)"), "bytes": F.unhex(F.lit("00C8"))}
    for price in kinds.values():
        priced = df.withColumn("price", price)
        assert priced.select(sales_flow.price_value(priced)).first()[0] == 2.0
    with pytest.raises(TypeError):
        sales_flow.price_value(df.withColumn("price", F.lit("2")))


def test_summary_message_bytes(spark):
    row = spark.createDataFrame([("soil", 2, 1.5, 60000, 120000)],
                                "category string, total_quantity long, total_revenue double, window_start long, window_end long")
    framed = avro.encode_record(row, sales_flow.SUMMARY_FIELDS, sales_flow.SUMMARY_SCHEMA_ID, "value")
    assert framed.first().value.hex().upper() == "000000002B08736F696C04000000000000F83FC0A90780D30E"


def test_summary_messages_hold_the_summary(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    topic = sales_flow.sales_summary_messages(spark, base).withColumnRenamed("window_start", "start")
    names = sales_summary.SUMMARY_COLUMNS
    back = avro.decode_frames(topic, "value", {sales_flow.SUMMARY_SCHEMA_ID: sales_flow.SUMMARY_FIELDS}, names)
    assert back.where("error is not null or start <> window_start or cast(key as string) <> category").count() == 0
    assert sorted_rows(back.select(*names).collect()) == sorted_rows(sales_summary.sales_summary(spark, base).collect())

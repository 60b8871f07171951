"""Records of any schema: bytes worked out by hand, round trips, schema changes and damaged messages."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agrostream.functions import records
from agrostream.functions.decimals import decimal_from_bytes
from agrostream.plans import frames, sales_summary
from agrostream.sources.tables import read_table

from util import sorted_rows


def schema(**fields):
    return json.dumps({"type": "record", "name": "Row", "fields": [{"name": n, "type": t} for n, t in fields.items()]})


CENTS = {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2}
MILLIS = {"type": "long", "logicalType": "timestamp-millis"}
MARK = {"type": "enum", "name": "Mark", "symbols": ["LOW", "HIGH"]}
#: Field type, column type, value, and the bytes that the value must have.
BY_HAND = [
    ("int", "int", -3, "05"), ("long", "bigint", 1000, "D00F"), ("float", "float", 19.5, "00009C41"), ("double", "double", -0.5, "000000000000E0BF"),
    ("boolean", "boolean", True, "01"), ("string", "string", "\u00e9a", "06C3A961"), ("bytes", "binary", b"\x00\xff", "0400FF"),
    (CENTS, "decimal(10,2)", Decimal("19.99"), "0407CF"), (CENTS, "decimal(10,2)", Decimal("-0.01"), "02FF"),
    (CENTS, "decimal(10,2)", Decimal("1.28"), "040080"), (CENTS, "decimal(10,2)", Decimal("-1.28"), "0280"), (CENTS, "decimal(10,2)", Decimal(0), "0200"),
    ({"type": "fixed", "name": "Two", "size": 2}, "binary", b"ab", "6162"),
    ({"type": "fixed", "name": "Wide", "size": 4, "logicalType": "decimal", "precision": 9, "scale": 1}, "decimal(9,1)", Decimal("-0.2"), "FFFFFFFE"),
    (MILLIS, "timestamp", dt.datetime(1970, 1, 1, 0, 0, 1), "D00F"), ({"type": "int", "logicalType": "date"}, "date", dt.date(1969, 12, 31), "01"),
    (MARK, "string", "HIGH", "02"), (["null", "string"], "string", None, "00"), (["null", "string"], "string", "a", "020261"), (["int", "null"], "int", 2, "0004"),
    ({"type": "array", "items": "int"}, "array<int>", [1, 2, 3], "0602040600"), ({"type": "array", "items": "int"}, "array<int>", [], "00"),
    ({"type": "map", "values": "int"}, "map<string,int>", {"a": 1}, "0202610200"),
    ({"type": "record", "name": "In", "fields": [{"name": "x", "type": "int"}, {"name": "m", "type": ["null", MARK]}]}, "struct<x:int,m:string>",
     (7, "LOW"), "0E0200"),
]


def test_bytes_by_hand(spark):
    names = [f"f{i}" for i in range(len(BY_HAND))]
    kinds = []
    for i, (kind, *_) in enumerate(BY_HAND):  # a name may be defined once in a schema
        text = json.dumps(kind)
        kinds.append(json.loads(text.replace('"Mark"', f'"Mark{i}"')))
    layout = schema(**dict(zip(names, kinds)))
    columns = ", ".join(f"{n} {c}" for n, (_, c, _, _) in zip(names, BY_HAND))
    rows = spark.createDataFrame([tuple(v for _, _, v, _ in BY_HAND)] * 2, columns)
    framed = records.encode_messages(rows, layout, 42)
    assert {bytes(r.value).hex().upper() for r in framed.select("value").collect()} == {"000000002A" + "".join(h for *_, h in BY_HAND)}
    assert records.spark_schema(layout).simpleString() == rows.schema.simpleString()
    back = records.decode_messages(framed.select("value"), {42: layout}, columns)
    assert back.where("error is null and schema_id = 42").select(*names).collect() == rows.collect()


def test_readers_find_fields_by_name(spark):
    old = schema(a="int", gone={"type": "array", "items": ["null", "string"]}, price=CENTS)
    new = schema(extra="string", price="double", b=["null", "long"], a="long")
    first = records.encode_messages(spark.createDataFrame([(1, ["x", None], Decimal("2.50"))], "a int, gone array<string>, price decimal(10,2)"), old, 1)
    second = records.encode_messages(spark.createDataFrame([("e", 0.1, None, 5)], "extra string, price double, b long, a long"), new, 2)
    both = first.select("value").union(second.select("value"))
    got = records.decode_messages(both, {1: old, 2: new}, "b long, a long, price double, c string", defaults={"b": 9, "c": "none"})
    assert {tuple(r)[1:] for r in got.collect()} == {(1, 9, 1, 2.5, "none", None), (2, None, 5, 0.1, "none", None)}
    with pytest.raises(TypeError):
        records.decode_messages(both, {1: old}, "a string")
    with pytest.raises(ValueError):
        records.compile_schema({"type": "record", "name": "Tree", "fields": [{"name": "next", "type": ["null", "Tree"]}]})


def test_blocks_with_a_size_and_mixed_unions(spark):
    layout = schema(a={"type": "array", "items": "int"}, u=["null", "string", "long"])
    data = ["0000000007" + h for h in ("03040204" + "0206" + "00" + "0406", "00" + "020278", "00" + "00", "00" + "06", "7F" + "00")]
    frames = spark.createDataFrame([(i, bytearray.fromhex(h)) for i, h in enumerate(data)], "i int, value binary")
    got = {r.i: (r.a, r.u and tuple(r.u), r.error) for r in records.decode_messages(frames, {7: layout}, records.spark_schema(layout)).collect()}
    assert got == {0: ([1, 2, 3], (None, 3), None), 1: ([], ("x", None), None), 2: ([], None, None), 3: (None, None, "corrupt"), 4: (None, None, "corrupt")}


def test_damaged_messages(spark):
    layout = schema(s="string", n="int")
    data = [None, b"", b"\x01", b"\0\0", b"\0\0\0\0\x09\x02a\x02", b"\0\0\0\0\x01\x02a\x02", b"\0\0\0\0\x01\x02a", b"\0\0\0\0\x01\x02a\x02\x00",
            b"\0\0\0\0\x01\x02\xff\x02", b"\0\0\0\0\x01\x02a\x80\x80\x80\x80\x80\x01"]
    frames = spark.createDataFrame([(i, v and bytearray(v) if v != b"" else bytearray()) for i, v in enumerate(data)], "i int, value binary")
    got = {r.i: r.error for r in records.decode_messages(frames, {1: layout}, "n int").collect()}
    assert [got[i] for i in range(len(data))] == [
        "tombstone", "bad_magic", "bad_magic", "corrupt", "unknown_schema", None, "corrupt", "corrupt", "corrupt", "corrupt"]
    assert records.decode_messages(frames.limit(0), {1: layout}, "n int").count() == 0


def test_framed_telemetry_becomes_framed_alerts(spark, tmp_path):
    """A reading that was made up for the test, and one that cannot be decoded."""
    reading = schema(sensor_id="string", timestamp="long", temperature="float", humidity="float", soil_fertility="float")
    rows = spark.createDataFrame([(0, 5, "s1", 1000, 20.0, 19.5, 50.0)],
                                 "partition int, offset long, sensor_id string, timestamp long, temperature float, humidity float, soil_fertility float")
    framed = records.encode_messages(rows, reading, 1).select("partition", "offset", "value")
    framed.union(framed.select("partition", F.lit(6), F.lit(b"x"))).write.parquet(str(tmp_path / "telemetry_frames.parquet"))
    got = frames.telemetry_to_alert_messages(spark, str(tmp_path)).collect()
    assert [(r.offset, r.alert_type, bytes(r.key), bytes(r.value).hex().upper()) for r in got] == [(5, "LOW_HUMIDITY", b"s1", (
        "000000002A047331184C4F575F48554D4944495459D00F3A48756D6564616420696E666572696F7220616C203230253A2031392E35"))]


def test_the_summary_of_a_framed_topic(spark, data_dir):
    """Prices come back as doubles, whose totals are exact all the same."""
    messages = read_table(spark, os.path.join(data_dir, "odd"), "sales_messages")
    sale = schema(source="string", timestamp=MILLIS, price=["null", CENTS], quantity="int", category="string", transaction_id="string")
    rows = messages.withColumn("price", decimal_from_bytes("price")).withColumn("source", F.lit("x"))
    topic = records.encode_messages(rows, sale, 60).select("partition", "offset", "publish_ts", "value")
    got = sales_summary.summarize(frames.decode_sales(topic, {60: sale}))
    assert sorted_rows(got.collect()) == sorted_rows(sales_summary.summarize(messages).collect())

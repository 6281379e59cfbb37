"""CSV loads, stamping, rebasing, publishing and derived order fields on
small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from kurano.operators import history, staging
from kurano.sinks import publish
from kurano.sources import csv


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_typed_csv_load_and_text_scan(spark):
    path = _write('id,name,ordered_at\n1,"Tanaka, Ken",2024-01-02 03:04:05\n2,"quote \\" inside",2024-01-03 00:00:00\n')
    schema = StructType([StructField("id", LongType()), StructField("name", StringType()),
                         StructField("ordered_at", TimestampType())])
    rows = csv.read_typed_csv(spark, path, schema).orderBy("id").collect()
    assert rows[0]["name"] == "Tanaka, Ken" and rows[1]["name"] == 'quote " inside'
    assert rows[0]["ordered_at"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    text = csv.scan_csv_as_text(spark, path, ["id", "name", "ordered_at"])
    assert {f.dataType for f in text.schema.fields} == {StringType()}
    bad = _write("id,name,ordered_at\nx,a,2024-01-01 00:00:00\n")
    with pytest.raises(Exception):
        csv.read_typed_csv(spark, bad, schema).collect()


def test_stamp_load_time(spark):
    df = spark.createDataFrame([(1, "2019-09-01T10:00:00", "x")], "id long, ordered_at string, extra string")
    out = csv.stamp_load_time(df, ["id", "ordered_at"], 1_700_000_000_000)
    assert out.columns == ["id", "ordered_at", "loaded_at"]
    assert out.first()["loaded_at"] == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_publish_keeps_comments(spark):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    path = tempfile.mkdtemp(prefix="pub-") + "/t"
    publish.publish_table(df, path, {"name": "customer name as registered"})
    back = spark.read.parquet(path)
    assert back.schema["name"].metadata.get("comment") == "customer name as registered"


def test_derived_fields_and_flags(spark):
    orders = spark.createDataFrame([(123, dt.date(2024, 3, 5), D("100.00"), D("10.00"), None)],
                                   "order_id long, order_date date, subtotal decimal(10,2), tax_amount decimal(10,2), "
                                   "shipping_fee decimal(8,2)")
    row = staging.derived_order_fields(orders).first()
    assert row["computed_order_number"] == "ORD-20240305-000123" and row["computed_total"] is None
    types = spark.createDataFrame([("jaffle",), ("beverage",), (None,)], "type string")
    food, drink = staging.type_flags(F.col("type"))
    assert [tuple(r) for r in types.select(food, drink).collect()] == [(True, False), (False, True), (False, False)]


def test_schema_evolution_adds_without_backfill(spark):
    old = spark.createDataFrame([(1, 10)], "order_id long, total long")
    new = spark.createDataFrame([(2, 20, 5)], "order_id long, total long, coupon long")
    out = {r["order_id"]: r["coupon"] for r in history.evolve_union(old, new).collect()}
    assert out == {1: None, 2: 5}


def test_landed_versions_and_quarantine(spark):
    from kurano.sources.landed import LANDED_SCHEMA, split_landed

    # made-up feed rows: a repeat, a later correction, a tie, and bad values
    base = ["1", "10", "2024-01-01T00:00:00Z", "st-1", "100", "8", "108", None, 1, "f1.csv", 1000]
    rows = [
        base, list(base),
        ["2", "11", "2024-01-01 09:00:00+09:00", "st-1", "50", "4", "54", None, 1, "f1.csv", 1000],
        ["2", "11", "2024-01-01 09:00:00+09:00", "st-1", "55", "4", "59", None, 2, "f2.csv", 2000],
        ["3", "12", "2024-01-02T00:00:00.5", "st-2", "10", "1", "11", "", 4, "f4.csv", 4000],
        ["3", "12", "2024-01-02T00:00:00.5", "st-2", "12", "1", "13", "", 4, "f4.csv", 4000],
        ["4", "13", "not recorded", "st-2", "10", "1", "11", None, 1, "f1.csv", 1000],
        ["5", "", "2024-01-02T00:00:00", "st-2", "10", "1", "11", None, 1, "f1.csv", 1000],
        ["6", "14", "2024-01-02T00:00:00", "st-2", "12O0", "1", "11", None, 1, "f1.csv", 1000],
        [" 7 ", "15", "2024-01-03T00:00:00.123456789-05:30", "st-2", " -3 ", "0", "-3", "2", 4, "f4.csv", 4000],
    ]
    raw = spark.createDataFrame([tuple(r) for r in rows], LANDED_SCHEMA)
    kept, bad = split_landed(raw)
    got = {r["order_id"]: r for r in kept.collect()}
    assert sorted(got) == [1, 2, 7]
    assert got[2]["subtotal"] == 55 and got[2]["ordered_at"] == dt.datetime(2024, 1, 1, 0, 0)
    assert got[7]["ordered_at"] == dt.datetime(2024, 1, 3, 5, 30, 0, 123456) and got[7]["coupon_discount"] == 2
    assert got[7]["subtotal"] == -3
    reasons = sorted((r["id"], r["reason"]) for r in bad.collect())
    assert reasons == [("3", "conflicting_versions"), ("3", "conflicting_versions"), ("4", "bad_ordered_at"),
                       ("5", "bad_customer"), ("6", "bad_subtotal")]

"""Streams give the same result as their batch counterparts, across a
restart and a redelivered file."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kurano.plans import feed_jobs
from kurano.plans.shop import Shop
from kurano.sources.landed import TYPED_COLUMNS
from kurano.streaming import ingest, merge, volume


def _area(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_csv_dialect_round_trip(spark, tiny):
    raw = Shop(spark, tiny).landed()
    path = _area("csv") + "/f"
    ingest.write_landed_csv(raw, path)
    back = ingest.read_landed_csv(spark, path)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_ingest_stream_equals_batch_load_across_a_restart(spark, tiny):
    shop = Shop(spark, tiny)
    area = _area("ingest")
    landing = f"{area}/landing"
    files = [r[0] for r in shop.landed().select("source_file").distinct().orderBy("source_file").collect()]
    for i, f in enumerate(files):
        ingest.write_landed_csv(shop.landed().filter(F.col("source_file") == f), f"{landing}/{i:03d}")
        ingest.ingest_landed_stream(spark, landing, area)  # the stream stops and restarts after every file
    ingest.ingest_landed_stream(spark, landing, area)  # nothing new: nothing repeated
    got, _ = ingest.ingested_orders(spark, area)
    want = feed_jobs.landed_orders_load(spark, tiny)
    cols = [c for c in TYPED_COLUMNS]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_extract_stream_skips_a_redelivered_batch(spark, tiny):
    batches = Shop(spark, tiny).batches()
    area = _area("merge")
    landing = f"{area}/landing"
    for b in [1, 2, 2, 3, 4]:
        batches.filter(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(f"{landing}/{b}")
        out = merge.merge_extract_stream(spark, landing, batches.schema, area)
    assert out.groupBy("customer_id").count().filter("count > 1").count() == 0
    erased = batches.filter("gdpr_deleted").select("customer_id")
    latest_unerased = batches.filter(~F.coalesce(F.col("gdpr_deleted"), F.lit(False)))
    assert out.join(erased, "customer_id", "left_semi").join(
        latest_unerased.filter("batch_id = 4"), "customer_id", "left_anti").count() == 0
    assert {r[0] for r in out.select("batch_id").distinct().collect()} <= {1, 2, 3, 4}


CUSTOMERS = ("customer_id long, customer_name string, email string, phone string, registration_date date, "
             "status string, updated_at timestamp, batch_id int, gdpr_deleted boolean")


def _customer(customer: int, batch: int, erased: bool = False) -> tuple:
    return (customer, f"name {batch}", None, None, None, None, None, batch, erased)  # made up for the test


def test_extract_in_several_files_late_rows_and_a_damaged_record(spark):
    area = _area("files")
    first = [_customer(i, 1) for i in range(6)]
    second = [_customer(0, 2), _customer(1, 2, erased=True), _customer(7, 2)]
    for i, rows in enumerate([first[:2], first[2:4], second, first[4:], first[:2]]):  # the last come late or again
        merge.apply_extract(spark, spark.createDataFrame(rows, CUSTOMERS), area, i)
    _, path = merge._latest(spark, area)
    state = {r.customer_id: (r.batch_id, r.erased, r.customer_name) for r in spark.read.parquet(path).collect()}
    assert state == {0: (2, False, "name 2"), 1: (2, True, None), 7: (2, False, "name 2"),
                     **{i: (1, False, "name 1") for i in range(2, 6)}}
    for part in Path(f"{area}/applied").glob("*.parquet"):
        part.write_bytes(b"damaged")
    for checksum in Path(f"{area}/applied").glob(".*.crc"):
        checksum.unlink()
    with pytest.raises(Exception, match="(?i)parquet|footer|cannot read"):
        merge.apply_extract(spark, spark.createDataFrame(second, CUSTOMERS), area, 9)
    assert not Path(f"{area}/current/version=9").exists()


def test_hourly_counts_equal_batch_counts(spark, tiny):
    orders = Shop(spark, tiny).raw_orders()
    area = _area("volume")
    landing = f"{area}/landing"
    months = [r[0] for r in orders.select(F.date_format("loaded_at", "yyyy-MM").alias("m")).distinct()
              .orderBy("m").collect()]
    for m in months:
        orders.filter(F.date_format("loaded_at", "yyyy-MM") == m).coalesce(1).write.parquet(f"{landing}/{m}")
    got = volume.hourly_volume_stream(spark, landing, orders.schema, area, files_per_trigger=3)
    want = orders.groupBy(F.date_trunc("hour", "created_at").alias("window_start")).agg(
        F.count_distinct("order_id").alias("order_count"))
    assert got.select("window_start", "order_count").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("window_start", "order_count")).count() == 0


def test_hourly_counts_keep_few_parts_of_state(spark, tiny):
    orders = Shop(spark, tiny).raw_orders()
    area = _area("volume-state")
    orders.coalesce(1).write.parquet(f"{area}/landing/all")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        volume.hourly_volume_stream(spark, f"{area}/landing", orders.schema, area)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in os.listdir(f"{area}/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == 3 * spark.sparkContext.defaultParallelism

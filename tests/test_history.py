"""Type-2 history, merges with erasure, versioned reads and incremental
append, on small batches built here (made up for the tests) and on the test
tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from kurano.operators import history
from kurano.plans import feed_jobs, history_jobs

TRACKED = ["customer_name"]
SCHEMA = "customer_id long, customer_name string, updated_at timestamp"


def _apply(spark, state, rows, when):
    batch = spark.createDataFrame(rows, SCHEMA)
    return history.scd2_apply(state, batch, F.lit(when).cast("timestamp"), "customer_id", TRACKED).cache()


def _rows(df):
    return sorted((r["customer_id"], r["customer_name"], r["valid_from"], r["valid_to"]) for r in df.collect())


def test_scd2_versions(spark):
    t = dt.datetime
    e2, e3, e4 = t(2025, 10, 31, 23), t(2025, 11, 30, 23), t(2025, 12, 31, 23)
    h1 = _apply(spark, None, [(1, "a", t(2025, 9, 1)), (2, "b", t(2025, 9, 2))], t(2025, 9, 30, 23))
    # 1 changes with a newer stamp, 2 changes without one, 3 is new
    h2 = _apply(spark, h1, [(1, "a2", t(2025, 10, 5)), (2, "b2", t(2025, 9, 2)), (3, "c", t(2025, 10, 7))], e2)
    # 2 disappears
    h3 = _apply(spark, h2, [(1, "a2", t(2025, 10, 5)), (3, "c", t(2025, 10, 7))], e3)
    # 2 returns with an old stamp: it opens at the batch time, not before its close
    h4 = _apply(spark, h3, [(1, "a2", t(2025, 10, 5)), (2, "b3", t(2025, 9, 2)), (3, "c", t(2025, 10, 7))], e4)
    end = t(9999, 12, 31)
    assert _rows(h4) == [
        (1, "a", t(2025, 9, 1), t(2025, 10, 5)), (1, "a2", t(2025, 10, 5), end),
        (2, "b", t(2025, 9, 2), e3), (2, "b3", e4, end),
        (3, "c", t(2025, 10, 7), end),
    ]
    # replaying the last batch changes nothing
    again = _apply(spark, h4, [(1, "a2", t(2025, 10, 5)), (2, "b3", t(2025, 9, 2)), (3, "c", t(2025, 10, 7))], e4)
    assert _rows(again) == _rows(h4)
    keys = {r["version_key"] for r in h4.collect()}
    assert len(keys) == 5 and all(len(k) == 32 for k in keys)


def test_history_from_extracts_never_overlaps(spark, sf001):
    h = history_jobs.customer_history(spark, sf001)
    v = h.alias("a").join(h.alias("b"), "customer_id").filter(
        (F.col("a.version_key") < F.col("b.version_key")) & (F.col("a.valid_from") < F.col("b.valid_to"))
        & (F.col("b.valid_from") < F.col("a.valid_to")))
    assert v.count() == 0
    assert h.filter("valid_from >= valid_to").count() == 0
    assert h.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).filter("n > 1").count() == 0
    # the key is the MD5 of the id and the start written in a fixed UTC format
    row = h.first()
    text = f"{row['customer_id']}|{row['valid_from'].strftime('%Y-%m-%d %H:%M:%S.%f')}"
    import hashlib
    assert row["version_key"] == hashlib.md5(text.encode()).hexdigest()


def test_merge_with_erasure(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 1)], "customer_id long, name string, v int")
    source = spark.createDataFrame([(2, "b2", 2, False), (3, "c", 2, True), (4, "d", 2, None), (5, "e", 2, True)],
                                   "customer_id long, name string, v int, gone boolean")
    out = history.merge_upsert(target, source, "customer_id", F.col("gone")).select("customer_id", "name", "v")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 1), (2, "b2", 2), (4, "d", 2)]


def test_change_log_rebuilds_every_version(spark, sf001):
    feed = feed_jobs.Feed(spark, sf001)
    paths = feed.merge_all()
    log = spark.read.parquet(f"{feed.area}/customer_orders_log")
    for k, path in enumerate(paths, start=1):
        want = spark.read.parquet(path)
        got = history.state_as_of(log, "customer_id", k).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    erased = log.filter("op = 'delete'").select("customer_id", "batch_id")
    for k, path in enumerate(paths, start=1):
        gone = erased.filter(F.col("batch_id") == k)
        assert spark.read.parquet(path).join(gone, "customer_id").count() == 0


def test_append_keeps_only_newer_rows_and_adds_the_new_column(spark, sf001):
    feed = feed_jobs.Feed(spark, sf001)
    out = feed.append_all()
    assert out.groupBy("order_id").count().filter("count > 1").count() == 0
    # coupons exist only on rows of the batch that introduced the column
    assert out.filter("coupon_discount IS NOT NULL AND load_batch < 4").count() == 0
    before = out.count()
    feed.append_batch(4)  # a rerun of an applied batch appends nothing
    assert feed.orders_table().count() == before
    # every appended row of a later batch is newer than everything loaded before it
    per_batch = out.groupBy("load_batch").agg(F.min("ordered_at").alias("lo"), F.max("ordered_at").alias("hi"))
    rows = sorted(per_batch.collect())
    for prev, cur in zip(rows, rows[1:]):
        assert cur["lo"] > prev["hi"] or cur["lo"] > max(r["hi"] for r in rows if r["load_batch"] < cur["load_batch"])


def test_day_partitioned_range_read(spark, sf001):
    from kurano.sources import partitioned

    typed = feed_jobs.Feed(spark, sf001).load()
    path = tempfile.mkdtemp(prefix="by-day-") + "/t"
    partitioned.write_by_day(typed, path, "ordered_at")
    partitioned.write_by_day(typed, path, "ordered_at")  # a re-write replaces the day folders
    dec = typed.filter("ordered_at >= '2025-12-01'")
    partitioned.write_by_day(dec, path, "ordered_at")  # only December's folders are touched
    start, end = dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 15, 12)
    got = partitioned.read_range(spark, path, "ordered_at", start, end)
    want = typed.filter((F.col("ordered_at") >= F.lit(start)) & (F.col("ordered_at") < F.lit(end)))
    assert got.count() == want.count()
    assert spark.read.parquet(path).count() == typed.count()

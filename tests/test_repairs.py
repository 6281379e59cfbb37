"""Reads by time, erasure, backfill, load counts, product pairs, sliced sales, checked publishing
and exact quantiles, on small tables made up for the tests with written-out results."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kurano.operators import checks, dimensions, history, marts, metrics, monitors
from kurano.plans import feed_jobs, history_jobs, star_jobs
from kurano.sinks import publish, suite
from kurano.sources.landed import LANDED_SCHEMA
from kurano.streaming import ingest

UTC = dt.timezone.utc


def _path(name: str) -> str:
    return f"{tempfile.mkdtemp(prefix='repairs-')}/{name}"


def _tuples(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_state_at_time_includes_the_commit_itself(spark):
    first, second = dt.datetime(2025, 1, 1, tzinfo=UTC), dt.datetime(2025, 2, 1, tzinfo=UTC)
    rows = [(1, "a", False), (2, "b", False)]
    log = history.change_log_entries(spark.createDataFrame(rows, "id long, name string, gone boolean"), "id", 1,
                                     F.col("gone"), ["name"], F.lit(first))
    later = spark.createDataFrame([(1, "a2", False), (2, "b", True)], "id long, name string, gone boolean")
    log = log.unionByName(history.change_log_entries(later, "id", 2, F.col("gone"), ["name"], F.lit(second)))

    def at(moment):
        return [(r["id"], r["name"]) for r in history.state_at_time(log, "id", moment).orderBy("id").collect()]

    tick = dt.timedelta(microseconds=1)
    assert at(first - tick) == []
    assert at(first) == at(second - tick) == [(1, "a"), (2, "b")]  # erased later, still there then
    assert at(second) == [(1, "a2")]


def test_erasure_leaves_nothing_and_a_second_run_removes_nothing(spark):
    people = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "customer_id long, name string")
    asked = spark.createDataFrame([(1, True), (1, True), (9, True), (None, True)], "customer_id long, gone boolean")
    out = _path("erased")
    counts = history_jobs.erase_customers({"people": people, "others": people.where("customer_id = 2")}, asked, out)
    assert _tuples(counts) == [("others", 1, 0, 1, 0), ("people", 4, 2, 2, 1)]
    cleaned = spark.read.parquet(f"{out}/people")
    assert _tuples(cleaned) == [(2, "b"), (None, "c")]
    again = history_jobs.erase_customers({"people": cleaned}, asked, _path("again"))
    assert _tuples(again) == [("people", 2, 0, 2, 0)]


def _landed(order: int, day: str, batch: int) -> tuple:
    return (str(order), "7", f"{day}T10:00:00", "s", "100", "10", "110", None, batch, f"{batch}.csv", batch * 1000)


def test_backfill_adds_late_orders_once_and_touches_only_their_days(spark):
    tables = _path("tables")
    rows = [_landed(1, "2025-01-01", 1), _landed(2, "2025-01-05", 1), _landed(3, "2025-01-01", 2),
            _landed(4, "2025-01-03", 2), _landed(5, "2025-01-09", 2)]
    spark.createDataFrame(rows, LANDED_SCHEMA).write.parquet(f"{tables}/landed_orders.parquet")
    feed = feed_jobs.Feed(spark, tables)
    assert {r["order_id"] for r in feed.append_all().collect()} == {1, 2, 5}  # 3 and 4 came too late
    before = {p: p.stat().st_mtime_ns for p in Path(feed.orders_path).rglob("*.parquet")}
    assert _tuples(feed.backfill()) == [(dt.date(2025, 1, 1), 1, 1, 2, 110), (dt.date(2025, 1, 3), 0, 1, 1, 110)]
    assert sorted(r["order_id"] for r in feed.orders_table().collect()) == [1, 2, 3, 4, 5]
    after = {p: p.stat().st_mtime_ns for p in Path(feed.orders_path).rglob("*.parquet")}
    assert before.items() <= after.items()
    assert {p.parent.name for p in after.keys() - before.keys()} == {"order_day=2025-01-01", "order_day=2025-01-03"}
    assert feed.backfill().count() == 0
    assert feed.orders_table().count() == 5


def test_load_counts_are_kept_once_per_load(spark):
    path = _path("counts")
    sizes = {1: 10, 2: 10, 3: 10, 4: 12, 5: 90}
    rows = spark.createDataFrame([(b,) for b, n in sizes.items() for _ in range(n)], "batch_id int")
    for part in ("batch_id < 4", "batch_id = 3", "batch_id > 3"):  # the third load is counted twice
        monitors.record_load_counts(rows.where(part), "t", "batch_id", path)
    got = {r["batch_id"]: r for r in monitors.load_volume_anomaly(spark.read.parquet(path)).collect()}
    assert {b: r["row_count"] for b, r in got.items()} == sizes
    assert got[1]["baseline_mean"] is None and got[2]["baseline_stddev"] is None
    assert got[4]["baseline_stddev"] == 0 and got[4]["z_score"] is None and not got[4]["is_anomaly"]
    assert got[5]["baseline_mean"] == 10.5 and got[5]["baseline_stddev"] == 1.0 and got[5]["is_anomaly"]


def test_products_bought_together(spark):
    rows = [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (3, 10), (4, 30)]
    got = _tuples(marts.products_bought_together(spark.createDataFrame(rows, "order_id long, product_id long")))
    assert got == [(10, 20, 2, 3, 2, 2 / 3, 1.0, 2 * 4 / 6)]


def test_an_order_of_a_thousand_products_has_all_its_pairs(spark):
    lines = spark.range(1000).select(F.lit(1).alias("order_id"), F.col("id").alias("product_id"))
    pairs = marts.products_bought_together(lines)
    assert pairs.agg(F.count("*"), F.count_distinct("product_a", "product_b"), F.max("orders_together")).first()[:] == (
        499_500, 499_500, 1)


def test_sales_by_several_campaigns_count_an_order_once_in_each(spark):
    orders = spark.createDataFrame([(1, 100), (2, 50), (3, 7)], "order_id long, amount long")
    links = spark.createDataFrame([(1, "A", 5), (1, "A", 6), (1, "B", 1), (2, "A", 0), (9, "A", 99)],
                                  "order_id long, campaign string, discount long")
    sliced = metrics.by_many(orders, links, "order_id", "campaign", "discount")
    out = metrics.query_metrics(sliced, [metrics.Metric("n", "count", "order_id"), metrics.Metric("amount", "sum", "amount"),
                                         metrics.Metric("discount", "sum", "discount")],
                                [metrics.Dimension("campaign", "campaign")])
    assert _tuples(out) == [("A", 2, 150, 11), ("B", 1, 100, 1), (None, 1, 7, 0)]


def test_pivot_obeys_filter_sort_and_limit(spark):
    fact = spark.createDataFrame([("a", "x", 1), ("a", "y", 9), ("b", "x", 5), (None, "x", 7), ("d", "x", 99)],
                                 "k string, p string, v long")
    out = metrics.query_metrics(
        fact, [metrics.Metric("total", "sum", "v")], [metrics.Dimension("k", "k")], where=F.col("v") < 50,
        having=F.col("total") > 5, order_by=[F.desc("total")], limit=2, pivot=("p", ["x", "y"]))
    assert [tuple(r) for r in out.collect()] == [("a", 1, 9), (None, 7, None)]


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.9, 1.0])
def test_exact_quantile_equals_the_plain_percentile(spark, q):
    values = spark.createDataFrame([(v,) for v in [5, 1, 1, 1, 8, 2, 2, 13, None, 40, 3]], "v int")
    want = values.agg(F.percentile("v", q)).first()[0]
    assert checks.exact_quantile(values, "v", q).first()[0] == want
    assert checks.exact_quantile(values.where("v > 99"), "v", q).first()[0] is None


def test_paths_of_a_tree_of_a_thousand_levels(spark):
    deep = spark.range(1000).select(F.col("id").alias("category_id"), F.lit("c").alias("category_code"),
                                    F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_category_id"))
    lost = spark.createDataFrame([(2000, "x", 2001), (2001, "y", 2000), (3000, "z", 9999)], deep.schema)
    got = {r["category_id"]: r for r in dimensions.category_path(deep.unionByName(lost)).collect()}
    assert got[999]["depth"] == 999 and got[999]["category_path"] == ".".join("c" * 1000)
    assert got[999]["root_category_id"] == 0
    assert all(got[i]["category_path"] is None and got[i]["depth"] is None for i in (2000, 2001, 3000))


def test_a_failed_check_keeps_the_last_good_version(spark):
    root = _path("models")

    def unique(models):
        return [suite.Check("id_unique", "m", lambda d: checks.check_unique(d, "id"), models["m"])]

    publish.publish_checked(spark, {"m": spark.range(3)}, unique, root, "first")
    with pytest.raises(suite.CheckSuiteFailed):
        publish.publish_checked(spark, {"m": spark.range(3).union(spark.range(3))}, unique, root, "second")
    assert publish.current_version(spark, root) == "first"
    assert publish.published_table(spark, root, "m").count() == 3
    publish.publish_checked(spark, {"m": spark.range(5)}, unique, root, "third")
    assert publish.published_table(spark, root, "m").count() == 5


def test_the_stream_sets_invalid_rows_aside_with_reason_and_file(spark):
    area = _path("stream")
    bad = ("x", *_landed(2, "2025-01-02", 1)[1:])
    rows = spark.createDataFrame([_landed(1, "2025-01-01", 1), bad], LANDED_SCHEMA)
    ingest.write_landed_csv(rows, f"{area}/landing/1")
    ingest.ingest_landed_stream(spark, f"{area}/landing", area)
    valid, quarantined = ingest.ingested_orders(spark, area)
    assert [r["order_id"] for r in valid.collect()] == [1]
    assert [(r["id"], r["reason"], r["source_file"]) for r in quarantined.collect()] == [("x", "bad_id", "1.csv")]


def test_a_later_run_applies_only_new_extracts(spark):
    def extract(batch: int, name: str) -> tuple:
        day = dt.datetime(2025, batch, 1, tzinfo=UTC)
        return (batch, day, 1, name, day)

    columns = "batch_id int, extracted_at timestamp, id long, name string, updated_at timestamp"
    out, one, two = _path("history"), extract(1, "a"), extract(2, "b")
    history_jobs.apply_extracts(spark, spark.createDataFrame([one], columns), out, "id", ["name"])
    first = {p: p.stat().st_mtime_ns for p in Path(out).rglob("*.parquet")}
    versions = history_jobs.apply_extracts(spark, spark.createDataFrame([one, two], columns), out, "id", ["name"])
    assert [(r["name"], r["is_current"]) for r in versions.orderBy("valid_from").collect()] == [("a", False), ("b", True)]
    assert first.items() <= {p: p.stat().st_mtime_ns for p in Path(out).rglob("*.parquet")}.items()


def test_the_calendar_spans_whole_years_of_orders(spark):
    tables = _path("shop")
    orders = spark.createDataFrame([(dt.date(2023, 5, 6),), (dt.date(2024, 2, 1),)], "order_date date")
    orders.write.parquet(f"{tables}/shop_orders.parquet")
    days = star_jobs.date_dimension(spark, tables)
    assert days.agg(F.count("*"), F.min("date_key"), F.max("date_key")).first()[:] == (731, 20230101, 20241231)
    assert days.where("date_key = 20240331").select("fiscal_year", "fiscal_quarter").first()[:] == (2023, 4)

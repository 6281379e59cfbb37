"""Second runs and interrupted runs of the order feed, and monitors that read only
the days they look at. Small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from kurano.plans import feed_jobs, monitor_jobs
from kurano.sources import partitioned
from kurano.sources.landed import LANDED_SCHEMA


@pytest.fixture
def tables(spark) -> str:
    folder = f"{tempfile.mkdtemp(prefix='reruns-')}/tables"
    rows = [(str(n), "7", f"2025-01-0{n}T10:00:00", "s", "100", "10", "110", None, b, f"{b}.csv", b * 1000)
            for n, b in ((1, 1), (2, 1), (3, 2), (4, 2), (5, 3))]
    spark.createDataFrame(rows, LANDED_SCHEMA).write.parquet(f"{folder}/landed_orders.parquet")
    people = [(b, 7, f"name {b}", False, dt.datetime(2025, 1, b)) for b in (1, 2, 3)]
    spark.createDataFrame(people, "batch_id int, customer_id long, customer_name string, gdpr_deleted boolean, "
                          "extracted_at timestamp").write.parquet(f"{folder}/shopper_batches.parquet")
    return folder


def test_an_interrupted_append_doubles_nothing(spark, tables, monkeypatch):
    feed, write = feed_jobs.Feed(spark, tables), partitioned.write_by_day

    def stop_after_second(rows, *args, **kwargs):
        write(rows, *args, **kwargs)
        if rows.filter("load_batch = 2").count():
            raise RuntimeError("lost after the write, before the record")

    monkeypatch.setattr(partitioned, "write_by_day", stop_after_second)
    with pytest.raises(RuntimeError):
        feed.append_all()
    monkeypatch.setattr(partitioned, "write_by_day", write)
    again = feed_jobs.Feed(spark, tables, feed.area).append_all()
    assert sorted(r["order_id"] for r in again.collect()) == [1, 2, 3, 4, 5]


def test_a_second_merge_keeps_what_is_done(spark, tables, monkeypatch):
    feed = feed_jobs.Feed(spark, tables)
    last = feed.merge_all()[-1]
    assert [(r["order_count"], r["merged_batch"]) for r in spark.read.parquet(last).collect()] == [(5, 3)]
    written = {p: p.stat().st_mtime_ns for p in Path(feed.area, "customer_orders").rglob("*.parquet")}
    second = feed_jobs.Feed(spark, tables, feed.area)
    monkeypatch.setattr(second, "load", lambda: pytest.fail("no new batch, so nothing to type"))
    assert second.merge_all()[-1] == last
    assert written == {p: p.stat().st_mtime_ns for p in Path(feed.area, "customer_orders").rglob("*.parquet")}


@pytest.mark.parametrize("job", ["monthly_seasonal_anomaly", "volume_drop_spike", "volume_baseline_anomaly",
                                 "event_lag_anomaly", "column_profile_anomaly", "dimension_anomaly"])
def test_monitors_filter_in_the_scan(spark, tiny, job):
    plan = getattr(monitor_jobs, job)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    scans = [part for part in plan.split("PushedFilters: ")[1:] if "order_id" in part]
    column = "order_date" if job.startswith("monthly") else "created_at"
    assert scans and all(f"GreaterThanOrEqual({column}" in s or f"LessThan({column}" in s for s in scans)

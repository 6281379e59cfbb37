"""Calendar, unit conversion, the valid slice and hourly baselines on small
rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from kurano.functions import minor_to_major
from kurano.operators import dimensions, monitors, staging


def test_calendar_attributes(spark):
    cal = {r["date_day"]: r for r in dimensions.date_dimension(spark, dt.date(2024, 12, 29),
                                                               dt.date(2025, 4, 2)).collect()}
    assert min(cal) == dt.date(2024, 12, 29) and max(cal) == dt.date(2025, 4, 1)
    sun = cal[dt.date(2024, 12, 29)]
    assert sun["day_of_week"] == 0 and sun["day_name"] == "日曜日" and sun["is_weekend"]
    assert sun["week_of_year"] == 52 and sun["fiscal_year"] == 2024 and sun["fiscal_quarter"] == 3
    assert cal[dt.date(2024, 12, 30)]["week_of_year"] == 1
    assert cal[dt.date(2025, 3, 31)]["is_month_end"] and cal[dt.date(2025, 3, 31)]["fiscal_quarter"] == 4
    april = cal[dt.date(2025, 4, 1)]
    assert april["fiscal_year"] == 2025 and april["fiscal_quarter"] == 1 and april["is_month_start"]
    assert april["month_name"] == "4月" and april["quarter_name"] == "Q2" and april["date_key"] == 20250401


def test_minor_units(spark):
    df = spark.createDataFrame([(1234,), (5,), (None,)], "cents long")
    assert [r[0] for r in df.select(minor_to_major(F.col("cents"))).collect()] == [D("12.34"), D("0.05"), None]


def test_valid_slice_is_naive_utc(spark):
    df = spark.createDataFrame([(1, True, dt.datetime(2025, 1, 1, 9)), (2, False, dt.datetime(2025, 1, 2))],
                               "id long, is_valid_record boolean, updated_at timestamp")
    out = staging.current_valid_slice(df)
    assert [r["id"] for r in out.collect()] == [1]
    assert out.schema["updated_at"].dataType.simpleString() == "timestamp_ntz"
    assert out.first()["updated_at"] == dt.datetime(2025, 1, 1, 9)


def test_hourly_baseline_with_hour_of_day(spark):
    rows = []
    start = dt.datetime(2025, 12, 16)
    oid = 0
    for h in range(16 * 24):
        ts = start + dt.timedelta(hours=h)
        n = (3 + ts.day % 2) if ts.hour == 10 else 1
        if ts >= dt.datetime(2025, 12, 31, 10) and ts.hour == 10:
            n = 30
        for _ in range(n):
            oid += 1
            rows.append((oid, ts))
    orders = spark.createDataFrame(rows, "order_id long, created_at timestamp")
    out = monitors.volume_baseline_anomaly(spark, orders, dt.date(2026, 1, 1), bucket="hour",
                                           seasonality="hour_of_day")
    flagged = [r["bucket_start"] for r in out.filter("is_anomaly").collect()]
    assert out.count() == 48 and flagged == [dt.datetime(2025, 12, 31, 10)]

"""Checks, rules and monitors on small rows built here (made up for the
tests), each with passing and failing rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kurano.operators import approx, checks, monitors, rules
from kurano.operators.checks import Contract, StatBound

T = dt.datetime


def test_composite_fk_skips_incomplete_tuples(spark):
    child = spark.createDataFrame([(1, 7, 70), (2, 7, 71), (3, None, 70), (4, 8, None), (5, 9, 90)],
                                  "order_id long, customer_id long, address_id long")
    parent = spark.createDataFrame([(7, 70), (9, 90), (None, 71)], "customer_id long, address_id long")
    got = [tuple(r) for r in checks.check_composite_fk(child, ["customer_id", "address_id"], parent,
                                                        ["customer_id", "address_id"]).collect()]
    assert got == [(2, 7, 71)]


def test_column_stats_bounds(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "q int")
    bounds = [StatBound("t", "q", "mean", 1, 3), StatBound("t", "q", "stddev", 0, 10),
              StatBound("t", "q", "quantile", 2, 3, q=0.5), StatBound("t", "q", "quantile", 0, 1, q=0.9)]
    got = {r["statistic"]: r["observed"] for r in checks.check_column_stats({"t": df}, bounds).collect()}
    assert set(got) == {"mean", "quantile_0.9"} and got["mean"] == 4.0
    one = spark.createDataFrame([(1,)], "q int")
    got1 = [r["statistic"] for r in checks.check_column_stats({"t": one}, [StatBound("t", "q", "stddev", 0, 1)])
            .collect()]
    assert got1 == ["stddev"]


def test_most_common_ranks_and_ties(spark):
    rows = [("card",)] * 3 + [("bank",)] * 2 + [("crypto",)] * 2 + [("cash",)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "m string")
    got = [tuple(r) for r in checks.check_most_common(df, "m", ["card", "bank", "cash"], 3).collect()]
    assert got == [("crypto", 2, 3)]


def test_recent_data_ignores_future_rows(spark):
    as_of = T(2026, 1, 1)
    df = spark.createDataFrame([(1, T(2025, 12, 30)), (2, T(2027, 1, 1))], "id long, ts timestamp")
    assert checks.check_recent_data(df, "ts", 86400, as_of, "t").count() == 1
    fresh = spark.createDataFrame([(1, T(2025, 12, 31, 12))], "id long, ts timestamp")
    assert checks.check_recent_data(fresh, "ts", 86400, as_of, "t").count() == 0


def test_row_freshness_range_amount_length_denylist(spark):
    df = spark.createDataFrame(
        [(1, T(2025, 12, 30, 23, 59), -1, "  a@spam.com ", float("nan")),
         (2, T(2025, 12, 31, 0, 0), 0, "b@SPAM.com", 5.0),
         (3, None, None, "c@sub.spam.com", None)],
        "id long, ts timestamp, stock int, email string, amount double")
    assert [r[0] for r in checks.check_row_freshness(df, "ts", 24, T(2026, 1, 1)).collect()] == [1]
    assert [r[0] for r in checks.check_range(df, "stock", 0, None).collect()] == [1]
    assert [r[0] for r in checks.check_reasonable_amount(df, "amount").collect()] == [1]
    assert sorted(r[0] for r in checks.check_email_denylist(df, "email").collect()) == [2]
    lengths = {r[0]: r[2] for r in checks.check_text_length(df, "email", 1, 10).collect()}
    assert lengths == {3: 14}


def test_percentage_format(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 1.5), (3, None)], "id long, p double")
    assert [r[0] for r in checks.check_percentage(df, "p", "decimal").collect()] == [2]
    assert checks.check_percentage(df, "p", "percentage").count() == 0
    with pytest.raises(ValueError):
        checks.check_percentage(df, "p", "ratio")


def test_contract_violations(spark):
    df = spark.createDataFrame([(1, None, D("5.00")), (1, 3, D("-1.00")), (None, 4, D("2.00"))],
                               "order_id long, customer_id long, total_amount decimal(12,2)")
    contract = Contract(columns=[("order_id", "bigint"), ("customer_id", "int"), ("missing", "string")],
                        not_null=["customer_id"], primary_key=["order_id"], checks=["total_amount > 0"])
    got = {(r[0], r[1]): r[2] for r in checks.enforce_contract(df, contract).collect()}
    assert got == {("type_mismatch", "customer_id"): None, ("missing_column", "missing"): None,
                   ("extra_column", "total_amount"): None, ("not_null", "customer_id"): 1,
                   ("check", "total_amount > 0"): 1, ("primary_key", "order_id"): 3}


def test_reordered_columns_break_the_contract(spark):
    contract = Contract(columns=[("a", "int"), ("b", "int"), ("c", "int")], not_null=[], primary_key=[], checks=[])
    swapped = spark.createDataFrame([(1, 2, 3)], "a int, c int, b int")
    assert {tuple(r) for r in checks.enforce_contract(swapped, contract).collect()} == {
        ("misplaced_column", "b", None), ("misplaced_column", "c", None)}
    assert checks.enforce_contract(swapped.select("a", "b", "c"), contract).count() == 0


def test_daily_distinct_estimates_small_and_large_days(spark):
    rows = spark.range(200_000).selectExpr(
        "id AS order_id", "id % 150000 AS customer_id", "timestamp'2024-01-02 10:00:00' AS at")
    few = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "order_id long, customer_id long").selectExpr(
        "order_id", "customer_id", "timestamp'2024-01-03 10:00:00' AS at")
    got = {r.day.day: (r.customers, r.orders)
           for r in approx.approx_daily_distinct(rows.union(few), "at", "customer_id", "order_id").collect()}
    assert got[3] == (1, 3)
    assert got[2][1] == 200_000 and abs(got[2][0] - 150_000) < 0.05 * 150_000


def test_age_and_margin_rules_hold_for_computed_values(spark):
    # Both rules re-check values this library computes, so on any input they
    # report nothing unless the computation itself is wrong.
    people = spark.createDataFrame([(1, dt.date(2000, 2, 29)), (2, dt.date(1990, 6, 1)), (3, None)],
                                   "customer_id long, birth_date date")
    assert rules.rule_age(people, dt.date(2026, 1, 1)).count() == 0
    products = spark.createDataFrame([(1, D("0.00"), D("10.00")), (2, D("100.00"), D("40.00"))],
                                     "product_id long, unit_price decimal(10,2), cost decimal(10,2)")
    assert rules.rule_margin(products).count() == 0


def test_staleness_and_night_share(spark):
    orders = spark.createDataFrame(
        [(1, T(2025, 12, 30, 3), D("100")), (2, T(2025, 12, 30, 12), D("50")), (3, T(2025, 12, 29, 6, 59), D("10"))],
        "order_id long, created_at timestamp, total_amount decimal(12,2)")
    stale = monitors.staleness_hours(orders, "t", "created_at", 24, T(2026, 1, 1)).first()
    assert stale["hours_since"] == 36.0
    assert monitors.staleness_hours(orders, "t", "created_at", 48, T(2026, 1, 1)).count() == 0
    night = monitors.night_share(orders).first()
    assert night["night_count"] == 2 and night["night_share"] == 66.67 and night["night_sales"] == D("110.00")


def test_schema_drift(spark):
    base = spark.createDataFrame([("id", "bigint"), ("Total", "int"), ("gone", "string")],
                                 "column_name string, data_type string")
    cur = spark.createDataFrame([("ID", "bigint"), ("total", "bigint"), ("coupon", "bigint")],
                                "column_name string, data_type string")
    got = {r[0]: r[1] for r in monitors.schema_drift(base, cur).collect()}
    assert got == {"total": "type_changed", "gone": "removed", "coupon": "added"}


def test_weekday_and_day_over_day(spark):
    days = [(i, T(2025, 1, 1) + dt.timedelta(days=i), D(100)) for i in range(56)]
    days.append((99, T(2025, 1, 1) + dt.timedelta(days=21), D(10000)))
    df = spark.createDataFrame(days, "order_id long, created_at timestamp, total_amount decimal(12,2)")
    dod = {r["day"] for r in monitors.day_over_day_anomaly(df, "total_amount", "created_at", 50).collect()}
    assert dod == {dt.date(2025, 1, 22), dt.date(2025, 1, 23)}
    wk = [r["day"] for r in monitors.weekday_anomaly(df.union(df), "total_amount", "created_at").collect()]
    assert wk == [dt.date(2025, 1, 22)]

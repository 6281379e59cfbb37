"""Worked examples and boundaries on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from kurano.operators import dimensions, marts, monitors, ranking, rules, staging
from kurano.operators import checks


def test_completed_years(spark):
    rows = [(1, dt.date(1990, 1, 1)), (2, dt.date(1985, 5, 15)), (3, None), (4, dt.date(2000, 2, 29)),
            (5, dt.date(2026, 10, 2))]
    df = spark.createDataFrame(rows, "customer_id long, birth_date date")
    got = {r[0]: r[2] for r in staging.customer_age(df, dt.date(2025, 10, 1)).collect()}
    assert got == {1: 35, 2: 40, 3: None, 4: 25, 5: -1}
    leap = {r[0]: r[2] for r in staging.customer_age(df, dt.date(2025, 2, 28)).collect()}
    assert leap[4] == 24
    march = {r[0]: r[2] for r in staging.customer_age(df, dt.date(2025, 3, 1)).collect()}
    assert march[4] == 25


def test_profit_margin_rules(spark):
    rows = [(1, D("1000.00"), D("600.00")), (2, D("2000.00"), D("1800.00")), (3, D("0.00"), D("100.00")),
            (4, D("500.00"), None), (5, D("-10.00"), D("5.00")), (6, D("100.00"), D("150.00")),
            (7, D("3.00"), D("1.00"))]
    df = spark.createDataFrame(rows, "product_id long, unit_price decimal(10,2), cost decimal(10,2)")
    got = {r[0]: r[3] for r in staging.profit_margin(df).collect()}
    assert got == {1: D("40.00"), 2: D("10.00"), 3: D("-100.00"), 4: D("100.00"), 5: None, 6: D("-50.00"),
                   7: D("66.67")}


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, order_status string, "
                                       "total_amount decimal(12,2)")


def test_net_value_excludes_closed_orders(spark):
    orders = _orders(spark, [(1, 7, dt.date(2025, 1, 1), "delivered", D("10000")),
                             (2, 7, dt.date(2025, 1, 2), "cancelled", D("5000")),
                             (3, 7, dt.date(2025, 1, 3), "refunded", D("8000"))])
    payments = spark.createDataFrame([(1, "completed", D("10000")), (2, "completed", D("5000")),
                                      (3, "completed", D("8000"))],
                                     "order_id long, payment_status string, payment_amount decimal(12,2)")
    shoppers = spark.createDataFrame([(7,), (8,)], "customer_id long")
    got = {r[0]: r for r in marts.customer_net_value(shoppers, orders, payments).collect()}
    assert got[7]["total_orders"] == 1
    assert got[7]["total_amount"] == got[7]["avg_order_value"] == got[7]["lifetime_value"] == D("10000.00")
    assert got[8]["total_orders"] == 0 and got[8]["lifetime_value"] == D("0.00")


def test_product_profit_at_current_cost(spark):
    products = spark.createDataFrame([(1, "bowl", 10, D("600.00")), (2, "cup", 10, None)],
                                     "product_id long, product_name string, category_id long, cost decimal(10,2)")
    cats = spark.createDataFrame([(10, "kitchen")], "category_id long, category_name string")
    lines = spark.createDataFrame([(100, 1, 2, D("1000.00"), D("2000.00")), (100, 2, 1, D("50.00"), D("50.00")),
                                   (101, 1, 5, D("1000.00"), D("5000.00"))],
                                  "order_id long, product_id long, quantity int, unit_price decimal(10,2), "
                                  "line_total decimal(12,2)")
    orders = _orders(spark, [(100, 1, dt.date(2025, 1, 1), "delivered", D("2050")),
                             (101, 1, dt.date(2025, 1, 1), "cancelled", D("5000"))])
    got = {r[0]: r for r in marts.product_profit(products, cats, lines, orders).collect()}
    assert got[1]["revenue"] == D("2000.00") and got[1]["profit"] == D("800.00") and got[1]["units_sold"] == 2
    assert got[2]["profit"] == D("0.00") and got[2]["order_count"] == 1


def test_basket_and_order_sequence(spark):
    orders = spark.createDataFrame(
        [(1, 5, dt.datetime(2025, 1, 1, 10)), (2, 5, dt.datetime(2025, 2, 1, 10)), (3, 6, dt.datetime(2025, 1, 5))],
        "order_id long, customer_id long, created_at timestamp")
    products = spark.createDataFrame([(1, "FOD-1", D("1000.00")), (2, "BEV-1", D("500.00"))],
                                     "product_id long, sku string, unit_price decimal(10,2)")
    lines = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 99)], "order_id long, product_id long")
    got = {r[0]: r for r in marts.order_basket_summary(orders, lines, products).collect()}
    assert got[1]["order_cost"] == D("1500.00") and got[1]["is_drink_order"] and got[1]["customer_order_number"] == 1
    assert got[2]["order_cost"] == D("1000.00") and not got[2]["is_drink_order"]
    assert got[2]["customer_order_number"] == 2
    assert got[3]["order_cost"] is None and got[3]["line_count"] is None


def test_point_in_time_picks_the_days_last_version(spark):
    versions = spark.createDataFrame(
        [(9, "v1", dt.datetime(2023, 1, 15), dt.datetime(2024, 3, 15, 9)),
         (9, "v2", dt.datetime(2024, 3, 15, 9), dt.datetime(2024, 3, 15, 15)),
         (9, "v3", dt.datetime(2024, 3, 15, 15), dt.datetime(9999, 12, 31))],
        "customer_id long, version_key string, valid_from timestamp, valid_to timestamp")
    facts = spark.createDataFrame([(1, 9, dt.date(2024, 3, 15)), (2, 9, dt.date(2022, 1, 1)),
                                   (3, 9, dt.date(2024, 3, 14)), (4, 10, dt.date(2024, 1, 1))],
                                  "order_id long, customer_id long, order_date date")
    out = dimensions.as_of_version(facts, versions, "customer_id", "order_date", ["version_key"])
    got = {r["order_id"]: r["version_key"] for r in out.collect()}
    assert got == {1: "v3", 2: None, 3: "v1", 4: None}
    assert out.count() == facts.count()


def test_seasonal_z_score(spark):
    orders = _orders(spark, [(1, 1, dt.date(2023, 12, 5), "delivered", D("148000")),
                             (2, 1, dt.date(2024, 12, 5), "delivered", D("162000")),
                             (3, 1, dt.date(2025, 12, 5), "delivered", D("18500")),
                             (4, 1, dt.date(2025, 11, 5), "delivered", D("999999"))])
    row = monitors.monthly_seasonal_anomaly(orders, "2025-12").first()
    assert row["baseline_mean"] == 155000
    assert round(row["z_score"], 2) == -13.79 and row["flag"] == "low"


def test_unique_combination_keeps_exact_text(spark):
    rows = [(10, "木製トレー", 3), (11, "木製トレー", 3), (12, "木製　トレー", 3), (13, None, 3), (14, None, 3)]
    df = spark.createDataFrame(rows, "product_id long, product_name string, category_id long")
    got = {(r[0], r[1]): (r[2], list(r[3])) for r in checks.check_unique_combination(df, ["product_name",
                                                                                          "category_id"]).collect()}
    assert got == {("木製トレー", 3): (2, [10, 11]), (None, 3): (2, [13, 14])}


def test_phone_format_is_anchored(spark):
    rows = [(1, "090-1234-5678"), (2, "03-1234-5678"), (3, "090-1234-5678\n"), (4, "０９０-1234-5678"),
            (5, None), (6, "0901-234-5678"), (7, "0120-1234-5678")]
    df = spark.createDataFrame(rows, "customer_id long, phone string")
    assert {r[0] for r in checks.check_phone_format(df, "phone").collect()} == {3, 4, 6}


def test_payment_rule_order(spark):
    orders = spark.createDataFrame(
        [(1, "delivered", D("100")), (2, "shipped", D("100")), (3, "pending", D("100")), (4, "cancelled", D("50")),
         (5, "delivered", D("0.50"))], "order_id long, order_status string, total_amount decimal(12,2)")
    payments = spark.createDataFrame([(1, D("50")), (3, D("150")), (4, D("50"))],
                                     "order_id long, payment_amount decimal(12,2)")
    got = {r[0]: r[-1] for r in rules.rule_status_vs_payment(orders, payments).collect()}
    assert got == {1: "payment_amount_mismatch", 2: "missing_payment", 3: "overpayment",
                   4: "payment_for_cancelled_order", 5: "missing_payment"}


def test_distributed_ranks_equal_plain_windows(spark):
    rows = [(i, (i * 7) % 5, (i * 3) % 4) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "k long, v long, g long")
    got = ranking.sequence_number(df, [F.col("v").desc(), F.col("k").asc()], ["g"], "rn")
    want = df.withColumn("rn2", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), "k")))
    assert got.join(want, ["k", "v", "g"]).filter("rn != rn2").count() == 0
    tiles = ranking.ntile(df, [F.col("v").asc(), F.col("k").asc()], 5, "t")
    want_t = df.withColumn("t2", F.ntile(5).over(Window.orderBy("v", "k")))
    assert tiles.join(want_t, ["k", "v", "g"]).filter("t != t2").count() == 0
    pr = ranking.percent_rank(df, "v", "k", True, "p")
    want_p = df.withColumn("p2", F.percent_rank().over(Window.orderBy("v")))
    assert pr.join(want_p, ["k", "v", "g"]).filter("abs(p - p2) > 1e-12").count() == 0
    one = ranking.percent_rank(df.limit(1), "v", "k", True, "p").first()
    assert one["p"] == 0.0


def test_category_paths_skip_orphans_and_cycles(spark):
    rows = [(1, "KIT", None), (2, "POT", 1), (3, None, 1), (4, "X", 3), (5, "A", 6), (6, "B", 5), (7, "O", 99)]
    cats = spark.createDataFrame(rows, "category_id long, category_code string, parent_category_id long")
    got = {r[0]: (r[3], r[4], r[5]) for r in dimensions.category_path(cats).collect()}
    assert got[1] == ("KIT", 0, 1) and got[2] == ("KIT.POT", 1, 1)
    assert got[3] == (None, 1, 1) and got[4] == (None, 2, 1)
    assert got[5] == got[6] == got[7] == (None, None, None)


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "customer_id long, phone string")
    assert checks.check_phone_format(empty, "phone").count() == 0
    stats = monitors.zscore_outliers(spark.createDataFrame([(1, 5.0), (2, 5.0)], "id long, v double"), "v")
    assert stats.count() == 0


def test_order_grain_metric_refuses_product_dimension(spark, sf001):
    import pytest

    from kurano.operators.metrics import GrainError
    from kurano.plans import metric_jobs

    with pytest.raises(GrainError):
        metric_jobs.order_metric_by_category(spark, sf001)


def test_metric_totals_do_not_change_with_a_dimension(spark, sf001):
    from kurano.plans import metric_jobs

    by_month = metric_jobs.metric_by_time(spark, sf001).agg(F.sum("revenue"), F.sum("order_count")).first()
    by_region = metric_jobs.metric_by_entity(spark, sf001).agg(F.sum("revenue"), F.sum("order_count")).first()
    assert tuple(by_month) == tuple(by_region)


def test_metric_pivot(spark):
    from kurano.operators.metrics import Dimension, Metric, query_metrics

    fact = spark.createDataFrame([(1, "関東", "2025-01", D("10")), (2, "関東", "2025-02", D("5")),
                                  (3, "関西", "2025-01", D("7"))],
                                 "order_id long, region string, month string, total_amount decimal(12,2)")
    out = query_metrics(fact, [Metric("revenue", "sum", "total_amount")], [Dimension("region", "region")],
                        pivot=("month", ["2025-01", "2025-02"]))
    got = {r["region"]: (r["2025-01"], r["2025-02"]) for r in out.collect()}
    assert got == {"関東": (D("10.00"), D("5.00")), "関西": (D("7.00"), None)}


def test_approx_quantiles_within_rank_error(spark, sf001):
    from kurano.plans import approx_jobs

    values = sorted(float(r[0]) for r in spark.read.parquet(f"{sf001}/order_lines.parquet")
                    .select("line_total").dropna().collect())
    n = len(values)
    for row in approx_jobs.approx_quantiles(spark, sf001).collect():
        q, v = row["probability"], float(row["value"])
        assert v in values
        at_most = sum(1 for x in values if x <= v)
        at_least = sum(1 for x in values if x >= v)
        assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n


def test_approx_daily_customers_within_five_percent(spark, sf001):
    from kurano.plans import approx_jobs

    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    exact = {r[0]: (r[1], r[2]) for r in orders.groupBy(F.to_date("created_at")).agg(
        F.count_distinct("customer_id"), F.count_distinct("order_id")).collect()}
    for row in approx_jobs.approx_daily_customers(spark, sf001).collect():
        customers, orders_n = exact[row["day"]]
        assert row["orders"] == orders_n
        assert abs(row["customers"] - customers) < 1 or abs(row["customers"] - customers) <= 0.05 * customers

"""Business-rule reconciliation: rows whose amounts or states contradict
each other. Child tables are aggregated per order before the join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurano.functions import completed_years
from kurano.operators.marts import open_orders
from kurano.operators.staging import margin_percent



def cent():
    """0.01 as an exact decimal literal."""
    return F.lit(0.01).cast("decimal(3,2)")


def rule_total_identity(orders: DataFrame) -> DataFrame:
    """Orders whose total is not subtotal + tax, and the count per customer."""
    bad = orders.filter(F.col("order_total") != F.col("subtotal") + F.col("tax_paid")).select(
        "order_id", "customer_id", "subtotal", "tax_paid", "order_total",
        (F.col("order_total") - (F.col("subtotal") + F.col("tax_paid"))).alias("difference"))
    per_customer = bad.groupBy("customer_id").agg(F.count("*").alias("customer_mismatch_count"))
    return bad.join(per_customer, "customer_id", "inner").select(
        "order_id", "customer_id", "subtotal", "tax_paid", "order_total", "difference", "customer_mismatch_count")


def rule_non_negative(orders: DataFrame) -> DataFrame:
    amounts = ["subtotal", "tax_amount", "shipping_fee", "total_amount"]
    neg = F.lit(False)
    for a in amounts:
        neg = neg | F.coalesce(F.col(a) < 0, F.lit(False))
    return orders.filter(neg).select("order_id", *amounts)


def rule_header_vs_lines(staged_orders_full: DataFrame, staged_lines: DataFrame) -> DataFrame:
    lines = staged_lines.filter("is_valid_record").groupBy("order_id").agg(F.sum("line_total").alias("lines_total"))
    o = staged_orders_full.filter(F.col("total_amount") > 0).select("order_id", "subtotal")
    j = o.join(lines, "order_id", "inner")
    diff = F.col("subtotal") - F.col("lines_total")
    return j.filter(F.abs(diff) > cent()).select("order_id", "subtotal", "lines_total", diff.alias("difference"))


def rule_line_total(lines: DataFrame) -> DataFrame:
    expected = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return lines.filter(F.abs(F.col("line_total") - expected) > cent()).select(
        "order_item_id", "quantity", "unit_price", "line_total", expected.alias("expected"))


def rule_age(shoppers: DataFrame, as_of: dt.date) -> DataFrame:
    a = F.lit(as_of).cast("date")
    b = F.col("birth_date")
    age = completed_years(b, a)
    recomputed = (F.year(a) - F.year(b) - F.when(F.dayofyear(a) < F.dayofyear(b), 1).otherwise(0)).cast("int")
    return shoppers.filter(b.isNotNull()).select("customer_id", "birth_date", age.alias("age"),
                                                  recomputed.alias("recomputed_age")).filter(
        F.abs(F.col("age") - F.col("recomputed_age")) > 1)


def rule_margin(products: DataFrame) -> DataFrame:
    p, c = F.col("unit_price"), F.col("cost")
    m = margin_percent(p, c)
    exact = (p - c) / p * 100
    kind = (
        F.when((p == 0) & m.isNotNull() & (m != -100), "ZERO_PRICE_ERROR")
        .when((p > 0) & (c > 0) & (F.abs(m - exact) > cent()), "CALCULATION_ERROR")
    )
    return products.select("product_id", "unit_price", "cost", m.alias("profit_margin"),
                           kind.alias("error_type")).filter(F.col("error_type").isNotNull())


def rule_payment_match(orders: DataFrame, payments: DataFrame) -> DataFrame:
    paid = payments.filter(F.col("payment_status") == "completed").groupBy("order_id").agg(
        F.sum("payment_amount").alias("_paid"), F.count("*").alias("_n"))
    o = open_orders(orders).filter(F.col("total_amount") > 0).select("order_id", "total_amount")
    j = o.join(paid, "order_id", "left")
    paid_c = F.coalesce(F.col("_paid"), F.lit(0).cast("decimal(22,2)"))
    diff = F.col("total_amount") - paid_c
    issue = F.when(F.col("_n").isNull(), "NO_PAYMENT").when(paid_c < F.col("total_amount"), "UNDERPAID").otherwise(
        "OVERPAID")
    return j.filter(F.abs(diff) > cent()).select("order_id", "total_amount", paid_c.alias("paid"),
                                               diff.alias("difference"), issue.alias("issue"))


def rule_status_vs_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    paid = payments.groupBy("order_id").agg(F.sum("payment_amount").alias("paid"),
                                            F.count("*").alias("payment_count"))
    j = orders.select("order_id", "order_status", "total_amount").join(paid, "order_id", "left")
    s, n, amt, tot = F.col("order_status"), F.coalesce("payment_count", F.lit(0)), F.col("paid"), F.col("total_amount")
    shipped = s.isin("shipped", "delivered")
    violation = (
        F.when(shipped & (n > 0) & (F.abs(amt - tot) > 1), "payment_amount_mismatch")
        .when(shipped & (n == 0), "missing_payment")
        .when(s.isin("pending", "processing") & (amt > tot), "overpayment")
        .when((s == "cancelled") & (amt > 0), "payment_for_cancelled_order")
    )
    return j.select("order_id", "order_status", "total_amount", "paid",
                    F.coalesce("payment_count", F.lit(0).cast("bigint")).alias("payment_count"),
                    violation.alias("violation")).filter(F.col("violation").isNotNull())


def rule_violation_counts(orders: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Always four rows: negative totals, future orders, completed payments off
    their order's total, huge totals."""
    a = F.lit(as_of).cast("date")
    hdr = orders.agg(
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("order_date") > a).alias("future_order"),
        F.count_if(F.col("total_amount") > 1_000_000).alias("huge_total"),
    )
    pay = payments.filter(F.col("payment_status") == "completed").join(
        orders.select("order_id", "total_amount"), "order_id", "inner").agg(
        F.count_if(F.abs(F.col("payment_amount") - F.col("total_amount")) > cent()).alias("payment_mismatch"))
    both = hdr.crossJoin(pay)
    return both.select(F.inline(F.array(
        *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
          for r in ["negative_total", "future_order", "payment_mismatch", "huge_total"]])))

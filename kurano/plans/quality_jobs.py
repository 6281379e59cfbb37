"""Quality scores, rule reconciliation and the quality scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.operators import quality, rules
from kurano.operators.checks import PHONE_PATTERN
from kurano.operators.quality import Validity
from kurano.plans.shop import DEFAULT_AS_OF, DEFAULT_AS_OF_TS, Shop
from kurano.plans.feed_jobs import LANDED_ORDERS_LOAD_SQL
from kurano.sources.landed import split_landed

COMPLETENESS = [("shoppers", "email"), ("shoppers", "phone"), ("shop_orders", "tax_amount"),
                ("catalog_products", "cost")]
UNIQUENESS = [("shoppers", "customer_id"), ("shoppers", "customer_name"), ("shoppers", "email"),
              ("shop_orders", "order_id"), ("catalog_products", "product_id")]
VALIDITY = [
    Validity("shoppers", "email", "contains_at", lambda: F.col("email").contains("@")),
    Validity("shop_orders", "total_amount", "positive", lambda: F.col("total_amount") > 0),
    Validity("order_lines", "quantity", "positive", lambda: F.col("quantity") > 0),
    Validity("catalog_products", "unit_price", "positive", lambda: F.col("unit_price") > 0),
    Validity("shoppers", "phone", "phone_format", lambda: F.col("phone").rlike(PHONE_PATTERN)),
]
KEY_CONSISTENCY = [("shop_orders", "shoppers", "customer_id"), ("order_lines", "catalog_products", "product_id"),
                   ("order_payments", "shop_orders", "order_id")]


def _tables(shop: Shop) -> dict[str, DataFrame]:
    """Tables as stored: every row counts, repeats included."""
    return {"shoppers": shop.shoppers(), "shop_orders": shop.raw_orders(), "order_lines": shop.lines(),
            "order_payments": shop.payments(), "catalog_products": shop.products()}


def score_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of present values in key columns, passing at 95%."""
    return quality.completeness(_tables(Shop(spark, tables_dir)), COMPLETENESS)


def score_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct values in key columns, passing only at 100%."""
    return quality.uniqueness(_tables(Shop(spark, tables_dir)), UNIQUENESS)


def score_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of values meeting their rule, passing at 90%."""
    return quality.validity(_tables(Shop(spark, tables_dir)), VALIDITY)


def score_key_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct child keys found among parent keys, passing at 95%."""
    return quality.key_consistency(_tables(Shop(spark, tables_dir)), KEY_CONSISTENCY)


def score_amount_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of order and payment pairs whose amounts agree, passing at 95%."""
    shop = Shop(spark, tables_dir)
    return quality.amount_consistency(shop.raw_orders(), shop.payments(), "shop_orders", "order_payments",
                                      "order_id", "total_amount", "payment_amount")


def _assessment(shop: Shop) -> DataFrame:
    t = _tables(shop)
    return quality.assessment(
        quality.completeness(t, COMPLETENESS), quality.uniqueness(t, UNIQUENESS), quality.validity(t, VALIDITY),
        quality.key_consistency(t, KEY_CONSISTENCY),
        quality.amount_consistency(shop.raw_orders(), shop.payments(), "shop_orders", "order_payments", "order_id",
                                   "total_amount", "payment_amount"),
        "total_amount", DEFAULT_AS_OF_TS)


def quality_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quality score in one long table."""
    return _assessment(Shop(spark, tables_dir))


def impact_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended action and priority of each data asset from its impact and contamination."""
    return quality.impact_priority(Shop(spark, tables_dir).impact())


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: score statistics, bands, pass rate, grade, status and impact-based priority."""
    shop = Shop(spark, tables_dir)
    return quality.scorecard(_assessment(shop), quality.impact_priority(shop.impact()))


def rule_total_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed orders whose total is not subtotal plus tax, with a per-customer count."""
    typed, _ = split_landed(Shop(spark, tables_dir).landed())
    return rules.rule_total_identity(typed)


def rule_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a negative amount."""
    return rules.rule_non_negative(Shop(spark, tables_dir).orders())


def rule_header_vs_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders whose subtotal differs from their valid lines."""
    shop = Shop(spark, tables_dir)
    return rules.rule_header_vs_lines(shop.orders(), shop.staged_lines())


def rule_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose total differs from quantity times price."""
    return rules.rule_line_total(Shop(spark, tables_dir).lines())


def rule_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose age differs from a day-of-year recomputation by more than a year."""
    return rules.rule_age(Shop(spark, tables_dir).shoppers(), DEFAULT_AS_OF)


def rule_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose margin breaks the margin rules."""
    return rules.rule_margin(Shop(spark, tables_dir).products())


def rule_payment_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open positive orders whose completed payments do not match the total."""
    shop = Shop(spark, tables_dir)
    return rules.rule_payment_match(shop.open_orders(), shop.payments())


def rule_status_vs_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose status contradicts their payments."""
    shop = Shop(spark, tables_dir)
    return rules.rule_status_vs_payment(shop.orders(), shop.payments())


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of negative totals, future orders, mismatched payments and huge totals."""
    shop = Shop(spark, tables_dir)
    return rules.rule_violation_counts(shop.orders(), shop.payments(), DEFAULT_AS_OF)


# Reference SQL (DuckDB, tables as views under their names).

SCORE_COMPLETENESS_SQL = """
WITH e AS (
  SELECT 'shoppers' AS table_name, 'email' AS column_name, count(*) AS t, count(email) AS g FROM shoppers
  UNION ALL SELECT 'shoppers', 'phone', count(*), count(phone) FROM shoppers
  UNION ALL SELECT 'shop_orders', 'tax_amount', count(*), count(tax_amount) FROM shop_orders
  UNION ALL SELECT 'catalog_products', 'cost', count(*), count(cost) FROM catalog_products)
SELECT table_name, column_name, t AS total_rows, g AS good_rows,
       CAST(round(CAST(g AS DECIMAL(20,0)) * 100 / nullif(t, 0), 2) AS DECIMAL(5,2)) AS score,
       CASE WHEN t > 0 AND g * 100 >= t * 95 THEN 'PASS' ELSE 'FAIL' END AS status
FROM e
"""

SCORE_UNIQUENESS_SQL = """
WITH e AS (
  SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, count(customer_id) AS t,
         count(DISTINCT customer_id) AS g FROM shoppers
  UNION ALL SELECT 'shoppers', 'customer_name', count(customer_name), count(DISTINCT customer_name) FROM shoppers
  UNION ALL SELECT 'shoppers', 'email', count(email), count(DISTINCT email) FROM shoppers
  UNION ALL SELECT 'shop_orders', 'order_id', count(order_id), count(DISTINCT order_id) FROM shop_orders
  UNION ALL SELECT 'catalog_products', 'product_id', count(product_id), count(DISTINCT product_id)
            FROM catalog_products)
SELECT table_name, column_name, t AS total_rows, g AS good_rows,
       CAST(round(CAST(g AS DECIMAL(20,0)) * 100 / nullif(t, 0), 2) AS DECIMAL(5,2)) AS score,
       CASE WHEN t > 0 AND g = t THEN 'PASS' ELSE 'FAIL' END AS status
FROM e
"""

SCORE_VALIDITY_SQL = """
WITH e AS (
  SELECT 'shoppers' AS table_name, 'email' AS column_name, 'contains_at' AS rule, count(email) AS t,
         count(*) FILTER (WHERE contains(email, '@')) AS g FROM shoppers
  UNION ALL SELECT 'shop_orders', 'total_amount', 'positive', count(total_amount),
         count(*) FILTER (WHERE total_amount > 0) FROM shop_orders
  UNION ALL SELECT 'order_lines', 'quantity', 'positive', count(quantity), count(*) FILTER (WHERE quantity > 0)
            FROM order_lines
  UNION ALL SELECT 'catalog_products', 'unit_price', 'positive', count(unit_price),
         count(*) FILTER (WHERE unit_price > 0) FROM catalog_products
  UNION ALL SELECT 'shoppers', 'phone', 'phone_format', count(phone),
         count(*) FILTER (WHERE regexp_full_match(phone,
           '(090|080|070)-[0-9]{4}-[0-9]{4}|0[0-9]{1,3}-[0-9]{4}-[0-9]{4}')) FROM shoppers)
SELECT table_name, column_name, rule, t AS total_rows, g AS good_rows,
       CAST(round(CAST(g AS DECIMAL(20,0)) * 100 / nullif(t, 0), 2) AS DECIMAL(5,2)) AS score,
       CASE WHEN t > 0 AND g * 100 >= t * 90 THEN 'PASS' ELSE 'FAIL' END AS status
FROM e
"""

SCORE_KEY_CONSISTENCY_SQL = """
WITH e AS (
  SELECT 'shop_orders' AS child_table, 'shoppers' AS parent_table, 'customer_id' AS column_name,
         count(*) AS t, count(*) FILTER (WHERE k IN (SELECT customer_id FROM shoppers)) AS g
  FROM (SELECT DISTINCT customer_id AS k FROM shop_orders WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'order_lines', 'catalog_products', 'product_id', count(*),
         count(*) FILTER (WHERE k IN (SELECT product_id FROM catalog_products))
  FROM (SELECT DISTINCT product_id AS k FROM order_lines WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'order_payments', 'shop_orders', 'order_id', count(*),
         count(*) FILTER (WHERE k IN (SELECT order_id FROM shop_orders))
  FROM (SELECT DISTINCT order_id AS k FROM order_payments WHERE order_id IS NOT NULL))
SELECT child_table, parent_table, column_name, t AS total_keys, g AS good_keys,
       CAST(round(CAST(g AS DECIMAL(20,0)) * 100 / nullif(t, 0), 2) AS DECIMAL(5,2)) AS score,
       CASE WHEN t > 0 AND g * 100 >= t * 95 THEN 'PASS' ELSE 'FAIL' END AS status
FROM e
"""

SCORE_AMOUNT_CONSISTENCY_SQL = """
WITH j AS (
  SELECT count(*) AS t, count(*) FILTER (WHERE abs(o.total_amount - p.payment_amount) <= 0.01) AS g
  FROM shop_orders o JOIN order_payments p USING (order_id)
  WHERE o.total_amount IS NOT NULL AND p.payment_amount IS NOT NULL)
SELECT 'shop_orders' AS left_table, 'order_payments' AS right_table, t AS total_pairs, g AS good_pairs,
       CAST(round(CAST(g AS DECIMAL(20,0)) * 100 / nullif(t, 0), 2) AS DECIMAL(5,2)) AS score,
       CASE WHEN t > 0 AND g * 100 >= t * 95 THEN 'PASS' ELSE 'FAIL' END AS status
FROM j
"""

IMPACT_PRIORITY_SQL = """
SELECT data_asset, key_field, business_impact, data_contamination,
  CASE WHEN business_impact = 'HIGH' AND data_contamination = 'HIGH' THEN 'URGENT_FIX'
       WHEN business_impact = 'HIGH' AND data_contamination = 'MEDIUM' THEN 'IMPROVE'
       WHEN business_impact = 'MEDIUM' AND data_contamination = 'HIGH' THEN 'IMPROVE'
       WHEN business_impact = 'HIGH' AND data_contamination = 'LOW' THEN 'MAINTAIN'
       WHEN business_impact = 'MEDIUM' AND data_contamination = 'MEDIUM' THEN 'MONITOR'
       WHEN business_impact = 'LOW' AND data_contamination = 'HIGH' THEN 'CONSIDER_FIX'
       WHEN (business_impact, data_contamination) IN (('MEDIUM', 'LOW'), ('LOW', 'MEDIUM'), ('LOW', 'LOW'))
         THEN 'MONITOR' END AS action,
  CAST(CASE WHEN business_impact = 'HIGH' AND data_contamination = 'HIGH' THEN 1
       WHEN business_impact = 'HIGH' AND data_contamination = 'MEDIUM' THEN 2
       WHEN business_impact = 'MEDIUM' AND data_contamination = 'HIGH' THEN 3
       WHEN business_impact = 'HIGH' AND data_contamination = 'LOW' THEN 4
       WHEN business_impact = 'MEDIUM' AND data_contamination = 'MEDIUM' THEN 5
       WHEN business_impact = 'LOW' AND data_contamination = 'HIGH' THEN 6
       WHEN (business_impact, data_contamination) IN (('MEDIUM', 'LOW'), ('LOW', 'MEDIUM'), ('LOW', 'LOW'))
         THEN 6 END AS INTEGER) AS action_priority,
  priority_rank
FROM quality_impact
"""

RULE_NON_NEGATIVE_SQL = """
SELECT DISTINCT order_id, subtotal, tax_amount, shipping_fee, total_amount FROM shop_orders
WHERE subtotal < 0 OR tax_amount < 0 OR shipping_fee < 0 OR total_amount < 0
"""

RULE_HEADER_VS_LINES_SQL = """
WITH o AS (SELECT DISTINCT order_id, subtotal FROM shop_orders WHERE total_amount > 0),
l AS (SELECT order_id, sum(line_total) AS t FROM order_lines
      WHERE quantity > 0 AND unit_price > 0 AND line_total = quantity * unit_price GROUP BY order_id)
SELECT o.order_id, o.subtotal, l.t AS lines_total, o.subtotal - l.t AS difference
FROM o JOIN l USING (order_id) WHERE abs(o.subtotal - l.t) > 0.01
"""

RULE_LINE_TOTAL_SQL = """
SELECT order_item_id, quantity, unit_price, line_total, quantity * unit_price AS expected FROM order_lines
WHERE abs(line_total - quantity * unit_price) > 0.01
"""

RULE_MARGIN_SQL = """
WITH m AS (
  SELECT product_id, unit_price, cost,
         CAST(CASE WHEN unit_price > 0 AND cost > 0 THEN round((unit_price - cost) * 100 / unit_price, 2)
                   WHEN (cost IS NULL OR cost = 0) AND unit_price > 0 THEN 100
                   WHEN (unit_price IS NULL OR unit_price = 0) AND cost > 0 THEN -100 END AS DECIMAL(10,2)) AS pm
  FROM catalog_products)
SELECT * FROM (
  SELECT product_id, unit_price, cost, pm AS profit_margin,
         CASE WHEN unit_price = 0 AND pm IS NOT NULL AND pm <> -100 THEN 'ZERO_PRICE_ERROR'
              WHEN unit_price > 0 AND cost > 0 AND abs(pm - (unit_price - cost) * 100 / unit_price) > 0.01
                THEN 'CALCULATION_ERROR' END AS error_type
  FROM m) WHERE error_type IS NOT NULL
"""

RULE_PAYMENT_MATCH_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders
           WHERE total_amount > 0 AND order_status NOT IN ('cancelled', 'refunded')),
p AS (SELECT order_id, sum(payment_amount) AS s FROM order_payments WHERE payment_status = 'completed'
      GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(coalesce(p.s, 0) AS DECIMAL(22,2)) AS paid,
       o.total_amount - coalesce(p.s, 0) AS difference,
       CASE WHEN p.s IS NULL THEN 'NO_PAYMENT' WHEN coalesce(p.s, 0) < o.total_amount THEN 'UNDERPAID'
            ELSE 'OVERPAID' END AS issue
FROM o LEFT JOIN p USING (order_id) WHERE abs(o.total_amount - coalesce(p.s, 0)) > 0.01
"""

RULE_STATUS_VS_PAYMENT_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status, total_amount FROM shop_orders),
p AS (SELECT order_id, sum(payment_amount) AS paid, count(*) AS n FROM order_payments GROUP BY order_id),
j AS (
  SELECT o.order_id, o.order_status, o.total_amount, p.paid, coalesce(p.n, 0) AS payment_count,
    CASE WHEN o.order_status IN ('shipped', 'delivered') AND coalesce(p.n, 0) > 0
              AND abs(p.paid - o.total_amount) > 1 THEN 'payment_amount_mismatch'
         WHEN o.order_status IN ('shipped', 'delivered') AND coalesce(p.n, 0) = 0 THEN 'missing_payment'
         WHEN o.order_status IN ('pending', 'processing') AND p.paid > o.total_amount THEN 'overpayment'
         WHEN o.order_status = 'cancelled' AND p.paid > 0 THEN 'payment_for_cancelled_order' END AS violation
  FROM o LEFT JOIN p USING (order_id))
SELECT * FROM j WHERE violation IS NOT NULL
"""

RULE_VIOLATION_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount FROM shop_orders)
SELECT 'negative_total' AS rule, (SELECT count(*) FROM o WHERE total_amount < 0) AS violations
UNION ALL SELECT 'future_order', (SELECT count(*) FROM o WHERE order_date > DATE '2026-01-01')
UNION ALL SELECT 'payment_mismatch', (SELECT count(*) FROM order_payments p JOIN o USING (order_id)
                                      WHERE p.payment_status = 'completed'
                                        AND abs(p.payment_amount - o.total_amount) > 0.01)
UNION ALL SELECT 'huge_total', (SELECT count(*) FROM o WHERE total_amount > 1000000)
"""

RULE_AGE_SQL = """
SELECT * FROM (
  SELECT customer_id, birth_date, CAST(extract(year FROM age(DATE '2026-01-01', birth_date)) AS INTEGER) AS age,
         CAST(2026 - year(birth_date) - CASE WHEN 1 < dayofyear(birth_date) THEN 1 ELSE 0 END AS INTEGER)
           AS recomputed_age
  FROM shoppers WHERE birth_date IS NOT NULL) WHERE abs(age - recomputed_age) > 1
"""

RULE_TOTAL_IDENTITY_SQL = f"""
WITH v AS ({LANDED_ORDERS_LOAD_SQL}),
b AS (SELECT order_id, customer_id, subtotal, tax_paid, order_total, order_total - (subtotal + tax_paid) AS difference
      FROM v WHERE order_total <> subtotal + tax_paid)
SELECT b.*, count(*) OVER (PARTITION BY customer_id) AS customer_mismatch_count FROM b
"""

QUALITY_ASSESSMENT_SQL = f"""
SELECT table_name, column_name, 'completeness' AS dimension, total_rows, good_rows, score, status,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS assessed_at FROM ({SCORE_COMPLETENESS_SQL})
UNION ALL SELECT table_name, column_name, 'uniqueness', total_rows, good_rows, score, status,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' FROM ({SCORE_UNIQUENESS_SQL})
UNION ALL SELECT table_name, column_name, 'validity', total_rows, good_rows, score, status,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' FROM ({SCORE_VALIDITY_SQL})
UNION ALL SELECT child_table, column_name, 'consistency', total_keys, good_keys, score, status,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' FROM ({SCORE_KEY_CONSISTENCY_SQL})
UNION ALL SELECT left_table, 'total_amount', 'consistency', total_pairs, good_pairs, score, status,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' FROM ({SCORE_AMOUNT_CONSISTENCY_SQL})
"""

QUALITY_SCORECARD_SQL = f"""
WITH q AS ({QUALITY_ASSESSMENT_SQL}),
i AS ({IMPACT_PRIORITY_SQL}),
best AS (SELECT data_asset, arg_min((business_impact, action, action_priority),
                                    (coalesce(action_priority, 1073741824), priority_rank)) AS p
         FROM i GROUP BY data_asset),
t AS (SELECT table_name, CAST(round(avg(score), 2) AS DECIMAL(5,2)) AS avg_score, min(score) AS min_score,
             max(score) AS max_score, count(*) FILTER (WHERE score >= 95) AS excellent_count,
             count(*) FILTER (WHERE score >= 80 AND score < 95) AS good_count,
             count(*) FILTER (WHERE score < 80) AS poor_count,
             CAST(round(CAST(count(*) FILTER (WHERE status = 'PASS') AS DECIMAL(20,0)) * 100 / count(*), 2)
                  AS DECIMAL(5,2)) AS pass_rate,
             count(*) FILTER (WHERE status = 'FAIL') AS failures
      FROM q WHERE score IS NOT NULL GROUP BY table_name)
SELECT t.table_name, t.avg_score, t.min_score, t.max_score, t.excellent_count, t.good_count, t.poor_count,
       t.pass_rate,
       CASE WHEN t.avg_score >= 95 THEN 'EXCELLENT' WHEN t.avg_score >= 80 THEN 'GOOD' WHEN t.avg_score >= 60 THEN 'FAIR'
            ELSE 'POOR' END AS grade,
       t.failures,
       CASE WHEN t.failures = 0 THEN 'HEALTHY' WHEN t.failures <= 2 THEN 'WARNING' ELSE 'CRITICAL' END AS table_status,
       coalesce(best.p[1], 'UNKNOWN') AS impact_level, coalesce(best.p[2], 'ASSESS') AS action,
       CAST(coalesce(best.p[3], 99) AS INTEGER) AS action_priority
FROM t LEFT JOIN best ON best.data_asset = 'stg_' || t.table_name
"""

"""Mart jobs: rollups, customer and product marts, daily sales and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurano.operators import history, marts, rollups
from kurano.plans.shop import DEFAULT_AS_OF, Shop
from kurano.plans.star_jobs import _ORDER_FACT_BODY, Star


def order_item_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: counts, sums and price range of its valid lines, checked against the subtotal."""
    return Star(spark, tables_dir).item_rollup()


def payment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order with valid payments: count, amount, latest completion and outcome flags."""
    return Star(spark, tables_dir).payment_rollup()


def shipment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order with valid shipments: count, dates, outcome flags and mean lead time."""
    return Star(spark, tables_dir).shipment_rollup()


def fulfillment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fulfilment status and shipping and delivery lags of each valid order."""
    star = Star(spark, tables_dir)
    return rollups.fulfillment_status(star.shop.valid_orders(), star.payment_rollup(), star.shipment_rollup())


def order_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's line count and its food and drink line counts."""
    shop = Shop(spark, tables_dir)
    return marts.order_category_counts(shop.orders(), shop.lines(), shop.products())


def customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last order, order count, spend and food and drink lines."""
    shop = Shop(spark, tables_dir)
    counts = marts.order_category_counts(shop.orders(), shop.lines(), shop.products())
    return marts.customer_order_totals(shop.shoppers(), shop.orders(), counts)


def order_basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: list-price basket value, food and drink composition and the customer's order number."""
    shop = Shop(spark, tables_dir)
    return marts.order_basket_summary(shop.orders(), shop.lines(), shop.products())


def customer_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, first and last order time, spend before and after tax, new or returning."""
    shop = Shop(spark, tables_dir)
    return marts.customer_lifetime(shop.shoppers(), shop.orders())


def customer_net_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: totals without cancelled or refunded orders and lifetime value from completed payments."""
    shop = Shop(spark, tables_dir)
    return marts.customer_net_value(shop.shoppers(), shop.open_orders(), shop.payments())


def product_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: units, revenue, orders and profit at current cost over open orders."""
    shop = Shop(spark, tables_dir)
    return marts.product_profit(shop.products(), shop.categories(), shop.lines(), shop.open_orders())


def order_payment_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: payment status by priority, latest payment method and date, line totals."""
    shop = Shop(spark, tables_dir)
    return marts.order_payment_state(shop.orders(), shop.payments(), shop.lines())


def _daily(star: Star) -> DataFrame:
    return marts.daily_sales(star.order_fact_full(), star.order_item_fact(), star.calendar())


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with sales: order, customer and product counts, amounts and calendar attributes."""
    return _daily(Star(spark, tables_dir))


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales with the previous day's sales, the change and 7- and 30-row means."""
    return marts.sales_trend(_daily(Star(spark, tables_dir)))


def sales_trend_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day, zero-filled, with 7- and 30-day means."""
    star = Star(spark, tables_dir)
    return marts.sales_trend_calendar(_daily(star), star.calendar())


def product_sales_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid product: sales measures, lifecycle stage, ranks and ABC class."""
    star = Star(spark, tables_dir)
    valid = star.shop.staged_products().filter("is_valid_record")
    return marts.product_sales_lifecycle(valid, star.order_item_fact(), DEFAULT_AS_OF)


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which customers are champions and which are at risk, as of the analysis date."""
    star = Star(spark, tables_dir)
    current = history.current_versions(star.versions())
    return marts.rfm_segments(current, star.order_fact_full(), DEFAULT_AS_OF)


def dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product per name and category: the newest update, then the lowest id."""
    products = Shop(spark, tables_dir).products()
    return marts.dedupe_latest(
        products, ["product_name", "category_id"], "updated_at", "product_id",
        ["product_id", "product_name", "category_id", "unit_price", "updated_at"])


# Reference SQL (DuckDB, tables as views under their names).

_VALID_LINES = """
  SELECT * FROM order_lines
  WHERE quantity > 0 AND unit_price > 0 AND line_total = quantity * unit_price
"""

ORDER_ITEM_ROLLUP_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, subtotal FROM shop_orders),
l AS (
  SELECT order_id, count(*) AS n, sum(quantity) AS q, sum(line_total) AS t, min(unit_price) AS lo,
         max(unit_price) AS hi, round(avg(unit_price), 2) AS av
  FROM ({_VALID_LINES}) GROUP BY order_id)
SELECT o.order_id, o.subtotal, coalesce(l.n, 0) AS item_count, coalesce(l.q, 0) AS total_quantity,
       coalesce(l.t, 0) AS items_total, l.lo AS min_unit_price, l.hi AS max_unit_price,
       CAST(l.av AS DECIMAL(14,2)) AS avg_unit_price,
       CASE WHEN l.n IS NULL THEN NULL ELSE abs(o.subtotal - l.t) < 0.01 END AS is_subtotal_consistent
FROM o LEFT JOIN l USING (order_id)
"""

_VALID_PAYMENTS = """
  SELECT * FROM order_payments
  WHERE NOT (payment_amount < 0 OR (payment_status = 'completed' AND payment_date IS NULL))
"""

PAYMENT_ROLLUP_SQL = f"""
SELECT order_id, count(*) AS payment_count, sum(payment_amount) AS total_paid,
       max(CASE WHEN payment_status = 'completed' THEN payment_date END) AS last_completed_date,
       bool_or(payment_status = 'completed') AS has_completed, bool_or(payment_status = 'failed') AS has_failed,
       bool_or(payment_status = 'refunded') AS has_refunded, min(payment_method) AS first_method
FROM ({_VALID_PAYMENTS}) GROUP BY order_id
"""

_VALID_SHIPMENTS = """
  SELECT * FROM order_shipments
  WHERE NOT ((shipment_status = 'delivered' AND actual_delivery_date IS NULL)
             OR coalesce(shipped_date > actual_delivery_date, false))
"""

SHIPMENT_ROLLUP_SQL = f"""
SELECT order_id, count(*) AS shipment_count, min(shipped_date) AS first_shipped_date,
       max(actual_delivery_date) AS last_delivered_date, bool_or(shipment_status = 'delivered') AS has_delivered,
       bool_or(shipment_status = 'returned') AS has_returned,
       bool_or(coalesce(actual_delivery_date > estimated_delivery_date, false)) AS has_delayed,
       avg(date_diff('day', shipped_date, actual_delivery_date)) AS avg_lead_time_days
FROM ({_VALID_SHIPMENTS}) GROUP BY order_id
"""

FULFILLMENT_STATUS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE total_amount > 0),
p AS ({PAYMENT_ROLLUP_SQL}), s AS ({SHIPMENT_ROLLUP_SQL})
SELECT o.order_id, o.order_date,
       CAST(date_diff('day', o.order_date, s.first_shipped_date) AS INTEGER) AS order_to_ship_days,
       CAST(date_diff('day', o.order_date, s.last_delivered_date) AS INTEGER) AS order_to_delivery_days,
       CASE WHEN coalesce(s.has_returned, false) THEN 'returned'
            WHEN coalesce(s.has_delivered, false) AND coalesce(p.has_completed, false) THEN 'completed'
            WHEN coalesce(s.has_delivered, false) THEN 'delivered_without_payment'
            WHEN coalesce(p.has_completed, false) THEN 'paid_not_shipped'
            WHEN coalesce(p.has_failed, false) THEN 'payment_failed'
            ELSE 'pending' END AS fulfillment_status
FROM o LEFT JOIN p USING (order_id) LEFT JOIN s USING (order_id)
"""

ORDER_CATEGORY_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders),
l AS (
  SELECT l.order_id, count(*) AS n, count(*) FILTER (WHERE p.sku LIKE 'FOD-%') AS f,
         count(*) FILTER (WHERE p.sku LIKE 'BEV-%') AS d
  FROM order_lines l LEFT JOIN catalog_products p USING (product_id) GROUP BY l.order_id)
SELECT o.order_id, o.customer_id, o.order_date, coalesce(l.n, 0) AS line_count, coalesce(l.f, 0) AS food_line_count,
       coalesce(l.d, 0) AS drink_line_count
FROM o LEFT JOIN l USING (order_id)
"""

CUSTOMER_ORDER_TOTALS_SQL = f"""
WITH c AS ({ORDER_CATEGORY_COUNTS_SQL}),
o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM shop_orders),
a AS (
  SELECT o.customer_id, min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
         count(*) AS order_count, sum(o.total_amount) AS total_spend, sum(c.food_line_count) AS f,
         sum(c.drink_line_count) AS d
  FROM o JOIN c USING (order_id) GROUP BY o.customer_id)
SELECT s.customer_id, s.customer_name, a.first_order_date, a.last_order_date, coalesce(a.order_count, 0) AS order_count,
       CAST(coalesce(a.total_spend, 0) AS DECIMAL(22,2)) AS total_spend, coalesce(a.f, 0) AS food_line_count,
       coalesce(a.d, 0) AS drink_line_count
FROM shoppers s LEFT JOIN a USING (customer_id)
"""

ORDER_BASKET_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, created_at FROM shop_orders),
l AS (
  SELECT l.order_id, sum(p.unit_price) AS cost, count(*) AS n, count(*) FILTER (WHERE p.sku LIKE 'FOD-%') AS f,
         count(*) FILTER (WHERE p.sku LIKE 'BEV-%') AS d
  FROM order_lines l JOIN catalog_products p USING (product_id) GROUP BY l.order_id)
SELECT o.order_id, o.customer_id, o.created_at, CAST(l.cost AS DECIMAL(20,2)) AS order_cost, l.n AS line_count,
       l.f AS food_count, l.d AS drink_count, l.f > 0 AS is_food_order, l.d > 0 AS is_drink_order,
       CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.created_at, o.order_id) AS INTEGER)
         AS customer_order_number
FROM o LEFT JOIN l USING (order_id)
"""

CUSTOMER_LIFETIME_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
a AS (
  SELECT customer_id, count(DISTINCT order_id) AS n, min(created_at) AS lo, max(created_at) AS hi,
         sum(subtotal) AS st, sum(tax_amount) AS tx, sum(total_amount) AS tt
  FROM o GROUP BY customer_id)
SELECT s.customer_id, s.customer_name, a.n AS order_count, a.lo AS first_ordered_at, a.hi AS last_ordered_at,
       a.st AS lifetime_subtotal, a.tx AS lifetime_tax, a.tt AS lifetime_spend,
       CASE WHEN a.n > 1 THEN 'returning' ELSE 'new' END AS customer_type
FROM shoppers s LEFT JOIN a USING (customer_id)
"""

CUSTOMER_NET_VALUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM shop_orders
           WHERE order_status NOT IN ('cancelled', 'refunded')),
a AS (SELECT customer_id, min(order_date) AS lo, max(order_date) AS hi, count(*) AS n, sum(total_amount) AS t
      FROM o GROUP BY customer_id),
p AS (SELECT o.customer_id, sum(p.payment_amount) AS v
      FROM order_payments p JOIN o USING (order_id) WHERE p.payment_status = 'completed' GROUP BY o.customer_id)
SELECT s.customer_id, a.lo AS first_order_date, a.hi AS last_order_date, coalesce(a.n, 0) AS total_orders,
       CAST(coalesce(a.t, 0) AS DECIMAL(15,2)) AS total_amount,
       CAST(coalesce(round(a.t / a.n, 2), 0) AS DECIMAL(15,2)) AS avg_order_value,
       CAST(coalesce(p.v, 0) AS DECIMAL(15,2)) AS lifetime_value
FROM shoppers s LEFT JOIN a USING (customer_id) LEFT JOIN p USING (customer_id)
"""

PRODUCT_PROFIT_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status NOT IN ('cancelled', 'refunded')),
l AS (
  SELECT l.product_id, sum(l.quantity) AS u, sum(l.line_total) AS r, count(DISTINCT l.order_id) AS n,
         sum(CASE WHEN p.cost IS NULL THEN 0 ELSE (l.unit_price - p.cost) * l.quantity END) AS pr
  FROM order_lines l JOIN catalog_products p USING (product_id)
  WHERE l.order_id IN (SELECT order_id FROM o) GROUP BY l.product_id)
SELECT p.product_id, p.product_name, c.category_name, coalesce(l.u, 0) AS units_sold,
       CAST(coalesce(l.r, 0) AS DECIMAL(22,2)) AS revenue, coalesce(l.n, 0) AS order_count,
       CAST(coalesce(l.pr, 0) AS DECIMAL(22,2)) AS profit
FROM catalog_products p LEFT JOIN l USING (product_id) LEFT JOIN product_categories c USING (category_id)
"""

ORDER_PAYMENT_STATE_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
p AS (
  SELECT order_id, bool_or(payment_status = 'completed') AS c, bool_or(payment_status = 'failed') AS f,
         bool_or(payment_status = 'refunded') AS r, bool_or(payment_status = 'pending') AS pe,
         arg_max_null(payment_method, (payment_date IS NOT NULL, coalesce(payment_date, DATE '0001-01-01'), payment_id))
           AS m,
         max(payment_date) AS d, count(*) AS n
  FROM order_payments GROUP BY order_id),
l AS (SELECT order_id, count(*) AS n, sum(quantity) AS q FROM order_lines GROUP BY order_id)
SELECT o.order_id,
       CASE WHEN p.c THEN 'completed' WHEN p.f THEN 'failed' WHEN p.r THEN 'refunded' WHEN p.pe THEN 'pending' END
         AS payment_status,
       p.m AS latest_payment_method, p.d AS latest_payment_date, coalesce(p.n, 0) AS payment_count,
       coalesce(l.n, 0) AS line_count, coalesce(l.q, 0) AS total_quantity
FROM o LEFT JOIN p USING (order_id) LEFT JOIN l USING (order_id)
"""

DEDUPE_LATEST_SQL = """
SELECT product_id, product_name, category_id, unit_price, updated_at, group_size FROM (
  SELECT *, row_number() OVER (PARTITION BY product_name, category_id ORDER BY updated_at DESC, product_id) AS rn,
         count(*) OVER (PARTITION BY product_name, category_id) AS group_size
  FROM catalog_products) WHERE rn = 1
"""

# Marts over the star (the star SQL builds the history and the facts).

_DAILY = f"""
{_ORDER_FACT_BODY},
d AS (SELECT order_date, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
             sum(total_amount) AS total_sales, sum(subtotal) AS subtotal_sum, sum(tax_amount) AS tax_sum,
             sum(shipping_fee) AS shipping_sum FROM fact GROUP BY order_date),
di AS (SELECT order_date, count(DISTINCT product_id) AS product_count, sum(quantity) AS units_sold,
              sum(line_total) AS line_sales FROM items GROUP BY order_date),
daily AS (
  SELECT d.order_date, d.order_count, d.customer_count, coalesce(di.product_count, 0) AS product_count,
         d.total_sales, CAST(round(d.total_sales / d.order_count, 2) AS DECIMAL(22,2)) AS avg_order_value,
         d.subtotal_sum, d.tax_sum, d.shipping_sum, coalesce(di.units_sold, 0) AS units_sold,
         CAST(coalesce(di.line_sales, 0) AS DECIMAL(22,2)) AS line_sales,
         CAST(dayofweek(d.order_date) AS INTEGER) AS day_of_week, dayofweek(d.order_date) IN (0, 6) AS is_weekend
  FROM d LEFT JOIN di USING (order_date))
"""

DAILY_SALES_SQL = f"WITH {_DAILY} SELECT * FROM daily"

SALES_TREND_SQL = f"""
WITH {_DAILY}
SELECT order_date, total_sales, lag(total_sales) OVER w AS prev_sales,
       total_sales - lag(total_sales) OVER w AS sales_change,
       avg(CAST(total_sales AS DOUBLE)) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
       avg(CAST(total_sales AS DOUBLE)) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30
FROM daily WINDOW w AS (ORDER BY order_date)
"""

SALES_TREND_CALENDAR_SQL = f"""
WITH {_DAILY},
cal AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-30', INTERVAL 1 DAY)) AS DATE) AS date),
z AS (SELECT cal.date, CAST(coalesce(daily.total_sales, 0) AS DECIMAL(22,2)) AS total_sales
      FROM cal LEFT JOIN daily ON daily.order_date = cal.date)
SELECT date, total_sales,
       avg(CAST(total_sales AS DOUBLE)) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7_calendar,
       avg(CAST(total_sales AS DOUBLE)) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
         AS ma30_calendar
FROM z
"""

PRODUCT_SALES_LIFECYCLE_SQL = f"""
WITH {_ORDER_FACT_BODY},
a AS (SELECT product_id, count(DISTINCT order_id) AS oc, count(DISTINCT customer_id) AS cc, sum(quantity) AS u,
             sum(line_total) AS s, min(order_date) AS lo, max(order_date) AS hi FROM items GROUP BY product_id),
b AS (SELECT vp.product_id, coalesce(a.oc, 0) AS order_count, coalesce(a.cc, 0) AS customer_count,
             coalesce(a.u, 0) AS units_sold, CAST(coalesce(a.s, 0) AS DECIMAL(22,2)) AS sales, a.lo AS first_sale_date,
             a.hi AS last_sale_date, CAST(date_diff('day', a.hi, DATE '2026-01-01') AS INTEGER) AS days_since_last_sale
      FROM vp LEFT JOIN a USING (product_id))
SELECT product_id, order_count, customer_count, units_sold, sales, first_sale_date, last_sale_date,
       days_since_last_sale,
       CASE WHEN days_since_last_sale <= 30 THEN 'Active' WHEN days_since_last_sale <= 90 THEN 'Declining'
            WHEN days_since_last_sale <= 180 THEN 'At Risk' ELSE 'Inactive' END AS lifecycle,
       CAST(row_number() OVER (ORDER BY sales DESC, product_id) AS INTEGER) AS sales_rank,
       CAST(row_number() OVER (ORDER BY units_sold DESC, product_id) AS INTEGER) AS units_rank,
       CAST(row_number() OVER (ORDER BY customer_count DESC, product_id) AS INTEGER) AS customer_rank,
       percent_rank() OVER (ORDER BY sales) AS sales_percent_rank,
       CASE WHEN percent_rank() OVER (ORDER BY sales DESC) <= 0.2 THEN 'A'
            WHEN percent_rank() OVER (ORDER BY sales DESC) <= 0.5 THEN 'B' ELSE 'C' END AS abc_class
FROM b
"""

RFM_SEGMENTS_SQL = f"""
WITH {_ORDER_FACT_BODY},
a AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS t, max(order_date) AS last FROM fact GROUP BY 1),
c AS (SELECT v.customer_id, coalesce(a.n, 0) AS order_count, CAST(coalesce(a.t, 0) AS DECIMAL(22,2)) AS total_spend,
             a.last AS last_order_date, CAST(date_diff('day', a.last, DATE '2026-01-01') AS INTEGER) AS recency_days
      FROM v LEFT JOIN a USING (customer_id) WHERE v.is_current),
scored AS (SELECT *,
        CAST(CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 60 THEN 4 WHEN recency_days <= 90 THEN 3
                  WHEN recency_days <= 180 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
        CAST(CASE WHEN order_count >= 10 THEN 5 WHEN order_count >= 5 THEN 4 WHEN order_count >= 3 THEN 3
                  WHEN order_count >= 2 THEN 2 ELSE 1 END AS INTEGER) AS f_score,
        CAST(CASE WHEN total_spend >= 100000 THEN 5 WHEN total_spend >= 50000 THEN 4 WHEN total_spend >= 20000 THEN 3
                  WHEN total_spend >= 10000 THEN 2 ELSE 1 END AS INTEGER) AS m_score
      FROM c)
SELECT customer_id, order_count, total_spend, last_order_date, recency_days, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost Customers' ELSE 'Potential Loyalists' END AS segment,
       CASE WHEN total_spend >= 100000 THEN 'High Value' WHEN total_spend >= 50000 THEN 'Medium Value'
            ELSE 'Low Value' END AS value_segment
FROM scored
"""


def category_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly line revenue, units and orders per product category."""
    return marts.category_monthly_sales(Star(spark, tables_dir).current_state_star())


def supplier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog size, units, revenue and orders per supplier, without cancelled or refunded orders."""
    from kurano.operators import dimensions

    shop = Shop(spark, tables_dir)
    flat = dimensions.product_flatten(shop.products(), shop.categories(), shop.merchants())
    return marts.supplier_performance(flat, shop.lines(), shop.open_orders())


CATEGORY_MONTHLY_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE total_amount > 0),
l AS (SELECT * FROM order_lines WHERE quantity > 0 AND unit_price > 0 AND line_total = quantity * unit_price),
p AS (SELECT p.product_id, k.category_name FROM catalog_products p
      LEFT JOIN product_categories k USING (category_id)
      WHERE NOT (p.product_name IS NULL OR trim(p.product_name, ' ') = '') AND p.unit_price > 0)
SELECT p.category_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(l.line_total) AS item_revenue,
       sum(l.quantity) AS items_sold, count(DISTINCT l.order_id) AS order_count
FROM l JOIN o USING (order_id) LEFT JOIN p ON p.product_id = l.product_id GROUP BY 1, 2
"""

SUPPLIER_PERFORMANCE_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status NOT IN ('cancelled', 'refunded')),
l AS (SELECT * FROM order_lines WHERE order_id IN (SELECT order_id FROM o)),
p AS (SELECT p.product_id, p.supplier_id, s.supplier_name FROM catalog_products p LEFT JOIN merchants s USING (supplier_id)),
pp AS (SELECT product_id, sum(quantity) AS u, sum(line_total) AS r FROM l GROUP BY product_id),
so AS (SELECT p.supplier_id, count(DISTINCT l.order_id) AS n FROM l JOIN p USING (product_id) GROUP BY 1)
SELECT p.supplier_id, p.supplier_name, count(*) AS product_count, coalesce(sum(pp.u), 0) AS units_sold,
       CAST(coalesce(sum(pp.r), 0) AS DECIMAL(22,2)) AS revenue, coalesce(any_value(so.n), 0) AS order_count
FROM p LEFT JOIN pp USING (product_id) LEFT JOIN so USING (supplier_id) GROUP BY p.supplier_id, p.supplier_name
"""


def repeat_purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive orders per repeat customer."""
    return marts.repeat_purchase_interval(Shop(spark, tables_dir).orders())


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, created_at FROM shop_orders),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at NULLS FIRST, order_id) AS n FROM o),
g AS (SELECT a.customer_id, date_diff('day', b.order_date, a.order_date) AS gap, a.order_date
      FROM n a JOIN n b ON a.customer_id = b.customer_id AND a.n = b.n + 1)
SELECT customer_id, count(*) + 1 AS order_count, avg(gap) AS mean_interval_days,
       CAST(min(gap) AS INTEGER) AS min_interval_days, CAST(max(gap) AS INTEGER) AS max_interval_days,
       max(order_date) AS last_order_date
FROM g GROUP BY customer_id
"""

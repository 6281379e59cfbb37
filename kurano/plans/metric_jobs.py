"""Metric queries over the current-state star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kurano.operators import marts
from kurano.operators.metrics import LINE, Derived, Dimension, Metric, Ratio, by_many, query_metrics
from kurano.plans.mart_jobs import CUSTOMER_NET_VALUE_SQL
from kurano.plans.shop import Shop
from kurano.plans.star_jobs import Star
from kurano.sources.tables import distinct_by_key

REVENUE = Metric("revenue", "sum", "total_amount")
ORDER_COUNT = Metric("order_count", "count", "order_id")
CUSTOMER_COUNT = Metric("customer_count", "count_distinct", "customer_id")
ITEM_REVENUE = Metric("item_revenue", "sum", "line_total", LINE)
ITEMS_SOLD = Metric("items_sold", "sum", "quantity", LINE)

MONTH = Dimension("metric_time", "cast(date_trunc('month', order_date) as date)")
DAY = Dimension("metric_time", "order_date")
REGION = Dimension("customer_region", "customer_region")
PREFECTURE = Dimension("prefecture", "prefecture")
CATEGORY = Dimension("category_name", "category_name", LINE)

DEFAULT_REGION = "関東"


def order_grain(star: Star, with_customer: bool = False) -> DataFrame:
    """Valid distinct orders; the customer's region and prefecture are joined
    only when a query asks for them."""
    orders = star.shop.staged_orders().filter("is_valid_record").select(
        "order_id", "customer_id", "order_date", "total_amount")
    if not with_customer:
        return orders
    c = star.customers_any_default().select("customer_id", F.col("region").alias("customer_region"), "prefecture")
    return orders.join(c, "customer_id", "left")


def metric_by_time(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """Revenue and order count by month (or day) of order date."""
    dims = {"month": MONTH, "day": DAY}
    if grain not in dims:
        raise ValueError(f"unknown grain {grain!r}; use one of {', '.join(dims)}")
    return query_metrics(order_grain(Star(spark, tables_dir)), [REVENUE, ORDER_COUNT], [dims[grain]])


def campaign_channel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders, customers and discounts by campaign and sales channel. An order with two
    campaigns counts in both, once each; orders without one have campaign NULL."""
    shop = Shop(spark, tables_dir)
    channel = F.get_json_object("order_metadata", "$.channel").alias("channel")
    orders = shop.raw_orders().filter("total_amount > 0").select("order_id", "customer_id", "total_amount", channel)
    campaign = F.upper(F.btrim(F.col("campaign_code"), F.lit(" ")))
    redeemed = shop.table("order_promotions").select("order_id", campaign.alias("campaign"), "discount_amount")
    sliced = by_many(distinct_by_key(orders, "order_id"), redeemed.filter("campaign <> ''"), "order_id", "campaign",
                     "discount_amount")
    out = query_metrics(sliced, [ORDER_COUNT, REVENUE, Metric("customers", "count_distinct", "customer_id"),
                                 Metric("discount", "sum", "discount_amount")],
                        [Dimension("campaign", "campaign"), Dimension("channel", "channel")])
    return out.withColumn("discount", F.col("discount").cast("decimal(20,2)"))


def metric_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and order count by customer region and month."""
    fact = order_grain(Star(spark, tables_dir), with_customer=True)
    return query_metrics(fact, [REVENUE, ORDER_COUNT], [REGION, MONTH])


def metric_filtered_top(spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION, k: int = 10) -> DataFrame:
    """Top customers by revenue within one region."""
    fact = order_grain(Star(spark, tables_dir), with_customer=True)
    top = query_metrics(fact, [REVENUE, ORDER_COUNT], [Dimension("customer_id", "customer_id")],
                        where=F.col("customer_region") == region,
                        order_by=[F.col("revenue").desc(), F.col("customer_id").asc()], limit=k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "revenue", "order_count")


def metric_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average order value per month, as a ratio of aggregated metrics."""
    return query_metrics(order_grain(Star(spark, tables_dir)), [REVENUE, ORDER_COUNT], [MONTH],
                         ratios=[Ratio("average_order_value", "revenue", "order_count")])


def metric_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per distinct customer per month, derived from two metrics."""
    return query_metrics(order_grain(Star(spark, tables_dir)), [REVENUE, CUSTOMER_COUNT], [MONTH],
                         derived=[Derived("revenue_per_customer",
                                          "try_divide(cast(revenue as double), customer_count)")])


def metric_line_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item revenue and units by product category."""
    star = Star(spark, tables_dir).current_state_star()
    return query_metrics(star, [ITEM_REVENUE, ITEMS_SOLD], [CATEGORY])


def order_metric_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Always refused: revenue is an order-grain metric."""
    star = Star(spark, tables_dir).current_state_star()
    return query_metrics(star, [REVENUE, ORDER_COUNT], [CATEGORY])


def metric_chart_query(spark: SparkSession, tables_dir: str, min_customers: int = 5, k: int = 10) -> DataFrame:
    """Revenue, largest order and customers by prefecture, filtered, sorted and limited."""
    fact = order_grain(Star(spark, tables_dir), with_customer=True)
    return query_metrics(
        fact,
        [REVENUE, Metric("max_order", "max", "total_amount"), Metric("customers", "count_distinct", "customer_id")],
        [PREFECTURE], having=F.col("customers") >= min_customers,
        order_by=[F.col("revenue").desc(), F.col("prefecture").asc_nulls_last()], limit=k)


def metric_pivot_query(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2023, 2024, 2025),
                       k: int = 500) -> DataFrame:
    """Order counts and average order values by year for the ``k`` paying customers
    with most orders. Filter, sort and limit act on whole customers and come before
    the pivot, so only those customers' orders are turned into columns."""
    shop = Shop(spark, tables_dir)
    value = marts.customer_net_value(shop.shoppers(), shop.open_orders(), shop.payments())
    top = value.filter("lifetime_value > 0").orderBy(F.desc("total_orders"), "customer_id").limit(k).select(
        "customer_id", "total_orders", "lifetime_value")
    year = F.year("order_date")
    counts = [F.count_if(year == y).alias(f"orders_{y}") for y in years]
    sums = [F.sum(F.when(year == y, F.col("total_amount"))).cast("double").alias(f"_sum_{y}") for y in years]
    by_year = shop.open_orders().join(top.select("customer_id"), "customer_id", "left_semi").groupBy(
        "customer_id").agg(*counts, *sums)
    return top.join(by_year, "customer_id", "left").select(
        *top.columns, *[F.coalesce(f"orders_{y}", F.lit(0).cast("bigint")).alias(f"orders_{y}") for y in years],
        *[F.try_divide(f"_sum_{y}", f"orders_{y}").alias(f"avg_order_value_{y}") for y in years],
    ).orderBy(F.desc("total_orders"), "customer_id")


def cohort_retention(spark: SparkSession, tables_dir: str, last_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Which share of the customers registered in a month orders in each month after
    it? Months without orders are listed with 0."""
    star = Star(spark, tables_dir)
    last = F.lit(last_month)
    members = star.shop.shoppers().select(
        "customer_id", F.trunc("registration_date", "month").alias("cohort_month")).filter(
        F.col("cohort_month") < last).distinct()
    sizes = members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = F.sequence(F.add_months("cohort_month", 1), last, F.expr("interval 1 month"))
    ordered = order_grain(star).select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    active = ordered.join(members, "customer_id").groupBy("cohort_month", "order_month").agg(
        F.count("*").alias("_active"))
    grid = sizes.withColumn("order_month", F.explode(months)).join(active, ["cohort_month", "order_month"], "left")
    since = 12 * (F.year("order_month") - F.year("cohort_month")) + F.month("order_month") - F.month("cohort_month")
    customers = F.coalesce("_active", F.lit(0).cast("bigint"))
    return grid.select(
        "cohort_month", "order_month", since.cast("int").alias("months_since"), "cohort_size",
        customers.alias("active_customers"), (customers / F.col("cohort_size")).alias("retention_rate"))


# Reference SQL (DuckDB, tables as views under their names).

_VALID_ORDERS = "SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM shop_orders WHERE total_amount > 0"

_CUSTOMER_PLACE = """
  SELECT s.customer_id, a.region AS customer_region, a.prefecture FROM shoppers s
  LEFT JOIN (
    SELECT customer_id, prefecture, CASE
      WHEN prefecture = '北海道' THEN '北海道'
      WHEN prefecture IN ('青森県','岩手県','宮城県','秋田県','山形県','福島県') THEN '東北'
      WHEN prefecture IN ('茨城県','栃木県','群馬県','埼玉県','千葉県','東京都','神奈川県') THEN '関東'
      WHEN prefecture IN ('新潟県','富山県','石川県','福井県','山梨県','長野県','岐阜県','静岡県','愛知県') THEN '中部'
      WHEN prefecture IN ('三重県','滋賀県','京都府','大阪府','兵庫県','奈良県','和歌山県') THEN '関西'
      WHEN prefecture IN ('鳥取県','島根県','岡山県','広島県','山口県') THEN '中国'
      WHEN prefecture IN ('徳島県','香川県','愛媛県','高知県') THEN '四国'
      WHEN prefecture IN ('福岡県','佐賀県','長崎県','熊本県','大分県','宮崎県','鹿児島県','沖縄県') THEN '九州・沖縄'
      ELSE 'その他' END AS region
    FROM shopper_addresses
    WHERE address_id IN (SELECT min(address_id) FROM shopper_addresses WHERE is_default GROUP BY customer_id)) a
  USING (customer_id)
  WHERE NOT (s.customer_name IS NULL OR trim(s.customer_name, ' ') = '' OR s.email IS NULL
             OR trim(s.email, ' ') = '' OR NOT contains(s.email, '@'))
"""

METRIC_BY_TIME_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS metric_time, sum(total_amount) AS revenue,
       count(order_id) AS order_count
FROM ({_VALID_ORDERS}) GROUP BY 1
"""

CAMPAIGN_CHANNEL_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, total_amount,
                  CASE WHEN json_valid(order_metadata) THEN json_extract_string(order_metadata, '$.channel') END AS channel
           FROM shop_orders WHERE total_amount > 0),
r AS (SELECT order_id, upper(trim(campaign_code, ' ')) AS campaign, sum(discount_amount) AS discount
      FROM order_promotions WHERE trim(campaign_code, ' ') <> '' GROUP BY ALL)
SELECT campaign, channel, count(*) AS order_count, sum(total_amount) AS revenue,
       count(DISTINCT customer_id) AS customers, coalesce(sum(discount), 0) AS discount
FROM o LEFT JOIN r USING (order_id) GROUP BY campaign, channel
"""

METRIC_BY_ENTITY_SQL = f"""
SELECT c.customer_region, CAST(date_trunc('month', o.order_date) AS DATE) AS metric_time,
       sum(o.total_amount) AS revenue, count(o.order_id) AS order_count
FROM ({_VALID_ORDERS}) o LEFT JOIN ({_CUSTOMER_PLACE}) c USING (customer_id) GROUP BY 1, 2
"""

METRIC_FILTERED_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, revenue,
       order_count FROM (
  SELECT o.customer_id, sum(o.total_amount) AS revenue, count(o.order_id) AS order_count
  FROM ({_VALID_ORDERS}) o LEFT JOIN ({_CUSTOMER_PLACE}) c USING (customer_id)
  WHERE c.customer_region = '関東' GROUP BY 1)
ORDER BY revenue DESC, customer_id LIMIT 10
"""

METRIC_RATIO_SQL = f"""
SELECT metric_time, revenue, order_count, CAST(revenue AS DOUBLE) / nullif(order_count, 0) AS average_order_value
FROM ({METRIC_BY_TIME_SQL})
"""

METRIC_DERIVED_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS metric_time, sum(total_amount) AS revenue,
       count(DISTINCT customer_id) AS customer_count,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
FROM ({_VALID_ORDERS}) GROUP BY 1
"""

METRIC_CHART_QUERY_SQL = f"""
SELECT c.prefecture, sum(o.total_amount) AS revenue, max(o.total_amount) AS max_order,
       count(DISTINCT o.customer_id) AS customers
FROM ({_VALID_ORDERS}) o LEFT JOIN ({_CUSTOMER_PLACE}) c USING (customer_id)
GROUP BY 1 HAVING count(DISTINCT o.customer_id) >= 5
ORDER BY revenue DESC, c.prefecture NULLS LAST LIMIT 10
"""

METRIC_LINE_GRAIN_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE total_amount > 0),
l AS (SELECT * FROM order_lines WHERE quantity > 0 AND unit_price > 0 AND line_total = quantity * unit_price
      AND order_id IN (SELECT order_id FROM o)),
p AS (SELECT p.product_id, k.category_name FROM catalog_products p
      LEFT JOIN product_categories k USING (category_id)
      WHERE NOT (p.product_name IS NULL OR trim(p.product_name, ' ') = '') AND p.unit_price > 0)
SELECT p.category_name, sum(l.line_total) AS item_revenue, sum(l.quantity) AS items_sold
FROM l LEFT JOIN p USING (product_id) GROUP BY 1
"""

METRIC_PIVOT_QUERY_SQL = f"""
WITH t AS (SELECT customer_id, total_orders, lifetime_value FROM ({CUSTOMER_NET_VALUE_SQL}) WHERE lifetime_value > 0
           ORDER BY total_orders DESC, customer_id LIMIT 500),
o AS (SELECT DISTINCT order_id, customer_id, year(order_date) AS y, total_amount FROM shop_orders
      WHERE order_status NOT IN ('cancelled', 'refunded'))
SELECT t.customer_id, t.total_orders, t.lifetime_value,
       count(*) FILTER (y = 2023) AS orders_2023, count(*) FILTER (y = 2024) AS orders_2024,
       count(*) FILTER (y = 2025) AS orders_2025,
       CAST(sum(o.total_amount) FILTER (y = 2023) AS DOUBLE) / count(*) FILTER (y = 2023) AS avg_order_value_2023,
       CAST(sum(o.total_amount) FILTER (y = 2024) AS DOUBLE) / count(*) FILTER (y = 2024) AS avg_order_value_2024,
       CAST(sum(o.total_amount) FILTER (y = 2025) AS DOUBLE) / count(*) FILTER (y = 2025) AS avg_order_value_2025
FROM t LEFT JOIN o USING (customer_id) GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS c FROM shoppers
           WHERE registration_date < DATE '2025-12-01'),
g AS (SELECT c, n, CAST(unnest(generate_series(c + INTERVAL 1 MONTH, TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE)
      AS om FROM (SELECT c, count(*) AS n FROM m GROUP BY c)),
a AS (SELECT m.c, CAST(date_trunc('month', o.order_date) AS DATE) AS om, count(DISTINCT customer_id) AS k
      FROM ({_VALID_ORDERS}) o JOIN m USING (customer_id) GROUP BY 1, 2)
SELECT g.c AS cohort_month, g.om AS order_month, CAST(date_diff('month', g.c, g.om) AS INTEGER) AS months_since,
       g.n AS cohort_size, coalesce(a.k, 0) AS active_customers, coalesce(a.k, 0) / g.n AS retention_rate
FROM g LEFT JOIN a ON a.c = g.c AND a.om = g.om
"""

"""Star-schema jobs: dimensions, point-in-time facts and operational views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.operators import dimensions, marts, rollups
from kurano.plans.history_jobs import HISTORY_STATE_SQL, PRODUCT_HISTORY_SNAPSHOT_SQL, customer_history, product_history
from kurano.plans.shop import CALENDAR_END, CALENDAR_START, Shop

ORDER_FACT_COLUMNS = [
    "order_id", "customer_id", "customer_version_key", "date_key", "order_status", "subtotal", "tax_amount",
    "shipping_fee", "total_amount", "line_count", "total_quantity", "line_sales", "payment_total",
    "has_failed_payment", "shipment_count", "has_returned_shipment", "has_delayed_shipment", "fulfillment_status",
    "order_to_delivery_days",
]


class Star:
    """The star's building blocks over one folder of shop tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, versions: DataFrame | None = None,
                 facts: DataFrame | None = None):
        self.spark = spark
        self.shop = Shop(spark, tables_dir)
        self._versions = versions
        self._facts = facts

    def calendar(self) -> DataFrame:
        return dimensions.date_dimension(self.spark, CALENDAR_START, CALENDAR_END)

    def versions(self) -> DataFrame:
        if self._versions is None:
            self._versions = customer_history(self.spark, self.shop.tables_dir)
        return self._versions

    def item_rollup(self) -> DataFrame:
        return rollups.order_item_rollup(self.shop.orders(), self.shop.staged_lines())

    def payment_rollup(self) -> DataFrame:
        return rollups.payment_rollup(self.shop.staged_payments())

    def shipment_rollup(self) -> DataFrame:
        return rollups.shipment_rollup(self.shop.staged_shipments())

    def order_fact_full(self) -> DataFrame:
        """The order fact with order_date kept (input of the line fact and marts)."""
        if self._facts is None:
            self._facts = dimensions.order_fact(
                self.shop.valid_orders(), self.item_rollup(), self.payment_rollup(), self.shipment_rollup(),
                self.versions(), self.calendar())
        return self._facts

    def order_item_fact(self) -> DataFrame:
        return dimensions.order_item_fact(self.shop.staged_lines(), self.order_fact_full(),
                                          self.shop.staged_products())

    def sold_lines(self) -> DataFrame:
        """Valid lines of valid orders in the calendar, with the order date: the rows of the line fact."""
        inside = (F.col("order_date") >= F.lit(CALENDAR_START)) & (F.col("order_date") < F.lit(CALENDAR_END))
        orders = self.shop.orders((F.col("total_amount") > 0) & inside).select("order_id", "order_date")
        lines = self.shop.staged_lines().filter("is_valid_record")
        return lines.select("order_item_id", "order_id", "product_id", "unit_price").join(orders, "order_id")

    def customers_any_default(self) -> DataFrame:
        return dimensions.customer_with_address(self.shop.staged_shoppers(), self.shop.staged_addresses(),
                                                require_valid_address=False)

    def current_state_star(self) -> DataFrame:
        flat = dimensions.product_flatten(self.shop.products(), self.shop.categories(), self.shop.merchants())
        valid_ids = self.shop.staged_products().filter("is_valid_record").select("product_id")
        return dimensions.current_state_star(self.shop.staged_lines(), self.shop.staged_orders(),
                                             self.customers_any_default(), flat, valid_ids)


def customer_with_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid customers with their valid default address, or a flag saying they have none."""
    shop = Shop(spark, tables_dir)
    return dimensions.customer_with_address(shop.staged_shoppers(), shop.staged_addresses())


def order_customer_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the customer version valid at its exact time; orders outside
    every version stay, without one."""
    star = Star(spark, tables_dir)
    orders = star.shop.orders().select("order_id", "customer_id", F.col("created_at").alias("ordered_at"))
    v = star.versions().select(F.col("customer_id").alias("_customer"), "version_key", "customer_name",
                               F.col("status").alias("customer_status"), "valid_from", "valid_to")
    at = (F.col("customer_id") == F.col("_customer")) & (F.col("valid_from") <= F.col("ordered_at")) & (
        F.col("ordered_at") < F.col("valid_to"))
    return orders.join(v, at, "left").select(
        "order_id", "customer_id", "ordered_at", "version_key", "customer_name", "customer_status", "valid_from")


def product_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with their category and supplier, flagged when a parent is missing."""
    shop = Shop(spark, tables_dir)
    return dimensions.product_flatten(shop.products(), shop.categories(), shop.merchants())


def category_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot-joined code path, depth and root of every category reachable from a root."""
    shop = Shop(spark, tables_dir)
    return dimensions.category_path(shop.categories())


def order_customer_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order with the customer version valid on its order date."""
    star = Star(spark, tables_dir)
    orders = star.shop.orders().select("order_id", "customer_id", "order_date")
    v = star.versions().select("customer_id", "version_key", "valid_from", "valid_to", "customer_name",
                               F.col("status").alias("customer_status"))
    j = dimensions.as_of_version(orders, v, "customer_id", "order_date",
                                 ["version_key", "customer_name", "customer_status", "valid_from"])
    return j.select("order_id", "customer_id", "order_date", "version_key", "customer_name", "customer_status",
                    "valid_from")


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of the shop's order dates, with Japanese names and fiscal years from April.
    It spans whole years from the first order to the last."""
    span = Shop(spark, tables_dir).raw_orders().agg(F.min("order_date"), F.max("order_date")).first()
    if span[0] is None:
        return dimensions.date_dimension(spark, CALENDAR_START, CALENDAR_START)
    return dimensions.date_dimension(spark, dt.date(span[0].year, 1, 1), dt.date(span[1].year + 1, 1, 1))


def order_item_product_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold line with the product version valid on its order date, and how far the price paid
    was from the list price of that day. Lines without a version stay."""
    versions = product_history(spark, tables_dir).select(
        "product_id", "valid_from", "valid_to", F.col("version_key").alias("product_version_key"), "category_id",
        F.col("unit_price").alias("list_price"))
    j = dimensions.as_of_version(Star(spark, tables_dir).sold_lines(), versions, "product_id", "order_date",
                                 ["product_version_key", "category_id", "list_price"])
    difference = (F.col("unit_price") - F.col("list_price")).cast("decimal(11,2)")
    percent = F.round(difference / F.col("list_price") * 100, 2).cast("decimal(12,2)")
    return j.select("order_item_id", "order_id", "product_id", "product_version_key", "category_id", "order_date",
                    "unit_price", "list_price", difference.alias("price_difference"),
                    percent.alias("price_change_percent"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than chance?"""
    return marts.products_bought_together(Star(spark, tables_dir).sold_lines())


def order_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid order with line, payment and shipment measures and the as-of customer key."""
    return Star(spark, tables_dir).order_fact_full().select(*ORDER_FACT_COLUMNS)


def order_item_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid line of a fact order, with as-of customer and product keys."""
    return Star(spark, tables_dir).order_item_fact()


def sales_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-grain wide table with customer, product and calendar attributes and value bands."""
    star = Star(spark, tables_dir)
    return dimensions.sales_wide_table(star.order_item_fact(), star.order_fact_full(), star.versions(),
                                       star.shop.products(), star.calendar())


def order_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery speed and an issue flag (return, delay or failed payment) per fact order."""
    return dimensions.order_operations(Star(spark, tables_dir).order_fact_full())


def current_state_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-grain star on natural keys with current customer region and product category."""
    return Star(spark, tables_dir).current_state_star()



# Reference SQL (DuckDB, tables as views under their names).

_STAGED_SHOPPERS = """
  SELECT customer_id, trim(customer_name, ' ') AS customer_name, lower(trim(email, ' ')) AS email,
         status AS customer_status
  FROM shoppers
  WHERE NOT (customer_name IS NULL OR trim(customer_name, ' ') = '' OR email IS NULL OR trim(email, ' ') = ''
             OR NOT contains(email, '@'))
"""

_REGION = """CASE
    WHEN prefecture = '北海道' THEN '北海道'
    WHEN prefecture IN ('青森県','岩手県','宮城県','秋田県','山形県','福島県') THEN '東北'
    WHEN prefecture IN ('茨城県','栃木県','群馬県','埼玉県','千葉県','東京都','神奈川県') THEN '関東'
    WHEN prefecture IN ('新潟県','富山県','石川県','福井県','山梨県','長野県','岐阜県','静岡県','愛知県') THEN '中部'
    WHEN prefecture IN ('三重県','滋賀県','京都府','大阪府','兵庫県','奈良県','和歌山県') THEN '関西'
    WHEN prefecture IN ('鳥取県','島根県','岡山県','広島県','山口県') THEN '中国'
    WHEN prefecture IN ('徳島県','香川県','愛媛県','高知県') THEN '四国'
    WHEN prefecture IN ('福岡県','佐賀県','長崎県','熊本県','大分県','宮崎県','鹿児島県','沖縄県') THEN '九州・沖縄'
    ELSE 'その他' END"""

CUSTOMER_WITH_ADDRESS_SQL = f"""
WITH a AS (
  SELECT address_id, customer_id, postal_code, prefecture, {_REGION} AS region,
         prefecture || ' ' || city || ' ' || address_line1 || ' ' || coalesce(address_line2, '') AS full_address
  FROM shopper_addresses
  WHERE is_default AND coalesce(regexp_full_match(postal_code, '[0-9]{{3}}-?[0-9]{{4}}'), false)
    AND trim(address_line1, ' ') <> '' AND {_REGION} <> 'その他'),
f AS (SELECT * FROM a WHERE address_id IN (SELECT min(address_id) FROM a GROUP BY customer_id))
SELECT c.customer_id, c.customer_name, c.email, c.customer_status, f.address_id, f.postal_code, f.prefecture,
       f.region, f.full_address, f.address_id IS NOT NULL AS has_default_address
FROM ({_STAGED_SHOPPERS}) c LEFT JOIN f USING (customer_id)
"""

PRODUCT_FLATTEN_SQL = """
SELECT p.product_id, p.product_name, p.unit_price, p.category_id, c.category_name, c.category_code, p.supplier_id,
       s.supplier_name, s.supplier_code, c.category_id IS NOT NULL AND s.supplier_id IS NOT NULL
         AS has_valid_references
FROM catalog_products p LEFT JOIN product_categories c USING (category_id) LEFT JOIN merchants s USING (supplier_id)
"""

CATEGORY_PATH_SQL = """
WITH RECURSIVE paths (category_id, category_path, depth, root_category_id) AS (
  SELECT category_id, category_code, 0, category_id FROM product_categories WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, p.category_path || '.' || c.category_code, p.depth + 1, p.root_category_id
  FROM product_categories c JOIN paths p ON c.parent_category_id = p.category_id)
SELECT c.category_id, c.category_code, c.parent_category_id, p.category_path, CAST(p.depth AS INTEGER) AS depth,
       p.root_category_id
FROM product_categories c LEFT JOIN paths p USING (category_id)
"""

CURRENT_STATE_STAR_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id, order_status, total_amount FROM shop_orders
           WHERE total_amount > 0),
l AS (SELECT * FROM order_lines WHERE quantity > 0 AND unit_price > 0 AND line_total = quantity * unit_price),
a AS (SELECT customer_id, {_REGION} AS region FROM shopper_addresses
      WHERE address_id IN (SELECT min(address_id) FROM shopper_addresses WHERE is_default GROUP BY customer_id)),
c AS (SELECT s.customer_id, a.region FROM ({_STAGED_SHOPPERS}) s LEFT JOIN a USING (customer_id)),
p AS (SELECT p.product_id, k.category_name FROM catalog_products p
      LEFT JOIN product_categories k USING (category_id)
      WHERE NOT (p.product_name IS NULL OR trim(p.product_name, ' ') = '') AND p.unit_price > 0)
SELECT l.order_item_id, l.order_id, o.order_date, o.customer_id, c.region AS customer_region, l.product_id,
       p.category_name, o.order_status, l.quantity, l.line_total, o.total_amount AS order_total
FROM l JOIN o USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id
LEFT JOIN p ON p.product_id = l.product_id
"""

# The star over the type-2 history (HISTORY_STATE_SQL builds the versions).

ORDER_CUSTOMER_AS_OF_SQL = f"""
WITH v AS ({HISTORY_STATE_SQL}),
o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders)
SELECT o.order_id, o.customer_id, o.order_date, v.version_key, v.customer_name, v.status AS customer_status,
       v.valid_from
FROM o LEFT JOIN v ON v.customer_id = o.customer_id AND o.order_date >= CAST(v.valid_from AS DATE)
                  AND o.order_date < CAST(v.valid_to AS DATE)
"""

_ORDER_FACT_BODY = f"""
v AS ({HISTORY_STATE_SQL}),
o AS (SELECT DISTINCT order_id, customer_id, order_date, order_status, subtotal, tax_amount, shipping_fee,
                  total_amount FROM shop_orders
      WHERE total_amount > 0 AND order_date >= DATE '2020-01-01' AND order_date < DATE '2030-12-31'),
l AS (SELECT order_id, count(*) AS n, sum(quantity) AS q, sum(line_total) AS t FROM order_lines
      WHERE quantity > 0 AND unit_price > 0 AND line_total = quantity * unit_price GROUP BY order_id),
p AS (SELECT order_id, sum(payment_amount) AS paid, bool_or(payment_status = 'completed') AS c,
             bool_or(payment_status = 'failed') AS f FROM order_payments
      WHERE NOT (payment_amount < 0 OR (payment_status = 'completed' AND payment_date IS NULL)) GROUP BY order_id),
s AS (SELECT order_id, count(*) AS n, max(actual_delivery_date) AS d, bool_or(shipment_status = 'delivered') AS dl,
             bool_or(shipment_status = 'returned') AS rt,
             bool_or(coalesce(actual_delivery_date > estimated_delivery_date, false)) AS dy
      FROM order_shipments WHERE NOT ((shipment_status = 'delivered' AND actual_delivery_date IS NULL)
                                      OR coalesce(shipped_date > actual_delivery_date, false)) GROUP BY order_id),
fact AS (
  SELECT o.order_id, o.customer_id, v.version_key AS customer_version_key,
         CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key, o.order_status, o.subtotal, o.tax_amount,
         o.shipping_fee, o.total_amount, coalesce(l.n, 0) AS line_count, coalesce(l.q, 0) AS total_quantity,
         CAST(coalesce(l.t, 0) AS DECIMAL(22,2)) AS line_sales,
         CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS payment_total,
         coalesce(p.f, false) AS has_failed_payment, coalesce(s.n, 0) AS shipment_count,
         coalesce(s.rt, false) AS has_returned_shipment, coalesce(s.dy, false) AS has_delayed_shipment,
         CASE WHEN coalesce(s.rt, false) THEN 'returned'
              WHEN coalesce(s.dl, false) AND coalesce(p.c, false) THEN 'completed'
              WHEN coalesce(s.dl, false) THEN 'delivered_without_payment'
              WHEN coalesce(p.c, false) THEN 'paid_not_shipped'
              WHEN coalesce(p.f, false) THEN 'payment_failed' ELSE 'pending' END AS fulfillment_status,
         CAST(date_diff('day', o.order_date, s.d) AS INTEGER) AS order_to_delivery_days, o.order_date
  FROM o LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN s USING (order_id)
  LEFT JOIN v ON v.customer_id = o.customer_id AND o.order_date >= CAST(v.valid_from AS DATE)
            AND o.order_date < CAST(v.valid_to AS DATE)),
vp AS (SELECT product_id FROM catalog_products
       WHERE NOT (product_name IS NULL OR trim(product_name, ' ') = '') AND unit_price > 0),
items AS (
  SELECT l.order_item_id, l.order_id, l.product_id, vp.product_id AS product_key, f.customer_id,
         f.customer_version_key, f.order_date, f.date_key, l.quantity, l.unit_price, l.line_total
  FROM order_lines l JOIN fact f USING (order_id) LEFT JOIN vp ON vp.product_id = l.product_id
  WHERE l.quantity > 0 AND l.unit_price > 0 AND l.line_total = l.quantity * l.unit_price)
"""

ORDER_FACT_SQL = f"""
WITH {_ORDER_FACT_BODY}
SELECT order_id, customer_id, customer_version_key, date_key, order_status, subtotal, tax_amount, shipping_fee,
       total_amount, line_count, total_quantity, line_sales, payment_total, has_failed_payment, shipment_count,
       has_returned_shipment, has_delayed_shipment, fulfillment_status, order_to_delivery_days
FROM fact
"""

_SOLD_LINES = """
  SELECT l.order_item_id, l.order_id, l.product_id, o.order_date, l.unit_price
  FROM order_lines l JOIN (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE total_amount > 0
       AND order_date >= DATE '2020-01-01' AND order_date < DATE '2030-12-31') o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price > 0 AND l.line_total = l.quantity * l.unit_price
"""

ORDER_ITEM_PRODUCT_AS_OF_SQL = f"""
WITH v AS ({PRODUCT_HISTORY_SNAPSHOT_SQL})
SELECT l.order_item_id, l.order_id, l.product_id, v.version_key AS product_version_key, v.category_id, l.order_date,
       l.unit_price, v.unit_price AS list_price, l.unit_price - v.unit_price AS price_difference,
       CAST(round(CAST(l.unit_price - v.unit_price AS DECIMAL(18,2)) * 100 / v.unit_price, 2) AS DECIMAL(12,2))
         AS price_change_percent
FROM ({_SOLD_LINES}) l LEFT JOIN v ON v.product_id = l.product_id AND CAST(v.valid_from AS DATE) <= l.order_date
  AND l.order_date < CAST(v.valid_to AS DATE)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH h AS (SELECT DISTINCT order_id, product_id FROM ({_SOLD_LINES})),
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT p.*, a.n AS orders_a, b.n AS orders_b, orders_together / a.n AS confidence_a_to_b,
       orders_together / b.n AS confidence_b_to_a,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM h) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
"""

ORDER_ITEM_FACT_SQL = f"WITH {_ORDER_FACT_BODY} SELECT * FROM items"

ORDER_OPERATIONS_SQL = f"""
WITH {_ORDER_FACT_BODY}
SELECT order_id, customer_id, order_to_delivery_days,
       CASE WHEN order_to_delivery_days IS NULL THEN 'not_delivered' WHEN order_to_delivery_days <= 3 THEN 'fast'
            WHEN order_to_delivery_days <= 7 THEN 'standard' WHEN order_to_delivery_days <= 14 THEN 'slow'
            ELSE 'very_slow' END AS delivery_speed,
       fulfillment_status, has_returned_shipment OR has_delayed_shipment OR has_failed_payment AS has_issue
FROM fact
"""

SALES_WIDE_TABLE_SQL = f"""
WITH {_ORDER_FACT_BODY}
SELECT i.order_item_id, i.order_id, i.customer_id, v.customer_name, i.product_id, p.product_name, i.order_date,
       CAST(year(i.order_date) AS INTEGER) AS order_year, CAST(month(i.order_date) AS INTEGER) AS order_month,
       i.quantity, i.unit_price, p.unit_price AS list_price, i.line_total,
       i.unit_price - p.unit_price AS price_difference,
       CAST(CASE WHEN p.unit_price > 0 THEN round((i.unit_price - p.unit_price) / p.unit_price * 100, 2) ELSE 0 END
            AS DECIMAL(12,2)) AS price_change_percent,
       CASE WHEN f.total_amount >= 30000 THEN 'High' WHEN f.total_amount >= 10000 THEN 'Medium' ELSE 'Low' END
         AS order_value_segment,
       CASE WHEN i.quantity > 3 THEN 'Bulk' WHEN i.quantity > 1 THEN 'Multiple' ELSE 'Single' END AS purchase_pattern
FROM items i JOIN v ON v.version_key = i.customer_version_key JOIN catalog_products p ON p.product_id = i.product_key
JOIN fact f ON f.order_id = i.order_id
"""

ORDER_CUSTOMER_AT_TIME_SQL = f"""
SELECT o.order_id, o.customer_id, o.t AS ordered_at, v.version_key, v.customer_name, v.status AS customer_status,
       v.valid_from
FROM (SELECT DISTINCT order_id, customer_id, timezone('UTC', created_at) AS t FROM shop_orders) o
LEFT JOIN ({HISTORY_STATE_SQL}) v ON v.customer_id = o.customer_id AND v.valid_from <= o.t AND o.t < v.valid_to
"""

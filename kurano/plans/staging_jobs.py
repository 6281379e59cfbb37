"""Staging jobs: one cleaned row per source row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurano.operators import staging
from kurano.plans.shop import DEFAULT_AS_OF, Shop


def stage_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer rows with a tenure segment and a flag for unusable names or e-mails."""
    return Shop(spark, tables_dir).staged_shoppers(DEFAULT_AS_OF)


def customer_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's age in completed years at the analysis date."""
    return staging.customer_age(Shop(spark, tables_dir).shoppers(), DEFAULT_AS_OF)


def stage_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with a full address line, the region of the prefecture and a validity flag."""
    return Shop(spark, tables_dir).staged_addresses()


def stage_master_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories and suppliers in one shape, flagged when the name or code is missing."""
    shop = Shop(spark, tables_dir)
    return staging.stage_master_validity(shop.categories(), shop.merchants())


def stage_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned products with list-price tiers and a validity flag."""
    return Shop(spark, tables_dir).staged_products()


def profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit margin percentage of every product, with fixed answers for missing or zero price and cost."""
    return staging.profit_margin(Shop(spark, tables_dir).products())


def stage_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order headers with calendar parts, a size band and a validity flag."""
    return Shop(spark, tables_dir).staged_orders()


def stage_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines classified as single or multiple and flagged when quantities, prices or totals are wrong."""
    return Shop(spark, tables_dir).staged_lines()


def stage_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with outcome flags, cash or not, and a validity flag."""
    return Shop(spark, tables_dir).staged_payments()


def stage_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments with delivery flags, lead time, delay and a validity flag."""
    return Shop(spark, tables_dir).staged_shipments()


# Reference SQL (DuckDB, tables as views under their names) stating what the
# staging jobs return; the tests compare each job with it.

STAGE_SHOPPERS_SQL = """
SELECT customer_id, trim(customer_name, ' ') AS customer_name, lower(trim(email, ' ')) AS email, phone,
       registration_date, status AS customer_status,
       CASE WHEN registration_date >= DATE '2026-01-01' - INTERVAL 30 DAY THEN 'new'
            WHEN registration_date >= DATE '2026-01-01' - INTERVAL 365 DAY THEN 'existing'
            ELSE 'long_term' END AS customer_tenure_segment,
       NOT (customer_name IS NULL OR trim(customer_name, ' ') = '' OR email IS NULL OR trim(email, ' ') = ''
            OR NOT contains(email, '@')) AS is_valid_record,
       created_at, updated_at
FROM shoppers
"""

CUSTOMER_AGE_SQL = """
SELECT customer_id, birth_date, CAST(extract(year FROM age(DATE '2026-01-01', birth_date)) AS INTEGER) AS age
FROM shoppers
"""

STAGE_ADDRESSES_SQL = """
WITH r AS (
  SELECT *, CASE
    WHEN prefecture = '北海道' THEN '北海道'
    WHEN prefecture IN ('青森県','岩手県','宮城県','秋田県','山形県','福島県') THEN '東北'
    WHEN prefecture IN ('茨城県','栃木県','群馬県','埼玉県','千葉県','東京都','神奈川県') THEN '関東'
    WHEN prefecture IN ('新潟県','富山県','石川県','福井県','山梨県','長野県','岐阜県','静岡県','愛知県') THEN '中部'
    WHEN prefecture IN ('三重県','滋賀県','京都府','大阪府','兵庫県','奈良県','和歌山県') THEN '関西'
    WHEN prefecture IN ('鳥取県','島根県','岡山県','広島県','山口県') THEN '中国'
    WHEN prefecture IN ('徳島県','香川県','愛媛県','高知県') THEN '四国'
    WHEN prefecture IN ('福岡県','佐賀県','長崎県','熊本県','大分県','宮崎県','鹿児島県','沖縄県') THEN '九州・沖縄'
    ELSE 'その他' END AS region
  FROM shopper_addresses)
SELECT address_id, customer_id, address_type, postal_code, prefecture,
       prefecture || ' ' || city || ' ' || address_line1 || ' ' || coalesce(address_line2, '') AS full_address,
       region, is_default,
       coalesce(regexp_full_match(postal_code, '[0-9]{3}-?[0-9]{4}'), false)
         AND trim(address_line1, ' ') <> '' AND region <> 'その他' AS is_valid_record
FROM r
"""

STAGE_MASTER_VALIDITY_SQL = """
SELECT 'category' AS entity, category_id AS id, category_name AS name, category_code AS code,
       NOT (category_name IS NULL OR trim(category_name, ' ') = '' OR category_code IS NULL
            OR trim(category_code, ' ') = '') AS is_valid_record
FROM product_categories
UNION ALL
SELECT 'supplier', supplier_id, supplier_name, supplier_code,
       NOT (supplier_name IS NULL OR trim(supplier_name, ' ') = '' OR supplier_code IS NULL
            OR trim(supplier_code, ' ') = '')
FROM merchants
"""

STAGE_PRODUCTS_SQL = """
SELECT product_id, trim(product_name, ' ') AS product_name, sku, category_id, supplier_id, unit_price, cost,
       status AS product_status,
       CASE WHEN unit_price < 1000 THEN 'low' WHEN unit_price < 5000 THEN 'medium'
            WHEN unit_price < 20000 THEN 'high' ELSE 'premium' END AS price_tier,
       NOT (product_name IS NULL OR trim(product_name, ' ') = '') AND coalesce(unit_price > 0, false)
         AS is_valid_record
FROM catalog_products
"""

PROFIT_MARGIN_SQL = """
SELECT product_id, unit_price, cost,
       CAST(CASE WHEN unit_price > 0 AND cost > 0 THEN round((unit_price - cost) * 100 / unit_price, 2)
                 WHEN (cost IS NULL OR cost = 0) AND unit_price > 0 THEN 100
                 WHEN (unit_price IS NULL OR unit_price = 0) AND cost > 0 THEN -100 END AS DECIMAL(10,2))
         AS profit_margin
FROM catalog_products
"""

STAGE_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, order_status, total_amount,
       CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(day(order_date) AS INTEGER) AS order_day, CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       CAST(dayofweek(order_date) AS INTEGER) AS order_day_of_week,
       ['日曜日','月曜日','火曜日','水曜日','木曜日','金曜日','土曜日'][dayofweek(order_date) + 1] AS order_day_name,
       CASE WHEN total_amount < 3000 THEN 'small' WHEN total_amount < 10000 THEN 'medium'
            WHEN total_amount < 30000 THEN 'large' ELSE 'extra_large' END AS order_size_segment,
       total_amount > 0 AS is_valid_record
FROM shop_orders
"""

STAGE_ORDER_LINES_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price, line_total,
       CASE WHEN quantity > 1 THEN 'multiple' ELSE 'single' END AS quantity_type,
       quantity > 0 AND unit_price > 0 AND line_total = quantity * unit_price AS is_valid_record
FROM order_lines
"""

STAGE_PAYMENTS_SQL = """
SELECT payment_id, order_id, payment_method, payment_status, payment_amount, payment_date,
       payment_status = 'completed' AS is_completed, payment_status = 'failed' AS is_failed,
       payment_status = 'refunded' AS is_refunded,
       CASE WHEN payment_method = 'cash_on_delivery' THEN 'cash' ELSE 'non_cash' END AS payment_type,
       NOT (payment_amount < 0 OR (payment_status = 'completed' AND payment_date IS NULL)) AS is_valid_record
FROM order_payments
"""

STAGE_SHIPMENTS_SQL = """
SELECT shipment_id, order_id, shipment_status, shipped_date, estimated_delivery_date, actual_delivery_date,
       shipment_status = 'delivered' AS is_delivered, shipment_status = 'returned' AS is_returned,
       CAST(date_diff('day', shipped_date, actual_delivery_date) AS INTEGER) AS lead_time_days,
       actual_delivery_date > estimated_delivery_date AS is_delayed,
       NOT ((shipment_status = 'delivered' AND actual_delivery_date IS NULL)
            OR coalesce(shipped_date > actual_delivery_date, false)) AS is_valid_record
FROM order_shipments
"""

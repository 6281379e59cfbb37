"""Data-check jobs over the shop tables, the check suite and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurano.operators import checks, staging
from kurano.operators.checks import Contract, StatBound
from kurano.plans.shop import DEFAULT_AS_OF_TS, Shop
from kurano.plans.star_jobs import Star
from kurano.sinks import suite
from kurano.session import work_area

ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled", "refunded"]
CUSTOMER_STATUSES = ["active", "inactive", "suspended"]
PAYMENT_METHODS = ["credit_card", "bank_transfer", "cash_on_delivery", "digital_wallet"]
PAYMENT_STATUSES = ["pending", "completed", "failed", "refunded"]


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows without a tax amount."""
    return checks.check_not_null(Shop(spark, tables_dir).raw_orders(), "tax_amount")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids held by more than one row."""
    return checks.check_unique(Shop(spark, tables_dir).raw_orders(), "order_id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order statuses outside the accepted list, with counts."""
    return checks.check_accepted_values(Shop(spark, tables_dir).raw_orders(), "order_status", ORDER_STATUSES)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order does not exist."""
    shop = Shop(spark, tables_dir)
    return checks.check_relationships(shop.lines(), "order_id", shop.raw_orders(), "order_id")


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with negative stock."""
    return checks.check_range(Shop(spark, tables_dir).products(), "stock_quantity", 0, None)


def check_row_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders loaded more than a day before the reference time."""
    return checks.check_row_freshness(Shop(spark, tables_dir).raw_orders(), "loaded_at", 24, DEFAULT_AS_OF_TS)


def check_composite_fk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose (customer, shipping address) pair names no address of that customer."""
    shop = Shop(spark, tables_dir)
    return checks.check_composite_fk(shop.raw_orders(), ["customer_id", "shipping_address_id"], shop.addresses(),
                                     ["customer_id", "address_id"])


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product name and category pairs held by several products, with their ids."""
    return checks.check_unique_combination(Shop(spark, tables_dir).products(), ["product_name", "category_id"],
                                           "product_id")


def check_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders dated on a weekend."""
    return checks.check_business_days(Shop(spark, tables_dir).raw_orders(), "order_date")


def check_phone_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer phone numbers that are neither mobile nor fixed-line numbers."""
    return checks.check_phone_format(Shop(spark, tables_dir).shoppers(), "phone")


def check_reasonable_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals below zero, above ten million, or not finite."""
    return checks.check_reasonable_amount(Shop(spark, tables_dir).raw_orders(), "total_amount")


def check_email_denylist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer e-mails whose domain is on the deny list."""
    return checks.check_email_denylist(Shop(spark, tables_dir).shoppers(), "email")


def check_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer e-mails shorter than 5 or longer than 100 characters after trimming."""
    return checks.check_text_length(Shop(spark, tables_dir).shoppers(), "email", 5, 100)


def check_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product margins outside 0 to 100 percent."""
    margins = staging.profit_margin(Shop(spark, tables_dir).products())
    return checks.check_percentage(margins, "profit_margin", "percentage", ["product_id", "profit_margin"])


def check_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line quantity mean and deviation and the median margin, when out of bounds."""
    shop = Shop(spark, tables_dir)
    tables = {"order_lines": shop.lines(), "profit_margin": staging.profit_margin(shop.products())}
    bounds = [
        StatBound("order_lines", "quantity", "mean", 1, 3),
        StatBound("order_lines", "quantity", "stddev", 0, 3),
        StatBound("profit_margin", "profit_margin", "median", 10, 70, q=0.5),
    ]
    return checks.check_column_stats(tables, bounds)


def check_most_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent payment methods that are not documented methods."""
    return checks.check_most_common(Shop(spark, tables_dir).payments(), "payment_method", PAYMENT_METHODS, 3)


def check_recent_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row when no order was created in the day before the reference time."""
    return checks.check_recent_data(Shop(spark, tables_dir).raw_orders(), "created_at", 24 * 3600,
                                    DEFAULT_AS_OF_TS, "shop_orders")


ORDER_FACT_CONTRACT = Contract(
    columns=[
        ("order_id", "bigint"), ("customer_id", "bigint"), ("customer_version_key", "string"), ("date_key", "int"),
        ("order_status", "string"), ("subtotal", "decimal(10,2)"), ("tax_amount", "decimal(10,2)"),
        ("shipping_fee", "decimal(8,2)"), ("total_amount", "decimal(12,2)"), ("line_count", "bigint"),
        ("total_quantity", "bigint"), ("line_sales", "decimal(22,2)"), ("payment_total", "decimal(22,2)"),
        ("has_failed_payment", "boolean"), ("shipment_count", "bigint"), ("has_returned_shipment", "boolean"),
        ("has_delayed_shipment", "boolean"), ("fulfillment_status", "string"), ("order_to_delivery_days", "int"),
    ],
    not_null=["customer_id", "total_amount"],
    primary_key=["order_id"],
    checks=["total_amount > 0"],
)


def enforce_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the order fact against its contract and publish it only if it holds."""
    from kurano.plans.star_jobs import ORDER_FACT_COLUMNS

    fact = Star(spark, tables_dir).order_fact_full().select(*ORDER_FACT_COLUMNS)
    violations, _ = suite.publish_if_valid(fact, ORDER_FACT_CONTRACT, work_area(spark, "published-order-fact"))
    return violations


def default_suite(shop: Shop) -> list[suite.Check]:
    """The shop's declared checks: name, table, check, scope, severity, threshold."""
    o, s, li, p, pr = shop.raw_orders(), shop.shoppers(), shop.lines(), shop.payments(), shop.products()
    C = suite.Check
    return [
        C("shoppers_email_not_null", "shoppers", lambda d: checks.check_not_null(d, "email"), s, "error"),
        C("shoppers_id_unique", "shoppers", lambda d: checks.check_unique(d, "customer_id"), s, "error"),
        C("shoppers_status_accepted", "shoppers",
          lambda d: checks.check_accepted_values(d, "status", CUSTOMER_STATUSES), s, "warn"),
        C("shoppers_phone_format", "shoppers", lambda d: checks.check_phone_format(d, "phone"), s, "warn", None, 5),
        C("orders_id_unique", "shop_orders", lambda d: checks.check_unique(d, "order_id"), o, "error"),
        C("orders_status_accepted", "shop_orders",
          lambda d: checks.check_accepted_values(d, "order_status", ORDER_STATUSES), o, "warn"),
        C("orders_customer_exists", "shop_orders",
          lambda d: checks.check_relationships(d, "customer_id", s, "customer_id"), o, "warn"),
        C("orders_total_reasonable", "shop_orders", lambda d: checks.check_reasonable_amount(d, "total_amount"), o,
          "error", "order_status not in ('cancelled', 'refunded')"),
        C("lines_order_exists", "order_lines", lambda d: checks.check_relationships(d, "order_id", o, "order_id"),
          li, "warn"),
        C("lines_quantity_positive", "order_lines", lambda d: checks.check_range(d, "quantity", 1, None), li,
          "warn", None, 10),
        C("payments_method_accepted", "order_payments",
          lambda d: checks.check_accepted_values(d, "payment_method", PAYMENT_METHODS), p, "warn"),
        C("payments_status_accepted", "order_payments",
          lambda d: checks.check_accepted_values(d, "payment_status", PAYMENT_STATUSES), p, "error"),
        C("payments_amount_non_negative", "order_payments",
          lambda d: checks.check_range(d, "payment_amount", 0, None), p, "warn", "payment_status = 'completed'"),
        C("products_stock_non_negative", "catalog_products",
          lambda d: checks.check_range(d, "stock_quantity", 0, None), pr, "warn"),
        C("products_price_reasonable", "catalog_products",
          lambda d: checks.check_reasonable_amount(d, "unit_price", 0, 1_000_000), pr, "error"),
    ]


def check_suite_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the declared suite once; the results are published before the
    failure is raised, and this job reports them."""
    shop = Shop(spark, tables_dir)
    area = work_area(spark, "check-suite")
    try:
        return suite.run_suite(spark, default_suite(shop), area, run_id="run-1")
    except suite.CheckSuiteFailed as failed:
        return failed.results


def latest_run_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the suite twice with different thresholds, then list the failed
    checks of the newest run."""
    shop = Shop(spark, tables_dir)
    area = work_area(spark, "check-suite")
    first = default_suite(shop)
    relaxed = [c.with_threshold(c.threshold + 50) for c in first]
    for run_id, declared in [("run-1", first), ("run-2", relaxed)]:
        try:
            suite.run_suite(spark, declared, area, run_id=run_id)
        except suite.CheckSuiteFailed:
            pass
    return suite.latest_run_failures(spark.read.parquet(f"{area}/results"))



# Reference SQL (DuckDB, tables as views under their names).

CHECK_NOT_NULL_SQL = "SELECT order_id AS row_id, 'tax_amount' AS column_name FROM shop_orders WHERE tax_amount IS NULL"

CHECK_UNIQUE_SQL = """
SELECT order_id AS value, count(*) AS occurrences FROM shop_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT order_status AS value, count(*) AS occurrences FROM shop_orders
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
GROUP BY order_status
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT c.order_item_id AS row_id, c.order_id AS key_value FROM order_lines c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
"""

CHECK_RANGE_SQL = """
SELECT product_id AS row_id, CAST(stock_quantity AS DECIMAL(38,2)) AS value FROM catalog_products
WHERE stock_quantity < 0
"""

CHECK_ROW_FRESHNESS_SQL = """
SELECT order_id AS row_id, loaded_at AS value FROM shop_orders
WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR
"""

CHECK_COMPOSITE_FK_SQL = """
SELECT o.order_id AS row_id, o.customer_id AS key_1, o.shipping_address_id AS key_2 FROM shop_orders o
WHERE o.customer_id IS NOT NULL AND o.shipping_address_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shopper_addresses a
                  WHERE a.customer_id = o.customer_id AND a.address_id = o.shipping_address_id)
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT product_name, category_id, count(*) AS occurrences, list_sort(list(product_id)) AS ids
FROM catalog_products GROUP BY product_name, category_id HAVING count(*) > 1
"""

CHECK_BUSINESS_DAYS_SQL = """
SELECT order_id AS row_id, order_date AS value FROM shop_orders WHERE dayofweek(order_date) IN (0, 6)
"""

CHECK_PHONE_FORMAT_SQL = """
SELECT customer_id AS row_id, phone AS value FROM shoppers
WHERE phone IS NOT NULL
  AND NOT regexp_full_match(phone, '(090|080|070)-[0-9]{4}-[0-9]{4}|0[0-9]{1,3}-[0-9]{4}-[0-9]{4}')
"""

CHECK_REASONABLE_AMOUNT_SQL = """
SELECT order_id AS row_id, CAST(total_amount AS DECIMAL(38,2)) AS value FROM shop_orders
WHERE total_amount < 0 OR total_amount > 10000000
"""

CHECK_EMAIL_DENYLIST_SQL = """
SELECT customer_id AS row_id, email AS value FROM shoppers
WHERE email IS NOT NULL AND lower(split_part(email, '@', 2)) IN ('spam.com', 'fake.com', 'test.test', 'tempmail.com')
"""

CHECK_TEXT_LENGTH_SQL = """
SELECT customer_id AS row_id, email AS value, CAST(length(trim(email, ' ')) AS INTEGER) AS trimmed_length
FROM shoppers WHERE email IS NOT NULL AND (length(trim(email, ' ')) < 5 OR length(trim(email, ' ')) > 100)
"""

CHECK_MOST_COMMON_SQL = """
SELECT value, occurrences, rank FROM (
  SELECT payment_method AS value, count(*) AS occurrences,
         CAST(row_number() OVER (ORDER BY count(*) DESC, payment_method) AS INTEGER) AS rank
  FROM order_payments WHERE payment_method IS NOT NULL GROUP BY payment_method)
WHERE rank <= 3 AND value NOT IN ('credit_card', 'bank_transfer', 'cash_on_delivery', 'digital_wallet')
"""

CHECK_RECENT_DATA_SQL = """
SELECT 'shop_orders' AS table_name, latest, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS as_of FROM (
  SELECT max(created_at) AS latest FROM shop_orders WHERE created_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
WHERE latest IS NULL OR latest < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 1 DAY
"""

CHECK_PERCENTAGE_SQL = """
SELECT * FROM (
  SELECT product_id,
         CAST(CASE WHEN unit_price > 0 AND cost > 0 THEN round((unit_price - cost) * 100 / unit_price, 2)
                   WHEN (cost IS NULL OR cost = 0) AND unit_price > 0 THEN 100
                   WHEN (unit_price IS NULL OR unit_price = 0) AND cost > 0 THEN -100 END AS DECIMAL(10,2))
           AS profit_margin
  FROM catalog_products) WHERE profit_margin < 0 OR profit_margin > 100
"""

CHECK_COLUMN_STATS_SQL = """
WITH m AS (
  SELECT CAST(CASE WHEN unit_price > 0 AND cost > 0 THEN round((unit_price - cost) * 100 / unit_price, 2)
                   WHEN (cost IS NULL OR cost = 0) AND unit_price > 0 THEN 100
                   WHEN (unit_price IS NULL OR unit_price = 0) AND cost > 0 THEN -100 END AS DECIMAL(10,2)) AS pm
  FROM catalog_products),
s AS (
  SELECT 'order_lines' AS table_name, 'quantity' AS column_name, 'mean' AS statistic,
         avg(CAST(quantity AS DOUBLE)) AS observed, 1.0 AS min_value, 3.0 AS max_value FROM order_lines
  UNION ALL SELECT 'order_lines', 'quantity', 'stddev', stddev_samp(CAST(quantity AS DOUBLE)), 0.0, 3.0
            FROM order_lines
  UNION ALL SELECT 'profit_margin', 'profit_margin', 'median', quantile_cont(CAST(pm AS DOUBLE), 0.5), 10.0, 70.0
            FROM m)
SELECT * FROM s WHERE observed IS NULL OR observed < min_value OR observed > max_value
"""

CHECK_SUITE_RUN_SQL = """
WITH c AS (
  SELECT 'shoppers_email_not_null' AS check_name, 'shoppers' AS table_name, 'error' AS severity, 0 AS n,
         (SELECT count(*) FROM shoppers WHERE email IS NULL) AS failures
  UNION ALL SELECT 'shoppers_id_unique', 'shoppers', 'error', 0,
         (SELECT count(*) FROM (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL
                                GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 'shoppers_status_accepted', 'shoppers', 'warn', 0,
         (SELECT count(DISTINCT status) FROM shoppers WHERE status NOT IN ('active', 'inactive', 'suspended'))
  UNION ALL SELECT 'shoppers_phone_format', 'shoppers', 'warn', 5,
         (SELECT count(*) FROM shoppers WHERE phone IS NOT NULL AND NOT regexp_full_match(phone,
           '(090|080|070)-[0-9]{4}-[0-9]{4}|0[0-9]{1,3}-[0-9]{4}-[0-9]{4}'))
  UNION ALL SELECT 'orders_id_unique', 'shop_orders', 'error', 0,
         (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                                GROUP BY order_id HAVING count(*) > 1))
  UNION ALL SELECT 'orders_status_accepted', 'shop_orders', 'warn', 0,
         (SELECT count(DISTINCT order_status) FROM shop_orders
          WHERE order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded'))
  UNION ALL SELECT 'orders_customer_exists', 'shop_orders', 'warn', 0,
         (SELECT count(*) FROM shop_orders o WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id))
  UNION ALL SELECT 'orders_total_reasonable', 'shop_orders', 'error', 0,
         (SELECT count(*) FROM shop_orders WHERE order_status NOT IN ('cancelled', 'refunded')
          AND (total_amount < 0 OR total_amount > 10000000))
  UNION ALL SELECT 'lines_order_exists', 'order_lines', 'warn', 0,
         (SELECT count(*) FROM order_lines l WHERE order_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id))
  UNION ALL SELECT 'lines_quantity_positive', 'order_lines', 'warn', 10,
         (SELECT count(*) FROM order_lines WHERE quantity < 1)
  UNION ALL SELECT 'payments_method_accepted', 'order_payments', 'warn', 0,
         (SELECT count(DISTINCT payment_method) FROM order_payments
          WHERE payment_method NOT IN ('credit_card', 'bank_transfer', 'cash_on_delivery', 'digital_wallet'))
  UNION ALL SELECT 'payments_status_accepted', 'order_payments', 'error', 0,
         (SELECT count(DISTINCT payment_status) FROM order_payments
          WHERE payment_status NOT IN ('pending', 'completed', 'failed', 'refunded'))
  UNION ALL SELECT 'payments_amount_non_negative', 'order_payments', 'warn', 0,
         (SELECT count(*) FROM order_payments WHERE payment_status = 'completed' AND payment_amount < 0)
  UNION ALL SELECT 'products_stock_non_negative', 'catalog_products', 'warn', 0,
         (SELECT count(*) FROM catalog_products WHERE stock_quantity < 0)
  UNION ALL SELECT 'products_price_reasonable', 'catalog_products', 'error', 0,
         (SELECT count(*) FROM catalog_products WHERE unit_price < 0 OR unit_price > 1000000))
SELECT check_name, table_name, severity, failures, CASE WHEN failures <= n THEN 'pass' ELSE severity END AS status
FROM c
"""

ENFORCE_CONTRACT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS violation, CAST(NULL AS VARCHAR) AS detail, CAST(NULL AS BIGINT) AS failing_rows
WHERE false
"""

LATEST_RUN_FAILURES_SQL = CHECK_SUITE_RUN_SQL.replace(
    "SELECT check_name, table_name, severity, failures, CASE WHEN failures <= n THEN 'pass' ELSE severity END AS status\nFROM c",
    "SELECT 'run-2' AS run_id, check_name, status, failures FROM (\n"
    "  SELECT check_name, failures, CASE WHEN failures <= n + 50 THEN 'pass' ELSE severity END AS status FROM c)\n"
    "WHERE status <> 'pass' ORDER BY failures DESC, check_name")

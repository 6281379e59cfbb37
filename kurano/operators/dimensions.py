"""Dimensions, the calendar, point-in-time joins and the star's facts.

Joins to reference data (categories, suppliers, the calendar) are left to
Spark's size-checked broadcast: adaptive execution turns a join into a
broadcast only when the measured side is below the broadcast threshold and
keeps the sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.functions import band, day_of_week_sun0
from kurano.operators.rollups import fulfillment_columns
from kurano.operators.staging import WEEKDAY_NAMES
from kurano.session import cut_lineage

PRODUCT_PARTS = 16


def customer_with_address(staged_shoppers: DataFrame, staged_addresses: DataFrame,
                          require_valid_address: bool = True) -> DataFrame:
    """Valid customers with their default address (lowest address_id when
    several qualify) and a flag for customers who have none."""
    addr = staged_addresses.filter(F.col("is_default"))
    if require_valid_address:
        addr = addr.filter("is_valid_record")
    first = addr.groupBy("customer_id").agg(
        F.min_by(
            F.struct("address_id", "postal_code", "prefecture", "region", "full_address"), F.col("address_id")
        ).alias("a")
    )
    cust = staged_shoppers.filter("is_valid_record")
    return cust.join(first, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "email",
        "customer_status",
        F.col("a.address_id").alias("address_id"),
        F.col("a.postal_code").alias("postal_code"),
        F.col("a.prefecture").alias("prefecture"),
        F.col("a.region").alias("region"),
        F.col("a.full_address").alias("full_address"),
        F.col("a").isNotNull().alias("has_default_address"),
    )


def product_flatten(products: DataFrame, categories: DataFrame, merchants: DataFrame) -> DataFrame:
    """Products with category and supplier names and codes; has_valid_references
    when both parents exist."""
    cat = categories.select("category_id", "category_name", "category_code", F.lit(True).alias("_cat"))
    sup = merchants.select("supplier_id", "supplier_name", "supplier_code", F.lit(True).alias("_sup"))
    j = products.join(cat, "category_id", "left").join(sup, "supplier_id", "left")
    return j.select(
        "product_id",
        "product_name",
        "unit_price",
        "category_id",
        "category_name",
        "category_code",
        "supplier_id",
        "supplier_name",
        "supplier_code",
        (F.col("_cat").isNotNull() & F.col("_sup").isNotNull()).alias("has_valid_references"),
    )


def category_path(categories: DataFrame) -> DataFrame:
    """Dot-joined code path from the root, depth and root id of each category.

    Every category knows the path up to some ancestor, at first to itself. In each round it takes
    over what that ancestor's parent knows, which doubles the path, so a tree of 1,000 levels takes
    ten rounds. Orphans and cycles never reach a root and keep NULL path, depth and root. A
    missing code makes the paths through it NULL."""
    # up: the next category above the known path, NULL once the root is reached
    state = cut_lineage(categories.select(
        "category_id", F.col("parent_category_id").alias("up"), F.col("category_code").alias("category_path"),
        F.lit(0).alias("depth"), F.col("category_id").alias("root_category_id")))
    known = 0
    while (reached := state.where("up IS NULL").count()) > known:
        known = reached
        above = state.select(F.col("category_id").alias("up"), F.struct(
            "up", "category_path", "depth", "root_category_id").alias("above"))
        found = F.col("above").isNotNull()
        state = cut_lineage(state.join(above, "up", "left").select(
            "category_id",
            F.when(found, F.col("above.up")).otherwise(F.col("up")).alias("up"),
            F.when(found, F.concat("above.category_path", F.lit("."), "category_path")).otherwise(
                F.col("category_path")).alias("category_path"),
            F.when(found, F.col("above.depth") + F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(found, F.col("above.root_category_id")).otherwise(F.col("root_category_id")).alias(
                "root_category_id")))
    paths = state.where("up IS NULL").drop("up")
    return categories.select("category_id", "category_code", "parent_category_id").join(
        paths, "category_id", "left").select(
        "category_id", "category_code", "parent_category_id", "category_path", "depth", "root_category_id")


def date_dimension(spark: SparkSession, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """One row per day in [start, end): date parts, names, flags and the
    April-start fiscal year and quarter."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end_exclusive), 1))).alias("date_day")
    )
    d = F.col("date_day")
    dow = day_of_week_sun0(d)
    m = F.month(d)
    return days.select(
        d,
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).alias("year"),
        m.alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        dow.alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), dow + 1).alias("day_name"),
        F.concat(m.cast("string"), F.lit("月")).alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        dow.isin(0, 6).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        F.when(m >= 4, F.year(d)).otherwise(F.year(d) - 1).alias("fiscal_year"),
        (F.floor((F.when(m >= 4, m - 4).otherwise(m + 8)) / 3) + 1).cast("int").alias("fiscal_quarter"),
    )


def as_of_version(facts: DataFrame, versions: DataFrame, key: str, fact_date: str,
                  version_cols: list[str]) -> DataFrame:
    """Left point-in-time join: the version whose
    ``date(valid_from) <= fact_date < date(valid_to)``.

    Versions of one key never overlap, so their date ranges do not either and
    at most one version matches: no de-duplication (and no second shuffle)
    is needed. Facts without a match keep NULL version columns. The equi-join
    on the key carries the range as a residual; a hot key costs its facts
    times its (few) versions.
    """
    v = versions.select(
        F.col(key).alias("_vkey"),
        F.to_date("valid_from").alias("_vfrom"),
        F.to_date("valid_to").alias("_vto"),
        *version_cols,
    )
    cond = (
        (facts[key] == v["_vkey"])
        & (F.col(fact_date) >= v["_vfrom"])
        & (F.col(fact_date) < v["_vto"])
    )
    return facts.join(v, cond, "left").drop("_vkey", "_vfrom", "_vto")


def order_fact(valid_orders: DataFrame, item_rollup: DataFrame, payments: DataFrame, shipments: DataFrame,
               versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per valid order in the calendar, with line, payment and shipment
    measures (each aggregated before the join), fulfilment and the as-of
    customer key. ``order_date`` is kept last for the line fact."""
    items = item_rollup.select(
        "order_id", F.col("item_count").alias("line_count"), "total_quantity", F.col("items_total").alias("line_sales")
    )
    pay = payments.select("order_id", "total_paid", "has_completed", "has_failed")
    ship = shipments.select(
        "order_id", "shipment_count", "first_shipped_date", "last_delivered_date", "has_delivered", "has_returned",
        "has_delayed",
    )
    cal = calendar.select(F.col("date_day").alias("order_date"), "date_key")
    o = valid_orders.join(cal, "order_date", "inner")
    o = o.join(items, "order_id", "left").join(pay, "order_id", "left").join(ship, "order_id", "left")
    o = as_of_version(o, versions.select("customer_id", "version_key", "valid_from", "valid_to"), "customer_id",
                      "order_date", ["version_key"])
    ship_days, delivery_days, status = fulfillment_columns()
    return o.select(
        "order_id",
        "customer_id",
        F.col("version_key").alias("customer_version_key"),
        "date_key",
        "order_status",
        "subtotal",
        "tax_amount",
        "shipping_fee",
        "total_amount",
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        F.coalesce("total_quantity", F.lit(0).cast("bigint")).alias("total_quantity"),
        F.coalesce("line_sales", F.lit(0).cast("decimal(22,2)")).alias("line_sales"),
        F.coalesce("total_paid", F.lit(0).cast("decimal(22,2)")).alias("payment_total"),
        F.coalesce("has_failed", F.lit(False)).alias("has_failed_payment"),
        F.coalesce("shipment_count", F.lit(0).cast("bigint")).alias("shipment_count"),
        F.coalesce("has_returned", F.lit(False)).alias("has_returned_shipment"),
        F.coalesce("has_delayed", F.lit(False)).alias("has_delayed_shipment"),
        status,
        delivery_days,
        "order_date",
    )


def order_item_fact(staged_lines: DataFrame, facts: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Valid lines of fact orders, with the order's as-of customer key and the
    product key of valid products."""
    f = facts.select("order_id", "customer_id", "customer_version_key", "order_date", "date_key")
    p = staged_products.filter("is_valid_record").select("product_id", F.col("product_id").alias("product_key"))
    lines = staged_lines.filter("is_valid_record").join(f, "order_id", "inner").join(p, "product_id", "left")
    return lines.select(
        "order_item_id", "order_id", "product_id", "product_key", "customer_id", "customer_version_key",
        "order_date", "date_key", "quantity", "unit_price", "line_total",
    )


def sales_wide_table(item_facts: DataFrame, facts: DataFrame, versions: DataFrame, products: DataFrame,
                     calendar: DataFrame) -> DataFrame:
    """Line-grain wide table: inner joins to the customer version, the product
    and the calendar, with price deviation and value bands."""
    v = versions.select(F.col("version_key").alias("customer_version_key"), "customer_name")
    p = products.select(F.col("product_id").alias("product_key"), "product_name",
                        F.col("unit_price").alias("list_price"))
    o = facts.select("order_id", F.col("total_amount").alias("_order_total"))
    cal = calendar.select("date_key")
    j = item_facts.join(v, "customer_version_key", "inner").join(p, "product_key", "inner").join(
        cal, "date_key", "inner").join(o, "order_id", "inner")
    diff = (F.col("unit_price") - F.col("list_price")).cast("decimal(11,2)")
    pct = F.when(F.col("list_price") > 0, F.round(diff / F.col("list_price") * 100, 2)).otherwise(F.lit(0))
    return j.select(
        "order_item_id", "order_id", "customer_id", "customer_name", "product_id", "product_name", "order_date",
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"), "quantity",
        "unit_price", "list_price", "line_total", diff.alias("price_difference"),
        pct.cast("decimal(12,2)").alias("price_change_percent"),
        band(F.col("_order_total"), [(">=", 30000, "High"), (">=", 10000, "Medium")], "Low").alias(
            "order_value_segment"),
        band(F.col("quantity"), [(">", 3, "Bulk"), (">", 1, "Multiple")], "Single").alias("purchase_pattern"),
    )


def order_operations(facts: DataFrame) -> DataFrame:
    days = F.col("order_to_delivery_days")
    speed = (
        F.when(days.isNull(), "not_delivered")
        .when(days <= 3, "fast").when(days <= 7, "standard").when(days <= 14, "slow").otherwise("very_slow")
    )
    issue = F.col("has_returned_shipment") | F.col("has_delayed_shipment") | F.col("has_failed_payment")
    return facts.select(
        "order_id", "customer_id", "order_to_delivery_days", speed.alias("delivery_speed"), "fulfillment_status",
        F.coalesce(issue, F.lit(False)).alias("has_issue"),
    )


def current_state_star(staged_lines: DataFrame, staged_orders: DataFrame, customers: DataFrame,
                       flat_products: DataFrame, valid_product_ids: DataFrame) -> DataFrame:
    """Line-grain star on natural keys with current customer and product
    attributes, no history. ``customers`` is customer_with_address without the
    address-validity requirement."""
    o = staged_orders.filter("is_valid_record").select(
        "order_id", "order_date", "customer_id", "order_status", F.col("total_amount").alias("order_total"))
    c = customers.select("customer_id", F.col("region").alias("customer_region"))
    p = flat_products.join(valid_product_ids, "product_id", "left_semi").select("product_id", "category_name")
    # customers meet orders, not lines; the lines of a product that sells much are dealt to several tasks
    part = F.pmod(F.xxhash64("order_id"), F.lit(PRODUCT_PARTS)).cast("int")
    lines = staged_lines.filter("is_valid_record").join(o.join(c, "customer_id", "left"), "order_id")
    p = p.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_PARTS - 1))))
    j = lines.withColumn("_part", part).join(p, ["product_id", "_part"], "left")
    return j.select(
        "order_item_id", "order_id", "order_date", "customer_id", "customer_region", "product_id", "category_name",
        "order_status", "quantity", "line_total", "order_total",
    )

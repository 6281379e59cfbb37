"""Staging: one cleaned row per source row, with derived bands and validity flags.

Nothing here shuffles: every function is a projection over its input, so the
whole step runs inside one generated-code stage right after the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurano.functions import ascii_trim, band, blank, completed_years, day_of_week_sun0

# Region of each of the 47 prefectures, in the usual north-to-south order.
PREFECTURE_REGIONS = {
    "北海道": "北海道",
    "青森県": "東北", "岩手県": "東北", "宮城県": "東北", "秋田県": "東北", "山形県": "東北", "福島県": "東北",
    "茨城県": "関東", "栃木県": "関東", "群馬県": "関東", "埼玉県": "関東", "千葉県": "関東", "東京都": "関東",
    "神奈川県": "関東",
    "新潟県": "中部", "富山県": "中部", "石川県": "中部", "福井県": "中部", "山梨県": "中部", "長野県": "中部",
    "岐阜県": "中部", "静岡県": "中部", "愛知県": "中部",
    "三重県": "関西", "滋賀県": "関西", "京都府": "関西", "大阪府": "関西", "兵庫県": "関西", "奈良県": "関西",
    "和歌山県": "関西",
    "鳥取県": "中国", "島根県": "中国", "岡山県": "中国", "広島県": "中国", "山口県": "中国",
    "徳島県": "四国", "香川県": "四国", "愛媛県": "四国", "高知県": "四国",
    "福岡県": "九州・沖縄", "佐賀県": "九州・沖縄", "長崎県": "九州・沖縄", "熊本県": "九州・沖縄",
    "大分県": "九州・沖縄", "宮崎県": "九州・沖縄", "鹿児島県": "九州・沖縄", "沖縄県": "九州・沖縄",
}
OTHER_REGION = "その他"

# Japanese weekday names, Sunday first.
WEEKDAY_NAMES = ["日曜日", "月曜日", "火曜日", "水曜日", "木曜日", "金曜日", "土曜日"]

# Postal code: three digits, an optional hyphen, four digits, nothing after.
POSTAL_CODE_PATTERN = r"^[0-9]{3}-?[0-9]{4}\z"

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _date(value: dt.date | str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def region_of(prefecture: Column) -> Column:
    """Region of an exactly written prefecture name, else その他."""
    pairs = [F.lit(x) for kv in PREFECTURE_REGIONS.items() for x in kv]
    return F.coalesce(F.element_at(F.create_map(*pairs), prefecture), F.lit(OTHER_REGION))


def stage_shoppers(shoppers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Clean names and e-mails, add a tenure segment and a validity flag."""
    as_of_c = _date(as_of)
    name = ascii_trim(F.col("customer_name"))
    email = F.lower(ascii_trim(F.col("email")))
    reg = F.col("registration_date")
    tenure = (
        F.when(reg >= F.date_sub(as_of_c, 30), "new")
        .when(reg >= F.date_sub(as_of_c, 365), "existing")
        .otherwise("long_term")
    )
    valid = ~(blank(F.col("customer_name")) | blank(F.col("email")) | ~F.col("email").contains("@"))
    return shoppers.select(
        "customer_id",
        name.alias("customer_name"),
        email.alias("email"),
        "phone",
        "registration_date",
        F.col("status").alias("customer_status"),
        tenure.alias("customer_tenure_segment"),
        F.coalesce(valid, F.lit(False)).alias("is_valid_record"),
        "created_at",
        "updated_at",
    )


def customer_age(shoppers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Age in completed years at ``as_of``; negative for birth dates after it."""
    return shoppers.select(
        "customer_id", "birth_date", completed_years(F.col("birth_date"), _date(as_of)).alias("age")
    )


def stage_addresses(addresses: DataFrame) -> DataFrame:
    """Full address, region of the prefecture and a validity flag."""
    full = F.concat_ws(
        " ",
        F.col("prefecture"),
        F.col("city"),
        F.col("address_line1"),
        F.coalesce(F.col("address_line2"), F.lit("")),
    )
    region = region_of(F.col("prefecture"))
    valid = (
        F.coalesce(F.col("postal_code").rlike(POSTAL_CODE_PATTERN), F.lit(False))
        & ~blank(F.col("address_line1"))
        & (region != OTHER_REGION)
    )
    return addresses.select(
        "address_id",
        "customer_id",
        "address_type",
        "postal_code",
        "prefecture",
        full.alias("full_address"),
        region.alias("region"),
        "is_default",
        valid.alias("is_valid_record"),
    )


def stage_master_validity(categories: DataFrame, merchants: DataFrame) -> DataFrame:
    """Categories and suppliers in one shape, valid when named and coded."""

    def shaped(df: DataFrame, entity: str, prefix: str) -> DataFrame:
        name, code = F.col(f"{prefix}_name"), F.col(f"{prefix}_code")
        return df.select(
            F.lit(entity).alias("entity"),
            F.col(f"{prefix}_id").alias("id"),
            name.alias("name"),
            code.alias("code"),
            (~(blank(name) | blank(code))).alias("is_valid_record"),
        )

    return shaped(categories, "category", "category").unionByName(shaped(merchants, "supplier", "supplier"))


def price_tier(price: Column) -> Column:
    return band(price, [("<", 1000, "low"), ("<", 5000, "medium"), ("<", 20000, "high")], "premium")


def stage_products(products: DataFrame) -> DataFrame:
    """Trimmed names, list-price tiers and a validity flag."""
    valid = ~blank(F.col("product_name")) & F.coalesce(F.col("unit_price") > 0, F.lit(False))
    return products.select(
        "product_id",
        ascii_trim(F.col("product_name")).alias("product_name"),
        "sku",
        "category_id",
        "supplier_id",
        "unit_price",
        "cost",
        F.col("status").alias("product_status"),
        price_tier(F.col("unit_price")).alias("price_tier"),
        valid.alias("is_valid_record"),
    )


def margin_percent(price: Column, cost: Column) -> Column:
    """Profit margin in percent, 2 places, with the rules for missing or zero inputs."""
    exact = F.round((price - cost) / price * F.lit(100), 2)
    return (
        F.when((price > 0) & (cost > 0), exact)
        .when((cost.isNull() | (cost == 0)) & (price > 0), F.lit(100))
        .when((price.isNull() | (price == 0)) & (cost > 0), F.lit(-100))
        .cast("decimal(10,2)")
    )


def profit_margin(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", "unit_price", "cost", margin_percent(F.col("unit_price"), F.col("cost")).alias("profit_margin")
    )


def stage_orders(orders: DataFrame) -> DataFrame:
    """Calendar parts, size band and validity of order headers (input already distinct)."""
    d = F.col("order_date")
    dow = day_of_week_sun0(d)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    size = band(F.col("total_amount"), [("<", 3000, "small"), ("<", 10000, "medium"), ("<", 30000, "large")],
                "extra_large")
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "total_amount",
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        F.dayofmonth(d).alias("order_day"),
        F.quarter(d).alias("order_quarter"),
        dow.alias("order_day_of_week"),
        F.element_at(names, dow + 1).alias("order_day_name"),
        size.alias("order_size_segment"),
        F.coalesce(F.col("total_amount") > 0, F.lit(False)).alias("is_valid_record"),
    )


def order_line_valid(quantity: Column, unit_price: Column, line_total: Column) -> Column:
    return F.coalesce(
        (quantity > 0) & (unit_price > 0) & (line_total == quantity.cast("decimal(10,0)") * unit_price), F.lit(False)
    )


def stage_order_lines(lines: DataFrame) -> DataFrame:
    q, p, t = F.col("quantity"), F.col("unit_price"), F.col("line_total")
    return lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        F.when(q > 1, "multiple").otherwise("single").alias("quantity_type"),
        order_line_valid(q, p, t).alias("is_valid_record"),
    )


def stage_payments(payments: DataFrame) -> DataFrame:
    status = F.col("payment_status")
    invalid = (F.col("payment_amount") < 0) | ((status == "completed") & F.col("payment_date").isNull())
    return payments.select(
        "payment_id",
        "order_id",
        "payment_method",
        "payment_status",
        "payment_amount",
        "payment_date",
        F.coalesce(status == "completed", F.lit(False)).alias("is_completed"),
        F.coalesce(status == "failed", F.lit(False)).alias("is_failed"),
        F.coalesce(status == "refunded", F.lit(False)).alias("is_refunded"),
        F.when(F.col("payment_method") == "cash_on_delivery", "cash").otherwise("non_cash").alias("payment_type"),
        (~F.coalesce(invalid, F.lit(False))).alias("is_valid_record"),
    )


def stage_shipments(shipments: DataFrame) -> DataFrame:
    status = F.col("shipment_status")
    shipped, est, actual = F.col("shipped_date"), F.col("estimated_delivery_date"), F.col("actual_delivery_date")
    invalid = ((status == "delivered") & actual.isNull()) | F.coalesce(shipped > actual, F.lit(False))
    return shipments.select(
        "shipment_id",
        "order_id",
        "shipment_status",
        "shipped_date",
        "estimated_delivery_date",
        "actual_delivery_date",
        F.coalesce(status == "delivered", F.lit(False)).alias("is_delivered"),
        F.coalesce(status == "returned", F.lit(False)).alias("is_returned"),
        F.datediff(actual, shipped).cast("int").alias("lead_time_days"),
        (actual > est).alias("is_delayed"),
        (~F.coalesce(invalid, F.lit(False))).alias("is_valid_record"),
    )


def type_flags(product_type: Column) -> tuple[Column, Column]:
    """Never-NULL food and drink flags from a product type."""
    return product_type.eqNullSafe(F.lit("jaffle")), product_type.eqNullSafe(F.lit("beverage"))


def derived_order_fields(orders: DataFrame, id_column: str = "order_id", date_column: str = "order_date",
                         width: int = 6) -> DataFrame:
    """Total = subtotal + tax + shipping, and the order number
    ``ORD-yyyymmdd-`` followed by the id, padded to ``width`` digits if it is shorter."""
    total = F.col("subtotal") + F.col("tax_amount") + F.col("shipping_fee")
    digits = F.col(id_column).cast("string")
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    number = F.concat(F.lit("ORD-"), F.date_format(F.col(date_column), "yyyyMMdd"), F.lit("-"), padded)
    return orders.withColumns({"computed_total": total, "computed_order_number": number})


def current_valid_slice(staged: DataFrame, updated_at: str = "updated_at") -> DataFrame:
    """Valid rows with the update time as a naive UTC timestamp, ready for history."""
    return staged.filter("is_valid_record").withColumn(updated_at, F.col(updated_at).cast("timestamp_ntz"))

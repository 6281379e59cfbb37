"""The landed CSV order feed: all-text rows typed, validated and de-duplicated.

Invalid rows are not dropped silently: they are returned (and written) as a
quarantine table with a reason and their source file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Declared all-text schema of the landed files (load_batch and the load time
# in epoch milliseconds are added by the loader).
LANDED_TEXT_COLUMNS = ["id", "customer", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total",
                       "coupon_discount"]
LANDED_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in LANDED_TEXT_COLUMNS]
    + [
        StructField("load_batch", IntegerType(), True),
        StructField("source_file", StringType(), True),
        StructField("loaded_at_ms", LongType(), True),
    ]
)

TYPED_COLUMNS = ["order_id", "customer_id", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total",
                 "coupon_discount", "load_batch", "loaded_at"]

_WS = " \t\n\r\f\u000b"
DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# ISO date and time, 'T' or a space, optional 1-9 fraction digits, then 'Z',
# an offset '+HH:MM' / '-HH:MM', or nothing (naive means UTC).
ISO_INSTANT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,9}))?(Z|([+-])([0-9]{2}):([0-9]{2}))?\z"


def ws_trim(c: Column) -> Column:
    """Trim ASCII white space at both ends."""
    return F.btrim(c, F.lit(_WS))


def parse_instant(text: Column) -> Column:
    """ISO text to a UTC instant with microsecond precision (NULL if it does not parse)."""
    day = F.regexp_extract(text, ISO_INSTANT, 1)
    clock = F.regexp_extract(text, ISO_INSTANT, 2)
    frac = F.regexp_extract(text, ISO_INSTANT, 4)
    sign = F.regexp_extract(text, ISO_INSTANT, 6)
    off_h = F.regexp_extract(text, ISO_INSTANT, 7)
    off_m = F.regexp_extract(text, ISO_INSTANT, 8)
    base = F.try_to_timestamp(F.concat_ws(" ", day, clock), F.lit("yyyy-MM-dd HH:mm:ss"))
    micros = F.when(frac == "", F.lit(0)).otherwise(F.substring(F.rpad(frac, 6, "0"), 1, 6).cast("long"))
    offset_s = F.when(sign == "", F.lit(0)).otherwise(
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1)) * (off_h.cast("long") * 3600 + off_m.cast("long") * 60)
    )
    instant = F.timestamp_micros(F.unix_micros(base) + micros - offset_s * 1_000_000)
    return F.when(text.rlike(ISO_INSTANT), instant)


def type_landed(raw: DataFrame) -> DataFrame:
    """Typed columns plus ``reason`` (NULL for a valid row) for every raw row."""
    t = {c: ws_trim(F.col(c)) for c in ["id", "customer", "ordered_at", "subtotal", "tax_paid", "order_total",
                                          "coupon_discount"]}
    ordered_at = parse_instant(t["ordered_at"])
    coupon_ok = F.col("coupon_discount").isNull() | (t["coupon_discount"] == "") | t["coupon_discount"].rlike(DIGITS)
    as_long = {c: F.when(t[c].rlike(SIGNED_DIGITS), t[c].try_cast("bigint")) for c in
               ["subtotal", "tax_paid", "order_total"]}
    order_id = F.when(t["id"].rlike(DIGITS), t["id"].try_cast("bigint"))
    customer_id = F.when(t["customer"].rlike(DIGITS), t["customer"].try_cast("bigint"))
    coupon = F.when(t["coupon_discount"].rlike(DIGITS), t["coupon_discount"].try_cast("bigint"))
    reason = (
        F.when(order_id.isNull(), "bad_id")
        .when(customer_id.isNull(), "bad_customer")
        .when(ordered_at.isNull(), "bad_ordered_at")
        .when(as_long["subtotal"].isNull(), "bad_subtotal")
        .when(as_long["tax_paid"].isNull(), "bad_tax_paid")
        .when(as_long["order_total"].isNull(), "bad_order_total")
        .when(~coupon_ok | (t["coupon_discount"].rlike(DIGITS) & coupon.isNull()), "bad_coupon_discount")
    )
    return raw.select(
        *[F.col(c) for c in raw.columns],
        order_id.alias("order_id"),
        customer_id.alias("customer_id"),
        ordered_at.alias("ordered_at_ts"),
        F.col("store_id").alias("_store_id"),
        as_long["subtotal"].alias("_subtotal"),
        as_long["tax_paid"].alias("_tax_paid"),
        as_long["order_total"].alias("_order_total"),
        coupon.alias("_coupon"),
        F.timestamp_millis(F.col("loaded_at_ms")).alias("loaded_at"),
        reason.alias("reason"),
    )


def classify_landed(raw: DataFrame) -> DataFrame:
    """Every distinct raw row, typed, with ``reason``: NULL for the row kept
    for its order id, a parse failure, or ``conflicting_versions`` when valid
    rows of one id differ and still tie on the greatest ``loaded_at_ms``;
    rows beaten by a later version get ``superseded`` and are neither kept nor
    quarantined. One shuffle on order_id."""
    typed = type_landed(raw.dropDuplicates())
    w = Window.partitionBy("order_id")
    valid = F.col("reason").isNull()
    top = F.max(F.when(valid, F.col("loaded_at_ms"))).over(w)
    at_top = valid & (F.col("loaded_at_ms") == top)
    n_top = F.count(F.when(at_top, 1)).over(w)
    return typed.withColumn("reason", F.when(~valid, F.col("reason"))
                            .when(~at_top, F.lit("superseded"))
                            .when(n_top > 1, F.lit("conflicting_versions")))


def kept_rows(classified: DataFrame) -> DataFrame:
    """The typed orders: one row per order id."""
    return classified.filter(F.col("reason").isNull()).select(
        "order_id",
        "customer_id",
        F.col("ordered_at_ts").alias("ordered_at"),
        F.col("_store_id").alias("store_id"),
        F.col("_subtotal").alias("subtotal"),
        F.col("_tax_paid").alias("tax_paid"),
        F.col("_order_total").alias("order_total"),
        F.col("_coupon").alias("coupon_discount"),
        "load_batch",
        "source_file",
        "loaded_at",
    )


def quarantined_rows(classified: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Raw rows that failed parsing or conflict, with the reason and source file."""
    bad = F.col("reason").isNotNull() & (F.col("reason") != "superseded")
    return classified.filter(bad).select(*raw_columns, "reason")


def split_landed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantined rows).

    Exact repeats count once. Among differing valid rows of one order id the
    greatest ``loaded_at_ms`` wins; if that still ties, all of them go to
    quarantine.
    """
    classified = classify_landed(raw)
    return kept_rows(classified), quarantined_rows(classified, list(raw.columns))

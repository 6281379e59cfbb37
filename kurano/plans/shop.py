"""The shop's source tables and their staged forms, shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.operators import staging
from kurano.session import use_utc
from kurano.sources.landed import LANDED_SCHEMA
from kurano.sources.tables import distinct_by_key, read_table

# Order columns used downstream (order_metadata is never read by a model).
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_number", "order_date", "order_status", "subtotal", "tax_amount",
    "shipping_fee", "total_amount", "shipping_address_id", "billing_address_id", "created_at", "updated_at",
    "loaded_at",
]

# Default calendar range of the date dimension: [start, end).
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_AS_OF_TS = dt.datetime(2026, 1, 1, 0, 0, 0)


class Shop:
    """Lazy accessors for the shop tables under ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # raw tables
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    def batches(self) -> DataFrame:
        return self.table("shopper_batches")

    def addresses(self) -> DataFrame:
        return self.table("shopper_addresses")

    def categories(self) -> DataFrame:
        return self.table("product_categories")

    def merchants(self) -> DataFrame:
        return self.table("merchants")

    def products(self) -> DataFrame:
        return self.table("catalog_products")

    def impact(self) -> DataFrame:
        return self.table("quality_impact")

    def raw_orders(self) -> DataFrame:
        return self.table("shop_orders")

    def orders(self, where=None) -> DataFrame:
        """Distinct order headers (copies share an order_id). A row filter
        given here is applied before the de-duplication, where it reaches the
        Parquet scan; copies are identical, so the result is the same."""
        raw = self.raw_orders().select(*ORDER_COLUMNS)
        if where is not None:
            raw = raw.filter(where)
        return distinct_by_key(raw, "order_id")

    def open_orders(self) -> DataFrame:
        """Distinct headers whose status is not exactly cancelled or refunded; unknown counts as open."""
        status = F.col("order_status")
        return self.orders(status.isNull() | ~status.isin("cancelled", "refunded"))

    def lines(self) -> DataFrame:
        return self.table("order_lines")

    def payments(self) -> DataFrame:
        return self.table("order_payments")

    def shipments(self) -> DataFrame:
        return self.table("order_shipments")

    def landed(self) -> DataFrame:
        """The feed as declared: all text but the batch and the load time."""
        return self.spark.read.schema(LANDED_SCHEMA).parquet(f"{self.tables_dir.rstrip('/')}/landed_orders.parquet")

    # staged forms
    def staged_shoppers(self, as_of=DEFAULT_AS_OF) -> DataFrame:
        return staging.stage_shoppers(self.shoppers(), as_of)

    def staged_addresses(self) -> DataFrame:
        return staging.stage_addresses(self.addresses())

    def staged_products(self) -> DataFrame:
        return staging.stage_products(self.products())

    def staged_orders(self) -> DataFrame:
        return staging.stage_orders(self.orders())

    def staged_lines(self) -> DataFrame:
        return staging.stage_order_lines(self.lines())

    def staged_payments(self) -> DataFrame:
        return staging.stage_payments(self.payments())

    def staged_shipments(self) -> DataFrame:
        return staging.stage_shipments(self.shipments())

    def valid_orders(self) -> DataFrame:
        """Distinct headers with a positive total, all header columns kept."""
        return self.orders(F.col("total_amount") > 0)

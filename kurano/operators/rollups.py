"""Per-order rollups of lines, payments and shipments, and fulfilment status.

Each rollup aggregates its child table by order_id *before* joining to the
header, so a fan-out of lines never multiplies payments and vice versa. The
aggregates run partially on the map side; only one row per order and task
crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_item_rollup(orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Per distinct order: counts, sums and price range of its valid lines."""
    agg = (
        staged_lines.filter("is_valid_record")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
            F.sum("line_total").alias("items_total"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
            F.round(F.avg("unit_price"), 2).cast("decimal(14,2)").alias("avg_unit_price"),
        )
    )
    joined = orders.select("order_id", "subtotal").join(agg, "order_id", "left")
    has_lines = F.col("item_count").isNotNull()
    return joined.select(
        "order_id",
        "subtotal",
        F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
        F.coalesce("total_quantity", F.lit(0).cast("bigint")).alias("total_quantity"),
        F.coalesce("items_total", F.lit(0).cast("decimal(22,2)")).alias("items_total"),
        "min_unit_price",
        "max_unit_price",
        "avg_unit_price",
        F.when(has_lines, F.abs(F.col("subtotal") - F.col("items_total")) < F.lit(0.01).cast("decimal(3,2)"))
        .alias("is_subtotal_consistent"),
    )


def payment_rollup(staged_payments: DataFrame) -> DataFrame:
    """Per order with a valid payment: count, amount over all statuses, outcomes."""
    return (
        staged_payments.filter("is_valid_record")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("payment_amount").alias("total_paid"),
            F.max(F.when(F.col("is_completed"), F.col("payment_date"))).alias("last_completed_date"),
            F.bool_or("is_completed").alias("has_completed"),
            F.bool_or("is_failed").alias("has_failed"),
            F.bool_or("is_refunded").alias("has_refunded"),
            F.min("payment_method").alias("first_method"),
        )
    )


def shipment_rollup(staged_shipments: DataFrame) -> DataFrame:
    """Per order with a valid shipment: count, dates, outcome flags, mean lead time."""
    return (
        staged_shipments.filter("is_valid_record")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("shipment_count"),
            F.min("shipped_date").alias("first_shipped_date"),
            F.max("actual_delivery_date").alias("last_delivered_date"),
            F.bool_or("is_delivered").alias("has_delivered"),
            F.bool_or("is_returned").alias("has_returned"),
            F.bool_or(F.coalesce("is_delayed", F.lit(False))).alias("has_delayed"),
            F.avg("lead_time_days").cast("double").alias("avg_lead_time_days"),
        )
    )


def fulfillment_columns(order_date: str = "order_date") -> list[F.Column]:
    """Order-to-ship, order-to-delivery days and the status ladder.

    Expects the columns of payment_rollup and shipment_rollup joined (NULL
    when the order has none).
    """

    def flag(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(False))

    status = (
        F.when(flag("has_returned"), "returned")
        .when(flag("has_delivered") & flag("has_completed"), "completed")
        .when(flag("has_delivered"), "delivered_without_payment")
        .when(flag("has_completed"), "paid_not_shipped")
        .when(flag("has_failed"), "payment_failed")
        .otherwise("pending")
    )
    return [
        F.datediff("first_shipped_date", order_date).cast("int").alias("order_to_ship_days"),
        F.datediff("last_delivered_date", order_date).cast("int").alias("order_to_delivery_days"),
        status.alias("fulfillment_status"),
    ]


def fulfillment_status(valid_orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per valid order: shipping and delivery lags and the fulfilment status."""
    joined = (
        valid_orders.select("order_id", "order_date")
        .join(payments, "order_id", "left")
        .join(shipments, "order_id", "left")
    )
    return joined.select("order_id", "order_date", *fulfillment_columns())

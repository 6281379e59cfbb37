"""Approximate answers over the largest tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurano.operators import approx
from kurano.plans.shop import Shop


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of line totals within a rank error."""
    return approx.approx_quantiles(Shop(spark, tables_dir).lines(), "line_total", [0.5, 0.9, 0.99], 0.01)


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per day with exact order counts."""
    return approx.approx_daily_distinct(Shop(spark, tables_dir).raw_orders(), "created_at", "customer_id",
                                        "order_id", 0.01)

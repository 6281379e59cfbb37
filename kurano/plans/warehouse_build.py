"""The full build: staging, dimensions with history, facts and marts, then checks, then
publication of every model in one step."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.operators import checks, dimensions, history, marts, staging
from kurano.plans import check_jobs, quality_jobs
from kurano.plans.history_jobs import apply_extracts
from kurano.plans.shop import DEFAULT_AS_OF, Shop
from kurano.plans.star_jobs import ORDER_FACT_COLUMNS, Star
from kurano.session import work_area
from kurano.sinks import publish, suite


def build_models(star: Star, shared: str) -> list[tuple[str, str, DataFrame]]:
    """(model, layer, DataFrame) in dependency order. The order and line facts, which many models
    read, are computed once and written under ``shared``."""
    shop, spark = star.shop, star.spark

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{shared}/{name}")
        return spark.read.parquet(f"{shared}/{name}")

    facts = written(star.order_fact_full(), "order_facts")
    star = Star(spark, shop.tables_dir, versions=star.versions(), facts=facts)
    items = written(star.order_item_fact(), "line_facts")
    daily = marts.daily_sales(facts, items, star.calendar())
    valid_products = shop.staged_products().filter("is_valid_record")
    return [
        ("stg_shoppers", "staging", shop.staged_shoppers()),
        ("stg_addresses", "staging", shop.staged_addresses()),
        ("stg_products", "staging", shop.staged_products()),
        ("stg_orders", "staging", shop.staged_orders()),
        ("stg_order_lines", "staging", shop.staged_lines()),
        ("stg_payments", "staging", shop.staged_payments()),
        ("stg_shipments", "staging", shop.staged_shipments()),
        ("stg_master_validity", "staging", staging.stage_master_validity(shop.categories(), shop.merchants())),
        ("int_customers_with_address", "intermediate",
         dimensions.customer_with_address(shop.staged_shoppers(), shop.staged_addresses())),
        ("int_products_flat", "intermediate",
         dimensions.product_flatten(shop.products(), shop.categories(), shop.merchants())),
        ("int_category_paths", "intermediate", dimensions.category_path(shop.categories())),
        ("dim_dates", "marts", star.calendar()),
        ("dim_customers", "marts", star.versions()),
        ("fct_orders", "marts", facts.select(*ORDER_FACT_COLUMNS)),
        ("fct_order_items", "marts", items),
        ("sales_obt", "marts", dimensions.sales_wide_table(items, facts, star.versions(), shop.products(),
                                                         star.calendar())),
        ("order_processing", "marts", dimensions.order_operations(facts)),
        ("sales_summary", "marts", marts.sales_trend(daily)),
        ("product_performance", "marts", marts.product_sales_lifecycle(valid_products, items, DEFAULT_AS_OF)),
        ("customer_analysis", "marts",
         marts.rfm_segments(history.current_versions(star.versions()), facts, DEFAULT_AS_OF)),
        ("customer_value", "marts", marts.customer_net_value(shop.shoppers(), shop.open_orders(), shop.payments())),
        ("product_profit", "marts",
         marts.product_profit(shop.products(), shop.categories(), shop.lines(), shop.open_orders())),
        ("order_payment_state", "marts", marts.order_payment_state(shop.orders(), shop.payments(), shop.lines())),
        ("quality_assessment", "quality", quality_jobs.quality_assessment(spark, shop.tables_dir)),
        ("impact_priority", "quality", quality_jobs.impact_priority(spark, shop.tables_dir)),
        ("quality_scorecard", "quality", quality_jobs.quality_scorecard(spark, shop.tables_dir)),
    ]


def model_checks(models: dict[str, DataFrame]) -> list[suite.Check]:
    """What every published build must keep, whatever dirt the sources hold: keys are there, once."""
    keys = {"marts/dim_dates": "date_key", "marts/dim_customers": "version_key", "marts/fct_orders": "order_id",
            "marts/fct_order_items": "order_item_id", "marts/product_performance": "product_id"}
    declared = []
    for name, key in keys.items():
        short = name.split("/")[1]
        declared += [
            suite.Check(f"{short}_{key}_unique", short, lambda d, k=key: checks.check_unique(d, k), models[name]),
            suite.Check(f"{short}_{key}_not_null", short, lambda d, k=key: checks.check_not_null(d, k), models[name])]
    return declared


def warehouse_build(spark: SparkSession, tables_dir: str, area: str | None = None) -> DataFrame:
    """Build every model, check the build, then publish it as a whole; each published model with
    its row count and location.

    A build that fails its checks is not published: the error is raised and the last good build in
    ``area`` stays current. Findings in the raw tables are stored beside it and block nothing."""
    area = area or work_area(spark, "warehouse")
    shop, run_id = Shop(spark, tables_dir), uuid.uuid4().hex[:12]
    versions = apply_extracts(spark, shop.batches(), f"{area}/snapshots/customers")
    built = build_models(Star(spark, tables_dir, versions=versions), f"{area}/shared/{run_id}")
    publish.publish_checked(spark, {f"{layer}/{name}": df for name, layer, df in built}, model_checks, area, run_id)
    try:
        suite.run_suite(spark, check_jobs.default_suite(shop), f"{area}/source_checks", run_id)
    except suite.CheckSuiteFailed:
        pass  # stored with their rows; raw tables may be dirty
    parts = []
    for name, layer, _ in built:
        path = f"{area}/run={run_id}/{layer}/{name}"
        parts.append(spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(layer).alias("layer"), "row_count", F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, parts)

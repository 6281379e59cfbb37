"""Each job with a reference SQL equals it on the test tables, and on the
small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from kurano.plans import check_jobs as cj
from kurano.plans import feed_jobs as fj
from kurano.plans import history_jobs as hj
from kurano.plans import mart_jobs as mj
from kurano.plans import metric_jobs as kj
from kurano.plans import monitor_jobs as oj
from kurano.plans import quality_jobs as qj
from kurano.plans import staging_jobs as st
from kurano.plans import star_jobs as sj
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    ("campaign_channel_sales", kj.campaign_channel_sales, kj.CAMPAIGN_CHANNEL_SALES_SQL),
    ("state_at_time", fj.state_at_time, fj.STATE_AT_TIME_SQL),
    ("late_orders_backfill", fj.late_orders_backfill, fj.LATE_ORDERS_BACKFILL_SQL),
    ("customer_erasure", hj.customer_erasure, hj.CUSTOMER_ERASURE_SQL),
    ("load_volume_anomaly", oj.load_volume_anomaly, oj.LOAD_VOLUME_ANOMALY_SQL),
    ("products_bought_together", sj.products_bought_together, sj.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("product_history_snapshot", hj.product_history, hj.PRODUCT_HISTORY_SNAPSHOT_SQL),
    ("order_item_product_as_of", sj.order_item_product_as_of, sj.ORDER_ITEM_PRODUCT_AS_OF_SQL),
    ("metric_pivot_query", kj.metric_pivot_query, kj.METRIC_PIVOT_QUERY_SQL),
    ("cohort_retention", kj.cohort_retention, kj.COHORT_RETENTION_SQL),
    ("order_customer_at_time", sj.order_customer_at_time, sj.ORDER_CUSTOMER_AT_TIME_SQL),
    ("customer_history_replay", hj.customer_history_replay, hj.CUSTOMER_HISTORY_SNAPSHOT_SQL),
    ("stage_shoppers", st.stage_shoppers, st.STAGE_SHOPPERS_SQL),
    ("customer_age", st.customer_age, st.CUSTOMER_AGE_SQL),
    ("stage_addresses", st.stage_addresses, st.STAGE_ADDRESSES_SQL),
    ("stage_master_validity", st.stage_master_validity, st.STAGE_MASTER_VALIDITY_SQL),
    ("stage_products", st.stage_products, st.STAGE_PRODUCTS_SQL),
    ("profit_margin", st.profit_margin, st.PROFIT_MARGIN_SQL),
    ("stage_orders", st.stage_orders, st.STAGE_ORDERS_SQL),
    ("stage_order_lines", st.stage_order_lines, st.STAGE_ORDER_LINES_SQL),
    ("stage_payments", st.stage_payments, st.STAGE_PAYMENTS_SQL),
    ("stage_shipments", st.stage_shipments, st.STAGE_SHIPMENTS_SQL),
    ("order_item_rollup", mj.order_item_rollup, mj.ORDER_ITEM_ROLLUP_SQL),
    ("payment_rollup", mj.payment_rollup, mj.PAYMENT_ROLLUP_SQL),
    ("shipment_rollup", mj.shipment_rollup, mj.SHIPMENT_ROLLUP_SQL),
    ("fulfillment_status", mj.fulfillment_status, mj.FULFILLMENT_STATUS_SQL),
    ("order_category_counts", mj.order_category_counts, mj.ORDER_CATEGORY_COUNTS_SQL),
    ("customer_order_totals", mj.customer_order_totals, mj.CUSTOMER_ORDER_TOTALS_SQL),
    ("order_basket_summary", mj.order_basket_summary, mj.ORDER_BASKET_SUMMARY_SQL),
    ("customer_lifetime", mj.customer_lifetime, mj.CUSTOMER_LIFETIME_SQL),
    ("customer_net_value", mj.customer_net_value, mj.CUSTOMER_NET_VALUE_SQL),
    ("product_profit", mj.product_profit, mj.PRODUCT_PROFIT_SQL),
    ("order_payment_state", mj.order_payment_state, mj.ORDER_PAYMENT_STATE_SQL),
    ("dedupe_latest", mj.dedupe_latest, mj.DEDUPE_LATEST_SQL),
    ("check_not_null", cj.check_not_null, cj.CHECK_NOT_NULL_SQL),
    ("check_unique", cj.check_unique, cj.CHECK_UNIQUE_SQL),
    ("check_accepted_values", cj.check_accepted_values, cj.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", cj.check_relationships, cj.CHECK_RELATIONSHIPS_SQL),
    ("check_range", cj.check_range, cj.CHECK_RANGE_SQL),
    ("check_row_freshness", cj.check_row_freshness, cj.CHECK_ROW_FRESHNESS_SQL),
    ("check_composite_fk", cj.check_composite_fk, cj.CHECK_COMPOSITE_FK_SQL),
    ("check_unique_combination", cj.check_unique_combination, cj.CHECK_UNIQUE_COMBINATION_SQL),
    ("check_business_days", cj.check_business_days, cj.CHECK_BUSINESS_DAYS_SQL),
    ("check_phone_format", cj.check_phone_format, cj.CHECK_PHONE_FORMAT_SQL),
    ("check_reasonable_amount", cj.check_reasonable_amount, cj.CHECK_REASONABLE_AMOUNT_SQL),
    ("check_email_denylist", cj.check_email_denylist, cj.CHECK_EMAIL_DENYLIST_SQL),
    ("check_text_length", cj.check_text_length, cj.CHECK_TEXT_LENGTH_SQL),
    ("check_most_common", cj.check_most_common, cj.CHECK_MOST_COMMON_SQL),
    ("check_recent_data", cj.check_recent_data, cj.CHECK_RECENT_DATA_SQL),
    ("score_completeness", qj.score_completeness, qj.SCORE_COMPLETENESS_SQL),
    ("score_uniqueness", qj.score_uniqueness, qj.SCORE_UNIQUENESS_SQL),
    ("score_validity", qj.score_validity, qj.SCORE_VALIDITY_SQL),
    ("score_key_consistency", qj.score_key_consistency, qj.SCORE_KEY_CONSISTENCY_SQL),
    ("score_amount_consistency", qj.score_amount_consistency, qj.SCORE_AMOUNT_CONSISTENCY_SQL),
    ("impact_priority", qj.impact_priority, qj.IMPACT_PRIORITY_SQL),
    ("rule_non_negative", qj.rule_non_negative, qj.RULE_NON_NEGATIVE_SQL),
    ("rule_header_vs_lines", qj.rule_header_vs_lines, qj.RULE_HEADER_VS_LINES_SQL),
    ("rule_line_total", qj.rule_line_total, qj.RULE_LINE_TOTAL_SQL),
    ("rule_margin", qj.rule_margin, qj.RULE_MARGIN_SQL),
    ("rule_payment_match", qj.rule_payment_match, qj.RULE_PAYMENT_MATCH_SQL),
    ("rule_status_vs_payment", qj.rule_status_vs_payment, qj.RULE_STATUS_VS_PAYMENT_SQL),
    ("rule_violation_counts", qj.rule_violation_counts, qj.RULE_VIOLATION_COUNTS_SQL),
    ("source_freshness", oj.source_freshness, oj.SOURCE_FRESHNESS_SQL),
    ("staleness_hours", oj.staleness_hours, oj.STALENESS_HOURS_SQL),
    ("zscore_outliers", oj.zscore_outliers, oj.ZSCORE_OUTLIERS_SQL),
    ("day_over_day_anomaly", oj.day_over_day_anomaly, oj.DAY_OVER_DAY_ANOMALY_SQL),
    ("weekday_anomaly", oj.weekday_anomaly, oj.WEEKDAY_ANOMALY_SQL),
    ("monthly_seasonal_anomaly", oj.monthly_seasonal_anomaly, oj.MONTHLY_SEASONAL_ANOMALY_SQL),
    ("night_share", oj.night_share, oj.NIGHT_SHARE_SQL),
    ("volume_drop_spike", oj.volume_drop_spike, oj.VOLUME_DROP_SPIKE_SQL),
    ("event_lag_anomaly", oj.event_lag_anomaly, oj.EVENT_LAG_ANOMALY_SQL),
    ("volume_baseline_anomaly", oj.volume_baseline_anomaly, oj.VOLUME_BASELINE_ANOMALY_SQL),
    ("dimension_anomaly", oj.dimension_anomaly, oj.DIMENSION_ANOMALY_SQL),
    ("metric_by_time", kj.metric_by_time, kj.METRIC_BY_TIME_SQL),
    ("metric_by_entity", kj.metric_by_entity, kj.METRIC_BY_ENTITY_SQL),
    ("metric_filtered_top", kj.metric_filtered_top, kj.METRIC_FILTERED_TOP_SQL),
    ("metric_ratio", kj.metric_ratio, kj.METRIC_RATIO_SQL),
    ("metric_derived", kj.metric_derived, kj.METRIC_DERIVED_SQL),
    ("metric_chart_query", kj.metric_chart_query, kj.METRIC_CHART_QUERY_SQL),
    ("landed_orders_load", fj.landed_orders_load, fj.LANDED_ORDERS_LOAD_SQL),
    ("orders_incremental_append", fj.orders_incremental_append, fj.ORDERS_INCREMENTAL_APPEND_SQL),
    ("customer_rfm_quintiles", fj.customer_rfm_quintiles, fj.CUSTOMER_RFM_QUINTILES_SQL),
    ("orders_day_partitioned_write", fj.orders_day_partitioned_write, fj.ORDERS_DAY_PARTITIONED_WRITE_SQL),
    ("apply_corrections", fj.apply_corrections, fj.APPLY_CORRECTIONS_SQL),
    ("rule_age", qj.rule_age, qj.RULE_AGE_SQL),
    ("rule_total_identity", qj.rule_total_identity, qj.RULE_TOTAL_IDENTITY_SQL),
    ("customer_with_address", sj.customer_with_address, sj.CUSTOMER_WITH_ADDRESS_SQL),
    ("product_flatten", sj.product_flatten, sj.PRODUCT_FLATTEN_SQL),
    ("category_path", sj.category_path, sj.CATEGORY_PATH_SQL),
    ("current_state_star", sj.current_state_star, sj.CURRENT_STATE_STAR_SQL),
    ("metric_line_grain", kj.metric_line_grain, kj.METRIC_LINE_GRAIN_SQL),
    ("check_percentage", cj.check_percentage, cj.CHECK_PERCENTAGE_SQL),
    ("check_column_stats", cj.check_column_stats, cj.CHECK_COLUMN_STATS_SQL),
    ("null_rate", oj.null_rate, oj.NULL_RATE_SQL),
    ("customer_history_snapshot", hj.customer_history, hj.CUSTOMER_HISTORY_SNAPSHOT_SQL),
    ("current_customers", hj.current_customers, hj.CURRENT_CUSTOMERS_SQL),
    ("order_customer_as_of", sj.order_customer_as_of, sj.ORDER_CUSTOMER_AS_OF_SQL),
    ("order_fact", sj.order_fact, sj.ORDER_FACT_SQL),
    ("order_item_fact", sj.order_item_fact, sj.ORDER_ITEM_FACT_SQL),
    ("order_operations", sj.order_operations, sj.ORDER_OPERATIONS_SQL),
    ("sales_wide_table", sj.sales_wide_table, sj.SALES_WIDE_TABLE_SQL),
    ("daily_sales", mj.daily_sales, mj.DAILY_SALES_SQL),
    ("sales_trend", mj.sales_trend, mj.SALES_TREND_SQL),
    ("sales_trend_calendar", mj.sales_trend_calendar, mj.SALES_TREND_CALENDAR_SQL),
    ("product_sales_lifecycle", mj.product_sales_lifecycle, mj.PRODUCT_SALES_LIFECYCLE_SQL),
    ("rfm_segments", mj.rfm_segments, mj.RFM_SEGMENTS_SQL),
    ("quality_assessment", qj.quality_assessment, qj.QUALITY_ASSESSMENT_SQL),
    ("quality_scorecard", qj.quality_scorecard, qj.QUALITY_SCORECARD_SQL),
    ("customer_orders_merge", fj.customer_orders_merge, fj.CUSTOMER_ORDERS_MERGE_SQL),
    ("state_as_of", fj.state_as_of, fj.STATE_AS_OF_SQL),
    ("change_history", fj.change_history, fj.CHANGE_HISTORY_SQL),
    ("anomaly_report", oj.anomaly_report, oj.ANOMALY_REPORT_SQL),
    ("operations_report", oj.operations_report, oj.OPERATIONS_REPORT_SQL),
    ("freshness_anomaly", oj.freshness_anomaly, oj.FRESHNESS_ANOMALY_SQL),
    ("category_monthly_sales", mj.category_monthly_sales, mj.CATEGORY_MONTHLY_SALES_SQL),
    ("supplier_performance", mj.supplier_performance, mj.SUPPLIER_PERFORMANCE_SQL),
    ("check_suite_run", cj.check_suite_run, cj.CHECK_SUITE_RUN_SQL),
    ("enforce_contract", cj.enforce_contract, cj.ENFORCE_CONTRACT_SQL),
    ("schema_drift", fj.schema_drift, fj.SCHEMA_DRIFT_SQL),
    ("column_profile_anomaly", oj.column_profile_anomaly, oj.COLUMN_PROFILE_ANOMALY_SQL),
    ("latest_run_failures", cj.latest_run_failures, cj.LATEST_RUN_FAILURES_SQL),
    ("repeat_purchase_interval", mj.repeat_purchase_interval, mj.REPEAT_PURCHASE_INTERVAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    tables = f"{data_root()}/{folder}"
    assert_same(job(spark, tables), tables, sql)

"""Monitoring jobs: freshness, anomalies and the two daily reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.functions import fractional_hours
from kurano.operators import monitors, rules
from kurano.plans.quality_jobs import RULE_VIOLATION_COUNTS_SQL
from kurano.plans.shop import DEFAULT_AS_OF, DEFAULT_AS_OF_TS, Shop
from kurano.session import work_area

DEFAULT_MONTH = "2025-12"


def _days_before(as_of: dt.date, days: int = 16) -> Column:
    """Orders created in the days before ``as_of``: by default all that a baseline monitor looks at."""
    return monitors.in_period("created_at", as_of - dt.timedelta(days=days), as_of)


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest load time of each source graded pass, warn or error."""
    shop = Shop(spark, tables_dir)
    return monitors.source_freshness(
        [("shop_orders", shop.raw_orders(), F.col("loaded_at")),
         ("landed_orders", shop.landed(), F.timestamp_millis(F.col("loaded_at_ms")))],
        DEFAULT_AS_OF_TS, 2, 4)


def staleness_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours since the newest order when above a day."""
    return monitors.staleness_hours(Shop(spark, tables_dir).raw_orders(), "shop_orders", "created_at", 24,
                                    DEFAULT_AS_OF_TS)


def zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose list price is more than three deviations from the mean."""
    return monitors.zscore_outliers(Shop(spark, tables_dir).products(), "unit_price", 3)


def day_over_day_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose order total moved more than 50% from the previous day."""
    return monitors.day_over_day_anomaly(Shop(spark, tables_dir).raw_orders(), "total_amount", "created_at", 50)


def weekday_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose order total is more than two deviations from their weekday's mean."""
    return monitors.weekday_anomaly(Shop(spark, tables_dir).raw_orders(), "total_amount", "created_at", 2)


def monthly_seasonal_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current month's sales against the same month in earlier years."""
    return monitors.monthly_seasonal_anomaly(Shop(spark, tables_dir).orders(monitors.in_same_months("order_date", DEFAULT_MONTH)), DEFAULT_MONTH)


def night_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row when more than a tenth of orders fall between 02:00 and 06:59."""
    return monitors.night_share(Shop(spark, tables_dir).orders())


def volume_drop_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last week's daily order counts against the mean of the previous days."""
    return monitors.volume_drop_spike(Shop(spark, tables_dir).orders(_days_before(DEFAULT_AS_OF, 7)), DEFAULT_AS_OF)


def _null_rate_tables(shop: Shop):
    out = []
    for name, df in [("shoppers", shop.shoppers()), ("shop_orders", shop.raw_orders()),
                     ("order_payments", shop.payments())]:
        out.append((name, df, df.columns))
    return out


def null_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL percentage of every column with warning and critical levels."""
    return monitors.null_rate(_null_rate_tables(Shop(spark, tables_dir)))


def anomaly_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF_TS) -> DataFrame:
    """Stale data, outlier orders, daily jumps and weekday deviations, one severity each."""
    orders = Shop(spark, tables_dir).orders()
    fresh = monitors.staleness_hours(orders, "shop_orders", "created_at", 6, as_of).select(
        F.lit("freshness").alias("anomaly_type"), F.col("table_name").alias("subject"),
        F.col("hours_since").alias("value"))
    outl = monitors.zscore_outliers(orders.select("order_id", "total_amount"), "total_amount", 3).select(
        F.lit("outlier").alias("anomaly_type"), F.col("row_id").cast("string").alias("subject"),
        F.col("z_score").alias("value"))
    dod = monitors.day_over_day_anomaly(orders, "total_amount", "created_at", 50).select(
        F.lit("daily_change").alias("anomaly_type"), F.date_format("day", "yyyy-MM-dd").alias("subject"),
        F.col("pct_change").alias("value"))
    wk = monitors.weekday_count_z(orders, "created_at", 2).select(
        F.lit("weekday").alias("anomaly_type"), F.date_format("day", "yyyy-MM-dd").alias("subject"),
        F.col("z").alias("value"))
    out = fresh.unionByName(outl).unionByName(dod).unionByName(wk)
    t, v = F.col("anomaly_type"), F.col("value")
    sev = (F.when(((t == "freshness") & (v > 12)) | ((t == "outlier") & (F.abs(v) > 5)), "CRITICAL")
           .when(((t == "daily_change") & (F.abs(v) > 100)) | ((t == "weekday") & (F.abs(v) > 3)), "HIGH")
           .otherwise("MEDIUM"))
    return out.withColumn("severity", sev)


def operations_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF_TS) -> DataFrame:
    """Staleness, yesterday's volume, rule violations and NULL-rate levels."""
    shop = Shop(spark, tables_dir)
    orders = shop.orders()
    mx = shop.raw_orders().agg(F.max(F.col("loaded_at").cast("timestamp")).alias("m"))
    hours = fractional_hours(F.lit(as_of).cast("timestamp"), F.col("m"))
    stale = mx.select(F.lit("staleness").alias("check_type"), F.lit("shop_orders").alias("subject"),
                      hours.alias("value")).withColumn(
        "severity", F.when(F.col("value") > 24, "critical").when(F.col("value") > 12, "warning")).filter(
        F.col("severity").isNotNull())
    day = as_of.date() - dt.timedelta(days=1)
    vol = monitors.volume_drop_spike(shop.orders(_days_before(as_of.date(), 7)), as_of.date()).filter(
        (F.col("day") == F.lit(day)) & F.col("status").isin("drop", "spike")).select(
        F.lit("volume").alias("check_type"), F.date_format("day", "yyyy-MM-dd").alias("subject"),
        F.col("order_count").cast("double").alias("value"),
        F.when(F.col("status") == "drop", "critical").otherwise("warning").alias("severity"))
    rv = rules.rule_violation_counts(orders, shop.payments(), as_of.date()).filter(F.col("violations") > 0).select(
        F.lit("rule").alias("check_type"), F.col("rule").alias("subject"), F.col("violations").cast("double").alias(
            "value"), F.lit("critical").alias("severity"))
    nr = monitors.null_rate(_null_rate_tables(shop)).filter(F.col("level").isin("warning", "critical")).select(
        F.lit("null_rate").alias("check_type"), F.concat_ws(".", "table_name", "column_name").alias("subject"),
        F.col("null_pct").alias("value"), F.col("level").alias("severity"))
    return stale.unionByName(vol).unionByName(rv).unionByName(nr)


def volume_baseline_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection-day order counts against the training-period baseline."""
    return monitors.volume_baseline_anomaly(
        spark, Shop(spark, tables_dir).orders(_days_before(DEFAULT_AS_OF)), DEFAULT_AS_OF)


def load_volume_anomaly(spark: SparkSession, tables_dir: str, sensitivity: float = 3) -> DataFrame:
    """Row counts of each load of the extracts and the order feed against the table's earlier loads."""
    shop, path = Shop(spark, tables_dir), f"{work_area(spark, 'load-counts')}/counts"
    for name, batch in (("shopper_batches", "batch_id"), ("product_batches", "batch_id"),
                        ("landed_orders", "load_batch")):
        monitors.record_load_counts(shop.table(name), name, batch, path)
    return monitors.load_volume_anomaly(spark.read.parquet(path), sensitivity)


def freshness_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection-day longest update gaps against the training-period baseline."""
    return monitors.freshness_anomaly(spark, Shop(spark, tables_dir).raw_orders(), "updated_at", DEFAULT_AS_OF)


def event_lag_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection-day load delays against the training-period baseline."""
    return monitors.event_lag_anomaly(Shop(spark, tables_dir).orders(_days_before(DEFAULT_AS_OF)), DEFAULT_AS_OF)


def column_profile_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column daily profiles against the training-period baseline."""
    shop = Shop(spark, tables_dir)
    orders = shop.raw_orders().filter(_days_before(DEFAULT_AS_OF)).dropDuplicates(["order_id"])
    return monitors.column_profile_anomaly(spark, orders, "created_at", DEFAULT_AS_OF)


def dimension_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-status daily order counts against the training-period baseline."""
    return monitors.dimension_anomaly(
        spark, Shop(spark, tables_dir).orders(_days_before(DEFAULT_AS_OF)), "order_status", DEFAULT_AS_OF)


# Reference SQL (DuckDB, tables as views under their names). Instants are
# compared in UTC: timezone('UTC', ts) is the naive UTC time of an instant.

SOURCE_FRESHNESS_SQL = """
WITH s AS (
  SELECT 'shop_orders' AS source, timezone('UTC', max(loaded_at)) AS m FROM shop_orders
  UNION ALL SELECT 'landed_orders', timezone('UTC', max(make_timestamp(loaded_at_ms * 1000))) FROM landed_orders)
SELECT source, m AS max_loaded_at,
       (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(m)) / 3.6e9 AS age_hours,
       CASE WHEN m IS NULL OR (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(m)) / 3.6e9 > 4 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(m)) / 3.6e9 > 2 THEN 'warn'
            ELSE 'pass' END AS status
FROM s
"""

STALENESS_HOURS_SQL = """
SELECT * FROM (
  SELECT 'shop_orders' AS table_name, max(created_at) AS max_value,
         (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(timezone('UTC', max(created_at)))) / 3.6e9
           AS hours_since
  FROM shop_orders) WHERE hours_since > 24
"""

ZSCORE_OUTLIERS_SQL = """
WITH s AS (SELECT avg(CAST(unit_price AS DOUBLE)) AS m, stddev_samp(CAST(unit_price AS DOUBLE)) AS sd
           FROM catalog_products)
SELECT product_id AS row_id, CAST(unit_price AS DOUBLE) AS value, s.m AS mean, s.sd AS stddev,
       (CAST(unit_price AS DOUBLE) - s.m) / s.sd AS z_score
FROM catalog_products, s
WHERE unit_price IS NOT NULL AND s.sd IS NOT NULL AND s.sd <> 0 AND abs((CAST(unit_price AS DOUBLE) - s.m) / s.sd) > 3
"""

DAY_OVER_DAY_ANOMALY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, sum(total_amount) AS s
           FROM shop_orders GROUP BY 1),
l AS (SELECT day, s, lag(s) OVER (ORDER BY day) AS p FROM d)
SELECT day, s AS daily_sum, p AS prev_sum, (CAST(s AS DOUBLE) - CAST(p AS DOUBLE)) / CAST(p AS DOUBLE) * 100
  AS pct_change
FROM l WHERE p > 0 AND abs((CAST(s AS DOUBLE) - CAST(p AS DOUBLE)) / CAST(p AS DOUBLE) * 100) > 50
"""

WEEKDAY_ANOMALY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, sum(total_amount) AS s
           FROM shop_orders GROUP BY 1),
w AS (SELECT day, CAST(dayofweek(day) AS INTEGER) AS day_of_week, s,
             avg(CAST(s AS DOUBLE)) OVER (PARTITION BY dayofweek(day)) AS m,
             stddev_samp(CAST(s AS DOUBLE)) OVER (PARTITION BY dayofweek(day)) AS sd FROM d)
SELECT day, day_of_week, s AS daily_sum, m AS weekday_mean, sd AS weekday_stddev FROM w
WHERE sd > 0 AND abs(CAST(s AS DOUBLE) - m) > 2 * sd
"""

MONTHLY_SEASONAL_ANOMALY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount FROM shop_orders),
m AS (SELECT date_trunc('month', order_date) AS m, sum(total_amount) AS s FROM o
      WHERE date_trunc('month', order_date) IN (DATE '2025-12-01', DATE '2024-12-01', DATE '2023-12-01')
      GROUP BY 1),
a AS (SELECT CAST(coalesce(sum(s) FILTER (WHERE m = DATE '2025-12-01'), 0) AS DECIMAL(22,2)) AS cur,
             avg(CAST(s AS DOUBLE)) FILTER (WHERE m <> DATE '2025-12-01') AS bm,
             stddev_samp(CAST(s AS DOUBLE)) FILTER (WHERE m <> DATE '2025-12-01') AS bs,
             count(*) FILTER (WHERE m <> DATE '2025-12-01') AS n FROM m)
SELECT '2025-12' AS month, cur AS current_sales, bm AS baseline_mean, bs AS baseline_stddev,
       CASE WHEN n >= 2 AND bs <> 0 THEN (CAST(cur AS DOUBLE) - bm) / bs END AS z_score,
       CASE WHEN n >= 2 AND bs <> 0 AND (CAST(cur AS DOUBLE) - bm) / bs > 3 THEN 'high'
            WHEN n >= 2 AND bs <> 0 AND (CAST(cur AS DOUBLE) - bm) / bs < -3 THEN 'low' ELSE 'normal' END AS flag
FROM a
"""

NIGHT_SHARE_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, total_amount FROM shop_orders),
a AS (SELECT count(*) FILTER (WHERE hour(timezone('UTC', created_at)) BETWEEN 2 AND 6) AS nc,
             sum(total_amount) FILTER (WHERE hour(timezone('UTC', created_at)) BETWEEN 2 AND 6) AS ns,
             count(*) AS tc FROM o)
SELECT nc AS night_count, CAST(coalesce(ns, 0) AS DECIMAL(22,2)) AS night_sales, tc AS total_count,
       round(nc * 100.0 / tc, 2) AS night_share
FROM a WHERE nc > tc * 0.10
"""

VOLUME_DROP_SPIKE_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at FROM shop_orders),
d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n FROM o
      WHERE CAST(timezone('UTC', created_at) AS DATE) >= DATE '2026-01-01' - INTERVAL 7 DAY
        AND CAST(timezone('UTC', created_at) AS DATE) < DATE '2026-01-01' GROUP BY 1),
b AS (SELECT day, n, avg(CAST(n AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS bl
      FROM d)
SELECT day, n AS order_count, bl AS baseline,
       CASE WHEN n < 0.5 * bl THEN 'drop' WHEN n > 2 * bl THEN 'spike' ELSE 'normal' END AS status
FROM b
"""

EVENT_LAG_ANOMALY_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, loaded_at FROM shop_orders),
d AS (SELECT date_trunc('day', timezone('UTC', created_at)) AS b,
             max(epoch_us(loaded_at) - epoch_us(created_at)) / 1e6 AS v
      FROM o WHERE timezone('UTC', created_at) >= TIMESTAMP '2025-12-16 00:00:00'
               AND timezone('UTC', created_at) < TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1),
s AS (SELECT avg(v) AS m, stddev_samp(v) AS sd FROM d WHERE b < TIMESTAMP '2025-12-30 00:00:00')
SELECT b AS bucket_start, v AS max_lag_seconds, m AS training_mean, sd AS training_stddev,
       CASE WHEN sd <> 0 THEN (v - m) / sd END AS z_score,
       coalesce(abs(CASE WHEN sd <> 0 THEN (v - m) / sd END) > 3, false) AS is_anomaly
FROM d, s WHERE b >= TIMESTAMP '2025-12-30 00:00:00'
"""

VOLUME_BASELINE_ANOMALY_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at FROM shop_orders),
spine AS (SELECT unnest(generate_series(TIMESTAMP '2025-12-16', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS b),
c AS (SELECT date_trunc('day', timezone('UTC', created_at)) AS b, count(*) AS n FROM o GROUP BY 1),
d AS (SELECT spine.b, coalesce(c.n, 0) AS n FROM spine LEFT JOIN c USING (b)),
s AS (SELECT avg(n) AS m, stddev_samp(n) AS sd FROM d WHERE b < TIMESTAMP '2025-12-30 00:00:00')
SELECT b AS bucket_start, n AS row_count, m AS training_mean, sd AS training_stddev,
       CASE WHEN sd <> 0 THEN (n - m) / sd END AS z_score,
       coalesce(abs(CASE WHEN sd <> 0 THEN (n - m) / sd END) > 3, false) AS is_anomaly
FROM d, s WHERE b >= TIMESTAMP '2025-12-30 00:00:00'
"""

DIMENSION_ANOMALY_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, order_status FROM shop_orders
           WHERE timezone('UTC', created_at) >= TIMESTAMP '2025-12-16'
             AND timezone('UTC', created_at) < TIMESTAMP '2026-01-01'),
spine AS (SELECT unnest(generate_series(TIMESTAMP '2025-12-16', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS b),
v AS (SELECT DISTINCT order_status AS dv FROM o),
c AS (SELECT order_status AS dv, date_trunc('day', timezone('UTC', created_at)) AS b, count(*) AS n
      FROM o GROUP BY 1, 2),
d AS (SELECT v.dv, spine.b, coalesce(c.n, 0) AS n FROM spine CROSS JOIN v
      LEFT JOIN c ON c.b = spine.b AND c.dv IS NOT DISTINCT FROM v.dv),
s AS (SELECT dv, avg(n) AS m, stddev_samp(n) AS sd FROM d WHERE b < TIMESTAMP '2025-12-30' GROUP BY dv)
SELECT d.dv AS dimension_value, d.b AS bucket_start, d.n AS row_count, s.m AS training_mean,
       s.sd AS training_stddev, CASE WHEN s.sd <> 0 THEN (d.n - s.m) / s.sd END AS z_score,
       coalesce(abs(CASE WHEN s.sd <> 0 THEN (d.n - s.m) / s.sd END) > 3, false) AS is_anomaly
FROM d LEFT JOIN s ON s.dv IS NOT DISTINCT FROM d.dv WHERE d.b >= TIMESTAMP '2025-12-30'
"""

NULL_RATE_SQL = """
WITH c AS (
  SELECT 'shoppers' AS table_name, column_name, (SELECT count(*) FROM shoppers) AS total_rows, null_count
  FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shoppers) ON COLUMNS(*)
        INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'shop_orders', column_name, (SELECT count(*) FROM shop_orders), null_count
  FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_orders) ON COLUMNS(*)
        INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'order_payments', column_name, (SELECT count(*) FROM order_payments), null_count
  FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_payments) ON COLUMNS(*)
        INTO NAME column_name VALUE null_count))
SELECT table_name, column_name, total_rows, null_count, round(null_count * 100.0 / total_rows, 2) AS null_pct,
       CASE WHEN null_count * 100.0 / total_rows > 10 THEN 'critical'
            WHEN null_count * 100.0 / total_rows > 5 THEN 'warning' ELSE 'ok' END AS level
FROM c
"""

ANOMALY_REPORT_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, total_amount FROM shop_orders),
fresh AS (
  SELECT 'freshness' AS anomaly_type, 'shop_orders' AS subject,
         (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(timezone('UTC', max(created_at)))) / 3.6e9 AS value
  FROM o),
st AS (SELECT avg(CAST(total_amount AS DOUBLE)) AS m, stddev_samp(CAST(total_amount AS DOUBLE)) AS sd FROM o),
outl AS (
  SELECT 'outlier' AS anomaly_type, CAST(order_id AS VARCHAR) AS subject,
         (CAST(total_amount AS DOUBLE) - st.m) / st.sd AS value
  FROM o, st WHERE total_amount IS NOT NULL AND st.sd IS NOT NULL AND st.sd <> 0),
d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, sum(total_amount) AS s, count(*) AS n FROM o GROUP BY 1),
l AS (SELECT day, s, lag(s) OVER (ORDER BY day) AS p FROM d),
dod AS (
  SELECT 'daily_change' AS anomaly_type, strftime(day, '%Y-%m-%d') AS subject,
         (CAST(s AS DOUBLE) - CAST(p AS DOUBLE)) / CAST(p AS DOUBLE) * 100 AS value
  FROM l WHERE p > 0),
wk AS (
  SELECT day, n, avg(n) OVER (PARTITION BY dayofweek(day)) AS m, stddev_samp(n) OVER (PARTITION BY dayofweek(day)) AS sd
  FROM d),
wz AS (SELECT 'weekday' AS anomaly_type, strftime(day, '%Y-%m-%d') AS subject, (n - m) / sd AS value
       FROM wk WHERE sd > 0),
u AS (SELECT * FROM fresh WHERE value > 6
      UNION ALL SELECT * FROM outl WHERE abs(value) > 3
      UNION ALL SELECT * FROM dod WHERE abs(value) > 50
      UNION ALL SELECT * FROM wz WHERE abs(value) > 2)
SELECT anomaly_type, subject, value,
       CASE WHEN (anomaly_type = 'freshness' AND value > 12) OR (anomaly_type = 'outlier' AND abs(value) > 5)
              THEN 'CRITICAL'
            WHEN (anomaly_type = 'daily_change' AND abs(value) > 100) OR (anomaly_type = 'weekday' AND abs(value) > 3)
              THEN 'HIGH'
            ELSE 'MEDIUM' END AS severity
FROM u
"""

OPERATIONS_REPORT_SQL = f"""
WITH stale AS (
  SELECT 'staleness' AS check_type, 'shop_orders' AS subject,
         (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(timezone('UTC', max(loaded_at)))) / 3.6e9 AS value
  FROM shop_orders),
vol AS ({VOLUME_DROP_SPIKE_SQL}),
rv AS ({RULE_VIOLATION_COUNTS_SQL}),
nr AS ({NULL_RATE_SQL})
SELECT check_type, subject, value,
       CASE WHEN value > 24 THEN 'critical' ELSE 'warning' END AS severity FROM stale WHERE value > 12
UNION ALL
SELECT 'volume', strftime(day, '%Y-%m-%d'), CAST(order_count AS DOUBLE),
       CASE WHEN status = 'drop' THEN 'critical' ELSE 'warning' END
FROM vol WHERE day = DATE '2025-12-31' AND status IN ('drop', 'spike')
UNION ALL SELECT 'rule', rule, CAST(violations AS DOUBLE), 'critical' FROM rv WHERE violations > 0
UNION ALL SELECT 'null_rate', table_name || '.' || column_name, null_pct, level FROM nr
          WHERE level IN ('warning', 'critical')
"""

FRESHNESS_ANOMALY_SQL = """
WITH vals AS (SELECT DISTINCT timezone('UTC', updated_at) AS t FROM shop_orders WHERE updated_at IS NOT NULL),
g AS (SELECT t, (epoch_us(t) - epoch_us(lag(t) OVER (ORDER BY t))) / 1e6 AS gap FROM vals),
spine AS (SELECT unnest(generate_series(TIMESTAMP '2025-12-16', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS b),
per_day AS (SELECT date_trunc('day', t) AS b, max(gap) AS mg FROM g
            WHERE t >= TIMESTAMP '2025-12-16' AND t < TIMESTAMP '2026-01-01' GROUP BY 1),
series AS (
  SELECT spine.b, coalesce(per_day.mg,
           (epoch_us(spine.b + INTERVAL 1 DAY) - epoch_us((SELECT max(t) FROM vals WHERE t < spine.b))) / 1e6) AS v
  FROM spine LEFT JOIN per_day USING (b)),
s AS (SELECT avg(v) AS m, stddev_samp(v) AS sd FROM series WHERE b < TIMESTAMP '2025-12-30')
SELECT b AS bucket_start, v AS max_gap_seconds, m AS training_mean, sd AS training_stddev,
       CASE WHEN sd <> 0 THEN (v - m) / sd END AS z_score,
       coalesce(abs(CASE WHEN sd <> 0 THEN (v - m) / sd END) > 3, false) AS is_anomaly
FROM series, s WHERE b >= TIMESTAMP '2025-12-30'
"""

_PROFILE_TEXT = "'^(order_number|order_status|order_metadata)$'"
_PROFILE_NUMBERS = ("'^(order_id|customer_id|subtotal|tax_amount|shipping_fee|total_amount|shipping_address_id"
                    "|billing_address_id)$'")

COLUMN_PROFILE_ANOMALY_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE timezone('UTC', created_at) >= TIMESTAMP '2025-12-16'
             AND timezone('UTC', created_at) < TIMESTAMP '2026-01-01'),
o2 AS (SELECT date_trunc('day', timezone('UTC', created_at)) AS b, * FROM o),
nulls AS (UNPIVOT (SELECT b, count(*) - count(COLUMNS(* EXCLUDE (b))) FROM o2 GROUP BY b)
          ON COLUMNS(* EXCLUDE (b)) INTO NAME column_name VALUE v),
miss AS (UNPIVOT (SELECT b, sum(CASE WHEN coalesce(trim(COLUMNS({_PROFILE_TEXT}), ' '), '') = '' THEN 1 ELSE 0 END)
                  FROM o2 GROUP BY b)
         ON COLUMNS(* EXCLUDE (b)) INTO NAME column_name VALUE v),
minl AS (UNPIVOT (SELECT b, min(length(COLUMNS({_PROFILE_TEXT}))) FROM o2 GROUP BY b)
         ON COLUMNS(* EXCLUDE (b)) INTO NAME column_name VALUE v),
maxl AS (UNPIVOT (SELECT b, max(length(COLUMNS({_PROFILE_TEXT}))) FROM o2 GROUP BY b)
         ON COLUMNS(* EXCLUDE (b)) INTO NAME column_name VALUE v),
zero AS (UNPIVOT (SELECT b, sum(CASE WHEN COLUMNS({_PROFILE_NUMBERS}) = 0 THEN 1 ELSE 0 END) FROM o2 GROUP BY b)
         ON COLUMNS(* EXCLUDE (b)) INTO NAME column_name VALUE v),
neg AS (UNPIVOT (SELECT b, sum(CASE WHEN COLUMNS({_PROFILE_NUMBERS}) < 0 THEN 1 ELSE 0 END) FROM o2 GROUP BY b)
        ON COLUMNS(* EXCLUDE (b)) INTO NAME column_name VALUE v),
long AS (
  SELECT column_name, 'null_count' AS metric, b, CAST(v AS DOUBLE) AS v FROM nulls
  UNION ALL SELECT column_name, 'missing_count', b, CAST(v AS DOUBLE) FROM miss
  UNION ALL SELECT column_name, 'min_length', b, CAST(v AS DOUBLE) FROM minl
  UNION ALL SELECT column_name, 'max_length', b, CAST(v AS DOUBLE) FROM maxl
  UNION ALL SELECT column_name, 'zero_count', b, CAST(v AS DOUBLE) FROM zero
  UNION ALL SELECT column_name, 'negative_count', b, CAST(v AS DOUBLE) FROM neg),
keys AS (SELECT DISTINCT column_name, metric FROM long),
spine AS (SELECT unnest(generate_series(TIMESTAMP '2025-12-16', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS b),
series AS (
  SELECT k.column_name, k.metric, spine.b,
         CASE WHEN k.metric IN ('null_count', 'missing_count', 'zero_count', 'negative_count')
              THEN coalesce(l.v, 0) ELSE l.v END AS v
  FROM keys k CROSS JOIN spine LEFT JOIN long l ON l.column_name = k.column_name AND l.metric = k.metric
       AND l.b = spine.b),
s AS (SELECT column_name, metric, avg(v) AS m, stddev_samp(v) AS sd FROM series
      WHERE b < TIMESTAMP '2025-12-30' AND v IS NOT NULL GROUP BY 1, 2)
SELECT series.column_name, series.metric, series.b AS bucket_start, series.v AS value, s.m AS training_mean,
       s.sd AS training_stddev, CASE WHEN s.sd <> 0 THEN (series.v - s.m) / s.sd END AS z_score,
       coalesce(abs(CASE WHEN s.sd <> 0 THEN (series.v - s.m) / s.sd END) > 3, false) AS is_anomaly
FROM series LEFT JOIN s USING (column_name, metric)
WHERE series.b >= TIMESTAMP '2025-12-30' AND series.v IS NOT NULL
"""

LOAD_VOLUME_ANOMALY_SQL = """
WITH c AS (
  SELECT 'shopper_batches' AS table_name, batch_id, count(*) AS row_count FROM shopper_batches GROUP BY 2
  UNION ALL SELECT 'product_batches', batch_id, count(*) FROM product_batches GROUP BY 2
  UNION ALL SELECT 'landed_orders', load_batch, count(*) FROM landed_orders GROUP BY 2),
b AS (SELECT *, avg(row_count) OVER w AS baseline_mean, stddev_samp(row_count) OVER w AS baseline_stddev FROM c
      WINDOW w AS (PARTITION BY table_name ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, (row_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       coalesce(abs((row_count - baseline_mean) / nullif(baseline_stddev, 0)) > 3, false) AS is_anomaly
FROM b
"""

"""Freshness, volume and distribution monitors.

Daily and hourly series are aggregated first; windows without a partition
only ever run over those small per-bucket tables (bounded by the calendar),
never over raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from kurano.functions import ascii_trim, day_of_week_sun0, fractional_hours


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(sources: Sequence[tuple[str, DataFrame, Column]], as_of: dt.datetime,
                     warn_after_hours: float = 2, error_after_hours: float = 4) -> DataFrame:
    """Age of each source's newest load time graded pass, warn or error."""
    parts = []
    for name, df, loaded in sources:
        row = df.agg(F.max(loaded.cast("timestamp")).alias("max_loaded_at"))
        age = fractional_hours(_ts(as_of), F.col("max_loaded_at"))
        parts.append(row.select(
            F.lit(name).alias("source"), "max_loaded_at", age.alias("age_hours"),
            F.when(F.col("max_loaded_at").isNull() | (age > error_after_hours), "error")
            .when(age > warn_after_hours, "warn").otherwise("pass").alias("status")))
    return _union(parts)


def staleness_hours(df: DataFrame, table_name: str, column: str, hours_threshold: float,
                    as_of: dt.datetime) -> DataFrame:
    row = df.agg(F.max(F.col(column).cast("timestamp")).alias("max_value"))
    hours = fractional_hours(_ts(as_of), F.col("max_value"))
    return row.select(F.lit(table_name).alias("table_name"), "max_value", hours.alias("hours_since")).filter(
        F.col("hours_since") > hours_threshold)


def zscore_outliers(df: DataFrame, column: str, z_threshold: float = 3) -> DataFrame:
    """Rows more than ``z_threshold`` sample deviations from the mean; the
    one-row statistics are broadcast to every task."""
    v = F.col(column).cast("double")
    stats = df.agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"))
    j = df.select(F.col(df.columns[0]).alias("row_id"), v.alias("value")).filter(F.col("value").isNotNull())
    j = j.crossJoin(F.broadcast(stats)).filter(F.col("stddev").isNotNull() & (F.col("stddev") != 0))
    z = (F.col("value") - F.col("mean")) / F.col("stddev")
    return j.select("row_id", "value", "mean", "stddev", z.alias("z_score")).filter(
        F.abs(F.col("z_score")) > z_threshold)


def daily_sums(df: DataFrame, metric: str, ts: str) -> DataFrame:
    return df.groupBy(F.to_date(F.col(ts).cast("timestamp")).alias("day")).agg(
        F.sum(metric).alias("daily_sum"), F.count("*").alias("row_count"))


def day_over_day_anomaly(df: DataFrame, metric: str, ts: str, threshold_percent: float = 50) -> DataFrame:
    d = daily_sums(df, metric, ts)
    w = Window.orderBy("day")
    prev = F.lag("daily_sum").over(w)
    out = d.select("day", "daily_sum", prev.alias("prev_sum"))
    pct = (F.col("daily_sum") - F.col("prev_sum")).cast("double") / F.col("prev_sum").cast("double") * 100
    return out.filter(F.col("prev_sum") > 0).select("day", "daily_sum", "prev_sum", pct.alias("pct_change")).filter(
        F.abs(F.col("pct_change")) > threshold_percent)


def weekday_anomaly(df: DataFrame, metric: str, ts: str, z_threshold: float = 2) -> DataFrame:
    d = daily_sums(df, metric, ts).withColumn("day_of_week", day_of_week_sun0(F.col("day")))
    w = Window.partitionBy("day_of_week")
    v = F.col("daily_sum").cast("double")
    out = d.select("day", "day_of_week", "daily_sum", F.avg(v).over(w).alias("weekday_mean"),
                   F.stddev_samp(v).over(w).alias("weekday_stddev"))
    return out.filter((F.col("weekday_stddev") > 0) & (
        F.abs(F.col("daily_sum").cast("double") - F.col("weekday_mean")) > z_threshold * F.col("weekday_stddev")))


def weekday_count_z(df: DataFrame, ts: str, z_threshold: float = 2) -> DataFrame:
    """Days whose row count deviates more than ``z_threshold`` sample
    deviations from the mean count of their weekday, with z."""
    d = df.groupBy(F.to_date(F.col(ts).cast("timestamp")).alias("day")).agg(F.count("*").alias("n"))
    d = d.withColumn("dow", day_of_week_sun0(F.col("day")))
    w = Window.partitionBy("dow")
    out = d.select("day", "n", F.avg("n").over(w).alias("m"), F.stddev_samp("n").over(w).alias("s"))
    z = (F.col("n") - F.col("m")) / F.col("s")
    return out.filter(F.col("s") > 0).select("day", z.alias("z")).filter(F.abs(F.col("z")) > z_threshold)


def in_period(column: str, first: dt.date, end: dt.date) -> Column:
    """Rows from ``first`` to before ``end``, as a filter that a Parquet scan takes."""
    return (F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(end))


def in_same_months(column: str, month: str, years_back: int = 2) -> Column:
    """Rows of a month (``yyyy-mm``) and of the same month in the years before."""
    year, m = int(month[:4]), int(month[5:7])
    periods = [in_period(column, dt.date(y, m, 1), dt.date(y + m // 12, m % 12 + 1, 1))
               for y in range(year - years_back, year + 1)]
    return reduce(Column.__or__, periods)


def monthly_seasonal_anomaly(orders: DataFrame, month: str, years_back: int = 2, z_threshold: float = 3) -> DataFrame:
    """Current month's sales against the same month in earlier years."""
    first = dt.date(int(month[:4]), int(month[5:7]), 1)
    months = [first.replace(year=first.year - k) for k in range(0, years_back + 1)]
    m = F.trunc("order_date", "month")
    sums = orders.filter(m.isin(months)).groupBy(m.alias("m")).agg(F.sum("total_amount").alias("s"))
    row = sums.agg(
        F.sum(F.when(F.col("m") == F.lit(first), F.col("s"))).alias("current_sales"),
        F.avg(F.when(F.col("m") != F.lit(first), F.col("s").cast("double"))).alias("baseline_mean"),
        F.stddev_samp(F.when(F.col("m") != F.lit(first), F.col("s").cast("double"))).alias("baseline_stddev"),
        F.count_if(F.col("m") != F.lit(first)).alias("_n"))
    cur = F.coalesce(F.col("current_sales"), F.lit(0).cast("decimal(22,2)"))
    z = F.when((F.col("_n") >= 2) & (F.col("baseline_stddev") != 0),
               (cur.cast("double") - F.col("baseline_mean")) / F.col("baseline_stddev"))
    return row.select(F.lit(month).alias("month"), cur.cast("decimal(22,2)").alias("current_sales"), "baseline_mean",
                      "baseline_stddev", z.alias("z_score")).withColumn(
        "flag", F.when(F.col("z_score") > z_threshold, "high").when(F.col("z_score") < -z_threshold, "low")
        .otherwise("normal"))


def night_share(orders: DataFrame, start_hour: int = 2, end_hour: int = 6, share: float = 0.10) -> DataFrame:
    h = F.hour(F.col("created_at").cast("timestamp"))
    night = h.between(start_hour, end_hour)
    row = orders.agg(F.count_if(night).alias("night_count"),
                     F.sum(F.when(night, F.col("total_amount"))).alias("night_sales"),
                     F.count("*").alias("total_count"))
    return row.filter(F.col("night_count") > F.col("total_count") * share).select(
        "night_count", F.coalesce("night_sales", F.lit(0).cast("decimal(22,2)")).alias("night_sales"),
        "total_count",
        F.round(F.col("night_count") * 100.0 / F.col("total_count"), 2).cast("double").alias("night_share"))


def volume_drop_spike(orders: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    a = F.lit(as_of).cast("date")
    d = F.to_date(F.col("created_at").cast("timestamp"))
    daily = orders.filter((d >= F.date_sub(a, days)) & (d < a)).groupBy(d.alias("day")).agg(
        F.count("*").alias("order_count"))
    w = Window.orderBy("day").rowsBetween(-6, -1)
    out = daily.select("day", "order_count", F.avg(F.col("order_count").cast("double")).over(w).alias("baseline"))
    st = (F.when(F.col("order_count") < 0.5 * F.col("baseline"), "drop")
          .when(F.col("order_count") > 2 * F.col("baseline"), "spike").otherwise("normal"))
    return out.withColumn("status", st)


def null_rate(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """NULL percentage per column, one aggregate per table."""
    parts = []
    for name, df, cols in tables:
        row = df.agg(F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"c{i}")
                                                  for i, c in enumerate(cols)])
        structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                   for i, c in enumerate(cols)]
        parts.append(row.select(F.lit(name).alias("table_name"), F.col("_n").alias("total_rows"),
                                F.inline(F.array(*structs))))
    out = _union(parts)
    pct = F.round(F.try_divide(F.col("null_count") * 100.0, F.col("total_rows")), 2).cast("double")
    lvl = F.when(pct > 10, "critical").when(pct > 5, "warning").otherwise("ok")
    return out.select("table_name", "column_name", "total_rows", "null_count", pct.alias("null_pct"),
                      lvl.alias("level"))


# --- baseline monitors: training buckets before detection buckets -------------------------------------------

def windows(as_of: dt.date, training_days: int = 14, detection_days: int = 2):
    """(training start, detection start, end) as datetimes at midnight UTC."""
    end = dt.datetime.combine(as_of, dt.time())
    det = end - dt.timedelta(days=detection_days)
    train = det - dt.timedelta(days=training_days)
    return train, det, end


def bucket_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime, bucket: str) -> DataFrame:
    step = "1 day" if bucket == "day" else "1 hour"
    return spark.range(1).select(F.explode(F.sequence(
        _ts(start), _ts(end) - F.expr("INTERVAL 1 MICROSECOND"), F.expr(f"INTERVAL {step}"))).alias("bucket_start"))


def baseline_z(series: DataFrame, value: str, keys: Sequence[str], det_start: dt.datetime,
               sensitivity: float) -> DataFrame:
    """Mean and sample deviation of ``value`` over training buckets (before
    ``det_start``) per key, joined to each detection bucket with z and the
    anomaly flag (false when z is NULL)."""
    keys = list(keys)
    is_train = F.col("bucket_start") < _ts(det_start)
    v = F.col(value).cast("double")
    stats = series.filter(is_train).groupBy(*keys).agg(F.avg(v).alias("training_mean"),
                                                       F.stddev_samp(v).alias("training_stddev"))
    det = series.filter(~is_train)
    j = det.join(stats, keys, "left") if keys else det.crossJoin(stats)
    z = F.when(F.col("training_stddev") != 0, (v - F.col("training_mean")) / F.col("training_stddev"))
    return j.withColumn("z_score", z).withColumn("is_anomaly", F.coalesce(F.abs(F.col("z_score")) > sensitivity,
                                                                          F.lit(False)))


def record_load_counts(table: DataFrame, name: str, batch: str, path: str) -> None:
    """Store the row count of each load of ``table`` in the count history at ``path``. A load
    that is counted again replaces its count. ``batch`` names the column with the load's number."""
    counts = table.groupBy(F.col(batch).alias("batch_id")).agg(F.count("*").alias("row_count"))
    (counts.withColumn("table_name", F.lit(name)).coalesce(1).write.mode("overwrite")  # one row per load
     .option("partitionOverwriteMode", "dynamic").partitionBy("table_name", "batch_id").parquet(path))


def load_volume_anomaly(counts: DataFrame, sensitivity: float = 3) -> DataFrame:
    """Each load's row count against the mean and deviation of the table's earlier loads.

    For tables without a usable time column; the baseline grows with every load. Without
    two earlier loads, or if these were all alike, there is no z-score and no alarm."""
    earlier = Window.partitionBy("table_name").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    n = F.col("row_count").cast("double")
    known = counts.select("table_name", "batch_id", "row_count", F.avg(n).over(earlier).alias("baseline_mean"),
                          F.stddev_samp(n).over(earlier).alias("baseline_stddev"))
    z = F.when(F.col("baseline_stddev") != 0, (n - F.col("baseline_mean")) / F.col("baseline_stddev"))
    return known.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(F.abs("z_score") > sensitivity, F.lit(False)))


def volume_baseline_anomaly(spark: SparkSession, orders: DataFrame, as_of: dt.date, bucket: str = "day",
                            training_days: int = 14, detection_days: int = 2, sensitivity: float = 3,
                            seasonality: str | None = None) -> DataFrame:
    train, det, end = windows(as_of, training_days, detection_days)
    ts = F.col("created_at").cast("timestamp")
    counts = orders.filter((ts >= _ts(train)) & (ts < _ts(end))).groupBy(
        F.date_trunc(bucket, ts).alias("bucket_start")).agg(F.count("*").alias("row_count"))
    series = bucket_spine(spark, train, end, bucket).join(counts, "bucket_start", "left").select(
        "bucket_start", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"))
    keys = []
    if seasonality == "hour_of_day":
        series = series.withColumn("_hour", F.hour("bucket_start"))
        keys = ["_hour"]
    out = baseline_z(series, "row_count", keys, det, sensitivity)
    return out.select("bucket_start", "row_count", "training_mean", "training_stddev", "z_score", "is_anomaly")


def freshness_anomaly(spark: SparkSession, df: DataFrame, column: str, as_of: dt.date, training_days: int = 14,
                      detection_days: int = 2, sensitivity: float = 3) -> DataFrame:
    """Longest gap between consecutive distinct update times per day.

    Gaps are found within each hour (lag over one hour's values), and the
    first value of an hour is measured from the last value of the latest
    earlier hour that has one; the only unpartitioned windows run over the
    per-hour and per-day tables."""
    train, det, end = windows(as_of, training_days, detection_days)
    ts = F.col(column).cast("timestamp")
    prior = df.filter(ts < _ts(train)).agg(F.max(ts).alias("_prior"))
    vals = df.filter((ts >= _ts(train)) & (ts < _ts(end))).select(ts.alias("t")).distinct().withColumn(
        "hour", F.date_trunc("hour", "t"))
    hours = vals.groupBy("hour").agg(F.min("t").alias("h_first"), F.max("t").alias("h_last"))
    hw = Window.orderBy("hour")
    hours = hours.crossJoin(F.broadcast(prior)).withColumn(
        "prev_last", F.coalesce(F.lag("h_last").over(hw), F.col("_prior")))
    inner = Window.partitionBy("hour").orderBy("t")
    gaps = vals.withColumn("_lag", F.lag("t").over(inner)).join(hours.select("hour", "prev_last"), "hour", "inner")
    prev = F.coalesce(F.col("_lag"), F.col("prev_last"))
    gaps = gaps.select(F.date_trunc("day", "t").alias("bucket_start"),
                       (F.unix_micros("t") - F.unix_micros(prev)).cast("double") / 1e6)
    gaps = gaps.toDF("bucket_start", "gap")
    per_day = gaps.groupBy("bucket_start").agg(F.max("gap").alias("max_gap"))
    day_last = hours.groupBy(F.date_trunc("day", "hour").alias("bucket_start")).agg(F.max("h_last").alias("d_last"))
    spine = bucket_spine(spark, train, end, "day")
    dw = Window.orderBy("bucket_start")
    filled = spine.join(per_day, "bucket_start", "left").join(day_last, "bucket_start", "left").crossJoin(
        F.broadcast(prior))
    last_before = F.coalesce(F.last("d_last", ignorenulls=True).over(dw.rowsBetween(Window.unboundedPreceding, -1)),
                             F.col("_prior"))
    empty_gap = (F.unix_micros(F.col("bucket_start") + F.expr("INTERVAL 1 DAY")) - F.unix_micros(last_before)) / 1e6
    series = filled.select("bucket_start", F.coalesce(F.col("max_gap"), empty_gap.cast("double")).alias(
        "max_gap_seconds"))
    out = baseline_z(series, "max_gap_seconds", [], det, sensitivity)
    return out.select("bucket_start", "max_gap_seconds", "training_mean", "training_stddev", "z_score", "is_anomaly")


def event_lag_anomaly(orders: DataFrame, as_of: dt.date, training_days: int = 14, detection_days: int = 2,
                      sensitivity: float = 3) -> DataFrame:
    train, det, end = windows(as_of, training_days, detection_days)
    ts = F.col("created_at").cast("timestamp")
    lag = (F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(ts)).cast("double") / 1e6
    series = orders.filter((ts >= _ts(train)) & (ts < _ts(end))).groupBy(
        F.date_trunc("day", ts).alias("bucket_start")).agg(F.max(lag).alias("max_lag_seconds"))
    out = baseline_z(series, "max_lag_seconds", [], det, sensitivity)
    return out.select("bucket_start", "max_lag_seconds", "training_mean", "training_stddev", "z_score", "is_anomaly")


COUNT_METRICS = ("null_count", "missing_count", "zero_count", "negative_count")


def column_profile_anomaly(spark: SparkSession, df: DataFrame, ts_column: str, as_of: dt.date,
                           exclude_prefixes: Sequence[str] = (), training_days: int = 14, detection_days: int = 2,
                           sensitivity: float = 3) -> DataFrame:
    """Per column and day: null, missing, zero and negative counts and text
    lengths, from one wide aggregate over one scan, then unpivoted."""
    train, det, end = windows(as_of, training_days, detection_days)
    ts = F.col(ts_column).cast("timestamp")
    cols = [f for f in df.schema.fields if not any(f.name.startswith(p) for p in exclude_prefixes)]
    metrics: list[tuple[str, str, Column]] = []
    for f in cols:
        c = F.col(f.name)
        metrics.append((f.name, "null_count", F.count_if(c.isNull())))
        if isinstance(f.dataType, StringType):
            metrics.append((f.name, "missing_count", F.count_if(c.isNull() | (ascii_trim(c) == ""))))
            metrics.append((f.name, "min_length", F.min(F.char_length(c))))
            metrics.append((f.name, "max_length", F.max(F.char_length(c))))
        elif isinstance(f.dataType, NumericType):
            metrics.append((f.name, "zero_count", F.count_if(c == 0)))
            metrics.append((f.name, "negative_count", F.count_if(c < 0)))
    wide = df.filter((ts >= _ts(train)) & (ts < _ts(end))).groupBy(F.date_trunc("day", ts).alias("bucket_start")).agg(
        *[agg.cast("double").alias(f"m{i}") for i, (_, _, agg) in enumerate(metrics)])
    long = wide.select("bucket_start", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("metric"), F.col(f"m{i}").alias("value"))
        for i, (c, m, _) in enumerate(metrics)])))
    keys = spark.createDataFrame([(c, m) for c, m, _ in metrics], "column_name string, metric string")
    spine = bucket_spine(spark, train, end, "day").crossJoin(keys)
    series = spine.join(long, ["bucket_start", "column_name", "metric"], "left").select(
        "column_name", "metric", "bucket_start",
        F.when(F.col("metric").isin(*COUNT_METRICS), F.coalesce(F.col("value"), F.lit(0.0))).otherwise(
            F.col("value")).alias("value")).filter(F.col("value").isNotNull())
    out = baseline_z(series, "value", ["column_name", "metric"], det, sensitivity)
    return out.select("column_name", "metric", "bucket_start", "value", "training_mean", "training_stddev",
                      "z_score", "is_anomaly")


def dimension_anomaly(spark: SparkSession, df: DataFrame, dimension: str, as_of: dt.date,
                      where: Column | None = None, training_days: int = 14, detection_days: int = 2,
                      sensitivity: float = 3) -> DataFrame:
    train, det, end = windows(as_of, training_days, detection_days)
    ts = F.col("created_at").cast("timestamp")
    rows = df.filter((ts >= _ts(train)) & (ts < _ts(end)))
    if where is not None:
        rows = rows.filter(where)
    counts = rows.groupBy(F.col(dimension).cast("string").alias("dimension_value"),
                          F.date_trunc("day", ts).alias("bucket_start")).agg(F.count("*").alias("row_count"))
    values = counts.select(F.col("dimension_value").alias("_value")).distinct()
    spine = bucket_spine(spark, train, end, "day").withColumnRenamed("bucket_start", "_bucket").crossJoin(values)
    cond = [F.col("_bucket") == F.col("bucket_start"), F.col("_value").eqNullSafe(F.col("dimension_value"))]
    series = spine.join(counts, cond, "left").select(
        F.col("_value").alias("dimension_value"), F.col("_bucket").alias("bucket_start"),
        F.coalesce(F.col("row_count"), F.lit(0).cast("bigint")).alias("row_count"))
    is_train = F.col("bucket_start") < _ts(det)
    v = F.col("row_count").cast("double")
    stats = series.filter(is_train).groupBy("dimension_value").agg(
        F.avg(v).alias("training_mean"), F.stddev_samp(v).alias("training_stddev"))
    d = series.filter(~is_train)
    stats = stats.withColumnRenamed("dimension_value", "_sv")
    j = d.join(stats, F.col("dimension_value").eqNullSafe(F.col("_sv")), "left").drop("_sv")
    z = F.when(F.col("training_stddev") != 0, (v - F.col("training_mean")) / F.col("training_stddev"))
    return j.select("dimension_value", "bucket_start", "row_count", "training_mean", "training_stddev",
                    z.alias("z_score")).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > sensitivity, F.lit(False)))


def schema_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Columns added, removed or retyped; ``baseline`` and ``current`` hold
    (column_name, data_type) rows, compared case-insensitively."""
    b = baseline.select(F.lower("column_name").alias("_k"), F.col("column_name").alias("_bn"),
                        F.col("data_type").alias("baseline_type"))
    c = current.select(F.lower("column_name").alias("_k"), F.col("column_name").alias("_cn"),
                       F.col("data_type").alias("current_type"))
    j = b.join(c, "_k", "full_outer")
    change = (F.when(F.col("_bn").isNull(), "added").when(F.col("_cn").isNull(), "removed")
              .when(F.col("baseline_type") != F.col("current_type"), "type_changed"))
    return j.select(F.coalesce("_cn", "_bn").alias("column_name"), change.alias("change"), "baseline_type",
                    "current_type").filter(F.col("change").isNotNull())


def schema_of(df: DataFrame, drop_all_null: Sequence[str] = ()) -> list[tuple[str, str]]:
    """(column, type) pairs of a DataFrame's schema (metadata only)."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name not in drop_all_null]

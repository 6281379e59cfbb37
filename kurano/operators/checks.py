"""Reusable data checks. Each returns the violating rows (no rows = pass).

NULLs pass unless the check says otherwise. Row checks are plain filters over
one scan; key checks are anti joins or aggregates that Spark partially
combines before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kurano.session import cut_lineage

# A value passes when it is a hyphenated mobile number (090, 080 or 070) or a
# hyphenated fixed-line number: 0 and one to three digits, then two groups of
# four digits. ASCII digits only, nothing after the last digit.
MOBILE_PHONE = r"(090|080|070)-[0-9]{4}-[0-9]{4}"
FIXED_PHONE = r"0[0-9]{1,3}-[0-9]{4}-[0-9]{4}"
PHONE_PATTERN = rf"^({MOBILE_PHONE}|{FIXED_PHONE})\z"

# Domains refused by default in e-mail addresses.
DEFAULT_EMAIL_DENYLIST = ["spam.com", "fake.com", "test.test", "tempmail.com"]


def _row_id(df: DataFrame) -> Column:
    return F.col(df.columns[0]).alias("row_id")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull()).select(_row_id(df), F.lit(column).alias("column_name"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(list(values))).groupBy(c.cast("string").alias("value"))
        .agg(F.count("*").alias("occurrences"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias("_pk")).filter(F.col("_pk").isNotNull())
    c = child.filter(F.col(column).isNotNull())
    orphan = c.join(keys, c[column] == keys["_pk"], "left_anti")
    return orphan.select(_row_id(child), F.col(column).alias("key_value"))


def check_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    c = F.col(column)
    out = F.lit(False)
    if min_value is not None:
        out = out | (c < F.lit(min_value))
    if max_value is not None:
        out = out | (c > F.lit(max_value))
    return df.filter(c.isNotNull() & out).select(_row_id(df), c.cast("decimal(38,2)").alias("value"))


def check_row_freshness(df: DataFrame, column: str, hours: float, as_of: dt.datetime) -> DataFrame:
    limit = F.lit(as_of).cast("timestamp") - F.make_interval(secs=F.lit(float(hours) * 3600))
    c = F.col(column)
    return df.filter(c < limit).select(_row_id(df), c.cast("timestamp").alias("value"))


def check_composite_fk(child: DataFrame, columns: Sequence[str], parent: DataFrame,
                       parent_columns: Sequence[str]) -> DataFrame:
    """Child rows whose complete key tuple equals no parent tuple; tuples with
    a NULL part are not known to be absent and are not reported."""
    cols, pcols = list(columns), list(parent_columns)
    keys = parent.select(*[F.col(p).alias(f"_k{i}") for i, p in enumerate(pcols)]).dropna()
    complete = child.dropna(subset=cols)
    cond = [complete[c] == keys[f"_k{i}"] for i, c in enumerate(cols)]
    orphan = complete.join(keys, cond, "left_anti")
    return orphan.select(_row_id(child), *[F.col(c).alias(f"key_{i + 1}") for i, c in enumerate(cols)])


def check_unique_combination(df: DataFrame, columns: Sequence[str], id_column: str | None = None) -> DataFrame:
    """Combinations held by more than one row (NULLs group together) with the
    row count and the sorted ids of those rows. Counts are combined before the
    shuffle; ids are gathered only for the repeated combinations, which are
    the report itself."""
    cols = list(columns)
    idc = id_column or df.columns[0]
    counts = df.groupBy(*cols).agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1)
    cond = [df[c].eqNullSafe(counts[c]) for c in cols]
    repeated = df.join(counts, cond, "left_semi")
    ids = repeated.groupBy(*cols).agg(F.sort_array(F.collect_list(idc)).alias("ids"))
    cond2 = [counts[c].eqNullSafe(ids[c]) for c in cols]
    return counts.join(ids, cond2, "inner").select(*[counts[c] for c in cols], "occurrences", "ids")


def check_business_days(df: DataFrame, column: str) -> DataFrame:
    c = F.col(column)
    return df.filter(F.dayofweek(c).isin(1, 7)).select(_row_id(df), c.alias("value"))


def check_phone_format(df: DataFrame, column: str) -> DataFrame:
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.rlike(PHONE_PATTERN)).select(_row_id(df), c.alias("value"))


def check_reasonable_amount(df: DataFrame, column: str, min_value=0, max_value=10_000_000) -> DataFrame:
    c = F.col(column)
    d = c.cast("double")
    bad = (c < F.lit(min_value)) | (c > F.lit(max_value)) | F.isnan(d) | (F.abs(d) == float("inf"))
    return df.filter(c.isNotNull() & bad).select(_row_id(df), c.cast("decimal(38,2)").alias("value"))


def check_email_denylist(df: DataFrame, column: str, denylist: Sequence[str] = DEFAULT_EMAIL_DENYLIST) -> DataFrame:
    c = F.col(column)
    domain = F.lower(F.split_part(c, F.lit("@"), F.lit(2)))
    return df.filter(c.isNotNull() & domain.isin([d.lower() for d in denylist])).select(_row_id(df), c.alias("value"))


def check_text_length(df: DataFrame, column: str, min_length: int = 1, max_length: int = 255) -> DataFrame:
    c = F.col(column)
    n = F.char_length(F.btrim(c, F.lit(" ")))
    return df.filter(c.isNotNull() & ((n < min_length) | (n > max_length))).select(
        _row_id(df), c.alias("value"), n.cast("int").alias("trimmed_length"))


PERCENT_BOUNDS = {"decimal": (0, 1), "percentage": (0, 100)}


def check_percentage(df: DataFrame, column: str, percentage_format: str = "decimal",
                     keep: Sequence[str] | None = None) -> DataFrame:
    if percentage_format not in PERCENT_BOUNDS:
        raise ValueError(f"unknown percentage format: {percentage_format!r}")
    lo, hi = PERCENT_BOUNDS[percentage_format]
    c = F.col(column)
    out = df.filter(c.isNotNull() & ((c < lo) | (c > hi)))
    return out.select(*(keep or df.columns))


@dataclass(frozen=True)
class StatBound:
    """A bound on a column statistic: ``mean``, ``stddev`` (sample) or
    ``quantile`` with ``q`` (linear interpolation; the median is q = 0.5)."""

    table_name: str
    column_name: str
    statistic: str
    min_value: float | None
    max_value: float | None
    q: float | None = None


def stat_expr(column: str, bound: StatBound) -> Column:
    c = F.col(column)
    if bound.statistic == "mean":
        return F.avg(c.cast("double"))
    if bound.statistic == "stddev":
        return F.stddev_samp(c.cast("double"))
    raise ValueError(f"unknown statistic {bound.statistic!r}")


def exact_quantile(df: DataFrame, column: str, q: float) -> DataFrame:
    """One row with ``value``: the exact ``q`` quantile of a column by linear interpolation, NULL without values.

    Values are counted, sorted over many tasks and numbered by running sums; a table of one row per
    task says how many come before. So no task holds all values."""
    counts = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL").groupBy("v").agg(
        F.count("*").alias("n"))
    ordered = cut_lineage(counts.orderBy("v").withColumn("task", F.spark_partition_id()))
    sums = ordered.groupBy("task").agg(F.sum("n").alias("s"))
    before = F.sum("s").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("s")
    offsets = sums.select("task", before.alias("before"), (F.sum("s").over(Window.partitionBy()) - 1).alias("last"))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("task").orderBy("v"))
    at = F.col("last") * F.lit(q)
    rows = ordered.join(F.broadcast(offsets), "task").withColumn("end", end).withColumn("at", at)

    def value_at(place: Column) -> Column:
        return F.max(F.when((place < F.col("end")) & (place >= F.col("end") - F.col("n")), F.col("v")))

    low, high = F.floor("at"), F.ceil("at")
    found = rows.agg(value_at(low).alias("low"), value_at(high).alias("high"), F.max("at").alias("at"))
    between = (high - F.col("at")) * F.col("low") + (F.col("at") - low) * F.col("high")
    return found.select(F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between).alias("value"))


def check_column_stats(tables: dict[str, DataFrame], bounds: Sequence[StatBound]) -> DataFrame:
    """One row per bound whose statistic is NULL or outside [min, max]. Means and deviations
    of one table are computed in one aggregate over one scan, each quantile in a pass of its own."""
    parts = []
    for name in dict.fromkeys(b.table_name for b in bounds):
        mine = [b for b in bounds if b.table_name == name]
        moments = {i: stat_expr(b.column_name, b).alias(f"s{i}") for i, b in enumerate(mine)
                   if b.statistic not in ("quantile", "median")}
        all_moments = tables[name].agg(*moments.values()) if moments else None
        for i, b in enumerate(mine):
            row = all_moments if i in moments else exact_quantile(
                tables[name], b.column_name, 0.5 if b.q is None else b.q).withColumnRenamed("value", f"s{i}")
            label = b.statistic if b.statistic != "quantile" else f"quantile_{b.q}"
            obs = F.col(f"s{i}")
            bad = obs.isNull()
            if b.min_value is not None:
                bad = bad | (obs < b.min_value)
            if b.max_value is not None:
                bad = bad | (obs > b.max_value)
            parts.append(row.filter(bad).select(
                F.lit(b.table_name).alias("table_name"), F.lit(b.column_name).alias("column_name"),
                F.lit(label).alias("statistic"), obs.cast("double").alias("observed"),
                F.lit(b.min_value).cast("double").alias("min_value"),
                F.lit(b.max_value).cast("double").alias("max_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_most_common(df: DataFrame, column: str, value_set: Sequence[str], top_n: int) -> DataFrame:
    """The top-n values by count (ties by value) that are not in the set.
    The top-n cut is the feature; Spark keeps only n rows per task."""
    c = F.col(column)
    counts = df.filter(c.isNotNull()).groupBy(c.alias("value")).agg(F.count("*").alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("value").asc()).limit(top_n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("occurrences").desc(),
                                                                      F.col("value").asc())))
    return ranked.filter(~F.col("value").isin(list(value_set))).select("value", "occurrences", "rank")


def check_recent_data(df: DataFrame, column: str, interval_seconds: float, as_of: dt.datetime,
                      table_name: str) -> DataFrame:
    as_of_c = F.lit(as_of).cast("timestamp")
    c = F.col(column).cast("timestamp")
    latest = df.filter(c <= as_of_c).agg(F.max(c).alias("latest"))
    limit = as_of_c - F.make_interval(secs=F.lit(float(interval_seconds)))
    return latest.filter(F.col("latest").isNull() | (F.col("latest") < limit)).select(
        F.lit(table_name).alias("table_name"), "latest", as_of_c.alias("as_of"))


# --- contracts ---------------------------------------------------------------------------------------------

@dataclass
class Contract:
    """Declared shape of a table: ordered columns with exact Spark types,
    not-null columns, a primary key and row predicates (SQL text)."""

    columns: list[tuple[str, str]]
    not_null: list[str] = field(default_factory=list)
    primary_key: list[str] = field(default_factory=list)
    checks: list[str] = field(default_factory=list)


VIOLATION_SCHEMA = StructType([
    StructField("violation", StringType()), StructField("detail", StringType()),
    StructField("failing_rows", LongType()),
])


def enforce_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per violation; no rows means the table may be published.

    Schema checks run on the driver (metadata only); data constraints are one
    aggregate of conditional counts plus one grouped count for the key.
    """
    spark = df.sparkSession
    rows: list[tuple[str, str, int | None]] = []
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared = dict(contract.columns)
    for name, dtype in contract.columns:
        if name not in actual:
            rows.append(("missing_column", name, None))
        elif actual[name] != dtype:
            rows.append(("type_mismatch", name, None))
    for name in actual:
        if name not in declared:
            rows.append(("extra_column", name, None))
    in_place = zip([c for c in declared if c in actual], [c for c in actual if c in declared], strict=True)
    rows += [("misplaced_column", name, None) for name, found in in_place if name != found]
    schema_part = spark.createDataFrame(rows, VIOLATION_SCHEMA)
    present = [c for c in contract.not_null if c in actual]
    checks = list(contract.checks)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn{i}") for i, c in enumerate(present)]
    aggs += [F.count_if(~F.coalesce(F.expr(p), F.lit(False))).alias(f"ck{i}") for i, p in enumerate(checks)]
    parts = [schema_part]
    if aggs:
        counts = df.agg(*aggs)
        for i, c in enumerate(present):
            parts.append(counts.filter(F.col(f"nn{i}") > 0).select(
                F.lit("not_null").alias("violation"), F.lit(c).alias("detail"), F.col(f"nn{i}").alias("failing_rows")))
        for i, p in enumerate(checks):
            parts.append(counts.filter(F.col(f"ck{i}") > 0).select(
                F.lit("check").alias("violation"), F.lit(p).alias("detail"), F.col(f"ck{i}").alias("failing_rows")))
    pk = [c for c in contract.primary_key if c in actual]
    if pk:
        key_nulls = F.greatest(*[F.col(c).isNull().cast("int") for c in pk]) if len(pk) > 1 else F.col(pk[0]).isNull()
        grouped = df.groupBy(*pk).agg(F.count("*").alias("n"))
        bad = grouped.agg(
            F.sum(F.when((F.col("n") > 1) | key_nulls.cast("boolean"), F.col("n")).otherwise(0)).alias("bad"))
        parts.append(bad.filter(F.col("bad") > 0).select(
            F.lit("primary_key").alias("violation"), F.lit(",".join(pk)).alias("detail"),
            F.col("bad").cast("long").alias("failing_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

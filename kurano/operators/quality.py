"""Quality scores (completeness, uniqueness, validity, consistency), the
impact matrix and the per-table scorecard.

Scores are percentages rounded half up to 2 places; PASS compares the exact
ratio. Plain counts of one table are fused into one aggregate over one scan;
each distinct count is its own aggregate (fusing several distinct counts would
multiply rows through an Expand).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, FAIL = "PASS", "FAIL"


def score(good: Column, total: Column) -> Column:
    """good / total * 100, half up to 2 places, NULL when total is 0."""
    exact = F.try_divide(good.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.round(exact, 2).cast("decimal(5,2)")


def status(good: Column, total: Column, threshold_percent: int | None) -> Column:
    """PASS when good / total >= threshold (exact integer comparison);
    threshold None means all must be good."""
    if threshold_percent is None:
        ok = (total > 0) & (good == total)
    else:
        ok = (total > 0) & (good * 100 >= total * threshold_percent)
    return F.when(ok, PASS).otherwise(FAIL)


@dataclass(frozen=True)
class Validity:
    """A validity rule: ``rule()`` builds a boolean column over the table."""

    table: str
    column: str
    rule_name: str
    rule: Callable[[], Column]


def _scored(df: DataFrame, good: str, total: str, threshold: int | None) -> DataFrame:
    return df.withColumn("score", score(F.col(good), F.col(total))).withColumn(
        "status", status(F.col(good), F.col(total), threshold))


def completeness(tables: dict[str, DataFrame], entries: Sequence[tuple[str, str]], threshold: int = 95) -> DataFrame:
    parts = []
    for t in dict.fromkeys(e[0] for e in entries):
        cols = [c for tt, c in entries if tt == t]
        row = tables[t].agg(F.count("*").alias("_total"), *[F.count(c).alias(f"g{i}") for i, c in enumerate(cols)])
        parts += [row.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                             F.col("_total").alias("total_rows"), F.col(f"g{i}").alias("good_rows"))
                  for i, c in enumerate(cols)]
    return _scored(_union(parts), "good_rows", "total_rows", threshold)


def uniqueness(tables: dict[str, DataFrame], entries: Sequence[tuple[str, str]]) -> DataFrame:
    parts = []
    for t, c in entries:
        row = tables[t].agg(F.count(c).alias("total_rows"), F.count_distinct(c).alias("good_rows"))
        parts.append(row.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "total_rows",
                                "good_rows"))
    return _scored(_union(parts), "good_rows", "total_rows", None)


def validity(tables: dict[str, DataFrame], rules: Sequence[Validity], threshold: int = 90) -> DataFrame:
    parts = []
    for t in dict.fromkeys(r.table for r in rules):
        mine = [r for r in rules if r.table == t]
        aggs = []
        for i, r in enumerate(mine):
            aggs += [F.count(r.column).alias(f"t{i}"),
                     F.count_if(F.col(r.column).isNotNull() & F.coalesce(r.rule(), F.lit(False))).alias(f"g{i}")]
        row = tables[t].agg(*aggs)
        parts += [row.select(F.lit(t).alias("table_name"), F.lit(r.column).alias("column_name"),
                             F.lit(r.rule_name).alias("rule"), F.col(f"t{i}").alias("total_rows"),
                             F.col(f"g{i}").alias("good_rows")) for i, r in enumerate(mine)]
    return _scored(_union(parts), "good_rows", "total_rows", threshold)


def key_consistency(tables: dict[str, DataFrame], entries: Sequence[tuple[str, str, str]],
                    threshold: int = 95) -> DataFrame:
    """Distinct non-NULL child keys found among parent keys ÷ distinct child keys."""
    parts = []
    for child, parent, key in entries:
        ck = tables[child].select(key).filter(F.col(key).isNotNull()).distinct()
        pk = tables[parent].select(key).distinct().withColumn("_found", F.lit(True))
        row = ck.join(pk, key, "left").agg(F.count("*").alias("total_keys"), F.count("_found").alias("good_keys"))
        parts.append(row.select(F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"),
                                F.lit(key).alias("column_name"), "total_keys", "good_keys"))
    return _scored(_union(parts), "good_keys", "total_keys", threshold)


def amount_consistency(left: DataFrame, right: DataFrame, left_name: str, right_name: str, key: str,
                       left_amount: str, right_amount: str, threshold: int = 95) -> DataFrame:
    """Joined row pairs whose amounts agree within 0.01 ÷ pairs with both amounts.

    The right side is reduced to (key, amount) counts per key and amount, so a
    header with many equal payments costs one row per distinct amount."""
    r = right.filter(F.col(right_amount).isNotNull()).groupBy(key, F.col(right_amount).alias("_ra")).agg(
        F.count("*").alias("_n"))
    lf = left.filter(F.col(left_amount).isNotNull()).select(key, F.col(left_amount).alias("_la"))
    j = lf.join(r, key, "inner")
    close = F.abs(F.col("_la") - F.col("_ra")) <= F.lit(0.01).cast("decimal(3,2)")
    row = j.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_pairs"),
                F.coalesce(F.sum(F.when(close, F.col("_n"))), F.lit(0)).cast("bigint").alias("good_pairs"))
    out = row.select(F.lit(left_name).alias("left_table"), F.lit(right_name).alias("right_table"), "total_pairs",
                     "good_pairs")
    return _scored(out, "good_pairs", "total_pairs", threshold)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assessment(completeness_df: DataFrame, uniqueness_df: DataFrame, validity_df: DataFrame,
               key_df: DataFrame, amount_df: DataFrame, amount_column: str, assessed_at: dt.datetime) -> DataFrame:
    """All scores in one long table with their dimension and a time stamp."""
    cols = ["table_name", "column_name", "dimension", "total_rows", "good_rows", "score", "status"]
    parts = [
        completeness_df.withColumn("dimension", F.lit("completeness")).select(*cols),
        uniqueness_df.withColumn("dimension", F.lit("uniqueness")).select(*cols),
        validity_df.withColumn("dimension", F.lit("validity")).select(*cols),
        key_df.select(F.col("child_table").alias("table_name"), "column_name", F.lit("consistency").alias(
            "dimension"), F.col("total_keys").alias("total_rows"), F.col("good_keys").alias("good_rows"), "score",
            "status"),
        amount_df.select(F.col("left_table").alias("table_name"), F.lit(amount_column).alias("column_name"),
                         F.lit("consistency").alias("dimension"), F.col("total_pairs").alias("total_rows"),
                         F.col("good_pairs").alias("good_rows"), "score", "status"),
    ]
    return _union(parts).withColumn("assessed_at", F.lit(assessed_at).cast("timestamp"))


def impact_action(impact: Column, contamination: Column) -> tuple[Column, Column]:
    """Recommended action and its priority for an impact / contamination pair."""
    def pair(i: str, c: str) -> Column:
        return (impact == i) & (contamination == c)

    action = (
        F.when(pair("HIGH", "HIGH"), "URGENT_FIX").when(pair("HIGH", "MEDIUM"), "IMPROVE")
        .when(pair("MEDIUM", "HIGH"), "IMPROVE").when(pair("HIGH", "LOW"), "MAINTAIN")
        .when(pair("MEDIUM", "MEDIUM"), "MONITOR").when(pair("LOW", "HIGH"), "CONSIDER_FIX")
        .when(pair("MEDIUM", "LOW") | pair("LOW", "MEDIUM") | pair("LOW", "LOW"), "MONITOR")
    )
    prio = (
        F.when(pair("HIGH", "HIGH"), 1).when(pair("HIGH", "MEDIUM"), 2).when(pair("MEDIUM", "HIGH"), 3)
        .when(pair("HIGH", "LOW"), 4).when(pair("MEDIUM", "MEDIUM"), 5).when(pair("LOW", "HIGH"), 6)
        .when(pair("MEDIUM", "LOW") | pair("LOW", "MEDIUM") | pair("LOW", "LOW"), 6)
    )
    return action, prio.cast("int")


def impact_priority(impact: DataFrame) -> DataFrame:
    action, prio = impact_action(F.col("business_impact"), F.col("data_contamination"))
    return impact.select("data_asset", "key_field", "business_impact", "data_contamination",
                         action.alias("action"), prio.alias("action_priority"), "priority_rank")


def scorecard(assessment_df: DataFrame, priorities: DataFrame, asset_prefix: str = "stg_") -> DataFrame:
    """Per table: score statistics, bands, pass rate, grade, status and the
    impact-based priority (the seed is tiny and of fixed size, so it is
    broadcast)."""
    s = F.col("score")
    per_table = assessment_df.filter(s.isNotNull()).groupBy("table_name").agg(
        F.avg(s).alias("_avg"), F.min(s).alias("min_score"), F.max(s).alias("max_score"),
        F.count_if(s >= 95).alias("excellent_count"), F.count_if((s >= 80) & (s < 95)).alias("good_count"),
        F.count_if(s < 80).alias("poor_count"), F.count_if(F.col("status") == PASS).alias("_pass"),
        F.count("*").alias("_all"), F.count_if(F.col("status") == FAIL).alias("failures"))
    best = priorities.groupBy("data_asset").agg(
        F.min_by(F.struct("business_impact", "action", "action_priority"),
                 F.struct(F.coalesce(F.col("action_priority"), F.lit(2 ** 30)), F.col("priority_rank"))).alias("_p"))
    j = per_table.join(best, F.concat(F.lit(asset_prefix), F.col("table_name")) == F.col("data_asset"),
                       "left")
    avg = F.round(F.col("_avg"), 2).cast("decimal(5,2)")
    grade = F.when(avg >= 95, "EXCELLENT").when(avg >= 80, "GOOD").when(avg >= 60, "FAIR").otherwise("POOR")
    fails = F.col("failures")
    return j.select(
        "table_name", avg.alias("avg_score"), "min_score", "max_score", "excellent_count", "good_count", "poor_count",
        score(F.col("_pass"), F.col("_all")).alias("pass_rate"), grade.alias("grade"), "failures",
        F.when(fails == 0, "HEALTHY").when(fails <= 2, "WARNING").otherwise("CRITICAL").alias("table_status"),
        F.coalesce(F.col("_p.business_impact"), F.lit("UNKNOWN")).alias("impact_level"),
        F.coalesce(F.col("_p.action"), F.lit("ASSESS")).alias("action"),
        F.coalesce(F.col("_p.action_priority"), F.lit(99)).cast("int").alias("action_priority"),
    )

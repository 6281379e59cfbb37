"""Approximate aggregates for very large columns: quantiles within a rank
error and distinct counts within a relative error. Both are mergeable
sketches combined on the map side, so no task ever sees a whole column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], rank_error: float) -> DataFrame:
    """One row per probability with a value of the column whose rank is within
    ``rank_error`` of it. Spark's sketch has relative rank error 1/accuracy;
    we ask for ten times the needed accuracy."""
    accuracy = int(math.ceil(10 / rank_error))
    probs = [float(p) for p in probabilities]
    row = df.filter(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, probs, accuracy).alias("_v"))
    return row.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"),
                                            F.col("_v").alias("value"))))


def approx_daily_distinct(df: DataFrame, ts: str, column: str, exact_column: str,
                          relative_error: float = 0.01) -> DataFrame:
    """Per UTC day: an estimate of the distinct values of ``column`` and the
    exact distinct count of ``exact_column``.

    A theta sketch of ``k`` entries has a relative standard error of 1 / sqrt(k), and
    is exact up to ``k`` values, so one sketch serves small and large days.
    """
    entries = min(26, max(4, math.ceil(-2 * math.log2(relative_error))))  # as a power of two
    day = F.to_date(F.col(ts).cast("timestamp")).alias("day")
    return df.groupBy(day).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(column, entries)).alias("customers"),
        F.count_distinct(exact_column).alias("orders"))

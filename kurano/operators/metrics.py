"""Declared metrics answered over a fact table and the dimensions asked for.

A metric query names metrics, group-by dimensions, a filter, an order and a
limit. Only the dimensions requested are joined (many-to-one joins, so
totals do not change when a dimension is added). Metrics declared at order
grain refuse dimensions that live below the order (product attributes),
since one order spans many products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER, LINE = "order", "line"


@dataclass(frozen=True)
class Metric:
    """``agg`` is sum, max, count or count_distinct over ``expr`` (SQL)."""

    name: str
    agg: str
    expr: str
    grain: str = ORDER


@dataclass(frozen=True)
class Ratio:
    name: str
    numerator: str
    denominator: str


@dataclass(frozen=True)
class Derived:
    """An expression over other metrics, evaluated after aggregation."""

    name: str
    expr: str


@dataclass(frozen=True)
class Dimension:
    name: str
    expr: str
    grain: str = ORDER


class GrainError(ValueError):
    """A metric was asked for by a dimension below its grain."""


def _agg(m: Metric) -> Column:
    e = F.expr(m.expr)
    if m.agg == "sum":
        return F.sum(e)
    if m.agg == "max":
        return F.max(e)
    if m.agg == "count":
        return F.count(e)
    if m.agg == "count_distinct":
        return F.count_distinct(e)
    raise ValueError(f"unknown aggregation {m.agg!r}")


def by_many(fact: DataFrame, links: DataFrame, key: str, dimension: str, measure: str) -> DataFrame:
    """``fact`` sliced by a dimension of which a fact row may have several values, or none.

    ``links`` has rows of ``key``, ``dimension`` and ``measure``. They are summed per key and value before
    the join, so a fact row counts once for each of its values, however many links say so. Without a
    link the dimension is NULL and the measure 0."""
    values = links.groupBy(key, dimension).agg(F.sum(measure).alias(measure))
    kind = values.schema[measure].dataType
    return fact.join(values, key, "left").withColumn(measure, F.coalesce(measure, F.lit(0).cast(kind)))


def query_metrics(
    fact: DataFrame,
    metrics: Sequence[Metric],
    group_by: Sequence[Dimension] = (),
    where: Column | None = None,
    having: Column | None = None,
    ratios: Sequence[Ratio] = (),
    derived: Sequence[Derived] = (),
    order_by: Sequence[Column] = (),
    limit: int | None = None,
    pivot: tuple[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Filter, group, aggregate, then ratios and derived metrics, having,
    sort and limit. The filter runs before aggregation (and reaches the scan
    where it can); the limit is a top-k only when the caller asks for one.

    ``pivot`` is a column and its values: every metric gets a column per value. ``having``,
    sort and limit then go by each group's metrics over all values."""
    for m in metrics:
        for d in group_by:
            if m.grain == ORDER and d.grain == LINE:
                raise GrainError(f"metric {m.name} is at order grain and cannot be grouped by {d.name}")
    rows = fact if where is None else fact.filter(where)
    keys = [F.expr(d.expr).alias(d.name) for d in group_by]
    aggs = [_agg(m).alias(m.name) for m in metrics]
    if pivot is not None:
        # Pivot values are listed by the caller, so no extra pass is needed to find them.
        column, values = pivot
        cells = query_metrics(rows, metrics, [*group_by, Dimension(column, column)], ratios=ratios, derived=derived)
        shown = [m.name for m in (*metrics, *ratios, *derived)]
        names = [d.name for d in group_by]
        out = cells.groupBy(*names).pivot(column, list(values)).agg(*[F.first(n).alias(n) for n in shown])
        if having is None and not order_by and limit is None:
            return out
        chosen = query_metrics(rows, metrics, group_by, None, having, ratios, derived, order_by, limit)
        held = out.toDF(*[f"_{i}" for i in range(len(out.columns))])
        same = [F.col(n).eqNullSafe(F.col(f"_{i}")) for i, n in enumerate(names)]  # NULL is a group too
        joined = chosen.join(held, same)
        joined = joined.orderBy(*order_by) if order_by else joined
        return joined.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(out.columns)])
    out = rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)
    for r in ratios:
        out = out.withColumn(r.name, F.try_divide(F.col(r.numerator).cast("double"), F.col(r.denominator)))
    for d in derived:
        out = out.withColumn(d.name, F.expr(d.expr))
    if having is not None:
        out = out.filter(having)
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out

"""Row numbers, tiles and percent ranks over whole tables without a
single-task window.

A window with no PARTITION BY (or one whose partition holds a third of the
rows) sorts everything in one task. Instead we sort globally — a range
shuffle that splits even a hot key across tasks — tag each row with its
position inside its task, and add the counts of the earlier tasks, which form
a table of one row per task (or per task and group). The tagged data is
checkpointed into the shared folder first, so both uses of it see the same
positions even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurano.session import cut_lineage

_POS_BITS = 33  # monotonically_increasing_id keeps the task id above bit 33


def sequence_number(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """``row_number() over (partition by ... order by ...)`` as bigint, skew-safe.

    ``order_by`` must be a total order within each partition (add the key as
    the last tie-breaker) so the numbering is deterministic.
    """
    parts = list(partition_by)
    sort_cols = [F.col(p).asc() for p in parts] + list(order_by)
    tagged = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_task", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_task"), _POS_BITS)
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_task", *parts).agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*parts).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_task", *parts, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    renamed = offsets.withColumnsRenamed({c: f"_of_{c}" for c in ["_task", *parts]})
    if not parts:
        renamed = F.broadcast(renamed)  # one row per task
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in ["_task", *parts]]  # NULL keys are a group too
    numbered = tagged.join(renamed, same, "inner").drop(*(f"_of_{c}" for c in ["_task", *parts])).withColumn(
        name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    )
    return numbered.drop("_mid", "_task", "_pos", "_first", "_offset")


def tile_of(row_number: Column, n: Column, k: int) -> Column:
    """``ntile(k)`` from a 1-based row number and the group size: the first
    ``n mod k`` tiles hold one row more."""
    q = F.floor(n / k)
    r = n % k
    big = r * (q + 1)
    return (
        F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1)
        .otherwise(F.floor((row_number - 1 - big) / q) + r + 1)
        .cast("int")
    )


def ntile(df: DataFrame, order_by: Sequence[Column], k: int, name: str) -> DataFrame:
    """Global ``ntile(k)`` over ``order_by`` (a total order)."""
    numbered = sequence_number(df, order_by, name="_rn")
    total = numbered.agg(F.count("*").alias("_total"))
    return (
        numbered.crossJoin(F.broadcast(total))
        .withColumn(name, tile_of(F.col("_rn"), F.col("_total"), k))
        .drop("_rn", "_total")
    )


def percent_rank(df: DataFrame, value: str, key: str, ascending: bool, name: str) -> DataFrame:
    """Global ``percent_rank()``: (rank - 1) / (n - 1), ties sharing the lowest
    rank; 0 when there is one row."""
    v = F.col(value).asc_nulls_first() if ascending else F.col(value).desc_nulls_last()
    numbered = sequence_number(df, [v, F.col(key).asc()], name="_rn")
    first = numbered.groupBy(value).agg(F.min("_rn").alias("_rank"))
    total = numbered.agg(F.count("*").alias("_total"))
    ranked = numbered.join(first, numbered[value].eqNullSafe(first[value]), "inner").drop(first[value])
    return (
        ranked.crossJoin(F.broadcast(total))
        .withColumn(
            name,
            F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(
                (F.col("_rank") - 1).cast("double") / (F.col("_total") - 1)
            ),
        )
        .drop("_rn", "_rank", "_total")
    )

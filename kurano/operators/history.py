"""Type-2 history, merges with erasure, incremental append and versioned reads.

Every function maps ``(current state, batch)`` to the next state as a
DataFrame; callers write each state to a new folder and never overwrite a path
the same plan reads. No table format is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN_END = "9999-12-31 00:00:00"
VERSION_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp")


def version_key(key: Column, valid_from: Column) -> Column:
    """Lower-case hex MD5 of the key, '|', and valid_from in a fixed UTC format."""
    return F.md5(F.concat_ws("|", key.cast("string"), F.date_format(valid_from, VERSION_TS_FORMAT)))


def _versions(df: DataFrame, key: str, tracked: Sequence[str], valid_from: Column, valid_to: Column) -> DataFrame:
    return df.select(
        version_key(F.col(key), valid_from).alias("version_key"),
        F.col(key),
        *[F.col(c) for c in tracked],
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to") == open_end())


def scd2_apply(
    history: DataFrame | None,
    batch: DataFrame,
    batch_time: Column,
    key: str = "customer_id",
    tracked: Sequence[str] = ("customer_name", "email", "phone", "status", "registration_date"),
    updated_at: str = "updated_at",
) -> DataFrame:
    """Apply one full extract (one row per key) to a type-2 history.

    - first run: one open version per key from its ``updated_at``;
    - a newer ``updated_at`` closes the open version there and opens the next;
      a change without a newer timestamp is ignored;
    - an open key missing from the batch is closed at ``batch_time``;
    - a key that returns opens at the later of its ``updated_at`` and
      ``batch_time``, so it never starts before its last close; new keys open at
      ``updated_at``.

    Replaying a batch changes nothing. Cost: one shuffle of open versions and
    the batch on the key.
    """
    tracked = list(tracked)
    b = batch.select(key, *tracked, F.col(updated_at).alias("_u"))
    if history is None:
        return _versions(b, key, tracked, F.col("_u"), open_end())

    cols = ["version_key", key, *tracked, "valid_from", "valid_to", "is_current"]
    closed = history.filter(~F.col("is_current")).select(*cols)
    open_ = history.filter("is_current").select(*cols)
    known = closed.select(key).distinct().withColumn("_known", F.lit(True))

    o = open_.alias("o")
    j = o.join(b.alias("b"), key, "full_outer").join(known, key, "left")
    has_o = F.col("o.version_key").isNotNull()
    has_b = F.col("b._u").isNotNull()
    newer = has_o & has_b & (F.col("b._u") > F.col("o.valid_from"))

    # open versions: kept, closed by a newer update, or closed by disappearance
    kept_or_closed = j.filter(has_o).select(
        F.col("o.version_key").alias("version_key"),
        F.col(key),
        *[F.col(f"o.{c}").alias(c) for c in tracked],
        F.col("o.valid_from").alias("valid_from"),
        F.when(newer, F.col("b._u")).when(~has_b, batch_time).otherwise(F.col("o.valid_to")).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to") == open_end())

    returning = F.coalesce(F.col("_known"), F.lit(False))
    start = F.when(newer, F.col("b._u")).when(returning, F.greatest(F.col("b._u"), batch_time)).otherwise(
        F.col("b._u")
    )
    opened = j.filter(newer | (~has_o & has_b)).select(
        F.col(key), *[F.col(f"b.{c}").alias(c) for c in tracked], start.alias("_start")
    )
    opened = _versions(opened, key, tracked, F.col("_start"), open_end())
    return closed.unionByName(kept_or_closed).unionByName(opened)


def current_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("valid_to") == open_end())


def merge_upsert(target: DataFrame | None, source: DataFrame, key: str, erase: Column | None = None) -> DataFrame:
    """Replace matched keys, insert new ones, keep target-only rows; keys whose
    source row satisfies ``erase`` are removed and never inserted.

    Expressed as an anti join plus a union: one shuffle of both sides on the key.
    """
    erase_flag = F.coalesce(erase, F.lit(False)) if erase is not None else F.lit(False)
    src = source.withColumn("_erase", erase_flag)
    keep = src.filter(~F.col("_erase")).drop("_erase")
    if target is None:
        return keep
    kept_target = target.join(src.select(key), key, "left_anti")
    return kept_target.unionByName(keep.select(*target.columns), allowMissingColumns=False)


def change_counts(before: DataFrame | None, after: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Inserted, updated (any compared column differs) and deleted key counts."""
    compare = [c for c in after.columns if c != key and c not in ignore]
    a = after.select(key, F.struct(*compare).alias("_a"))
    if before is None:
        return a.agg(
            F.count("*").alias("inserted"),
            F.lit(0).cast("bigint").alias("updated"),
            F.lit(0).cast("bigint").alias("deleted"),
            F.count("*").alias("row_count"),
        )
    bcols = before.select(key, F.struct(*compare).alias("_b"))
    j = bcols.join(a, key, "full_outer")
    return j.agg(
        F.count_if(F.col("_b").isNull() & F.col("_a").isNotNull()).alias("inserted"),
        F.count_if(F.col("_b").isNotNull() & F.col("_a").isNotNull() & ~F.col("_a").eqNullSafe(F.col("_b"))).alias(
            "updated"
        ),
        F.count_if(F.col("_b").isNotNull() & F.col("_a").isNull()).alias("deleted"),
        F.count_if(F.col("_a").isNotNull()).alias("row_count"),
    )


def change_log_entries(source: DataFrame, key: str, batch_id: int, erase: Column | None,
                       payload: Sequence[str], committed_at: Column | None = None) -> DataFrame:
    """Change-log rows of one merge: an upsert per kept source row (its
    ``payload`` columns), a delete per erased key, and when the merge was committed."""
    erase_flag = F.coalesce(erase, F.lit(False)) if erase is not None else F.lit(False)
    return source.select(
        F.col(key),
        F.lit(batch_id).alias("batch_id"),
        (F.lit(None) if committed_at is None else committed_at).cast("timestamp").alias("committed_at"),
        F.when(erase_flag, "delete").otherwise("upsert").alias("op"),
        F.struct(*[F.col(c) for c in payload]).alias("payload"),
    )


def state_as_of(log: DataFrame, key: str, batch_id: int | None) -> DataFrame:
    """Table contents after ``batch_id``, rebuilt from the change log: the last
    entry per key up to that batch, deletes dropped."""
    last = (
        log.filter(F.col("batch_id") <= F.lit(batch_id))
        .groupBy(key)
        .agg(F.max_by(F.struct("op", "payload"), F.col("batch_id")).alias("_last"))
    )
    return last.filter(F.col("_last.op") == "upsert").select(key, "_last.payload.*")


def state_at_time(log: DataFrame, key: str, at: dt.datetime) -> DataFrame:
    """Table contents at the moment ``at``, with ``committed_at`` of the merge that made them:
    the highest batch committed at or before it. Before the first commit there are no rows."""
    seen = log.filter(F.col("committed_at") <= F.lit(at)).agg(F.max(F.struct("batch_id", "committed_at")).alias("last"))
    last = seen.first()["last"]  # one small row
    batch_id, committed_at = (last["batch_id"], last["committed_at"]) if last else (None, None)
    return state_as_of(log, key, batch_id).withColumn("committed_at", F.lit(committed_at).cast("timestamp"))


def erase_keys(table: DataFrame, keys: DataFrame, key: str, path: str) -> DataFrame:
    """Write ``table`` to ``path`` without the rows of ``keys``, and count what went.

    One row: rows_before, rows_removed, rows_after, keys_removed. Rows without a key stay, and so do
    repeated rows. ``path`` must not be where the table is read from. A key with very many
    rows is counted in every task first."""
    asked = keys.select(key).where(F.col(key).isNotNull()).distinct()
    table.join(asked, key, "left_anti").select(*table.columns).write.mode("overwrite").parquet(path)
    gone = table.join(asked, key, "left_semi").groupBy(key).agg(F.count("*").alias("n"))
    gone = gone.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_removed"), F.count("*").alias("keys_removed"))
    left = table.sparkSession.read.parquet(path).agg(F.count("*").alias("rows_after"))
    return left.crossJoin(gone).select(  # one row each
        (F.col("rows_after") + F.col("rows_removed")).alias("rows_before"), "rows_removed", "rows_after",
        "keys_removed")


def append_newer(target_max: object, batch: DataFrame, ts: str) -> DataFrame:
    """Rows of the batch strictly newer than the target's high-water mark
    (``None`` for an empty or absent target: take everything). The mark is a
    literal, so the filter reaches the scan."""
    if target_max is None:
        return batch
    return batch.filter(F.col(ts) > F.lit(target_max))


def evolve_union(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Append with additive schema evolution: new columns are added, existing
    rows read NULL there and are not backfilled."""
    return existing.unionByName(batch, allowMissingColumns=True)


def apply_corrections(
    target: DataFrame,
    patch: DataFrame,
    key: str,
    columns: Sequence[str],
    stamp_column: str,
    stamp: Column,
    delete_when: Column | None = None,
) -> DataFrame:
    """Overwrite ``columns`` from a keyed patch table and stamp the update
    time on patched rows; then delete rows matching ``delete_when``
    (NULL-safe: a NULL predicate keeps the row)."""
    p = patch.select(key, *[F.col(c).alias(f"_p_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    j = target.join(p, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = j.select(
        *[
            F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c)
            if c in columns
            else (F.when(hit, stamp).otherwise(F.col(c)).alias(c) if c == stamp_column else F.col(c))
            for c in target.columns
        ]
    )
    if delete_when is not None:
        out = out.filter(~F.coalesce(delete_when, F.lit(False)))
    return out

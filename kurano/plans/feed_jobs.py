"""The landed order feed: typed load, incremental append, merged customer
summary with erasure, versioned reads and scoring of the appended orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kurano.operators import history, marts, monitors
from kurano.plans.history_jobs import batch_ids
from kurano.plans.shop import DEFAULT_AS_OF_TS, Shop
from kurano.session import cut_lineage, work_area
from kurano.sources import partitioned
from kurano.sources.landed import TYPED_COLUMNS, classify_landed, kept_rows, quarantined_rows
from kurano.sources.tables import distinct_by_key, table_exists

SUMMARY_COLUMNS = ["customer_id", "customer_name", "order_count", "total_amount", "first_order_at",
                   "last_order_at", "merged_batch"]
APPEND_COLUMNS = [c for c in TYPED_COLUMNS if c != "loaded_at"]
DEFAULT_VERSION = 3
DEFAULT_MOMENT = dt.datetime(2025, 12, 15, tzinfo=dt.timezone.utc)


# Schema of the appended orders table after every column has arrived; files
# written before a column existed read NULL there.
ORDERS_TABLE_SCHEMA = StructType([
    StructField("order_id", LongType()), StructField("customer_id", LongType()),
    StructField("ordered_at", TimestampType()), StructField("store_id", StringType()),
    StructField("subtotal", LongType()), StructField("tax_paid", LongType()), StructField("order_total", LongType()),
    StructField("coupon_discount", LongType()), StructField("load_batch", IntegerType()),
    StructField("order_day", DateType()),
])


class Feed:
    """One run of the feed jobs in its own folder of the shared area."""

    def __init__(self, spark: SparkSession, tables_dir: str, area: str | None = None):
        self.spark = spark
        self.shop = Shop(spark, tables_dir)
        self.area = area or work_area(spark, "order-feed")
        self._typed = None
        self._applied: dict[int, object] | None = None
        self._coupon_batches: set[int] | None = None

    # -- typed load ----------------------------------------------------------
    def load(self) -> DataFrame:
        """Write the typed table and the quarantine; return the typed table."""
        if self._typed is None:
            # Typing, validation and the choice among versions run once; the
            # typed table and the quarantine are two filters of that result.
            raw = self.shop.landed()
            classify_landed(raw).write.mode("overwrite").parquet(f"{self.area}/landed_classified")
            classified = self.spark.read.parquet(f"{self.area}/landed_classified")
            kept_rows(classified).write.mode("overwrite").parquet(f"{self.area}/orders_typed")
            quarantined_rows(classified, list(raw.columns)).write.mode("overwrite").parquet(f"{self.area}/quarantine")
            self._typed = self.spark.read.parquet(f"{self.area}/orders_typed")
        return self._typed

    # -- incremental append ------------------------------------------------------
    @property
    def orders_path(self) -> str:
        return f"{self.area}/orders"

    @property
    def applied_path(self) -> str:
        return f"{self.area}/orders_applied"

    def applied(self) -> dict[int, object]:
        """Applied batch ids with the table's high-water mark after each.

        The mark is kept beside the table, so a run never scans the whole
        table to find it."""
        if self._applied is None:
            self._applied = {}
            if table_exists(self.spark, self.applied_path):
                self._applied = {r["batch_id"]: r["high_water"]
                                 for r in self.spark.read.parquet(self.applied_path).collect()}
        return dict(self._applied)

    def coupon_batches(self) -> set[int]:
        """Batches whose files carry the coupon column (one small aggregate)."""
        if self._coupon_batches is None:
            rows = self.shop.landed().groupBy("load_batch").agg(F.count("coupon_discount").alias("n")).collect()
            self._coupon_batches = {r["load_batch"] for r in rows if r["n"] > 0}
        return self._coupon_batches

    def append_batch(self, b: int) -> None:
        """Append batch ``b``: everything on a first run, else only orders
        strictly newer than the table's latest ``ordered_at``. A new column
        (the coupon) is added without backfilling older rows. Re-applying a
        recorded batch appends nothing, and a batch that was interrupted before
        it was recorded appends only what is still missing."""
        applied = self.applied()
        if b in applied:
            return
        marks = [m for m in applied.values() if m is not None]
        high_water = max(marks) if marks else None
        has_coupon = b in self.coupon_batches()
        cols = [c for c in APPEND_COLUMNS if has_coupon or c != "coupon_discount"]
        rows = self.load().filter(F.col("load_batch") == b).select(*cols)
        new = history.append_newer(high_water, rows, "ordered_at")
        begun = f"{self.area}/orders_begun/batch_{b}"
        if not table_exists(self.spark, begun):
            self.spark.range(0).write.parquet(begun)
        elif table_exists(self.spark, self.orders_path):
            there = self.orders_table().filter(F.col("load_batch") == b).select("order_id")
            new = new.join(there, "order_id", "left_anti").select(*new.columns)
        partitioned.write_by_day(new, self.orders_path, "ordered_at", mode="append")
        newest = rows.agg(F.max("ordered_at")).first()[0]
        mark = max([m for m in [high_water, newest] if m is not None], default=None)
        self.spark.createDataFrame([(b, mark)], "batch_id int, high_water timestamp").write.mode("append").parquet(
            self.applied_path)
        self._applied[b] = mark

    def orders_table(self) -> DataFrame:
        return self.spark.read.schema(ORDERS_TABLE_SCHEMA).parquet(self.orders_path)

    def append_all(self) -> DataFrame:
        """Append every batch not yet recorded; without any, the feed is not typed again."""
        for b in batch_ids(self.shop.landed(), "load_batch"):
            self.append_batch(b)
        return self.orders_table()

    # -- repair --------------------------------------------------------------------
    def backfill(self) -> DataFrame:
        """Add the valid orders that the newest-only rule left out, and report each day that
        gains any: orders before, added and after, and the amount added.

        Missing rows go into their day folders as new files; no existing file is touched. They are
        fixed before the write, so the report describes this run. After a crash a
        rerun adds only what is still missing, and a second run adds nothing."""
        table = self.orders_table()
        day = F.to_date("ordered_at").alias("order_day")
        missing = self.load().select(*APPEND_COLUMNS).join(table.select("order_id"), "order_id", "left_anti")
        missing = cut_lineage(missing)
        added = missing.groupBy(day).agg(F.count("*").alias("orders_added"), F.sum("order_total").alias("amount_added"))
        # only the folders of days that gain something are read
        held = table.join(added.select("order_day"), "order_day", "left_semi").groupBy("order_day").agg(
            F.count("*").alias("held"))
        before = F.coalesce("held", F.lit(0).cast("bigint"))
        report = cut_lineage(added.join(held, "order_day", "left").select(
            "order_day", before.alias("orders_before"), "orders_added",
            (before + F.col("orders_added")).alias("orders_after"), "amount_added"))
        if not missing.isEmpty():
            partitioned.write_by_day(missing, self.orders_path, "ordered_at", mode="append")
        return report

    # -- merged customer summary -------------------------------------------------
    def commit_times(self) -> dict[int, dt.datetime]:
        """When the last input of each batch arrived: its merge is committed then."""
        landed = self.shop.landed().select(
            F.col("load_batch").alias("batch_id"), F.timestamp_millis("loaded_at_ms").alias("t"))
        extracts = self.shop.batches().select("batch_id", F.col("extracted_at").alias("t"))
        rows = landed.unionByName(extracts).groupBy("batch_id").agg(F.unix_micros(F.max("t")).alias("t")).collect()
        start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return {r["batch_id"]: start + dt.timedelta(microseconds=r["t"]) for r in rows if r["t"] is not None}

    def merge_all(self) -> list[str]:
        """Apply each customer extract in order, merging the per-customer
        order summary as of that batch; write every version and a change log.
        Versions that an earlier run completed are kept, and merging goes on from the last.
        Returns the version paths in batch order."""
        self.append_all()
        # The table is append-only and every row carries its load batch, so its
        # state after run b is the rows with load_batch <= b. One scan builds
        # per-customer partials per batch; each run folds the partials up to b.
        partial_path = f"{self.area}/orders_partials"
        self.orders_table().groupBy("customer_id", "load_batch").agg(
            F.count("*").alias("n"), F.sum("order_total").alias("s"), F.min("ordered_at").alias("lo"),
            F.max("ordered_at").alias("hi")).write.mode("overwrite").parquet(partial_path)
        partials = self.spark.read.parquet(partial_path)
        batches = self.shop.batches()
        committed = self.commit_times()
        target, paths = None, []
        for b in batch_ids(batches):
            path = f"{self.area}/customer_orders/version={b}"
            if table_exists(self.spark, f"{path}/_SUCCESS"):
                target = self.spark.read.parquet(path)
                paths.append(path)
                continue
            src = distinct_by_key(batches.filter(F.col("batch_id") == b), ["batch_id", "customer_id"])
            summary = partials.filter(F.col("load_batch") <= b).groupBy("customer_id").agg(
                F.sum("n").alias("order_count"), F.sum("s").alias("total_amount"),
                F.min("lo").alias("first_order_at"), F.max("hi").alias("last_order_at"))
            source = src.select("customer_id", "customer_name", "gdpr_deleted").join(summary, "customer_id", "left")
            source = source.select(
                "customer_id", "customer_name", F.coalesce("order_count", F.lit(0).cast("bigint")).alias(
                    "order_count"), F.coalesce("total_amount", F.lit(0).cast("bigint")).alias("total_amount"),
                "first_order_at", "last_order_at", F.lit(b).alias("merged_batch"), "gdpr_deleted")
            erase = F.col("gdpr_deleted")
            log = history.change_log_entries(source, "customer_id", b, erase,
                                             [c for c in SUMMARY_COLUMNS if c != "customer_id"],
                                             F.lit(committed.get(b)))
            log.write.mode("overwrite").parquet(f"{self.area}/customer_orders_log/batch_id={b}")
            nxt = history.merge_upsert(target, source, "customer_id", erase)
            nxt.select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(path)
            target = self.spark.read.parquet(path)
            paths.append(path)
        return paths


def landed_orders_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated, de-duplicated orders of the landed feed."""
    return Feed(spark, tables_dir).load().select(*TYPED_COLUMNS)


def orders_incremental_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table built batch by batch, appending only orders newer than its latest."""
    return Feed(spark, tables_dir).append_all().select(*APPEND_COLUMNS)


def customer_orders_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer order summary merged batch by batch, with erasure on request."""
    feed = Feed(spark, tables_dir)
    return spark.read.parquet(feed.merge_all()[-1])


def state_as_of(spark: SparkSession, tables_dir: str, batch: int = DEFAULT_VERSION) -> DataFrame:
    """The merged summary as it stood after ``batch``, rebuilt from the change log."""
    feed = Feed(spark, tables_dir)
    feed.merge_all()
    log = spark.read.parquet(f"{feed.area}/customer_orders_log")
    return history.state_as_of(log, "customer_id", batch).select(*SUMMARY_COLUMNS)


def state_at_time(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_MOMENT) -> DataFrame:
    """The merged summary as it stood at a moment, by the commit times in the change log."""
    feed = Feed(spark, tables_dir)
    feed.merge_all()
    log = spark.read.parquet(f"{feed.area}/customer_orders_log")
    return history.state_at_time(log, "customer_id", at).select(*SUMMARY_COLUMNS, "committed_at")


def late_orders_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day gains when late orders are added to the appended orders table."""
    feed = Feed(spark, tables_dir)
    feed.append_all()
    return feed.backfill()


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated and deleted customers of each merge batch."""
    feed = Feed(spark, tables_dir)
    paths = feed.merge_all()
    parts, before = [], None
    for b, path in enumerate(paths, start=1):
        after = spark.read.parquet(path)
        parts.append(history.change_counts(before, after, "customer_id", ["merged_batch"]).select(
            F.lit(b).alias("batch_id"), "inserted", "updated", "deleted", "row_count"))
        before = after
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_rfm_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintiles of the customers of the appended orders."""
    orders = Feed(spark, tables_dir).append_all()
    return marts.rfm_quintiles(orders)


def orders_day_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders written in one folder per UTC day, profiled per day."""
    feed = Feed(spark, tables_dir)
    path = f"{feed.area}/orders_by_day"
    partitioned.write_by_day(feed.load().select(*TYPED_COLUMNS), path, "ordered_at")
    written = spark.read.parquet(path)
    return partitioned.partition_profile(written, "ordered_at", "order_total")


def schema_drift(spark: SparkSession, tables_dir: str, baseline_batch: int = 3, current_batch: int = 4) -> DataFrame:
    """Columns added, removed or retyped between the typed rows of two batches;
    a column that is entirely NULL in a batch counts as absent there."""
    typed = Feed(spark, tables_dir).load().select(*TYPED_COLUMNS)

    def present_schema(b: int) -> DataFrame:
        rows = typed.filter(F.col("load_batch") == b)
        raw = Shop(spark, tables_dir).landed().filter(F.col("load_batch") == b)
        absent = [] if raw.filter(F.col("coupon_discount").isNotNull()).limit(1).count() else ["coupon_discount"]
        pairs = monitors.schema_of(rows, absent)
        return spark.createDataFrame(pairs, "column_name string, data_type string")

    return monitors.schema_drift(present_schema(baseline_batch), present_schema(current_batch))


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flip negative list prices back from a patch table, stamp the update
    time, and delete products without a name."""
    products = Shop(spark, tables_dir).products()
    patch = products.filter(F.col("unit_price") < 0).select("product_id", (-F.col("unit_price")).alias("unit_price"))
    out = history.apply_corrections(
        products.select("product_id", "product_name", "unit_price", "cost", "updated_at"), patch, "product_id",
        ["unit_price"], "updated_at", F.lit(DEFAULT_AS_OF_TS).cast("timestamp"),
        delete_when=F.btrim(F.col("product_name"), F.lit(" ")) == "")
    return out


# Reference SQL (DuckDB, tables as views under their names). W is the ASCII
# white space trimmed from landed text; RE the accepted ISO instant.

_W = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_RE = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,9}))?(Z|([+-])([0-9]{2}):([0-9]{2}))?$'"

LANDED_ORDERS_LOAD_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM landed_orders),
t AS (
  SELECT *, trim(id, {_W}) AS t_id, trim(customer, {_W}) AS t_c, trim(ordered_at, {_W}) AS t_at,
         trim(subtotal, {_W}) AS t_s, trim(tax_paid, {_W}) AS t_x, trim(order_total, {_W}) AS t_o,
         trim(coupon_discount, {_W}) AS t_cp
  FROM raw),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_id, '[0-9]+') THEN try_cast(t_id AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(t_c, '[0-9]+') THEN try_cast(t_c AS BIGINT) END AS customer_id,
    CASE WHEN regexp_matches(t_at, {_RE}) THEN
      try_strptime(regexp_extract(t_at, {_RE}, 1) || ' ' || regexp_extract(t_at, {_RE}, 2), '%Y-%m-%d %H:%M:%S')
      + to_microseconds(CASE WHEN regexp_extract(t_at, {_RE}, 4) = '' THEN 0
                             ELSE CAST(substr(rpad(regexp_extract(t_at, {_RE}, 4), 6, '0'), 1, 6) AS BIGINT) END)
      - to_seconds(CASE WHEN regexp_extract(t_at, {_RE}, 6) = '' THEN 0
                        ELSE (CASE WHEN regexp_extract(t_at, {_RE}, 6) = '-' THEN -1 ELSE 1 END)
                             * (CAST(regexp_extract(t_at, {_RE}, 7) AS BIGINT) * 3600
                                + CAST(regexp_extract(t_at, {_RE}, 8) AS BIGINT) * 60) END)
    END AS ts,
    CASE WHEN regexp_full_match(t_s, '[+-]?[0-9]+') THEN try_cast(t_s AS BIGINT) END AS v_s,
    CASE WHEN regexp_full_match(t_x, '[+-]?[0-9]+') THEN try_cast(t_x AS BIGINT) END AS v_x,
    CASE WHEN regexp_full_match(t_o, '[+-]?[0-9]+') THEN try_cast(t_o AS BIGINT) END AS v_o,
    CASE WHEN regexp_full_match(t_cp, '[0-9]+') THEN try_cast(t_cp AS BIGINT) END AS v_cp,
    coupon_discount IS NULL OR t_cp = '' OR regexp_full_match(t_cp, '[0-9]+') AS cp_ok
  FROM t),
v AS (
  SELECT * FROM p
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND ts IS NOT NULL AND v_s IS NOT NULL
    AND v_x IS NOT NULL AND v_o IS NOT NULL AND cp_ok
    AND NOT coalesce(regexp_full_match(t_cp, '[0-9]+') AND v_cp IS NULL, false)),
w AS (SELECT *, max(loaded_at_ms) OVER (PARTITION BY order_id) AS mx FROM v),
x AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM w WHERE loaded_at_ms = mx)
SELECT order_id, customer_id, ts AS ordered_at, store_id, v_s AS subtotal, v_x AS tax_paid, v_o AS order_total,
       v_cp AS coupon_discount, load_batch, make_timestamp(loaded_at_ms * 1000) AS loaded_at
FROM x WHERE n = 1
"""

ORDERS_INCREMENTAL_APPEND_SQL = f"""
WITH v AS ({LANDED_ORDERS_LOAD_SQL}),
a1 AS (SELECT * FROM v WHERE load_batch = 1),
h1 AS (SELECT max(ordered_at) AS h FROM a1),
a2 AS (SELECT v.* FROM v, h1 WHERE load_batch = 2 AND (h1.h IS NULL OR ordered_at > h1.h)),
h2 AS (SELECT greatest((SELECT h FROM h1), (SELECT max(ordered_at) FROM a2)) AS h),
a3 AS (SELECT v.* FROM v, h2 WHERE load_batch = 3 AND (h2.h IS NULL OR ordered_at > h2.h)),
h3 AS (SELECT greatest((SELECT h FROM h2), (SELECT max(ordered_at) FROM a3)) AS h),
a4 AS (SELECT v.* FROM v, h3 WHERE load_batch = 4 AND (h3.h IS NULL OR ordered_at > h3.h))
SELECT order_id, customer_id, ordered_at, store_id, subtotal, tax_paid, order_total, coupon_discount, load_batch
FROM (SELECT * FROM a1 UNION ALL SELECT * FROM a2 UNION ALL SELECT * FROM a3 UNION ALL SELECT * FROM a4)
"""

CUSTOMER_RFM_QUINTILES_SQL = f"""
WITH o AS ({ORDERS_INCREMENTAL_APPEND_SQL}),
c AS (SELECT customer_id,
             CAST(date_diff('day', CAST(max(ordered_at) AS DATE), (SELECT CAST(max(ordered_at) AS DATE) FROM o))
                  AS INTEGER) AS recency,
             count(*) AS frequency, sum(order_total) AS monetary
      FROM o GROUP BY customer_id)
SELECT customer_id, recency, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM c
"""

ORDERS_DAY_PARTITIONED_WRITE_SQL = f"""
SELECT CAST(ordered_at AS DATE) AS order_day, count(*) AS row_count, min(ordered_at) AS min_ordered_at,
       max(ordered_at) AS max_ordered_at, sum(order_total) AS order_total_sum
FROM ({LANDED_ORDERS_LOAD_SQL}) GROUP BY 1
"""

APPLY_CORRECTIONS_SQL = """
SELECT product_id, product_name, CASE WHEN unit_price < 0 THEN -unit_price ELSE unit_price END AS unit_price, cost,
       CASE WHEN unit_price < 0 THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM catalog_products WHERE product_name IS NULL OR trim(product_name, ' ') <> ''
"""


def _merge_source(b: int) -> str:
    return f"""
  SELECT s.customer_id, s.customer_name, coalesce(a.n, 0) AS order_count, coalesce(a.t, 0) AS total_amount,
         a.lo AS first_order_at, a.hi AS last_order_at, {b} AS merged_batch, s.gdpr_deleted
  FROM (SELECT DISTINCT * FROM shopper_batches WHERE batch_id = {b}) s
  LEFT JOIN (SELECT customer_id, count(*) AS n, sum(order_total) AS t, min(ordered_at) AS lo,
                    max(ordered_at) AS hi FROM appended WHERE load_batch <= {b} GROUP BY customer_id) a
  USING (customer_id)
"""


def _merge_step(prev: str, src: str) -> str:
    cols = "customer_id, customer_name, order_count, total_amount, first_order_at, last_order_at, merged_batch"
    return f"""
  SELECT {cols} FROM {prev} WHERE customer_id NOT IN (SELECT customer_id FROM {src})
  UNION ALL SELECT {cols} FROM {src} WHERE NOT coalesce(gdpr_deleted, false)
"""


_MERGE_CHAIN = f"""
appended AS ({ORDERS_INCREMENTAL_APPEND_SQL}),
src1 AS ({_merge_source(1)}), src2 AS ({_merge_source(2)}), src3 AS ({_merge_source(3)}),
src4 AS ({_merge_source(4)}),
t1 AS (SELECT * EXCLUDE (gdpr_deleted) FROM src1 WHERE NOT coalesce(gdpr_deleted, false)),
t2 AS ({_merge_step("t1", "src2")}), t3 AS ({_merge_step("t2", "src3")}), t4 AS ({_merge_step("t3", "src4")})
"""

CUSTOMER_ORDERS_MERGE_SQL = f"WITH {_MERGE_CHAIN} SELECT * FROM t4"

STATE_AS_OF_SQL = f"WITH {_MERGE_CHAIN} SELECT * FROM t{DEFAULT_VERSION}"


def _committed(b: int) -> str:
    return f"""greatest(
    (SELECT make_timestamp(max(loaded_at_ms) * 1000) FROM landed_orders WHERE load_batch = {b}),
    (SELECT max(timezone('UTC', extracted_at)) FROM shopper_batches WHERE batch_id = {b}))"""


STATE_AT_TIME_SQL = f"""
WITH {_MERGE_CHAIN},
commits AS ({" UNION ALL ".join(f"SELECT {b} AS batch_id, {_committed(b)} AS committed_at" for b in range(1, 5))}),
last AS (SELECT * FROM commits WHERE committed_at <= TIMESTAMP '2025-12-15 00:00:00' ORDER BY batch_id DESC LIMIT 1),
versions AS ({" UNION ALL ".join(f"SELECT *, {b} AS version FROM t{b}" for b in range(1, 5))})
SELECT v.* EXCLUDE (version), l.committed_at FROM versions v JOIN last l ON v.version = l.batch_id
"""

LATE_ORDERS_BACKFILL_SQL = f"""
WITH feed AS ({LANDED_ORDERS_LOAD_SQL}), held AS ({ORDERS_INCREMENTAL_APPEND_SQL}),
added AS (SELECT CAST(ordered_at AS DATE) AS order_day, count(*) AS orders_added, sum(order_total) AS amount_added
          FROM feed WHERE order_id NOT IN (SELECT order_id FROM held) GROUP BY 1),
before AS (SELECT CAST(ordered_at AS DATE) AS order_day, count(*) AS n FROM held GROUP BY 1)
SELECT order_day, coalesce(n, 0) AS orders_before, orders_added, coalesce(n, 0) + orders_added AS orders_after,
       amount_added
FROM added LEFT JOIN before USING (order_day)
"""


def _changes(b: int) -> str:
    after = f"t{b}"
    if b == 1:
        return f"SELECT 1 AS batch_id, count(*) AS inserted, 0 AS updated, 0 AS deleted, count(*) AS row_count FROM t1"
    before = f"t{b - 1}"
    same = ("a.customer_name IS NOT DISTINCT FROM p.customer_name AND a.order_count IS NOT DISTINCT FROM p.order_count"
            " AND a.total_amount IS NOT DISTINCT FROM p.total_amount"
            " AND a.first_order_at IS NOT DISTINCT FROM p.first_order_at"
            " AND a.last_order_at IS NOT DISTINCT FROM p.last_order_at")
    return f"""
  SELECT {b} AS batch_id,
         count(*) FILTER (WHERE p.customer_id IS NULL) AS inserted,
         count(*) FILTER (WHERE p.customer_id IS NOT NULL AND a.customer_id IS NOT NULL AND NOT ({same})) AS updated,
         count(*) FILTER (WHERE a.customer_id IS NULL) AS deleted,
         count(*) FILTER (WHERE a.customer_id IS NOT NULL) AS row_count
  FROM {before} p FULL OUTER JOIN {after} a USING (customer_id)
"""


CHANGE_HISTORY_SQL = f"""
WITH {_MERGE_CHAIN}
{_changes(1)} UNION ALL {_changes(2)} UNION ALL {_changes(3)} UNION ALL {_changes(4)}
"""

SCHEMA_DRIFT_SQL = """
SELECT 'coupon_discount' AS column_name, 'added' AS change, CAST(NULL AS VARCHAR) AS baseline_type,
       'bigint' AS current_type
WHERE (SELECT count(coupon_discount) FROM landed_orders WHERE load_batch = 3) = 0
  AND (SELECT count(coupon_discount) FROM landed_orders WHERE load_batch = 4) > 0
"""

"""Type-2 history of customers and products from their full extracts, written after each
batch, and erasure of customers from every table that knows them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.operators import history
from kurano.plans.shop import Shop
from kurano.session import work_area
from kurano.sources.tables import distinct_by_key, table_exists

TRACKED = ["customer_name", "email", "phone", "status", "registration_date"]
HISTORY_COLUMNS = ["version_key", "customer_id", *TRACKED, "valid_from", "valid_to", "is_current"]
PRODUCT_TRACKED = ["product_name", "category_id", "supplier_id", "unit_price", "cost", "status"]


def batch_ids(batches: DataFrame, column: str = "batch_id") -> list[int]:
    """The (few) batch ids, in order; a driver loop over batches, not rows."""
    return sorted(r[0] for r in batches.select(column).distinct().collect())


def extract_times(batches: DataFrame) -> list[tuple[int, object]]:
    """(batch id, extraction time) of every extract in order: one small
    aggregate, collected once (a handful of rows, not data)."""
    rows = batches.groupBy("batch_id").agg(F.min("extracted_at").alias("t")).orderBy("batch_id").collect()
    return [(r["batch_id"], r["t"]) for r in rows]


def apply_extracts(spark: SparkSession, batches: DataFrame, out_dir: str, key: str = "customer_id",
                   tracked: Sequence[str] = TRACKED, present: Column | None = None) -> DataFrame:
    """Apply each extract in order and write the history after each one to
    ``out_dir/batch=<n>``; the next batch reads the written table, so lineage
    stays one batch long and a lost executor costs at most one batch.

    Extracts whose history is already there in full are not applied again: a later run in the same
    folder reads only new ones. Rows that are not ``present`` count as missing from their extract."""
    columns = ["version_key", key, *tracked, "valid_from", "valid_to", "is_current"]
    state = None
    for b, extracted in extract_times(batches):
        path = f"{out_dir}/batch={b}"
        if not table_exists(spark, f"{path}/_SUCCESS"):
            rows = batches.filter(F.col("batch_id") == b)
            batch = distinct_by_key(rows if present is None else rows.filter(present), ["batch_id", key])
            nxt = history.scd2_apply(state, batch, F.lit(extracted).cast("timestamp"), key, tracked)
            nxt.select(*columns).write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
    return state.select(*columns)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of customer attributes after the last extract."""
    shop = Shop(spark, tables_dir)
    return apply_extracts(spark, shop.batches(), work_area(spark, "customer-history"))


def customer_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer history with every extract delivered twice. Raises an error
    if a second delivery changes the written table."""
    batches, area, state = Shop(spark, tables_dir).batches(), work_area(spark, "customer-replay"), None
    for b, extracted in extract_times(batches):
        batch = distinct_by_key(batches.filter(F.col("batch_id") == b), ["batch_id", "customer_id"])
        for delivery in (1, 2):
            nxt = history.scd2_apply(state, batch, F.lit(extracted).cast("timestamp"), "customer_id", TRACKED)
            path = f"{area}/batch={b}/delivery={delivery}"
            nxt.select(*HISTORY_COLUMNS).write.parquet(path)
            written = spark.read.parquet(path)
            if delivery == 2 and not written.exceptAll(state).union(state.exceptAll(written)).isEmpty():
                raise RuntimeError(f"the second delivery of extract {b} changed the history")
            state = written
    return state


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of product attributes after the last catalog extract. Products without a
    name or a positive price count as absent."""
    named = F.btrim(F.col("product_name"), F.lit(" ")) != ""
    return apply_extracts(spark, Shop(spark, tables_dir).table("product_batches"), work_area(spark, "product-history"),
                          "product_id", PRODUCT_TRACKED, named & (F.col("unit_price") > 0))


def customer_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove customers who asked for it from every table with personal details, kept history
    included; one row of counts for each cleaned table."""
    shop, area = Shop(spark, tables_dir), work_area(spark, "erased")
    tables = {"shoppers": shop.shoppers(), "shopper_addresses": shop.addresses(), "shopper_batches": shop.batches(),
              "customer_history": customer_history(spark, tables_dir)}
    return erase_customers(tables, shop.batches().where("gdpr_deleted"), area)


def erase_customers(tables: dict[str, DataFrame], asked: DataFrame, out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<name>`` without the customers in ``asked``, and count."""
    report = [history.erase_keys(table, asked, "customer_id", f"{out_dir}/{name}").select(
        F.lit(name).alias("table_name"), "rows_before", "rows_removed", "rows_after",
        F.col("keys_removed").alias("customers_removed")) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, report)


def current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each customer under business column names."""
    h = customer_history(spark, tables_dir)
    return history.current_versions(h).select(
        F.col("version_key").alias("customer_key"), "customer_id", "customer_name", "email", "status", "valid_from")


# Reference SQL (DuckDB, tables as views under their names). The history
# after extract k is built from the state after k - 1 by the same rules; the
# four monthly extracts are chained explicitly.

_OPEN_END = "TIMESTAMP '9999-12-31 00:00:00'"

_CUSTOMER_COLUMNS = "customer_id, customer_name, email, phone, status, registration_date"
_PRODUCT_COLUMNS = "product_id, product_name, category_id, supplier_id, unit_price, cost, status"


def _first_state(columns: str) -> str:
    return f"SELECT {columns}, timezone('UTC', updated_at) AS valid_from, {_OPEN_END} AS valid_to FROM b1"


def _next_state(prev: str, batch: str, extracted: str, columns: str = _CUSTOMER_COLUMNS) -> str:
    key = columns.split(",")[0]
    o, b = (", ".join(f"{side}.{c.strip()}" for c in columns.split(",")) for side in "ob")
    return f"""
  SELECT {columns}, valid_from, valid_to
  FROM {prev} WHERE valid_to <> {_OPEN_END}
  UNION ALL
  SELECT {o}, o.valid_from,
         CASE WHEN b.{key} IS NULL THEN {extracted}
              WHEN timezone('UTC', b.updated_at) > o.valid_from THEN timezone('UTC', b.updated_at)
              ELSE o.valid_to END
  FROM (SELECT * FROM {prev} WHERE valid_to = {_OPEN_END}) o LEFT JOIN {batch} b USING ({key})
  UNION ALL
  SELECT {b},
         CASE WHEN o.{key} IS NOT NULL THEN timezone('UTC', b.updated_at)
              WHEN b.{key} IN (SELECT {key} FROM {prev})
                THEN greatest(timezone('UTC', b.updated_at), {extracted})
              ELSE timezone('UTC', b.updated_at) END,
         {_OPEN_END}
  FROM {batch} b LEFT JOIN (SELECT * FROM {prev} WHERE valid_to = {_OPEN_END}) o USING ({key})
  WHERE o.{key} IS NULL OR timezone('UTC', b.updated_at) > o.valid_from
"""


def _extracted(k: int, table: str = "shopper_batches") -> str:
    return f"(SELECT timezone('UTC', min(extracted_at)) FROM {table} WHERE batch_id = {k})"


HISTORY_STATE_SQL = f"""
WITH b1 AS (SELECT DISTINCT * FROM shopper_batches WHERE batch_id = 1),
b2 AS (SELECT DISTINCT * FROM shopper_batches WHERE batch_id = 2),
b3 AS (SELECT DISTINCT * FROM shopper_batches WHERE batch_id = 3),
b4 AS (SELECT DISTINCT * FROM shopper_batches WHERE batch_id = 4),
s1 AS ({_first_state(_CUSTOMER_COLUMNS)}),
s2 AS ({_next_state("s1", "b2", _extracted(2))}),
s3 AS ({_next_state("s2", "b3", _extracted(3))}),
s4 AS ({_next_state("s3", "b4", _extracted(4))})
SELECT md5(CAST(customer_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS version_key,
       customer_id, customer_name, email, phone, status, registration_date, valid_from, valid_to,
       valid_to = {_OPEN_END} AS is_current
FROM s4
"""

CUSTOMER_HISTORY_SNAPSHOT_SQL = HISTORY_STATE_SQL


def _product_states(last: int) -> str:
    present = "trim(product_name, ' ') <> '' AND unit_price > 0"
    steps = [f"b{k} AS (SELECT DISTINCT * FROM product_batches WHERE batch_id = {k} AND {present})"
             for k in range(1, last + 1)]
    steps.append(f"s1 AS MATERIALIZED ({_first_state(_PRODUCT_COLUMNS)})")
    steps += [f"s{k} AS MATERIALIZED ({_next_state(f's{k - 1}', f'b{k}', _extracted(k, 'product_batches'), _PRODUCT_COLUMNS)})"
              for k in range(2, last + 1)]
    return ",\n".join(steps)


PRODUCT_HISTORY_SNAPSHOT_SQL = f"""
WITH {_product_states(12)}
SELECT md5(CAST(product_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS version_key,
       {_PRODUCT_COLUMNS}, valid_from, valid_to, valid_to = {_OPEN_END} AS is_current
FROM s12
"""

CUSTOMER_ERASURE_SQL = f"""
WITH asked AS (SELECT DISTINCT customer_id FROM shopper_batches WHERE gdpr_deleted),
rows AS (
  SELECT 'shoppers' AS table_name, customer_id FROM shoppers
  UNION ALL SELECT 'shopper_addresses', customer_id FROM shopper_addresses
  UNION ALL SELECT 'shopper_batches', customer_id FROM shopper_batches
  UNION ALL SELECT 'customer_history', customer_id FROM ({HISTORY_STATE_SQL}))
SELECT r.table_name, count(*) AS rows_before, count(a.customer_id) AS rows_removed,
       count(*) - count(a.customer_id) AS rows_after, count(DISTINCT a.customer_id) AS customers_removed
FROM rows r LEFT JOIN asked a USING (customer_id) GROUP BY 1
"""

CURRENT_CUSTOMERS_SQL = f"""
SELECT version_key AS customer_key, customer_id, customer_name, email, status, valid_from
FROM ({HISTORY_STATE_SQL}) WHERE is_current
"""

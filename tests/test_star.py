"""The history-based star checked against a plain-Python version of the
history rules and DuckDB SQL over that history."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import os
import tempfile

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from kurano.operators import dimensions
from kurano.plans import history_jobs, mart_jobs, star_jobs, warehouse_build
from tests.compare import rows_of, spark_rows

OPEN = dt.datetime(9999, 12, 31)
TRACKED = ["customer_name", "email", "phone", "status", "registration_date"]


def brute_history(batch_rows):
    """The history rules applied row by row in plain Python."""
    versions = []  # dicts
    open_by_key = {}
    known = set()
    for b in sorted({r["batch_id"] for r in batch_rows}):
        rows = {r["customer_id"]: r for r in batch_rows if r["batch_id"] == b}
        extracted = min(r["extracted_at"] for r in batch_rows if r["batch_id"] == b)
        for key, v in list(open_by_key.items()):
            if key not in rows:
                v["valid_to"] = extracted
                del open_by_key[key]
        for key, r in rows.items():
            v = open_by_key.get(key)
            start = None
            if v is not None:
                if r["updated_at"] > v["valid_from"]:
                    v["valid_to"] = r["updated_at"]
                    start = r["updated_at"]
            elif key in known:
                start = max(r["updated_at"], extracted)
            else:
                start = r["updated_at"]
            if start is not None:
                nv = {"customer_id": key, **{c: r[c] for c in TRACKED}, "valid_from": start, "valid_to": OPEN}
                versions.append(nv)
                open_by_key[key] = nv
                known.add(key)
    for v in versions:
        text = f"{v['customer_id']}|{v['valid_from'].strftime('%Y-%m-%d %H:%M:%S.%f')}"
        v["version_key"] = hashlib.md5(text.encode()).hexdigest()
        v["is_current"] = v["valid_to"] == OPEN
    return versions


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def test_history_equals_plain_rules(spark, sf001):
    raw = [r.asDict() for r in spark.read.parquet(f"{sf001}/shopper_batches.parquet").dropDuplicates(
        ["batch_id", "customer_id"]).collect()]
    for r in raw:
        r["updated_at"], r["extracted_at"] = _naive(r["updated_at"]), _naive(r["extracted_at"])
    want = brute_history(raw)
    cols = history_jobs.HISTORY_COLUMNS
    got = spark_rows(history_jobs.customer_history(spark, sf001).select(*cols))
    import pandas as pd

    assert got == rows_of(pd.DataFrame([[v[c] for c in cols] for v in want], columns=cols, dtype=object))


def _duck_with_versions(tables_dir, versions_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE VIEW versions AS SELECT * FROM read_parquet('{versions_dir}/*.parquet')")
    return con


ORDER_FACT_OVER_VERSIONS = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, order_status, subtotal, tax_amount, shipping_fee,
                  total_amount FROM shop_orders
           WHERE total_amount > 0 AND order_date >= DATE '2020-01-01' AND order_date < DATE '2030-12-31'),
l AS (SELECT order_id, count(*) AS n, sum(quantity) AS q, sum(line_total) AS t FROM order_lines
      WHERE quantity > 0 AND unit_price > 0 AND line_total = quantity * unit_price GROUP BY order_id),
p AS (SELECT order_id, sum(payment_amount) AS paid, bool_or(payment_status = 'completed') AS c,
             bool_or(payment_status = 'failed') AS f FROM order_payments
      WHERE NOT (payment_amount < 0 OR (payment_status = 'completed' AND payment_date IS NULL)) GROUP BY order_id),
s AS (SELECT order_id, count(*) AS n, max(actual_delivery_date) AS d, bool_or(shipment_status = 'delivered') AS dl,
             bool_or(shipment_status = 'returned') AS rt,
             bool_or(coalesce(actual_delivery_date > estimated_delivery_date, false)) AS dy
      FROM order_shipments WHERE NOT ((shipment_status = 'delivered' AND actual_delivery_date IS NULL)
                                      OR coalesce(shipped_date > actual_delivery_date, false)) GROUP BY order_id),
v AS (SELECT customer_id, version_key, CAST(timezone('UTC', valid_from) AS DATE) AS f,
             CAST(timezone('UTC', valid_to) AS DATE) AS t FROM versions)
SELECT o.order_id, o.customer_id, v.version_key AS customer_version_key,
       CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key, o.order_status, o.subtotal, o.tax_amount,
       o.shipping_fee, o.total_amount, coalesce(l.n, 0) AS line_count, coalesce(l.q, 0) AS total_quantity,
       CAST(coalesce(l.t, 0) AS DECIMAL(22,2)) AS line_sales, CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS payment_total,
       coalesce(p.f, false) AS has_failed_payment, coalesce(s.n, 0) AS shipment_count,
       coalesce(s.rt, false) AS has_returned_shipment, coalesce(s.dy, false) AS has_delayed_shipment,
       CASE WHEN coalesce(s.rt, false) THEN 'returned'
            WHEN coalesce(s.dl, false) AND coalesce(p.c, false) THEN 'completed'
            WHEN coalesce(s.dl, false) THEN 'delivered_without_payment'
            WHEN coalesce(p.c, false) THEN 'paid_not_shipped'
            WHEN coalesce(p.f, false) THEN 'payment_failed' ELSE 'pending' END AS fulfillment_status,
       CAST(date_diff('day', o.order_date, s.d) AS INTEGER) AS order_to_delivery_days
FROM o LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN s USING (order_id)
LEFT JOIN v ON v.customer_id = o.customer_id AND o.order_date >= v.f AND o.order_date < v.t
"""


def test_order_fact_over_the_history(spark, sf001):
    versions = history_jobs.customer_history(spark, sf001)
    vdir = tempfile.mkdtemp(prefix="versions-") + "/v"
    versions.write.parquet(vdir)
    star = star_jobs.Star(spark, sf001, versions=spark.read.parquet(vdir))
    got = star.order_fact_full().select(*star_jobs.ORDER_FACT_COLUMNS)
    con = _duck_with_versions(sf001, vdir)
    cur = con.execute(ORDER_FACT_OVER_VERSIONS)
    import pandas as pd

    want = pd.DataFrame(cur.fetchall(), columns=[d[0] for d in cur.description], dtype=object)
    assert list(want.columns) == got.columns
    assert spark_rows(got) == rows_of(want)
    # the point-in-time join keeps every order
    assert got.count() == len(want)


def test_lifecycle_ranks_equal_plain_windows(spark, sf001):
    df = mart_jobs.product_sales_lifecycle(spark, sf001).cache()
    chk = (df.withColumn("sr", F.row_number().over(Window.orderBy(F.desc("sales"), "product_id")))
           .withColumn("ur", F.row_number().over(Window.orderBy(F.desc("units_sold"), "product_id")))
           .withColumn("cr", F.row_number().over(Window.orderBy(F.desc("customer_count"), "product_id")))
           .withColumn("pr", F.percent_rank().over(Window.orderBy("sales")))
           .withColumn("pd", F.percent_rank().over(Window.orderBy(F.desc("sales")))))
    bad = chk.filter("sr != sales_rank or ur != units_rank or cr != customer_rank "
                     "or abs(pr - sales_percent_rank) > 1e-12 "
                     "or abc_class != case when pd <= 0.2 then 'A' when pd <= 0.5 then 'B' else 'C' end")
    assert bad.count() == 0


def test_lines_of_one_product_are_dealt_to_several_tasks(spark):
    lines = spark.range(200).selectExpr("id AS order_item_id", "id AS order_id", "1L AS product_id", "1 AS quantity",
                                        "2.0 AS line_total", "true AS is_valid_record")
    orders = spark.range(200).selectExpr("id AS order_id", "DATE'2024-01-01' AS order_date", "id AS customer_id",
                                         "'paid' AS order_status", "2.0 AS total_amount", "true AS is_valid_record")
    customers = spark.sql("SELECT 1L AS customer_id, 'x' AS region")
    products = spark.sql("SELECT 1L AS product_id, 'tea' AS category_name")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        star = dimensions.current_state_star(lines, orders, customers, products, products.select("product_id"))
        rows = star.select("category_name", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 200 and {r.category_name for r in rows} == {"tea"}
    assert len({r.task for r in rows}) > 3


def test_models_read_facts_that_are_written_once(spark, tiny, tmp_path):
    models = {name: df for name, _, df in warehouse_build.build_models(star_jobs.Star(spark, tiny), f"{tmp_path}/shared")}
    for name in ("fct_orders", "fct_order_items", "order_processing"):
        assert all(f"{tmp_path}/shared/" in path for path in models[name].inputFiles())

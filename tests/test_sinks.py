"""Publishing rules: the check suite's audit tables and results history, the
contract gate, and reruns of the typed load."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from kurano.operators import checks
from kurano.operators.checks import Contract
from kurano.plans import feed_jobs
from kurano.sinks import suite


def test_suite_publishes_then_raises(spark):
    # made-up rows: one NULL e-mail, one unknown status
    df = spark.createDataFrame([(1, None, "active"), (2, "b@x.jp", "closed"), (3, "c@x.jp", "active")],
                               "customer_id long, email string, status string")
    declared = [
        suite.Check("email_present", "t", lambda d: checks.check_not_null(d, "email"), df, "error"),
        suite.Check("status_known", "t", lambda d: checks.check_accepted_values(d, "status", ["active"]), df,
                    "warn"),
        suite.Check("status_known_tolerant", "t", lambda d: checks.check_accepted_values(d, "status", ["active"]),
                    df, "error", None, 1),
        suite.Check("scoped", "t", lambda d: checks.check_not_null(d, "email"), df, "error", "customer_id > 1"),
    ]
    area = tempfile.mkdtemp(prefix="suite-")
    with pytest.raises(suite.CheckSuiteFailed) as failed:
        suite.run_suite(spark, declared, area, run_id="r1")
    got = {r["check_name"]: (r["failures"], r["status"]) for r in failed.value.results.collect()}
    assert got == {"email_present": (1, "error"), "status_known": (1, "warn"), "status_known_tolerant": (1, "pass"),
                   "scoped": (0, "pass")}
    assert spark.read.parquet(f"{area}/audit/email_present").first()["row_id"] == 1
    assert spark.read.parquet(f"{area}/results").count() == 4
    relaxed = [c.with_threshold(5) for c in declared]
    suite.run_suite(spark, relaxed, area, run_id="r2")
    history = spark.read.parquet(f"{area}/results")
    assert history.count() == 8
    assert suite.latest_run_failures(history).count() == 0


def test_contract_gate_leaves_published_table(spark):
    path = tempfile.mkdtemp(prefix="published-") + "/t"
    contract = Contract(columns=[("id", "bigint"), ("amount", "bigint")], not_null=["id"], primary_key=["id"],
                        checks=["amount > 0"])
    good = spark.createDataFrame([(1, 5), (2, 7)], "id long, amount long")
    violations, published = suite.publish_if_valid(good, contract, path)
    assert published and violations.count() == 0
    bad = spark.createDataFrame([(1, 5), (1, -7)], "id long, amount long")
    violations, published = suite.publish_if_valid(bad, contract, path)
    assert not published and {r["violation"] for r in violations.collect()} == {"primary_key", "check"}
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, 5), (2, 7)]


def test_typed_load_rerun_changes_nothing(spark, tiny):
    area = tempfile.mkdtemp(prefix="feed-")
    first = feed_jobs.Feed(spark, tiny, area).load().select(*feed_jobs.TYPED_COLUMNS).collect()
    again = feed_jobs.Feed(spark, tiny, area).load().select(*feed_jobs.TYPED_COLUMNS).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    quarantine = spark.read.parquet(f"{area}/quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert "source_file" in quarantine.columns


def test_warehouse_build_publishes_every_model(spark, tiny):
    from kurano.plans import warehouse_build

    out = {r["model"]: r for r in warehouse_build.warehouse_build(spark, tiny).collect()}
    assert len(out) == 26
    assert out["fct_orders"]["row_count"] > 0 and out["dim_customers"]["row_count"] > 0
    published = spark.read.parquet(out["fct_orders"]["path"])
    assert published.groupBy("order_id").count().filter("count > 1").count() == 0

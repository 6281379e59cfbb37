"""Running a declared list of checks: audit tables, a results history, and
a failure raised after the results are published."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from kurano.operators.checks import Contract, enforce_contract


@dataclass(frozen=True)
class Check:
    """A declared check: ``run`` maps the (scoped) input to violating rows."""

    name: str
    table_name: str
    run: Callable[[DataFrame], DataFrame]
    input: DataFrame
    severity: str = "error"
    where: str | None = None
    threshold: int = 0

    def with_threshold(self, n: int) -> "Check":
        return replace(self, threshold=n)


class CheckSuiteFailed(RuntimeError):
    """Raised after publishing when a check ends with status error."""

    def __init__(self, results: DataFrame, failed: list[str]):
        super().__init__(f"checks failed with severity error: {', '.join(failed)}")
        self.results = results
        self.failed = failed


RESULT_SCHEMA = StructType([
    StructField("check_name", StringType()), StructField("table_name", StringType()),
    StructField("severity", StringType()), StructField("failures", LongType()), StructField("status", StringType()),
])


def run_suite(spark: SparkSession, declared: Sequence[Check], area: str, run_id: str,
              started_at: dt.datetime | None = None, max_parallel: int = 4) -> DataFrame:
    """Run every check independently, store each one's violating rows in
    ``area/audit/<check>``, append one row per check to ``area/results`` and
    raise :class:`CheckSuiteFailed` if any check has status error.

    Each check writes its violations once and counts the written rows, so the
    check query runs a single time.
    """
    started = started_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run_one(c: Check) -> tuple[str, str, str, int, str]:
        scoped = c.input if c.where is None else c.input.filter(F.expr(c.where))
        audit = f"{area}/audit/{c.name}"
        c.run(scoped).write.mode("overwrite").parquet(audit)
        failures = spark.read.parquet(audit).count()
        status = "pass" if failures <= c.threshold else c.severity
        return (c.name, c.table_name, c.severity, failures, status)

    # Checks are independent Spark jobs; submitting them from a few threads
    # lets the scheduler overlap them instead of running one at a time.
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        rows = list(pool.map(run_one, declared))
    results = spark.createDataFrame(rows, RESULT_SCHEMA)
    history = results.select(F.lit(run_id).alias("run_id"), F.lit(started).cast(TimestampType()).alias(
        "run_started_at"), *RESULT_SCHEMA.fieldNames())
    history.write.mode("append").parquet(f"{area}/results")
    failed = [r[0] for r in rows if r[4] == "error"]
    if failed:
        raise CheckSuiteFailed(results, failed)
    return results


def latest_run_failures(history: DataFrame) -> DataFrame:
    """Non-passing checks of the newest run (latest start, then greatest id),
    by failure count."""
    newest = history.select("run_id", "run_started_at").distinct().orderBy(
        F.col("run_started_at").desc(), F.col("run_id").desc()).limit(1)
    rows = history.join(newest, ["run_id", "run_started_at"], "left_semi").filter(F.col("status") != "pass")
    return rows.select("run_id", "check_name", "status", "failures").orderBy(F.col("failures").desc(), "check_name")


def publish_if_valid(df: DataFrame, contract: Contract, path: str) -> tuple[DataFrame, bool]:
    """Write ``df`` to ``path`` only when the contract holds; otherwise leave
    whatever is published there untouched. Returns (violations, published)."""
    violations = enforce_contract(df, contract)
    rows = violations.collect()
    if not rows:
        df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    return spark.createDataFrame(rows, violations.schema), not rows


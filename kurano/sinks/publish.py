"""Publishing models: as a temporary view, as a fully replaced table with column comments
in the schema metadata, or as a checked version that replaces the last one in one step."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.sinks.suite import Check, run_suite
from kurano.sources.tables import table_exists


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column descriptions (kept in the Parquet schema metadata)."""
    return df.select(*[
        F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c) for c in df.columns])


def publish_view(df: DataFrame, name: str) -> None:
    df.createOrReplaceTempView(name)


def publish_table(df: DataFrame, path: str, comments: dict[str, str] | None = None) -> None:
    """Replace the table at ``path``. The new contents are computed from
    inputs other than ``path`` itself, so nothing reads what is overwritten."""
    out = with_comments(df, comments) if comments else df
    out.write.mode("overwrite").parquet(path)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The run whose tables are published under ``root``, or None before the first."""
    if not table_exists(spark, f"{root}/published"):
        return None
    log = spark.read.schema("published_at timestamp, run_id string").parquet(f"{root}/published")
    last = log.agg(F.max(F.struct("published_at", "run_id")).alias("last")).first()["last"]
    return last["run_id"] if last else None


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as last published."""
    return spark.read.parquet(f"{root}/run={current_version(spark, root)}/{name}")


def publish_checked(spark: SparkSession, models: dict[str, DataFrame],
                    checks: Callable[[dict[str, DataFrame]], Sequence[Check]], root: str, run_id: str) -> None:
    """Write all ``models`` as a new version, check what was written, then switch to it.

    The switch is one small append that covers every model, so readers never see half a build. If a check
    of severity error fails, :class:`~kurano.sinks.suite.CheckSuiteFailed` is raised and the version
    before stays published; the failed one stays in its folder for inspection. A crash before the
    switch changes nothing for readers."""
    def write(item: tuple[str, DataFrame]) -> None:
        item[1].write.mode("overwrite").parquet(f"{root}/run={run_id}/{item[0]}")

    # Models do not read each other's output, so a few concurrent jobs write them.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, models.items()))
    written = {name: spark.read.parquet(f"{root}/run={run_id}/{name}") for name in models}
    run_suite(spark, checks(written), f"{root}/checks", run_id)
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(now, run_id)], "published_at timestamp, run_id string").coalesce(1).write.mode(
        "append").parquet(f"{root}/published")

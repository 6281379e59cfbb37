"""Session settings and the shared work area.

Jobs that write tables (incremental loads, merges, history, audit tables,
streams) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so written
tables and checkpoints survive the loss of an executor. Only when no such
folder is configured (a local session, as in tests) do we create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "kurano") -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Dates of instants are UTC dates throughout the library."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Only when the session names none (a local session) is a folder created
    and registered as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kurano-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def work_area(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never executor-local)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

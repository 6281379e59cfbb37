"""Named Parquet tables under one folder, read lazily so that Spark prunes
columns and pushes filters into the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (listing only, no footer reads)."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def first_column(df: DataFrame) -> str:
    """Name of a table's first column, used as the row id in check results."""
    return df.columns[0]


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key for tables whose rows sharing a key are exact copies.

    Cheaper than ``distinct()`` over every column and equivalent under that
    promise; the partial aggregation removes most copies before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def epoch_ms_to_instant(c: str) -> F.Column:
    return F.timestamp_millis(F.col(c))

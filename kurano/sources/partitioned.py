"""Day-partitioned tables: write one folder per UTC day, read a time range
with the day predicate added so only the touched folders are listed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_COLUMN = "order_day"


def write_by_day(df: DataFrame, path: str, ts: str, day_column: str = DAY_COLUMN, mode: str = "overwrite") -> None:
    """Write partitioned by the UTC date of ``ts``. In overwrite mode only the
    day folders present in ``df`` are replaced (dynamic partition overwrite),
    so a re-write never doubles a day. Rows are range-partitioned by (day,
    time): each task writes few day folders, and a very large day is split
    across several tasks instead of landing on one."""
    out = df.withColumn(day_column, F.to_date(F.col(ts)))
    (out.repartitionByRange(day_column, ts).sortWithinPartitions(day_column, ts).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_column).parquet(path))


def read_range(spark: SparkSession, path: str, ts: str, start: dt.datetime, end: dt.datetime,
               day_column: str = DAY_COLUMN, schema=None) -> DataFrame:
    """Rows with start <= ts < end; the matching day predicate prunes folders."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    days = (F.col(day_column) >= F.to_date(s)) & (F.col(day_column) <= F.to_date(e))
    return df.filter(days & (F.col(ts) >= s) & (F.col(ts) < e))


def partition_profile(df: DataFrame, ts: str, amount: str, day_column: str = DAY_COLUMN) -> DataFrame:
    """Rows, time range and amount total per day folder."""
    return df.groupBy(day_column).agg(
        F.count("*").alias("row_count"), F.min(ts).alias("min_ordered_at"), F.max(ts).alias("max_ordered_at"),
        F.sum(amount).alias("order_total_sum"))

"""CSV sources and the stamped CSV landing step.

Schemas are always declared, never inferred: a typed load fails fast on a
value that does not parse, and a schema-on-read scan treats every column as
text so that parsing rules live in the staging step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DIALECT = {"header": "true", "quote": '"', "escape": "\\"}


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, timestamp_format: str | None = None
                   ) -> DataFrame:
    """Typed load with the header skipped; any malformed value fails the read."""
    reader = spark.read.schema(schema).options(**DIALECT).option("mode", "FAILFAST")
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def scan_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Schema-on-read over a CSV folder: every declared column as text."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.read.schema(schema).options(**DIALECT).csv(path)


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A small typed lookup (quoted commas allowed). It is reference data of
    fixed size, so callers may broadcast it."""
    return read_typed_csv(spark, path, schema)


def stamp_load_time(df: DataFrame, columns: list[str], loaded_at_ms: int) -> DataFrame:
    """Keep the declared columns and stamp one load time for the whole batch."""
    return df.select(*columns).withColumn("loaded_at", F.timestamp_millis(F.lit(loaded_at_ms)))


def write_stamped_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**DIALECT).csv(path)

"""Landed order files ingested as a stream, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from kurano.sources.landed import LANDED_SCHEMA, split_landed, type_landed

# CSV dialect of the landed files: header line, '"' quotes, backslash escape;
# white space inside fields is data; NULL is written \N and an empty string
# as an empty quoted field, so the two stay apart.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": "\\",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
}


def write_landed_csv(df: DataFrame, path: str) -> None:
    """Write rows in the landed CSV dialect (one file for this DataFrame)."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed CSV files with the declared all-text schema."""
    return spark.read.schema(LANDED_SCHEMA).options(**CSV_OPTIONS).option("emptyValue", "").csv(path)


def ingest_landed_stream(spark: SparkSession, landing_dir: str, area: str, files_per_trigger: int = 1) -> None:
    """Run the stream until the files present are consumed (available-now).

    Each micro-batch is checked row by row and written once: rows that parse under
    ``area/bronze/batch=<id>/quarantined=false``, the others under ``quarantined=true`` with the
    reason and their file. A micro-batch replayed after a failure replaces its own output
    instead of adding to it. Progress lives in ``area/checkpoint``.
    """
    stream = (spark.readStream.schema(LANDED_SCHEMA).options(**CSV_OPTIONS).option("emptyValue", "")
              .option("maxFilesPerTrigger", files_per_trigger).csv(f"{landing_dir}/*/*.csv"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = type_landed(batch).select(*batch.columns, "reason", F.col("reason").isNotNull().alias("quarantined"))
        checked.write.mode("overwrite").partitionBy("quarantined").parquet(f"{area}/bronze/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{area}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingested_orders(spark: SparkSession, area: str) -> tuple[DataFrame, DataFrame]:
    """(typed valid orders with their source file, quarantined rows) over
    everything ingested so far; copies across files count once. Versions of one order
    that conflict across files are quarantined here, when all of them are known."""
    ingested = StructType([*LANDED_SCHEMA, StructField("reason", StringType()), StructField("batch", LongType()),
                           StructField("quarantined", BooleanType())])
    bronze = spark.read.schema(ingested).parquet(f"{area}/bronze")
    columns = LANDED_SCHEMA.fieldNames()
    valid, conflicts = split_landed(bronze.where("NOT quarantined").select(*columns))
    return valid, bronze.where("quarantined").select(*columns, "reason").distinct().unionByName(conflicts)

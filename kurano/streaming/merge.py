"""Customer extracts applied as a stream: each micro-batch is an upsert with
erasure into the current customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.sources.tables import table_exists

CURRENT_COLUMNS = ["customer_id", "customer_name", "email", "phone", "registration_date", "status", "updated_at",
                   "batch_id"]


def _latest(spark: SparkSession, area: str) -> tuple[int, str] | None:
    """Id and state folder of the last micro-batch applied, or None before the first.
    A record that cannot be read stops the stream instead of starting it anew."""
    record = f"{area}/applied"
    if not table_exists(spark, record):
        return None
    rows = spark.read.schema("micro_batch long, path string").parquet(record)
    last = rows.orderBy(F.col("micro_batch").desc()).first()
    return (last["micro_batch"], last["path"]) if last else None


def apply_extract(spark: SparkSession, rows: DataFrame, area: str, micro_batch: int) -> None:
    """Merge delivered extract rows into the state, as a new version of it.

    Of each customer the row of the greatest ``batch_id`` counts. So an extract may come in
    any number of files, in any order and more than once. Of an erased customer the state
    keeps only the id and the batch, so that an older row cannot bring the customer back.
    Micro-batches already recorded are skipped.
    """
    last = _latest(spark, area)
    if last and last[0] >= micro_batch:
        return
    erased = F.coalesce("gdpr_deleted", F.lit(False))
    kept = [F.col(c) if c in ("customer_id", "batch_id") else F.when(~erased, F.col(c)).alias(c)
            for c in CURRENT_COLUMNS]
    state = rows.select(*kept, erased.alias("erased"))
    if last:
        state = spark.read.parquet(last[1]).unionByName(state)
    newest = state.groupBy(F.col("customer_id").alias("_id")).agg(
        F.max_by(F.struct(*state.columns), "batch_id").alias("row"))
    path = f"{area}/current/version={micro_batch}"
    newest.select("row.*").write.mode("overwrite").parquet(path)
    spark.createDataFrame([(micro_batch, path)], "micro_batch long, path string").write.mode("append").parquet(
        f"{area}/applied")


def merge_extract_stream(spark: SparkSession, landing_dir: str, schema, area: str) -> DataFrame:
    """Consume the extract files available now, one file per micro-batch, and
    return the current customer table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing_dir}/*/*.parquet")
    query = (stream.writeStream.foreachBatch(lambda rows, i: apply_extract(spark, rows, area, i))
             .option("checkpointLocation", f"{area}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(_latest(spark, area)[1]).where("not erased").select(*CURRENT_COLUMNS)

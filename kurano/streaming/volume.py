"""Hourly order counts from a stream of order rows that may arrive late by
any amount, and more than once.

The stream itself remembers which orders it has counted: Spark keeps these keys, and the
counts, in its state store on disk and in the checkpoint folder. No watermark can
bound lateness here, so no key ever expires. A micro-batch reads only new files, and
gives out only the hours that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_volume_stream(spark: SparkSession, landing_dir: str, schema, area: str,
                         files_per_trigger: int = 16, state_partitions: int | None = None) -> DataFrame:
    """``window_start, window_end, order_count`` after all files present are consumed.

    An order counts once per hour of ``created_at``, however often its rows come. Each
    micro-batch writes the new totals of its hours under ``area/counts/batch=<id>`` (replaced on a replay); the
    newest total of an hour holds.

    Every micro-batch opens and saves each part of the state, however few its rows are. So there are
    ``state_partitions`` of them, by default three for each core; the first run in ``area`` decides."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(
        f"{landing_dir}/*/*.parquet")
    hour = F.date_trunc("hour", F.col("created_at").cast("timestamp")).alias("window_start")
    counts = stream.select("order_id", hour).dropDuplicates().groupBy("window_start").agg(
        F.count("*").alias("order_count"))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{area}/counts/batch={batch_id}")

    settings = {STATE_STORE: ON_DISK, PARTITIONS: str(state_partitions or 3 * spark.sparkContext.defaultParallelism)}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = (counts.writeStream.outputMode("update").foreachBatch(write_totals)
                 .option("checkpointLocation", f"{area}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    totals = spark.read.schema("window_start timestamp, order_count long, batch long").parquet(f"{area}/counts")
    newest = totals.groupBy("window_start").agg(F.max_by("order_count", "batch").alias("order_count"))
    return newest.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "order_count")

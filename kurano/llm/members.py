"""Rows of a large table whose ids are among others, without a shuffle of the large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_bitmaps(table: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``key`` is in ``ids`` (id long, not negative).

    The ids are sent to every task as bitmaps of 32,768 ids and 4 KB each, so they should lie close
    together: row numbers, or hashes cut to a range."""
    maps = ids.groupBy(F.bitmap_bucket_number("id").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("_bits")
    )
    place = F.bitmap_bit_position("_key")
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    keyed = table.withColumn("_key", key).withColumn("_bucket", F.bitmap_bucket_number("_key"))
    found = keyed.join(F.broadcast(maps), "_bucket").where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return found.select(*table.columns)

"""Reproducible shuffle into shards whose sizes differ by one row at most.

Rows are numbered over the whole table in a fixed order, the row numbers go
through a keyed permutation, and the place p in the shuffled order gives the
shard (p mod shards) and the slot in it (p div shards). Anyone who knows the
row number, the row count and the key can compute where a row lies, and
readers can walk a shard slot by slot without a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurano.llm.feistel import permute
from kurano.operators.ranking import sequence_number


def shuffle_into_shards(df: DataFrame, order_by: Sequence[Column], shards: int, key: int = 0) -> DataFrame:
    """Adds ``shard`` (0..shards-1) and ``slot`` (0.. without gaps) to each row.

    ``order_by`` fixes the row numbers; rows that tie in it must be equal in
    every column, or their places may swap between runs. NULL keys sort first
    and are rows like any other. An empty table stays empty. Columns named
    ``shard`` or ``slot`` are replaced. Only the columns of ``df`` travel, so
    pass a narrow table and join the payload to the result where it is wide.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered = sequence_number(df.drop("shard", "slot"), order_by, name="_row")
    rows = numbered.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy() - 1, rows, key))

    placed = numbered.withColumn("_place", place(F.col("_row").cast("long")))
    return placed.withColumns(
        {"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards)}
    ).drop("_row", "_place")

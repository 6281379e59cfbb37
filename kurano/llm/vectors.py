"""Exact top-k search by inner product over a pivot-distance index.

One more component gives all rows the same norm; then the largest inner product
is the smallest distance, and the triangle inequality holds. In every block of
rows each is filed under its nearest pivot, sorted by its distance to it. A query
first meets a few thousand rows, which gives a score that its k-th result reaches at
least; then, block by block, only the ring of rows whose pivot distance allows such
a score is compared. What is left out is proven to be worse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurano.session import cut_lineage

BLOCK = 4096
PIVOTS = 32
_BLOCK_SCHEMA = "block long, ids binary, vectors binary, pivots binary, distances binary"
_FOUND = "query_id long, vec_id long, score long"


def _matrix(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(-1, width)


def _lifted(x: np.ndarray, norm: float) -> np.ndarray:
    """With one more component, so that every row has length ``norm``."""
    rest = np.sqrt(np.maximum(norm**2 - (x * x).sum(axis=1), 0))
    return np.column_stack((x, rest))


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def quantise(vectors: DataFrame, id_column: str, column: str, scale: int) -> DataFrame:
    """Rows ``vec_id, v``: components as floor(scale * x). Vectors that are NULL or
    hold NULL, NaN or infinite components are left out."""
    v = F.transform(column, lambda x: x.cast("double"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = vectors.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("v"))
    clean = clean.where(F.col("v").isNotNull() & F.col("vec_id").isNotNull()).where(~bad)
    return clean.select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))


def top_k(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``vectors`` has vec_id and v (whole numbers as double, see :func:`quantise`);
    ``is_query`` is a condition on vec_id. A query is not its own result. Ties go to the
    smaller vec_id; with fewer than ``k`` other rows all are returned. Vectors of
    different lengths are compared over their common components, as if padded with
    zeros. Products must stay below 2**53 to be exact. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    shape = vectors.agg(F.count("*"), F.max(F.size("v")), F.sqrt(F.max(norm))).first()
    rows, width, longest = shape[0], shape[1] or 0, (shape[2] or 0.0) + 1.0
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if longest**2 >= 2**53:
        raise ValueError("components are too large for exact products; use a smaller scale")
    padded = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))).alias("v")
    table = vectors.select("vec_id", padded)
    chosen = table.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = _lifted(np.array([r.v for r in chosen]).reshape(-1, width), longest)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of rows sorted by nearest pivot and distance."""
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            x = np.asarray(batch.column("v").flatten()).reshape(-1, width)
            for at in range(0, len(ids), BLOCK):
                i, v = ids[at : at + BLOCK], x[at : at + BLOCK]
                d = _distances(_lifted(v, longest), pivots)
                near = d.argmin(axis=1)
                own = d[np.arange(len(i)), near]
                order = np.lexsort((own, near))
                cells = [a[order].tobytes() for a in (i, v, near, own)]
                yield pa.record_batch(
                    [pa.array([int(i[0])]), *(pa.array([c], pa.binary()) for c in cells)],
                    [c.split()[0] for c in _BLOCK_SCHEMA.split(", ")],
                )

    def compare(q_ids: np.ndarray, q: np.ndarray, floors: np.ndarray, b: dict) -> Iterator[tuple]:
        """Results of one block that reach each query's floor, k at most."""
        ids, x = np.frombuffer(b["ids"], np.int64), _matrix(b["vectors"], width)
        near, own = np.frombuffer(b["pivots"], np.int64), np.frombuffer(b["distances"])
        # |q - x|^2 = |q|^2 + longest^2 - 2 q.x, so a floor on q.x is a ceiling on the distance
        flat = np.column_stack((q, np.zeros(len(q))))
        reach = np.sqrt(np.maximum((q * q).sum(axis=1) + longest**2 - 2 * floors, 0)) + 1e-6 * longest
        away = _distances(flat, pivots)
        edges = np.searchsorted(near, np.arange(len(pivots) + 1))
        scores = np.full((len(q), len(ids)), -np.inf)
        for p in range(len(pivots)):
            a, z = edges[p], edges[p + 1]
            if a == z:
                continue
            ring = own[a:z]
            can = (away[:, p] - reach <= ring[-1]) & (away[:, p] + reach >= ring[0])
            if can.any():
                low = np.searchsorted(ring, (away[can, p] - reach[can]).min(), "left")
                high = np.searchsorted(ring, (away[can, p] + reach[can]).max(), "right")
                scores[can, a + low : a + high] = q[can] @ x[a + low : a + high].T
        scores[q_ids[:, None] == ids] = -np.inf
        for n, query in enumerate(q_ids):
            fit = np.flatnonzero(scores[n] >= floors[n])
            fit = fit[np.lexsort((ids[fit], -scores[n][fit]))][:k]
            fit = fit[np.isfinite(scores[n][fit])]
            yield from ((int(query), int(ids[j]), int(scores[n][j])) for j in fit)

    def in_blocks(part: DataFrame, n: int) -> DataFrame:
        return part.repartition(max(1, -(-n // BLOCK))).mapInArrow(pack, _BLOCK_SCHEMA)

    blocks = cut_lineage(in_blocks(table, rows))
    queries = table.where(is_query)
    #: rows of two blocks at most give each query its first floor
    seeds = [_matrix(r.vectors, width) for r in blocks.orderBy("block").limit(2).select("vectors").collect()]
    shared = spark.sparkContext.broadcast(seeds)

    def first_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q = _matrix(row["vectors"], width)
                floors = np.full(len(q), -(longest**2))
                for x in shared.value:
                    if len(x) > k:  # one more than k, as the query itself may be among them
                        at = len(x) - k - 1
                        floors = np.maximum(floors, np.partition(q @ x.T, at, axis=1)[:, at])
                cells = [row["ids"], row["vectors"], floors.tobytes()]
                yield pa.record_batch([pa.array([c], pa.binary()) for c in cells], ["q_ids", "q", "floors"])

    asked = in_blocks(queries, queries.count()).mapInArrow(first_floors, "q_ids binary, q binary, floors binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, floors = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["floors"])
                found = list(compare(ids, _matrix(row["q"], width), floors, row))
                cells = zip(*found, strict=True) if found else [[]] * 3
                names = [c.split()[0] for c in _FOUND.split(", ")]
                yield pa.record_batch([pa.array(list(c), pa.int64()) for c in cells], names)

    # queries against all rows, in blocks: a few thousand rows in each cell of this grid
    grid = blocks.crossJoin(asked)
    found = grid.mapInArrow(search, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

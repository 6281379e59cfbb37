"""Connected components of links between 64-bit node ids, in rounds.

Each round moves every node to its smallest neighbour and then contracts the links
inside every task. Ids are hashes, so a round leaves a fraction of the nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurano.session import cut_lineage


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as (a, b), each node to its smallest."""
    nodes, index = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = index[: len(a)], index[len(a) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[root[moved]], nodes[moved]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps at most one link per node of what it has read."""
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a = np.concatenate((a, batch.column("a").to_numpy()))
        b = np.concatenate((b, batch.column("b").to_numpy()))
        a, b = forest(a, b)
    yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a long, b long); the component
    is its smallest node. A node linked only with itself or NULL is left out.

    Links are contracted after their first shuffle, not here: they often come from Python
    themselves, and a second Python worker in the same task would double its memory."""
    edges = cut_lineage(links.where("a != b").select("a", "b"))
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("b"))
        to = cut_lineage(least.select("at", F.least("at", "b").alias("to")))
        moved = edges.join(to, edges.a == to["at"]).select(F.col("to").alias("a"), "b")
        moved = moved.join(to, moved.b == to["at"]).select("a", F.col("to").alias("b"))
        labels = labels.join(to, labels.component == to["at"], "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )
        labels = cut_lineage(labels)
        edges = cut_lineage(moved.where("a != b").distinct().mapInArrow(_contract, "a long, b long"))
    return labels

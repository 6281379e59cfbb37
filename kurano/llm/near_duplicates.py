"""Exact Jaccard join of documents on word n-grams by vertical partitioning.

N-grams are hashed, and their hashes are the global order. The order is cut
into fragments, so a document is a row of small sets, one per fragment.

Two documents as similar as asked differ in so few n-grams that, of any
``d + 1`` fragments of one, at least one is the same in both. So each document
announces its ``d + 1`` most telling fragments, and only documents that meet in an
announced fragment can be linked. This loses no link.

Documents that meet are compared exactly: overlaps are counted fragment by fragment
and summed per pair, inside a task; pairs are never written out, only one link per
document. Groups too large for one comparison are split into blocks. Each block is written
once, and every two blocks of a group are read together and compared, so what is
written grows with the documents and not with their pairs.

Documents with equal sets are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurano.llm.components import connected_components, forest
from kurano.llm.members import in_bitmaps
from kurano.llm.text import mix, word_hashes
from kurano.session import cut_lineage

BLOCK = 1024  # documents
FRAGMENT = 1024  # shared n-grams counted at once
SHARD_KEYS = 1_000_000
SLOTS = 1 << 16
ID_SLOTS = 1 << 24  # of doc_ids, to set texts aside before they are shuffled
TEXTS = 500  # hashed at once


def ngram_sets(texts: Sequence[str | None], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; fewer words are one n-gram."""
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for first in range(0, len(texts), TEXTS):
        words, counts = word_hashes(texts[first : first + TEXTS])
        grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            grams += words[k : k + len(grams)] * factors[k]
        grams = mix(grams)
        at = 0
        for size in counts.tolist():
            if size >= n:
                yield np.unique(grams[at : at + size - n + 1])
            elif size:
                yield mix((words[at : at + size] * factors[:size]).sum(keepdims=True) + np.uint64(size))
            else:
                yield np.zeros(0, np.uint64)
            at += size


def set_id(grams: np.ndarray) -> int:
    """64-bit id of a set; equal sets have equal ids."""
    return int(mix(mix(grams + np.uint64(7)).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def announced(grams: np.ndarray, percent: int, common: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the fragments that a document announces.

    Documents are compared in size classes by powers of two, each with its own number
    of fragments; a document just above an edge also takes part in the class below. A
    fragment tells more, the more n-grams it has that are not common.
    """
    n = len(grams)
    differ = (100 - percent) * n // percent
    if not differ:
        return  # only an equal set is similar enough
    telling = ~common[(grams & np.uint64(SLOTS - 1)).astype(np.int64)]
    top = n.bit_length() - 1
    for size_class in (top, top - 1) if percent * n <= 100 * ((1 << top) - 1) else (top,):
        fragments = max(2 << size_class, 4) * 2 // 5 + (100 - percent) * (2 << size_class) // percent // 4 + 2
        fragments = max(fragments, differ + 1)
        place = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
        content = np.zeros(fragments, np.uint64)
        np.add.at(content, place, mix(grams + np.uint64(size_class)))
        content = mix(content + np.arange(fragments, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        weight = np.bincount(place, telling, fragments) * 256 + np.minimum(np.bincount(place, minlength=fragments), 255)
        # by weight, then by content, which both documents rank alike
        yield content[np.lexsort((content, weight))[-(differ + 1) :]]


def _links(sets: Sequence[np.ndarray], percent: int, left: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs similar enough: overlaps by fragment, summed per pair. With
    ``left``, only pairs of one of the first ``left`` sets and one of the others."""
    sizes = np.array([len(s) for s in sets], np.float32)
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    rows, others = slice(left or None), slice(left, None)
    overlap = np.zeros((len(sizes[rows]), len(sizes[others])), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        a, z = np.searchsorted(column, [first, first + FRAGMENT])
        fragment = np.zeros((len(sets), FRAGMENT), np.float32)
        fragment[row[a:z], column[a:z] - first] = 1
        overlap += fragment[rows] @ fragment[others].T
    union = sizes[rows, None] + sizes[others] - overlap
    a, b = np.nonzero(100 * overlap >= percent * union)
    b += left
    return a[a < b], b[a < b]


def _compare_blocks(large: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` within groups of several blocks. ``large`` has doc_id, node, component and blocks.

    The n-grams of each block are one row, written once. A grid of tasks reads the rows
    and compares every two blocks of a group, a few pairs in each task."""

    def pack(table: pa.Table) -> pa.Table:
        node, first = np.unique(table["node"].to_numpy(), return_index=True)
        sets = list(ngram_sets(table["text"].take(first).to_pylist(), n))
        cells = [node, np.array([len(s) for s in sets]), np.concatenate(sets)]
        return pa.table(
            [table["component"].slice(0, 1), table["block"].slice(0, 1), *(pa.array([c.tobytes()]) for c in cells)],
            ["component", "block", "nodes", "sizes", "grams"],
        )

    def unpack(row: dict, side: str) -> tuple[np.ndarray, list[np.ndarray]]:
        sizes = np.frombuffer(row[f"sizes{side}"], np.int64)
        sets = np.split(np.frombuffer(row[f"grams{side}"], np.uint64), np.cumsum(sizes)[:-1])
        return np.frombuffer(row[f"nodes{side}"], np.int64), sets

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (part for batch in batches for i in range(len(batch)) for part in batch.slice(i, 1).to_pylist()):
            node, sets = unpack(row, "")
            left = 0
            if row["block"] != row["block_"]:
                other, more = unpack(row, "_")
                left, node, sets = len(node), np.append(node, other), sets + more
            x, y = _links(sets, percent, left)
            a, b = forest(node[x], node[y])
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    total = large.select("component", "blocks").distinct().agg(F.sum("blocks")).first()[0]
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    rows = large.select("doc_id", "node", "component", block).join(texts, "doc_id")
    rows = rows.groupBy("component", "block")
    packed = cut_lineage(
        rows.applyInArrow(pack, "component long, block int, nodes binary, sizes binary, grams binary")
    ).coalesce(-(-total // 2))  # the grid has the square of this many tasks
    others = packed.select(*(F.col(c).alias(f"{c}_") for c in packed.columns))
    pairs = packed.hint("shuffle_replicate_nl").join(others, F.expr("component = component_ AND block <= block_"))
    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Documents are linked if the Jaccard similarity of their sets of word ``n``-grams is
    ``percent`` / 100 or more; ``component_id`` is the smallest doc_id that links reach.
    A text of fewer than ``n`` words has all its words as one n-gram. Texts without words, NULL
    or empty, are linked with nothing. Repeated rows are linked with each other and stay.
    Other columns of ``docs`` are ignored. No documents, no rows.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50, at most 100")
    texts = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_id(s)) for s in ngram_sets(batch.column("text").to_pylist(), n)]
            sizes, nodes = zip(*sets, strict=True) if sets else ((), ())
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "node"])

    members = cut_lineage(texts.mapInArrow(describe, "doc_id long, n_shingles long, node long"))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for s in ngram_sets(batch.column("text").to_pylist(), n):
                np.add.at(total, (s & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        yield pa.record_batch([pa.array(np.arange(SLOTS)), pa.array(total)], ["slot", "n"])

    slots = texts.mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    load = np.zeros(SLOTS)
    load[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    common = context.broadcast(load > 4 * load.mean() + 16)
    shards = int(load.sum() * 0.25) // SHARD_KEYS + 1

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Announced fragments, to the shard of each. Where documents of one batch meet,
        one of them goes on for all."""
        for batch in batches:
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for s in ngram_sets(batch.column("text").to_pylist(), n):
                for own in announced(s, percent, common.value):
                    keys.append(own)
                    nodes.append(np.full(len(own), set_id(s)))
            key, node = np.concatenate(keys), np.concatenate(nodes)
            order = np.argsort(key, kind="stable")
            key, node = key[order], node[order]
            first = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
            heads = np.repeat(node[first], np.diff(np.append(first, len(key))))
            met = heads != node
            a, b = forest(heads[met], node[met])
            key, node = key[first], node[first]
            shard = (key % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = [(s, key[i].tobytes(), node[i].tobytes(), b"", b"") for s in range(shards)
                    if len(i := order[edges[s] : edges[s + 1]])]
            rows.append((0 if not len(a) else int(a[0] % shards), b"", b"", a.tobytes(), b.tobytes()))
            kinds = [pa.int64(), *[pa.binary()] * 4]
            yield pa.record_batch(
                [pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["shard", "keys", "nodes", "a", "b"],
            )

    def meet(table: pa.Table) -> pa.Table:
        def whole(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        key, node = whole("keys", np.uint64), whole("nodes", np.int64)
        order = np.argsort(key, kind="stable")
        key, node = key[order], node[order]
        same = np.flatnonzero(key[1:] == key[:-1])
        a, b = forest(np.append(node[same], whole("a", np.int64)), np.append(node[same + 1], whole("b", np.int64)))
        return pa.table({"a": a, "b": b})

    fragments = texts.mapInArrow(announce, "shard long, keys binary, nodes binary, a binary, b binary")
    groups = connected_components(fragments.groupBy("shard").applyInArrow(meet, "a long, b long"))

    # one document for each node of a group, and how many blocks the group makes
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    nodes = members.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    asked = cut_lineage(groups.join(sizes, "component").join(nodes, "node"))
    # only texts that are compared are shuffled, and a few whose ids share a slot with theirs
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    compared_texts = in_bitmaps(texts, slot, asked.select(slot.alias("id")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        part, node = table["component"].to_numpy(), table["node"].to_numpy()
        edges = np.append(np.flatnonzero(np.diff(part, prepend=part[0] - 1)), len(part))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for a, z in zip(edges[:-1], edges[1:], strict=True):
            own, first = np.unique(node[a:z], return_index=True)
            if len(own) > 1:
                texts = table["text"].slice(a, z - a).to_pylist()
                x, y = _links(list(ngram_sets([texts[i] for i in first], n)), percent)
                found.append(forest(own[x], own[y]))
        a, b = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"a": a, "b": b})

    small = asked.where("blocks = 1").withColumn("task", F.pmod("component", F.lit(64 * shards)))
    compared = small.join(compared_texts, "doc_id").groupBy("task").applyInArrow(compare, "a long, b long")
    large = asked.where("blocks > 1")
    if not large.isEmpty():
        compared = compared.union(_compare_blocks(large, compared_texts, n, percent))
    linked = connected_components(compared)

    # smallest document of each component, by way of the nodes
    labelled = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = cut_lineage(labelled.join(least, "component").select("node", "component_id"))
    alone = F.col("n_shingles") == 0
    return members.join(of_node, "node").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )

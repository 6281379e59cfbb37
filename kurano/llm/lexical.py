"""Ranked search of documents for the words of each item, exact, by blocks of posting lists.

First every document becomes a short row: how often it holds each word of the items. Each
task then takes these rows a few thousand at a time. Per word, the documents that hold it
(its posting list) are put in blocks of similar documents, and a block keeps a summary: the
largest weight of each word in any of its documents. An item's score in a block cannot
exceed the one that the summary gives, so a block is skipped if this bound is below the
scores already found, and only then. Words that together cannot lift a document into
an item's list need no blocks at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurano.llm.decontamination import WORD
from kurano.llm.text import LOWER
from kurano.session import cut_lineage

BLOCK = 32  # documents
SKETCH = 16  # numbers by which documents are compared
CELLS = 1 << 22  # documents times words held at once
FIRST = 256  # documents scored without blocks, for first bounds
LAST_ID = np.iinfo(np.int64).max  # stands for a NULL doc_id
SCALE = 1_000_000_000


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().translate(LOWER))


def term_weights(df: np.ndarray, documents: int) -> np.ndarray:
    """Rarer words weigh more; a word that all documents hold weighs nothing."""
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)


def impacts(tf: np.ndarray, lengths: np.ndarray, documents: int, tokens: int) -> np.ndarray:
    """What ``tf`` occurrences count for in documents of ``lengths`` words, of at most 1,000,000."""
    m = 100 - 25 + (25 * lengths * documents) // tokens
    return (SCALE * tf) // (1000 * tf + 12 * m)


class Blocks:
    """A word's posting list in blocks of similar documents, each with the largest value of every word."""

    def __init__(self, rows: np.ndarray, values: np.ndarray, sketch: np.ndarray) -> None:
        if len(rows) > BLOCK:
            # every document joins the most similar of some that are spread over the list
            own = sketch[rows]
            chosen = own[np.linspace(0, len(rows) - 1, -(-len(rows) // BLOCK)).astype(int)]
            nearest = np.argmax(own @ chosen.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            rows, nearest = rows[order], nearest[order]
            starts = np.flatnonzero(np.diff(nearest, prepend=-1))
        else:
            starts = np.zeros(1, np.int64)
        self.rows = rows
        self.edges = np.append(starts, len(rows))
        self.summary = np.maximum.reduceat(values[rows], starts, axis=0)

    def reaching(self, columns: np.ndarray, weights: np.ndarray, floor: int) -> np.ndarray:
        """Rows of the blocks in which a document may score ``floor`` or more."""
        bounds = self.summary[:, columns] @ weights
        return self.rows[np.repeat(bounds >= floor, np.diff(self.edges))]


class Ranking:
    """The best documents of every item among those seen so far in a task."""

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, k: int) -> None:
        self.k, self.terms = k, len(weights)
        self.columns = [np.array(sorted(i), np.int64) for i in items]
        self.weights = [weights[c] * np.array([i[t] for t in c.tolist()], np.int64)
                        for i, c in zip(items, self.columns, strict=True)]
        none = np.zeros(0, np.int64)
        self.best = [(none, none) for _ in items]
        self.floors = [1] * len(items)

    def _take(self, item: int, rows: np.ndarray, ids: np.ndarray, values: np.ndarray) -> None:
        scores = values[np.ix_(rows, self.columns[item])] @ self.weights[item]
        keep = scores >= self.floors[item]
        old_scores, old_ids = self.best[item]
        scores, ids = np.append(old_scores, scores[keep]), np.append(old_ids, ids[rows[keep]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.best[item] = scores[order], ids[order]
        if len(order) == self.k:
            self.floors[item] = int(scores[order[-1]])

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search documents given as rows of ``values``, a column for each word."""
        for item in range(len(self.best)):
            self._take(item, np.arange(min(len(ids), FIRST)), ids, values)
        ids, values = ids[FIRST:], values[FIRST:]
        if not len(ids):
            return
        largest = values.max(axis=0)
        sketch = values.astype(np.float32) @ np.random.default_rng(7).standard_normal(
            (self.terms, SKETCH), np.float32)
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9
        lists: dict[int, Blocks] = {}
        for item, (columns, weights) in enumerate(zip(self.columns, self.weights, strict=True)):
            most = largest[columns] * weights
            order = np.argsort(-most)
            # what all words from here on can add; once that is too little, no new document can enter
            rest = np.cumsum(most[order][::-1])[::-1]
            seen = np.zeros(len(ids), bool)
            for at, left in zip(order.tolist(), rest.tolist(), strict=True):
                if left < self.floors[item]:
                    break
                term = int(columns[at])
                if term not in lists:
                    lists[term] = Blocks(np.flatnonzero(values[:, term]), values, sketch)
                rows = lists[term].reaching(columns, weights, self.floors[item])
                rows = rows[~seen[rows]]
                if len(rows):
                    seen[rows] = True
                    self._take(item, rows, ids, values)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, most_words: int = 50_000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item best.

    ``items`` has item_id and text. Words are runs of letters, digits and any non-ASCII
    character; A-Z count as a-z. A document scores for each word of the item, repeats
    included, the more often it holds the word, the rarer the word and the shorter
    the document (BM25 in whole numbers). Equal scores go by doc_id, NULL last. Documents that
    score nothing are left out, so an item may have fewer than ``k`` rows, or none.

    Texts of one item_id are one item; its repeated rows, NULL texts and NULL item_ids
    count for nothing. Repeated documents each take a rank. Columns other than doc_id and text are
    ignored. The items are searched in parts of about ``most_words`` words, each in passes of its own.
    """
    spark = docs.sparkSession
    known = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    found, part, size = [], {}, 0
    for item_id, text in known.orderBy("item_id", "text").toLocalIterator():
        words = Counter(_words(text))
        if size + len(words) > most_words and item_id not in part and part:
            found.append(_rank_part(docs, part, k))
            part, size = {}, 0
        part.setdefault(item_id, Counter()).update(words)
        size += len(words)
    if part:
        found.append(_rank_part(docs, part, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = found[0]
    for other in found[1:]:
        best = best.unionByName(other)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _rank_part(docs: DataFrame, items: dict[int, Counter[bytes]], k: int) -> DataFrame:
    """The best ``k`` documents of each item in every task."""
    context = docs.sparkSession.sparkContext
    terms = {w: i for i, w in enumerate(sorted({w for words in items.values() for w in words}))}
    shared_terms = context.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = shared_terms.value.get
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column("text").to_pylist():
                words = _words(text)
                counts = Counter(map(column, words))
                counts.pop(None, None)
                sizes.append(len(words))
                held.append(np.fromiter(counts, np.int32, len(counts)).tobytes())
                times.append(np.fromiter(counts.values(), np.int32, len(counts)).tobytes())
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(held, pa.binary()), pa.array(times, pa.binary())],
                                  ["doc_id", "n", "terms", "times"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms binary, times binary")
    counted = cut_lineage(counted.where("n > 0"))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32)
            total += np.bincount(held, minlength=len(total))
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "df"])

    documents, tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.mapInArrow(tally, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(terms), np.int64)
    df[held["term"].to_numpy()] = held["df"].to_numpy()
    ids = list(items)
    wanted = [{terms[w]: n for w, n in items[i].items()} for i in ids]
    shared = context.broadcast((wanted, term_weights(df, documents)))
    at_once = max(2 * FIRST, CELLS // max(1, len(terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*shared.value, k)
        for whole in batches:
            for first in range(0, len(whole), at_once):
                batch = whole.slice(first, at_once)
                doc_ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
                held = batch.column("terms").to_pylist()
                row = np.repeat(np.arange(len(batch)), [len(h) // 4 for h in held])
                times = np.frombuffer(b"".join(batch.column("times").to_pylist()), np.int32).astype(np.int64)
                values = np.zeros((len(batch), ranking.terms), np.int64)
                values[row, np.frombuffer(b"".join(held), np.int32)] = impacts(
                    times, batch.column("n").to_numpy()[row], documents, tokens)
                ranking.add(doc_ids, values)
        sizes = [len(s) for s, _ in ranking.best]
        scores, found = (np.concatenate(c) for c in zip(*ranking.best, strict=True))
        yield pa.record_batch([pa.array(np.repeat(ids, sizes), pa.int64()),
                               pa.array(found, pa.int64(), mask=found == LAST_ID), pa.array(scores, pa.int64())],
                              ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")

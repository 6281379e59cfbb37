"""Log probabilities of whole texts under an n-gram model of the same corpus.

No machine holds the model. Each token goes to the shard of its context, with
the probability it has without one. A shard gathers all occurrences of its
contexts, builds the trie of their successors from the training documents, and
answers for every document; the answers are summed per document. Shards hold
about ``SHARD_TOKENS`` tokens however large the corpus is.

A context is the word before; where that word is frequent, the two words before. So
no context is hot, and frequent words still say something about what follows.

What every task holds has a fixed size: the words that make up more than a 2**-20th
of the corpus, at most 2**20 of them, with exact counts, and the mean counts of all
others in at most 2**19 buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurano.llm.text import mix, word_hashes
from kurano.llm.trie import SUCCESSOR_BITS, SuccessorTrie, from_code, to_code
from kurano.session import cut_lineage

SHARD_TOKENS = 2_000_000
CHUNK_TOKENS = 1_000_000
FREQUENT = 1 << 16
END = np.uint64(0x9E3779B97F4A7C15)
_HIGH = ~np.uint64((1 << SUCCESSOR_BITS) - 1)

_SENT = (
    "shard long, chunk long, doc_ids array<long>, held_out binary, tokens binary, known binary, base binary, "
    "keys binary, priors binary, sizes binary"
)
_ANSWERS = (
    "chunk long, doc_ids array<long>, held_out binary, tokens binary, known binary, base binary, score binary"
)
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _batch(columns: dict, schema: str) -> pa.RecordBatch:
    """One row of the schema; missing columns are NULL."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [c.split() for c in schema.split(", ")]
    return pa.record_batch([pa.array([columns.get(n)], kinds[k]) for n, k in fields], [n for n, _ in fields])


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the tokens of each text."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts + 1) - 1
    tokens = np.full(len(words) + len(texts), END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[ends] = False
    tokens[inside] = words
    return tokens, counts + 1


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about CHUNK_TOKENS tokens, or one longer text."""
    sizes = np.array([len(t or "") // 6 + 1 for t in batch.column("text").to_pylist()])
    at = np.cumsum(sizes) // CHUNK_TOKENS
    for k in np.unique(at):
        a, z = np.searchsorted(at, [k, k + 1])
        yield batch.slice(a, z - a)


@dataclass
class Vocabulary:
    """Frequent words with exact counts; the rest by bucket."""

    tokens: int
    words: int
    frequent: np.ndarray  # sorted hashes
    counts: np.ndarray
    buckets: np.ndarray  # codes of the probability of a word in each

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact count of each word, 0 if it is not frequent, and its prior's code."""
        each, back = np.unique(words, return_inverse=True)
        place = np.minimum(np.searchsorted(self.frequent, each), max(0, len(self.frequent) - 1))
        counts = np.zeros(len(each), np.int64)
        if len(self.frequent):
            counts = np.where(self.frequent[place] == each, self.counts[place], 0)
        total = self.tokens + len(self.buckets)
        priors = self.buckets[(each % np.uint64(len(self.buckets))).astype(np.int64)]
        priors = np.where(counts > 0, to_code(np.log10(np.maximum(counts, 1) / total)), priors)
        return counts[back], priors[back]


def vocabulary(training: DataFrame) -> Vocabulary:
    """Word counts over all of ``training`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = _tokens(batch.column("text").to_pylist())
            words, n = np.unique(tokens, return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    counts = training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts)
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1, -(-tokens >> 20))
    frequent = counts.where(F.col("n") >= least).toArrow()  # at most 2**20 rows
    rare = words - frequent.num_rows
    size = min(1 << 19, 1 << max(0, rare - 1).bit_length())
    # an unsigned remainder, as numpy takes it of the same bits; size is a power of two
    bucket = F.col("word").bitwiseAND(F.lit(size - 1))
    sums = counts.where(F.col("n") < least).groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n"), F.count("*").alias("w"))
    table = sums.toArrow()  # at most 2**19 rows
    mass, kinds = np.ones(size), np.ones(size)
    at = table["bucket"].to_numpy()
    mass[at] += table["n"].to_numpy()
    kinds[at] += table["w"].to_numpy()  # one more, for a word never seen
    hashes = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(
        tokens, words, hashes[order], frequent["n"].to_numpy()[order],
        to_code(np.log10(mass / kinds / (tokens + size))),
    )


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: its tokens, how many of them the training documents hold,
    the log10 probability of the text under the model (``score``) and, for comparison,
    under add-one word frequencies (``base_score``).

    ``docs`` has doc_id and text; the model learns from the rows where ``held_out`` is
    false. Tokens are lower-cased words and one end; NULL and empty texts are one end. Repeated
    rows count and are scored each on their own. Training documents are
    scored by a model that has seen them. Without training documents nothing is known
    and all words are equally likely. No documents, no rows.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    known = vocabulary(rows.where(~F.col("held_out")))
    all_tokens = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, all_tokens // 6 // SHARD_TOKENS + 1)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        chunk = TaskContext.get().partitionId() << 30
        for part in (c for b in batches for c in _chunks(b)):
            chunk += 1
            tokens, counts = _tokens(part.column("text").to_pylist())
            doc = np.repeat(np.arange(len(counts)), counts)
            count, prior = v.look_up(tokens)
            common = count > 0
            first = np.cumsum(counts) - counts
            before = np.roll(tokens, 1)
            before[first] = END
            second = np.roll(before, 1)
            second[first] = END
            frequent = np.roll(count, 1) > max(1, v.tokens // FREQUENT)
            frequent[first] = True
            context = mix(np.where(frequent, before + second * np.uint64(3), before))
            base = np.where(common, np.log10((count + 1) / (v.tokens + v.words + 1)), 0)
            yield _batch({
                "shard": chunk % shards, "chunk": chunk, "doc_ids": part.column("doc_id").to_pylist(),
                "held_out": part.column("held_out").to_numpy(zero_copy_only=False).tobytes(),
                "tokens": counts.astype(np.int64).tobytes(),
                "known": np.bincount(doc, common, len(counts)).astype(np.int64).tobytes(),
                "base": np.bincount(doc, base, len(counts)).tobytes(),
            }, _SENT)
            # contexts to their shards; words that are not frequent to theirs, to be counted there
            for keys, owner, own_doc, priors in (
                ((context & _HIGH) | (tokens & ~_HIGH), mix(context), doc, prior),
                (tokens[~common], mix(tokens[~common]), doc[~common], None),
            ):
                target = (owner % np.uint64(shards)).astype(np.int64)
                order = np.argsort(target, kind="stable")
                edges = np.searchsorted(target[order], np.arange(shards + 1))
                for s in np.flatnonzero(np.diff(edges)):
                    mine = order[edges[s] : edges[s + 1]]
                    yield _batch({
                        "shard": int(s), "chunk": chunk, "keys": keys[mine].tobytes(),
                        "held_out": part.column("held_out").to_numpy(zero_copy_only=False).tobytes(),
                        "priors": None if priors is None else priors[mine].tobytes(),
                        "sizes": np.bincount(own_doc[mine], minlength=len(counts)).astype(np.int32).tobytes(),
                    }, _SENT)

    def answer(table: pa.Table) -> pa.Table:
        sent = table.to_pylist()
        out = [_batch(r, _ANSWERS) for r in sent if r["doc_ids"] is not None]

        def taught(asked: list[dict]) -> np.ndarray:
            """Keys of the training documents."""
            found = [np.zeros(0, np.uint64)]
            for r in asked:
                inside = np.repeat(~np.frombuffer(r["held_out"], bool), np.frombuffer(r["sizes"], np.int32))
                found.append(np.frombuffer(r["keys"], np.uint64)[inside])
            return np.concatenate(found)

        asked = [r for r in sent if r["priors"] is not None]
        trie = SuccessorTrie(taught(asked))
        # all questions at once, so that the trie is read once
        keys = np.frombuffer(b"".join(r["keys"] for r in asked), np.uint64)
        priors = np.frombuffer(b"".join(r["priors"] for r in asked), np.uint16)
        logs, at = trie.log10(keys, 10.0 ** from_code(priors)), 0
        for r in asked:
            sizes = np.frombuffer(r["sizes"], np.int32)
            own = logs[at : at + len(r["keys"]) // 8]
            at += len(own)
            score = np.bincount(np.repeat(np.arange(len(sizes)), sizes), own, len(sizes))
            out.append(_batch({"chunk": r["chunk"], "score": score.tobytes()}, _ANSWERS))
        asked = [r for r in sent if r["keys"] is not None and r["priors"] is None]
        words, counts = np.unique(taught(asked), return_counts=True)
        for r in asked:
            sizes, keys = np.frombuffer(r["sizes"], np.int32), np.frombuffer(r["keys"], np.uint64)
            count = np.zeros(len(keys), np.int64)
            if len(words):
                place = np.minimum(np.searchsorted(words, keys), len(words) - 1)
                count = np.where(words[place] == keys, counts[place], 0)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            base = np.log10((count + 1) / (shared.value.tokens + shared.value.words + 1))
            out.append(_batch({
                "chunk": r["chunk"], "base": np.bincount(doc, base, len(sizes)).tobytes(),
                "known": np.bincount(doc, count > 0, len(sizes)).astype(np.int64).tobytes(),
            }, _ANSWERS))
        return pa.Table.from_batches(out)

    def add_up(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        head = next(r for r in parts if r["doc_ids"] is not None)
        total = {
            name: sum(np.frombuffer(r[name], kind) for r in parts if r[name] is not None)
            for name, kind in (("known", np.int64), ("base", float), ("score", float))
        }
        columns = [
            pa.array(head["doc_ids"], pa.int64()), pa.array(np.frombuffer(head["held_out"], bool)),
            pa.array(np.frombuffer(head["tokens"], np.int64)), pa.array(total["known"]), pa.array(total["base"]),
            pa.array(total["score"]),
        ]
        return pa.table(columns, [c.split()[0] for c in _SCORED.split(", ")])

    answers = rows.mapInArrow(send, _SENT).groupBy("shard").applyInArrow(answer, _ANSWERS)
    scored = answers.groupBy("chunk").applyInArrow(add_up, _SCORED)
    return scored.withColumn("train_tokens", F.lit(known.tokens).cast("long"))

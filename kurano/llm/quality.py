"""Quality by perplexity under a model of trusted text.

Word trigrams of trusted documents give an interpolated modified Kneser-Ney model. Spark
counts them, joins each count with the totals of its context, and so finds each n-gram's
share and what its context leaves to shorter ones. Words that the trusted text does not hold
get their probability from their spelling, under a model of the same kind over bytes.

A small model is held by every task. A larger one stays dealt over the tasks: documents are
scored in groups, and each group is sent the n-grams of the model that its texts contain.

A document is kept if its perplexity is no higher than that of nearly all trusted
documents of its language, measured on trusted documents that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurano.llm.text import mix, word_places
from kurano.session import cut_lineage, work_area

#: Words and n-grams are known by hashes of 48 bits, which pack well when sorted.
UNUSED = np.uint64(16)
#: Hashes that stand for the place before a text and for its end.
START, END = np.uint64(0x9E3779B97F4A), np.uint64(0xC2B2AE3D27D4)
CLASSES = 33  # of the byte before the last: space, a to z, non-ASCII, digit, full stop, comma, other sign, capital
_CLASS = np.full(256, 31, np.int32)
_CLASS[list(b" \t\n\r")] = 0
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27
_CLASS[48:58] = 28
_CLASS[[46, 44]] = 29, 30
_CLASS[65:91] = 32


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, from how many
    n-grams occur one to four times."""
    n = [max(1, k) for k in (n1, n2, n3, n4)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]


def _smooth(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    cut = np.array([0, *discounts(*(int((counts == k).sum()) for k in (1, 2, 3, 4)))])[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    rest = np.where(total > 0, cut.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1)
    return np.maximum(counts - cut, 0) / np.maximum(total, 1) + rest * lower


def spelling_model(counts: np.ndarray) -> np.ndarray:
    """log P(byte | class of the byte two before, byte before), from the counts of all such triples."""
    three = counts.reshape(CLASSES, 256, 256)
    two = (three > 0).sum(axis=0)  # after how many classes each pair was seen
    one = (two > 0).sum(axis=0)
    single = _smooth(one, np.full(256, 1 / 256))
    return np.log(_smooth(three, _smooth(two, single))).ravel().astype(np.float32)


SLICE = 1 << 20
GROUP_BYTES = 8 << 20  # of text that is scored together
SHARD_BYTES = 40 << 20  # of text for each shard of the model


def slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in turn, about a million characters at a time; arrays over them take many times that."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


@dataclass
class Words:
    """The words of several texts, each text with an end, in three aligned rows."""

    second: np.ndarray  # the word two before
    before: np.ndarray
    word: np.ndarray
    first: np.ndarray  # the place of each text's first token
    starts: np.ndarray  # where each token begins among the bytes
    triples: np.ndarray  # the byte triple that ends at each byte

    @classmethod
    def of(cls, texts: list[str | None]) -> Words:
        raw = [(t or "").encode("utf-8", "surrogatepass") + b"\n" for t in texts]
        data = b"".join(raw)
        starts, hashes = word_places(data)
        hashes >>= UNUSED
        ends = np.cumsum([len(r) for r in raw]) - 1
        at = np.searchsorted(starts, ends)  # words before each end
        word, starts = np.insert(hashes, at, END), np.insert(starts, at, ends)
        first = np.insert(at + np.arange(1, len(raw) + 1), 0, 0)[:-1]
        before = np.roll(word, 1)
        before[first] = START
        second = np.roll(before, 1)
        second[first] = START
        flat = np.frombuffer(b"\n\n" + data, np.uint8).astype(np.int32)
        triples = (_CLASS[flat[:-2]] * 256 + flat[1:-1]) * 256 + flat[2:]
        triples[(ends[:-1] + 1).astype(int)] &= 0xFFFF  # nothing of the text before
        return cls(second, before, word, first, starts, triples)

    def keys(self) -> np.ndarray:
        """Sorted keys of all that a model is asked about these words."""
        pairs, three = pair_key(self.before, self.word), pair_key(pair_key(self.second, self.before), self.word)
        edge = np.array([START])
        return distinct([edge, pair_key(edge, edge), self.word, pairs, three])


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(3) + b) >> UNUSED


def distinct(keys: list[np.ndarray]) -> np.ndarray:
    """Sorted keys, each once. Faster here than ``np.unique``, which hashes them first."""
    every = np.sort(np.concatenate(keys))
    return every[np.diff(every, prepend=~every[:1]) != 0]


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys in few bytes: their distances, all lowest bytes first, compressed."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(steps.T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_values(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.float32).tobytes(), "zstd", asbytes=True)


def unpack_values(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * size, "zstd", asbytes=True), np.float32)


@dataclass
class Level:
    """Sorted keys with a value each; 0 for all others."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Level:
        return cls.sort(table["key"].to_numpy().view(np.uint64), table["value"].to_numpy())

    @classmethod
    def sort(cls, keys: np.ndarray, values: np.ndarray) -> Level:
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    @classmethod
    def unpack(cls, parts: pa.Table, is_left: bool) -> Level:
        """The level whose parts are among these rows of ``_PARTS``."""
        mine = parts.filter(pc.equal(parts["is_left"], is_left)).to_pylist()
        keys = [np.zeros(0, np.uint64), *(unpack(r["keys"], r["size"]) for r in mine)]
        values = [np.zeros(0, np.float32), *(unpack_values(r["values"], r["size"]) for r in mine)]
        return cls.sort(np.concatenate(keys), np.concatenate(values))

    @classmethod
    def join(cls, parts: list[Level]) -> Level:
        """One level of several whose keys follow one another."""
        keys, values = [np.zeros(0, np.uint64)], [np.zeros(0, np.float32)]
        return cls(np.concatenate(keys + [p.keys for p in parts]), np.concatenate(values + [p.values for p in parts]))

    def part(self, owner: int, is_left: bool) -> dict:
        """A row of ``_PARTS``."""
        values = pack_values(self.values)
        return {"owner": owner, "is_left": is_left, "size": len(self.keys), "keys": pack(self.keys), "values": values}

    def marks(self, keys: np.ndarray) -> dict:
        """Which of these keys the level has, and their values; whoever asked still knows the keys."""
        values = self.get(keys, np.nan)
        seen = ~np.isnan(values)
        packed = pa.compress(np.packbits(seen), "zstd", asbytes=True)
        return {"seen": packed, "size": int(seen.sum()), "values": pack_values(values[seen])}

    @classmethod
    def marked(cls, keys: np.ndarray, marks: dict) -> Level:
        """The part of a level that ``marks`` found among sorted keys."""
        bits = np.frombuffer(pa.decompress(marks["seen"], (len(keys) + 7) // 8, "zstd", asbytes=True), np.uint8)
        return cls(keys[np.unpackbits(bits, count=len(keys)).view(bool)], unpack_values(marks["values"], marks["size"]))

    def get(self, keys: np.ndarray, missing: float = 0.0) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), missing)
        order = np.argsort(keys)  # neighbours are found in the same part of the level
        asked, found = keys[order], np.empty(len(keys))
        place = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        found[order] = np.where(self.keys[place] == asked, self.values[place], missing)
        return found


@dataclass
class TrustedText:
    """Shares of n-grams of one to three words, and what each context leaves to shorter ones."""

    spelling: np.ndarray
    left: float
    shares: list[Level]
    lefts: list[Level]  # by contexts of one and two words

    def perplexities(self, texts: list[str | None]) -> np.ndarray:
        t = Words.of(texts)
        spelled = np.exp(np.add.reduceat(self.spelling[t.triples].astype(float), t.starts))
        p = self.shares[0].get(t.word) + self.left * spelled
        context = t.before
        for k, longer in enumerate((t.before, pair_key(t.second, t.before))):
            context = longer
            left = self.lefts[k].get(context, -1.0)
            seen = np.flatnonzero(left >= 0)  # elsewhere the shorter context decides alone
            p[seen] = self.shares[k + 1].get(pair_key(context[seen], t.word[seen])) + left[seen] * p[seen]
        logs = np.log(np.maximum(p, 1e-300))
        sizes = np.diff(np.append(t.starts[t.first], len(t.triples)))
        return np.exp(-np.add.reduceat(logs, t.first) / sizes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (part for batch in batches for part in slices(batch.column("text").to_pylist())):
        t = Words.of(texts)
        context = pair_key(t.second, t.before)
        _, at, n = np.unique(pair_key(context, t.word), return_index=True, return_counts=True)
        columns = [pa.array(c[at].view(np.int64)) for c in (context, t.before, t.word)]
        yield pa.record_batch([*columns, pa.array(n.astype(np.int64))], ["context", "before", "word", "n"])


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES * 65536, np.int64)
    for texts in (part for batch in batches for part in slices(batch.column("text").to_pylist())):
        total += np.bincount(Words.of(texts).triples, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["gram", "n"])


def _join_totals(counts: DataFrame, context: str) -> DataFrame:
    """Each n-gram's count beside the totals of its context, written to the shared folder.

    ``counts`` is partitioned by the context, so neither the totals nor the join shuffle."""
    n = F.col("n")
    totals = counts.groupBy(context).agg(
        F.sum(n).alias("total"), F.count_if(n == 1).alias("ones"), F.count_if(n == 2).alias("twos"),
        F.count("*").alias("kinds"), F.min("word").alias("lead"),
    )
    spark = counts.sparkSession
    path = f"{work_area(spark, 'trusted-text')}/{context}"
    counts.join(totals, context).write.parquet(path)
    return spark.read.parquet(path)


def _level(joined: DataFrame, context: str) -> tuple[DataFrame, DataFrame]:
    """Each n-gram's discounted share of its context, and what each context has left."""
    n = F.col("n")
    one, two, more = discounts(*joined.agg(*(F.count_if(n == k) for k in (1, 2, 3, 4))).first())
    share = (n - F.when(n == 1, one).when(n == 2, two).otherwise(more)) / F.col("total")
    left = F.expr(f"({one}D * ones + {two}D * twos + {more}D * (kinds - ones - twos)) / total")

    def join_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, word = (batch.column(c).to_numpy().view(np.uint64) for c in (context, "word"))
            yield pa.record_batch([pa.array(pair_key(owner, word).view(np.int64)), batch.column("value")], ["key", "value"])

    shares = joined.select(context, "word", share.cast("float").alias("value")).mapInArrow(join_keys, "key long, value float")
    return shares, joined.where("word = lead").select(F.col(context).alias("key"), left.cast("float").alias("value"))


@dataclass
class CountedText:
    """What ``TrustedText`` holds, as tables (key, value) of any size."""

    spelling: np.ndarray
    left: float
    shares: list[DataFrame]
    lefts: list[DataFrame]


def count_text(texts: DataFrame) -> CountedText:
    """The model of all ``texts`` (text)."""
    grams = texts.mapInArrow(_count_words, "context long, before long, word long, n long").repartition("context")
    three = _join_totals(grams.groupBy("context", "before", "word").agg(F.sum("n").alias("n")), "context")
    # shorter n-grams count the different words before them, not their occurrences
    pairs = three.select("before", "word").repartition("before")
    two = _join_totals(pairs.groupBy("before", "word").agg(F.count("*").alias("n")), "before")
    one, n = cut_lineage(two.groupBy(F.col("word").alias("key")).agg(F.count("*").alias("n"))), F.col("n")
    *few, kinds, total = one.agg(*(F.count_if(n == k) for k in (1, 2, 3, 4)), F.count("*"), F.sum(n)).first()
    cuts = discounts(*few)
    cut = F.when(n == 1, cuts[0]).when(n == 2, cuts[1]).otherwise(cuts[2])
    words = one.select("key", ((n - cut) / F.lit(float(total or 1))).cast("float").alias("value"))
    left = float(np.dot(cuts, [few[0], few[1], kinds - few[0] - few[1]])) / total if kinds else 1.0
    (pair_shares, pair_lefts), (shares, lefts) = _level(two, "before"), _level(three, "context")
    triples = texts.mapInArrow(_count_bytes, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES * 65536, np.int64)
    counts[triples["gram"].to_numpy()] = triples["n"].to_numpy()
    return CountedText(spelling_model(counts), left, [words, pair_shares, shares], [pair_lefts, lefts])


def learn(texts: DataFrame) -> TrustedText:
    """The model of ``texts`` (text) as a whole, for texts of a bounded size: every task holds it."""
    c = count_text(texts)
    return TrustedText(c.spelling, c.left, *([Level.of(t.toArrow()) for t in tables] for tables in (c.shares, c.lefts)))


def score_whole(docs: DataFrame, model: TrustedText) -> DataFrame:
    """``doc_id, lang, perplexity`` under a model that every task holds."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def perplexity(column: pa.Array) -> pa.Array:
        found = [shared.value.perplexities(texts) for texts in slices(column.to_pylist())]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return docs.select("doc_id", "lang", perplexity("text").alias("perplexity"))


_PARTS = "owner long, is_left boolean, size long, keys binary, values binary"
_PART_FIELDS = pa.schema([
    ("owner", pa.int64()), ("is_left", pa.bool_()), ("size", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())
])


#: What a shard has of the keys a group asked for: a mark for each, and the values of those it has.
_ANSWERS = "group long, shard long, is_left boolean, seen binary, size long, values binary"
_ANSWER_FIELDS = pa.schema([
    ("group", pa.int64()), ("shard", pa.int64()), ("is_left", pa.bool_()), ("seen", pa.binary()), ("size", pa.int64()),
    ("values", pa.binary()),
])


def _gather(batches: Iterator[pa.RecordBatch], rows: int = 1 << 20) -> Iterator[pa.Table]:
    """The batches in tables of about so many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def score_in_groups(docs: DataFrame, model: CountedText) -> DataFrame:
    """``doc_id, lang, perplexity`` under a model of any size.

    Each group of documents asks every shard of the model for the n-grams of its texts, once
    each, and is then scored with those that the model has. The answers do not repeat the n-grams."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, shards = size // GROUP_BYTES + 1, size // SHARD_BYTES + 1
    bounds = np.arange(1, shards, dtype=np.uint64) * np.uint64((1 << 48) // shards)  # of the keys in each shard
    grouped = docs.select("doc_id", "lang", "text", F.pmod(F.xxhash64("doc_id", "lang", "text"), F.lit(groups)).alias("group"))
    spelling, left = docs.sparkSession.sparkContext.broadcast(model.spelling), model.left

    def deal(table: DataFrame, is_left: bool) -> DataFrame:
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _gather(batches):
                level = Level.of(rows)
                cuts = np.searchsorted(level.keys, bounds)
                parts = map(Level, np.split(level.keys, cuts), np.split(level.values, cuts))
                yield pa.RecordBatch.from_pylist([p.part(s, is_left) for s, p in enumerate(parts)], _PART_FIELDS)

        return table.select("key", "value").mapInArrow(send, _PARTS)

    def keys_of(table: pa.Table) -> list[np.ndarray]:
        """What a group asks each shard; the same whatever the order of its texts."""
        keys = distinct([Words.of(texts).keys() for texts in slices(table["text"].to_pylist())])
        return np.split(keys, np.searchsorted(keys, bounds))

    def ask(table: pa.Table) -> pa.Table:
        parts = keys_of(table)
        group = [table["group"][0].as_py()] * shards
        return pa.table({"owner": np.arange(shards), "group": group, "size": [len(p) for p in parts], "keys": map(pack, parts)})

    def answer(asked: pa.Table, parts: pa.Table) -> pa.Table:
        found = []
        for is_left in (False, True):
            level = Level.unpack(parts, is_left)
            for row in asked.to_pylist():
                marks = level.marks(unpack(row["keys"], row["size"]))
                found.append({"group": row["group"], "shard": row["owner"], "is_left": is_left, **marks})
        return pa.Table.from_pylist(found, _ANSWER_FIELDS)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        asked = keys_of(table)
        levels: dict[bool, list[Level]] = {False: [], True: []}
        for row in answers.sort_by("shard").to_pylist():
            levels[row["is_left"]].append(Level.marked(asked[row["shard"]], row))
        shares, lefts = (Level.join(levels[is_left]) for is_left in (False, True))
        # words, pairs and triples have different keys, so one level serves all
        part = TrustedText(spelling.value, left, [shares] * 3, [lefts] * 2)
        found = np.concatenate([part.perplexities(texts) for texts in slices(table["text"].to_pylist())])
        return table.select(["doc_id", "lang"]).append_column("perplexity", pa.array(found))

    dealt = reduce(DataFrame.unionAll, [deal(t, False) for t in model.shares] + [deal(t, True) for t in model.lefts])
    asked = grouped.groupBy("group").applyInArrow(ask, "owner long, group long, size long, keys binary")
    answers = asked.groupBy("owner").cogroup(dealt.groupBy("owner")).applyInArrow(answer, _ANSWERS)
    result = docs.select("doc_id", "lang", F.lit(0.0).alias("perplexity")).schema
    return grouped.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(score, result)


def classify_quality(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.98, most_bytes: int = 16_000_000
) -> DataFrame:
    """``doc_id, lang, perplexity, keep`` for each document of ``docs`` (doc_id, text, lang).

    ``trusted`` has the doc_id of trusted documents. The model learns from four fifths of
    them; if these are more than ``most_bytes`` of text, no task holds it whole. The threshold of a language is the
    ``quantile`` of the perplexities of its other trusted documents; a language without any
    (NULL is one language) keeps all. Perplexity is a byte's, so that texts of long and of short
    words compare; each text has one end, and NULL and empty texts are only that. Repeated
    rows stay. No documents, no rows.
    """
    known = trusted.select(F.col("doc_id").alias("_id")).where("_id IS NOT NULL").distinct()
    rows = docs.select("doc_id", "text", "lang")
    mine = F.col("doc_id") == F.col("_id")

    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 << 20))

    part = int(0.8 * (1 << 20))
    # chosen before the join, so that no other texts are shuffled
    texts = rows.where(place("doc_id") < part)
    sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(known, mine, "left_semi")
    texts = texts.join(known, mine, "left_semi").select("text")
    small = (sizes.agg(F.sum("size")).first()[0] or 0) <= most_bytes
    scored = cut_lineage(score_whole(rows, learn(texts)) if small else score_in_groups(rows, count_text(texts)))
    unseen = scored.join(known.where(place("_id") >= part), mine, "left_semi")
    limits = unseen.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("perplexity", quantile, 10_000).alias("most"))
    joined = scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
    keep = F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(True))
    return joined.select("doc_id", "lang", "perplexity", keep.alias("keep"))

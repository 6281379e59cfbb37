"""Toxicity of texts whose insults may be disguised.

A disguised word is a noisy copy of a plain one: letters become look-alike
signs, are repeated, masked or set apart. Each such token becomes a lattice of
the letters it may stand for, and a Viterbi search under a character trigram
model picks the likeliest word. In a run of letters set apart, any gap may also end a
word; the same search, with the frequencies of known words, finds where. The classifier then sees plain and restored
words alike.

The classifier weighs each word by how often labelled documents with it are
toxic, and a logistic regression over a document's strongest words turns
that into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurano.llm.text import LOWER
from kurano.session import cut_lineage

#: a sign and the letters it may stand for
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "abcdefghijklmnopqrstuvwxyz",
}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 28  # outside a word, a to z, any other letter
PRIOR_DOCUMENTS = 8
FEATURES = 4

_WORD = re.compile(r"[^\W\d_]+")
_SIGNS = re.escape("".join(LOOKALIKES))
_DISGUISED = re.compile(rf"(?<![\w{_SIGNS}])(?=[{_SIGNS}]*[^\W\d_])[^\W_{_SIGNS}]*[{_SIGNS}][\w{_SIGNS}]*")
_STRETCHED = re.compile(r"(?<!\w)[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")
_THREE_ALIKE = re.compile(r"([^\W\d_])\1\1")
_MARKS = ".,;:?\"'"  # at the ends of a token they are punctuation
_SPACED = re.compile(rf"(?<!\w)(?:[^\W_]|[{_SIGNS}])(?:[ ._-][^\W_]|[ ._-][{_SIGNS}]){{3,}}(?!\w)")
_LONG_REPEAT = re.compile(r"(.)\1{3,}")
_PUNCTUATION = "".join(s for s in LOOKALIKES if not s.isdigit())  # at the end of a word it may be just that
_LONGEST = 40  # letters, repeated ones shortened; longer tokens are keys and links, not words
_LONGEST_APART = 20
_UNKNOWN = 0.01  # share of words that are not known

_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[list(LETTERS.encode())] = np.arange(1, 27)
_SYMBOL[128:] = 27
_SYMBOL_OF = {c: i for i, c in enumerate(LETTERS, 1)}


def _readings(token: str) -> Iterator[str]:
    """The token, and what is left of it if signs at its end are punctuation."""
    token = _LONG_REPEAT.sub(r"\1\1\1", token).rstrip("_")
    while token and len(token) <= _LONGEST:
        yield token
        if token[-1] not in _PUNCTUATION:
            break
        token = token[:-1]


class Decoder:
    """Restores disguised words under log probabilities of character trigrams. ``known``
    words and their counts help to tell words apart whose letters are set apart."""

    def __init__(self, trigrams: np.ndarray, known: Mapping[str, int] | None = None) -> None:
        self.known = known or {}
        self.total = sum(self.known.values()) or 1
        counts = trigrams.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
        self.model = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()
        self.likeliest = lru_cache(1 << 15)(self._likeliest)
        self.token_words = lru_cache(1 << 16)(self._token_words)

    def restore(self, token: str) -> str:
        if token.isalpha() and not _THREE_ALIKE.search(token):
            return token
        return self.likeliest(token)[1]

    def _likeliest(self, token: str) -> tuple[float, str]:
        """Likeliest plain word and its log probability. A path keeps its last two symbols; of a letter that
        stands three times or more, one or two are kept."""
        runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", token)]
        best = {(0, 0): (0.0, "")}
        for sign, n in runs:
            fresh: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, word) in best.items():
                for letters in self._spellings(sign, n):
                    x, y, total = a, b, score
                    for letter in letters:
                        s = _SYMBOL_OF.get(letter, 27)
                        total += self.model[x][y][s]
                        x, y = y, s
                    if (x, y) not in fresh or total > fresh[x, y][0]:
                        fresh[x, y] = (total, word + letters)
            best = fresh
        return max((score + self.model[a][b][0], word) for (a, b), (score, word) in best.items())

    @staticmethod
    def _spellings(sign: str, n: int) -> list[str]:
        options = LOOKALIKES.get(sign, sign)
        return [c * k for c in options for k in ((n,) if n < 3 else (1, 2))]

    def _token_words(self, token: str) -> frozenset[str]:
        """Words of a stretch without white space, restored ones included."""
        disguised = {m[0] for m in _DISGUISED.finditer(token)} | {m[0] for m in _STRETCHED.finditer(token)}
        return frozenset(_WORD.findall(token)) | {self.restore(r) for t in disguised for r in _readings(t)}

    def _spaced_words(self, run: str) -> set[str]:
        """Words of single letters and signs set apart: as one, and split where that is likeliest."""
        run = _LONG_REPEAT.sub(r"\1\1\1", run[::2])
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]  # up to each letter: score, last word's start, last word
        for end in range(1, len(run) + 1):
            options = []
            for start in range(max(0, end - _LONGEST_APART), end):
                score, word = self.likeliest(run[start:end])
                chance = _UNKNOWN * math.exp(score) + self.known.get(word, 0) / self.total
                options.append((best[start][0] + math.log(chance + 1e-300), start, word))
            best.append(max(options))
        found, end = set(map(self.restore, _readings(run))), len(run)
        while end:
            _, end, word = best[end]
            found.add(word)
        return found

    def words(self, text: str | None) -> set[str]:
        """Distinct lower-case words, restored ones included. Tokens of letters alone
        are words as they stand; only the others are looked at closely."""
        lower = (text or "").lower()
        tokens = {t.strip(_MARKS) for t in set(lower.split())}
        found = {t for t in tokens if t.isalpha()}
        stretched = _STRETCHED.finditer(" ".join(found)) if _THREE_ALIKE.search(lower) else ()
        restored = {self.restore(r) for m in stretched for r in _readings(m[0])}
        found = found.union(restored, *map(self.token_words, tokens - found))
        spaced = {m[0] for m in _SPACED.finditer(lower)}
        return found.union(*(self._spaced_words(run) for run in spaced if any(map(str.isalpha, run))))


def character_trigrams(texts: DataFrame) -> np.ndarray:
    """Counts of all character trigrams of ``text``, over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                raw = np.frombuffer(f" {text or ''} ".encode().translate(LOWER), np.uint8)
                s = _SYMBOL[raw]
                s = s[np.append(True, (s[1:] > 0) | (s[:-1] > 0))]  # one symbol between words
                s = np.concatenate(([0], s))
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["trigram", "n"])

    rows = texts.select("text").mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    table = rows.toPandas()  # at most 28 cubed rows
    out = np.zeros(SYMBOLS**3)
    out[table["trigram"].to_numpy(np.int64)] = table["n"]
    return out


@dataclass
class Model:
    """What a scorer needs: the decoder's trigrams, words with their toxic and
    clean document counts, the share of toxic documents, and the regression."""

    trigrams: np.ndarray
    words: dict[str, tuple[int, int]]
    share: float
    weights: np.ndarray

    def decoder(self) -> Decoder:
        return Decoder(self.trigrams, {w: t + c for w, (t, c) in self.words.items()})

    def features(self, words: Iterable[str], label: int | None = None) -> list[float]:
        """Log odds of the strongest word, of the next, how many are strong, 1.
        A training document's own label is taken out of its words' counts."""
        toxic_self, clean_self = int(label == 1), int(label == 0)
        rates = []
        for w in words:
            if w in self.words:
                t, c = self.words[w]
                t, c = t - toxic_self, c - clean_self
                rates.append((t + PRIOR_DOCUMENTS * self.share) / (t + c + PRIOR_DOCUMENTS))
        rates.sort(reverse=True)
        top = [math.log(r / (1 - r)) for r in [*rates[:2], self.share, self.share][:2]]
        return [*top, math.log1p(sum(r > 0.5 for r in rates)), 1.0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.01 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return w


def _labelled(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """``text, toxic`` of about ``most_rows`` labelled documents at most, equal texts
    once. Only ids and text hashes are shuffled; the bounded choice is then
    sent to where the texts are."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(known, "doc_id")
    distinct = texts.groupBy("hash").agg(F.max(F.struct("toxic", "doc_id")).alias("row")).select("hash", "row.*")
    distinct = cut_lineage(distinct)
    part = min(1.0, most_rows / max(1, distinct.count()))
    chosen = distinct.where(F.pmod("hash", F.lit(1 << 20)) < math.ceil(part * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")


def train(docs: DataFrame, labels: DataFrame, most_words: int = 200_000, most_rows: int = 100_000) -> Model:
    """Learns from the documents of ``docs`` that ``labels`` (doc_id, toxic) covers.

    The character model covers all of ``docs``. Words and regression learn from
    about ``most_rows`` labelled documents, chosen by a hash of their text; equal texts
    count once, as toxic if any copy is. Of the words seen in two toxic documents or
    more, the ``most_words`` most frequent are kept. Rows whose label is neither 0
    nor 1 teach nothing. Without labels of both kinds every text scores the
    share of toxic documents.
    """
    context = docs.sparkSession.sparkContext
    trigrams = character_trigrams(docs)
    taught = _labelled(docs, labels, most_rows)
    sums = taught.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (sums[1] + 0.5) / (sums[0] + 1)
    model = Model(trigrams, {}, share, np.array([0.0, 0.0, 0.0, math.log(share / (1 - share))]))
    if not 0 < sums[1] < sums[0]:
        return model

    def counts(rows: DataFrame, among: dict[str, int] | None) -> DataFrame:
        """Number of documents with each word, of those in ``among`` if given."""
        shared = context.broadcast((trigrams, among))

        @F.arrow_udf("array<string>")
        def words_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chars, wanted = shared.value
            decoder = Decoder(chars, wanted)
            for texts in batches:
                found = (decoder.words(t) for t in texts.to_pylist())
                kept = [sorted(w & wanted.keys() if wanted is not None else w) for w in found]
                yield pa.array(kept, pa.list_(pa.string()))

        return rows.select(F.explode(words_of("text")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))

    toxic = counts(taught.where("toxic = 1"), None).where("n > 1").orderBy(F.desc("n"), "word").limit(most_words)
    in_toxic = {r.word: r.n for r in toxic.collect()}
    in_clean = {r.word: r.n for r in counts(taught.where("toxic = 0"), in_toxic).collect()}
    model.words = {w: (n, in_clean.get(w, 0)) for w, n in in_toxic.items()}
    shared_model = context.broadcast(model)

    @F.arrow_udf("array<double>")
    def features_of(texts: pa.Array, labels: pa.Array) -> pa.Array:
        m = shared_model.value
        decoder = m.decoder()
        pairs = zip(texts.to_pylist(), labels.to_pylist(), strict=True)
        return pa.array([m.features(decoder.words(t), y) for t, y in pairs], pa.list_(pa.float64()))

    fitted = taught.select(features_of("text", "toxic").alias("x"), "toxic").toPandas()
    model.weights = _regression(np.stack(fitted["x"].to_list()), fitted["toxic"].to_numpy(float))
    return model


def toxicity(docs: DataFrame, model: Model, column: str = "text") -> Column:
    """Probability, 0 to 1, that a text is toxic. NULL and empty texts hold no
    words and score as such; equal texts score the same."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        decoder = m.decoder()  # remembers restored words from batch to batch
        for texts in batches:
            x = np.array([m.features(decoder.words(t)) for t in texts.to_pylist()]).reshape(-1, FEATURES)
            yield pa.array(m.score(x))

    return score(F.col(column))

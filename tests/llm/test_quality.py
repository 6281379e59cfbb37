"""Quality by perplexity: against a plain Kneser-Ney model, and what it keeps."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kurano.llm import quality


def plain_model(texts):
    """Probability of a word after two others, by dictionaries."""
    three = Counter()
    for text in texts:
        words = ["<", "<", *text.split(), ">"]
        three.update(zip(words, words[1:], words[2:], strict=False))
    two = Counter(g[1:] for g in three)
    one = Counter(g[1:] for g in two)

    def level(counts, lower):
        d = quality.discounts(*(sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)))
        total, left = Counter(), Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            left[gram[:-1]] += d[min(n, 3) - 1]

        def probability(gram, spelled):
            rest = lower(gram[1:], spelled)
            if not total[gram[:-1]]:
                return rest
            n = counts[gram]
            own = n - d[min(n, 3) - 1] if n else 0
            return (own + left[gram[:-1]] * rest) / total[gram[:-1]]

        return probability

    return level(three, level(two, level(one, lambda gram, spelled: spelled)))


def test_perplexity_equals_a_plain_model(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab cd Ef gh ij é 日本 kl".split(), k=rng.randint(0, 30))) for _ in range(80)]
    model = quality.learn(spark.createDataFrame([(t,) for t in texts[:60]], "text string").repartition(3))
    plain = plain_model(texts[:60])
    asked = [*texts[60:], "", "ab neverseen cd", "ab " * 3000]
    found = model.perplexities(asked)
    for text, perplexity in zip(asked, found, strict=True):
        words = text.split()
        padded, logs, at = ["<", "<", *words, ">"], 0.0, 0
        spelling = model.spelling[quality.Words.of([text]).triples].astype(float)
        starts = []
        for w in words:
            starts.append(text.encode().index(w.encode(), at))
            at = starts[-1] + len(w.encode())
        edges = [*starts, len(text.encode()), len(text.encode()) + 1]
        for i, gram in enumerate(zip(padded, padded[1:], padded[2:], strict=False)):
            logs += math.log(plain(gram, math.exp(spelling[edges[i] : edges[i + 1]].sum())))
        assert math.isclose(perplexity, math.exp(-logs / (len(text.encode()) + 1)), rel_tol=1e-4)


def test_spelling_probabilities_sum_to_one():
    model = quality.spelling_model(np.arange(quality.CLASSES * 65536) % 5)
    assert np.allclose(np.exp(model.reshape(-1, 256).astype(float)).sum(axis=1), 1, atol=1e-4)


def test_keeps_text_like_the_trusted(spark):
    rng = random.Random(2)

    def text(words):
        return " ".join(rng.choices(words, k=60))

    good, bad = "the cat sat on a warm mat and slept well".split(), "QX!! ZZ#9 %%% JKQ 0x7f".split()
    rows = [(i, text(good), "en", "x") for i in range(60)] + [(i, text(bad), "en", "x") for i in range(60, 70)]
    rows += [(70, text(bad), None, "x"), (71, None, "fr", "x"), (0, rows[0][1], "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity string")
    found = quality.classify_quality(docs, docs.where("doc_id < 50"), quantile=1.0).collect()
    assert len(found) == len(rows)  # repeated rows stay
    keep = {r.doc_id: r.keep for r in found}
    assert all(keep[i] for i in range(50)) and sum(keep[i] for i in range(50, 60)) >= 8
    assert not any(keep[i] for i in range(60, 70))
    assert keep[70] and keep[71]  # languages without trusted text


def test_tables_without_rows_or_trusted_text(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (None, "", None)], "doc_id long, text string, lang string")
    none = docs.where(F.lit(False))
    assert quality.classify_quality(none, none).count() == 0
    assert [r.keep for r in quality.classify_quality(docs, none).collect()] == [True, True]


def test_large_trusted_text_is_learned_whole(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUP_BYTES", 2000)
    monkeypatch.setattr(quality, "SHARD_BYTES", 5000)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))), "en") for i in range(200)]
    rows += [(None, "w1 w2", None), (300, None, "fr"), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 150")
    whole, dealt = (
        sorted(quality.classify_quality(docs, trusted, most_bytes=n).collect(), key=str) for n in (1 << 30, 100)
    )
    assert len(whole) == len(dealt) == len(rows)
    for a, b in zip(whole, dealt, strict=True):
        assert (a.doc_id, a.lang, a.keep) == (b.doc_id, b.lang, b.keep)
        assert math.isclose(a.perplexity, b.perplexity, rel_tol=1e-6)


def test_answers_do_not_repeat_the_keys():
    rng = np.random.default_rng(4)
    keys = np.unique(rng.integers(0, 1 << 48, 20_000, dtype=np.uint64))
    level = quality.Level(keys[::2], np.full(len(keys[::2]), 0.25, np.float32))
    marks = level.marks(keys)
    found = quality.Level.marked(keys, marks)
    assert np.array_equal(found.keys, level.keys) and np.array_equal(found.values, level.values)
    assert len(marks["seen"]) + len(marks["values"]) < len(keys)  # the keys alone would take four times that
    none = quality.Level.marked(keys[:0], level.marks(keys[:0]))
    assert len(none.keys) == len(none.values) == 0

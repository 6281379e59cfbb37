"""Repeated passages, spelling variants and ranked search against brute force, on small made-up
rows with NULL, empty, repeated and very long texts and clashing column names."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from kurano.llm import lexical, repeats, spelling

COLUMNS = "doc_id long, text string, block string, word string, score string"


def _table(spark, rows):
    return spark.createDataFrame([(*r, "b", "w", "s") for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    words = ["harbour", "harbor", "harbours", "étude", "etude", "Market", "markets", "of", "n1", "ÉTUDE", "garden"]
    lines = [" ".join(rng.choice(words) + rng.choice(["", "", "s"]) for _ in range(9)) for _ in range(12)]
    made = [(i, "\n".join(rng.choice(lines) + str(rng.randint(0, 3)) for _ in range(rng.randint(0, 6)))) for i in range(60)]
    made += [(60, None), (61, ""), (62, "aé" * 40_000), (63, "aé" * 60), (64, "x" * 50), (65, "x" * 49), (None, lines[0])]
    return [*made, made[5], made[5], (made[5][0], lines[3])]


def _without_repeats(rows, length=50):
    first: dict[bytes, float] = {}
    texts = [(math.inf if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for p in range(len(text) - length + 1):
            key = text[p : p + length]
            first[key] = min(first.get(key, i), i)
    for i, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if first[text[p : p + length]] < i:
                gone[p : p + length] = b"\1" * length
        yield len(text), sum(gone), bytes(b for b, g in zip(text, gone, strict=True) if not g)


@pytest.mark.parametrize("block_bytes", [8_000_000, 40_000])  # in one block, and across several
def test_repeated_passages(spark, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "SHARD_ANCHORS", block_bytes // 40)
    found = repeats.remove_repeats(_table(spark, rows)).collect()
    want = Counter((i, *r) for (i, _), r in zip(rows, _without_repeats(rows), strict=True))
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found) == want
    for r in found:
        assert r["n_removed"] == sum(end - start for start, end in r["spans"])
        assert all(a[1] < b[0] for a, b in zip(r["spans"], r["spans"][1:], strict=False))


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants(spark, rows, monkeypatch):
    monkeypatch.setattr(spelling, "LARGE_GROUP", 4)  # so that groups are halved again
    monkeypatch.setattr(spelling, "SMALL_GROUP", 2)
    seen: Counter[str] = Counter()
    for _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            seen["".join(c.lower() if c.isascii() else c for c in run)] += 1
    words = {w: n for w, n in seen.items() if len(w) >= 5 and n >= 3}
    want = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if _one_edit(w, v))
        best = near[0] if near and -near[0][0] >= 2 * n else None
        want[w] = (best and best[1], n, len(near), best and -best[0])
    got = {r["word"]: r for r in spelling.spelling_variants(_table(spark, rows)).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == want
    assert any(r["form"] for r in got.values())
    for w, r in got.items():
        while want[w][0]:
            w = want[w][0]
        assert r["root"] == w


def test_counting_many_different_words_takes_little_memory():
    texts = [" ".join("".join(chr(97 + (i * 200 + j) // 26**k % 26) for k in range(6)) for j in range(200)) for i in range(2000)]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    tracemalloc.start()
    words = sum(found.num_rows for found in spelling._count(iter([batch]), spelling.words_of))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 400_000
    assert most < 20e6


def test_near_words_equal_brute_force():
    rng = random.Random(2)
    for alphabet in ("ab", "abcde"):
        for _ in range(50):
            words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(2, 7))) for _ in range(40)}
            want = sorted(tuple(sorted((a, b))) for a in words for b in words if a < b and _one_edit(a, b))
            found = [pair for size in range(1, 8) for pair in spelling.near_pairs(
                [w for w in words if len(w) in (size, size + 1)], size, 0, size)]
            assert sorted(tuple(sorted(p)) for p in found) == want


def _ranked(docs, items, k):
    def words(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    held = [(math.inf if i is None else i, Counter(words(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, tokens = len(held), sum(n for *_, n in held)
    df = Counter(w for _, c, _ in held for w in c)
    for item, text in items:
        scores = []
        for i, c, n in held:
            m = 75 + 25 * n * n_docs // tokens
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text) if c[w])
            if score > 0:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, None if i == math.inf else i, -score


@pytest.mark.parametrize("most_words", [50_000, 3])  # all items at once, and in parts
def test_ranked_search(spark, rows, monkeypatch, most_words):
    monkeypatch.setattr(lexical, "FIRST", 4)  # so that blocks are searched
    monkeypatch.setattr(lexical, "BLOCK", 3)
    items = [(1, "harbour market Market n1"), (2, "étude, garden!"), (3, "unknown"), (4, None), (5, "")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = [tuple(r) for r in lexical.rank_documents(_table(spark, rows), table, 7, most_words).collect()]
    assert sorted(got) == sorted(_ranked(rows, items, 7))


def test_no_documents_give_no_rows(spark):
    none = _table(spark, [])
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert spelling.spelling_variants(none).count() == 0
    assert lexical.rank_documents(none, items).count() == 0
    assert lexical.rank_documents(_table(spark, [(1, "a")]), items.where("false")).count() == 0

"""Spelling variants: words of a corpus that are one edit apart, and the form each belongs to.

Two words one edit apart agree in the first or in the last half of the shorter one. So
each word joins one group per half, with words of its own length and one longer, and
only the other half is left to compare. Groups that are still large are halved again.

Within a group the remaining halves are sorted. A word is compared with the whole list by
one edit matrix of which only the diagonal and its neighbours are kept: neighbours in the
list share a prefix, so the rows of that prefix stay, and where a prefix is already two
edits away, all words that share it are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurano.session import cut_lineage

#: Latin-1 bytes to lower case, for A-Z alone; all but letters (A-Z, a-z and from À on) to spaces
LETTERS = bytes(b if b >= 0xC0 else (b | 32 if 65 <= b & ~32 <= 90 else 32) for b in range(256))
MOST_WORDS = 100_000  # counted in a task before they are passed on
READ_ROWS = 500  # texts turned into Python strings at a time
LARGE_GROUP = 50_000  # words; larger groups are halved before they go to a task
SMALL_GROUP = 8  # words; larger groups are halved inside their task
TASK_ROWS = 100_000  # compared in a task; as Python objects they take many times their size
FAR = 2  # any distance of two edits or more


def words_of(text: str | None) -> list[bytes]:
    """The runs of letters of a text in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch], read: Callable[..., list[bytes]]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        words = pa.array((w.decode("latin-1") for w in seen), pa.string())
        return pa.record_batch([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

    seen: Counter[bytes] = Counter()
    for batch in batches:
        for start in range(0, batch.num_rows, READ_ROWS):
            for row in zip(*(c.to_pylist() for c in batch.slice(start, READ_ROWS).columns), strict=True):
                seen.update(read(*row))
                if len(seen) > MOST_WORDS:
                    yield counted()
                    seen.clear()
    yield counted()


def count_words(docs: DataFrame, read: Callable[..., list[bytes]] = words_of) -> DataFrame:
    """``word, n`` for the words that ``read`` finds in the columns of each row; by default
    runs of A-Z, a-z and the characters from À to ÿ, with A-Z counted as a-z."""
    found = docs.mapInArrow(lambda batches: _count(batches, read), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def near_in_list(word: str, words: Sequence[str], shared: Sequence[int]) -> list[int]:
    """Positions in the sorted ``words`` of those exactly one edit from ``word``.

    ``shared[i]`` is the length of the prefix that ``words[i]`` shares with the one before.
    """
    size, n, i = len(word), len(words), 0
    found = []
    # rows[d]: distances of a candidate's first d letters to word's first d-1, d and d+1
    rows = [(FAR, 0, 1)]
    while i < n:
        other = words[i]
        del rows[shared[i] + 1 :]
        low, mid, high = rows[-1]
        for d in range(len(rows), len(other) + 1):
            letter = other[d - 1]
            # aslant, from above and from the left; columns outside the word are far
            a = b = c = FAR
            if 2 <= d <= size + 1:
                a = low if word[d - 2] == letter else low + 1
            if a > mid + 1:
                a = mid + 1
            if d <= size:
                b = min(mid if word[d - 1] == letter else mid + 1, a + 1, high + 1)
                if d < size:
                    c = min(high if word[d] == letter else high + 1, b + 1)
            if a >= FAR and b >= FAR and c >= FAR:
                i += 1
                while i < n and shared[i] >= d:
                    i += 1
                break
            low, mid, high = a, b, c
            rows.append((a, b, c))
        else:
            edge = size - len(other)
            if -1 <= edge <= 1 and (low, mid, high)[edge + 1] == 1:
                found.append(i)
            i += 1
    return found


def near_pairs(words: Sequence[str], size: int, start: int, end: int) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart among words of ``size`` letters and one more that agree outside
    the letters ``start`` to ``end`` of the shorter; the shorter, or the first, comes first."""
    if len(words) > SMALL_GROUP and end - start > 1:
        middle = (start + end) // 2
        for a, z, left, right in ((middle, end, start, middle), (start, middle, middle, end)):
            parts: dict[str, list[str]] = {}
            for w in words:
                at = len(w) - size if a == start else 0
                parts.setdefault(w[left + at : right + at], []).append(w)
            for part in parts.values():
                if len(part) > 1:
                    yield from near_pairs(part, size, a, z)
        return
    ordered = sorted((w[start : end + len(w) - size], w) for w in words)
    rest = [r for r, _ in ordered]
    shared = [0]
    for a, b in pairwise(rest):
        k = 0
        while k < len(a) and a[k] == b[k]:
            k += 1
        shared.append(k)
    for own, w in ordered:
        if len(w) != size:
            continue
        for i in near_in_list(own, rest, shared):
            other = ordered[i][1]
            # a letter added between two halves is found in both: the first half counts
            twice = end < size and len(other) > size and rest[i].startswith(own)
            if not twice and (len(other) > size or w < other):
                yield w, other


def _halves(groups: DataFrame) -> DataFrame:
    """Each group's words in two new groups: by the first and by the last half of what is
    still to compare."""
    middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
    extra = F.length("word") - F.col("size")

    def part(side: int, left, right, start, end):
        text = F.substring("word", left + 1, right - left)
        return F.struct(F.xxhash64("key", F.lit(side), text).alias("key"), start.alias("start"), end.alias("end"))

    first = part(0, F.col("start"), middle, middle, F.col("end"))
    last = part(1, middle + extra, F.col("end") + extra, F.col("start"), middle)
    split = groups.withColumn("half", F.explode(F.array(first, last)))
    return split.select("word", "n", "size", "half.*")


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``word, n_near, best`` for each word with others one edit away; ``best`` is the most
    frequent of them with its count (ties: the first in code-point order)."""
    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    whole = words.select("word", "n", size).where(F.col("size") >= shortest)
    whole = whole.select("word", "n", "size", F.col("size").cast("long").alias("key"), F.lit(0).alias("start"),
                         F.col("size").alias("end"))
    pending, ready = _halves(whole), None
    while True:  # at most once per halving of the longest word; usually once
        sizes = pending.groupBy("key").agg(F.count("*").alias("rows"), F.max(F.col("end") - F.col("start")).alias("left"))
        large = cut_lineage(sizes.where((F.col("rows") > LARGE_GROUP) & (F.col("left") > 1)).select("key"))
        if large.isEmpty():
            ready = pending if ready is None else ready.unionByName(pending)
            break
        small = pending.join(large, "key", "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        pending = cut_lineage(_halves(pending.join(large, "key", "left_semi")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        rows = list(zip(*(table[c].to_pylist() for c in ("key", "word", "size", "start", "end")), strict=True))
        count = dict(zip(table["word"].to_pylist(), table["n"].to_pylist(), strict=True))
        keys = [r[0] for r in rows]
        near: Counter[str] = Counter()
        best: dict[str, tuple[int, str]] = {}
        at = 0
        while at < len(rows):
            key, _, size, start, end = rows[at]
            stop = at + 1
            if stop < len(rows) and keys[stop] == key:
                stop = bisect_left(keys, key + 1, stop)
                for pair in near_pairs([r[1] for r in rows[at:stop]], size, start, end):
                    for word, other in (pair, pair[::-1]):
                        near[word] += 1
                        best[word] = min(best.get(word, (1, "")), (-count[other], other))
            at = stop
        return pa.table({"word": pa.array(list(near), pa.string()), "n_near": pa.array(list(near.values()), pa.int64()),
                         "minus_n": pa.array([best[w][0] for w in near], pa.int64()),
                         "other": pa.array([best[w][1] for w in near], pa.string())})

    tasks = words.count() * 4 // TASK_ROWS + 1
    found = ready.withColumn("task", F.pmod("key", F.lit(tasks))).groupBy("task").applyInArrow(
        compare, "word string, n_near long, minus_n long, other string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "other")).alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms, two links becoming one in each
    round. A form is at least twice as frequent as its word, so chains are short and end."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(links.join(ahead, "root", "left"))
        if moved.where("next IS NOT NULL").isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2,
    columns: Sequence[str] = ("text",), read: Callable[..., list[bytes]] = words_of,
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``text`` with at least
    ``shortest`` letters and ``fewest`` occurrences.

    ``n_near`` counts the words that one inserted, deleted or replaced letter makes of it.
    ``form`` is the most frequent of these (ties: the first in code-point order), if it
    occurs ``times`` times as often or more, with its count ``form_n``; else both are NULL. ``root`` is
    where following the forms ends: the word itself if it has none. ``read`` turns the
    ``columns`` of a row into its words, as lower-case Latin-1 bytes.

    NULL and empty texts have no words, repeated rows count again, other columns are
    ignored, and no documents give no rows.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    counted = count_words(docs.select(*columns), read)
    words = cut_lineage(counted.where((F.length("word") >= shortest) & (F.col("n") >= fewest)))
    near = near_words(words, shortest)
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    joined = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.minus_n")).alias("form_n")))
    roots = follow_forms(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

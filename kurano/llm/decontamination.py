"""Passages of test items inside training texts.

The items' words build generalised suffix automata, of which every task holds one
at a time. A document's words stream through it; after each word the automaton
knows the longest match that ends there. Once that length reaches a window, the
matched words are part of an item, whatever item and place it began at, in time
that grows with the text and not with the number of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurano.llm.text import LOWER

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FOUND_TYPE = "struct<n_words:long,n_hit:long,items:array<long>,kept:string>"
FOUND_ARROW = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("kept", pa.string())]
)


class Passages:
    """Suffix automaton over the words of all items."""

    def __init__(self, items: Sequence[tuple[int, str | None]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [0], [0]
        words = [(item, WORD.findall((text or "").encode().translate(LOWER))) for item, text in items]
        for _, w in words:
            self._add(w)
        order = sorted(range(len(self.next)), key=self.length.__getitem__)
        #: the state of a match's last ``window`` words
        self.tail = [0] * len(order)
        for s in order:
            self.tail[s] = s if self.length[self.link[s]] < window else self.tail[self.link[s]]
        self.items: dict[int, set[int]] = {}
        self.short: dict[int, dict[int, set[int]]] = {}
        for item, w in words:
            state = 0
            for i, word in enumerate(w):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.items.setdefault(self.tail[state], set()).add(item)
            if 0 < len(w) < window:
                self.short.setdefault(state, {}).setdefault(len(w), set()).add(item)
        #: the nearest state, itself or by suffix links, that ends a short item
        self.short_up = [0] * len(order)
        for s in order[1:]:
            self.short_up[s] = s if s in self.short else self.short_up[self.link[s]]

    def _state(self, length: int, link: int, follow: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        return len(self.next) - 1

    def _split(self, p: int, q: int, word: bytes) -> int:
        """The state for p's longest string and ``word``, apart from q's longer ones."""
        if self.length[q] == self.length[p] + 1:
            return q
        twin = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = twin
        while self.next[p].get(word) == q:
            self.next[p][word] = twin
            if p == 0:
                break
            p = self.link[p]
        return twin

    def _add(self, words: Sequence[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, self.next[last][word], word)
                continue
            fresh, p = self._state(self.length[last] + 1, 0, {}), last
            while word not in self.next[p]:
                self.next[p][word] = fresh
                if p == 0:
                    break
                p = self.link[p]
            if self.next[p][word] != fresh:
                self.link[fresh] = self._split(p, self.next[p][word], word)
            last = fresh

    def find(self, words: Sequence[bytes]) -> tuple[list[list[int]], set[int]]:
        """Hit stretches of words as [first, last], in order and apart, and the items."""
        follow, link, length, short_up = self.next, self.link, self.length, self.short_up
        window, state, match = self.window, 0, 0
        spans: list[list[int]] = []
        items: set[int] = set()
        for i, word in enumerate(words):
            while word not in follow[state] and state:
                state = link[state]
                match = length[state]
            state = follow[state].get(word, 0)
            match = match + 1 if state else 0
            first = i + 1
            if match >= window:
                first = i - match + 1
                items |= self.items[self.tail[state]]
            s = short_up[state]
            while s:
                for n, own in self.short[s].items():
                    if n <= match:
                        first = min(first, i - n + 1)
                        items |= own
                s = short_up[link[s]]
            if first <= i:
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, i])
        return spans, items


def in_parts(items: Iterable[tuple[int, str | None]], window: int, most_words: int) -> Iterator[list[tuple[int, str]]]:
    """The items in parts of at most ``most_words`` words, or one window if that is more.

    A longer item is cut; each piece begins with the last ``window - 1`` words of the
    one before, so that every window is whole in one of them.
    """
    most = max(most_words, window)
    part: list[tuple[int, str]] = []
    room = most
    for item, text in items:
        words = WORD.findall((text or "").encode())
        starts = [0] if len(words) <= most else range(0, len(words) - window + 1, most - window + 1)
        for start in starts if words else ():
            piece = words[start : start + most]
            if len(piece) > room:
                yield part
                part, room = [], most
            part.append((item, b" ".join(piece).decode()))
            room -= len(piece)
    if part:
        yield part


def united(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Stretches [first, last] in order and apart; those that overlap or touch are one."""
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _describe(text: str | None, n_words: int, spans: Sequence[Sequence[int]], items: Iterable[int]) -> dict:
    """A row of ``FOUND_TYPE``."""
    kept = text
    if spans:
        raw = (text or "").encode()
        places = [m.span() for m in WORD.finditer(raw)]
        at, parts = 0, []
        for a, b in spans:
            parts.append(raw[at : places[a][0]])
            at = places[b][1]
        kept = b"".join([*parts, raw[at:]]).decode()
    hit = sum(b - a + 1 for a, b in spans)
    return {"n_words": n_words, "n_hit": hit, "items": sorted(items), "kept": kept}


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().translate(LOWER))


def _find_in_one_part(passages: Broadcast[Passages]) -> Column:
    @F.arrow_udf(FOUND_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            words = _words(text)
            rows.append(_describe(text, len(words), *passages.value.find(words)))
        return pa.array(rows, FOUND_ARROW)

    # Spark repeats a deterministic function in every filter and column that uses it
    return find.asNondeterministic()("text")


def _hits(passages: Broadcast[Passages]) -> Column:
    """The hit stretches of ``text`` and the items found in it, of one part."""

    @F.arrow_udf("struct<spans:array<array<int>>,items:array<long>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [passages.value.find(_words(t)) for t in texts.to_pylist()]
        rows = [{"spans": spans, "items": sorted(items)} for spans, items in found]
        return pa.array(rows, pa.struct([("spans", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.int64()))]))

    return find.asNondeterministic()("text")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_words: int = 1_000_000) -> DataFrame:
    """``docs`` with a column ``_found``: a struct of the words of ``text``, hit words,
    items found, and the text without its hit passages (``kept``).

    ``items`` has item_id and text. A window is ``window`` words of an item in
    a row; an item of fewer words is one window. A word is hit if it lies in
    an occurrence of a window. Words are runs of letters, digits and any
    non-ASCII character; A-Z count as a-z. NULL text has no words. Items of NULL or
    empty text are never found, repeated items count once, and without items nothing is
    hit.

    A task holds ``most_words`` words of items at a time, at about 700 bytes each. More
    items are looked for in parts, each in a pass of its own over the documents. Their hits
    meet by the text's hash, so equal texts share them, and words hit in several parts count once.
    """
    context = items.sparkSession.sparkContext
    known = items.where("item_id IS NOT NULL").select("item_id", "text").toLocalIterator()
    parts = [context.broadcast(Passages(part, window)) for part in in_parts(known, window, most_words)]
    parts = parts or [context.broadcast(Passages([], window))]
    if len(parts) == 1:
        return docs.withColumn("_found", _find_in_one_part(parts[0]))

    key = F.sha2("text", 256).alias("_text_hash")
    passes = [docs.select(key, _hits(part).alias("hit")).where(F.size("hit.spans") > 0) for part in parts]
    # equal texts have equal hits: each task passes on one of them
    hits = reduce(DataFrame.union, passes).groupBy("_text_hash").agg(F.collect_set("hit").alias("_hits"))

    @F.arrow_udf(FOUND_TYPE)
    def unite(texts: pa.Array, hits: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), hits.to_pylist(), strict=True):
            spans = united(s for hit in own or () for s in hit["spans"])
            rows.append(_describe(text, len(_words(text)), spans, {i for hit in own or () for i in hit["items"]}))
        return pa.array(rows, FOUND_ARROW)

    met = docs.withColumn("_text_hash", key).join(hits, "_text_hash", "left")
    return met.select(*docs.columns, unite.asNondeterministic()("text", "_hits").alias("_found"))


def remove_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, most_hit: float = 0.5, most_words: int = 1_000_000
) -> DataFrame:
    """Documents without the passages they share with ``items``.

    Hit words go, with what stands between them; a document of which more than
    ``most_hit`` is hit goes as a whole. Everything else, columns included, is kept as it is.
    """
    found = find_passages(docs, items, window, most_words)
    kept = found.where(F.col("_found.n_hit") <= most_hit * F.col("_found.n_words"))
    return kept.withColumn("text", F.col("_found.kept")).select(*docs.columns)

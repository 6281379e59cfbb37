"""Passages that documents share byte for byte, found by sorting their suffixes.

Any two equal passages of ``length`` bytes hold the same anchor: of all their strings of
``GRAM`` bytes, the one whose hash is smallest. So the windows of a text fall into short
runs by anchor, and only windows of one anchor can be equal.

First the blocks of documents name their anchors, eight bytes each, and learn which ones
another block has too. Only the text around those is sent to the anchor's shard. There
the suffixes are ordered as deep-shallow sorting does: multikey quicksort, eight
bytes a step, down to ``SHALLOW`` bytes; then blind tries for the groups that are still
equal. A trie's node knows only the depth at which its strings part and the byte they differ in, so
it jumps over long common prefixes. All groups grow their tries together, a level a time.

A block sorts its own suffixes before it sends any, and sends each string once, whoever
repeats it. So a passage that stands in a third of all documents costs a shard one
string for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurano.llm.text import mix

GRAM = 16
SHALLOW = 16  # a multiple of eight, below any length
STRETCH = 1 << 17  # bytes; their arrays stay in a core's cache
BLOCK_BYTES = 8_000_000
SHARD_ANCHORS = 400_000
LAST_ID = np.iinfo(np.int64).max  # stands for a NULL doc_id
BLOCK_BITS = np.uint64(16)
SEGMENT = {"doc": "<i8", "row": "<i8", "anchor": "<u4", "start": "<u4", "count": "<u4"}  # row: block, place in it
SPAN = np.dtype([("row", "<i8"), ("start", "<u4"), ("end", "<u4")])
FACTORS = mix(np.arange(1, 3, dtype=np.uint64)) | np.uint64(1)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort as the bytes do."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def _grams(text: bytes, at: int, most: int) -> np.ndarray:
    """Hashes of the strings of ``GRAM`` bytes in ``most`` bytes from ``at`` on."""
    words = _eights(np.frombuffer(text, np.uint8, most, at))
    grams = words[:-8] * FACTORS[0]
    grams += words[8:]
    grams *= FACTORS[1]
    grams ^= grams >> np.uint64(32)
    return grams


def segments(texts: list[bytes], length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text, first window, number of windows and anchor of each.

    Strings of a ``common`` slot are anchors only where a window has no others. So a passage that
    many documents hold does not draw in the text around it."""
    data = b"".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes) - sizes
    end = first + np.maximum(0, sizes - length + 1)  # of the windows that lie in one text
    found, windows = [], len(data) - length + 1
    for at in range(0, windows, STRETCH):
        most = min(STRETCH, windows - at)
        grams = _grams(data, at, most + length - 1)
        last = common.take((grams & np.uint64(len(common) - 1)).view(np.int64), mode="wrap")
        grams >>= np.uint64(1)
        grams |= last
        anchors = _smallest(grams, length - GRAM + 1)
        a, z = np.searchsorted(first, [at, at + most])
        b, y = np.searchsorted(end, [at, at + most])
        parts = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, first[a:z] - at, end[b:y] - at, [0])
        starts = np.unique(np.concatenate(parts))
        text = np.searchsorted(first, starts + at, "right") - 1
        own = starts + at < end[text]
        counts = np.diff(starts, append=most)
        found.append((text[own], (starts + at - first[text])[own], counts[own], anchors[starts[own]]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` of them."""
    first = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - first, counts)


class _Groups:
    """Windows whose strings are equal so far, group by group; those without two documents go."""

    def __init__(self, at: np.ndarray, doc: np.ndarray, key: np.ndarray) -> None:
        order = np.argsort(key, kind="stable")
        self.index = order
        self.at, self.doc = at[order], doc[order]
        self._keep(np.append(True, key[order][1:] != key[order][:-1])[: len(at)])

    def _keep(self, new: np.ndarray) -> None:
        starts = np.flatnonzero(new)
        if not len(starts):
            self.starts, self.group, self.least = starts, starts, starts
            return
        least, most = np.minimum.reduceat(self.doc, starts), np.maximum.reduceat(self.doc, starts)
        self.select(least != most, starts, least)

    def select(self, keep: np.ndarray, starts: np.ndarray, least: np.ndarray) -> None:
        sizes = np.diff(starts, append=len(self.at))
        held = np.repeat(keep, sizes)
        self.index, self.at, self.doc = self.index[held], self.at[held], self.doc[held]
        sizes = sizes[keep]
        self.starts, self.least = np.cumsum(sizes) - sizes, least[keep]
        self.group = np.repeat(np.arange(len(sizes)), sizes)

    def split(self, key: np.ndarray) -> None:
        """Sort each group by ``key``; equal keys stay together."""
        order = np.lexsort((key, self.group))
        self.index, self.at, self.doc = self.index[order], self.at[order], self.doc[order]
        key, group = key[order], self.group[order]
        self._keep(np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))[: len(order)])


def repeated(data: np.ndarray, at: np.ndarray, doc: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """Which windows (``length`` bytes of ``data`` from ``at``) a smaller document holds too?

    ``data`` goes on for eight bytes behind the last window."""
    eights, found = _eights(data), np.zeros(len(at), bool)
    groups = _Groups(at, doc, anchor)
    for depth in range(0, SHALLOW, 8):
        groups.split(eights[groups.at + depth])
    while len(groups.at):
        first = groups.at[groups.starts][groups.group]
        # how many bytes each string shares with the first of its group
        alike = np.full(len(first), length)
        open_ = np.arange(len(first))
        for depth in range(SHALLOW, length, 8):
            differ = eights[groups.at[open_] + depth] ^ eights[first[open_] + depth]
            parted = differ != 0
            bits = np.frexp(differ[parted].astype(np.float64))[1]
            # rounded to a float, a number may reach the next power of two
            bits -= (differ[parted] >> (bits.astype(np.uint64) - np.uint64(1))) == 0
            alike[open_[parted]] = np.minimum(length, depth + (64 - bits) // 8)
            open_ = open_[~parted]
        node = np.minimum.reduceat(alike, groups.starts)
        leaf = node >= length
        same = leaf[groups.group]
        found[groups.index[same]] = groups.doc[same] > groups.least[groups.group[same]]
        groups.select(~leaf, groups.starts, groups.least)
        if len(groups.at):
            groups.split(data[groups.at + node[~leaf][groups.group]])
    return found


def _packed(values: np.ndarray | bytes) -> bytes:
    return pa.compress(np.frombuffer(values, np.uint8) if isinstance(values, bytes) else values, "zstd", asbytes=True)


def _unpacked(packed: list[bytes], sizes: list[int]) -> bytes:
    return b"".join(pa.decompress(p, n, "zstd", asbytes=True) for p, n in zip(packed, sizes, strict=True) if n)


def _runs(row: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Spans of bytes that windows cover, windows given in order."""
    spans = np.zeros(0, SPAN)
    if len(row):
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > start[:-1] + length)))
        spans = np.zeros(len(new), SPAN)
        spans["row"], spans["start"] = row[new], start[new]
        spans["end"] = start[np.append(new[1:], len(row)) - 1] + length
    return spans


def _common_slots(texts: DataFrame, size: int) -> np.ndarray:
    """The top bit for each slot of hashes that holds over four times its share of all strings.

    Slots grow in number with the text, up to 2**26. A task reports only slots that stand out
    in it, so few rows meet."""
    slots = 1 << min(max((size // 4000).bit_length(), 16), 26)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            text = b"".join(t or b"" for t in batch.column("text").to_pylist())
            for at in range(0, len(text) - GRAM + 1, STRETCH):
                grams = _grams(text, at, min(STRETCH + GRAM - 1, len(text) - at))
                total += np.bincount((grams & np.uint64(slots - 1)).view(np.int64), minlength=slots)
        high = np.flatnonzero(total > 2 * total.mean() + 8)
        yield pa.record_batch([pa.array(high), pa.array(total[high])], ["slot", "n"])

    seen = texts.select("text").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    high = seen.where(F.col("n") > 4 * size // slots + 16).select("slot").toArrow()
    common = np.zeros(slots, np.uint64)
    common[high["slot"].to_numpy()] = np.uint64(1 << 63)
    return common


def _in_order(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block's documents and their rows: the order is the same on each read."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block, np.arange(len(block)) + (block["block"].to_numpy().astype(np.int64) << 32)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, kept`` for each document.

    A byte of ``text`` (as UTF-8) goes if it lies in a string of ``length`` bytes that also
    starts in a document with a smaller doc_id. All strings are judged on the texts as they
    came. ``spans`` are the removed runs, [start, end) and apart; ``kept`` is what is left, as
    binary, for a cut may fall inside a character.

    NULL text is empty. Rows of one doc_id take nothing from each other, and a NULL doc_id
    counts as larger than all others. Other columns are ignored; no documents, no rows.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = min(size // BLOCK_BYTES + 1, 1 << int(BLOCK_BITS))
    shards = size // 18 // SHARD_ANCHORS + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                        block.alias("block"))
    common = spark.sparkContext.broadcast(_common_slots(texts, size))

    def name_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor with its block in the lowest bits, to the anchor's shard."""
        for batch in batches:
            own, _, _, anchor = segments([t or b"" for t in batch.column("text").to_pylist()], length, common.value)
            block = batch.column("block").to_numpy().astype(np.uint64)[own]
            named = np.unique((anchor >> BLOCK_BITS << BLOCK_BITS) | block)
            yield _to_shards(named, named >> BLOCK_BITS, shards)

    def find_shared(table: pa.Table) -> pa.Table:
        """Anchors that several blocks have, back to each of these."""
        named = np.unique(np.frombuffer(b"".join(table["data"].to_pylist()), np.uint64))
        anchor = named >> BLOCK_BITS
        same = anchor[1:] == anchor[:-1]
        named = named[np.append(False, same) | np.append(same, False)[: len(named)]] if len(named) else named
        block = (named & np.uint64((1 << int(BLOCK_BITS)) - 1)).astype(np.int64)
        return pa.Table.from_batches([_by_key(named >> BLOCK_BITS, block, "block")])

    def send(key: tuple, own: pa.Table, shared: pa.Table) -> pa.Table:
        """Sort the block's suffixes; text with shared anchors that is new here goes to its shard."""
        own, rows = _in_order(own)
        raw = [t or b"" for t in own["text"].to_pylist()]
        text, start, count, anchor = segments(raw, length, common.value)
        ids = own["doc_id"].fill_null(LAST_ID).to_numpy()
        known = np.unique(np.frombuffer(b"".join(shared["data"].to_pylist()), np.uint64))
        elsewhere = np.isin(anchor >> BLOCK_BITS, known)
        _, place, times = np.unique(anchor, return_inverse=True, return_counts=True)
        use = elsewhere | (times[place] > 1)
        text, start, count, anchor, elsewhere = (c[use] for c in (text, start, count, anchor, elsewhere))
        data = np.frombuffer(b"".join([*raw, bytes(8)]), np.uint8)
        offset = np.cumsum([0, *map(len, raw)])[text] + start
        seg = np.repeat(np.arange(len(text)), count)
        at = _spread(offset, count)
        found = repeated(data, at, ids[text[seg]], anchor[seg], length)
        spans = _runs(rows[text[seg]][found], (at - np.repeat(offset - start, count))[found], length)
        left = np.bincount(seg[~found], minlength=len(text)) > 0
        go = np.flatnonzero(elsewhere & left)
        sent = {"doc": ids[text[go]], "row": rows[text[go]], "anchor": anchor[go] >> BLOCK_BITS & np.uint64(0xFFFFFFFF),
                "start": start[go], "count": count[go]}
        shard = (anchor[go] >> BLOCK_BITS) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(shard[order]) != 0))[: len(order)]
        out = []
        for part in np.split(order, edges[1:]) if len(order) else ():
            pick = _spread(offset[go[part]], count[go[part]] + length - 1)
            fields = b"".join(sent[f][part].astype(kind).tobytes() for f, kind in SEGMENT.items())
            out.append((int(shard[part[0]]), len(part), _packed(fields), len(pick), _packed(data[pick]), b""))
        out.append((key[0].as_py() % shards, 0, b"", 0, b"", spans.tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(list(c), k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                        ["shard", "n", "segments", "size", "data", "spans"])

    def compare(table: pa.Table) -> pa.Table:
        """Sort the suffixes of a shard; the spans to remove, to their blocks."""
        numbers, each = table["n"].to_pylist(), sum(np.dtype(k).itemsize for k in SEGMENT.values())
        sent: dict[str, list[np.ndarray]] = {f: [np.zeros(0, np.int64)] for f in SEGMENT}
        for packed, n in zip(table["segments"].to_pylist(), numbers, strict=True):
            fields, at = _unpacked([packed], [n * each]), 0
            for f, kind in SEGMENT.items():
                sent[f].append(np.frombuffer(fields, kind, n, at).astype(np.int64))
                at += n * np.dtype(kind).itemsize
        doc, row, near, start, count = (np.concatenate(sent[f]) for f in SEGMENT)
        texts = _unpacked(table["data"].to_pylist(), table["size"].to_pylist())
        data = np.frombuffer(texts + bytes(8), np.uint8)
        sizes = count + length - 1
        offset = np.cumsum(sizes) - sizes
        seg = np.repeat(np.arange(len(count)), count)
        at = _spread(offset, count)
        found = repeated(data, at, doc[seg], near[seg], length)
        place = (at - np.repeat(offset, count) + np.repeat(start, count))[found]
        spans = _runs(row[seg[found]], place, length)
        spans = np.concatenate([spans, np.frombuffer(b"".join(table["spans"].to_pylist()), SPAN)])
        return pa.Table.from_batches([_by_key(spans, spans["row"] >> 32, "block")])

    def cut(key: tuple, own: pa.Table, spans: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(spans["data"].to_pylist()), SPAN)
        found = found[np.lexsort((found["start"], found["row"]))]
        own, rows = _in_order(own)
        first, last = np.searchsorted(found["row"], rows), np.searchsorted(found["row"], rows, "right")
        out = []
        for text, a, z in zip(own["text"].to_pylist(), first.tolist(), last.tolist(), strict=True):
            text, joined, kept, at = text or b"", [], [], 0
            for start, end in zip(found["start"][a:z].tolist(), found["end"][a:z].tolist(), strict=True):
                if joined and start <= joined[-1][1]:
                    joined[-1][1] = max(end, joined[-1][1])
                else:
                    joined.append([start, end])
            for start, end in joined:
                kept.append(text[at:start])
                at = end
            kept.append(text[at:])
            out.append((len(text), sum(e - s for s, e in joined), joined, b"".join(kept)))
        n, removed, joined, kept = zip(*out, strict=True) if out else ((), (), (), ())
        return pa.table({"doc_id": own["doc_id"], "n_bytes": pa.array(n, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "spans": pa.array(joined, pa.list_(pa.list_(pa.int64()))),
                         "kept": pa.array(kept, pa.binary())})

    named = texts.select("text", "block").mapInArrow(name_anchors, "shard long, data binary")
    shared = named.groupBy("shard").applyInArrow(find_shared, "block int, data binary")
    # one shuffle of the texts by block serves both steps that need them
    by_block = texts.groupBy("block")
    sent = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        send, "shard long, n long, segments binary, size long, data binary, spans binary")
    spans = sent.groupBy("shard").applyInArrow(compare, "block int, data binary")
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary")


def _by_key(values: np.ndarray, key: np.ndarray, name: str) -> pa.RecordBatch:
    """``values`` as one binary for each key."""
    order = np.argsort(key, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))[: len(order)]
    parts = np.split(order, edges[1:]) if len(order) else []
    kind = pa.int32() if name == "block" else pa.int64()
    return pa.record_batch([pa.array([int(key[p[0]]) for p in parts], kind),
                            pa.array([values[p].tobytes() for p in parts], pa.binary())], [name, "data"])


def _to_shards(values: np.ndarray, anchor: np.ndarray, shards: int) -> pa.RecordBatch:
    return _by_key(values, (anchor % np.uint64(shards)).astype(np.int64), "shard")

"""N-gram successors of many contexts in compact, memory-mappable levels.

Three rising sequences hold the trie: the contexts, the place where each one's
successors begin, and the successors. Successors rise only within a context, so
each context's are stored on top of the last value before them; a search then
needs only its context's base and target. Each sequence is Elias-Fano coded: the
low bits as they are, the high bits as gaps in unary, about two bits a value.
Probabilities are quantised to 16 bits.

Searches come in sorted order, so a level is decoded stretch by stretch, never as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

STRETCH = 1 << 15
SUCCESSOR_BITS = 30
_SUCCESSORS = np.uint64((1 << SUCCESSOR_BITS) - 1)
#: log10 probabilities from -13 to 0 in 16 bits
STEP = 13 / 65535


def to_code(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-log10 / STEP), 0, 65535).astype(np.uint16)


def from_code(code: np.ndarray) -> np.ndarray:
    return code * -STEP


class RisingSequence:
    """Elias-Fano code of a sequence that never falls."""

    def __init__(self, low: np.ndarray, high: np.ndarray, starts: np.ndarray, n: int) -> None:
        self.low, self.high, self.starts, self.n = low, high, starts, n
        self.shift = np.uint64(8 * low.itemsize)

    @classmethod
    def of(cls, values: np.ndarray) -> RisingSequence:
        n = len(values)
        bits = (int(values[-1]) // n).bit_length() if n else 0
        kind = np.uint8 if bits <= 8 else np.uint16 if bits <= 16 else np.uint32
        shift = np.uint64(8 * np.dtype(kind).itemsize)
        places = (values >> shift) + np.arange(n, dtype=np.uint64)
        marks = np.zeros(int(places[-1]) + 1 if n else 0, bool)
        marks[places] = True
        # where each stretch begins, in bits
        return cls(values.astype(kind), np.packbits(marks, bitorder="little"), places[::STRETCH], n)

    @property
    def arrays(self) -> Sequence[np.ndarray]:
        return self.low, self.high, self.starts

    def stretch(self, k: int) -> np.ndarray:
        """Values k * STRETCH and on."""
        a, z = k * STRETCH, min(self.n, (k + 1) * STRETCH)
        first = int(self.starts[k])
        last = int(self.starts[k + 1]) if k + 1 < len(self.starts) else 8 * len(self.high)
        marks = np.unpackbits(self.high[first // 8 : last // 8 + 1], bitorder="little")
        places = np.flatnonzero(marks)
        places = places[places >= first % 8][: z - a] + first // 8 * 8
        return ((places - np.arange(a, z)).astype(np.uint64) << self.shift) | self.low[a:z]

    def at(self, places: np.ndarray) -> np.ndarray:
        """Values at sorted places."""
        out = np.zeros(len(places), np.uint64)
        edges = np.searchsorted(places, np.arange(len(self.starts) + 1) * STRETCH)
        for k in range(len(self.starts)):
            a, z = edges[k], edges[k + 1]
            if a < z:
                out[a:z] = self.stretch(k)[places[a:z] - k * STRETCH]
        return out

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Place of each of the sorted targets; -1 if it is not there."""
        out = np.full(len(targets), -1)
        if not self.n:
            return out
        heads = self.at(np.arange(0, self.n, STRETCH))
        edges = np.append(np.searchsorted(targets, heads), len(targets))
        for k in range(len(heads)):
            a, z = edges[k], edges[k + 1]
            if a < z:
                values = self.stretch(k)
                place = np.searchsorted(values, targets[a:z], "right") - 1
                out[a:z] = np.where(values[place] == targets[a:z], place + k * STRETCH, -1)
        return out


def backoff_shares(sizes: np.ndarray, singles: np.ndarray) -> np.ndarray:
    """By size class: how often a context of that size is followed by something new.

    Each follower in turn is taken out and looked for among the rest: the share of
    single followers among contexts one larger.
    """
    kind = size_class(sizes - 1)
    classes = int(size_class(np.array([1 << 62]))[0]) + 1
    total = np.bincount(kind, sizes, classes)
    new = np.bincount(kind, singles, classes)
    return np.clip((new + 0.9) / (total + 1), 0.01, 0.99)


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Sizes to 8 by themselves, then by powers of two."""
    return np.where(sizes <= 8, sizes, 5 + np.log2(np.maximum(sizes, 1)).astype(int)).astype(int)


class SuccessorTrie:
    """Smoothed successor probabilities of the n-grams in ``keys``.

    A key is a context in its high bits and a successor in its low
    ``SUCCESSOR_BITS``; ``keys`` has one for each occurrence, in any order.
    """

    def __init__(self, keys: np.ndarray) -> None:
        grams, counts = np.unique(keys, return_counts=True)
        contexts, first = np.unique(grams >> np.uint64(SUCCESSOR_BITS), return_index=True)
        ends = np.append(first[1:], len(grams)).astype(np.int64)
        sizes = np.add.reduceat(counts, first) if len(first) else np.zeros(0, int)
        singles = np.add.reduceat((counts == 1).astype(int), first) if len(first) else sizes
        self.shares = backoff_shares(sizes, singles)
        own = np.repeat(np.arange(len(first)), ends - first)
        new = self.shares[size_class(sizes)]
        self.new = to_code(np.log10(new))
        self.codes = to_code(np.log10((1 - new[own]) * counts / sizes[own]))
        successors = (grams & _SUCCESSORS) + np.uint64(1)
        bases = np.cumsum(successors[ends - 1]) if len(first) else np.zeros(0, np.uint64)
        bases = np.append(np.zeros(1, np.uint64), bases[:-1]) if len(first) else bases
        self.contexts = RisingSequence.of(contexts)
        self.begins = RisingSequence.of(np.append(first, len(grams)).astype(np.uint64))
        self.successors = RisingSequence.of(successors + bases[own])

    def log10(self, keys: np.ndarray, prior: np.ndarray) -> np.ndarray:
        """log10 P(successor | context); ``prior`` is the successor's probability
        without a context, used alone where the context is new."""
        order = np.argsort(keys)
        ask = keys[order]
        out = prior[order].astype(float)
        place = self.contexts.find(ask >> np.uint64(SUCCESSOR_BITS))
        known = np.flatnonzero(place >= 0)
        at = place[known]
        begin = self.begins.at(at).astype(np.int64)
        base = np.where(begin > 0, self.successors.at(np.maximum(begin - 1, 0)), np.uint64(0))
        found = self.successors.find(base + (ask[known] & _SUCCESSORS) + np.uint64(1))
        found = np.where(found < self.begins.at(at + 1).astype(np.int64), found, -1)  # else it is another context's
        seen = np.where(found >= 0, 10.0 ** from_code(self.codes[np.maximum(found, 0)]), 0.0)
        out[known] = seen + 10.0 ** from_code(self.new[at]) * out[known]
        result = np.empty(len(keys))
        result[order] = np.log10(out)
        return result

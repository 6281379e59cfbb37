"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts are handled as UTF-8 bytes: A-Z are lower-cased, everything else stays.
Working on bytes keeps a batch of texts in a few flat arrays instead of one
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACES = b" \t\n\x0b\x0c\r"

_PIECE = 1 << 17  # the arrays of one stretch stay in a core's cache
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def to_bytes(text: str | None) -> bytes:
    """Lower-cased UTF-8; NULL is empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER)


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of each word in one stretch of bytes."""
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    solid = data[inside]
    place = np.arange(len(solid)) - np.repeat(first, lengths)
    # words beyond 4,096 bytes reuse the place values, with a turn of their own
    values = _BYTE[solid] * _PLACE[place & 0xFFF]
    if lengths.max() > 1 << 12:
        values = values * (2 * (place >> 12) + 1).astype(np.uint64)
    return starts, mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def _stretches(data: bytes) -> Iterator[tuple[int, int]]:
    """Cuts of about _PIECE bytes, each at white space."""
    start = 0
    while start < len(data):
        end = min(start + _PIECE, len(data))
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield start, end
        start = end


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of each word of some UTF-8 text."""
    flat = np.frombuffer(data, np.uint8)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in _stretches(data):
        s, h = _hash_words(flat[a:b])
        starts.append(s + a)
        hashes.append(h)
    return np.concatenate(starts), np.concatenate(hashes)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of
    each text. Words are runs of anything but ASCII white space."""
    raw = [to_bytes(t) for t in texts]
    sizes = np.fromiter((len(r) + 1 for r in raw), np.int64, len(raw))
    starts, hashes = word_places(b"\n".join(raw))
    bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))
    return hashes, np.diff(bounds)

"""Keyed permutations of 0..n-1 by a Feistel network with cycle walking.

A Feistel network is a bijection on a power of two whatever its round
function is. Values that land beyond n-1 are sent through again until they
fall inside, which keeps the map a bijection on exactly 0..n-1.
"""

from __future__ import annotations

import hashlib

import numpy as np

from kurano.llm.text import mix

ROUNDS = 6


def permute(values: np.ndarray, n: int, key: int) -> np.ndarray:
    """Places of many values at once; for shuffles, not for secrets."""
    if n <= 1:
        return np.zeros_like(values)
    half = np.uint64(((n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)))
    out = values.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        x = (left << half) | right
        out[todo] = x
        todo = todo[x >= np.uint64(n)]
    return out.astype(np.int64)


def permute_secret(value: int, n: int, key: bytes, tweak: bytes = b"") -> int:
    """Place of one value under a secret key, for domains of any size."""
    if n <= 1:
        return 0
    half = ((n - 1).bit_length() + 1) // 2
    mask, size = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(10):
            seen = hashlib.blake2b(
                right.to_bytes(size, "big") + bytes([turn]) + tweak, digest_size=min(64, size + 8), key=key
            ).digest()
            left, right = right, left ^ (int.from_bytes(seen, "big") & mask)
        value = (left << half) | right
        if value < n:
            return value

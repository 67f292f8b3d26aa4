"""Hashes of words and word windows, computed for whole Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

#: Odd multipliers of the two window polynomials (mod 2**64).
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between runs of space, tab, newline, \\v, \\f and \\r; A-Z lower-cased on request."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.translate(_LOWER) if lower else data).split()


def word_hashes(words_: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words_), np.uint64, len(words_))


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit scrambling, so that any bits of the result can serve as a key."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def windows(hashes: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words: a polynomial built by doubling."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    done, size = None, 0
    part, width = hashes, 1
    while True:
        if length & width:
            if done is None:
                done, size = part, width
            else:
                n = len(hashes) - size - width + 1
                done = done[:n] * np.uint64(pow(base, width, 1 << 64)) + part[size : size + n]
                size += width
        if size == length:
            return mix(done[:count].copy())
        n = len(hashes) - 2 * width + 1
        part = part[:n] * np.uint64(pow(base, width, 1 << 64)) + part[width : width + n]
        width *= 2

"""Hashes of word shingles, computed for a whole text at once.

Words are runs of anything but ASCII white space, A-Z in lower case.  A
shingle is ``size`` words in a row; a text of fewer words is one shingle as a
whole, and a null or empty text, or one of white space, has none.
"""

from __future__ import annotations

import numpy as np

LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of an odd number modulo 2**64, as many as the longest text so far needs."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def up_to(self, size: int) -> np.ndarray:
        while len(self.known) < size:
            step = self.known[-1] * self.base
            self.known = np.concatenate([self.known, self.known * step])
        return self.known[:size]


FORWARD, BACKWARD = Powers(BASE), Powers(pow(BASE, -1, 1 << 64))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word: a polynomial in its bytes, from sums over the whole text."""
    codes = np.frombuffer(data.translate(LOWER), np.uint8)
    inside = np.concatenate([[False], ~SPACE[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[codes] * FORWARD.up_to(len(codes)))])
        return mixed((sums[ends] - sums[starts]) * BACKWARD.up_to(len(codes) + 1)[starts])


def shingle_hashes(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total = total * np.uint64(BASE) + words[k:k + count]
        return np.unique(mixed(total))

"""Words of a text as 64-bit hashes, computed with NumPy over the UTF-8 bytes.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
All hashes are the same on every machine and in every run.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        ups = np.full(size, _BASE, dtype=np.uint64)
        downs = np.full(size, _INVERSE, dtype=np.uint64)
        ups[0] = downs[0] = 1
        _powers = np.cumprod(ups), np.cumprod(downs)
    return _powers[0][:n], _powers[1][:n]


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts and ends, in bytes."""
    space = np.ones(len(text) + 2, dtype=bool)
    space[1:-1] = _SPACE[np.frombuffer(text, dtype=np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of each word of ``text``, in order."""
    text = text.lower()
    starts, ends = word_spans(text)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    ups, downs = _powers_up_to(len(text))
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * ups, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * downs[starts])


def shingle_set(text: bytes, size: int = 5) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted hashes.

    A text of fewer words has one shingle, its whole sequence; one without words
    has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + words[i : i + count]
    return np.unique(mix(runs))

"""Hashed word shingles of a text, without a Python step per word."""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MIX = np.random.default_rng(8).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    if len(_powers[0]) < size:
        size = max(size, 1 << 17)
        for i, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            _powers[i] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]), dtype=np.uint64)
    return _powers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word; words are runs of anything but ASCII blanks, A-Z counts as a-z."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    edges = np.diff(np.concatenate([[True], _BLANK[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * power[:len(data)], dtype=np.uint64)])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle, one without words none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _MIX[0] + _mixed(hashes[i:len(hashes) - size + 1 + i] ^ _MIX[i + 1])
    return np.unique(_mixed(total))

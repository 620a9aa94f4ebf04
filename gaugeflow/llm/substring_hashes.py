"""Hashes of any substrings of an array of codes, from one running sum."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_TABLE = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _computed(base: int, n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, np.uint64(base)))))


def shared_start(a: str | bytes, b: str | bytes) -> int:
    """How many characters two texts have in common at their start, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        half = (low + high + 1) // 2
        low, high = (half, high) if a[low:half] == b[low:half] else (low, half - 1)
    return low


def shared_end(a: str | bytes, b: str | bytes) -> int:
    """How many characters two texts have in common at their end, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        half = (low + high + 1) // 2
        same = a[len(a) - half : len(a) - low] == b[len(b) - half : len(b) - low]
        low, high = (half, high) if same else (low, half - 1)
    return low


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    return _computed(_BASE, _TABLE), _computed(pow(_BASE, -1, 1 << 64), _TABLE)


class SubstringHashes:
    """Polynomial hashes modulo 2**64 of substrings of ``codes``, mixed; equal content gives equal hashes."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        power, self._inverse = _tables() if n <= _TABLE else (_computed(_BASE, n), _computed(pow(_BASE, -1, 1 << 64), n))
        values = _byte_values()[codes] if codes.dtype == np.uint8 else mixed(codes.astype(np.uint64) + np.uint64(1))
        self._sum = np.zeros(n + 1, np.uint64)
        np.cumsum(values * power[:n], out=self._sum[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sum[end] - self._sum[start]) * self._inverse[start])

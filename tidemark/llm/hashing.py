"""Hashes of many byte ranges at once, for NumPy code inside tasks."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one to one for each seed."""
    x = x ^ np.uint64(seed * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64), 7)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _INVERSE):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


class RangeHashes:
    """Polynomial hashes modulo 2**64 of any ranges of ``data``: equal bytes
    have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * power[: len(data)], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each place on."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.inverse[:n] if n > 0 else np.zeros(0, np.uint64)

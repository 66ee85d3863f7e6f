"""Fingerprints of byte and word runs, computed for many texts at once with numpy.

A run of values ``v[s:e]`` is named by the polynomial ``sum(v[i] * B**(i - s))``
modulo 2**64, mixed afterwards so that all bits depend on all values. Prefix
sums give the name of any run in constant time, so the names of every window of
a text cost a few vector operations.

Callers name long texts in stretches of bounded size, so memory does not grow
with one very long text.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: For a second name of the same run, where 64 bits are too few.
OTHER_BASE = 0xC2B2AE3D27D4EB4F
#: Longest stretch of a text that is named at once.
SEGMENT_BYTES = 1 << 20
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** [0, n)`` modulo 2**64, kept and grown as needed."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(20, int(n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Runs:
    """Names of runs ``values[start:end]`` of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers(base, n), out=self.sums[1:])
        self.back = _powers(pow(base, -1, 2**64), n + 1)

    def names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + length * np.uint64(BASE))

    def windows(self, size: int) -> np.ndarray:
        """The name of every window of ``size`` values."""
        if len(self.sums) <= size:
            return np.zeros(0, dtype=np.uint64)
        got = (self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size]
        return mixed(got + np.array([size], dtype=np.uint64) * np.uint64(BASE))


#: One random-looking 64-bit value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every byte, with A to Z in lower case.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32,
                 np.arange(256)).astype(np.uint8)


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not white space."""
    solid = np.zeros(len(data) + 2, dtype=np.int8)
    solid[1:-1] = ~IS_SPACE[data]
    edges = np.diff(solid)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the index of its smallest (leftmost if tied).

    The low 28 bits give way to the position, so values count as tied when
    their upper 36 bits agree; which one is taken depends on the window's own
    values alone.
    """
    low = np.uint64((1 << 28) - 1)
    best = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    rest = width - span
    if rest:
        best = np.minimum(best[:-rest], best[rest:])
    return (best & low).astype(np.int64)

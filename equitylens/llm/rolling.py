"""Hashes of any slice of a sequence, from one pass of prefix sums."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = n + n // 4 + 1024
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums of symbol times base^position up to each position (one more than symbols)."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _both_powers(len(symbols))[0], out=out[1:])
    return out


def slice_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the slices [start, end): equal slices have equal hashes wherever they stand."""
    return mixed((sums[end] - sums[start]) * _both_powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """``slice_hashes`` of all slices of ``width`` symbols."""
    n = max(0, len(sums) - width)
    return mixed((sums[width:] - sums[:n]) * _both_powers(len(sums))[1][:n] + np.uint64(width))


def sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over each window of ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = best(x[:-done], x[done:]), 2 * done
    return best(x[: len(x) - (width - done)], x[width - done :]) if done < width else x


def chosen(x: np.ndarray, width: int) -> np.ndarray:
    """Which numbers are the smallest of some ``width`` neighbours.

    At least one in every ``width`` is chosen, and only close neighbours have a say,
    so equal stretches are cut alike wherever they stand.
    """
    ends = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
    least = sliding(np.minimum, np.concatenate([ends, x, ends]), width)
    return sliding(np.maximum, least, width) == x

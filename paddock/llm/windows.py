"""Partitioning of all fixed-length windows of texts so that equal windows meet.

The windows of a text overlap, so sending each one around would multiply the data by the
window length. Instead, every window is filed under the least hash among the short phrases
inside it. Equal windows have equal phrases and land in one group, and neighbouring windows
mostly share their least phrase, so they travel together as one run.
"""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
MORE = np.uint64(0xC2B2AE3D27D4EB4F)
HALF = np.uint64(32)
LONGEST_RUN = 128


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash from two, order mattering."""
    x = a * ODD + b
    x ^= x >> HALF
    x *= MORE
    x ^= x >> HALF
    return x


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive entries, from hashes of half the length and so on."""
    out, done, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            out = power if out is None else mixed(out[: len(out) - size], power[done : done + len(out) - size])
            done += size
        if done == length:
            return out
        power = mixed(power[: len(power) - size], power[size:])
        size *= 2


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def runs(phrases: np.ndarray, width: int, longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, count) of the runs of windows, each ``width`` phrases wide, that share their least phrase."""
    least = sliding_least(phrases, width)
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    count = np.diff(np.r_[start, len(least)])
    if count.max() > longest:  # periodic text
        parts = -(-count // longest)
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        end = np.repeat(start + count, parts)
        start = np.repeat(start, parts) + inner * longest
        count = np.minimum(longest, end - start)
    return least[start], start, count


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each member's group, and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)

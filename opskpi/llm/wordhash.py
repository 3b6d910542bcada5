"""Hashes of words and word runs, computed on whole batches of texts.

A batch is one byte array. Word hashes are differences of running sums of
``value[byte] * BASE ** position`` (modulo 2**64), divided by ``BASE ** start``;
each word thus costs a few array operations and no Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
#: Texts are hashed in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` for i < n, kept for the group size."""
    if _powers and len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    size = max(n, 2 * GROUP_BYTES)
    made = []
    for base in (int(BASE), pow(int(BASE), -1, 2**64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if size <= 4 * GROUP_BYTES:
        _powers[:] = made
    return made[0][:n], made[1][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair."""
    up, down = powers(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def grouped(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Position of the first text and the encoded texts of each group."""
    group, first, size = [], 0, 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > GROUP_BYTES:
            yield first, group
            group, first, size = [], i, 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield first, group


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size``
    words (A-Z lower-cased, split at ASCII white space). A text of fewer words
    has one: the whole sequence. A text without words has none."""
    for _, group in grouped(texts):
        data = np.frombuffer(b" ".join([*group, b""]), dtype=np.uint8)
        inside = np.concatenate(([False], ~_SPACE[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        words = run_hashes(_VALUE[_LOWER[data]], starts, ends)
        bounds = np.cumsum([0, *(len(x) + 1 for x in group)])
        at = np.searchsorted(starts, bounds)
        runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            runs += words[k : k + len(runs)] * _MIX[k]
        runs = mix(runs)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield mix((words[a:b] * _MIX[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, dtype=np.uint64)

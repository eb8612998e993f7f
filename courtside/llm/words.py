"""Hashes of the words of many texts at once, as NumPy arrays.

Texts of one Arrow batch are laid end to end and handled together, some
hundred thousand bytes at a time, so that no step loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTOR = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(2718).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[_SPACE] = 0
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd factor and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(n + SLICE_BYTES, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: list[str | None], size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """``texts`` in UTF-8 (null: empty), some at a time, up to ``size`` bytes or one text."""
    held: list[bytes] = []
    total = 0
    for text in texts:
        data = (text or "").encode()
        if held and total + len(data) > size:
            yield held
            held, total = [], 0
        held.append(data)
        total += len(data)
    if held:
        yield held


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin (and the last end).

    A word is a run of bytes other than ASCII white space; ``lower`` takes the
    letters A to Z as a to z.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    first_bytes = np.concatenate(([0], np.cumsum(lengths + 1))) + 1
    bounds = np.searchsorted(starts, first_bytes)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    up, down = powers(len(data))
    sums = np.add.reduceat((_LOWER_VALUES if lower else _VALUES)[data] * up, starts)
    return mix(sums * down[starts]), bounds


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    up = powers(n)[0]
    last = len(words) - n + 1
    total = np.zeros(last, np.uint64)
    for k in range(n):
        total += words[k : k + last] * up[k]
    return mix(total)

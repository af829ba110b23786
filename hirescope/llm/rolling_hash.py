"""Polynomial hashes of all prefixes of a text, and from them of any part of it.

``prefixes[i]`` is the sum of ``byte * BASE**position`` over the first ``i`` bytes,
modulo 2**64. The difference of two prefixes, divided by the power of the part's
start, is the same wherever the part stands.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << exponent
    start = np.ones(size, np.uint64)
    up, down = start.copy(), start.copy()
    up[1:], down[1:] = np.uint64(BASE), np.uint64(INVERSE)
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base and of its inverse."""
    return _powers(max(17, size.bit_length()))


def prefix_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of the prefixes of a ``uint8`` array, the empty one first."""
    out = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(len(text))[0][: len(text)], out=out[1:])
    return out


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The same hashes with all bits depending on each other."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xA0761D6478BD642F)


def part_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``starts`` up to ``ends``."""
    down = powers(len(prefixes))[1]
    return mixed((prefixes[ends] - prefixes[starts]) * down[starts])


#: Of each byte: 0 for letters, digits and parts of non-ASCII characters, 1 for white space, 2 for marks.
KINDS = np.full(256, 2, np.uint8)
KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 0
KINDS[[9, 10, 11, 12, 13, 32]] = 1


def word_hashes(text: bytes, marks: bool = False) -> np.ndarray:
    """A hash for each word of a text, in order; ``marks`` counts runs of marks as words."""
    if not text:
        return np.array([], np.uint64)
    line = np.frombuffer(text, np.uint8)
    kinds = KINDS[line]
    starts = np.concatenate([[0], np.flatnonzero(np.diff(kinds)) + 1])
    ends = np.append(starts[1:], len(line))
    word = kinds[starts] != 1 if marks else kinds[starts] == 0
    return part_hashes(prefix_hashes(line), starts[word], ends[word])

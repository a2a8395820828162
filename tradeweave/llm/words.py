"""Words of whole texts, found and hashed in numpy over Arrow batches.

A text is handled as UTF-8 bytes. Work arrays are bounded by ``BLOCK_BYTES``
(or the longest single word), however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Bytes of text that are hashed at a time.
BLOCK_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_MIX = np.random.RandomState(20240229).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def scramble(h: np.ndarray) -> np.ndarray:
    """Finish 64-bit hashes so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _blocks(data: np.ndarray, spaces: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut bytes into blocks that end at a separator or at the end."""
    start, n = 0, len(data)
    while start < n:
        end = min(start + BLOCK_BYTES, n)
        if end < n:
            back = np.flatnonzero(spaces[data[start:end]])
            if len(back):
                end = start + int(back[-1]) + 1
            else:
                while end < n and not spaces[data[end]]:
                    end += 1
        yield start, end
        start = end


def hash_words(text: bytes, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start offset, end offset and 64-bit hash of each word of the bytes."""
    global _UP, _DOWN
    data = np.frombuffer(text, dtype=np.uint8)
    found = []
    for a, b in _blocks(data, spaces):
        part = data[a:b]
        edge = np.diff(np.concatenate(([0], ~spaces[part], [0])).astype(np.int8))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if not len(starts):
            continue
        if len(part) > len(_UP):
            up, down = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
        else:
            up, down = _UP, _DOWN
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_MIX[part] * up[: len(part)], out=sums[1:])
        hashes = scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        found.append((starts + a, ends + a, hashes))
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


@cache
def _factors(length: int, seed: int) -> np.ndarray:
    return np.random.RandomState(seed).randint(1, 2**63 - 1, length, dtype=np.int64).astype(np.uint64) | np.uint64(1)


def hash_windows(hashes: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    factors = _factors(length, seed)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * factors[k]
    return scramble(total)


def spread_docs(starts: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Number of words of each text, for texts joined by one separator byte."""
    ends = np.cumsum(np.array(sizes, dtype=np.int64) + 1)
    return np.diff(np.searchsorted(starts, ends), prepend=0)

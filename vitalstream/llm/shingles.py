"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE, _NEXT = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_BACK = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2^64."""
    power = np.full(count, base, dtype=np.uint64)
    power[0] = 1
    return np.multiply.accumulate(power, out=power)


_PIECE = 2**18
_POWER, _INVERSE = _powers(_BASE, _PIECE + 1), _powers(_BACK, _PIECE + 1)


def _piece_hashes(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in a run of bytes.

    Differences of a running polynomial sum give the sum over a word; dividing
    by the power at its start (multiplying by the inverse) makes it the same
    wherever the word stands.
    """
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, ends = edge[::2], edge[1::2]
    n = len(data) + 1
    power, inverse = (_POWER, _INVERSE) if n <= len(_POWER) else (_powers(_BASE, n), _powers(_BACK, n))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * power[:n - 1], dtype=np.uint64)])
    return starts, ends, mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; with ``fold``, A-Z count as a-z.

    Works in pieces that end at white space, so that memory stays small.
    """
    at, found = 0, [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    while at < len(data):
        size = _PIECE
        while at + size < len(data) and not len(gaps := np.flatnonzero(_SPACE[data[at:at + size]])):
            size *= 2  # a word longer than a piece
        end = at + int(gaps[-1]) + 1 if at + size < len(data) else len(data)
        starts, ends, hashes = _piece_hashes(data[at:end], _FOLDED if fold else _BYTE)
        found.append((starts + at, ends + at, hashes))
        at = end
    starts, ends, hashes = (np.concatenate(part) for part in zip(*found, strict=True))
    return starts, ends, hashes


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, end to end and sorted within a text, and where each text's begin.

    A shingle is ``size`` words in a row, A-Z in lower case.  A text with
    fewer words has one shingle of all its words; null texts and texts
    without words have none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    # one space after every text keeps the words of neighbours apart
    joined = b" ".join(texts.to_pylist()) + b" "
    lengths = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1])
    bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
    starts, _, words = word_hashes(np.frombuffer(joined, dtype=np.uint8))
    first = np.searchsorted(starts, bounds)
    counts = np.diff(first)
    sets = []
    for at, n in zip(first[:-1], counts, strict=True):
        own = words[at:at + n]
        width = min(size, n)
        if not n:
            sets.append(own)
            continue
        value = own[:n - width + 1].copy()
        for i in range(1, width):
            value = value * _NEXT + own[i:n - width + 1 + i]
        sets.append(np.unique(mix(value + np.uint64(width))))
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)

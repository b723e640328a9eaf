"""Words and shingles of whole texts as 64-bit numbers, computed batch by batch in numpy.

Words are maximal runs of anything but ASCII white space, with A-Z lower-cased.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5  # odd, and of the largest order modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Texts are hashed together up to this many bytes, so that memory stays bounded; a longer text goes alone.
_CHUNK_BYTES = 1 << 20

_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 2 * _CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (an invertible step)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHashes:
    """Hashes of any byte ranges of ``raw``; equal bytes have equal hashes, wherever they stand."""

    def __init__(self, raw: np.ndarray):
        self._sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[raw] * _power_table(_BASE, len(raw)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, len(self._sums))[starts])


def _hash_chunk(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"\n" + b"\n".join(chunk).lower() + b"\n", dtype=np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = RangeHashes(raw).of(starts, ends)
    lengths = np.fromiter(map(len, chunk), dtype=np.int64, count=len(chunk))
    first_byte = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])
    return hashes, np.diff(np.searchsorted(starts, first_byte))


def in_chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts' bytes, in lists that one array operation can hold."""
    chunk, size = [], 0
    for text in texts:
        data = text.encode() if isinstance(text, str) else b""
        if chunk and size + len(data) > _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield chunk


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and offsets: text i has hashes[offsets[i]:offsets[i + 1]]."""
    hashes, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for chunk in in_chunks(texts):
        found, count = _hash_chunk(chunk)
        hashes.append(found)
        counts.append(count)
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive numbers."""
    n = max(0, len(hashes) - size + 1)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total + np.uint64(size))


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct hashes of ``size``-word shingles.

    A text of fewer words has its whole word sequence as one shingle; one without words has none.
    """
    hashes, offsets = word_hashes(texts)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield np.unique(chain(hashes[a:b], min(size, b - a))) if b > a else hashes[:0]

"""Words of many texts at once, as flat NumPy arrays inside Arrow-batched tasks.

A word is a run of bytes other than space and the controls 9 to 13. Everything works on
the UTF-8 bytes of whole texts, in slices, so that memory stays in proportion to a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
_SEEDED = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _SEEDED.copy()
_FOLDED[65:91] = _SEEDED[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Hashes of all words, and per text the range of its words: text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For every word the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of binary texts; a missing text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
    return texts.cast(pa.large_binary()).fill_null(b"")


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of every text; ``fold_case`` reads A-Z as a-z."""
    n = len(texts)
    if n == 0:
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    base = offsets[0]
    offsets = offsets - base
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8, offsets[-1], base) if offsets[-1] else np.empty(0, np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    table = _FOLDED if fold_case else _SEEDED
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        lo, hi = starts[at], ends[to - 1]
        powers, inverses = _powers(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(table[data[lo:hi]] * powers, out=sums[1:])
        s, e = starts[at:to] - lo, ends[at:to] - lo
        hashes[at:to] = (sums[e] - sums[s]) * inverses[s]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, offsets))


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse, modulo 2**64."""
    if n > SLICE_BYTES:
        return _power_row(MULTIPLIER, n), _power_row(INVERSE, n)
    if not _POWERS:
        _POWERS.extend((_power_row(MULTIPLIER, SLICE_BYTES), _power_row(INVERSE, SLICE_BYTES)))
    return _POWERS[0][:n], _POWERS[1][:n]


def _power_row(base: np.uint64, n: int) -> np.ndarray:
    row = np.full(n, base, np.uint64)
    row[0] = 1
    return np.cumprod(row, dtype=np.uint64)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the index of its first word."""
    total = len(words.hashes) - size + 1
    if total <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rolled = np.zeros(total, np.uint64)
    for k in range(size):
        rolled *= WINDOW_BASE
        rolled += words.hashes[k : k + total]
    whole = np.ones(len(words.hashes) + size, dtype=bool)
    for back in range(1, size):
        late = words.bounds[1:] - back
        whole[late[late >= words.bounds[:-1]]] = False
    at = np.flatnonzero(whole[:total])
    return mix(rolled[at]), at

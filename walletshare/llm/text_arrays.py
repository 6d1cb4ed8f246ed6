"""Word hashes of Arrow text columns, computed with NumPy over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone and whole.
CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _values() -> np.ndarray:
    """Value of each byte in a word's hash: 0 between words, A-Z as a-z."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] += 32
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_BYTE_VALUES = _values()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64."""
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(max(size, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hash_words(value: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each word from the values of its bytes; ``value`` is 0 between words, which begin at ``starts``."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.add.reduceat(value * _power_table(_MULTIPLIER, len(value))[: len(value)], starts)
    return scramble(sums * _power_table(_INVERSE, len(value))[starts])


class Words(NamedTuple):
    """Words of the texts ``first`` to ``first + len(ends) - 2``: text k has ``hashes[ends[k]:ends[k + 1]]``."""

    first: int
    hashes: np.ndarray
    ends: np.ndarray


def word_hashes(texts: pa.Array) -> Iterator[Words]:
    """Hashes of the words of each text, A-Z lower-cased, a chunk of texts at a time; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        edges = bounds[first : last + 1] - bounds[first]
        value = _BYTE_VALUES[data[bounds[first] : bounds[last]]]
        begins = value != 0
        begins[1:] &= value[:-1] == 0
        inner = edges[:-1][edges[:-1] < len(value)]
        begins[inner] = value[inner] != 0
        starts = np.flatnonzero(begins)
        yield Words(first, hash_words(value, starts), np.searchsorted(starts, edges))
        first = last

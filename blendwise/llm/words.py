"""Words and shingles of many texts at once, as numpy arrays of 64-bit hashes.

The functions take an Arrow string column and never loop over characters or
words in Python.  A word's hash is a polynomial over its bytes, mixed at the
end; a shingle's hash combines the hashes of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once; a single longer text still goes whole.
CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


def spread(first: np.ndarray, take: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first ``take[i]`` elements of each group, and their groups."""
    owner = np.repeat(np.arange(len(take)), take)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(take) - take, take)
    return first[owner] + inner, owner


@dataclass
class Words:
    """Words of a chunk of texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # where each text begins, and the end
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray  # running sums behind the hashes of any piece of the data

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hash_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of pieces of the data."""
        return piece_hashes(self.sums, starts, ends)


def piece_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of at most CHUNK_BYTES of text and 65,535 rows each."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield start, min(end, start + 65_535)
        start = min(end, start + 65_535)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of the texts (null: none); ``lower`` takes A-Z as a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | begins))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | begins))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=sums[1:])
    return Words(data, offsets, starts, ends, piece_hashes(sums, starts, ends), np.searchsorted(starts, offsets), sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start word of every run of ``size`` words within a text.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle.
    """
    h = words.hashes
    steps = mix(np.arange(1, size + 1, dtype=np.uint64) * _BASE)
    runs = max(0, len(h) - size + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(size):
        total += h[k:k + runs] * steps[k]
    inside = np.ones(runs, bool)
    last = words.first[1:-1, None] - np.arange(1, size)
    last = last[(last >= 0) & (last < runs)]
    inside[last] = False
    at = np.flatnonzero(inside)
    values = mix(total[at])
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        own = [mix(np.array([(h[a:b] * steps[:b - a]).sum() + np.uint64(b - a)], np.uint64))[0]
               for a, b in zip(words.first[short], words.first[short + 1])]
        at = np.concatenate([at, words.first[short]])
        order = np.argsort(at, kind="stable")
        at, values = at[order], np.concatenate([values, np.array(own, np.uint64)])[order]
    return values, at


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of lower-cased words, ascending, and where each text's begin."""
    words = split_words(texts, lower=True)
    values, at = shingles(words, size)
    owner = (np.searchsorted(words.first, at, "right") - 1).astype(np.uint16)
    order = np.argsort(values)
    order = order[np.argsort(owner[order], kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))

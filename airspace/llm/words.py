"""Whole-column word splitting and hashing for Arrow text batches.

A word is a longest run of bytes other than space and the control characters tab to carriage
return. All documents of a batch are handled in one pass over the column's bytes, in sections of
about a megabyte, so temporary arrays stay small whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SECTION_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the usual xor-multiply finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered_hashes(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_BYTE_VALUES = numbered_hashes(256, 7)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[ord("A") : ord("Z") + 1] += 32


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    up, down = np.full(length, _BASE, dtype=np.uint64), np.full(length, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Words:
    """Words of a text column in order: byte spans in ``data``, hashes, and each row's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more entry than rows

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offset into them; a null text is an empty one."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every row; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _TO_LOWER[data]
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + SECTION_BYTES, len(data))
        while stop < len(data):  # a section ends where a word does
            gap = np.flatnonzero(_IS_SPACE[data[stop : stop + SECTION_BYTES]])
            stop = stop + int(gap[0]) if len(gap) else min(stop + SECTION_BYTES, len(data))
            if len(gap):
                break
        part = data[at:stop]
        inside = ~_IS_SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        begins[rows] = inside[rows]  # a word never runs on into the next row
        s = np.flatnonzero(begins)
        closes = np.ones(len(part), dtype=bool)
        closes[:-1] = ~inside[1:] | begins[1:]
        e = np.flatnonzero(inside & closes) + 1
        up, down = _powers(max(SECTION_BYTES, 1 << int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * down[: len(part)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * up[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
    starts = join(starts, np.int64)
    return Words(data, starts, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, as far as that many follow."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k, factor in enumerate(numbered_hashes(length, 11)):
        total += hashes[k : k + count] * factor
    return mix(total)


def places_of(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Place of each value in ``ordered``, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[place] == values, place, -1)


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has about ``most_bytes`` of text, or is a single row."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(at, stop - at)
        at = stop

"""Words of whole texts as 64-bit hashes, computed a batch at a time.

A word is a run of characters other than space and the ASCII controls 9 to 13;
A-Z count as a-z. The hash of a word is a difference of two prefix sums over
the batch's bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts worked on together; a longer text makes a slice of its own

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


class Words(NamedTuple):
    """Words of consecutive texts: word ``i`` of text ``t`` is at ``bounds[t] + i``."""

    first_row: int
    hashes: np.ndarray  # uint64 for each word
    bounds: np.ndarray  # one more than there are texts
    starts: np.ndarray  # byte position of each word in its own text
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 4 * SLICE_BYTES:  # an exceptionally long text: don't hold on to its tables
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, text offsets) of runs of texts of about ``slice_bytes``; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offset_buffer, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offset_buffer, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        yield row, content[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def hashed_words(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every text, in slices of consecutive texts."""
    for row, content, offsets in text_slices(texts, slice_bytes):
        n = len(content)
        inside = np.zeros(n + 2, dtype=bool)
        np.logical_not(_SPACE[content], out=inside[1:-1])
        starts_here = inside[1:-1] & ~inside[:-2]
        filled = offsets[:-1] < offsets[1:]
        first, last = offsets[:-1][filled], offsets[1:][filled] - 1
        starts_here[first] = inside[1:-1][first]
        starts = np.flatnonzero(starts_here)
        ends_here = inside[1:-1] & ~inside[2:]
        ends_here[last] = inside[1:-1][last]
        ends = np.flatnonzero(ends_here) + 1
        up, down = _power_tables(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[content] * up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        bounds = np.searchsorted(starts, offsets)
        own = np.repeat(offsets[:-1], np.diff(bounds))
        yield Words(row, hashes, bounds, starts - own, ends - own)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words, in order; a shorter text is one run."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        out = mix(out * _BASE + hashes[k : k + count])
    return out

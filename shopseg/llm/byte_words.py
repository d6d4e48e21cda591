"""Words of many texts at once: numpy arrays over the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of so many bytes (a longer text is one slice); the arrays need about 20 times as much memory.
SLICE_BYTES = 4 << 20
CHUNK_WORDS = 1 << 16
BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_table(inside: str) -> np.ndarray:
    """For each byte value, whether it is one of the given ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[list(inside.encode("ascii"))] = True
    return table


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a string column: first row, row after the last, their bytes with A-Z lower-cased, and where each row starts (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
        yield at, to, LOWER[content[ends[at]:ends[to]]], ends[at:to + 1] - ends[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes of the class ``inside``; a run ends with its text."""
    marked = np.zeros(len(data) + 2, dtype=bool)
    marked[1:-1] = inside[data]
    before, after = marked[:-2].copy(), marked[2:].copy()
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    return np.flatnonzero(marked[1:-1] & ~before), np.flatnonzero(marked[1:-1] & ~after) + 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    both = [np.full(size, b, dtype=np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
    for powers in both:
        powers[0] = 1
        np.cumprod(powers, out=powers)
    return both[0], both[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp fingerprints of ranges of ``values`` from prefix polynomials modulo 2^64, their bits mixed."""
    powers, inverses = _powers(1 << len(values).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * inverses[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    found = np.empty(len(starts), dtype=np.uint64)
    for at in range(0, len(starts), CHUNK_WORDS):
        part = slice(at, at + CHUNK_WORDS)
        low, high = starts[at], ends[part][-1]
        found[part] = range_hashes(data[low:high].astype(np.uint64) + np.uint64(1), starts[part] - low, ends[part] - low)
    return found


def same_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               other: np.ndarray, other_starts: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """Whether each word has the same bytes as its counterpart in ``other``."""
    same = ends - starts == other_ends - other_starts
    where = np.flatnonzero(same)
    for at in range(0, len(where), CHUNK_WORDS):
        part = where[at:at + CHUNK_WORDS]
        sizes = ends[part] - starts[part]
        first = np.cumsum(sizes) - sizes
        step = np.arange(sizes.sum()) - np.repeat(first, sizes)
        equal = data[np.repeat(starts[part], sizes) + step] == other[np.repeat(other_starts[part], sizes) + step]
        same[part] = np.logical_and.reduceat(equal, first)
    return same

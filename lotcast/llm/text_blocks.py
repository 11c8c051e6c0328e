"""Words of Arrow text columns as numpy arrays, hashed without one Python object per word.

A word is a run of ASCII letters and digits and of non-ASCII characters; everything else
separates words. Pass lower-cased text where case should not matter. Work proceeds in
blocks of about ``BLOCK_BYTES`` of text, so memory follows the block, or the longest
single text, and not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)

_CODES = np.arange(256)
IS_WORD = (
    ((_CODES >= ord("0")) & (_CODES <= ord("9")))
    | ((_CODES >= ord("a")) & (_CODES <= ord("z")))
    | ((_CODES >= ord("A")) & (_CODES <= ord("Z")))
    | (_CODES >= 0x80)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of their bits can serve as a hash."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def grow(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return grow(BASE), grow(INVERSE_BASE)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums ``p`` and factors ``f``: bytes ``i:j`` hash to ``(p[j] - p[i]) * f[i]``."""
    size = max(BLOCK_BYTES, 1 << int(len(data) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums, down[: len(data) + 1]


@dataclass
class Block:
    """Consecutive rows of a batch: text ``r`` is ``data[offsets[r]:offsets[r + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts. Null texts count as empty."""
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a block in order; those of row ``r`` are ``bounds[r]:bounds[r + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_words(block: Block) -> Words:
    """Find and hash every word of a block. Equal words hash alike wherever they stand."""
    inside = IS_WORD[block.data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(block.rows + 1, np.int64))
    edges = block.offsets[1:-1]
    edges = edges[edges < len(inside)]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    finishes[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    finishes[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    sums, factors = prefix_hashes(block.data)
    hashes = mix((sums[ends] - sums[starts]) * factors[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the row of each.

    A row with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(words.bounds)
    total = len(words.hashes)
    if not total:
        return words.hashes, np.zeros(0, np.int64)
    rows = words.rows
    place = np.arange(total) - words.bounds[rows]
    left = counts[rows] - place
    combined = np.zeros(total, np.uint64)
    for i in range(size):
        factor = np.uint64((2 * i + 1) * BASE % (1 << 64))
        shifted = words.hashes[i:] * factor
        combined[: total - i] += np.where(left[: total - i] > i, shifted, np.uint64(0))
    kept = (left >= size) | ((place == 0) & (counts[rows] < size))
    return mix(combined[kept]), rows[kept]

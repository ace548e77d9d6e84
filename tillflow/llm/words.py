"""Words, word hashes and shingles of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return). Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 21

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
# Odd multipliers of the word and shingle hashes.
MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
STIR = np.uint64(0xD6E8FEB86659FD93)
LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= STIR
    h ^= h >> np.uint64(29)
    h *= MULTIPLY
    h ^= h >> np.uint64(32)
    return h


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of about ``limit`` bytes.

    Yields (first row, end row, bytes followed by eight zeros, offsets of the
    texts in those bytes). A longer text makes a slice of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        part = np.zeros(offsets[end] - offsets[row] + 8, np.uint8)
        part[:-8] = data[offsets[row] : offsets[end]]
        yield row, end, part, offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one entry more at the end)."""
    solid = ~blank[data[:-8]]
    edge = np.zeros(len(solid) + 1, bool)
    edge[offsets] = True
    first = edge[:-1].copy()
    first[1:] |= ~solid[:-1]
    last = edge[1:].copy()
    last[:-1] |= ~solid[1:]
    starts = np.flatnonzero(solid & first)
    return starts, np.flatnonzero(solid & last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, read eight bytes at a time."""
    blocks = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    size = ends - starts
    out = size.astype(np.uint64) * MULTIPLY
    at, done = np.arange(len(starts)), 0
    while len(at):
        left = np.minimum(size[at] - done, 8)
        out[at] = mix(out[at] ^ (blocks[starts[at] + done] & LOW_BYTES[left]))
        done += 8
        at = at[size[at] > done]
    return out


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and for each text the index of its first run.

    A text with fewer words has one run, of all its words; a text without words has none.
    """
    count = np.diff(first)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    runs = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out = out * MULTIPLY + padded[at + k]
    short = np.flatnonzero((count > 0) & (count < width))
    for k in range(width - 1):
        has = short[count[short] > k]
        value = padded[first[has] + k]
        out[begin[has]] = value if k == 0 else out[begin[has]] * MULTIPLY + value
    return mix(out), begin

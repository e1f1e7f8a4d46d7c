"""Vectorised word splitting and hashing over the bytes of Arrow text columns.

The functions work on slices of about a megabyte of text, so memory stays bounded however many
rows or however long a batch is; a single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_classes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A table of 256 bytes: 0 for a separator, else the byte, with A-Z as a-z if case is folded."""
    table = np.arange(256, dtype=np.uint8)
    if fold_case:
        table[65:91] += 32
    table[list(separators)] = 0
    table[0] = 0
    return table


#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that all their bits are usable."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


class _Powers:
    """Powers of the hash step and of its inverse, as far as they have been needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            size = max(n + 1, SLICE_BYTES + 1)
            up, down = np.full(size, _STEP), np.full(size, _BACK)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up, self.down


_POWERS = _Powers()


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, row offsets into the bytes); NULL has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        at = offsets[row : end + 1].astype(np.int64)
        yield row, data[at[0] : at[-1]], at - at[0]
        row = end


def word_spans(data: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every word; a word never crosses from one row into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = classes[data] != 0
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    first[cuts] = inside[cuts + 1]
    last[cuts - 1] = inside[cuts]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(rows, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, after case folding; equal text gives equal hashes."""
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[classes[data]] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of values; equal runs give equal hashes wherever they are."""
    up, down = _POWERS.upto(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values) * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of each run of `size` words; a row of fewer words, but not none, is one shingle."""
    counts = np.bincount(rows, minlength=n_rows)
    begins = np.cumsum(counts) - counts
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    left = (begins + counts)[rows] - np.arange(len(words))  # words from here to the end of the row
    total = np.zeros(len(words), np.uint64)
    for i in range(size):
        total = total * _STEP + np.where(left > i, padded[i : i + len(words)], np.uint64(0))
    keep = (left >= size) | (np.arange(len(words)) == begins[rows])
    return mix(total[keep]), rows[keep]

"""Vectorised helpers over a batch of UTF-8 texts: word bounds and hashes of any byte range.

A batch is one byte array with the texts end to end, and the offset at which each begins; null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in pieces of about so many bytes, which keeps the working arrays in the processor's cache.
PIECE = 1 << 19

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``size`` bytes of text each, or elements if the column holds arrays.

    A longer text or array is a part of its own.
    """
    values = batch.column(column)
    lengths = pc.list_value_length(values) if pa.types.is_nested(values.type) else pc.binary_length(values)
    sizes = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and offsets with one entry more than there are texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of each value over the whole hash."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


#: What each byte adds to a hash.
_CODES = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _power(name: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        values = np.full(max(size, 2 * len(_powers[name]), PIECE), base, np.uint64)
        values[0] = 1
        _powers[name] = np.multiply.accumulate(values)
    return _powers[name][:size]


class RangeHash:
    """64-bit hashes of byte ranges, each in constant time; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _power("up", _FACTOR, len(data)), out=self.sums[1:])
        self.down = _power("down", _INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, a run of bytes other than ASCII white space, and each text's first word.

    The third array has one entry more than there are texts. Words do not reach over the end of a text.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside & (breaks[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words, A-Z in lower case.

    A text with fewer words has one hash, of its whole sequence; a text without words has none.
    """
    data, offsets = as_bytes(texts)
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, offsets)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    words = RangeHash(data)(starts, ends)
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = mixed(sum(padded[i:i + len(words)] * weights[i] for i in range(size)))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            out.append(mixed((words[a:b] * weights[:b - a]).sum(keepdims=True, dtype=np.uint64)))
        else:
            out.append(words[:0])
    return out

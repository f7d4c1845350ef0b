"""Small numpy and Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 12 << 20


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A text column as large strings, with null texts as empty ones."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def text_slices(batch: pa.RecordBatch, name: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Row ranges of a batch holding about ``limit`` bytes of text each.

    A single longer text makes a range of its own, so memory follows the
    slice size and the longest text, not the batch size.
    """
    texts = text_column(batch, name)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and each text's start (one more than texts)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Exclusive prefix sums, with the total as an extra last entry."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``pool[starts[i]:starts[i] + lengths[i]]`` for all i."""
    ends = starts_of(lengths)
    where = np.repeat(starts - ends[:-1], lengths)
    where += np.arange(ends[-1])
    return pool[where]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A flag for each byte value: whether one of the inclusive ranges holds it."""
    out = np.zeros(256, dtype=bool)
    for low, high in ranges:
        out[low:high + 1] = True
    return out


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case and all other characters as they are."""
    return np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)


def find_words(raw: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes flagged ``inside``, cut at text boundaries: the words, their first byte, their end and their text."""
    edges = starts[:-1][np.diff(starts) > 0]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    first, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(starts_of(stop - first)), pa.py_buffer(raw[inside])])
    return words, first, stop, np.searchsorted(starts, first, side="right") - 1

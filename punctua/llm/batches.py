"""Helpers for processing Arrow text batches with bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Spark sizes batches by row count, but vectorized code needs many times the text size in memory.
SLICE_BYTES = 1 << 20


def spans(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    cumulative_bytes = np.cumsum(
        texts.is_valid().to_numpy(zero_copy_only=False) * np.diff(_offsets(texts))
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *split_indices, len(texts)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices, each with about ``target_bytes`` in ``column``."""
    for batch in batches:
        if len(batch):
            yield from (batch[span] for span in spans(batch[column], target_bytes))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.fill_null("")
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _offsets(texts: pa.Array) -> np.ndarray:
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        texts.buffers()[1] or bytes(8), dtype, texts.offset + len(texts) + 1
    )
    return offsets[texts.offset :].astype(np.int64)

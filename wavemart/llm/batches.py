"""Executor-side helpers for splitting Arrow batches of text and hashing words."""

import ctypes
import platform
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 256 * 1024
ROW_BYTES = 32

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Flattened word hashes and lengths. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices whose working arrays fit in the CPU cache.

    Texts are never split: one longer than ``max_bytes`` starts a new, oversized batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(sizes + ROW_BYTES, dtype=np.int64) // max_bytes
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise(offsets)
            if end > start
        )
        del batch
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS, since reused Python workers would hold it while idle."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def to_list_array(arrays: Sequence[np.ndarray], dtype) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view with one little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_words(texts: Sequence[bytes]) -> HashedWords:
    """Compute the 64-bit hash and byte length of every word."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)]), "right"
    )

    # A word's hash is the sum over its 8-byte chunks, each mixed with its position in the word.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
    positions = np.repeat(starts - 8 * chunk_offsets, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    values = (
        sliding_uint64_view(joined)[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix_hash64(mix_hash64(values) + remaining.astype(np.uint64))
    return HashedWords(
        np.add.reduceat(chunk_hashes, chunk_offsets), ends - starts, bounds
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` consecutive words."""
    num_ngrams = max(0, len(hashes) - width + 1)
    combined = np.full(num_ngrams, width, np.uint64)
    for offset in range(width):
        combined = combined * _HASH_MULTIPLIER + hashes[offset : offset + num_ngrams]
    return mix_hash64(combined)

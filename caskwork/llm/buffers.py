"""NumPy and Arrow helpers for vectorized, byte-level processing of text batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from caskwork.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Odd multipliers from the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)


class WordSpans(NamedTuple):
    """Words and their byte spans in a buffer of concatenated texts."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # The words of text i are values[offsets[i]:offsets[i + 1]]


class GroupIndex:
    """Index that groups array positions by value. ``keys`` holds the distinct values in ascending order."""

    def __init__(self, values: np.ndarray):
        self._order = np.argsort(values)
        sorted_values = values[self._order]
        self._starts = find_run_starts(sorted_values)
        self.keys, self.sizes = sorted_values[self._starts], np.diff(
            self._starts, append=len(values)
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by group using ``ufunc``."""
        return ufunc.reduceat(values[self._order], self._starts)

    def pick(self, values: np.ndarray) -> np.ndarray:
        """Return one arbitrary value from each group."""
        return values[self._order[self._starts]]

    def expand(self, group_values: np.ndarray) -> np.ndarray:
        """Map each group's value back to that group's original positions."""
        expanded = np.empty(len(self._order), group_values.dtype)
        expanded[self._order] = np.repeat(group_values, self.sizes)
        return expanded

    def numbers(self) -> np.ndarray:
        """Return the zero-based dense rank of each element."""
        return self.expand(np.arange(len(self.keys)))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` in ``column``. Individual values are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
        for start, end in pairwise([*find_run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, end - start)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column, which must not contain nulls."""
    array = column.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Tokenize a byte buffer on ASCII whitespace and text boundaries."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(
        to_binary_array(data[is_word_byte], lengths_to_offsets(ends - starts)),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def hash_values(values: pa.LargeBinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each value, hashing each distinct value only once."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def combine(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Combine each ordered pair of 64-bit values into a 64-bit hash."""
    mixed = left * GOLDEN
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= SCRAMBLER
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    return _rolling_reduce(values.astype(np.uint64), window_size, combine)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    return _rolling_reduce(values, window_size, np.minimum)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def _rolling_reduce(
    values: np.ndarray,
    window_size: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce sliding windows by doubling: merge pairs of possibly overlapping windows until they span ``window_size``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size = current_size + step
    return values

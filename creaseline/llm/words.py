"""Represent batches of text as flat word arrays for vectorized processing with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text per batch. The derived arrays use about twenty times as much memory.
BATCH_BYTES = 2 << 20

# An odd multiplier for polynomial hashes, and the two multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


class Words:
    """A batch of texts stored as a flat, dictionary-encoded array of words.

    Word ``i`` is ``vocabulary[codes[i]]``, and text ``t`` spans the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts: np.ndarray = (
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds: np.ndarray = lengths_to_offsets(self.counts)

    def respelt(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Return a copy with each word mapped to zero or more words, applying ``transform`` to distinct words only."""
        result = Words(transform(self.vocabulary))
        counts = result.counts[self.codes]
        result.codes = result.codes[concat_ranges(result.bounds[self.codes], counts)]
        result.bounds = lengths_to_offsets(counts)[self.bounds]
        result.counts = np.diff(result.bounds)
        return result

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span of words."""
        prefix_sums, inverse_powers = self._polynomial
        hashes = (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
            starts
        ]
        for multiplier in _HASH_MULTIPLIERS:
            hashes ^= hashes >> 30
            hashes *= multiplier
        return hashes ^ (hashes >> 31)

    def join_spans(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each span of words into a space-separated string."""
        words = self.vocabulary.take(self.codes[concat_ranges(starts, lengths)]).cast(
            pa.string()
        )
        return pc.binary_join(as_lists(words, lengths), " ")

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]
        powers, inverse_powers = (
            np.full(len(hashes), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        return np.cumulative_sum(hashes * powers, include_initial=True), inverse_powers


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_run_start)


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive segments and return them as an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive segments and return their raw bytes as an Arrow binary array."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes total at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` of ``text`` each. An oversized row is yielded whole."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]

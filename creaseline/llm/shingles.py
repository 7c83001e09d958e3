"""Represent documents as sets of word shingles, ordered by corpus-wide document frequency.

Frequencies are counted in a request/reply exchange. Documents are hash-partitioned into blocks of a few megabytes.
Each block sends its distinct shingles and their counts, packed as binary, to the tasks that own their hash ranges
and receives one byte per shingle. Even a shingle found in every document is sent only once per block, and no
broadcast is needed.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from creaseline.llm.lots import split_skewed_buckets
from creaseline.llm.words import (
    Words,
    as_binary,
    as_lists,
    lengths_to_offsets,
    changes,
    parent_indices,
    concat_ranges,
)
from creaseline.llm.workers import ship_library

_BLOCKS_PER_TASK = 4
_ROW_BYTES = 32
_SHINGLE_SET_SCHEMA = "id long, size long, digest binary, n_shared long, shared array<long>, rarest array<long>"


def build_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """For each (``id``, ``text``) row, return the ``size`` of its shingle set and the fields for a similarity join.

    * ``shared``: the 64-bit hashes, in hash order, of the ``n_shared`` shingles that also occur in another row.
    * ``rarest``: the prefix of those shingles, by ascending frequency, just long enough to overlap any similar set.
    * ``digest``: a hash of the whole set, identical for equal sets.

    Rows with too few shared shingles to reach the threshold get a null digest and empty arrays.
    """
    spark = texts.sparkSession
    ship_library(spark)
    hashed = texts.withColumn("lot", xxhash64("id", "text"))
    bucketed, total_bytes = split_skewed_buckets(
        hashed, octet_length("text") + _ROW_BYTES, block_bytes
    )
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    n_tasks = max(
        math.ceil(n_blocks / _BLOCKS_PER_TASK),
        min(n_blocks, 2 * spark.sparkContext.defaultParallelism),
    )
    block_id = pmod("lot", lit(n_blocks))
    blocks = (
        bucketed.select(block_id.alias("block"), "id", "text")
        .repartition(n_tasks, "block")
        .groupBy("block")
    )

    requests = blocks.applyInArrow(
        lambda block: _build_count_requests(block, width, n_tasks),
        "block long, range long, keys binary, counts binary",
    )
    replies = requests.groupBy("range").applyInArrow(
        _compute_frequency_levels, "block long, range long, levels binary"
    )
    summarize = partial(_summarize_sets, width=width, threshold=threshold)
    return blocks.cogroup(replies.groupBy("block")).applyInArrow(
        lambda block, block_replies: summarize(block, block_replies),
        _SHINGLE_SET_SCHEMA,
    )


def _hash_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the row index of each hash."""
    words = Words(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    row_indices = parent_indices(counts)
    hashes = words.hash_spans(
        concat_ranges(words.bounds[:-1], counts),
        np.minimum(words.counts, width)[row_indices],
    )
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    distinct_indices = changes(hashes, row_indices)
    return hashes[distinct_indices], row_indices[distinct_indices]


def _build_count_requests(block: pa.Table, width: int, n_ranges: int) -> pa.Table:
    """Pack a block's shingle counts into one request per hash range.

    The upper 32 bits of a hash select its range, and only the lower 32 bits are sent as the key. Shingles that
    collide on both range and key are counted together. This can overestimate a frequency but never underestimate
    it, and all blocks receive the same value.
    """
    shingles, counts = np.unique(
        _hash_shingle_sets(block["text"], width)[0], return_counts=True
    )
    hash_range = (((shingles >> 32) * n_ranges) >> 32).astype(np.int64)
    range_starts = changes(hash_range)
    lengths = np.diff(range_starts, append=len(shingles))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(range_starts)),
            "range": hash_range[range_starts],
            "keys": as_binary(shingles.astype(np.uint32), lengths),
            "counts": as_binary(np.minimum(counts, 255).astype(np.uint8), lengths),
        }
    )


def _compute_frequency_levels(requests: pa.Table) -> pa.Table:
    """Quantize each shingle's frequency to one byte as ``8 * log2(count)``. Level 0 means it occurs in only one row."""
    _, shingle_indices = np.unique(
        _decode_binary(requests["keys"], np.uint32), return_inverse=True
    )
    counts = np.bincount(shingle_indices, _decode_binary(requests["counts"], np.uint8))
    levels = np.minimum(8 * np.log2(counts), 255).astype(np.uint8)[shingle_indices]
    lengths = pc.binary_length(requests["counts"]).to_numpy()
    return requests.select(["block", "range"]).append_column(
        "levels", as_binary(levels, lengths)
    )


def _summarize_sets(
    block: pa.Table, replies: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    hashes, row_indices = _hash_shingle_sets(block["text"], width)
    levels = _decode_binary(replies.sort_by("range")["levels"], np.uint8)[
        np.unique(hashes, return_inverse=True)[1]
    ]
    sizes = np.bincount(row_indices, minlength=len(block))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(row_indices[levels > 0], minlength=len(block))
    is_candidate = (n_shared >= min_overlap) & (sizes > 0)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop]) if needs_digest else None
        for (start, stop), needs_digest in zip(
            pairwise(lengths_to_offsets(sizes).tolist()), is_candidate
        )
    ]

    shared_mask = (levels > 0) & is_candidate[row_indices]
    shared = hashes[shared_mask].view(np.int64)
    n_shared = n_shared * is_candidate
    frequency_order = np.argsort(
        row_indices[shared_mask] * 256 + levels[shared_mask], kind="stable"
    )
    prefix_lengths = (n_shared - min_overlap + 1) * is_candidate
    prefixes = shared[
        frequency_order[
            concat_ranges(lengths_to_offsets(n_shared)[:-1], prefix_lengths)
        ]
    ]
    return pa.table(
        {
            "id": block["id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "n_shared": n_shared,
            "shared": as_lists(shared, n_shared),
            "rarest": as_lists(prefixes, prefix_lengths),
        }
    )


def _decode_binary(values: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype)

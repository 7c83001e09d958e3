"""Detection of benchmark items in training documents, including lightly edited or partially quoted items.

Each item is compared with sliding document windows of the same length, using the exact weighted Jaccard similarity
of their shingles. Shingles are weighted by inverse document frequency (IDF) across items, so a shared question
template contributes little. A window that contains a long quote of the item also matches, however much of the item
is missing. An inverted index from shingles to items prunes only the windows with too little overlap for either
criterion, so there are no false negatives.

Documents are never shuffled: the benchmark is broadcast in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from creaseline.llm.columns import DOCUMENT_KEY, with_document_key, unpack_row
from creaseline.llm.simhash import BITS, HammingIndex, compute_fingerprints
from creaseline.llm.words import (
    Words,
    lengths_to_offsets,
    changes,
    parent_indices,
    slice_by_size,
    concat_ranges,
    rebatch_by_size,
)
from creaseline.llm.workers import ship_library
from creaseline.operators.joins import join_bitmap_filtered
from creaseline.operators.reshape import union_all
from creaseline.sources.scratch import Materializer, materialize, temporary_tables

_MATCH_SCHEMA = "id long, text_hash long, item_id long, first_word long, n_words long, similarity double"
_ITEM_BYTES = 256
_MAX_VALUES_PER_BATCH = 1 << 19

# Shingles that occur in at most 1 / _RARE of the items get the maximum weight.
_RARE = 4096


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: a window matches an item if its similarity reaches ``threshold`` or it contains a quote.

    A quote is a contiguous run of the item's shingles with at least the weight of ``quote_words`` words unique to
    that item. Wording shared by several items therefore needs a longer run.

    ``block_bytes`` limits how much of the benchmark is indexed and broadcast at once; each block takes one pass
    over the documents. Shingle weights are computed over the whole benchmark, so it does not affect the result.

    Setting ``radius`` switches to an approximate search, which compares only windows whose SimHash fingerprint is
    within that Hamming distance of an item's. It does not detect quotes, and below 64 bits it can miss edited items.
    """

    shingle_words: int = 3
    radius: int | None = None
    threshold: float = 0.5
    block_bytes: int = 8 << 20
    quote_words: int = 20

    def __post_init__(self):
        min_words = min(self.shingle_words, self.quote_words)
        if (
            min_words < 1
            or not 0 <= (self.radius or 0) <= BITS
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"Unusable settings: {self}")


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag, highest ``similarity`` (0 if unmatched) and ``matches``.

    ``benchmark_df`` has ``item_id`` and ``text``. Each match holds an item and its best window: ``first_word``,
    ``n_words`` and ``similarity``. Words are lowercased runs of letters and digits, or single Han characters.
    A window that matches on a quote may have a similarity below the threshold.

    Null or empty text is clean, and items shorter than a shingle never match. A document shorter than an item is
    compared in full. Rows are evaluated independently, regardless of their ids; ties resolve to the first window.
    Text is never truncated, and other columns are ignored. If the benchmark is empty, every row is clean.
    """
    keyed_df = with_document_key(docs_df, id_column, text_column)
    joined_df = join_bitmap_filtered(
        keyed_df.select(*DOCUMENT_KEY),
        _matches(keyed_df, benchmark_df, config),
        DOCUMENT_KEY,
        "left",
    )
    return joined_df.select(
        col("id").alias(id_column),
        col("matches").isNotNull().alias("contaminated"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    keyed_df = with_document_key(docs_df, id_column, text_column)
    return unpack_row(
        join_bitmap_filtered(
            keyed_df.drop("text"),
            _matches(keyed_df, benchmark_df, config),
            DOCUMENT_KEY,
            "left_anti",
        )
    )


def _matches(
    keyed_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``matches`` array for each document with at least one match."""
    ship_library(keyed_df.sparkSession)
    with temporary_tables(keyed_df.sparkSession) as keep:
        items_df = keep(
            with_document_key(benchmark_df, "item_id", "text")
            .select("id", "text")
            .distinct()
        )
        total_bytes = (
            items_df.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
        )
        n_blocks = math.ceil(total_bytes / config.block_bytes)
        weights = _ShingleWeights(items_df, config.shingle_words, keep)
        block_id = pmod(xxhash64("id", "text"), lit(n_blocks))
        blocks = (items_df.filter(block_id == i).toArrow() for i in range(n_blocks))
        matches_df = union_all(
            keep(_find_benchmark_matches(keyed_df, _Benchmark(block, weights, config)))
            for block in blocks
        )
        match = struct("item_id", "first_word", "n_words", "similarity")
        return materialize(
            matches_df.groupBy(*DOCUMENT_KEY).agg(
                sort_array(collect_set(match)).alias("matches")
            )
        )


def _find_benchmark_matches(keyed_df: DataFrame, benchmark: "_Benchmark") -> DataFrame:
    broadcast_benchmark = keyed_df.sparkSession.sparkContext.broadcast(benchmark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield from broadcast_benchmark.value.best_matches(batch)

    return keyed_df.select(*DOCUMENT_KEY, "text").mapInArrow(
        search_partition, _MATCH_SCHEMA
    )


def _hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts, concatenated in order, and the shingle count per text."""
    words = Words(texts).respelt(_normalize_words)
    counts = np.maximum(words.counts - width + 1, 0)
    return words.hash_spans(concat_ranges(words.bounds[:-1], counts), width), counts


def _normalize_words(words: pa.Array) -> pa.Array:
    alphanumeric = pc.replace_substring_regex(
        pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return pc.replace_substring_regex(
        pc.replace_substring(alphanumeric, "ß", "ss"), r"(\p{Han})", r" \1 "
    )


class _ShingleWeights:
    """IDF weights for shingles, based on how many items in the whole benchmark contain each one.

    Spark computes the frequencies, and only the ``common`` shingles are collected to the driver. Each occurs in more
    than ``1 / _RARE`` of the items, so their number is bounded by the shingle count of ``_RARE`` average-length
    items, regardless of benchmark size.
    """

    def __init__(self, items_df: DataFrame, width: int, keep: Materializer):
        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Count items per shingle in each batch. The null shingle counts the items with at least one shingle."""
            for batch in rebatch_by_size(batches):
                hashes, counts = _hash_shingles(batch["text"], width)
                shingles, codes = np.unique(hashes.view(np.int64), return_inverse=True)
                doc_freqs = np.bincount(
                    np.unique(parent_indices(counts) << 32 | codes) & 0xFFFFFFFF
                )
                yield pa.record_batch({"shingle": shingles, "holders": doc_freqs})
                yield pa.record_batch(
                    {
                        "shingle": pa.nulls(1, pa.int64()),
                        "holders": [np.count_nonzero(counts)],
                    }
                )

        partial_counts_df = items_df.select("text").mapInArrow(
            count_doc_freqs, "shingle long, holders long"
        )
        counts_df = partial_counts_df.groupBy("shingle").agg(
            F.sum("holders").alias("holders")
        )
        repeated_df = keep(counts_df.filter("holders > 1"))
        self._n_items = repeated_df.agg(F.max("holders")).first()[0] or 1
        common = (
            repeated_df.dropna()
            .filter(col("holders") * _RARE > self._n_items)
            .toArrow()
        )
        self.common, order = np.unique(
            common["shingle"].to_numpy().view(np.uint64), return_index=True
        )
        self._holders = common["holders"].to_numpy()[order]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the weight of each shingle, followed by the default weight for unknown shingles.

        ``shingles`` must be sorted and include all the common shingles.
        """
        doc_freqs = np.ones(len(shingles) + 1, np.int64)
        doc_freqs[np.searchsorted(shingles, self.common)] = self._holders
        return np.ceil(
            16 * np.log2(1 + np.minimum(self._n_items / doc_freqs, _RARE))
        ).astype(np.int64)


class _Benchmark:
    """One block of benchmark items, with their weighted shingles indexed to find candidate windows."""

    def __init__(self, items: pa.Table, weights: _ShingleWeights, config: MatchConfig):
        self._matching = config
        hashes, counts = _hash_shingles(items["text"], config.shingle_words)
        self._ids = items["id"].combine_chunks().filter(counts > 0)
        counts = counts[counts > 0]
        self._lengths = np.unique(counts)

        # Dictionary-encode the block's shingles and the common ones in hash order. All others share one extra code.
        self._known = np.union1d(hashes, weights.common)
        codes = np.searchsorted(self._known, hashes)
        self._unknown = len(self._known)
        self._maybe_known = np.zeros(1 << (16 * self._unknown).bit_length(), bool)
        self._maybe_known[self._slots(self._known)] = True
        self._uses, self._use_counts = np.unique(
            parent_indices(counts) << 32 | codes, return_counts=True
        )
        self._weights = weights.of(self._known)

        offsets = lengths_to_offsets(counts)
        self._item_weights = np.diff(lengths_to_offsets(self._weights[codes])[offsets])
        self._item_lengths = counts
        self._quote_weight = (
            max(config.quote_words - config.shingle_words + 1, 1)
            * self._weights[self._unknown]
        )
        self._least_shared = np.minimum(
            config.threshold * self._item_weights, self._quote_weight
        ).astype(np.int64)
        self._listed, self._unlisted_weights = self._list_shingles()
        if config.radius is not None:
            fingerprints = compute_fingerprints(
                hashes, self._weights[codes], offsets[:-1], offsets[1:]
            )
            self._index = HammingIndex(fingerprints, counts, config.radius)

    def _list_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the inverted index as sorted (shingle, item) pairs, and each item's unindexed weight.

        An item's most frequent shingles are omitted, up to half the overlap weight that a match requires. This keeps
        boilerplate from making every item that contains it a candidate, while each match still has indexed shingles.
        """
        item = self._uses >> 32
        code = self._uses & 0xFFFFFFFF
        order = np.lexsort((self._weights[code], item))
        code, weights = code[order], (self._weights[code] * self._use_counts)[order]
        cum_weights = lengths_to_offsets(weights)
        is_indexed = (
            2 * (cum_weights[1:] - cum_weights[np.searchsorted(item, item)])
            > self._least_shared[item]
        )
        return np.sort((code << 32 | item)[is_indexed]), np.bincount(
            item, weights * ~is_indexed
        )

    def best_matches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the most similar matching window for each (document, item) pair."""
        hashes, counts = _hash_shingles(batch["text"], self._matching.shingle_words)
        if not len(self._ids) or not (
            matches := list(self._verified_windows(hashes, counts))
        ):
            return
        row, item, start, stop, similarity = _select_best_matches(
            *map(np.concatenate, zip(*matches))
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row) for name in DOCUMENT_KEY},
                "item_id": self._ids.take(item),
                "first_word": start - lengths_to_offsets(counts)[row],
                "n_words": stop - start + self._matching.shingle_words - 1,
                "similarity": similarity,
            }
        )

    def _verified_windows(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        codes = self._codes(hashes)
        rows = parent_indices(counts)
        is_exact = self._matching.radius is None
        candidates = (
            self._sharing_windows(codes, counts)
            if is_exact
            else self._near_windows(hashes, codes, counts)
        )
        for items, starts, stops in candidates:
            for chunk in slice_by_size(stops - starts, _MAX_VALUES_PER_BATCH):
                item = items[chunk]
                start = starts[chunk]
                stop = stops[chunk]
                overlap, window_weight = self._overlap(codes, start, stop, item)
                similarity = overlap / (
                    window_weight + self._item_weights[item] - overlap
                )
                is_match = similarity >= self._matching.threshold
                if (
                    is_exact
                    and (may_quote := ~is_match & (overlap >= self._quote_weight)).any()
                ):
                    is_match[may_quote] = self._holds_quote(
                        codes, start[may_quote], stop[may_quote], item[may_quote]
                    )
                yield _select_best_matches(
                    rows[start[is_match]],
                    item[is_match],
                    start[is_match],
                    stop[is_match],
                    similarity[is_match],
                )

    def _hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield inverted index hits as sorted (item, position) pairs, in chunks that never split an item."""
        positions = np.flatnonzero(codes != self._unknown)
        positions = positions[np.argsort(codes[positions])]
        unique_codes, code_starts, code_counts = np.unique(
            codes[positions], return_index=True, return_counts=True
        )
        posting_starts = np.searchsorted(self._listed, unique_codes << 32)
        n_items = (
            np.searchsorted(self._listed, (unique_codes + 1) << 32) - posting_starts
        )
        pairs = np.sort(
            (self._listed[concat_ranges(posting_starts, n_items)] & 0xFFFFFFFF) << 32
            | parent_indices(n_items)
        )
        item, shingle = pairs >> 32, pairs & 0xFFFFFFFF
        offsets = lengths_to_offsets(np.unique(item, return_counts=True)[1])
        starts = code_starts[shingle]
        sizes = code_counts[shingle]
        for chunk in slice_by_size(
            np.diff(lengths_to_offsets(sizes)[offsets]), _MAX_VALUES_PER_BATCH
        ):
            span = slice(offsets[chunk.start], offsets[chunk.stop])
            yield np.sort(
                np.repeat(item[span], sizes[span]) << 32
                | positions[concat_ranges(starts[span], sizes[span])]
            )

    def _sharing_windows(
        self, codes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (item, start, stop) arrays for the windows whose overlap with an item may be enough to match."""
        rows = parent_indices(counts)
        offsets = lengths_to_offsets(counts)
        for hits in self._hits(codes):
            item, pos = hits >> 32, hits & 0xFFFFFFFF
            length = np.minimum(self._item_lengths[item], counts[rows[pos]])

            # Each window is anchored on its first hit and must extend to the hit where the cumulative weight suffices.
            cum_weights = lengths_to_offsets(self._weights[codes[pos]])
            target_weights = (
                cum_weights[:-1]
                + self._least_shared[item]
                - self._unlisted_weights[item]
            )
            last_hit = np.maximum(
                np.searchsorted(cum_weights, target_weights) - 1, np.arange(len(hits))
            )
            last_pos = np.append(hits, np.iinfo(np.int64).max)[last_hit] - (item << 32)
            prev_pos = np.append(-1, hits[:-1]) - (item << 32)
            min_start = np.maximum.reduce(
                [last_pos - length + 1, prev_pos + 1, offsets[rows[pos]]]
            )
            max_start = np.minimum(pos, offsets[rows[pos] + 1] - length)

            anchors = np.flatnonzero(min_start <= max_start)
            n_windows = max_start[anchors] - min_start[anchors] + 1
            for chunk in slice_by_size(n_windows, _MAX_VALUES_PER_BATCH):
                anchor = np.repeat(anchors[chunk], n_windows[chunk])
                starts = concat_ranges(min_start[anchors[chunk]], n_windows[chunk])
                yield item[anchor], starts, starts + length[anchor]

    def _near_windows(
        self, hashes: np.ndarray, codes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (item, start, stop) arrays for candidate windows whose fingerprint is within the Hamming radius."""
        for starts, stops, lengths in self._possible_windows(codes, counts):
            fingerprints = compute_fingerprints(
                hashes, self._weights[codes], starts, stops
            )
            for windows, items in self._index.neighbours(fingerprints, lengths):
                yield items, starts[windows], stops[windows]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._maybe_known) - 1

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._maybe_known[self._slots(hashes)])
        indices = np.searchsorted(self._known, hashes[candidates])
        codes = np.full(len(hashes), self._unknown)
        codes[candidates] = np.where(
            self._known.take(indices, mode="clip") == hashes[candidates],
            indices,
            self._unknown,
        )
        return codes

    def _possible_windows(
        self, codes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item-length windows in which benchmark shingles make up at least ``threshold`` of the weight."""
        # Integer arithmetic keeps the sums exact, and rounding the threshold down can only admit more candidates.
        scaled_threshold = math.floor(1024 * self._matching.threshold)
        cum_margin = lengths_to_offsets(
            self._weights[codes]
            * np.where(
                codes == self._unknown, -scaled_threshold, 1024 - scaled_threshold
            )
        )
        offsets = lengths_to_offsets(counts)
        text_start = np.repeat(offsets[:-1], counts)
        text_stop = np.repeat(offsets[1:], counts)
        suffix_max = np.maximum.accumulate(cum_margin[::-1])[::-1]
        min_stop = np.minimum(np.arange(len(codes)) + self._lengths[0], text_stop)
        candidate_starts = np.flatnonzero(suffix_max[min_stop] >= cum_margin[:-1])

        for chunk in slice_by_size(
            np.full(len(candidate_starts), len(self._lengths)), _MAX_VALUES_PER_BATCH
        ):
            starts, lengths = (
                grid.ravel()
                for grid in np.meshgrid(candidate_starts[chunk], self._lengths)
            )
            stops = np.minimum(starts + lengths, text_stop[starts])
            has_valid_length = (stops - starts == lengths) | (
                starts == text_start[starts]
            )
            is_candidate = has_valid_length & (cum_margin[stops] >= cum_margin[starts])
            yield starts[is_candidate], stops[is_candidate], lengths[is_candidate]

    def _holds_quote(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Check whether each window has a contiguous run of its item's shingles that reaches the quote weight."""
        window = parent_indices(stops - starts)
        pos = concat_ranges(starts, stops - starts)
        in_item = self._times_used(items[window], codes[pos]) > 0
        window, pos = window[in_item], pos[in_item]
        runs = changes(window, pos - np.arange(len(pos)))
        run_stops = pos[runs] + np.diff(runs, append=len(pos))
        overlap, _ = self._overlap(codes, pos[runs], run_stops, items[window[runs]])
        return np.bincount(window[runs], overlap >= self._quote_weight, len(items)) > 0

    def _overlap(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        items: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight of each window's multiset intersection with its item, and the window's total weight."""
        lengths = stops - starts
        keys, counts = np.unique(
            parent_indices(lengths) << 32 | codes[concat_ranges(starts, lengths)],
            return_counts=True,
        )
        window, code = keys >> 32, keys & 0xFFFFFFFF
        n_shared = np.minimum(counts, self._times_used(items[window], code))
        return np.bincount(window, n_shared * self._weights[code]), np.bincount(
            window, counts * self._weights[code]
        )

    def _times_used(self, items: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = items.astype(np.int64) << 32 | codes
        indices = np.minimum(np.searchsorted(self._uses, keys), len(self._uses) - 1)
        return self._use_counts[indices] * (self._uses[indices] == keys)


def _select_best_matches(
    row: np.ndarray,
    item: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    similarity: np.ndarray,
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((start, -similarity, item, row))
    best = order[changes(row[order], item[order])]
    return row[best], item[best], start[best], stop[best], similarity[best]

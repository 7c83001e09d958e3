"""Split a corpus into passages and route them so that identical word windows always land in the same shard.

A window's *anchor* is its minimizer: the shorter n-gram inside it with the smallest hash. Identical windows have the
same anchor, and adjacent windows usually do too, so there is one row per *span* of about a dozen windows.
A span with a unique anchor cannot be a duplicate and is dropped. The others get a ``route`` (shard key) by anchor:

* A rare anchor is routed by one of the documents that contain it. This keeps a cluster of near-duplicates
  co-located, in long passages.
* A frequent anchor is its own shard key. Its passages are mostly duplicates, which are indexed once.
* A skewed anchor, with more distinct contexts than a shard should hold, is discarded and its windows are
  re-anchored with longer n-grams. The longest is the window itself, which has only one context.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    floor,
    sort_array,
    struct,
    when,
)

from creaseline.llm.columns import DOCUMENT_KEY
from creaseline.llm.words import (
    Words,
    changes,
    parent_indices,
    concat_ranges,
    rebatch_by_size,
)
from creaseline.operators.joins import join_selective, join_salted, join_bitmap_filtered
from creaseline.operators.reshape import union_all
from creaseline.sources.scratch import Materializer

_ANCHOR_FREQUENCY_THRESHOLD = 64
_SECTION_WORDS = 2048
_PASSAGE_WINDOWS = 400
_SPAN_SCHEMA = "id long, text_hash long, first int, windows int, anchor long, form int"
_PASSAGE_SCHEMA = (
    "id long, text_hash long, first int, n_words int, route long, passage string"
)


def find_candidate_passages(
    texts: DataFrame, window: int, shard_words: int, keep: Materializer
) -> DataFrame:
    """Return passages covering all potentially duplicated windows, with their ``first`` word offset and ``route``."""
    max_contexts = max(shard_words // (2 * window), 1)
    routed_spans, pending = [], texts
    for anchor_words in sorted({-(-window * thirds // 3) for thirds in (1, 2, 3)}):
        find_spans = partial(
            _find_anchor_spans, window=window, anchor_words=anchor_words
        )
        shared_spans = keep(
            _filter_shared_spans(
                keep(pending.mapInArrow(find_spans, _SPAN_SCHEMA)), keep
            )
        )
        context_counts = (
            shared_spans.filter(col("count") > max_contexts)
            .groupBy("anchor")
            .agg(count_distinct("form").alias("forms"))
        )
        skewed_anchors = keep(
            context_counts.filter(col("forms") > max_contexts).select("anchor")
        )
        if anchor_words == window or skewed_anchors.isEmpty():
            routed_spans.append(shared_spans)
            break
        routed_spans.append(
            join_selective(shared_spans, skewed_anchors, ["anchor"], "left_anti")
        )
        pending = _with_spans(
            texts,
            join_selective(shared_spans, skewed_anchors, ["anchor"], "left_semi"),
            keep,
        )
    return _with_spans(texts, union_all(routed_spans), keep).mapInArrow(
        partial(_split_into_passages, window=window), _PASSAGE_SCHEMA
    )


def _filter_shared_spans(spans: DataFrame, keep: Materializer) -> DataFrame:
    """Return the spans whose anchor occurs more than once, with the anchor's ``count`` and ``route``."""
    section_hash = F.hash(*DOCUMENT_KEY, floor(col("first") / _SECTION_WORDS))
    anchors = spans.groupBy("anchor").agg(
        count("*").alias("count"), F.min(section_hash).alias("home")
    )
    route = when(col("count") <= _ANCHOR_FREQUENCY_THRESHOLD, col("home")).otherwise(
        col("anchor")
    )
    shared_anchors = keep(
        anchors.filter("count > 1").select("anchor", "count", route.alias("route"))
    )
    return join_salted(
        spans, shared_anchors, ["anchor"], "inner", counts=shared_anchors
    )


def _with_spans(texts: DataFrame, spans: DataFrame, keep: Materializer) -> DataFrame:
    """Add each text's sorted spans as a ``stretches`` column, dropping texts that have none."""
    sorted_spans = sort_array(collect_set(struct("first", "windows", "route")))
    spans_by_doc = keep(
        spans.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("stretches"))
    )
    return join_bitmap_filtered(texts, spans_by_doc, DOCUMENT_KEY, "inner")


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the row index, first window, window count and route of each span in a batch."""
    span_lists = batch["stretches"]
    return parent_indices(span_lists.value_lengths().to_numpy()), *(
        field.to_numpy() for field in span_lists.flatten().flatten()
    )


def _find_anchor_spans(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchor spans for all windows of the texts, or only for those in ``stretches`` if that column exists."""
    for batch in rebatch_by_size(batches):
        words = Words(batch["text"])
        if "stretches" in batch.schema.names:
            row_idx, first_window, n_windows, _ = _flatten_spans(batch)
        else:
            row_idx, first_window, n_windows = (
                np.arange(len(batch)),
                0,
                np.maximum(words.counts - window + 1, 0),
            )
        window_starts = concat_ranges(words.bounds[row_idx] + first_window, n_windows)
        if not len(window_starts):
            continue

        hashes = words.hash_spans(
            np.arange(len(words.codes) - anchor_words + 1), anchor_words
        )
        anchor_positions = _leftmost_minima(hashes, window - anchor_words + 1)[
            window_starts
        ]
        span_starts = changes(
            anchor_positions, window_starts - np.arange(len(window_starts))
        )
        row_idx, n_windows = np.repeat(row_idx, n_windows)[span_starts], np.diff(
            span_starts, append=len(window_starts)
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOCUMENT_KEY},
                "first": (window_starts[span_starts] - words.bounds[row_idx]).astype(
                    np.int32
                ),
                "windows": n_windows.astype(np.int32),
                "anchor": hashes[anchor_positions[span_starts]].view(np.int64),
                "form": words.hash_spans(
                    window_starts[span_starts], n_windows + window - 1
                ).astype(np.int32),
            }
        )


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent spans with the same route, and split the result into passages of bounded length."""
    for batch in rebatch_by_size(batches):
        words = Words(batch["text"])
        row_idx, first_window, n_windows, route = _flatten_spans(batch)
        skipped_windows = first_window - (n_windows.cumsum() - n_windows)
        run_starts = changes(row_idx, route, skipped_windows)
        n_windows = np.add.reduceat(n_windows, run_starts)

        n_passages = -(-n_windows // _PASSAGE_WINDOWS)
        span_idx = np.repeat(run_starts, n_passages)
        offset = concat_ranges(0, n_passages) * _PASSAGE_WINDOWS
        lengths = (
            np.minimum(np.repeat(n_windows, n_passages) - offset, _PASSAGE_WINDOWS)
            + window
            - 1
        )
        row_idx, first_window = row_idx[span_idx], first_window[span_idx] + offset
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOCUMENT_KEY},
                "first": first_window.astype(np.int32),
                "n_words": lengths.astype(np.int32),
                "route": route[span_idx],
                "passage": words.join_spans(
                    words.bounds[row_idx] + first_window, lengths
                ),
            }
        )

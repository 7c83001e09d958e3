"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every document against every shard would be quadratic in the corpus size. The corpus is therefore
sharded by content (see :mod:`creaseline.llm.passages`), so each passage is queried only against its own shard's
index. Backward search computes the passage's matching statistics, and matches of at least the window length mark
the words to remove. Words are compared exactly; hashes only select the shard.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from creaseline.llm.columns import (
    DOCUMENT_KEY,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_document_key,
    let,
    total,
)
from creaseline.llm.fm_index import FMIndex
from creaseline.llm.passages import find_candidate_passages
from creaseline.llm.words import Words, changes
from creaseline.llm.workers import ship_library
from creaseline.operators.joins import choose_join_strategy, join_bitmap_filtered
from creaseline.sources.scratch import materialize, temporary_tables


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_words: int = 400_000,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the input.

    All occurrences are removed, including repeats within one document. Returns each row's id, ``n_words``,
    ``n_removed``, ``removed`` (zero-based word spans from ``start`` to ``stop``, exclusive) and ``kept_text``,
    which preserves the whitespace after each remaining word.

    Null text is treated as empty, and texts shorter than the window are unchanged. Ids do not affect matching, so
    duplicate rows count as repeats. Texts are never truncated, other columns are ignored, and empty input returns
    no rows. ``shard_words`` is the target size of each index and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = with_document_key(docs, id_column, text_column).drop("row")
    with_spans = join_bitmap_filtered(
        texts, _find_repeated_spans(texts, window, shard_words), DOCUMENT_KEY, "left"
    )
    removed = coalesce("removed", array())
    return with_spans.select(
        col("id").alias(id_column),
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words"),
        total(transform(removed, lambda span: span.stop - span.start)).alias(
            "n_removed"
        ),
        removed.alias("removed"),
        when(size(removed) > 0, _remove_spans(col("text"), removed))
        .otherwise(col("text"))
        .alias("kept_text"),
    )


def _find_repeated_spans(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return the ``removed`` spans for each document that contains repeated text."""
    ship_library(texts.sparkSession)
    with temporary_tables(texts.sparkSession) as materialize_temp:
        passages = materialize_temp(
            find_candidate_passages(
                texts, window, shard_words, materialize_temp
            ).withColumn("digest", sha2("passage", 256))
        )
        n_shards = math.ceil(
            (passages.agg(F.sum("n_words")).first()[0] or 1) / shard_words
        )
        passage_counts = passages.groupBy(
            pmod(xxhash64("route"), lit(n_shards)).alias("shard"), "passage"
        ).count()
        matches = passage_counts.groupBy("shard").applyInArrow(
            lambda shard: _search_shard(shard, window),
            "digest string, start long, stop long",
        )
        doc_matches = choose_join_strategy(passages)(
            passages.select(*DOCUMENT_KEY, "first", "digest"),
            materialize_temp(matches),
            ["digest"],
            "inner",
        )
        return materialize(
            _merge_spans(
                doc_matches.selectExpr(
                    *DOCUMENT_KEY, "first + start AS start", "first + stop AS stop"
                )
            )
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find the passage spans in which every window occurs at least twice in the shard, counting the span itself."""
    words = Words(shard["passage"])
    index = FMIndex(words.codes, words.counts, doubled=shard["count"].to_numpy() > 1)
    match_starts = np.flatnonzero(
        index.matching_statistics(words.codes, words.counts, occurrences=2) >= window
    )
    row_indices = np.searchsorted(words.bounds, match_starts, "right") - 1
    run_starts = changes(row_indices, match_starts - np.arange(len(match_starts)))
    span_starts = match_starts[run_starts] - words.bounds[row_indices[run_starts]]
    digests = [
        hashlib.sha256(passage.as_buffer()).hexdigest() for passage in shard["passage"]
    ]
    return pa.table(
        {
            "digest": pa.array(digests).take(row_indices[run_starts]),
            "start": span_starts,
            "stop": span_starts
            + np.diff(run_starts, append=len(match_starts))
            + window
            - 1,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("island", count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("removed"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_remaining(words: Column) -> Column:
        starts = array_prepend(spans.stop, 0)
        stops = array_append(spans.start, size(words).cast("long"))
        return zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )

    return array_join(
        flatten(
            let(
                regexp_extract_all(
                    text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
                ),
                slice_remaining,
            )
        ),
        "",
    )

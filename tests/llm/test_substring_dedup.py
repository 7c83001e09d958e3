from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creaseline.llm import queries
from creaseline.llm.columns import with_document_key
from creaseline.llm.fm_index import FMIndex
from creaseline.llm.passages import find_candidate_passages
from creaseline.llm.substring_dedup import remove_repeated_passages
from creaseline.llm.workers import ship_library
from creaseline.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    read_input_rows,
    with_conflicting_columns,
    create_documents_df,
    words,
)


def brute_force_deduplicate(texts: list[str | None], window: int) -> list[list[str]]:
    tokens_by_doc = [words(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        for tokens in tokens_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for tokens, ngrams in zip(tokens_by_doc, ngrams_by_doc):
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in repeated_positions
            ]
        )
    return deduplicated


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), np.int64), np.array(
        [len(sequence) for sequence in sequences]
    )


def sequences_strategy(alphabet_size: int):
    return st.lists(
        st.lists(st.integers(0, alphabet_size - 1), max_size=25), min_size=1, max_size=5
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    indexed=sequences_strategy(3),
    streamed=sequences_strategy(5),
    occurrences=st.integers(1, 3),
    doubled=st.integers(0, 2),
)
def test_matching_statistics_match_brute_force(indexed, streamed, occurrences, doubled):
    counts = Counter(
        tuple(sequence[start:stop])
        for sequence in indexed + indexed[:doubled]
        for stop in range(len(sequence) + 1)
        for start in range(stop)
    )
    expected = [
        sum(
            counts[tuple(sequence[start:stop])] >= occurrences
            for stop in range(start + 1, len(sequence) + 1)
        )
        for sequence in streamed + indexed
        for start in range(len(sequence))
    ]
    index = FMIndex(
        *flatten_sequences(indexed), doubled=np.arange(len(indexed)) < doubled
    )
    assert (
        index.matching_statistics(
            *flatten_sequences(streamed + indexed), occurrences
        ).tolist()
        == expected
    )


def generate_repetitive_texts() -> list[str | None]:
    base = generate_words(1, 900)
    boilerplate = generate_words(2, 24)
    texts = [
        *(apply_random_edits(base, seed, 3 * (seed % 4)) for seed in range(10, 18)),
        *(
            generate_words(seed, 30)
            + boilerplate
            + generate_words(seed % 7, 12)
            + generate_words(-seed, 9)
            for seed in range(100, 190)
        ),
        *(generate_words(seed, 200, vocabulary=2) for seed in range(5)),
        generate_words(3, 35) + ["between"] + generate_words(3, 35),
        generate_words(4, 34) + ["between"] + generate_words(4, 34),
        ["same"] * 36,
        ["once"] * 35,
        ["tick", "tock"] * 300,
    ]
    return [
        *map(" ".join, texts),
        "\n".join(base[100:140]),
        " ".join(base[:50]).upper(),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("window", "shard_words"), [(35, 400_000), (35, 700), (8, 300), (1, 2000)]
)
def test_deduplication_matches_brute_force(spark, window, shard_words):
    texts = generate_repetitive_texts()
    actual = sorted(
        remove_repeated_passages(
            documents(spark, texts), window, shard_words=shard_words
        ).collect()
    )
    expected = brute_force_deduplicate(texts, window)
    assert [words(row.kept_text) for row in actual] == expected
    assert [row.n_words for row in actual] == [len(words(text)) for text in texts]
    assert [row.n_words - row.n_removed for row in actual] == [
        len(retained_words) for retained_words in expected
    ]


def test_handles_edge_case_ids_and_columns_and_preserves_whitespace(either_spark):
    rows = [
        (1, "a\tb  X Y Z\nc\n\nd"),
        (1, "X Y Z e"),
        (None, "f X Y Z"),
        (2, "p q r s"),
        (2, "p q r s"),
        (3, None),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(either_spark, rows)), window=3
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "n_removed", "kept_text") == [
        (1, 3, "a\tb  c\n\nd"),
        (1, 3, "e"),
        (2, 4, ""),
        (2, 4, ""),
        (3, 0, ""),
        (None, 3, "f "),
    ]


def test_shared_boilerplate_does_not_cause_route_skew(spark):
    ship_library(spark)
    texts = [
        " ".join(
            generate_words(seed // 2 + 9, 40)
            + generate_words(1, 26)
            + generate_words(seed // 2 + 999, 40)
        )
        for seed in range(600)
    ]
    passages_df = find_candidate_passages(
        with_document_key(documents(spark, texts), "doc_id", "text").drop("row"),
        35,
        2000,
        materialize,
    )
    route_sizes_df = (
        passages_df.select("route", "passage", "n_words")
        .distinct()
        .groupBy("route")
        .sum("n_words")
    )
    assert max(n_words for _, n_words in route_sizes_df.collect()) <= 2000


def test_removes_duplicate_span_at_end_of_long_text(spark):
    tokens = generate_words(1, 500_000)
    result = remove_repeated_passages(
        documents(spark, [" ".join(tokens + tokens[:50])])
    ).first()
    assert [tuple(span) for span in result.removed] == [(0, 50), (500_000, 500_050)]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_corpus_deduplication_matches_brute_force(spark, corpus_dir):
    rows = read_input_rows(corpus_dir, "documents")
    expected = [
        (
            row["doc_id"],
            (n_words := len(words(row["text"]))),
            n_words - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for row, retained_words in zip(
            rows, brute_force_deduplicate([row["text"] for row in rows], 35)
        )
    ]
    assert collect_sorted_rows(queries.substring_dedup(spark, corpus_dir)) == sorted(
        expected
    )

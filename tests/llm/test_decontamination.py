import math
from collections import Counter

import numpy as np
import pytest

from creaseline.llm import decontamination, queries
from creaseline.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contaminated,
)
from creaseline.llm.simhash import HammingIndex, compute_fingerprints
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    read_input_rows,
    table,
    with_conflicting_columns,
    create_documents_df,
)

# Synthetic questions with a common prefix.
BENCHMARK_ITEMS = [
    "which of the following is true".split() + generate_words(seed, 10 + 2 * seed)
    for seed in range(20)
]


def benchmark(spark, texts):
    return table(spark, enumerate(texts), "item_id long, text string")


def get_shingles(tokens: list[str]) -> list[tuple]:
    return list(zip(tokens, tokens[1:], tokens[2:]))


def brute_force_similarities(
    texts: list[list[str]], items: list[list[str]], max_inverse_freq: int
) -> dict[tuple[int, int], float]:
    """Return the best sliding-window weighted Jaccard similarity per (text, item), skipping containment below 0.5."""
    doc_freqs = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )

    def sum_idf_weights(shingles: Counter) -> int:
        inverse_freqs = (
            min(len(items) / max(doc_freqs[shingle], 1), max_inverse_freq)
            for shingle in shingles.elements()
        )
        return sum(
            math.ceil(16 * math.log2(1 + inverse_freq))
            for inverse_freq in inverse_freqs
        )

    similarities = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            item_shingles = Counter(get_shingles(item))
            if 2 * sum_idf_weights(
                item_shingles & Counter(get_shingles(text))
            ) < sum_idf_weights(item_shingles):
                continue
            windows = (
                Counter(get_shingles(text[start : start + len(item)]))
                for start in range(max(len(text) - len(item), 0) + 1)
            )
            similarities[doc_id, item_id] = max(
                sum_idf_weights(item_shingles & window)
                / sum_idf_weights(item_shingles | window)
                for window in windows
            )
    return similarities


def test_fingerprint_bits_match_weighted_majority_vote():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 50, np.uint64)
    weights = rng.integers(1, 9, 50)
    starts = np.array([0, 3, 40, 5])
    stops = np.array([10, 4, 50, 25])
    expected = [
        sum(
            (
                sum(
                    int(weights[i]) * (1 if int(hashes[i]) >> bit & 1 else -1)
                    for i in range(start, stop)
                )
                > 0
            )
            << bit
            for bit in range(64)
        )
        for start, stop in zip(starts, stops)
    ]
    assert compute_fingerprints(hashes, weights, starts, stops).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 12, 17, 24])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    groups = rng.integers(0, 3, 300)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + i % 2])
        for i in range(300)
    ]
    query_fingerprints = fingerprints ^ np.array(flip_masks, np.uint64)
    actual = [
        pair
        for batch in HammingIndex(fingerprints, groups, radius).neighbours(
            query_fingerprints, groups
        )
        for pair in zip(*batch)
    ]
    is_neighbour = (
        np.bitwise_count(query_fingerprints[:, None] ^ fingerprints) <= radius
    ) & (groups[:, None] == groups)
    assert sorted(actual) == list(zip(*np.nonzero(is_neighbour)))


@pytest.mark.parametrize(
    ("block_bytes", "rare"), [(8 << 20, 4096), (3000, 4096), (3000, 8)]
)
def test_max_radius_matches_brute_force(spark, monkeypatch, block_bytes, rare):
    monkeypatch.setattr(decontamination, "_RARE", rare)
    texts = [
        generate_words(seed, seed % 4 * 6)
        + apply_random_edits(BENCHMARK_ITEMS[seed % 20], seed, seed % 7)
        for seed in range(100, 150)
    ]
    benchmark_df = benchmark(spark, map(" ".join, BENCHMARK_ITEMS))
    config = MatchConfig(radius=64, block_bytes=block_bytes)
    flagged_rows = flag_contaminated(
        documents(spark, map(" ".join, texts)), benchmark_df, config
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in flagged_rows
        for match in row.matches
    }
    expected = {
        pair: similarity
        for pair, similarity in brute_force_similarities(
            texts, BENCHMARK_ITEMS, rare
        ).items()
        if similarity >= 0.5
    }
    assert 20 < len(expected) < 50 and actual == pytest.approx(expected)


def compute_similarities(
    spark, texts: list[list[str]], items: list[list[str]], config=MatchConfig()
) -> dict:
    docs_df = documents(spark, map(" ".join, texts))
    benchmark_df = benchmark(spark, map(" ".join, items))
    flagged_rows = flag_contaminated(docs_df, benchmark_df, config).collect()
    return {
        (row.doc_id, match.item_id): match.similarity
        for row in flagged_rows
        for match in row.matches
    }


def generate_edited_texts() -> tuple[list[list[str]], list[list[str]]]:
    """Generate 12- to 60-word items and texts embedding them with every tenth word replaced; half get an extra edit."""
    texts = []
    items = [
        BENCHMARK_ITEMS[0][:6] + generate_words(seed, 6 + 2 * seed)
        for seed in range(25)
    ]
    for n in range(100, 1100):
        edited_item = [
            "other" if (i + n // 25) % 10 == 0 else word
            for i, word in enumerate(items[n % 25])
        ]
        texts.append(
            generate_words(n, n % 3 * 20)
            + apply_random_edits(edited_item, n, int(n < 600))
            + generate_words(n + 500, n % 4 * 10)
        )
    return texts, items


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(block_bytes=3000), MatchConfig(threshold=0.6)],
)
def test_default_radius_matches_brute_force_for_items_with_multiple_edits(
    spark, matching
):
    texts, items = generate_edited_texts()
    similarities = brute_force_similarities(texts, items, 4096)
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= matching.threshold
    }
    assert 10 < len(expected) < len(texts)
    assert compute_similarities(spark, texts, items, matching) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_detects_long_quotes_regardless_of_item_coverage(spark, block_bytes):
    items = [generate_words(1, 59), generate_words(2, 600)]
    quotes = [
        (item_id, start, length)
        for item_id in (0, 1)
        for start in (0, 7, 20)
        for length in (19, 20, 39)
    ]
    texts = [
        generate_words(3, 100)
        + items[item_id][start : start + length]
        + generate_words(4, 100 * start)
        for item_id, start, length in quotes
    ]
    actual = compute_similarities(
        spark, texts, items, MatchConfig(block_bytes=block_bytes)
    )
    assert set(actual) == {
        (doc_id, item_id)
        for doc_id, (item_id, _, length) in enumerate(quotes)
        if length >= 20
    }
    assert actual[quotes.index((0, 7, 39)), 0] == pytest.approx(37 / 77)


def test_quote_detection_ignores_templates_and_scattered_or_repeated_phrases(spark):
    template = generate_words(50, 30)
    items = [template + generate_words(seed, 100) + ["ha"] * 3 for seed in range(20)]
    snippets = [template, items[0][30:45] + ["other"] + items[0][46:61], ["ha"] * 60]
    assert (
        compute_similarities(
            spark,
            [
                generate_words(60, 200) + snippet + generate_words(61, 200)
                for snippet in snippets
            ],
            items,
        )
        == {}
    )


def test_flags_lightly_edited_items_but_not_common_prefix_alone(spark):
    contaminated = [
        generate_words(n, 80)
        + apply_random_edits(BENCHMARK_ITEMS[n % 15 + 5], n, 1)
        + generate_words(n + 500, 80)
        for n in range(100, 300)
    ]
    clean = [
        generate_words(seed, 80)
        + BENCHMARK_ITEMS[0][:6]
        + generate_words(seed + 500, 80)
        for seed in range(300, 400)
    ]
    docs_df = documents(spark, map(" ".join, contaminated + clean))
    flagged_df = flag_contaminated(
        docs_df, benchmark(spark, map(" ".join, BENCHMARK_ITEMS))
    )
    flags = [
        flag for _, flag in collect_sorted_rows(flagged_df, "doc_id", "contaminated")
    ]
    assert sum(flags[:200]) >= 196 and not any(flags[200:])


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_detects_verbatim_items_regardless_of_position_case_and_punctuation(
    spark, block_bytes
):
    uppercase_item = "“" + "!,\n".join(BENCHMARK_ITEMS[7]).upper() + "”"
    texts = [
        " ".join(generate_words(99, 600_000) + BENCHMARK_ITEMS[3]),
        uppercase_item,
        "前言下列哪一项是正确的结束",
    ]
    benchmark_df = benchmark(
        spark, [*map(" ".join, BENCHMARK_ITEMS), "下列哪一项是正确的"]
    )
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark_df, MatchConfig(block_bytes=block_bytes)
    ).orderBy("doc_id")
    actual = [[tuple(match) for match in row.matches] for row in flagged_df.collect()]
    assert actual == [[(3, 600_000, 22, 1.0)], [(7, 0, 30, 1.0)], [(20, 2, 9, 1.0)]]


def test_drop_contaminated_evaluates_null_and_duplicate_rows_independently(
    either_spark,
):
    item = " ".join(BENCHMARK_ITEMS[2])
    rows = [
        (1, item),
        (1, "two words"),
        (None, item),
        (None, ""),
        (2, None),
        (2, None),
        (3, item),
        (3, item),
    ]
    docs_df = with_conflicting_columns(create_documents_df(either_spark, rows))
    clean_df = drop_contaminated(
        docs_df, benchmark(either_spark, [item, item, None, "", "two words"])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "two words"),
        (2, None),
        (2, None),
        (None, ""),
    ]


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, ["one two three"])
        ).collect()
        == []
    )


def test_flags_match_substring_search_on_supplied_corpus(spark, corpus_dir):
    items = [row["text"] for row in read_input_rows(corpus_dir, "benchmark")]
    docs = read_input_rows(corpus_dir, "documents")
    expected = [
        (row["doc_id"], any(item in row["text"] for item in items)) for row in docs
    ]
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
    ) == sorted(expected)

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from creaseline.llm import jaccard_join, queries
from creaseline.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_components,
    similarity_links,
)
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


def brute_force_clusters(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = [word.encode().lower() for word in words(text)]
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if component_ids[a] != component_ids[b] and overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates() -> list[str | None]:
    """Generate star- and chain-shaped clusters, truncated copies, small-vocabulary texts and texts with a common prefix."""
    base = generate_words(1, 90)
    chain = [generate_words(2, 120)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 100 + step, 1))
    texts = [
        *(apply_random_edits(base, seed, seed % 5) for seed in range(200, 260)),
        *(
            apply_random_edits(base[:70] + generate_words(3, 20), seed, seed % 3)
            for seed in range(300, 330)
        ),
        *(base[:length] for length in range(60, 90, 4)),
        *chain,
        *(generate_words(seed, 14, vocabulary=2) for seed in range(400, 440)),
        *(
            generate_words(4, 40) + generate_words(seed, seed % 9)
            for seed in range(500, 530)
        ),
    ]
    return [
        *map(" ".join, texts),
        " ".join(base).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É one",
        "é one",
    ]


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "1"), (2, "0.5")]
)
def test_components_match_brute_force(spark, width, threshold):
    components_df = similarity_components(
        documents(spark, generate_near_duplicates()),
        width,
        float(threshold),
        block_bytes=8000,
    )
    assert collect_sorted_rows(components_df) == brute_force_clusters(
        dict(enumerate(generate_near_duplicates())), width, threshold
    )


def test_salting_every_key_preserves_results(either_spark):
    texts = generate_near_duplicates()[:40]
    components_df = similarity_components(documents(either_spark, texts), 3, 0.9)
    assert collect_sorted_rows(components_df) == brute_force_clusters(
        dict(enumerate(texts)), 3, "0.9"
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    components_df = similarity_components(documents(spark, texts), 1, 0.9)
    assert collect_sorted_rows(components_df) == [
        (0, 10, 0),
        (1, 9, 0),
        (2, 9, 2),
        (3, 8, 3),
    ]


def test_links_report_exact_similarity(spark):
    texts = ["a b c d", "d c b a", "a b c d e", "b c d e", "x"]
    assert collect_sorted_rows(similarity_links(documents(spark, texts), 1, 0.8)) == [
        (0, 1, 1.0),
        (0, 2, 0.8),
        (2, 3, 0.8),
    ]


def test_finds_all_links_between_distinct_shingle_sets(spark):
    texts = [
        apply_random_edits(generate_words(1, 90), seed, seed % 4)
        for seed in range(200, 260)
    ]
    shingle_sets = [frozenset(zip(text, text[1:], text[2:])) for text in texts]
    duplicate_links = [
        (shingle_sets.index(shingles), doc_id, 1.0)
        for doc_id, shingles in enumerate(shingle_sets)
        if shingle_sets.index(shingles) < doc_id
    ]
    pairs = combinations(sorted(set(map(shingle_sets.index, shingle_sets))), 2)
    scored_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    links = [link for link in scored_pairs if link[2] >= 0.8]
    assert duplicate_links and len(texts) < len(links) < len(scored_pairs)
    assert collect_sorted_rows(
        similarity_links(documents(spark, map(" ".join, texts)), 3, 0.8)
    ) == sorted(duplicate_links + links)


def test_preserves_duplicate_rows_exceeding_block_size(spark):
    text = " ".join(generate_words(1, 80))
    other_text = " ".join(generate_words(2, 80))
    docs_df = create_documents_df(
        spark,
        [
            (1, text + " more"),
            *[(2, text)] * 200,
            (3, other_text),
            *[(None, other_text)] * 100,
        ],
    )
    expected = [(1, 77, 1), *[(2, 76, 1)] * 200, (3, 76, 3), *[(None, 76, None)] * 100]
    assert (
        collect_sorted_rows(similarity_components(docs_df, block_bytes=8000))
        == expected
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard_join._JaccardSelfJoin._verified
    candidate_counts = []

    def verify_spy(join, candidates_df):
        candidate_counts.append(
            candidates_df.select("id", "other.id").distinct().count()
        )
        return original_verify(join, candidates_df)

    monkeypatch.setattr(jaccard_join._JaccardSelfJoin, "_verified", verify_spy)
    texts = [
        " ".join(apply_random_edits(generate_words(1, 150), seed, 1))
        for seed in range(10, 610)
    ]
    assert collect_sorted_rows(
        similarity_components(documents(spark, texts)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = " ".join(generate_words(1, 80))
    other_text = " ".join(generate_words(2, 80))
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, other_text),
        (5, "another"),
        (None, text),
        (6, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (3, text),
        (5, "another"),
        (6, None),
        (7, None),
        (None, text),
    ]


def test_long_texts_are_compared_without_truncation(spark):
    prefix = generate_words(1, 60_000)
    texts = [
        prefix + generate_words(2, 60_000),
        prefix + generate_words(3, 60_000),
        prefix + apply_random_edits(generate_words(2, 60_000), 4, 50),
    ]
    components_df = similarity_components(documents(spark, map(" ".join, texts)))
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_corpus_components_match_brute_force(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(corpus_dir, "documents")
    }
    assert collect_sorted_rows(
        queries.ngram_jaccard_join(spark, corpus_dir)
    ) == brute_force_clusters(texts, 3, "0.9")

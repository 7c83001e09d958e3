import re
from collections import Counter

import pytest

from creaseline.llm import queries
from creaseline.llm.quality_rules import (
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
    filter_by_policy,
)
from creaseline.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    has_no_python_udfs,
    get_physical_plan,
    generate_words,
    read_input_rows,
    with_conflicting_columns,
    create_documents_df,
    words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = "The " + " ".join(generate_words(1, 60)) + "."

# Synthetic low-quality texts, each designed to fail one rule of the standard policy.
FAILING_TEXT_BY_RULE = {
    "too_few_words": "Only a few words.",
    "repeated_passages": " ".join(generate_words(2, 30) + generate_words(3, 8) * 2),
    "many_symbols": " | ".join(generate_words(4, 30)),
    "mostly_repeated_lines": "".join(
        f"{word} {word}s\nend\nend\n" for word in generate_words(5, 12)
    ),
    "odd_word_length": " ".join(word * 5 for word in generate_words(6, 30)),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "stuttering": " ".join(word for word in generate_words(7, 20) for _ in range(2)),
}


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        *(" ".join(generate_words(seed, seed, vocabulary=2)) for seed in range(40)),
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx\r\nx \n\n",
        " ".join(generate_words(8, 100_000) + generate_words(8, 7)),
    ]
    actual = collect_sorted_rows(
        compute_quality_metrics(documents(spark, texts)), "doc_id", *BASE_METRIC_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_reports_failed_rule_as_rejection_reason(spark):
    results = (
        apply_policy(
            compute_quality_metrics(
                documents(spark, [CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values()])
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.reasons) for row in results] == [
        (True, []),
        *((False, [name]) for name in FAILING_TEXT_BY_RULE),
    ]


def test_ablations_match_toggling_each_rule(spark):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT[:-1],
        CLEAN_TEXT[4:],
        CLEAN_TEXT[:150] + ".",
        "A B",
        *FAILING_TEXT_BY_RULE.values(),
    ]
    metrics_df = materialize(compute_quality_metrics(documents(spark, texts)))

    def count_retained(rules) -> int:
        return (
            apply_policy(metrics_df, Policy("trial", tuple(rules)))
            .filter("kept")
            .count()
        )

    baseline_count = count_retained(STANDARD_POLICY.rules)
    expected = [
        (
            rule.name,
            abs(
                count_retained(set(STANDARD_POLICY.rules) ^ {rule.name})
                - baseline_count
            ),
        )
        for rule in RULES
    ]
    assert collect_sorted_rows(
        compute_rule_ablations(metrics_df), "rule", "decided"
    ) == sorted(expected)
    transitions = collect_sorted_rows(
        compare_policies(metrics_df, STANDARD_POLICY, STRICT_POLICY),
        "kept_before",
        "kept_after",
        "documents",
    )
    assert transitions == [(False, False, 9), (True, False, 3), (True, True, 1)]


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="No such rules"):
        Policy("trial", ("too_dull",))


def test_filter_preserves_duplicates_null_ids_and_all_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (1, ""), (None, CLEAN_TEXT), (2, None)],
        )
    )
    docs_df = docs_df.selectExpr("*", "'mine' AS n_words", "-1 AS failure_bits")
    filtered_df = filter_by_policy(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "n_words") == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, corpus_dir):
    filtered_df = filter_by_policy(queries.read_table(spark, corpus_dir, "documents"))
    assert has_no_python_udfs(filtered_df) and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert get_physical_plan(filtered_df).count("regexp_extract_all(coalesce(text") <= 3


def test_empty_table(spark):
    metrics_df = compute_quality_metrics(documents(spark, []))
    assert (
        apply_policy(metrics_df).collect()
        == compute_rule_ablations(metrics_df).collect()
        == []
    )


def test_corpus_results_match_brute_force_and_labels(spark, corpus_dir):
    results = queries.quality_ledger(spark, corpus_dir).toArrow()
    expected = [
        (
            row["doc_id"],
            *(metrics := compute_expected_metrics(row["text"])),
            metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0],
        )
        for row in read_input_rows(corpus_dir, "documents")
    ]
    assert collect_sorted_rows(
        results, "doc_id", *BASE_METRIC_COLUMNS, "base_failed"
    ) == sorted(expected)
    predictions = {
        doc_id: kept
        for doc_id, kept, base_failed in collect_sorted_rows(
            results, "doc_id", "kept", "base_failed"
        )
        if not base_failed
    }
    labels = [
        row
        for row in read_input_rows(corpus_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)

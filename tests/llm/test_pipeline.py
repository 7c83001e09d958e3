import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = " ".join(generate_words(50, 30))

# The email address is synthetic test data.
TEXTS = {
    1: " ".join(generate_words(1, 200)),
    2: " ".join(apply_random_edits(generate_words(1, 200), 7, 1)),
    3: " | ".join(generate_words(3, 200)),
    4: " ".join([*generate_words(4, 100), BENCHMARK_ITEM]),
    5: " ".join([*generate_words(5, 100), "someone@example.com"]),
    6: None,
    7: "",
    8: " ".join(generate_words(8, 30_000)),
    None: " ".join(generate_words(9, 100)),
}


def write_input_tables(spark, data_dir, texts) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path, [*TEXTS.items(), (1, TEXTS[1])])
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for doc_id, in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [1, 1, 2, 4, 5, 8, None],
        [1, 4, 5, 8, None],
        [1, 5, 8, None],
        [1, 5, 8, None],
    ]
    texts = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
    assert "someone" not in texts.pop(5) and texts.items() <= TEXTS.items()


@pytest.mark.parametrize(
    ("texts", "packed"), [(TEXTS, [1, 5, 8, None]), ({}, [])], ids=["odd", "empty"]
)
def test_end_to_end_run_packs_retained_documents(spark, tmp_path, texts, packed):
    chunks_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, texts.items())
    )
    assert [
        doc_id
        for doc_id, in collect_sorted_rows(chunks_df.filter("piece = 0"), "doc_id")
    ] == packed

import zlib
from collections import Counter

import pyarrow.parquet as pq

from creaseline import specs
from creaseline.llm import queries
from creaseline.llm.sharding import assign_shards, write_shards
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    with_conflicting_columns,
    create_documents_df,
)

TEXTS = [*EDGE_CASE_TEXTS, *("é" * (i * 37 % 101) for i in range(400))]


def test_shards_are_contiguous_and_within_one_row_of_target_size(either_spark):
    sharded_df = assign_shards(documents(either_spark, TEXTS).repartition(5), 7)
    row_counts = Counter()
    shard_sizes = Counter()
    shard_ids = []
    for doc_id, size, shard, slot, offset in collect_sorted_rows(
        sharded_df, "doc_id", "size", "shard", "slot", "byte_offset"
    ):
        assert (size, slot, offset) == (
            len((TEXTS[doc_id] or "").encode()) + 1,
            row_counts[shard],
            shard_sizes[shard],
        )
        row_counts[shard] += 1
        shard_sizes[shard] += size
        shard_ids.append(shard)
    assert shard_ids == sorted(shard_ids) and len(shard_ids) == len(TEXTS)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 7) < 201 for shard in range(7)
    )


def test_duplicate_and_null_ids_get_distinct_slots(either_spark):
    docs_df = with_conflicting_columns(
        create_documents_df(either_spark, [(1, "abc")] * 6 + [(None, "abc")] * 2)
    )
    actual = collect_sorted_rows(
        assign_shards(docs_df, 2), "shard", "slot", "doc_id", "size"
    )
    assert actual == [(i // 4, i % 4, None if i < 2 else 1, 4) for i in range(8)]


def test_long_text_is_not_split_across_shards(spark):
    sharded_df = assign_shards(documents(spark, ["a", "b" * 3_000_000, "c"]), 5)
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == [
        (0, 0, 0),
        (1, 2, 0),
        (2, 4, 0),
    ]


def test_written_shards_read_back_in_order(either_spark, tmp_path):
    write_shards(
        assign_shards(documents(either_spark, TEXTS), 2), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ] == TEXTS


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_corpus_shards_match_reference_sql(spark, corpus_dir):
    sharded_df = queries.balanced_shards(spark, corpus_dir)
    assert_results_equal(
        sharded_df.select("doc_id", "size", "shard", "slot"),
        run_sql(corpus_dir, specs.statement("shard_places")),
    )
    checksums = [
        (row["doc_id"], zlib.crc32(row["text"].encode()))
        for row in read_input_rows(corpus_dir, "documents")
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "text_crc32") == sorted(checksums)

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creaseline.llm import queries
from creaseline.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from creaseline.llm.tokens import tokenize_pieces
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_input_rows,
    table,
    with_conflicting_columns,
    create_documents_df,
)


def compute_expected_chunks(tokenizer_file, rows, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def validate_and_count_sequences(packed_df, max_tokens: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


@settings(deadline=None, database=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 20), max_size=80), open_bins=st.integers(1, 5))
def test_packer_selects_best_fit_and_closes_fullest_bin_first(lengths, open_bins):
    packer, remaining_capacities = BestFitPacker(20, open_bins), []
    for length in lengths:
        capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=20,
        )
        assert packer.place(length)[1] == 20 - capacity
        if capacity < 20:
            remaining_capacities.remove(capacity)
        elif len(remaining_capacities) == open_bins and length < 20:
            remaining_capacities.remove(min(remaining_capacities))
        remaining_capacities += [capacity - length] * (capacity > length)


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(20, 2).place(21)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, tokenizer_dir, name, by_word):
    edge_case_text = "It's e\u0301 \u0301x ΟΔΟΣ. İx, Why?! 12,5<|endoftext|>\u0085x <|ENDOFTEXT|> a'S."
    texts = [
        *EDGE_CASE_TEXTS,
        edge_case_text,
        " ".join(generate_words(1, 30_000)),
        "a " * 63,
        "a " * 64,
    ]
    chunks_df = tokenize_pieces(
        documents(spark, texts),
        str(tokenizer_dir / name),
        max_tokens=64,
        by_word=by_word,
    )
    assert collect_sorted_rows(chunks_df) == compute_expected_chunks(
        tokenizer_dir / name, enumerate(texts), 64
    )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_pieces(
            documents(spark, []), str(tokenizer_dir / "byte_bpe_50k.json"), by_word=True
        )


def test_chunks_with_same_key_are_distributed_across_packers(spark):
    chunks_df = table(
        spark, [(None, 0, 1)] * 160, "doc_id long, piece int, length long"
    )
    packed_df = pack_pieces(chunks_df, max_tokens=200, open_bins=10)
    assert (
        packed_df.count() == 160 and validate_and_count_sequences(packed_df, 200) == 4
    )


def test_chunks_round_trip_through_sequences(spark, tokenizer_dir):
    rows = [
        (seed % 40 or None, " ".join(generate_words(seed % 50, seed % 50)))
        for seed in range(240)
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    chunks_df = tokenize_pieces(
        docs_df,
        str(tokenizer_dir / queries.TOKENIZER_FILE),
        max_tokens=64,
        by_word=True,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(chunks_df), max_tokens=64, open_bins=16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(packed_df, 64) == len(sequences)
    assert collect_sorted_rows(packed_df, *chunks_df.columns) == collect_sorted_rows(
        chunks_df
    )
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.boundaries
        assert (
            sequence.token_ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.token_ids
        )


def test_multi_stream_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, min(math.ceil(rng.lognormvariate(4, 0.8)), 256))
        for doc_id in range(20_000)
    ]
    chunks_df = table(spark, rows, "doc_id long, piece int, length long")
    packed_df = pack_pieces(chunks_df, max_tokens=256, open_bins=512)
    assert (
        validate_and_count_sequences(packed_df, 256)
        <= 1.005 * sum(length for *_, length in rows) / 256
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(chunks_df.repartition(5), max_tokens=256, open_bins=512)
    )


def test_empty_table(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []


def test_corpus_packing_preserves_chunks_and_is_efficient(
    spark, corpus_dir, tokenizer_dir
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(corpus_dir, "documents")
    ]
    expected_chunks = compute_expected_chunks(
        tokenizer_dir / queries.TOKENIZER_FILE, rows, 2048
    )
    packed_df = queries.best_fit_packing(spark, corpus_dir)
    checksums = sorted(
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_chunks
    )
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == checksums
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.01 * sum(chunk[3] for chunk in expected_chunks) / 2048
    )

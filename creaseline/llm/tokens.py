"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from creaseline.llm.columns import with_document_key
from creaseline.llm.words import (
    Words,
    as_binary,
    as_lists,
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
    rebatch_by_size,
)
from creaseline.llm.workers import ship_library

_ENCODE_BATCH_BYTES = 16 << 10
_MAX_CACHE_BYTES = 24 << 20
_SAMPLE_TEXT = "It's a Test,  isn't it?\n\tYes: No. 12 (Été)."


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_tokens``; the last may be shorter.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``token_ids``
    (little-endian unsigned 32-bit integers). Null or empty text yields only ``end_id``. Every row is tokenized in
    full, even if its id is null or duplicated. Other columns are ignored, and empty input returns no rows.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to exist on the driver. ``by_word`` encodes
    each distinct word once, which is much faster. It produces the same ids if the tokenizer drops whitespace,
    lowercases, and splits punctuation from letters. A tokenizer that fails this check on a sample text is rejected.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    ship_library(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not _CachingEncoder(tokenizer_json).goes_by_word():
        raise ValueError(f"{tokenizer_file} cannot be applied word by word")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so extra threads would only compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _get_encoder(tokenizer_broadcast.value)
        for batch in rebatch_by_size(batches):
            ids, counts = (encoder.encode_by_word if by_word else encoder.encode)(
                batch["text"]
            )
            yield _split_into_pieces(
                batch["id"],
                np.insert(ids, lengths_to_offsets(counts)[1:], end_id),
                counts + 1,
                max_tokens,
            )

    texts = with_document_key(docs, id_column, text_column).select("id", "text")
    pieces = texts.mapInArrow(
        tokenize, "id long, piece int, start long, length long, token_ids binary"
    )
    return pieces.withColumnRenamed("id", id_column)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_tokens)
    row_indices = parent_indices(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    lengths = np.minimum(counts[row_indices] - piece_indices * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "token_ids": as_binary(token_ids.astype("<u4", copy=False), lengths),
        }
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and split off their trailing punctuation to reduce the vocabulary size."""
    normalized = pc.replace_substring_regex(pc.ascii_lower(words), "[.,;:!?]+$", r" \0")
    return pc.if_else(
        pc.match_substring_regex(words, r"^\pL+[.,;:!?]*$"), normalized, words
    )


class _CachingEncoder:
    """A tokenizer with a size-limited cache of encoded words.

    ``encode`` and ``encode_by_word`` both return the concatenated token ids and the token count of each text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        word_end_ids = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
        self._word_ends = np.array(word_end_ids, np.uint32)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            counts += map(len, encodings)
        return np.concatenate(ids), np.array(counts, np.int64)

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts).respelt(_normalize_words)
        cache_indices = self._entries(words.vocabulary.cast(pa.string()))
        starts = lengths_to_offsets(self._counts)[cache_indices][words.codes]
        counts = self._counts[cache_indices][words.codes]
        return self._ids[concat_ranges(starts, counts)], np.diff(
            lengths_to_offsets(counts)[words.bounds]
        )

    def goes_by_word(self) -> bool:
        sample = pa.array([_SAMPLE_TEXT])
        return np.array_equal(self.encode(sample)[0], self.encode_by_word(sample)[0])

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        for encode, mask in [
            (self._encode_together, is_alpha),
            (self.encode, ~is_alpha),
        ]:
            misses = np.flatnonzero((cache_indices < 0) & mask)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            ids, counts = encode(vocabulary.take(misses))
            self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
            self._ids, self._counts = np.append(self._ids, ids), np.append(
                self._counts, counts
            )
        return cache_indices

    def _encode_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as joined text for speed, or individually if end-of-word tokens do not delimit them."""
        ids, _ = self.encode(
            pc.binary_join(
                as_lists(words, np.bincount(np.arange(len(words)) // 100)), " "
            )
        )
        end_positions = np.flatnonzero(np.isin(ids, self._word_ends, kind="table"))
        return (
            (ids, np.diff(end_positions, prepend=-1))
            if len(end_positions) == len(words)
            else self.encode(words)
        )

    def _forget(self) -> None:
        self._words, self._ids, self._counts = (
            pa.array([], pa.string()),
            np.empty(0, np.uint32),
            np.empty(0, np.int64),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return one shared encoder per Python process, so later tasks reuse its word cache."""
    return _CachingEncoder(definition)

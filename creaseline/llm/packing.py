"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

A packer keeps a bounded number of sequences (bins) open. Each piece goes to the bin with the least free space
that fits it. If none fits, a new bin is opened, permanently closing the fullest one if at the limit (Csirik and
Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First", 2001).

Pieces are hash-partitioned into *streams* of bounded length, each with its own packer. A stream is processed in
*runs* sorted by descending length, so that short pieces fill the gaps left by long ones while the bins are open.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from creaseline.llm.columns import column, unpack_row, pack_row
from creaseline.llm.lots import split_skewed_buckets
from creaseline.llm.workers import ship_library
from creaseline.sources.scratch import materialize

_WAVES_PER_STREAM = 4
_PLACEMENT_FIELDS = [
    StructField("sequence_id", LongType()),
    StructField("offset", LongType()),
]


class BestFitPacker:
    """Online best-fit bin packer. Bit ``n`` of its bitset is set if an open bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._vacancies = open_bins
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._rooms = 0
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece of the given length to a bin, and return the bin id and the piece's offset in it."""
        if length is None or not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {self._capacity}"
            )
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if not self._vacancies and length < self._capacity:
                self._take(_lowest_bit(self._rooms))
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if remaining := free_space - length:
            self._bins_by_room[remaining].append(bin_id)
            self._rooms |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2048,
    open_bins: int = 8192,
    key: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and a gapless ``offset``. Other columns are preserved.

    The ``key`` columns partition the pieces and break ties, so the result is independent of input partitioning
    unless one key has more pieces than fit in a stream, in which case they are salted by row position.
    Rows with null or duplicate keys are packed normally, and a null length counts as zero.
    A piece longer than ``max_tokens`` is an error; :func:`creaseline.llm.tokens.tokenize_pieces` never produces one.
    Existing ``sequence_id`` and ``offset`` columns are overwritten, and empty input returns no rows.
    """
    if max_tokens < 1 or open_bins < 1:
        raise ValueError("max_tokens and open_bins must be positive")
    ship_library(pieces.sparkSession)
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    hashed_pieces = materialize(
        pieces.select(
            xxhash64(*map(column, key)).alias("lot"), length, pack_row(pieces)
        )
    )
    n_runs = max(
        math.ceil(hashed_pieces.filter(col("length") < max_tokens).count() / open_bins),
        1,
    )
    stream_length = open_bins * _WAVES_PER_STREAM
    salted_pieces, n_pieces = split_skewed_buckets(hashed_pieces, lit(1), stream_length)
    n_streams = max(math.ceil(n_pieces / stream_length), 1)
    sorted_pieces = (
        salted_pieces.withColumn("stream", pmod("lot", lit(n_streams)).cast("int"))
        .repartitionById(n_streams, "stream")
        .sortWithinPartitions(
            "stream",
            pmod(xxhash64("lot"), lit(math.ceil(n_runs / n_streams))),
            desc("length"),
            "lot",
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = defaultdict(lambda: BestFitPacker(max_tokens, open_bins))
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream, n_tokens in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                bin_id, offset = packers[stream].place(n_tokens)
                sequence_ids.append(bin_id * n_streams + stream)
                offsets.append(offset)
            batch_with_ids = batch.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield batch_with_ids.append_column("offset", pa.array(offsets, pa.int64()))

    packed = sorted_pieces.mapInArrow(
        pack_partition, StructType(sorted_pieces.schema.fields + _PLACEMENT_FIELDS)
    )
    return unpack_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``token_ids`` and ``boundaries`` (piece start offsets)."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.offset").alias("boundaries"),
    )

"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creaseline.operators.joins import join_selective
from creaseline.operators.reshape import distinct_rows
from creaseline.sources.layouts import PartitionLayout
from creaseline.sources.patches import PatchedTable
from creaseline.sources.scratch import scratch_scope
from creaseline.sources.table import STREAM, Table
from creaseline.sources.upkeep import compact_recent_writes


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``target``.

    Spark replays the last micro-batch after a failure, even if some of it was already written. Each job's
    :meth:`absorb` is idempotent, so a replay completes the batch without creating duplicates.
    """

    output: Table | PatchedTable

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. Only these can be pushed down to the source file scan."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger_options`` are passed to ``writeStream.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.absorb(batch_df, batch_id)

        writer = self.prepare(stream_df).writeStream.foreachBatch(process_batch)
        return (writer.trigger(**trigger_options) if trigger_options else writer).start(
            checkpointLocation=f"{self.target}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        if not self.output.exists():
            self.absorb(
                self.prepare(self.spark.createDataFrame([], stream_df.schema)),
                batch_id=-1,
            )
        return self.result()

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.output.read()

    def _table(self, name: str, layout: PartitionLayout) -> Table:
        return Table(self.spark, f"{self.target}/{name}", layout)


class GroupSummary(StreamJob):
    """Appends each micro-batch to a message log and recomputes only the affected groups.

    All messages with the same ``group`` key must be in a single partition of the layout.
    """

    group: Sequence[str]

    def __init__(
        self, spark: SparkSession, target: str, output: str, layout: PartitionLayout
    ):
        super().__init__(spark, target)
        self.messages = self._table("messages", layout)
        self.output = PatchedTable(self._table(output, layout), self.group)

    @abstractmethod
    def summarise(self, messages_df: DataFrame) -> DataFrame:
        """Compute output rows from each group's full history, which includes duplicate and superseded messages."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        log(self.messages, batch_df, batch_id)
        if not self.output.exists():
            self.output.replace(self.summarise(self.messages.read()))
            return
        with cached(distinct_rows(batch_df, self.group)) as group_keys_df:
            pruned_df = self.messages.read(self.messages.partitions_of(group_keys_df))
            self.output.replace_groups(
                self.summarise(
                    join_selective(pruned_df, group_keys_df, self.group, "left_semi")
                ),
                group_keys_df,
            )


def log(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch exactly once, even if it is replayed, then compact recent writes."""
    table.append(rows, STREAM, batch_id)
    compact_recent_writes(table, STREAM)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across Spark jobs and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

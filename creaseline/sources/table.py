"""Parquet tables with atomic commits.

Spark's built-in ``overwrite`` deletes before it writes and its ``append`` exposes files one by one, so
a failed run leaves a partial table that looks complete. Here every write goes to a new directory,
which becomes visible only once a small numbered commit file lists it::

    <table>/data/write_id=<id>/[<partition column>=<n>/]*.parquet
    <table>/commits/0000000007.json

Writes never delete files, so a DataFrame read earlier stays valid after later commits. A table
supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import count
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creaseline.functions.expressions import (
    quote_identifiers,
    string_literal,
    quote_identifier,
)
from creaseline.sources.files import FileSystem
from creaseline.sources.layouts import DEFAULT_PARTITION, PartitionLayout

BATCH, STREAM = "batch", "stream"

# Directories written by this process, which are the only ones it may delete.
_OWN_WRITES: set[str] = set()


@dataclass(frozen=True)
class ManifestEntry:
    """A directory or file holding rows from a single write to a single partition."""

    path: str
    partition: int
    origin: str


@dataclass(frozen=True)
class Commit:
    """A committed table snapshot. ``batch_id`` identifies the latest numbered batch or run it includes."""

    number: int
    schema: dict
    layout: PartitionLayout | None
    entries: list[ManifestEntry]
    batch_id: int | None


class Table:
    """A Parquet table at ``path``. ``layout`` applies only to new tables; existing tables keep their stored layout.

    An instance loads the latest commit once, on construction, and then tracks only its own writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout | None = None
    ):
        self.spark = spark
        self.path = path
        self.files = FileSystem(spark, path)
        self.commit = self._latest_commit() or Commit(0, {}, layout, [], None)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.commit.number > 0

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return self.commit.batch_id is not None and batch_id <= self.commit.batch_id

    def read(
        self, partitions: Collection[int] | None = None, origin: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition or origin.

        The partition column is dropped from the result, but filters can still reference it for partition pruning.
        """
        selected_entries = (
            entry
            for entry in self.commit.entries
            if partitions is None or entry.partition in partitions
        )
        return self.read_entries(
            [entry for entry in selected_entries if origin in (None, entry.origin)]
        )

    def read_entries(self, entries: Sequence[ManifestEntry]) -> DataFrame:
        """Read the rows in the given manifest entries."""
        if not self.exists():
            raise FileNotFoundError(f"No finished table at {self.path}")
        schema = StructType.fromJson(self.commit.schema)
        layout = self.commit.layout
        reader = self.spark.read.schema(schema)
        paths = [f"{self.files.root}/{entry.path}" for entry in entries]
        if not (layout and entries):
            return reader.parquet(*paths)
        partitioned_df = reader.option("basePath", f"{self.files.root}/data").parquet(
            *paths
        )
        return partitioned_df.filter(layout.invariant).drop("write_id", layout.column)

    def query(self) -> str:
        """Build SQL that selects the current snapshot, with the partition column last if there is one."""
        schema = StructType.fromJson(self.commit.schema)
        layout = self.commit.layout
        if not self.commit.entries:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
                for field in schema
            )
            return f"SELECT *{f', {layout.part}' if layout else ''} FROM (SELECT {', '.join(null_exprs)}) WHERE false"
        paths = ",".join(entry.path for entry in self.commit.entries)
        relation = "parquet." + quote_identifier(f"{self.files.root}/{{{paths}}}")
        if not layout:
            return f"SELECT * FROM {relation}"
        columns = quote_identifiers([*schema.names, layout.column])
        base_path = string_literal(f"{self.files.root}/data")
        return f"SELECT {columns} FROM {relation} WITH (basePath = {base_path}) WHERE {layout.invariant}"

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the table partitions that the rows in ``df`` map to."""
        if self.commit.layout is None:
            return {DEFAULT_PARTITION}
        return {
            partition
            for partition, in df.selectExpr(self.commit.layout.part)
            .distinct()
            .collect()
        }

    def replace(self, df: DataFrame, sizing_df: DataFrame | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(df, self._write(self.arranged(df, sizing_df), BATCH), None)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], batch_id: int | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        retained_entries = [
            entry for entry in self.commit.entries if entry.partition not in partitions
        ]
        self.rewrite(retained_entries, self.arranged(df), BATCH, batch_id)

    def append(
        self,
        df: DataFrame,
        origin: str = BATCH,
        batch_id: int | None = None,
        sizing_df: DataFrame | None = None,
    ) -> None:
        """Append rows and record their origin. Batches that are already committed are skipped."""
        if batch_id is None or not self.includes_batch(batch_id):
            self.rewrite(
                self.commit.entries, self.arranged(df, sizing_df), origin, batch_id
            )

    def rewrite(
        self,
        retained_entries: Sequence[ManifestEntry],
        df: DataFrame,
        origin: str,
        batch_id: int | None = None,
    ) -> None:
        """Commit a snapshot of ``retained_entries`` plus ``df``, which is written without repartitioning."""
        table_schema = (
            StructType.fromJson(self.commit.schema) if self.exists() else df.schema
        )
        if table_schema.simpleString() != df.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {table_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        self._publish(df, [*retained_entries, *self._write(df, origin)], batch_id)

    def arranged(self, df: DataFrame, sizing_df: DataFrame | None = None) -> DataFrame:
        """Repartition ``df`` according to the table's layout. See :meth:`PartitionLayout.arrange` for ``sizing_df``."""
        return self.commit.layout.arrange(df, sizing_df) if self.commit.layout else df

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted data paths, for a retention job to expire."""
        return [f"{self.path}/{relative_path}" for relative_path in self._unused()]

    def free_unused(self) -> None:
        """Delete the :meth:`unused_paths` written by this process. DataFrames read earlier may then fail."""
        for relative_path in list(self._unused()):
            if relative_path.split("/")[1] in _OWN_WRITES:
                self.files.remove(relative_path)

    def _unused(self) -> Iterator[str]:
        live_paths = {entry.path for entry in self.commit.entries}
        ancestor_dirs = {
            "data",
            *(
                str(parent)
                for path in live_paths
                for parent in PurePosixPath(path).parents[:-1]
            ),
        }
        for directory in sorted(ancestor_dirs):
            child_paths = (
                f"{directory}/{name}"
                for name in self.files.names_in(directory)
                if not name.startswith("_")
            )
            yield from (
                path
                for path in child_paths
                if path not in live_paths and path not in ancestor_dirs
            )

    def _write(self, df: DataFrame, origin: str) -> list[ManifestEntry]:
        _OWN_WRITES.add(write_dir := f"write_id=w{uuid4().hex}")
        write_path = f"data/{write_dir}"
        layout = self.commit.layout
        if layout is None:
            df.write.parquet(f"{self.path}/{write_path}")
            return [ManifestEntry(write_path, DEFAULT_PARTITION, origin)]
        sorted_df = df.selectExpr("*", layout.part).sortWithinPartitions(
            layout.column, *layout.cluster_by
        )
        writer = layout.derive(sorted_df).write.partitionBy(layout.column)
        writer.parquet(f"{self.path}/{write_path}", compression=layout.compression)
        partition_dirs = [
            name
            for name in self.files.names_in(write_path)
            if name.startswith(f"{layout.column}=")
        ]
        return [
            ManifestEntry(
                f"{write_path}/{partition_dir}",
                int(partition_dir.partition("=")[2]),
                origin,
            )
            for partition_dir in partition_dirs
        ]

    def _publish(
        self, df: DataFrame, entries: list[ManifestEntry], batch_id: int | None
    ) -> None:
        batch_id = self.commit.batch_id if batch_id is None else batch_id
        commit = Commit(
            self.commit.number + 1,
            df.schema.jsonValue(),
            self.commit.layout,
            entries,
            batch_id,
        )
        self.files.publish_text(
            _commit_name(commit.number),
            json.dumps(asdict(commit)),
            f"commits/{uuid4().hex}.draft",
        )
        self.commit = commit

    def _latest_commit(self) -> Commit | None:
        """Load the latest commit, if any. Commit numbers are contiguous, so exponential search finds it in a few probes."""

        def is_missing(commit_number: int) -> bool:
            return not self.files.exists(_commit_name(commit_number))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        if upper_bound == 1:
            return None
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        fields = json.loads(self.files.read_text(_commit_name(latest_number)))
        fields["layout"] = fields["layout"] and PartitionLayout(**fields["layout"])
        fields["entries"] = [ManifestEntry(**entry) for entry in fields["entries"]]
        return Commit(**fields)


def _commit_name(commit_number: int) -> str:
    return f"commits/{commit_number:010d}.json"

"""Merge-on-read tables for data where only a few groups of rows change at a time, such as live matches."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from creaseline.operators.joins import hint_by_size, join_null_safe
from creaseline.operators.reshape import distinct_rows, union_all
from creaseline.sources.table import BATCH, ManifestEntry, Table
from creaseline.sources.upkeep import select_compaction_candidates

PATCH = "patch"


class PatchedTable:
    """A merge-on-read table whose groups (rows sharing a ``key``) are replaced by appending patches.

    A patch holds the new rows and one delete marker per replaced group. Reads filter out rows superseded by
    a later marker, so an update writes only the affected groups. Compaction limits the number of patches.
    Partitioning must depend only on the key. Key comparison is null-safe.
    """

    def __init__(self, table: Table, key: Sequence[str]):
        self.table = table
        self.key = list(key)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.table.exists()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        entries = [
            entry
            for entry in self.table.commit.entries
            if partitions is None or entry.partition in partitions
        ]
        return (
            self._latest(entries)
            .filter("NOT _is_marker")
            .drop("_revision", "_is_marker")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.table.replace(self._stamped(df, is_marker=False))

    def replace_groups(
        self, df: DataFrame, groups: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace all rows of the given ``groups`` with ``df``. Groups with no rows in ``df`` are deleted."""
        versioned_df = self._stamped(df, is_marker=False)
        if not self.table.commit.entries:
            self.table.append(versioned_df, BATCH, batch_id)
            return
        markers_df = self._stamped(distinct_rows(groups, self.key), is_marker=True)
        self.table.append(union_all([versioned_df, markers_df]), PATCH, batch_id)
        self._merge_recent()

    def _stamped(self, df: DataFrame, is_marker: bool) -> DataFrame:
        return df.withColumns(
            {"_revision": lit(self.table.commit.number), "_is_marker": lit(is_marker)}
        )

    def _latest(self, entries: Collection[ManifestEntry]) -> DataFrame:
        """Read the rows and delete markers in these entries, excluding any superseded by a later marker among them."""
        df = self.table.read_entries(list(entries))
        if not (patch_entries := [entry for entry in entries if entry.origin == PATCH]):
            return df
        markers_df = self.table.read_entries(patch_entries).filter("_is_marker")
        latest_revisions_df = hint_by_size(
            markers_df.groupBy(*self.key).agg(F.max("_revision").alias("_replaced"))
        )
        return (
            join_null_safe(df, latest_revisions_df, self.key)
            .filter("_revision >= nvl(_replaced, 0)")
            .drop("_replaced")
        )

    def _merge_recent(self) -> None:
        """Compact recent writes in fragmented partitions, dropping delete markers once no older entries remain."""
        if not (
            candidates := select_compaction_candidates(
                self.table, self.table.commit.entries
            )
        ):
            return
        self.table.free_unused()
        partitions_with_older_entries = {
            entry.partition
            for entry in self.table.commit.entries
            if entry not in candidates
        }
        for origin, row_filter in [(PATCH, "true"), (BATCH, "NOT _is_marker")]:
            if entries_to_compact := {
                entry
                for entry in candidates
                if (entry.partition in partitions_with_older_entries)
                == (origin == PATCH)
            }:
                retained_entries = [
                    entry
                    for entry in self.table.commit.entries
                    if entry not in entries_to_compact
                ]
                self.table.rewrite(
                    retained_entries,
                    self.table.arranged(
                        self._latest(entries_to_compact).filter(row_filter)
                    ),
                    origin,
                )

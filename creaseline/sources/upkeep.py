"""Compaction of the small files that accumulate in a table over many writes."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace

import pyarrow as pa
from pyspark.sql.functions import broadcast, input_file_name, substring_index

from creaseline.sources.table import ManifestEntry, Table

TARGET_BYTES = 128 * 1024 * 1024

_FILES_PER_PASS = 100_000
_WRITES_PER_PARTITION = 12


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> None:
    """Compact until each partition has at most one file per origin smaller than half of ``target_bytes``.

    Row contents and larger files are unchanged. Each task reads up to ``target_bytes`` of small files and writes
    them in the layout's sort order. Each pass commits atomically and leaves cleanup of the replaced files to
    :meth:`Table.free_unused`.
    """
    for origin in sorted({entry.origin for entry in table.commit.entries}):
        while bins := _plan_compaction_bins(table, origin, target_bytes):
            _compact_bins(table, bins, origin)


def compact_recent_writes(table: Table, origin: str) -> None:
    """Compact recent streaming appends to limit the number of manifest entries per partition."""
    if candidates := select_compaction_candidates(
        table, (entry for entry in table.commit.entries if entry.origin == origin)
    ):
        # Readers have had several batches to finish with the files replaced by the previous compaction.
        table.free_unused()
        retained_entries = [
            entry for entry in table.commit.entries if entry not in candidates
        ]
        table.rewrite(
            retained_entries,
            table.arranged(table.read_entries(list(candidates))),
            origin,
        )


def select_compaction_candidates(
    table: Table, entries: Iterable[ManifestEntry]
) -> set[ManifestEntry]:
    """Select the most recent entries to compact in each partition that exceeds the entry limit.

    An entry is skipped while it is larger than all later entries combined, so a row is rewritten only a
    logarithmic number of times.
    """
    candidates = set()
    for partition_entries in _group_by_partition(entries):
        if len(partition_entries) > _WRITES_PER_PARTITION:
            sizes = [
                sum(table.files.data_sizes(entry.path).values())
                for entry in partition_entries
            ]
            start_index = next(
                (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
                -2,
            )
            candidates.update(partition_entries[start_index:])
    return candidates


def _group_by_partition(
    entries: Iterable[ManifestEntry],
) -> Iterable[list[ManifestEntry]]:
    entries_by_partition = defaultdict(list)
    for entry in entries:
        entries_by_partition[entry.partition].append(entry)
    return entries_by_partition.values()


def _get_file_sizes(table: Table, entry: ManifestEntry) -> dict[ManifestEntry, int]:
    return {
        replace(entry, path=path): size
        for path, size in table.files.data_sizes(entry.path).items()
    }


def _plan_compaction_bins(
    table: Table, origin: str, target_bytes: int
) -> list[list[ManifestEntry]]:
    """Pack up to ``_FILES_PER_PASS`` small files into bins, each with two or more files from one partition."""
    bins, file_count = [], 0
    for partition_entries in _group_by_partition(
        entry for entry in table.commit.entries if entry.origin == origin
    ):
        small_files = [
            item
            for entry in partition_entries
            for item in _get_file_sizes(table, entry).items()
            if 2 * item[1] < target_bytes
        ]
        remaining_bytes = 0
        for file, size in (
            small_files[: _FILES_PER_PASS - file_count] if len(small_files) > 1 else []
        ):
            if size > remaining_bytes:
                bins.append([])
                remaining_bytes = target_bytes
            bins[-1].append(file)
            remaining_bytes = remaining_bytes - size
            file_count = file_count + 1
    return [files for files in bins if len(files) > 1]


def _compact_bins(table: Table, bins: list[list[ManifestEntry]], origin: str) -> None:
    bin_id_by_file = {
        file: bin_id for bin_id, files in enumerate(bins) for file in files
    }
    path_suffixes = ["/".join(file.path.split("/")[-2:]) for file in bin_id_by_file]
    bin_lookup_df = table.spark.createDataFrame(
        pa.table(
            {
                "_file": path_suffixes,
                "_bin": pa.array(bin_id_by_file.values(), pa.int32()),
            }
        )
    )
    source_df = table.read_entries(list(bin_id_by_file)).withColumn(
        "_file", substring_index(input_file_name(), "/", -2)
    )
    repartitioned_df = (
        source_df.join(broadcast(bin_lookup_df), "_file", "left")
        .repartitionById(len(bins), "_bin")
        .drop("_file", "_bin")
    )
    layout = table.commit.layout
    table.rewrite(
        _exclude_files(table, bin_id_by_file),
        layout.derive(repartitioned_df) if layout else repartitioned_df,
        origin,
    )


def _exclude_files(table: Table, files: Iterable[ManifestEntry]) -> list[ManifestEntry]:
    """Return the manifest entries without ``files``, expanding affected directories into their remaining files."""
    excluded_files = set(files)
    affected_dirs = {file.path.rpartition("/")[0] for file in excluded_files}
    expanded_entries = (
        _get_file_sizes(table, entry) if entry.path in affected_dirs else [entry]
        for entry in table.commit.entries
    )
    return [
        entry
        for entries in expanded_entries
        for entry in entries
        if entry not in excluded_files
    ]

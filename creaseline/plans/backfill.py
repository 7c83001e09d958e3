"""Warehouse backfill from CSV exports, with a quarantine table and a per-file load log."""

from pyspark.sql import DataFrame

from creaseline.functions.expressions import named_exprs, total
from creaseline.operators.joins import (
    exclude_existing_keys,
    join_shuffled,
    bitmap_filter,
)
from creaseline.operators.reshape import filter_not_null, union_all
from creaseline.plans.warehouse import Warehouse
from creaseline.sources.csv_lines import parse_lines, get_rejected_lines
from creaseline.sources.schemas import BALL_KEY
from creaseline.sources.scratch import materialize, scratch_scope
from creaseline.sources.sinks import append_new_keys, filter_new_rows
from creaseline.sources.table import Table

_LOAD_LOG_AGGREGATES = {
    name: total(name)
    for name in "lines rejected added skipped matches fact_rows mart_rows".split()
}


class FileBackfill:
    """Loads export files into a warehouse's ``source`` table, storing the quarantine and log alongside the models.

    Files are identified by name and loaded once, so a corrected file needs a new name. The log is written last, and
    retrying a load that failed before that point is idempotent.
    """

    def __init__(self, warehouse: Warehouse, source: Table):
        self.warehouse = warehouse
        self.source = source
        self.quarantine = Table(
            warehouse.spark, f"{warehouse.target}/rejected_file_lines"
        )
        self.log = Table(warehouse.spark, f"{warehouse.target}/file_load_log")

    def load(self, lines: DataFrame) -> DataFrame:
        """Append new deliveries to the source, update all models, and return the full load log.

        For each file, the log counts its ``lines``; those ``rejected``, ``added``, or ``skipped`` as already loaded;
        the ``matches`` that received new rows; and their ``fact_rows`` and ``mart_rows`` after the load.
        """
        with scratch_scope(self.warehouse.spark):
            lines = filter_new_rows(lines, self.log, ["file_name"])
            if self.log.exists() and lines.isEmpty():
                return self.log.read()
            parsed = materialize(parse_lines(lines))
            append_new_keys(get_rejected_lines(parsed), self.quarantine, ["file_name"])
            new_deliveries = self._add_to_source(
                parsed.filter("problem IS NULL").select("file_name", "delivery.*")
            )
            models = self.warehouse.build(self.source)
            load_metrics = [
                lines.selectExpr("file_name", "1 AS lines"),
                parsed.select(
                    "file_name",
                    *named_exprs(
                        rejected="int(problem IS NOT NULL)",
                        skipped="int(problem IS NULL)",
                    ),
                ),
                new_deliveries.selectExpr("file_name", "1 AS added", "-1 AS skipped"),
                _count_downstream_rows(
                    new_deliveries,
                    models["fct_deliveries"],
                    models["player_match_performance"],
                ),
            ]
            self.log.append(
                union_all(load_metrics)
                .groupBy("file_name")
                .agg(*named_exprs(**_LOAD_LOG_AGGREGATES))
            )
        return self.log.read()

    def _add_to_source(self, deliveries: DataFrame) -> DataFrame:
        """Append new deliveries and return them, including any already appended by a failed attempt at this load."""
        origin = f"backfill-{self.log.commit.number + 1}"
        existing = self.source.read_entries(
            [entry for entry in self.source.commit.entries if entry.origin != origin]
        )
        new_deliveries = exclude_existing_keys(deliveries, existing, BALL_KEY)
        to_append = new_deliveries.drop("file_name")
        if any(entry.origin == origin for entry in self.source.commit.entries):
            to_append = exclude_existing_keys(
                to_append, self.source.read(origin=origin), BALL_KEY
            )
        self.source.append(to_append, origin)
        return new_deliveries


def _count_downstream_rows(
    new_deliveries: DataFrame, fact: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return one row per file and affected match, with that match's row counts in the fact table and the mart."""
    matches = materialize(
        filter_not_null(new_deliveries, ["match_id"])
        .select("file_name", "match_id")
        .distinct()
    )
    downstream_rows = union_all(
        [
            fact.selectExpr("match_id", "1 AS in_fact"),
            mart.selectExpr("match_id", "1 AS in_mart"),
        ]
    )
    counts = bitmap_filter(downstream_rows, matches.select("match_id")).groupBy(
        "match_id"
    )
    counts = counts.agg(
        *named_exprs(fact_rows="count(in_fact)", mart_rows="count(in_mart)")
    )
    return join_shuffled(matches, counts, ["match_id"]).selectExpr(
        "* EXCEPT (match_id)", "1 AS matches"
    )

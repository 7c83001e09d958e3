"""SCD Type 2 history for the match dimension, which is otherwise overwritten on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creaseline.functions.expressions import named_exprs
from creaseline.operators.joins import join_shuffled
from creaseline.operators.reshape import filter_not_null, union_all
from creaseline.sources.layouts import DEFAULT_PARTITION, PartitionLayout
from creaseline.sources.table import Table

# Open versions share one partition. Versions closed by a run go to a new partition that is never rewritten.
_CLOSING_RUN_LAYOUT = PartitionLayout("valid_to_run", "closing_run")
_OPEN_VERSION_PARTITIONS = [DEFAULT_PARTITION]


class MatchHistory:
    """Tracks every version of each match, with the runs that opened and closed it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _CLOSING_RUN_LAYOUT)

    def record(self, matches: DataFrame, run_id: int) -> DataFrame:
        """Record a match dimension snapshot and return the history. Run IDs must increase; each is applied once.

        A version is a distinct row with a non-null match ID. Snapshot versions that are not already open are opened,
        including previously closed ones. Open versions missing from the snapshot are closed: as ``changed`` if the
        snapshot has another version of the match, otherwise as ``removed``.
        """
        if self.table.includes_batch(run_id):
            return self.table.read()
        snapshot = filter_not_null(matches, ["match_id"])
        version_dfs = [
            snapshot.selectExpr(
                "*", f"{run_id} AS valid_from_run", "true AS is_current"
            )
        ]
        if self.table.exists():
            version_dfs.append(
                self.table.read(_OPEN_VERSION_PARTITIONS).select(
                    *matches.columns, "valid_from_run"
                )
            )
        versions = union_all(version_dfs).groupBy(*matches.columns)
        versions = versions.agg(
            *named_exprs(
                valid_from_run="min(valid_from_run)", is_closed="count(is_current) = 0"
            )
        )
        current_matches = snapshot.select(
            "match_id", lit("changed").alias("reason")
        ).distinct()
        history = join_shuffled(versions, current_matches, ["match_id"]).select(
            *matches.columns,
            "valid_from_run",
            *named_exprs(valid_to_run=f"if(is_closed, {run_id}, NULL)"),
            *named_exprs(end_reason="if(is_closed, nvl(reason, 'removed'), NULL)"),
        )
        self.table.replace_partitions(
            history, _OPEN_VERSION_PARTITIONS, batch_id=run_id
        )
        return self.table.read()

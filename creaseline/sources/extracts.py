"""Apply incremental extracts to the cumulative delivery source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators.joins import join_selective
from creaseline.operators.key_sets import anti_join_packed_keys
from creaseline.sources.readers import read_deliveries, read_input
from creaseline.sources.schemas import BALL_KEY


@dataclass(frozen=True)
class Extract:
    """Changes received between two runs: new or resent deliveries, and match withdrawals."""

    deliveries: DataFrame
    withdrawals: DataFrame

    def apply_to(self, source_df: DataFrame) -> DataFrame:
        """Return the source with this extract applied.

        Upserts deliveries by ball key and removes withdrawn matches.
        Rows with a null key column never replace other rows and are never replaced.
        """
        merged_df = anti_join_packed_keys(
            source_df, self.deliveries, BALL_KEY
        ).unionByName(self.deliveries)
        return join_selective(
            merged_df,
            self.withdrawals.select("match_id").dropna(),
            ["match_id"],
            "left_anti",
        )

    def match_ids(self) -> DataFrame:
        """Return the match ids referenced by this extract, including duplicates."""
        return self.deliveries.select("match_id").union(
            self.withdrawals.select("match_id")
        )


def read_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read the next extract from a data directory."""
    return Extract(
        read_input(spark, data_dir, "raw_deliveries_next"),
        read_input(spark, data_dir, "withdrawn_matches"),
    )


def read_updated_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery source from a data directory and apply the next extract."""
    return read_extract(spark, data_dir).apply_to(read_deliveries(spark, data_dir))

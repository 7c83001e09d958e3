"""Entry points for running the data quality audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.models.dimensions import dim_players
from creaseline.models.staging import stage_deliveries
from creaseline.models.star import read_stars_before_and_after, read_staged, read_star
from creaseline.operators import checks
from creaseline.quality import (
    identities,
    load_audits,
    results,
    source_audits,
    validation,
)
from creaseline.sources.extracts import read_extract
from creaseline.sources.readers import read_deliveries, read_input
from creaseline.sources.schemas import BALL_KEY
from creaseline.sources.scratch import materialize, new_scratch_path


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate delivery keys in the source, whether their rows are identical or conflicting."""
    return checks.check_unique(read_deliveries(spark, data_dir), BALL_KEY)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source rows with a null in a required column."""
    return checks.check_not_null(
        read_deliveries(spark, data_dir), source_audits.DECLARED_COLUMNS, BALL_KEY
    )


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined rows, and return each quarantined row's key and failure reasons."""
    validated = validation.validate_deliveries(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "validated")
    )
    return validated.quarantined.select(*BALL_KEY, "reasons")


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each source column."""
    return source_audits.source_column_profile(read_deliveries(spark, data_dir))


def match_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match-level columns with conflicting values within a match."""
    return source_audits.match_attribute_conflicts(read_deliveries(spark, data_dir))


def delivery_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the source's over and delivery numbers."""
    return source_audits.delivery_sequence_gaps(read_deliveries(spark, data_dir))


def batting_side_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the batting side of each innings from the rosters."""
    return source_audits.batting_side_audit(read_deliveries(spark, data_dir))


def match_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each match's recorded winner and margin against its deliveries."""
    return results.match_result_audit(read_deliveries(spark, data_dir))


def unresolved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source values that produce a null foreign key in the fact table."""
    raw = read_deliveries(spark, data_dir)
    return source_audits.unresolved_lookups(raw, dim_players(stage_deliveries(raw)))


def extract_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery in the next extract by how it changes the source."""
    extract = read_input(spark, data_dir, "raw_deliveries_next")
    return load_audits.extract_change_log(read_deliveries(spark, data_dir), extract)


def withdrawal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each match withdrawal."""
    return load_audits.withdrawal_impact(
        read_deliveries(spark, data_dir), read_extract(spark, data_dir)
    )


def fact_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incrementally loaded fact table with a full rebuild from the updated source."""
    before, after = read_stars_before_and_after(spark, data_dir)
    return load_audits.fact_drift_report(before.fact, after.fact)


def orphaned_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the loaded fact table that are orphaned by applying the next extract."""
    before, after = read_stars_before_and_after(spark, data_dir)
    return load_audits.orphaned_fact_keys(before.fact, after.headers, after.dimensions)


def scorecard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each match's row counts and run totals from the source through to the mart."""
    star = read_star(spark, data_dir)
    return load_audits.scorecard_reconciliation(
        star.staged, star.fact, *star.scorecards, star.mart
    )


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of player names that are likely spelling variants."""
    return identities.player_name_variants(
        materialize(dim_players(read_staged(spark, data_dir)))
    )


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player ids that are linked by shared names."""
    return identities.player_identity_clusters(
        materialize(dim_players(read_staged(spark, data_dir)))
    )


def namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each on-field name from its match's rosters and check that the fact table uses the same player id."""
    staged = read_staged(spark, data_dir)
    return identities.namesake_audit(staged, materialize(dim_players(staged)))

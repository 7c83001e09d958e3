"""Change detection for pending loads and reconciliation of stored models against the source."""

from pyspark.sql import DataFrame

from creaseline.functions.expressions import string_literal, named_exprs, total
from creaseline.functions.keys import bitmap_bucket, row_digest
from creaseline.models.dimensions import Dimensions
from creaseline.models.facts import DELIVERY_KEY
from creaseline.models.lookups import PLAYER_ROLES
from creaseline.models.records import ball_records
from creaseline.models.staging import STAGED_BALL_KEY
from creaseline.operators.checks import check_foreign_keys
from creaseline.operators.joins import never_broadcast, bitmap_filter
from creaseline.operators.reshape import distinct_rows, union_all
from creaseline.sources.extracts import Extract
from creaseline.sources.schemas import BALL_KEY
from creaseline.sources.scratch import materialize


def extract_change_log(source: DataFrame, extract: DataFrame) -> DataFrame:
    """Classify each delivery in an extract as new match, late, corrected or unchanged, listing any changed columns."""
    known_matches = distinct_rows(source, ["match_id"]).selectExpr(
        "match_id", "true AS is_known"
    )
    compared = ball_records(extract).join(
        never_broadcast(_find_changed_deliveries(source, extract)),
        list(BALL_KEY),
        "left",
    )
    return compared.join(known_matches, "match_id", "left").select(
        *BALL_KEY,
        *named_exprs(
            change_type="""
                CASE WHEN is_known IS NULL THEN 'new_match'
                     WHEN differences IS NULL THEN 'late_ball'
                     WHEN differences != '' THEN 'corrected'
                     ELSE 'unchanged' END""",
            changed_columns="nullif(differences, '')",
        ),
    )


def _find_changed_deliveries(source: DataFrame, extract: DataFrame) -> DataFrame:
    """List the differing columns for deliveries present in both inputs. Only these rows are shuffled in full."""
    columns = sorted(set(source.columns) - set(BALL_KEY))
    source_overlap = bitmap_filter(source, extract.select(*BALL_KEY))
    extract_overlap = bitmap_filter(extract, source_overlap.select(*BALL_KEY))
    old, new = (
        ball_records(df, *columns).selectExpr(
            *BALL_KEY, f"struct({', '.join(columns)}) AS {alias}"
        )
        for alias, df in {"old": source_overlap, "new": extract_overlap}.items()
    )
    diff_exprs = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, {string_literal(column)})"
        for column in columns
    )
    joined = new.join(never_broadcast(old), list(BALL_KEY))
    return joined.selectExpr(*BALL_KEY, f"concat_ws(',', {diff_exprs}) AS differences")


def withdrawal_impact(source: DataFrame, extract: Extract) -> DataFrame:
    """Summarize each withdrawn match's notices and count the rows removed from the source and the extract."""
    notices = extract.withdrawals.groupBy("match_id").agg(
        *named_exprs(
            notices="count(*)",
            first_withdrawn_at="min(withdrawn_at)",
            latest_reason="max(struct(withdrawn_at, reason)).reason",
        )
    )
    combined = union_all(
        [
            source.selectExpr("match_id", "true AS is_old"),
            extract.deliveries.select("match_id"),
        ]
    )
    counts = combined.groupBy("match_id").agg(
        *named_exprs(
            source_rows="count(is_old)", extract_rows="count_if(is_old IS NULL)"
        )
    )
    return notices.join(counts, "match_id", "left").fillna(
        0, ["source_rows", "extract_rows"]
    )


def fact_drift_report(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the stored delivery keys whose rows differ from a full rebuild.

    Keys found only in the rebuild do not count as drift, because an incremental load appends exactly
    those rows. The report is therefore the same before and after that load.

    Row digests are summed per key with opposite signs for the two sides. They cancel when both sides
    have the same rows with the same counts, so one aggregation over narrow rows compares all columns.
    Buckets of adjacent deliveries are compared first, and only rows in mismatched buckets are shuffled.
    """
    bucket_exprs = bitmap_bucket(STAGED_BALL_KEY)
    digest = row_digest(column for column in stored.columns if column != "delivery_key")
    signed_rows = union_all(
        df.select(
            *STAGED_BALL_KEY,
            "runs_total",
            *named_exprs(**bucket_exprs, sign=sign, digest=digest),
        )
        for sign, df in {"-1L": stored, "1L": rebuilt}.items()
    )
    metrics = {
        "stored_rows": "count_if(sign < 0)",
        "rebuilt_rows": "count_if(sign > 0)",
        "runs_difference": total("sign * runs_total"),
    }

    def find_drifted_groups(df: DataFrame, *group_keys: str) -> DataFrame:
        totals = df.groupBy(*group_keys).agg(
            *named_exprs(
                **metrics, balance="sum(sign * CAST(digest AS DECIMAL(19, 0)))"
            )
        )
        return totals.filter(
            "stored_rows > 0 AND (stored_rows != rebuilt_rows OR balance != 0)"
        )

    drifted_buckets = materialize(
        find_drifted_groups(signed_rows, *bucket_exprs).select(*bucket_exprs)
    )
    return find_drifted_groups(
        bitmap_filter(signed_rows, drifted_buckets), *STAGED_BALL_KEY
    ).selectExpr(
        f"{DELIVERY_KEY} AS delivery_key",
        "match_id",
        "if(rebuilt_rows = 0, 'orphaned', 'stale') AS drift",
        *metrics,
    )


def orphaned_fact_keys(
    fact: DataFrame, matches: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the fact table's match, venue, team and player foreign keys that have no dimension row.

    These four dimensions are rebuilt on each run while fact keys persist. Events are append-only, so need no check.
    """
    foreign_keys = {
        "match_id": "dim_matches",
        "venue_id": "dim_venues",
        **dict.fromkeys(["batting_team_id", "bowling_team_id"], "dim_teams"),
        **dict.fromkeys(PLAYER_ROLES, "dim_players"),
    }
    dimension_keys = {
        "dim_matches": matches.select("match_id"),
        "dim_venues": dimensions.venues.select("venue_id"),
        "dim_teams": dimensions.teams.select("team_id"),
        "dim_players": dimensions.players.select("player_id"),
    }
    return check_foreign_keys(fact, foreign_keys, dimension_keys)


def scorecard_reconciliation(
    source: DataFrame,
    fact: DataFrame,
    batting: DataFrame,
    bowling: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Reconcile each match's row counts and run totals across the source, fact table, scorecards and mart."""
    source_metrics = named_exprs(
        source_rows="1",
        source_batter_runs="runs_batter",
        source_total_runs="runs_total",
    )
    layers = [
        source.select("match_id", *source_metrics),
        fact.select("match_id", *named_exprs(fact_rows="1")),
        batting.select("match_id", *named_exprs(batting_runs="total_runs")),
        bowling.select("match_id", *named_exprs(bowling_runs="runs_conceded")),
        mart.select("match_id", *named_exprs(mart_runs="total_runs")),
    ]
    metrics = "source_rows fact_rows source_batter_runs source_total_runs batting_runs bowling_runs mart_runs".split()
    return (
        union_all(layers)
        .filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(*named_exprs(**{metric: total(metric) for metric in metrics}))
        .selectExpr(
            "*",
            """fact_rows = source_rows AND bowling_runs = source_total_runs
               AND batting_runs = source_batter_runs AND mart_runs = source_batter_runs AS is_balanced""",
        )
    )

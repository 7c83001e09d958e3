"""Source audits for missing data, inconsistent values and violations of warehouse assumptions."""

from itertools import batched

from pyspark.sql import DataFrame

from creaseline.functions.cricket import IS_REGULAR_INNINGS
from creaseline.functions.dates import safe_date
from creaseline.functions.expressions import string_literal, named_exprs
from creaseline.models.records import INNINGS_KEY, OVER_KEY, ball_records, match_records
from creaseline.models.windows import MatchWindows
from creaseline.operators.profile import find_conflicting_values, profile_columns
from creaseline.operators.reshape import (
    distinct_rows,
    filter_not_null,
    union_all,
    unpivot_groups,
)
from creaseline.sources.schemas import (
    FIELDER_COLUMNS,
    MATCH_LEVEL_COLUMNS,
    SIDES,
    roster_name_columns,
)

# Source columns that are declared non-null.
DECLARED_COLUMNS = (
    "match_id",
    "innings",
    "over_number",
    "delivery_number",
    "city",
    "dates_1",
    "event_name",
    "batter",
    "bowler",
)

# Frequently changing ball-level columns, grouped to keep each group's combined cardinality low.
_BALL_LEVEL_COLUMN_GROUPS = (
    ("innings", "over_number", "delivery_number"),
    ("batter", "non_striker"),
    ("bowler",),
    ("target_remaining", "balls_remaining"),
)
_COLUMN_GROUP_SIZE = 24


def source_column_profile(raw: DataFrame) -> DataFrame:
    """Profile each source column: missing values, range, maximum string length and approximate distinct count."""
    grouped_columns = set(MATCH_LEVEL_COLUMNS).union(*_BALL_LEVEL_COLUMN_GROUPS)
    outcome_columns = [
        column for column in raw.columns if column not in grouped_columns
    ]
    return profile_columns(
        raw,
        [
            *batched(MATCH_LEVEL_COLUMNS, _COLUMN_GROUP_SIZE),
            *_BALL_LEVEL_COLUMN_GROUPS,
            outcome_columns,
        ],
    )


def match_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Report match-level columns with conflicting values within a match, which cause duplicate match rows."""
    columns = [column for column in MATCH_LEVEL_COLUMNS if column != "match_id"]
    return find_conflicting_values(raw, ["match_id"], columns).withColumnRenamed(
        "key_rows", "match_rows"
    )


def delivery_sequence_gaps(raw: DataFrame) -> DataFrame:
    """Return the ranges of overs missing from each innings and of deliveries missing from each over.

    Trailing gaps are not reported because they are indistinguishable from a short innings or over.
    """
    numbered = raw.filter("over_number >= 0 AND delivery_number >= 1")
    windows = MatchWindows(numbered)

    def find_gaps(kind: str, df: DataFrame, start: int) -> DataFrame:
        *group_keys, seq_column = df.columns
        bounds = named_exprs(
            first_missing=f"coalesce(before + 1, {start})",
            last_missing=f"{seq_column} - 1",
        )
        ranges = windows.previous(
            df, group_keys, [seq_column], before=seq_column
        ).select(*group_keys, *bounds)
        return ranges.filter("first_missing <= last_missing").select(
            "*", *named_exprs(gap_kind=string_literal(kind))
        )

    over_gaps = find_gaps(
        "over", distinct_rows(filter_not_null(numbered, OVER_KEY), OVER_KEY), start=0
    )
    delivery_gaps = find_gaps("delivery", ball_records(numbered), start=1)
    columns = [*INNINGS_KEY, "gap_kind", "over_number", "first_missing", "last_missing"]
    return union_all([over_gaps, delivery_gaps]).select(*columns)


def batting_side_audit(raw: DataFrame) -> DataFrame:
    """Infer each innings' batting side from the roster with more of its batters and compare it with the assumed side."""
    matches = match_records(
        raw, "team_1", "team_2", *roster_name_columns(1), *roster_name_columns(2)
    )
    batters = distinct_rows(filter_not_null(raw, INNINGS_KEY), [*INNINGS_KEY, "batter"])
    count_exprs = {
        f"side{side}_batters": f"count_if(batter IN ({', '.join(roster_name_columns(side))}))"
        for side in SIDES
    }
    return (
        batters.join(matches, "match_id", "left")
        .groupBy(*INNINGS_KEY, "team_1", "team_2")
        .agg(*named_exprs(**count_exprs))
        .select(
            *INNINGS_KEY,
            *count_exprs,
            *named_exprs(
                inferred_side="CASE sign(side1_batters - side2_batters) WHEN 1 THEN 1 WHEN -1 THEN 2 END",
                inferred_team="CASE inferred_side WHEN 1 THEN team_1 WHEN 2 THEN team_2 END",
                agrees=f"if({IS_REGULAR_INNINGS}, inferred_side = innings, NULL)",
            ),
        )
    )


def unresolved_lookups(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Return non-null source dates, venues and fielders that do not resolve to a foreign key in the fact table."""
    date_venue_counts = raw.groupBy("match_id", "dates_1", "venue", "city").agg(
        *named_exprs(misses="count(*)")
    )
    date_venue_misses = unpivot_groups(
        date_venue_counts,
        ["lookup", "source_value"],
        [
            ("'date'", f"if({safe_date('dates_1')} IS NULL, dates_1, NULL)"),
            ("'venue'", "if(city IS NULL, venue, NULL)"),
        ],
        keep=["match_id", "misses"],
    )
    fielders = unpivot_groups(
        raw.filter(" OR ".join(f"{column} IS NOT NULL" for column in FIELDER_COLUMNS)),
        ["lookup", "source_value", "misses"],
        [("'fielder'", column, "1L") for column in FIELDER_COLUMNS],
        keep=["match_id"],
    )
    known_names = players.selectExpr("player_name AS source_value")
    fielder_misses = filter_not_null(fielders, ["source_value"]).join(
        known_names, "source_value", "left_anti"
    )
    return (
        filter_not_null(date_venue_misses, ["source_value"])
        .unionByName(fielder_misses)
        .groupBy("lookup", "source_value")
        .agg(*named_exprs(misses="sum(misses)", matches="count(DISTINCT match_id)"))
    )

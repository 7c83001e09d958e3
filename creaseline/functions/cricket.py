"""SQL expressions for cricket rules shared across jobs."""

from creaseline.functions.expressions import string_literal

# Dismissal types that are not credited to the bowler. Matching is case-sensitive.
UNCREDITED_DISMISSALS = (
    "run out",
    "retired hurt",
    "obstructing the field",
    "retired out",
)

WICKETS_PER_INNINGS = 10

IS_WICKET = "(wicket_kind IS NOT NULL)"
IS_BOWLERS_WICKET = f"({IS_WICKET} AND wicket_kind NOT IN ({', '.join(map(string_literal, UNCREDITED_DISMISSALS))}))"
IS_WIDE = "(coalesce(extras_wides, 0) > 0)"
IS_LEGAL_BALL = f"(NOT {IS_WIDE} AND coalesce(extras_noballs, 0) <= 0)"
IS_BOUNDARY = "(runs_batter IN (4, 6))"
IS_REGULAR_INNINGS = "(innings IN (1, 2))"


def is_dismissal(wicket_kind: str) -> str:
    """Check whether the wicket counts as a dismissal. Retired hurt does not, because the batter may return."""
    return f"coalesce({wicket_kind} != 'retired hurt', false)"


def by_innings(first_value: str, second_value: str) -> str:
    """Select ``first_value`` in the first innings, ``second_value`` in the second, and null in a super over."""
    return f"CASE innings WHEN 1 THEN {first_value} WHEN 2 THEN {second_value} END"


def batting_milestones(runs: str) -> dict[str, str]:
    """Return mutually exclusive hundred and fifty flags, keyed by column name. Both are false for null runs."""
    return {
        "scored_hundred": f"coalesce({runs} >= 100, false)",
        "scored_fifty": f"coalesce({runs} BETWEEN 50 AND 99, false)",
    }


def opponent_team(team: str, team_1: str, team_2: str) -> str:
    """Return the team's opponent, or null if the team matches neither side."""
    return f"CASE {team} WHEN {team_1} THEN {team_2} WHEN {team_2} THEN {team_1} END"


def is_winner(team: str, winner: str) -> str:
    """Check whether the team won. Evaluates to null, not false, if the team or the winner is null."""
    return f"({team} = {winner})"

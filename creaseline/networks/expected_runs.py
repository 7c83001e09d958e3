"""Expected remaining runs for each first-innings state."""

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame

from creaseline.analytics.innings import over_totals
from creaseline.functions.expressions import named_exprs
from creaseline.models.records import match_records
from creaseline.models.windows import MatchWindows
from creaseline.operators.joins import never_broadcast

_EXPECTED_RUNS_SCHEMA = "overs_limit int, over_number int, wickets_down int, visits bigint, expected_runs double"


def expected_runs_table(raw: DataFrame) -> DataFrame:
    """Compute expected remaining runs by format, over and wickets lost, modelling an innings as a Markov chain.

    Spark aggregates all overs into state transition counts. The number of distinct transitions is bounded
    by a format's state pairs, regardless of the match count, so each format's chain is solved in a single
    task by backward induction from its last over.
    """

    def solve_markov_chain(transitions: pd.DataFrame) -> pd.DataFrame:
        runs = defaultdict(float)
        visits = defaultdict(int)
        for row in transitions.sort_values("over_number", ascending=False).itertuples():
            state, next_state = (row.over_number, row.wickets_before), (
                row.next_over,
                row.wickets_down,
            )
            remaining_runs = (
                runs[next_state] / visits[next_state] if next_state in visits else 0
            )
            runs[state] += row.runs + row.visits * remaining_runs
            visits[state] += row.visits
        overs_limit = transitions["overs"].iloc[0]
        return pd.DataFrame(
            [
                (overs_limit, *state, count, runs[state] / count)
                for state, count in visits.items()
            ]
        )

    return (
        _count_transitions(raw)
        .groupBy("overs")
        .applyInPandas(solve_markov_chain, _EXPECTED_RUNS_SCHEMA)
    )


def _count_transitions(raw: DataFrame) -> DataFrame:
    match_formats = match_records(raw, "overs").where("overs IS NOT NULL")
    windows = MatchWindows(raw)
    overs = over_totals(raw.where("innings = 1"), windows).select(
        "*",
        *named_exprs(wickets_before="wickets_down - wickets", last_first="~over_number")
    )
    return (
        windows.previous(overs, ["match_id"], ["last_first"], next_over="over_number")
        .join(never_broadcast(match_formats), "match_id")
        .groupBy("overs", "over_number", "wickets_before", "next_over", "wickets_down")
        .agg(*named_exprs(visits="count(*)", runs="sum(runs)"))
    )

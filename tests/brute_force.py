"""Brute-force reference implementations of jobs not expressible in SQL, and evaluation metrics for the ML jobs."""

import csv
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from creaseline.sources.schemas import BALL_KEY, DELIVERIES_SCHEMA
from creaseline.specs import statement
from tests.compare import connect, collect_sorted_rows, run_sql

STYLE_FEATURES = ["dot_share", "run_share", "four_share", "six_share"]
OUTCOME_SQL = "if(wicket_kind IS NOT NULL, 'wicket', if(runs_batter >= 4, 'boundary', if(runs_batter > 0, 'run', 'dot')))"

_RELATIONS = {
    "balls": "ball_records",
    "matches": "match_records",
    "fact": "credited_deliveries",
    "slots": "roster_slots",
}


def run_reference_query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL with ``balls``, ``matches``, ``fact`` and roster ``slots`` available as CTEs."""
    ctes = ", ".join(
        f"{alias} AS ({statement(name)})" for alias, name in _RELATIONS.items()
    )
    return run_sql(data_dir, f"WITH {ctes} {sql}").to_pandas()


def table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def team_elo_ratings(data_dir: str) -> pa.Table:
    games = run_reference_query(
        data_dir,
        """SELECT date_trunc('month', match_date)::DATE AS month, team_1, team_2,
               if(winner = team_1, 1, if(winner = team_2, 0, if(match_result = 'tie', 0.5, NULL)))::DOUBLE AS score
           FROM matches WHERE month IS NOT NULL AND team_1 <> team_2 AND score IS NOT NULL""",
    )
    ratings, history = defaultdict(lambda: 1500.0), []
    for month, monthly_games in games.groupby("month"):
        residuals = defaultdict(list)
        for game in monthly_games.itertuples():
            sides = [
                (game.team_1, game.team_2, game.score),
                (game.team_2, game.team_1, 1 - game.score),
            ]
            for team, opponent, score in sides:
                residuals[team].append(
                    score - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
                )
        for team, team_residuals in residuals.items():
            ratings[team] += 32 * np.mean(team_residuals)
            history.append((team, month, len(team_residuals), ratings[team]))
    return table(
        history,
        team=pa.string(),
        month_start=pa.date32(),
        matches=pa.int64(),
        rating=pa.float64(),
    )


def expected_runs_table(data_dir: str) -> pa.Table:
    overs = run_reference_query(
        data_dir,
        """SELECT match_id, matches.overs, balls.over_number,
               sum(ifnull(balls.runs_total, 0))::BIGINT AS runs, count(balls.wicket_kind) AS wickets
           FROM balls JOIN matches USING (match_id)
           WHERE balls.innings = 1 AND matches.overs IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    visits = defaultdict(list)
    for _, innings in overs.groupby("match_id"):
        states = list(
            zip(
                innings.overs,
                innings.over_number,
                innings.wickets.cumsum() - innings.wickets,
            )
        )
        for state, runs, next_state in zip(states, innings.runs, [*states[1:], None]):
            visits[state].append((runs, next_state))
    expected_runs = {None: 0.0}
    for state in sorted(visits, reverse=True):
        expected_runs[state] = np.mean(
            [runs + expected_runs[next_state] for runs, next_state in visits[state]]
        )
    rows = [
        (*state, len(state_visits), expected_runs[state])
        for state, state_visits in visits.items()
    ]
    state_columns = dict.fromkeys(
        ["overs_limit", "over_number", "wickets_down"], pa.int32()
    )
    return table(rows, **state_columns, visits=pa.int64(), expected_runs=pa.float64())


def opposition_adjusted_rates(data_dir: str) -> pa.Table:
    balls = run_reference_query(
        data_dir,
        "SELECT 'batter:' || batter AS a, 'bowler:' || bowler AS b, runs_batter FROM balls",
    ).dropna()
    player_indices, players = pd.factorize(pd.concat([balls.a, balls.b]))
    counts = np.bincount(player_indices)
    runs = np.bincount(player_indices, np.tile(balls.runs_batter, 2))
    normal_equations = np.diag(counts + 100.0)
    mean = balls.runs_batter.mean()
    np.add.at(
        normal_equations, (player_indices, np.roll(player_indices, len(balls))), 1
    )
    effects = np.linalg.solve(normal_equations, runs - counts * mean)
    rows = [
        (*name.split(":", 1), *stats)
        for name, *stats in zip(players, counts, runs / counts, mean + effects)
    ]
    rate_type = pa.float64()
    return table(
        rows,
        role=pa.string(),
        player=pa.string(),
        balls=pa.int64(),
        raw_rate=rate_type,
        adjusted_rate=rate_type,
    )


def pagerank(weights: np.ndarray) -> np.ndarray:
    """Compute PageRank scores from a dense weighted adjacency matrix with source nodes as rows."""
    num_nodes = len(weights)
    out_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transition_matrix = out_weights / out_weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T, np.full(num_nodes, 0.15)
    )


def player_duel_rank(data_dir: str) -> pa.Table:
    balls = run_reference_query(
        data_dir,
        """SELECT batter_id, bowler_id, (runs_batter IN (4, 6)) IS TRUE AS hit, is_strike
           FROM fact WHERE batter_id <> bowler_id""",
    )
    players = pd.Index(sorted({*balls.batter_id, *balls.bowler_id}))
    batters = players.get_indexer(balls.batter_id)
    bowlers = players.get_indexer(balls.bowler_id)
    weights = np.zeros((len(players), len(players)), dtype=int)
    np.add.at(weights, (bowlers, batters), balls.hit)
    np.add.at(weights, (batters, bowlers), balls.is_strike)
    rows = list(zip(players, weights.sum(axis=0), pagerank(weights)))
    return table(rows, player_id=pa.string(), duels_won=pa.int64(), score=pa.float64())


def team_sheets(data_dir: str) -> pd.DataFrame:
    return run_reference_query(
        data_dir, "SELECT DISTINCT match_id, side, player_id FROM slots"
    ).dropna()


def teammate_distance(data_dir: str) -> pa.Table:
    appearances = team_sheets(data_dir)
    rosters = list(appearances.groupby(["match_id", "side"]).player_id.agg(set))
    match_counts = appearances.groupby("player_id").match_id.nunique()
    distances, frontier, depth = (
        {},
        {min(match_counts.index, key=lambda player: (-match_counts[player], player))},
        0,
    )
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = set().union(
            *(roster for roster in rosters if roster & frontier)
        ) - set(distances)
        depth += 1
    rows = [
        (player, matches, distances.get(player))
        for player, matches in match_counts.items()
    ]
    return table(rows, player_id=pa.string(), matches=pa.int64(), distance=pa.int32())


def compute_modularity(data_dir: str, community_by_player: dict[str, str]) -> float:
    """Compute Newman's modularity on the teammate graph, with one edge per player pair per shared roster."""
    internal_degree, volume = 0, Counter()
    for _, roster in team_sheets(data_dir).groupby(["match_id", "side"]).player_id:
        for community, num_players in Counter(
            community_by_player[player] for player in roster
        ).items():
            internal_degree += num_players * (num_players - 1)
            volume[community] += num_players * (len(roster) - 1)
    return internal_degree / volume.total() - sum(
        (degree / volume.total()) ** 2 for degree in volume.values()
    )


def compute_batter_styles(data_dir: str) -> pd.DataFrame:
    return run_reference_query(
        data_dir,
        """SELECT batter, count() AS balls,
               avg((runs_batter = 0)::INT) AS dot_share, avg((runs_batter IN (1, 2, 3))::INT) AS run_share,
               avg((runs_batter = 4)::INT) AS four_share, avg((runs_batter = 6)::INT) AS six_share
           FROM balls WHERE batter IS NOT NULL AND runs_batter IS NOT NULL
           GROUP BY batter HAVING count() >= 30 ORDER BY batter""",
    )


def nearest_neighbours(points: dict[str, tuple], count: int) -> list[tuple]:
    names = list(points)
    coordinates = np.array(list(points.values()))
    rows = []
    for name, point in zip(names, coordinates):
        ranked = sorted(zip(np.sqrt(((coordinates - point) ** 2).sum(axis=1)), names))
        neighbours = [
            (candidate, distance)
            for distance, candidate in ranked[: count + 1]
            if candidate != name
        ][:count]
        rows += [
            (name, rank, *neighbour) for rank, neighbour in enumerate(neighbours, 1)
        ]
    return rows


def similar_batters(data_dir: str) -> pa.Table:
    styles = compute_batter_styles(data_dir)
    rows = nearest_neighbours(
        dict(zip(styles.batter, styles[STYLE_FEATURES].to_numpy())), 5
    )
    return table(
        rows,
        batter=pa.string(),
        position=pa.int32(),
        similar_batter=pa.string(),
        distance=pa.float64(),
    )


def _parse_lines(data_dir: str) -> list[tuple[dict, str | None, dict]]:
    parsers = {
        "string": lambda text: text,
        "boolean": lambda text: {"true": True, "false": False}.get(text.lower()),
        "int": lambda text: int(text) if re.fullmatch(r"-?\d{1,9}", text) else None,
        "bigint": lambda text: int(text) if re.fullmatch(r"-?\d{1,18}", text) else None,
    }
    parsed = []
    for line in run_sql(
        data_dir, "FROM delivery_file_lines WHERE line_number > 1"
    ).to_pylist():
        raw_values = next(csv.reader([line["line_text"]]))
        fields = zip(DELIVERIES_SCHEMA, raw_values)
        row = {
            field.name: parsers[field.dataType.simpleString()](text)
            for field, text in fields
            if text
        }
        invalid_columns = ",".join(name for name, value in row.items() if value is None)
        if line["line_text"].count('"') % 2:
            error = "bad_quoting"
        elif len(raw_values) != len(DELIVERIES_SCHEMA):
            error = "wrong_field_count" if raw_values else "empty_line"
        else:
            error = f"bad_value:{invalid_columns}" if invalid_columns else None
        parsed.append((line, error, row))
    return parsed


def parse_delivery_files(data_dir: str) -> pa.Table:
    rows = [row for _, error, row in _parse_lines(data_dir) if not error]
    return pa.Table.from_pylist(rows, to_arrow_schema(DELIVERIES_SCHEMA))


def rejected_file_lines(data_dir: str) -> pa.Table:
    rows = [
        (*line.values(), error) for line, error, _ in _parse_lines(data_dir) if error
    ]
    string_type = pa.string()
    return table(
        rows,
        line_id=pa.int64(),
        file_name=string_type,
        line_number=pa.int32(),
        line_text=string_type,
        problem=string_type,
    )


def warehouse_file_backfill(data_dir: str) -> pa.Table:
    existing_keys = set(
        collect_sorted_rows(
            run_sql(data_dir, f"SELECT {', '.join(BALL_KEY)} FROM raw_deliveries")
        )
    )
    status_counts, new_rows = Counter(), []
    for line, error, row in _parse_lines(data_dir):
        status = (
            "rejected"
            if error
            else (
                "skipped" if tuple(map(row.get, BALL_KEY)) in existing_keys else "added"
            )
        )
        status_counts[line["file_name"], status] += 1
        new_rows += [row | line] * (status == "added")
    with connect(data_dir) as connection:
        # Treat the new balls as an insert-only extract, with no updates or withdrawn matches.
        connection.execute("DROP VIEW raw_deliveries_next")
        connection.register(
            "raw_deliveries_next",
            pa.Table.from_pylist(new_rows, to_arrow_schema(DELIVERIES_SCHEMA)),
        )
        connection.execute(
            "CREATE OR REPLACE VIEW withdrawn_matches AS SELECT 0::BIGINT AS match_id LIMIT 0"
        )
        line_counts = connection.sql(
            "SELECT file_name, count() FROM delivery_file_lines GROUP BY 1"
        ).fetchall()
        table_row_counts = [
            dict(
                connection.sql(
                    f"SELECT match_id, count() FROM ({statement(name)}) GROUP BY 1"
                ).fetchall()
            )
            for name in ("accumulated_fact", "warehouse_incremental_run")
        ]
    audit_rows = []
    for file_name, line_count in line_counts:
        match_ids = {
            row.get("match_id") for row in new_rows if row["file_name"] == file_name
        } - {None}
        stored_counts = (
            sum(counts.get(match_id, 0) for match_id in match_ids)
            for counts in table_row_counts
        )
        file_status_counts = (
            status_counts[file_name, status]
            for status in ("rejected", "added", "skipped")
        )
        audit_rows.append(
            (file_name, line_count, *file_status_counts, len(match_ids), *stored_counts)
        )
    count_columns = dict.fromkeys(
        ["lines", "rejected", "added", "skipped", "matches", "fact_rows", "mart_rows"],
        pa.int64(),
    )
    return table(audit_rows, file_name=pa.string(), **count_columns)


def chase_error_ratio(data_dir: str, scored: pd.DataFrame) -> float:
    """Return the model's MSE relative to a baseline that always predicts the win rate over the training balls."""
    base_rate = run_reference_query(
        data_dir,
        """SELECT avg(((m.winner = m.team_2) IS TRUE)::INT) FROM balls AS b JOIN matches AS m USING (match_id)
           WHERE year(match_date) < 2022 AND m.winner IN (m.team_1, m.team_2)
               AND b.innings = 2 AND b.target_remaining + b.balls_remaining IS NOT NULL""",
    ).iat[0, 0]
    return ((scored.win_probability - scored.chase_won) ** 2).mean() / (
        (base_rate - scored.chase_won) ** 2
    ).mean()


def forecast_error_ratio(data_dir: str, scored: pd.DataFrame) -> float:
    """Return the model's RMSE relative to a baseline that extrapolates the current run rate."""
    forecasts = scored.merge(
        run_reference_query(data_dir, "SELECT match_id, overs FROM matches")
    )
    baseline = forecasts.score * forecasts.overs / (forecasts.over_number + 1)
    return np.linalg.norm(
        forecasts.predicted_total - forecasts.final_total
    ) / np.linalg.norm(baseline - forecasts.final_total)


def _load_training_balls(data_dir: str) -> pd.DataFrame:
    return run_reference_query(
        data_dir,
        f"""SELECT batter, runs_batter, {OUTCOME_SQL} AS outcome
           FROM balls SEMI JOIN (FROM matches WHERE year(match_date) < 2022) USING (match_id) WHERE runs_batter >= 0""",
    )


def outcome_loss_ratio(data_dir: str, scored: pd.DataFrame) -> float:
    """Return the model's log loss relative to a baseline that always predicts the training class priors."""
    priors = _load_training_balls(data_dir).outcome.value_counts(normalize=True)
    true_class_probs = sum(
        scored[f"p_{outcome}"] * (scored.outcome == outcome) for outcome in priors.index
    )
    return np.log(true_class_probs).mean() / np.log(scored.outcome.map(priors)).mean()


def projection_error_ratios(data_dir: str, projections: pd.DataFrame) -> list[float]:
    """Return the weighted squared error relative to two baselines: the batter's past rate and the overall rate."""
    overall_rate = 100 * _load_training_balls(data_dir).dropna().runs_batter.mean()
    model_error, *baseline_errors = (
        (
            projections.later_balls * (estimate - projections.later_strike_rate) ** 2
        ).sum()
        for estimate in (
            projections.projected_strike_rate,
            projections.past_strike_rate,
            overall_rate,
        )
    )
    return [model_error / baseline_error for baseline_error in baseline_errors]


def evaluate_clustering(assignments: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of batters assigned to their nearest centroid, and within-cluster over total variance."""
    styles = assignments[STYLE_FEATURES].to_numpy()
    centroids = assignments.groupby("cluster")[STYLE_FEATURES].mean()
    squared_distances = ((styles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    cluster_indices = centroids.index.get_indexer(assignments.cluster)
    inertia = squared_distances[np.arange(len(assignments)), cluster_indices].sum()
    return (squared_distances.argmin(axis=1) == cluster_indices).mean(), inertia / (
        (styles - styles.mean(axis=0)) ** 2
    ).sum()

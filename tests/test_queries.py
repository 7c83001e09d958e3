"""Tests comparing every query over a data directory with its SQL spec or brute-force implementation.

Each query runs on a supplied dataset with the default configuration, and on the edge-case ("awkward")
dataset with a configuration that forces the large-table code paths.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from creaseline import specs
from creaseline.catalog import JOBS
from creaseline.sources.schemas import BALL_KEY
from tests import brute_force
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql

JOBS_WITH_SPECS = [name for name in JOBS if specs.has_sql_statement(name)]
JOBS_WITH_BRUTE_FORCE = [name for name in JOBS if hasattr(brute_force, name)]

# Jobs that iterate, fit models, stream or branch on their data, and so could fail on empty input.
JOBS_WITH_CONTROL_FLOW = [
    *(
        name
        for name, job in JOBS.items()
        if job.__module__.split(".")[1] in ("streaming", "networks", "learning")
    ),
    *[
        "warehouse_full_build",
        "warehouse_data_tests",
        "fct_date_incremental",
        "mart_partial_refresh",
    ],
    *[
        "source_column_profile",
        "calendar_activity",
        "phase_scoring_rollup",
        "approx_distinct_players",
    ],
]

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sf0.01", "awkward_as_if_huge"]
)


def parametrize_query(name: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("name", [name])


@parametrize_datasets
@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_sql_spec(result, name, data_dir):
    assert result.num_rows > 0
    assert_results_equal(result, run_sql(data_dir, specs.statement(name)))


@parametrize_datasets
@pytest.mark.parametrize("name", JOBS_WITH_BRUTE_FORCE)
def test_job_matches_brute_force(result, name, data_dir):
    assert result.num_rows > 0
    assert_results_equal(result, getattr(brute_force, name)(data_dir), tolerance=1e-6)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITH_CONTROL_FLOW)
def test_job_handles_empty_tables(result, name, data_dir):
    if specs.has_sql_statement(name):
        assert_results_equal(result, run_sql(data_dir, specs.statement(name)))
    elif name == "source_column_profile":
        assert [row[1:] for row in collect_sorted_rows(result)] == [
            (0, 0, None, None, None, 0)
        ] * 120
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
@parametrize_query("fct_compaction")
def test_compaction_reduces_file_count_and_preserves_rows(result, data_dir):
    assert_results_equal(
        result.drop(["files_before", "files_after"]),
        run_sql(data_dir, specs.statement("yearly_deliveries")),
    )
    file_counts = collect_sorted_rows(result, "files_after", "files_before")
    assert all(1 <= after <= min(before, 12) for after, before in file_counts)
    assert any(after < before for after, before in file_counts)


@pytest.mark.parametrize("folder", ["awkward"])
@parametrize_query("warehouse_catalog_publish")
def test_catalog_lists_every_column_after_second_run(result, data_dir):
    assert result.num_rows == 275
    second_run = run_sql(data_dir, specs.statement("warehouse_restart"))
    assert sorted(
        set(collect_sorted_rows(result, "model", "row_count"))
    ) == collect_sorted_rows(second_run, "model", "rows_after")
    fact_table = run_sql(data_dir, specs.statement("accumulated_fact"))
    catalog_columns = collect_sorted_rows(
        result.filter(pc.field("model") == "fct_deliveries"),
        "position",
        "column_name",
        "null_count",
    )
    assert catalog_columns == [
        (position, name, fact_table[name].null_count)
        for position, name in enumerate(fact_table.column_names, 1)
    ]
    descriptions = collect_sorted_rows(
        result.filter(pc.field("position") == 1),
        "model_description",
        "column_description",
    )
    assert len(descriptions) == 12 and all(map(all, descriptions))


def is_within_tolerance(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


@parametrize_datasets
@parametrize_query("source_column_profile")
def test_column_profile_is_exact_except_for_distinct_counts(result, data_dir):
    source_table = run_sql(data_dir, "FROM raw_deliveries")
    assert sorted(result["column_name"].to_pylist()) == sorted(
        source_table.column_names
    )
    for column, *stats, distinct_count in collect_sorted_rows(result):
        distinct_values = set(source_table[column].drop_null().to_pylist())
        min_max = [agg_func(distinct_values, default=None) for agg_func in (min, max)]
        min_max_strings = [
            value if isinstance(value, str | None) else str(value).lower()
            for value in min_max
        ]
        max_length = max(
            (len(value) for value in distinct_values if isinstance(value, str)),
            default=None,
        )
        assert stats == [
            source_table.num_rows,
            source_table[column].null_count,
            *min_max_strings,
            max_length,
        ], column
        assert is_within_tolerance(distinct_count, len(distinct_values)), column


@parametrize_datasets
@parametrize_query("approx_distinct_players")
def test_approx_distinct_player_counts_are_within_tolerance(result, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT 2 - grouping(event_name) - grouping(season) AS level, event_name, season,
               count(), count(DISTINCT batter), count(DISTINCT bowler), count(DISTINCT (batter, bowler))
           FROM raw_deliveries WHERE batter || bowler IS NOT NULL GROUP BY ROLLUP (event_name, season)""",
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(result), collect_sorted_rows(exact_counts), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert all(map(is_within_tolerance, approx_row[4:], exact_row[4:]))


@parametrize_datasets
@parametrize_query("approx_score_quantiles")
def test_score_quantile_rank_error_is_within_half_a_percent(result, data_dir):
    grouped_innings = brute_force.run_reference_query(
        data_dir,
        """SELECT ifnull(match_type, '?') AS kind, ifnull(gender, '?') AS gender,
               sum(ifnull(runs_batter, 0))::DOUBLE AS runs, 100 * runs / count() AS strike_rate
           FROM balls WHERE innings IN (1, 2) AND batter IS NOT NULL GROUP BY 1, 2, match_id, innings, batter""",
    ).groupby(["kind", "gender"])
    assert result.num_rows == 12 * grouped_innings.ngroups
    for match_type, gender, metric, percentile, count, value in collect_sorted_rows(
        result
    ):
        metric_values = grouped_innings.get_group((match_type or "?", gender or "?"))[
            metric
        ].to_numpy()
        assert count == len(metric_values) and value in metric_values
        assert (metric_values < value).sum() <= (percentile + 0.5) / 100 * count + 1
        assert (metric_values <= value).sum() >= (percentile - 0.5) / 100 * count - 1


@parametrize_datasets
@parametrize_query("player_communities")
def test_communities_cover_every_player(result, data_dir):
    players_pdf = result.to_pandas().set_index("player_id")
    assert (
        players_pdf.team_sheets.to_dict()
        == brute_force.team_sheets(data_dir).player_id.value_counts().to_dict()
    )
    assert (
        players_pdf.community_players
        == players_pdf.groupby("community_id").loyalty.transform("size")
    ).all()
    assert (
        players_pdf.community_id[players_pdf.community_id].to_numpy()
        == players_pdf.community_id
    ).all()


@pytest.mark.parametrize("folder", ["sf0.01"])
@parametrize_query("player_communities")
def test_communities_have_high_modularity(result, data_dir):
    assert (
        brute_force.compute_modularity(
            data_dir, dict(collect_sorted_rows(result, "player_id", "community_id"))
        )
        > 0.75
    )


SCORED_ROWS_SQL = {
    "chase_win_probability": """
        SELECT match_id, b.innings, b.over_number, b.delivery_number, (m.winner = m.team_2) IS TRUE AS chase_won
        FROM balls AS b JOIN matches AS m USING (match_id)
        WHERE year(match_date) >= 2022 AND m.winner IN (m.team_1, m.team_2)
            AND b.innings = 2 AND b.target_remaining + b.balls_remaining IS NOT NULL""",
    "innings_score_forecast": """
        SELECT DISTINCT match_id, b.over_number,
            (sum(ifnull(b.runs_total, 0)) OVER (PARTITION BY match_id ORDER BY b.over_number))::BIGINT AS score,
            (sum(ifnull(b.runs_total, 0)) OVER (PARTITION BY match_id))::BIGINT AS final_total
        FROM balls AS b JOIN matches AS m USING (match_id)
        WHERE year(match_date) >= 2022 AND b.innings = 1 QUALIFY b.over_number BETWEEN 0 AND m.overs - 2""",
    "ball_outcome_model": f"""
        SELECT {", ".join(BALL_KEY)}, {brute_force.OUTCOME_SQL} AS outcome
        FROM balls SEMI JOIN (FROM matches WHERE year(match_date) >= 2022) USING (match_id) WHERE runs_batter >= 0""",
    "player_of_match_model": """
        SELECT DISTINCT match_id, player, player = player_of_match AS won_award
        FROM (SELECT match_id, unnest([batter, bowler]) AS player FROM balls) JOIN matches USING (match_id)
        WHERE year(match_date) >= 2022 AND won_award IS NOT NULL""",
    "strike_rate_projection": """
        SELECT batter, count() FILTER (is_past) AS past_balls, count() FILTER (NOT is_past) AS later_balls,
            100 * avg(runs_batter) FILTER (is_past) AS past_strike_rate,
            100 * avg(runs_batter) FILTER (NOT is_past) AS later_strike_rate
        FROM balls JOIN (SELECT match_id, year(match_date) < 2022 AS is_past FROM matches) USING (match_id)
        WHERE batter IS NOT NULL AND runs_batter >= 0 GROUP BY batter HAVING past_balls * later_balls > 0""",
}


@pytest.mark.parametrize("folder", ["sf0.1", "awkward_as_if_huge"])
@pytest.mark.parametrize("name", SCORED_ROWS_SQL)
def test_model_scores_expected_rows(result, name, data_dir):
    expected = pa.Table.from_pandas(
        brute_force.run_reference_query(data_dir, SCORED_ROWS_SQL[name])
    )
    assert expected.num_rows > 0
    assert_results_equal(result.select(expected.column_names), expected)
    assert np.isfinite(result.drop(expected.column_names).to_pandas().to_numpy()).all()


@pytest.mark.parametrize("folder", ["sf0.1"])
class TestAccuracyOnLaterMatches:
    @parametrize_query("chase_win_probability")
    def test_chase(self, result, data_dir):
        predictions_pdf = result.to_pandas()
        assert predictions_pdf.win_probability.between(0, 1).all()
        assert brute_force.chase_error_ratio(data_dir, predictions_pdf) < 0.7

    @parametrize_query("innings_score_forecast")
    def test_forecast(self, result, data_dir):
        predictions_pdf = result.to_pandas()
        assert (predictions_pdf.predicted_total >= predictions_pdf.score).all()
        assert brute_force.forecast_error_ratio(data_dir, predictions_pdf) < 0.7

    @parametrize_query("ball_outcome_model")
    def test_outcomes(self, result, data_dir):
        predictions_pdf = result.to_pandas()
        probabilities_pdf = predictions_pdf.filter(regex="^p_")
        assert (probabilities_pdf > 0).all(axis=None) and np.allclose(
            probabilities_pdf.sum(axis=1), 1
        )
        assert brute_force.outcome_loss_ratio(data_dir, predictions_pdf) < 0.992

    @parametrize_query("player_of_match_model")
    def test_awards(self, result):
        ranked_pdf = result.to_pandas().sort_values(
            ["award_score", "player"], ascending=[False, True]
        )
        assert (
            ranked_pdf.groupby("match_id").cumcount() + 1 == ranked_pdf.predicted_rank
        ).all()
        assert ranked_pdf.query("predicted_rank == 1").won_award.mean() > 0.6

    @parametrize_query("strike_rate_projection")
    def test_projection(self, result, data_dir):
        assert (
            max(brute_force.projection_error_ratios(data_dir, result.to_pandas())) < 0.7
        )


@pytest.mark.parametrize("folder", ["sf0.1", "awkward_as_if_huge"])
@parametrize_query("batter_style_clusters")
def test_style_clusters_are_compact(result, data_dir):
    assert_results_equal(
        result.drop(["cluster"]),
        pa.Table.from_pandas(brute_force.compute_batter_styles(data_dir)),
    )
    assert set(result["cluster"].to_pylist()) == set(range(5))
    nearest_centroid_fraction, unexplained_variance_ratio = (
        brute_force.evaluate_clustering(result.to_pandas())
    )
    assert nearest_centroid_fraction >= 0.95 and unexplained_variance_ratio <= 0.4

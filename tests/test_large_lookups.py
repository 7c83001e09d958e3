"""Tests for player lookups when the dimension is too large to broadcast."""

import pytest

from creaseline.models.star import Star
from creaseline.quality.load_audits import orphaned_fact_keys
from creaseline.session import BROADCAST_BYTES
from tests.builders import create_dataframe, build_short_match
from tests.compare import collect_sorted_rows
from tests.conftest import session_with
from tests.volumes import get_shuffled_columns, get_sort_input_columns


@pytest.mark.parametrize(("limit", "sorts_balls"), [("200", False), ("0", True)])
def test_deliveries_are_sorted_only_when_ids_do_not_fit_in_task_memory(
    spark, limit, sorts_balls
):
    session = session_with(spark, {BROADCAST_BYTES: limit})
    loaded_star, updated_star = (
        Star.of(create_dataframe(session, rows))
        for rows in (build_short_match(), build_short_match(team_1_player_1_id="other"))
    )
    orphans_df = orphaned_fact_keys(
        loaded_star.fact, updated_star.headers, updated_star.dimensions
    )
    actual = collect_sorted_rows(orphans_df, "column_name", "missing_key", "n_records")
    assert actual == [
        ("batter_id", "iA1", 7),
        ("wicket_fielder1_id", "iA1", 1),
        ("wicket_player_out_id", "iA1", 1),
    ]
    assert "batter" in get_shuffled_columns(orphans_df)
    assert ("batter" in get_sort_input_columns(orphans_df)) == sorts_balls

"""Tests for the fact table variant with one row per delivery and combination of player IDs."""

from creaseline.models.facts import fct_deliveries
from creaseline.models.star import Star
from creaseline.sources.scratch import materialize
from tests.builders import create_dataframe, build_short_match
from tests.compare import collect_sorted_rows
from tests.volumes import get_formatted_plan


def test_delivery_keys_are_computed_before_fan_out(spark):
    deliveries = build_short_match() + build_short_match(match_id=None, dates_1=None)
    star = Star.of(materialize(create_dataframe(spark.newSession(), deliveries)))
    expanded_df = fct_deliveries(star.staged, star.dimensions, resolution="all")
    hash_nodes = [
        node for node in get_formatted_plan(expanded_df).split("\n\n") if "md5(" in node
    ]
    assert len(hash_nodes) == 1 and ") Generate" in hash_nodes[0]
    key_columns = [
        "delivery_key",
        "match_date_key",
        "match_id",
        "innings",
        "delivery_in_over",
    ]
    assert set(collect_sorted_rows(expanded_df, *key_columns)) == set(
        collect_sorted_rows(star.fact, *key_columns)
    )

"""Tests for filtering by integer keys when there are too many to broadcast individually."""

from itertools import product

from creaseline.operators.joins import exclude_existing_keys
from creaseline.session import BROADCAST_BYTES
from tests.builders import values
from tests.compare import assert_results_equal
from tests.conftest import session_with
from tests.volumes import get_shuffled_columns


def test_exclude_existing_keys_does_not_shuffle_payload_columns(spark):
    session = session_with(spark, {BROADCAST_BYTES: "2000"})
    schema = "match int, over int, ball bigint, note string"
    key_values = [None, *range(-1, 9)]
    incoming_rows = list(product([None, 1], key_values, key_values, ["offered"]))
    incoming_df = values(session, schema, incoming_rows * 2)
    existing_df = values(session, schema, incoming_rows[::2])
    new_df = exclude_existing_keys(incoming_df, existing_df, ["match", "over", "ball"])
    assert "note" not in get_shuffled_columns(new_df)
    assert_results_equal(new_df, values(session, schema, incoming_rows[1::2] * 2))

"""Tests for parsing unquoted CSV export lines. All lines, including the malformed ones, are synthetic."""

from creaseline.sources.csv_lines import HEADER, parse_lines
from creaseline.sources.scratch import materialize
from tests.builders import values
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.volumes import get_formatted_plan


def test_unquoted_lines_are_split_on_commas_and_parse_like_quoted_lines(spark):
    def parse_sample_lines(first_field):
        suffixes = [
            ",1,0,1" + "," * 116,
            ",x,0,1, To\nwn " + "," * 115,
            "," * 118,
            "," * 120,
        ]
        lines = [("a", HEADER), *(("a", first_field + suffix) for suffix in suffixes)]
        lines_df = materialize(
            values(spark.newSession(), "file_name string, line_text string", lines)
        )
        return parse_lines(lines_df).select("problem", "delivery.*")

    unquoted_df = parse_sample_lines("7")
    assert "split(line_text" in get_formatted_plan(unquoted_df)
    assert collect_sorted_rows(unquoted_df, "problem") == [
        ("bad_value:innings",),
        *[("wrong_field_count",)] * 2,
        (None,),
    ]
    assert_results_equal(unquoted_df, parse_sample_lines('"7"'))

"""Sort and publish dimensions in report display order."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.expressions import string_literal, named_exprs
from creaseline.operators.ordering import scan_in_order
from creaseline.operators.reshape import union_all
from creaseline.session import run_concurrently
from creaseline.sources.sinks import write_table
from creaseline.sources.table import Table


class DisplaySpec(NamedTuple):
    """A dimension's member ID and name expressions, plus any sort columns that precede the name."""

    member_id: str
    member_name: str
    leading: tuple[str, ...] = ()


DISPLAY_SPECS = {
    "dim_dates": DisplaySpec("string(date_key)", "string(full_date)"),
    "dim_teams": DisplaySpec("team_id", "team_name"),
    "dim_venues": DisplaySpec("venue_id", "venue_name", leading=("city",)),
    "dim_players": DisplaySpec("player_id", "player_name"),
    "dim_officials": DisplaySpec("official_id", "official_name"),
}


def sort_dimension(dimension: DataFrame, name: str) -> DataFrame:
    """Sort a dimension in display order, with null names last, and add a ``position`` column."""
    member_id, member_name, leading_columns = DISPLAY_SPECS[name]
    members = dimension.select(
        *named_exprs(
            dimension=string_literal(name), member_id=member_id, member_name=member_name
        ),
        *named_exprs(is_nameless=f"{member_name} IS NULL"),
        "*",
    )
    sort_columns = [*leading_columns, "is_nameless", "member_name", "member_id"]
    numbered = scan_in_order(
        members, ["dimension"], sort_columns, totals={"position": "1"}
    )
    return numbered.drop("is_nameless").orderBy("position")


def publish_sorted(
    spark: SparkSession, dimensions: Mapping[str, DataFrame], target_dir: str
) -> DataFrame:
    """Write each dimension under ``target_dir`` in display order and return the union of their members."""

    def publish_dimension(name: str) -> DataFrame:
        published = write_table(
            sort_dimension(dimensions[name], name), Table(spark, f"{target_dir}/{name}")
        )
        return published.select("dimension", "position", "member_id", "member_name")

    return union_all(
        run_concurrently(
            spark, *(partial(publish_dimension, name) for name in dimensions)
        )
    )

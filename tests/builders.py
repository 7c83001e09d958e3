"""Builders for small test inputs. All names and results are synthetic."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creaseline.sources.schemas import DELIVERIES_SCHEMA, EXTRAS_COLUMNS


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = DELIVERIES_SCHEMA
) -> DataFrame:
    """Create a DataFrame with an explicit schema. Columns missing from a row are null."""
    return spark.createDataFrame(_build_arrow_table(rows, schema), schema)


def values(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return create_dataframe(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = DELIVERIES_SCHEMA
) -> str:
    """Write the rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(rows, schema), path)
    return str(path)


def _build_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def build_roster(side: int, players: Iterable[tuple[str | None, str | None]]) -> dict:
    """Build one side's roster columns from (player ID, name) pairs."""
    columns = {}
    for slot, (player_id, name) in enumerate(players, 1):
        columns |= {
            f"team_{side}_player_{slot}_id": player_id,
            f"team_{side}_player_{slot}": name,
        }
    return columns


def ball(innings: int, number: int, players: str, runs: int, **overrides) -> dict:
    """Build a delivery in the first over. ``players`` is the space-separated batter, non-striker and bowler."""
    extras = sum(overrides.get(column, 0) for column in EXTRAS_COLUMNS)
    return {
        "innings": innings,
        "over_number": 0,
        "delivery_number": number,
        **dict(zip(["batter", "non_striker", "bowler"], players.split())),
        "runs_batter": runs,
        "runs_extras": extras,
        "runs_total": runs + extras,
        **overrides,
    }


def wicket(kind: str, player: str, *fielders: str) -> dict:
    """Build the columns that record a dismissal."""
    fielder_columns = dict(zip(["wicket_fielder_1", "wicket_fielder_2"], fielders))
    return {"wicket_kind": kind, "wicket_player_out": player, **fielder_columns}


def build_short_match(**overrides) -> list[dict]:
    """Build an 11-ball match with every kind of extra and several kinds of wicket, small enough to score by hand."""
    match_attributes = {
        "match_id": 1,
        "dates_1": "2021-01-03",
        "event_name": "League",
        "season": "2021",
        "venue": "Green",
        "city": "Town",
        "team_type": "club",
        "team_1": "Alpha",
        "team_2": "Beta",
        "winner": "Alpha",
        "overs": 20,
        "balls_per_over": 6,
        **build_roster(1, [(f"iA{number}", f"A{number}") for number in (1, 2, 3)]),
        **build_roster(2, [(f"iB{number}", f"B{number}") for number in (1, 2, 3)]),
    }
    deliveries = [
        ball(1, 1, "A1 A2 B1", 4),
        ball(1, 2, "A1 A2 B1", 0, extras_wides=1),
        ball(1, 3, "A1 A2 B1", 6),
        ball(1, 4, "A1 A2 B1", 0, extras_byes=4),
        ball(1, 5, "A1 A2 B1", 4, extras_noballs=1),
        ball(1, 6, "A1 A2 B1", 0, **wicket("run out", "A2", "B2", "B3")),
        ball(1, 7, "A1 A3 B1", 0, **wicket("caught", "A1", "Sub")),
        ball(2, 1, "B1 B2 A3", 1),
        ball(2, 2, "B2 B1 A3", 0, extras_legbyes=1),
        ball(2, 3, "B1 B2 A3", 0, **wicket("run out", "B2", "A1")),
        ball(2, 4, "B1 B3 A3", 0, **wicket("retired hurt", "B1")),
    ]
    return [match_attributes | delivery | overrides for delivery in deliveries]

"""Test helpers for inspecting which columns a job shuffles and writes."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from creaseline.sources import scratch


def get_formatted_plan(df: DataFrame) -> str:
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df.select("*")._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of every shuffle in the DataFrame's physical plan."""
    return _get_operator_input_columns("Exchange", df)


def get_sort_input_columns(df: DataFrame) -> set[str]:
    """Return the input column names of every sort in the physical plan. These columns may spill to disk."""
    return _get_operator_input_columns("Sort", df)


def _get_operator_input_columns(operator: str, df: DataFrame) -> set[str]:
    inputs = re.findall(
        rf"\) {operator}\nInput \[\d+\]: \[(.*)\]", get_formatted_plan(df)
    )
    return {name for columns in inputs for name in re.findall(r"(\w+)#", columns)}


def capture_intermediate_results(
    session: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[DataFrame]:
    """Return a list that accumulates each intermediate DataFrame the session materializes."""
    materialized_dfs = []
    original_round_trip = scratch._round_trip

    def round_trip_spy(df: DataFrame, path: str) -> DataFrame:
        if df.sparkSession is session:
            materialized_dfs.append(df)
        return original_round_trip(df, path)

    monkeypatch.setattr(scratch, "_round_trip", round_trip_spy)
    return materialized_dfs


def capture_writes(
    session: SparkSession, monkeypatch: pytest.MonkeyPatch, table_name: str
) -> list[DataFrame]:
    """Return a list that accumulates each DataFrame the session writes to the named table."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        if writer._df.sparkSession is session and f"/{table_name}/data/" in path:
            written_dfs.append(writer._df)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs

"""Audit of a published database's schemas and contents, queried through the SQL catalog."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.expressions import (
    string_literal,
    named_exprs,
    quote_identifier,
)
from creaseline.operators.reshape import union_all, unpivot_groups
from creaseline.session import run_concurrently


def catalog_contents(
    spark: SparkSession, database: str, models: Iterable[str]
) -> DataFrame:
    """Query each model by name and return each column's position, type, row count, null count and descriptions."""
    return union_all(
        run_concurrently(
            spark,
            *(partial(_describe_columns, spark, database, model) for model in models),
        )
    )


def _describe_columns(spark: SparkSession, database: str, model: str) -> DataFrame:
    df = spark.sql(f"SELECT * FROM {database}.{model}")
    null_count_exprs = ", ".join(
        f"count(*) - count({quote_identifier(name)})" for name in df.columns
    )
    counts = df.agg(
        *named_exprs(row_count="count(*)", nulls=f"array({null_count_exprs})")
    )
    description = _nullable_string_literal(
        spark.catalog.getTable(f"{database}.{model}").description
    )
    columns = [
        {
            "model": string_literal(model),
            "column_name": string_literal(field.name),
            "position": str(index + 1),
            "data_type": string_literal(field.dataType.simpleString()),
            "row_count": "row_count",
            "null_count": f"nulls[{index}]",
            "model_description": description,
            "column_description": _nullable_string_literal(
                field.metadata.get("comment")
            ),
        }
        for index, field in enumerate(df.schema)
    ]
    return unpivot_groups(
        counts, list(columns[0]), [list(column.values()) for column in columns]
    )


def _nullable_string_literal(description: str | None) -> str:
    return "string(NULL)" if description is None else string_literal(description)

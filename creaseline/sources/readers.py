"""Batch and streaming readers for the delivery source and other inputs."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    StructField,
    StructType,
)

from creaseline.functions.expressions import quote_identifier
from creaseline.sources.files import FileSystem
from creaseline.sources.schemas import DATE_COLUMNS, DELIVERIES_SCHEMA, INPUT_SCHEMAS
from creaseline.sources.table import Table

_OPTIONAL_COLUMNS = DATE_COLUMNS[1:]


class SourceSchemaError(ValueError):
    """Raised when the delivery source is missing a required column or has an incompatible column type."""


@dataclass(frozen=True)
class CatalogTable:
    """A reference to a table or view in the Spark catalog."""

    name: str


# A string is interpreted as a Parquet path.
Source = str | CatalogTable | Table | DataFrame


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read the delivery source and conform it to the declared schema."""
    return conform_schema(_open(spark, source))


def build_source_query(spark: SparkSession, source: Source) -> str | None:
    """Build session-independent SQL equivalent to :func:`read_source`, or return None if the source is session-scoped."""
    if isinstance(source, str):
        relation = f"parquet.{quote_identifier(FileSystem(spark, source).root)}"
    elif isinstance(source, Table):
        relation = f"({source.query()})"
    elif (
        isinstance(source, CatalogTable)
        and not spark.catalog.getTable(source.name).isTemporary
    ):
        relation = source.name
    else:
        return None
    return f"SELECT {', '.join(_build_cast_exprs(_open(spark, source).schema))} FROM {relation}"


def _open(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, str):
        return spark.read.parquet(source)
    if isinstance(source, CatalogTable):
        return spark.read.table(source.name)
    return source.read() if isinstance(source, Table) else source


def conform_schema(raw_df: DataFrame) -> DataFrame:
    """Validate the schema without scanning data, cast to the declared types and drop extra columns.

    Types matter because keys hash values as strings: a limit of ``20.0`` overs would give a
    competition a second key. Only the later match dates, which no model needs, are optional.
    """
    return (
        raw_df
        if raw_df.schema == DELIVERIES_SCHEMA
        else raw_df.selectExpr(*_build_cast_exprs(raw_df.schema))
    )


def _build_cast_exprs(schema: StructType) -> list[str]:
    actual_types = {field.name.lower(): field.dataType for field in schema}
    errors = []
    for field in DELIVERIES_SCHEMA:
        if field.name not in actual_types and field.name not in _OPTIONAL_COLUMNS:
            errors.append(f"{field.name} is missing")
        elif field.name in actual_types and not _is_compatible_type(
            actual_types[field.name], field
        ):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SourceSchemaError("Unusable delivery source: " + "; ".join(errors))
    return [
        f"CAST({field.name if field.name in actual_types else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in DELIVERIES_SCHEMA
    ]


def _is_compatible_type(actual_type: DataType, expected_field: StructField) -> bool:
    if actual_type in (expected_field.dataType, NullType()):
        return True
    if isinstance(expected_field.dataType, IntegralType):
        return isinstance(actual_type, IntegralType) or (
            isinstance(actual_type, DecimalType) and actual_type.scale == 0
        )
    return expected_field.name in DATE_COLUMNS and actual_type == DateType()


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a data directory using its declared schema."""
    if INPUT_SCHEMAS[table_name] is DELIVERIES_SCHEMA:
        return read_source(spark, input_path(data_dir, table_name))
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery source from a data directory."""
    return read_input(spark, data_dir, "raw_deliveries")


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or replay a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table from a data directory using its declared schema."""
    return read_stream(
        spark, input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )

"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from creaseline.functions.expressions import quote_identifier

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ["id", "text_hash"]


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain special characters."""
    return col(quote_identifier(name))


def null_to_empty(text: Column) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(text.cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Return the whitespace-delimited words of the text, in order."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with an operator's internal columns."""
    return struct(*map(column, df.columns)).alias("row")


def unpack_row(df: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Unpack the :func:`pack_row` struct and add ``result_columns``, replacing any columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in result_columns.items()
    }
    return df.select(*columns.values())


def with_document_key(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select each document's ``DOCUMENT_KEY`` columns, its non-null ``text`` and its original columns as ``row``."""
    text = null_to_empty(column(text_column))
    return docs_df.select(
        column(id_column).cast("long").alias("id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        pack_row(docs_df),
    )

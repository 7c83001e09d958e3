"""Helpers for building Spark SQL expressions and converting them to columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, as in ``agg(*named_exprs(runs="sum(runs_total)"))``."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]


def quote_identifier(name: str) -> str:
    """Quote and escape a column name so that it is safe to use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Quote the column names and join them with commas."""
    return ", ".join(map(quote_identifier, names))


def string_literal(text: str) -> str:
    """Format text as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format a number as a full-precision SQL double literal."""
    return f"{value:.17e}D"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return (
        "("
        + " AND ".join(f"{quote_identifier(column)} IS NOT NULL" for column in columns)
        + ")"
    )


def total(expression: str) -> str:
    """Sum an expression over a group, returning 0 if all values are null."""
    return f"coalesce(sum({expression}), 0)"


def null_safe_sum(*expressions: str) -> str:
    """Sum integer expressions row-wise, treating null as 0 and widening to BIGINT to avoid overflow."""
    return (
        "("
        + " + ".join(f"coalesce({expression}, 0L)" for expression in expressions)
        + ")"
    )

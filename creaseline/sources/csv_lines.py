"""Strict line-by-line parsing of delivery CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    lit,
    regexp_extract_all,
    split,
    translate,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField

from creaseline.functions.expressions import string_literal, named_exprs
from creaseline.operators.joins import join_broadcast_or_salted
from creaseline.sources.schemas import DELIVERIES_SCHEMA

HEADER = ",".join(DELIVERIES_SCHEMA.names)

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
# Lines without quotes can be split on commas, which avoids the expensive regex.
_HAS_QUOTE = """contains(line_text, '"')"""
_TYPED_FIELDS = [field for field in DELIVERIES_SCHEMA if field.dataType != StringType()]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the export files under a path, returning ``file_name`` and ``line_text`` for each line."""
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a typed ``delivery`` struct and a ``problem`` code, which is null for valid lines.

    Header lines are dropped. If a file lacks the expected header, which must be line 1 when ``line_number`` is
    present, all its lines are flagged ``wrong_header``. The other codes are ``empty_line``, ``bad_quoting``,
    ``wrong_field_count``, and ``bad_value:`` followed by the columns that fail to parse as an integer or as
    ``true``/``false``. Empty fields are null, but a quoted ``""`` in a string column is the empty string.
    """
    line = col("line_text")
    is_header = line.contains(DELIVERIES_SCHEMA.names[0]) & (
        translate(line, '\ufeff"', "") == HEADER
    )
    is_first_line = (
        col("line_number") == 1 if "line_number" in lines_df.columns else lit(True)
    )
    files_with_header_df = (
        lines_df.filter(is_first_line & is_header)
        .selectExpr("file_name", "true AS has_header")
        .distinct()
    )

    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    raw_fields = when(expr(_HAS_QUOTE), regex_fields).otherwise(split(line, ","))
    unquoted_fields = expr(
        """transform(written, text -> CASE WHEN startswith(text, '"')
        THEN replace(substr(text, 2, length(text) - 2), '""', '"') WHEN text != '' THEN text END)"""
    )
    # The explode stops the optimizer from inlining the parser into every expression that reads a field.
    fields_df = (
        join_broadcast_or_salted(
            lines_df.filter(~is_header), files_with_header_df, ["file_name"]
        )
        .withColumn("written", raw_fields)
        .select(
            *lines_df.columns,
            "has_header",
            explode_outer(array(unquoted_fields)).alias("fields"),
        )
    )
    invalid_columns_sql = ", ".join(
        f"if({_raw_field_expr(field)} != '' AND {_typed_field_expr(field)} IS NULL, {string_literal(field.name)}, NULL)"
        for field in _TYPED_FIELDS
    )
    problem_sql = f"""
        CASE WHEN has_header IS NULL THEN 'wrong_header'
             WHEN trim(line_text) = '' THEN 'empty_line'
             WHEN {_HAS_QUOTE} AND line_text NOT RLIKE {string_literal(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")} THEN 'bad_quoting'
             WHEN size(fields) != {len(DELIVERIES_SCHEMA)} THEN 'wrong_field_count'
             ELSE 'bad_value:' || nullif(concat_ws(',', {invalid_columns_sql}), '') END"""
    delivery_fields_sql = ", ".join(
        f"{_typed_field_expr(field)} AS {field.name}" for field in DELIVERIES_SCHEMA
    )
    return fields_df.select(
        *lines_df.columns,
        *named_exprs(problem=problem_sql, delivery=f"struct({delivery_fields_sql})"),
    )


def get_valid_deliveries(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as rows with the delivery source schema."""
    return parsed_df.filter("problem IS NULL").select("delivery.*")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and problem code, so they can be fixed and resubmitted."""
    return parsed_df.filter("problem IS NOT NULL").drop("delivery")


def _raw_field_expr(field: StructField) -> str:
    return f"get(fields, {DELIVERIES_SCHEMA.names.index(field.name)})"


def _typed_field_expr(field: StructField) -> str:
    if field.dataType == BooleanType():
        return f"CASE lower({_raw_field_expr(field)}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"try_cast({_raw_field_expr(field)} AS {field.dataType.simpleString()})"

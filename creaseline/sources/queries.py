"""Queries that read deliveries from a data directory in each supported input format."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.sources import csv_lines
from creaseline.sources.readers import read_deliveries, read_input


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery source and validate its schema."""
    return read_deliveries(spark, data_dir)


def parse_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed deliveries, ready to append to the source."""
    return csv_lines.get_valid_deliveries(_read_parsed_lines(spark, data_dir))


def rejected_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV export lines that cannot be loaded, each with its rejection reason."""
    return csv_lines.get_rejected_lines(_read_parsed_lines(spark, data_dir))


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.parse_lines(read_input(spark, data_dir, "delivery_file_lines"))

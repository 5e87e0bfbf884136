"""Profiling jobs over the log and the practice samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import profiling as prof
from logsift.sources.tables import read_table

#: Text columns of the log whose value frequencies are reported.
FREQUENCY_COLUMNS = ("source", "user", "event", "status", "ip")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and rank of every value of the log's main text columns."""
    return prof.value_counts(read_table(spark, tables_dir, "auth_events"), FREQUENCY_COLUMNS)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the log, the CSV lines and both practice samples."""
    names = ["auth_events", "csv_lines", "value_samples", "labeled_points"]
    return prof.table_shape({n: read_table(spark, tables_dir, n) for n in names})


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, types and non-missing counts of the log's columns."""
    return prof.schema_profile(read_table(spark, tables_dir, "auth_events"))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the log."""
    return prof.null_counts(read_table(spark, tables_dir, "auth_events"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summary of the value sample's numeric columns."""
    return prof.describe_numeric(read_table(spark, tables_dir, "value_samples"))


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text summary (count, unique, top, freq) of the log's text columns."""
    return prof.describe_categorical(read_table(spark, tables_dir, "auth_events"))


def group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per raw category of the value sample."""
    return prof.group_mean(read_table(spark, tables_dir, "value_samples"), "category", "value")


def value_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the value sample."""
    return prof.histogram(read_table(spark, tables_dir, "value_samples"), "value", bins)

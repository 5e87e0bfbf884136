"""Approximate profiling jobs for very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import sketches as sk
from logsift.operators.features import with_address
from logsift.sources.tables import read_table


def approx_unique_users_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per cleaned address."""
    logs = with_address(read_table(spark, tables_dir, "auth_events"))
    return sk.approx_distinct_by(logs, "ip_clean", "user", "users_estimate")


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and median of the value sample."""
    return sk.approx_quantiles(read_table(spark, tables_dir, "value_samples"), "value")


def approx_heavy_hitter_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned addresses carrying at least 1% of all lines, with approximate counts."""
    logs = with_address(read_table(spark, tables_dir, "auth_events"))
    return sk.heavy_hitters(logs, "ip_clean", support=0.01)


def approx_distinct_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every column of the log."""
    return sk.approx_distinct_per_column(read_table(spark, tables_dir, "auth_events"))

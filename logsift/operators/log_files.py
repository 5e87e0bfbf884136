"""Cleaning of raw CSV log files, each file on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.sources.csv_files import LOG_COLUMNS, csv_scan, headers, log_columns, scan_all_columns

RECORD_KEY = ["file_name", "record_no"]


def clean_records(scanned: DataFrame) -> DataFrame:
    """Drop records missing any of their file's own columns, then exact copies.

    ``scanned`` is what :func:`scan_all_columns` returns, and so is the result.  Of records equal in all columns of
    their file the smallest ``record_no`` is kept; files never mix.
    """
    whole = scanned.where(~F.exists("values", lambda v: v.isNull()))
    return whole.groupBy("file_name", "columns", "values").agg(F.min("record_no").alias("record_no")).select(scanned.columns)


def clean_log_files(lines: DataFrame, keep_values: bool = False) -> DataFrame:
    """Cleaned records of every CSV log file: file_name, record_no, six log columns.

    With ``keep_values`` all values of a record are added, in the order of its file's header.
    """
    cleaned = clean_records(scan_all_columns(lines)).select(*RECORD_KEY, *log_columns("values"), "values")
    return cleaned if keep_values else cleaned.select(*RECORD_KEY, *LOG_COLUMNS)


def file_shapes(lines: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per file: header columns and record counts before and after cleaning."""
    before = csv_scan(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_before"))
    after = cleaned.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_after"))
    return (headers(lines).select("file_name", F.size("columns").alias("columns"))
            .join(before, "file_name", "left").join(after, "file_name", "left")
            .fillna(0, ["rows_before", "rows_after"]))

"""Jobs over raw CSV log files (the ``csv_lines`` table of physical lines)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.values import fill_numeric_nulls
from logsift.operators import features as feat
from logsift.operators.log_files import RECORD_KEY, clean_log_files as clean_files, file_shapes
from logsift.operators.ordering import materialise
from logsift.operators.saved_detectors import score_with_saved
from logsift.plans.recording import write_parquet
from logsift.session import fresh_output_dir
from logsift.sources import csv_files
from logsift.sources.sinks import append_new, write_csv
from logsift.sources.tables import read_table

log = logging.getLogger(__name__)

LINES_TABLE = "csv_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES_TABLE)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every CSV log file."""
    return csv_files.csv_scan(_lines(spark, tables_dir))


def file_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every file against the feature job's required columns."""
    return csv_files.file_column_check(_lines(spark, tables_dir), feat.REQUIRED_COLUMNS)


def event_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw event strings over all files with their record counts, in key order.

    Also written as a CSV summary with header ``event,count``, its files in key order.
    """
    events = csv_files.event_scan(_lines(spark, tables_dir))
    target = out_dir or fresh_output_dir(spark, "event_count_report")
    summary = write_parquet(events.groupBy("event").agg(F.count(F.lit(1)).alias("count")), f"{target}/table")
    write_csv(summary.orderBy("event"), f"{target}/event_summary")
    return summary.orderBy("event")


def clean_log_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean each CSV log file on its own and write one cleaned CSV per input file."""
    lines = _lines(spark, tables_dir)
    target = out_dir or fresh_output_dir(spark, "clean_log_files")
    whole = write_parquet(clean_files(lines, keep_values=True), f"{target}/records")
    csv_files.write_log_files(whole, csv_files.headers(lines), f"{target}/files")
    cleaned = whole.drop("values")
    shapes = write_parquet(file_shapes(lines, cleaned), f"{target}/shapes")
    log.info("cleaned %d files", shapes.count())
    return cleaned


def accepted_lines(lines: DataFrame, required=feat.REQUIRED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Lines of files whose header has every required column, and the rejected files.

    Only header lines are read for the decision; the file list it yields has
    one row per file.
    """
    req = F.array(*[F.lit(c) for c in sorted(required)])
    check = csv_files.headers(lines).withColumn("missing", F.array_sort(F.array_except(req, F.col("columns"))))
    rejected = check.where(F.size("missing") > 0).select("file_name", "missing")
    ok = check.where(F.size("missing") == 0).select("file_name")
    return lines.join(ok, "file_name", "left_semi"), rejected


def features_from_lines(lines: DataFrame, keep_values: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feature table over the cleaned records of all accepted files, the rejected files and the records.

    The row order that breaks time ties is (file_name, record_no); addresses
    group across files.  With ``keep_values`` the records hold all values of their files.
    """
    accepted, rejected = accepted_lines(lines)
    # the feature job reads its input twice (narrow and wide pass): assemble records once
    cleaned = materialise(clean_files(accepted, keep_values))
    rows = fill_numeric_nulls(feat.address_time_features(cleaned.drop("values"), order_cols=RECORD_KEY))
    return rows, rejected, cleaned


def log_files_to_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          write_files: bool = False) -> DataFrame:
    """Chain raw CSV files through cleaning into the feature table (written).

    With ``write_files`` the cleaned records are also written back as one
    CSV per accepted file, with a header only where no record is left.
    """
    target = out_dir or fresh_output_dir(spark, "log_files_to_features")
    lines = _lines(spark, tables_dir)
    rows, rejected, cleaned = features_from_lines(lines, keep_values=write_files)
    if write_files:
        accepted = csv_files.headers(lines).join(rejected, "file_name", "left_anti")
        csv_files.write_log_files(cleaned, accepted, f"{target}/cleaned_files")
    rejected = write_parquet(rejected, f"{target}/rejected_files")
    log.warning("%d files rejected; %s/rejected_files lists them with their missing columns", rejected.count(), target)
    return write_parquet(rows, f"{target}/features")


def ingest_log_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the records of all CSV files to one log table, partitioned by the UTC date of the event time.

    Records without a readable event time go to a quarantine table beside it.  A record is known by its file and
    number: those already in a table are not added again, so a repeated or resumed run changes nothing.
    """
    target = out_dir or fresh_output_dir(spark, "ingest_log_files")
    scanned = feat.with_time_parts(csv_files.csv_scan(_lines(spark, tables_dir)))
    columns = [*RECORD_KEY, "date", "timestamp_parsed", *csv_files.LOG_COLUMNS]
    records = materialise(scanned.select(*columns))
    readable = F.col("timestamp_parsed").isNotNull()
    append_new(records.where(~readable).drop("date", "timestamp_parsed"), f"{target}/quarantine", RECORD_KEY)
    return append_new(records.where(readable), f"{target}/log", RECORD_KEY, ["date"]).select(*columns)


def log_file_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Addresses with records that a saved detector flags, from the raw CSV files.

    ``folder`` names the detector in ``saved_detectors`` (default: the greatest).  The scored records and the
    rejected files are written below ``out_dir``.
    """
    target = out_dir or fresh_output_dir(spark, "log_file_alerts")
    rows = log_files_to_features(spark, tables_dir, out_dir=target)
    detectors = read_table(spark, tables_dir, "saved_detectors", spread=False)
    scored = write_parquet(score_with_saved(rows, detectors, folder), f"{target}/scored")
    flagged = F.col("prediction") == 1
    flagged_time = F.when(flagged, F.col("timestamp_parsed"))
    alerts = scored.groupBy("ip_clean").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(flagged).alias("flagged"), F.max("score").alias("max_score"),
        F.min(flagged_time).alias("first_flagged"), F.max(flagged_time).alias("last_flagged"))
    return alerts.where(F.col("flagged") > 0)

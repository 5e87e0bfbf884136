"""Cleaning and selection jobs over the collector log ``auth_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import cleaning as cl
from logsift.operators.features import with_time_parts
from logsift.operators.ordering import materialise
from logsift.plans.recording import ShapeRecorder, write_parquet
from logsift.session import fresh_output_dir, shuffles_for
from logsift.sources.tables import read_table

LOG_TABLE = "auth_events"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLE)


def clean_log_table(logs: DataFrame) -> DataFrame:
    """Drop lines missing any log field, then re-deliveries, keeping the smallest line_id."""
    fields = cl.log_fields(logs)
    return cl.clean_log(logs, fields, ["line_id"])


def clean_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned log (with its shapes before and after) and return it."""
    target = out_dir or fresh_output_dir(spark, "clean_events")
    rec = ShapeRecorder()
    logs = rec.record("before", _log(spark, tables_dir))
    with shuffles_for(spark, rec.shapes()["before"]["rows"]):
        result = rec.record("after", write_parquet(clean_log_table(logs), f"{target}/cleaned"))
    rec.save(spark, f"{target}/shapes")
    return result


def error_rows(spark: SparkSession, tables_dir: str, value: str = "error") -> DataFrame:
    """Lines whose status equals ``value`` exactly."""
    return cl.rows_equal(_log(spark, tables_dir), status=value)


def critical_rows(spark: SparkSession, tables_dir: str, status: str = "warning",
                  user: str = "root") -> DataFrame:
    """Lines with the given status raised by the given account, compared exactly."""
    return cl.rows_equal(_log(spark, tables_dir), status=status, user=user)


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with no null column and no NaN duration."""
    return cl.drop_null_rows(_log(spark, tables_dir))


def drop_bad_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose event time parses, with the parsed time."""
    timed = with_time_parts(_log(spark, tables_dir))
    return (timed.where(F.col("timestamp_parsed").isNotNull())
            .select("line_id", "event", "timestamp_parsed"))


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line (smallest line_id) of every group of equal log fields, written to a new folder."""
    logs = _log(spark, tables_dir)
    with shuffles_for(spark, logs.count()):
        return write_parquet(cl.drop_duplicates(logs, cl.log_fields(logs), ["line_id"]), fresh_output_dir(spark, "drop_duplicates"))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rows, groups of equal log fields, and duplicates = rows - groups."""
    logs = _log(spark, tables_dir)
    with shuffles_for(spark, logs.count()):
        return materialise(cl.duplicate_count(logs, cl.log_fields(logs)))


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines in collector order, numbered from 1."""
    return cl.head_rows(_log(spark, tables_dir), n, "line_id")

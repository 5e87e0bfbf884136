"""Feature jobs over the collector log table ``auth_events``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.labels import proxy_label
from logsift.functions.timestamps import floor_minute
from logsift.operators import arrival
from logsift.operators import features as feat
from logsift.operators.cleaning import drop_duplicates, log_fields
from logsift.operators.delivery import delivery_by_host_and_day
from logsift.operators.login_failures import FAILURE, SUCCESS, logins_after_failures
from logsift.operators.new_addresses import logins_from_new_addresses
from logsift.session import fresh_output_dir
from logsift.sources.tables import read_table

log = logging.getLogger(__name__)

LOG_TABLE = "auth_events"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLE)


def feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  sort_output: bool = False) -> DataFrame:
    """Write the feature table of the log and return it, read back from storage.

    With ``sort_output`` the files are written in address, then time, then
    line order (a global sort: one extra shuffle of the whole table).
    """
    logs = _log(spark, tables_dir)
    feat.require_columns(logs, feat.REQUIRED_COLUMNS)
    target = out_dir or fresh_output_dir(spark, "feature_table")
    rows = feat.feature_table(logs)
    if sort_output:
        rows = rows.orderBy("ip_clean", F.asc_nulls_last("timestamp_parsed"), "line_id")
    rows.write.mode("overwrite").parquet(target)
    log.info("feature table written to %s", target)
    return spark.read.parquet(target)


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed event time and its UTC date, hour, minute, weekday and weekend flag."""
    return (feat.with_time_parts(_log(spark, tables_dir))
            .select("line_id", *feat.TIME_PART_COLUMNS))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event-time text and its parsed UTC timestamp."""
    return (feat.with_time_parts(_log(spark, tables_dir))
            .select("line_id", "timestamp", "timestamp_parsed"))


def arrival_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's address features as known when the line arrived, so that a detector never learns from the future."""
    return arrival.arrival_features(_log(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.address_time_features(_log(spark, tables_dir))


def ip_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned address, validity, lines and distinct users per address, lines per address-hour."""
    return _features(spark, tables_dir).select("line_id", *feat.ADDRESS_COLUMNS)


def ip_time_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the previous and until the next line of the same address."""
    return _features(spark, tables_dir).select("line_id", *feat.GAP_COLUMNS)


def ip_rolling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other lines of the same address in the ten minutes before and after each line."""
    return _features(spark, tables_dir).select("line_id", *feat.ROLLING_COLUMNS)


def peak_hour_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for lines in one of the three busiest hours of day, else 0."""
    timed = feat.with_time_parts(_log(spark, tables_dir)).select("line_id", "hour")
    peak = F.broadcast(feat.top_hours(timed, 3).select("hour", F.lit(1).alias("peak")))
    return timed.join(peak, "hour", "left").select("line_id", F.coalesce("peak", F.lit(0)).alias("is_peak_hour"))


def top_k_hours(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k busiest hours of day: rank, hour, count."""
    return feat.top_hours(feat.with_time_parts(_log(spark, tables_dir)), k)


def events_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per hour of day over lines with a parsed time."""
    timed = feat.with_time_parts(_log(spark, tables_dir))
    return (timed.where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("count")))


def ip_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per cleaned address and hour of day: the hour-density heat map."""
    timed = feat.with_address(feat.with_time_parts(_log(spark, tables_dir)))
    return (timed.where(F.col("hour").isNotNull())
            .groupBy("ip_clean", "hour").agg(F.count(F.lit(1)).alias("count")))


def ip_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw address (null included): cleaned text, validity, lines."""
    counts = _log(spark, tables_dir).groupBy("ip").agg(F.count(F.lit(1)).alias("rows"))
    return feat.with_address(counts).select("ip", "ip_clean", "is_valid_ipv4", "rows")


def ip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One behaviour summary per cleaned address."""
    rows = _features(spark, tables_dir)
    return rows.groupBy("ip_clean").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.max("unique_users_per_ip"), F.lit(0)).cast("long").alias("users"),
        F.max("is_valid_ipv4").alias("is_valid_ipv4"),
        F.min("timestamp_parsed").alias("first_seen"),
        F.max("timestamp_parsed").alias("last_seen"),
        F.max("events_prev_10min").alias("peak_prev_10min"),
        F.sum("label").cast("long").alias("positives"),
    )


def proxy_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, event and the proxy label (error or admin, case-insensitive)."""
    logs = _log(spark, tables_dir)
    return logs.select("line_id", "event", proxy_label(F.col("event")).alias("label_proxy"))


def events_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null events per UTC minute over lines with a parsed time."""
    timed = feat.with_time_parts(_log(spark, tables_dir))
    return (timed.where(F.col("timestamp_parsed").isNotNull())
            .groupBy(floor_minute(F.col("timestamp_parsed")).alias("minute"))
            .agg(F.count("event").alias("count")))


def suspicious_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful logins within ten minutes after failed ones from the same address: guessed or sprayed passwords.

    A line delivered several times counts once.
    """
    logs = _log(spark, tables_dir)
    logins = drop_duplicates(logs.where(F.col("event").isin(SUCCESS, FAILURE)), log_fields(logs), ["line_id"])
    return logins_after_failures(feat.with_address(feat.with_time_parts(logins)))


def new_address_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful logins from an address that the account never logged in from before: possibly stolen credentials.

    A line delivered several times counts once.
    """
    logs = _log(spark, tables_dir)
    logins = drop_duplicates(logs.where(F.col("event") == SUCCESS), log_fields(logs), ["line_id"])
    return logins_from_new_addresses(feat.with_address(feat.with_time_parts(logins)))


def log_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and day, the lines that came late, twice or without a readable time, and days without any."""
    logs = _log(spark, tables_dir)
    return delivery_by_host_and_day(feat.with_time_parts(logs), logs)


def burst_sessions(rows: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Per address, maximal runs of lines whose gaps to the previous line are at most ``gap_seconds``.

    ``rows`` holds the address features (``ip_clean``, ``timestamp_parsed``,
    ``secs_since_prev_event`` unfilled, ``user``, ``label``, ``line_id``).
    Session numbers are running counts of session starts in time order,
    computed in even blocks of the whole order, so a busy address is never
    numbered in one task, not even where all its lines fall into one hour.
    """
    from logsift.operators.ordering import running_totals
    timed = (rows.where(F.col("timestamp_parsed").isNotNull())
             .withColumn("_us", F.unix_micros("timestamp_parsed"))
             .withColumn("_start", F.when(F.col("secs_since_prev_event").isNull()
                                          | (F.col("secs_since_prev_event") > gap_seconds), 1).otherwise(0)))
    numbered = running_totals(timed.select("ip_clean", "_us", "line_id", "user", "label", "timestamp_parsed",
                                           "_start"),
                              ["ip_clean"], ["_us", "line_id"], ["_start"])
    return (numbered.groupBy("ip_clean", F.col("cum__start").cast("long").alias("session"))
            .agg(F.min("timestamp_parsed").alias("start"), F.max("timestamp_parsed").alias("end"),
                 F.count(F.lit(1)).alias("lines"), F.countDistinct("user").alias("users"),
                 F.sum("label").cast("long").alias("positives")))


def ip_burst_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of lines per address with gaps of at most ten minutes: burst triage."""
    return burst_sessions(_features(spark, tables_dir))

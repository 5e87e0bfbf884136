"""Report jobs: activity series, log profile and the value-sample summary."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import profiling as prof
from logsift.operators.cleaning import head_rows
from logsift.operators.features import with_time_parts
from logsift.plans.cleaning import clean_log_table
from logsift.plans.recording import write_parquet
from logsift.session import fresh_output_dir
from logsift.sources.sinks import write_csv
from logsift.sources.tables import read_table

log = logging.getLogger(__name__)


def minute_key(ts_col: str = "timestamp_parsed") -> F.Column:
    """'yyyy-MM-dd HH:mm' of the UTC minute, built from UTC parts (no session zone)."""
    d = F.col("date")
    return F.format_string("%04d-%02d-%02d %02d:%02d", F.year(d), F.month(d), F.dayofmonth(d),
                           F.col("hour"), F.col("minute"))


def activity_series(cleaned: DataFrame) -> DataFrame:
    """Event frequencies and per-minute counts as one ``series, key, count`` table."""
    events = (cleaned.where(F.col("event").isNotNull()).groupBy("event")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.lit("event").alias("series"), F.col("event").alias("key"), "count"))
    timed = with_time_parts(cleaned).where(F.col("timestamp_parsed").isNotNull())
    minutes = (timed.groupBy(minute_key().alias("key")).agg(F.count("event").alias("count"))
               .select(F.lit("minute").alias("series"), "key", "count"))
    return events.unionByName(minutes)


def log_activity_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activity tables behind the event-frequency and events-over-time charts (cleaned log)."""
    target = out_dir or fresh_output_dir(spark, "log_activity_report")
    cleaned = clean_log_table(read_table(spark, tables_dir, "auth_events"))
    series = write_parquet(activity_series(cleaned), f"{target}/series")
    write_csv(series.where(F.col("series") == "event").select(F.col("key").alias("event"), "count")
              .orderBy(F.desc("count"), "event"), f"{target}/event_frequency")
    write_csv(series.where(F.col("series") == "minute").select(F.col("key").alias("minute"), "count")
              .orderBy("minute"), f"{target}/events_per_minute")
    return series


#: Columns of the log profile that are summarised as numbers.
PROFILE_NUMERIC = ("line_id", "duration_ms", "label")


def log_profile(logs: DataFrame) -> DataFrame:
    """One summary row per column (received_at aside): numeric or text statistics."""
    cols = [c for c in logs.columns if c != "received_at"]
    numeric = [c for c in cols if c in PROFILE_NUMERIC]
    text = [c for c in prof.string_columns(logs) if c in cols]
    num = prof.describe_numeric(logs, numeric)
    cat = prof.describe_categorical(logs, text)
    both = cat.unionByName(num, allowMissingColumns=True)
    return both.select(F.col("column_name").alias("column"), "count", "unique", "top", "freq", "mean", "std",
                       "min", "q25", "q50", "q75", "max")


def labelled_summary(summary: DataFrame) -> DataFrame:
    """The summary in long form, one row per (statistic, column), as a report prints it."""
    stats = ["count", "unique", "top", "freq", "mean", "std", "min", "q25", "q50", "q75", "max"]
    stacked = ", ".join(f"'{s}', CAST(`{s}` AS STRING)" for s in stats)
    return (summary.selectExpr("column", f"stack({len(stats)}, {stacked}) AS (statistic, value)")
            .where(F.col("value").isNotNull()))


def log_profile_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shape, schema, null counts and the per-column summary of the log, all written."""
    target = out_dir or fresh_output_dir(spark, "log_profile_report")
    logs = read_table(spark, tables_dir, "auth_events")
    write_parquet(prof.table_shape({"auth_events": logs}), f"{target}/shape")
    write_parquet(prof.schema_profile(logs), f"{target}/schema")
    write_parquet(prof.null_counts(logs), f"{target}/null_counts")
    summary = write_parquet(log_profile(logs), f"{target}/summary")
    write_csv(labelled_summary(summary).coalesce(1), f"{target}/summary_csv")
    return summary


#: Statistic labels of the value-sample description, as the summary prints them.
NUMERIC_LABELS = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                  ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max")]
TEXT_LABELS = [("count", "count"), ("unique", "unique"), ("top", "top"), ("freq", "freq")]


def sample_summary(samples: DataFrame, value: str = "value", category: str = "category") -> DataFrame:
    """Description of ``value`` and ``category`` beside the mean value per category."""
    num = prof.describe_numeric(samples, [value])
    cat = prof.describe_categorical(samples, [category])
    parts = []
    for label, stat in NUMERIC_LABELS:
        parts.append(num.select(F.lit("describe").alias("section"), F.lit(label).alias("row_label"),
                                F.col("column_name"), F.col(stat).cast("double").alias("num"),
                                F.lit(None).cast("string").alias("text")))
    for label, stat in TEXT_LABELS:
        is_top = stat == "top"
        parts.append(cat.select(F.lit("describe").alias("section"), F.lit(label).alias("row_label"),
                                F.col("column_name"),
                                (F.lit(None).cast("double") if is_top else F.col(stat).cast("double")).alias("num"),
                                (F.col(stat) if is_top else F.lit(None).cast("string")).alias("text")))
    means = prof.group_mean(samples, category, value)
    parts.append(means.select(F.lit("mean_per_category").alias("section"), F.col(category).alias("row_label"),
                              F.lit("mean_value").alias("column_name"), F.col("mean_value").alias("num"),
                              F.lit(None).cast("string").alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def in_reading_order(summary: DataFrame) -> DataFrame:
    """The description first, its statistics as usual, then the categories."""
    labels = F.array(*[F.lit(label) for label in dict(TEXT_LABELS[:1] + NUMERIC_LABELS + TEXT_LABELS)])
    place = F.when(F.col("section") == "describe", F.array_position(labels, F.col("row_label")))
    return summary.orderBy("section", place, "row_label", F.desc("column_name"))


def sample_summary_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary table of the value sample, its 20-bin histogram and its first five rows (``first_rows``), all written.

    The summary is also written as CSV files that give it in reading order, one after the other.
    """
    target = out_dir or fresh_output_dir(spark, "sample_summary_report")
    samples = read_table(spark, tables_dir, "value_samples")
    summary = write_parquet(sample_summary(samples), f"{target}/summary")
    write_csv(in_reading_order(summary), f"{target}/summary_csv")
    write_parquet(prof.histogram(samples, "value", 20), f"{target}/histogram")
    write_csv(head_rows(samples, 5, "sample_id"), f"{target}/first_rows")
    return summary

"""How completely and promptly hosts deliver their log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.timestamps import MICROS_PER_SECOND, time_part_columns
from logsift.operators.cleaning import log_fields
from logsift.operators.ordering import order_statistics


def _received_on() -> Column:
    return time_part_columns(F.col("received_at"))["date"]


def delivery_by_host_and_day(timed: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per host and UTC day on which any host delivered: lines, repeats, unreadable times, late lines and the median delay.

    ``logs`` is the log and ``timed`` the same with ``timestamp_parsed`` and ``date``.  A repeat equals an earlier line in all log fields; a late line
    arrived on a later day than its own.  A host that was silent on a day has counts of 0.
    """
    rows = timed.select("source", _received_on().alias("day"), "date", (F.unix_micros("received_at") - F.unix_micros("timestamp_parsed")).alias("delay"))
    counts = rows.groupBy("source", "day").agg(
        F.count("*").alias("lines"), F.count_if(F.col("delay").isNull()).alias("unreadable_times"), F.count_if(F.col("date") < F.col("day")).alias("late_lines"))
    firsts = logs.groupBy(*log_fields(logs)).agg(F.min_by("received_at", "line_id").alias("received_at"))
    firsts = firsts.groupBy("source", _received_on().alias("day")).agg(F.count("*").alias("firsts"))
    delays = rows.where(F.col("delay").isNotNull()).select(F.struct("source", "day").alias("at"), "delay")
    medians = order_statistics(delays, "at", "delay", [0.5]).select("at.source", "at.day", (F.col("q0") / MICROS_PER_SECOND).alias("median_delay_secs"))
    # The report itself has a row for each of these pairs: few hosts and days, whatever the number of lines.
    pairs = counts.select("source").distinct().crossJoin(counts.select("day").distinct())
    every = pairs.join(counts, ["source", "day"], "left").join(firsts, ["source", "day"], "left").join(medians, ["source", "day"], "left")
    return every.fillna(0, ["lines", "firsts", "unreadable_times", "late_lines"]).select(
        "source", F.col("day").alias("date"), "lines", (F.col("lines") - F.col("firsts")).alias("repeats"), "unreadable_times", "late_lines", "median_delay_secs")

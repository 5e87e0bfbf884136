"""Successful logins from an address that the account never logged in from before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.timestamps import MICROS_PER_SECOND
from logsift.operators.login_failures import SUCCESS
from logsift.operators.ordering import materialise, running_totals


def logins_from_new_addresses(lines: DataFrame) -> DataFrame:
    """One row per login whose user has earlier ones, none of them from its address.

    ``lines`` holds ``line_id, user, event, ip, ip_clean, timestamp_parsed``; logins without user, address or time take no part.  A user's
    logins are in the order of time, then ``line_id``.  Their numbers are running totals, taken in even blocks, so a busy
    account is spread over many tasks.
    """
    logins = lines.where((F.col("event") == SUCCESS) & F.col("user").isNotNull() & F.col("ip").isNotNull()
                         & F.col("timestamp_parsed").isNotNull()).select("line_id", "user", "ip_clean", F.unix_micros("timestamp_parsed").alias("_us"))
    firsts = logins.groupBy("user", "ip_clean").agg(F.min(F.struct("_us", "line_id")).alias("_first")).select("_first.line_id", F.lit(1).alias("_new"))
    marked = logins.join(firsts, "line_id", "left").fillna(0, ["_new"])
    numbered = materialise(running_totals(marked, ["user"], ["_us", "line_id"], ["_new"]))
    before = numbered.select("user", (F.col("_pos") + 1).alias("_pos"), F.col("_us").alias("_before"))
    return numbered.where("_new = 1 AND _pos > 0").join(before, ["user", "_pos"]).select(
        "line_id", "user", "ip_clean", F.timestamp_micros("_us").alias("timestamp_parsed"), F.col("_pos").alias("earlier_logins"),
        (F.col("cum__new") - 1).alias("known_addresses"), ((F.col("_us") - F.col("_before")) / F.lit(float(MICROS_PER_SECOND))).alias("secs_since_prev_login"))

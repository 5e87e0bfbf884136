"""Successful logins that follow failed ones from the same address.

How many failures fall in the minutes before a login is the difference of two running totals over the lines of its address.  How many
users they name is one too: a failure counts for its user until that user's next failure, or until the window has passed, so the users are
the failures that count at the moment of the login.  Running totals are taken in even blocks, so an address or
user under attack is spread over many tasks, even where all lines fall into one minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.timestamps import MICROS_PER_SECOND
from logsift.operators.ordering import materialise, running_totals

SUCCESS, FAILURE = "login_success", "login_failed"

#: At one instant windows begin before all lines, and end after them.
_FIRST, _LINE, _LAST = 0, 1, 2


def logins_after_failures(lines: DataFrame, window_seconds: int = 600) -> DataFrame:
    """One row per successful login with failed ones from its address in the ``window_seconds`` before it.

    ``lines`` holds ``line_id, user, event, ip_clean, timestamp_parsed``; lines without a time take no part.  Of lines at
    one instant, those with smaller ``line_id`` come first.
    """
    span = F.lit(window_seconds * MICROS_PER_SECOND)
    timed = materialise(lines.where(F.col("event").isin(SUCCESS, FAILURE) & F.col("timestamp_parsed").isNotNull()).select(
        "ip_clean", "user", "line_id", F.unix_micros("timestamp_parsed").alias("_at"), F.lit(_LINE).alias("_rank"),
        (F.col("event") == FAILURE).cast("long").alias("_failed")))
    order = ["_at", "_rank", "line_id"]

    # A login looks from where it stands and from where its window begins.
    logins = timed.where("_failed = 0")
    looks = logins.withColumn("_sign", F.lit(1)).unionByName(
        logins.withColumns({"_at": F.col("_at") - span, "_rank": F.lit(_FIRST), "_sign": F.lit(-1)}))
    seen = timed.where("_failed = 1").withColumn("_sign", F.lit(0)).unionByName(looks)

    by_user = materialise(running_totals(seen.where(F.col("user").isNotNull()), ["ip_clean", "user"], order, ["_failed"]))
    own = by_user.where("_sign != 0").select("line_id", (F.col("_sign") * F.col("cum__failed")).alias("own_failures"))
    failures = by_user.where("_failed = 1").select("ip_clean", "user", "line_id", "_at", "cum__failed")
    following = failures.select("ip_clean", "user", F.col("line_id").alias("_next_id"), F.col("_at").alias("_next_at"),
                                (F.col("cum__failed") - 1).alias("cum__failed"))
    replaced = F.coalesce(F.col("_next_at") <= F.col("_at") + span, F.lit(False))
    passed = failures.join(following, ["ip_clean", "user", "cum__failed"], "left").select(
        "ip_clean", "user", F.when(replaced, F.col("_next_id")).otherwise(F.col("line_id")).alias("line_id"),
        F.when(replaced, F.col("_next_at")).otherwise(F.col("_at") + span).alias("_at"),
        F.when(replaced, F.lit(_LINE)).otherwise(F.lit(_LAST)).alias("_rank"),
        F.lit(0).cast("long").alias("_failed"), F.lit(0).alias("_sign"), F.lit(-1).alias("_counts"))

    counts = F.when((F.col("_failed") == 1) & F.col("user").isNotNull(), 1).otherwise(0)
    totals = running_totals(seen.withColumn("_counts", counts).unionByName(passed), ["ip_clean"], [*order, "_counts"], ["_failed", "_counts"])
    found = totals.where("_sign != 0").select(
        "line_id", "user", "ip_clean", F.when(F.col("_sign") == 1, F.col("_at")).alias("_at"), (F.col("_sign") * F.col("cum__failed")).alias("failures"),
        F.when(F.col("_sign") == 1, F.col("cum__counts")).alias("failed_users"))
    both = found.unionByName(own, allowMissingColumns=True).groupBy("line_id").agg(
        F.max("user").alias("user"), F.max("ip_clean").alias("ip_clean"), F.timestamp_micros(F.max("_at")).alias("timestamp_parsed"),
        F.sum("failures").alias("failures"), F.max("failed_users").alias("failed_users"), F.coalesce(F.sum("own_failures"), F.lit(0)).alias("own_failures"))
    return both.where("failures > 0")

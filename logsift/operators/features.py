"""Per-address behavioural features of log lines.

For every line: calendar parts of its event time, the cleaned address and
its IPv4 validity, how many lines and distinct users the address has, how
many lines the address has in the same hour of day, the seconds since the
previous and until the next line of the address, and how many other lines
of the address fall in the ten minutes before and after it.

Layout at scale
---------------
A single address (a gateway, or the shared ``nan`` group of missing
addresses) can carry a large share of all lines, so nothing here is
partitioned by address alone.  Lines with a parsed time are partitioned by
``(ip_clean, time bucket)``; each bucket also receives copies of the lines
of its neighbouring buckets that lie within the rolling window of its
edges, so range frames inside a bucket see every line they need.  Lines
without a parsed time get hash-spread pseudo buckets.  Per-address totals
come from aggregates of a per-bucket summary (partial aggregation absorbs
hot keys) and are joined back on the same ``(ip_clean, bucket)`` key, so
the big side is shuffled exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.addresses import clean_ip, is_valid_ipv4
from logsift.functions.timestamps import (
    whole_units,
    MICROS_PER_SECOND,
    parse_event_time,
    time_part_columns,
)
from logsift.functions.values import fill_numeric_nulls, require_columns
from logsift.operators.ordering import materialise, running_totals

#: Columns the feature job needs in its input.
REQUIRED_COLUMNS = ("timestamp", "event", "user", "ip")

#: Columns added to every input row, in output order.
TIME_PART_COLUMNS = ["timestamp_parsed", "date", "hour", "minute", "weekday", "is_weekend"]
ADDRESS_COLUMNS = ["ip_clean", "is_valid_ipv4", "count_per_ip", "unique_users_per_ip",
                   "events_per_ip_hour"]
GAP_COLUMNS = ["secs_since_prev_event", "secs_to_next_event"]
ROLLING_COLUMNS = ["events_prev_10min", "events_next_10min"]
FEATURE_COLUMNS = TIME_PART_COLUMNS + ADDRESS_COLUMNS + GAP_COLUMNS + ROLLING_COLUMNS + ["is_peak_hour"]

_US = "_us"            # epoch microseconds of the parsed time
_BUCKET = "_bucket"    # time bucket (or pseudo bucket for unparsed lines)
_ROLE = "_role"        # 0 = the line itself, 1 = copy for the next bucket, 2 = for the previous
_UNPARSED_SPREAD = 4096
_PSEUDO_BASE = -(2 ** 62)  # far below any real bucket index


def with_time_parts(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add ``timestamp_parsed`` and its UTC calendar parts, in place of any columns of these names.

    The parser is the costly part.  As an ordinary column the optimiser would copy it into every filter and grouping
    key that uses the time; as a generated one it runs once a row, and all later steps read its result.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in TIME_PART_COLUMNS]
    parsed = (df.select(*others, parse_event_time(F.col(time_col)).alias("_parsed"))
              .select(*others, F.explode(F.array("_parsed")).alias("timestamp_parsed")))
    return parsed.withColumns(time_part_columns(F.col("timestamp_parsed")))


def with_address(df: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``ip_clean`` and ``is_valid_ipv4``."""
    return (df.withColumn("ip_clean", clean_ip(F.col(ip_col)))
              .withColumn("is_valid_ipv4", is_valid_ipv4(F.col("ip_clean"))))


def summary_counts(per_user: DataFrame, key: Sequence[str]) -> DataFrame:
    """Lines per (address, bucket) from the per-user aggregate."""
    return per_user.groupBy(*key).agg(F.sum("_n").alias("_n"))


def top_hours(df_with_hours: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest hours of day: ``rank, hour, count``; ties go to the earlier hour.

    The per-hour table has at most 24 rows, so ordering it is trivial.
    """
    counts = (df_with_hours.where(F.col("hour").isNotNull())
              .groupBy("hour").agg(F.count(F.lit(1)).alias("count")))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("hour"))).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "hour", "count")


def _bucket_expr(order_cols: Sequence[str], bucket_us: int) -> Column:
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(_UNPARSED_SPREAD))
    return (F.when(F.col(_US).isNotNull(), whole_units(F.col(_US), bucket_us))
             .otherwise(F.lit(_PSEUDO_BASE) + spread)).cast("long")


def positional_gaps_and_counts(parsed: DataFrame, order_cols: Sequence[str], span: int) -> DataFrame:
    """Gaps and ten-minute counts of parsed lines without any per-address task.

    ``parsed`` holds ``ip_clean``, ``_us`` and the order columns.  Each line's
    position p in its address's (time, order) sequence comes from balanced
    running totals; four probe rows per line find, by the same totals, how
    many lines of the address lie before t - span, before t, up to t and up
    to t + span.  Then prev = p - below(t - span), next = upto(t + span) -
    upto(t) + peers, with peers = p - below(t); neighbours are found by
    equi-joins on the unique (address, position) key.  Used for addresses
    dense enough to overload a single window task.
    """
    order_cols = list(order_cols)
    real = parsed.select("ip_clean", _US, *order_cols,
                         F.lit(1).alias("_kind"), F.lit(1).alias("_real"), F.lit(None).cast("string").alias("_probe"))
    probes = None
    for name, shift, kind in (("lo", -span, 0), ("before", 0, 0), ("upto", 0, 2), ("hi", span, 2)):
        p = parsed.select("ip_clean", (F.col(_US) + F.lit(shift)).alias(_US), *order_cols,
                          F.lit(kind).alias("_kind"), F.lit(0).alias("_real"), F.lit(name).alias("_probe"))
        probes = p if probes is None else probes.unionByName(p)
    counted = running_totals(real.unionByName(probes), ["ip_clean"], [_US, "_kind", *order_cols, "_probe"],
                             ["_real"])
    counts = (counted.where(F.col("_probe").isNotNull()).groupBy(*order_cols)
              .pivot("_probe", ["lo", "before", "upto", "hi"]).agg(F.first("cum__real")))
    pos = (counted.where(F.col("_probe").isNull())
           .select("ip_clean", _US, *order_cols, (F.col("cum__real") - 1).alias("_p")))
    prev_row = pos.select("ip_clean", (F.col("_p") + 1).alias("_p"), F.col(_US).alias("_lag"))
    next_row = pos.select("ip_clean", (F.col("_p") - 1).alias("_p"), F.col(_US).alias("_lead"))
    out = (pos.join(counts, order_cols)
           .join(prev_row, ["ip_clean", "_p"], "left")
           .join(next_row, ["ip_clean", "_p"], "left"))
    peer = F.col("_p") - F.col("before")
    return out.select(*order_cols, "_lag", "_lead",
                      (F.col("_p") - F.col("lo")).cast("long").alias("_prev_total"),
                      (F.col("hi") - F.col("upto") + peer).cast("long").alias("_next_total"))


def address_time_features(
    df: DataFrame,
    order_cols: Sequence[str] = ("line_id",),
    window_seconds: int = 600,
    bucket_seconds: int = 3600,
    peak_hours: int = 3,
    time_col: str = "timestamp",
    ip_col: str = "ip",
    user_col: str = "user",
    hot_bucket_rows: int | None = 4_000_000,
) -> DataFrame:
    """All feature columns, unfilled: nulls stay where a feature is undefined.

    ``order_cols`` is the row order that breaks ties between lines at the
    same instant (collector sequence number, or file and record number).
    ``bucket_seconds`` must divide one hour and be at least the window.
    Where ``df`` has no column ``user_col``, every address counts as one user's.

    Two passes over the input: a narrow one (key columns only) that is
    aggregated per (address, bucket, user) and checkpointed, from which the
    per-address totals and the peak hours follow; and a wide one that
    shuffles every line once, with its edge copies, for the windows.

    Addresses with a bucket of more than ``hot_bucket_rows`` lines (at most
    rows / ``hot_bucket_rows`` of them, so the list is small) take
    :func:`positional_gaps_and_counts` instead of the windows; ``None``
    never splits, 0 sends every address that way.
    """
    if bucket_seconds < window_seconds or 3600 % bucket_seconds:
        raise ValueError("bucket_seconds must divide 3600 and be >= window_seconds")
    require_columns(df, [time_col, ip_col, *order_cols])
    columns = df.columns
    if user_col not in columns:
        df = df.withColumn(user_col, F.lit(""))
    order_cols = list(order_cols)
    span = window_seconds * MICROS_PER_SECOND
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    key = ["ip_clean", _BUCKET]

    def keyed(frame: DataFrame) -> DataFrame:
        timed = with_address(with_time_parts(frame, time_col), ip_col)
        return (timed.withColumn(_US, F.unix_micros("timestamp_parsed"))
                     .withColumn(_BUCKET, _bucket_expr(order_cols, bucket_us)))

    # -- narrow pass: one partial aggregate, materialised once -----------------
    narrow = keyed(df.select(time_col, ip_col, user_col, *order_cols))
    per_user = materialise(narrow.groupBy(*key, user_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(_US).alias("_n_parsed"),
        F.min(_US).alias("_first_us"),
        F.max(_US).alias("_last_us"),
        F.min("hour").alias("_hour"),
    ))
    users = (per_user.where(F.col(user_col).isNotNull())
             .groupBy("ip_clean").agg(F.countDistinct(user_col).alias("unique_users_per_ip")))
    summary = per_user.groupBy(*key).agg(
        F.sum("_n").alias("_n"), F.sum("_n_parsed").alias("_n_parsed"),
        F.min("_first_us").alias("_first_us"), F.max("_last_us").alias("_last_us"),
        F.min("_hour").alias("_hour"))
    by_ip = Window.partitionBy("ip_clean")
    in_time = by_ip.orderBy(_BUCKET)  # pseudo buckets come first and have no times; every other bucket has some
    summary = (summary
               .withColumn("count_per_ip", F.sum("_n").over(by_ip))
               .withColumn("events_per_ip_hour", F.when(
                   F.col("_n_parsed") > 0,
                   F.sum("_n_parsed").over(Window.partitionBy("ip_clean", "_hour"))))
               .withColumn("_prev_last_us", F.lag("_last_us").over(in_time))
               .withColumn("_next_first_us", F.lead("_first_us").over(in_time))
               .join(users, "ip_clean", "left")
               .withColumn("unique_users_per_ip",
                           F.coalesce(F.col("unique_users_per_ip"), F.lit(0)).cast("long"))
               .select(*key, "count_per_ip", "unique_users_per_ip", "events_per_ip_hour",
                       "_prev_last_us", "_next_first_us"))
    hour_counts = (per_user.where(F.col("_hour").isNotNull()).groupBy(F.col("_hour").alias("hour"))
                   .agg(F.sum("_n_parsed").alias("count")))
    peaks = (hour_counts
             .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("hour"))))
             .where(F.col("rank") <= peak_hours).select("hour", F.lit(1).alias("_peak")))

    hot = None
    if hot_bucket_rows is not None:
        # at most rows / hot_bucket_rows addresses: a bounded table, safe to broadcast
        hot = materialise(summary_counts(per_user, key).where(F.col("_n") > F.lit(hot_bucket_rows))
                          .select("ip_clean").distinct())
        if hot.isEmpty():
            hot = None

    # -- wide pass: each line once, plus edge copies for the neighbouring buckets -
    base = keyed(df)
    if hot is not None:
        hot_rows = base.join(F.broadcast(hot), "ip_clean", "left_semi")
        base = base.join(F.broadcast(hot), "ip_clean", "left_anti")
    start = F.col(_BUCKET) * F.lit(bucket_us)
    parsed = F.col(_US).isNotNull()
    roles = F.filter(F.array(
        F.struct(F.lit(0).alias("r"), F.col(_BUCKET).alias("b")),
        F.when(parsed & (F.col(_US) >= start + F.lit(bucket_us - span)),
               F.struct(F.lit(1).alias("r"), (F.col(_BUCKET) + 1).alias("b"))),
        F.when(parsed & (F.col(_US) < start + F.lit(span)),
               F.struct(F.lit(2).alias("r"), (F.col(_BUCKET) - 1).alias("b"))),
    ), lambda x: x.isNotNull())
    slim_cols = set([*order_cols, "ip_clean", _US])
    exploded = base.withColumn("_copy", F.explode(roles))
    lines = exploded.select(
        *[F.col(c) if c in slim_cols else F.when(F.col("_copy.r") == 0, F.col(c)).alias(c)
          for c in base.columns if c != _BUCKET],
        F.col("_copy.b").alias(_BUCKET), F.col("_copy.r").alias(_ROLE))

    # Counts from the start of the bucket only ever grow, so a row costs the same however many lines its ten minutes hold.
    part = Window.partitionBy(*key)
    by_time = part.orderBy(_US)
    by_row = part.orderBy(_US, *order_cols)

    def up_to(end: int) -> Column:
        return F.count(F.lit(1)).over(by_time.rangeBetween(Window.unboundedPreceding, end))

    windowed = (lines
                .withColumns({"_nth": F.row_number().over(by_row), "_lag": F.lag(_US).over(by_row), "_lead": F.lead(_US).over(by_row)})
                .withColumns({"_before": F.rank().over(by_time), "_old": up_to(-span - 1), "_now": up_to(0), "_soon": up_to(span)})
                .where(F.col(_ROLE) == 0)
                .withColumn("_prev_total", F.col("_nth") - 1 - F.col("_old"))
                .withColumn("_next_total", F.col("_soon") - F.col("_now") + F.col("_nth") - F.col("_before"))
                .drop(_ROLE, "_nth", "_before", "_old", "_now", "_soon"))
    if hot is not None:
        parsed_hot = hot_rows.where(F.col(_US).isNotNull())
        placed = positional_gaps_and_counts(parsed_hot, order_cols, span)
        hot_lines = hot_rows.join(placed, order_cols, "left")
        windowed = windowed.unionByName(hot_lines)
    joined = windowed.join(summary, key, "left")

    prev_us = F.coalesce(F.col("_lag"), F.col("_prev_last_us"))
    next_us = F.coalesce(F.col("_lead"), F.col("_next_first_us"))
    to_seconds = F.lit(float(MICROS_PER_SECOND))
    feats = joined.withColumns({
        "secs_since_prev_event": F.when(parsed, (F.col(_US) - prev_us) / to_seconds),
        "secs_to_next_event": F.when(parsed, (next_us - F.col(_US)) / to_seconds),
        "events_prev_10min": F.when(parsed, F.col("_prev_total")).cast("long"),
        "events_next_10min": F.when(parsed, F.col("_next_total")).cast("long"),
        "events_per_ip_hour": F.when(parsed, F.col("events_per_ip_hour")),
    })
    # at most `peak_hours` rows: safe to broadcast
    out = (feats.join(F.broadcast(peaks), "hour", "left")
           .withColumn("is_peak_hour", F.coalesce(F.col("_peak"), F.lit(0)).cast("int")))
    return out.select(*columns, *FEATURE_COLUMNS)


class UnparsedTimesError(ValueError):
    """Raised in strict mode when some event times cannot be read."""


def feature_table(df: DataFrame, order_cols: Sequence[str] = ("line_id",), strict: bool = False,
                  **kwargs) -> DataFrame:
    """One row per input row: the input columns plus every feature, nulls in numbers as 0.

    Required columns are checked first.  ``timestamp_parsed`` and ``date``
    stay null where the time did not parse; numeric nulls and NaN become 0.
    With ``strict=True`` any unreadable event time raises instead (one
    counting pass over the time column).
    """
    require_columns(df, REQUIRED_COLUMNS)
    if strict:
        bad = with_time_parts(df.select("timestamp")).where(F.col("timestamp_parsed").isNull()).count()
        if bad:
            raise UnparsedTimesError(f"{bad} event times cannot be parsed")
    return fill_numeric_nulls(address_time_features(df, order_cols, **kwargs))

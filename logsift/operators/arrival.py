"""Behaviour features of log lines as known when each line arrived.

Lines arrive in the order of ``line_id``; event times may run behind.  Counts over all earlier arrivals are running totals in that order.
What lies in the ten minutes before a line is harder, as only lines that had arrived count.

Nearly all addresses have few lines.  Such an address lies in one task, and one pass over its lines in order of arrival, which keeps the
event times seen so far sorted, tells everything.  The arrivals of a busy address are cut into blocks, and a line looks back inside its
block and into the blocks before it.

* Inside a block, the same kind of pass is made.
* Earlier blocks are paired up level by level, as in a merge sort: at each level, the lines of a right half look at all lines of the left half
  beside it, by running totals over event time.  Together the left halves are all earlier blocks, each once.  Running totals are taken in
  even parts, so no task grows with an address.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.addresses import clean_ip, is_valid_ipv4
from logsift.functions.timestamps import MICROS_PER_SECOND
from logsift.operators.features import with_time_parts
from logsift.operators.ordering import materialise, running_totals
from logsift.session import shuffles_for

#: What is known of a line when it arrives, in output order.
ARRIVAL_COLUMNS = ["ip_clean", "is_valid_ipv4", "hour", "weekday", "is_weekend", "count_per_ip", "unique_users_per_ip",
                   "events_per_ip_hour", "secs_since_prev_event", "events_prev_10min"]

#: Those of the line's address, and their types.
_ADDRESS_COLUMNS = ARRIVAL_COLUMNS[5:]
_ADDRESS_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64()]

#: At one instant a window begins before all lines, and ends after them.
_FIRST, _LINE, _LAST = 0, 1, 2


def _look_back(span: int) -> Callable[[list[int], int], tuple[int | None, int]]:
    """A function that tells the latest of sorted times up to a new one, and how many lie in the ``span`` before it; the new one then joins them."""
    def run(times: list[int], at: int) -> tuple[int | None, int]:
        end = bisect_right(times, at)
        found = times[end - 1] if end else None, end - bisect_left(times, at - span, hi=end)
        times.insert(end, at)
        return found
    return run


def _follow_addresses(span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace ``user`` and ``_us`` by the features of each line's address.  Rows come address by address, in order of arrival."""
    look_back = _look_back(span)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = None
        for batch in batches:
            found = []
            texts = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("ip_clean", "user"))
            for own, user, hour, at in zip(*texts, *(batch.column(c).to_pylist() for c in ("hour", "_us")), strict=True):
                if own != address:
                    address, lines, users, hours, times = own, 0, set(), [0] * 24, []
                lines += 1
                if user is not None:
                    users.add(user)
                if at is None:
                    found.append((lines, len(users), 0, 0.0, 0))
                    continue
                hours[hour] += 1
                latest, recent = look_back(times, at)
                found.append((lines, len(users), hours[hour], 0.0 if latest is None else (at - latest) / MICROS_PER_SECOND, recent))
            rest = batch.drop_columns(["user", "_us"])
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), _ADDRESS_TYPES, strict=True)] if found else [
                pa.array([], kind) for kind in _ADDRESS_TYPES]
            yield pa.RecordBatch.from_arrays([*rest.columns, *columns], names=[*rest.schema.names, *_ADDRESS_COLUMNS])
    return run


def _look_back_in_block(span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the latest event time up to each line's own, and the lines in the ``span`` before it, among earlier lines of its block.

    Rows come block by block, in order of arrival.
    """
    look_back = _look_back(span)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, times = None, []
        for batch in batches:
            found = []
            for *own, at in zip(*(batch.column(c).to_pylist() for c in ("ip_clean", "_block", "_us")), strict=True):
                if own != block:
                    block, times = own, []
                found.append(look_back(times, at))
            yield pa.RecordBatch.from_arrays([batch.column("line_id"), *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))],
                                             names=["line_id", "_latest", "_recent"])
    return run


def _look_back_at_blocks(lines: DataFrame, span: int, block_bits: int, bits: int) -> DataFrame:
    """The same among the lines of earlier blocks, one row per line and level, for arrival numbers of up to ``bits`` bits."""
    number = F.col("_pos")
    levels = F.explode(F.array(*[
        F.struct(F.lit(k).alias("_level"), F.shiftright(number, k + 1).alias("_pair"), F.shiftright(number, k).bitwiseAND(F.lit(1)).alias("_right"))
        for k in range(block_bits, bits)]))
    placed = lines.select("ip_clean", "line_id", "_us", levels.alias("_l")).select("ip_clean", "line_id", "_us", "_l.*")
    looks = F.when(F.col("_right") == 0, F.array(F.struct(F.col("_us").alias("_at"), F.lit(_LINE).alias("_rank"), F.lit(0).alias("_sign")))).otherwise(
        F.array(F.struct((F.col("_us") - span).alias("_at"), F.lit(_FIRST).alias("_rank"), F.lit(-1).alias("_sign")),
                F.struct(F.col("_us").alias("_at"), F.lit(_LAST).alias("_rank"), F.lit(1).alias("_sign"))))
    events = placed.select("ip_clean", "_level", "_pair", "line_id", F.explode(looks).alias("_e")).select(
        "ip_clean", "_level", "_pair", "line_id", "_e.*", (F.col("_e._sign") == 0).cast("long").alias("_n"),
        F.when(F.col("_e._sign") == 0, F.col("_e._at")).alias("_seen"))
    totals = running_totals(events, ["ip_clean", "_level", "_pair"], ["_at", "_rank", "line_id"], ["_n"], max_cols=["_seen"])
    return totals.where("_sign != 0").select("line_id", F.when(F.col("_sign") == 1, F.col("max__seen")).alias("_latest"),
                                             (F.col("_sign") * F.col("cum__n")).alias("_recent"))


def arrival_features(logs: DataFrame, window_seconds: int = 600, block_bits: int = 18, keep: Sequence[str] = ()) -> DataFrame:
    """``line_id``, the columns ``keep`` and :data:`ARRIVAL_COLUMNS`: each line's features from the lines up to and including it, missing numbers as 0.

    ``logs`` holds ``line_id`` (unique), ``timestamp, ip, user``.  Lines without a readable time count towards their address alone.
    Addresses with more than 2 to the power of ``block_bits`` lines are busy; a block holds as many of their arrivals.
    """
    with shuffles_for(logs.sparkSession, logs.count()):
        return materialise(_arrival_features(logs, window_seconds * MICROS_PER_SECOND, block_bits, keep))


def _timed(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    return with_time_parts(lines).select("line_id", *keep, "user", "ip_clean", is_valid_ipv4(F.col("ip_clean")).alias("is_valid_ipv4"), "hour", "weekday", "is_weekend",
                                         F.unix_micros("timestamp_parsed").alias("_us"))


def _arrival_features(logs: DataFrame, span: int, block_bits: int, keep: Sequence[str]) -> DataFrame:
    lines = logs.select("line_id", *keep, "timestamp", "user", clean_ip(F.col("ip")).alias("ip_clean"))
    # at most one address for every 2 ** block_bits lines: safe to broadcast
    busy = materialise(lines.groupBy("ip_clean").count().where(F.col("count") > 1 << block_bits).select("ip_clean"))
    quiet = _timed(lines.join(F.broadcast(busy), "ip_clean", "left_anti"), keep)
    tasks = int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = quiet.drop("user", "_us").schema
    for column, kind in zip(_ADDRESS_COLUMNS, _ADDRESS_TYPES, strict=True):
        schema = schema.add(column, "double" if kind == pa.float64() else "long")
    known = (quiet.repartition(tasks, "ip_clean").sortWithinPartitions("ip_clean", "line_id")
             .mapInArrow(_follow_addresses(span), schema))
    if not busy.isEmpty():
        known = known.unionByName(_busy_features(_timed(lines.join(F.broadcast(busy), "ip_clean", "left_semi"), keep), span, block_bits))
    return known.select("line_id", *keep, *ARRIVAL_COLUMNS).fillna(0, ["hour", "weekday"])


def _busy_features(lines: DataFrame, span: int, block_bits: int) -> DataFrame:
    """The same for addresses of any size, by running totals."""
    known = materialise(lines)
    firsts = (known.where(F.col("user").isNotNull()).groupBy("ip_clean", "user").agg(F.min("line_id").alias("line_id"))
              .select("line_id", F.lit(1).alias("_new")))
    marked = known.drop("user").join(firsts, "line_id", "left").fillna(0, ["_new"])
    counted = materialise(running_totals(marked, ["ip_clean"], ["line_id"], ["_new"]))

    timed = counted.where(F.col("_us").isNotNull())
    hours = running_totals(timed.select("line_id", "ip_clean", "hour"), ["ip_clean", "hour"], ["line_id"], position_col="_earlier")
    blocks = timed.select("ip_clean", F.shiftright("_pos", block_bits).alias("_block"), "line_id", "_us")
    seen = (blocks.repartition("ip_clean", "_block").sortWithinPartitions("ip_clean", "_block", "line_id")
            .mapInArrow(_look_back_in_block(span), "line_id long, _latest long, _recent long"))
    bits = counted.agg(F.max("_pos")).first()[0].bit_length()
    seen = seen.unionByName(_look_back_at_blocks(timed, span, block_bits, bits))
    found = hours.select("line_id", (F.col("_earlier") + 1).alias("_in_hour")).unionByName(seen, allowMissingColumns=True).groupBy("line_id").agg(
        F.max("_in_hour").alias("events_per_ip_hour"), F.max("_latest").alias("_latest"), F.sum("_recent").alias("events_prev_10min"))
    return (counted.join(found, "line_id", "left")
            .withColumns({"count_per_ip": F.col("_pos") + 1, "unique_users_per_ip": F.col("cum__new").cast("long"),
                          "secs_since_prev_event": (F.col("_us") - F.col("_latest")) / F.lit(float(MICROS_PER_SECOND))})
            .drop("_us", "_latest", "_pos", "_new", "cum__new")
            .fillna(0, ["events_per_ip_hour", "secs_since_prev_event", "events_prev_10min"]))

"""Exact positions and running totals in a global order, without hot tasks.

A window ordered over a whole table (or over one dominant group) runs in a
single task.  Here the order is cut into bounded blocks instead: each block
is numbered and totalled on its own, a small table of block totals gives
every block its offset, and the offset is added back.

Blocks must be assigned once and for all, or the totals would not match the
numbering.  Callers either pass a ``bucket`` expression that is monotone in
the order and bounded in size (dense line numbers, uniform hashes), or let the rows be range-partitioned on the full
sort key; that layout is checkpointed to the shared checkpoint folder so
both uses read the same blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.timestamps import whole_units
from logsift.session import ensure_checkpoint_dir, fresh_output_dir

_BLOCK = "_blk"


def _num_blocks(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return blocks
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`materialise`, but in columns, so that later steps read only those that they use.

    Column names have to be unique, whatever their case.
    """
    path = fresh_output_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def range_blocks(df: DataFrame, keys: Sequence[Column], blocks: int | None = None) -> DataFrame:
    """``df`` with a block number from range partitioning on ``keys``, materialised once."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_num_blocks(df, blocks), *keys).withColumn(_BLOCK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str] = (),
    bucket: Column | None = None,
    blocks: int | None = None,
    position_col: str = "_pos",
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the 0-based position of each row in its group, inclusive running sums and maxima.

    ``order_cols`` must order the rows of a group totally (end with a unique
    key).  For every ``c`` in ``sum_cols`` a column ``cum_<c>`` holds the
    sum of ``c`` over the rows of the group up to and including the current
    one; for every ``c`` in ``max_cols``, ``max_<c>`` holds their greatest value, null where there is none.  ``bucket``, if given, must never decrease along the order.
    """
    group_cols = list(group_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    if bucket is None:
        ranged = range_blocks(df, [*[F.col(g) for g in group_cols], *order], blocks)
    else:
        ranged = df.withColumn(_BLOCK, bucket.cast("long"))
    in_block = Window.partitionBy(_BLOCK, *group_cols).orderBy(*order)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_lpos", F.row_number().over(in_block) - 1)
    for c in sum_cols:
        local = local.withColumn(f"_lcum_{c}", F.sum(c).over(upto))
    for c in max_cols:
        local = local.withColumn(f"_lmax_{c}", F.max(c).over(upto))

    block_aggs = [F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs_{c}") for c in sum_cols],
                  *[F.max(c).alias(f"_bm_{c}") for c in max_cols]]
    totals = ranged.groupBy(_BLOCK, *group_cols).agg(*block_aggs)
    before = (Window.partitionBy(*group_cols).orderBy(_BLOCK)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        _BLOCK, *group_cols,
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0)).alias(f"_boff_{c}") for c in sum_cols],
        *[F.max(f"_bm_{c}").over(before).alias(f"_bmax_{c}") for c in max_cols],
    )
    joined = local.join(offsets, [_BLOCK, *group_cols], "inner")
    out = joined.withColumn(position_col, (F.col("_off") + F.col("_lpos")).cast("long"))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_boff_{c}") + F.col(f"_lcum_{c}"))
    for c in max_cols:
        out = out.withColumn(f"max_{c}", F.greatest(f"_bmax_{c}", f"_lmax_{c}"))
    return out.select(*df.columns, position_col, *[f"cum_{c}" for c in sum_cols], *[f"max_{c}" for c in max_cols])


#: Ranges into which :func:`value_at` cuts what is left.
_RANGES = 10_000


def value_at(df: DataFrame, column: str, position: int) -> int:
    """The value at the 0-based ``position`` of a whole-number column in ascending order.

    Nothing is sorted: counts by range of values tell in which range it lies, and that one is cut again.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = -(-(high - low + 1) // _RANGES)
        counts = (df.where(F.col(column).between(low, high)).groupBy(whole_units(F.col(column), width).alias("_range"))
                  .agg(F.count(F.lit(1)).alias("_n")).collect())  # at most one row a range
        for found in sorted(counts):
            if position < found["_n"]:
                break
            position -= found["_n"]
        low, high = max(low, found["_range"] * width), min(high, (found["_range"] + 1) * width - 1)
    return low


def order_statistics(long_values: DataFrame, group_col: str, value_col: str,
                     probabilities: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    ``long_values`` holds one row per value (nulls and NaN already removed).
    Returns one row per group with a column ``q<k>`` per probability, where
    q = v[lo] + (h - lo) * (v[hi] - v[lo]), h = (n - 1) * p.

    Equal values are counted first and then ordered as one row, so a value
    that fills most of a column costs no more than any other.
    """
    counts = (long_values.groupBy(group_col, F.col(value_col).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    steps = running_totals(counts, [group_col], ["_v"], ["_n"])
    sizes = steps.groupBy(group_col).agg(F.sum("_n").alias("_size"))
    end, begin = F.col("cum__n"), F.col("cum__n") - F.col("_n")
    found = []
    for i, p in enumerate(probabilities):
        h = (F.col("_size") - 1) * F.lit(float(p))
        for name, at in ((f"_lo{i}", F.floor(h)), (f"_hi{i}", F.ceil(h))):
            found.append(F.max(F.when((begin <= at) & (at < end), F.col("_v"))).alias(name))
    ends = steps.join(sizes, group_col).groupBy(group_col).agg(F.max("_size").alias("_size"), *found)

    def between(i: int, p: float) -> Column:
        h = (F.col("_size") - 1) * F.lit(float(p))
        return F.col(f"_lo{i}") + (h - F.floor(h)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))

    return ends.select(group_col, *[between(i, p).alias(f"q{i}") for i, p in enumerate(probabilities)])

"""Seeded splits and folds with exact sizes.

Rows are ordered by ``md5("<seed>:<key>")`` (then the key), which depends
only on the seed and the row's key, never on partitioning.  Positions in
that order come from balanced running totals: the first four hex digits of
the hash are a monotone, uniform bucket, so no class (however large) is
numbered in a single task.  Only per-class counts reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.ordering import running_totals, stored


def seeded_hash(seed: int, key: str) -> Column:
    """Hex md5 of ``"<seed>:<key>"``: a uniform, partition-independent order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


#: Hash buckets are numbered from 0 up to this.
_HASH_BUCKETS = 16 ** 4


def _hash_bucket(h: Column) -> Column:
    return F.conv(F.substring(h, 1, 4), 16, 10).cast("long")


def rank_by_hash(df: DataFrame, key: str, seed: int, group_cols=(), position_col: str = "_rank") -> DataFrame:
    """Add the 0-based position of each row in seeded-hash order within its group."""
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    ranked = running_totals(hashed, list(group_cols), ["_h", key], bucket=_hash_bucket(F.col("_h")),
                            position_col=position_col)
    return ranked.drop("_h")


def test_count(n: int, test_size: float) -> int:
    """Rows held out: ``ceil(test_size * n)``."""
    return int(math.ceil(test_size * n))


def random_split(df: DataFrame, key: str, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_size * n)`` rows are 'test', the rest 'train'."""
    n = df.count()
    n_test = test_count(n, test_size)
    ranked = rank_by_hash(df, key, seed)
    return ranked.withColumn("split", F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
                             ).drop("_rank")


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class value; one small aggregate fetched to the driver."""
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_quotas(counts: dict, test_size: float) -> dict:
    """Training rows per class: floor shares, then largest remainders (ties to the smaller label)."""
    n = sum(counts.values())
    n_train = n - test_count(n, test_size)
    base = {c: (n_train * k) // n for c, k in counts.items()}
    rem = {c: (n_train * k) % n for c, k in counts.items()}
    missing = n_train - sum(base.values())
    order = sorted(counts, key=lambda c: (-rem[c], c))
    for c in order[:missing]:
        base[c] += 1
    return base


def _quota_column(label: str, quotas: dict, otherwise: int = 0) -> Column:
    expr = F.lit(otherwise)
    for c, q in quotas.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(expr)
    return expr


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` keeping class shares, with exact per-class training quotas.

    The training rows of a class are the first in hash order.  Counts by hash bucket tell in which bucket the quota ends,
    and only the rows of that bucket are put in order; all others are dealt where they lie.
    """
    rows = stored(df.withColumn("_b", _hash_bucket(seeded_hash(seed, key))))
    quota = _quota_column(label, stratified_quotas(class_counts(rows, label), test_size))
    so_far = Window.partitionBy(label).orderBy("_b")  # at most one row for each of 65,536 buckets
    ends = (rows.where(F.col("_b").isNotNull()).groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_upto", F.sum("_n").over(so_far))
            .where((F.col("_upto") > quota) & (F.col("_upto") - F.col("_n") <= quota))
            .select(label, "_b", (quota - F.col("_upto") + F.col("_n")).alias("_left")).collect())
    end, left = (_quota_column(label, {r[label]: r[c] for r in ends}, none) for c, none in (("_b", _HASH_BUCKETS), ("_left", 0)))
    in_order = Window.partitionBy(label).orderBy(seeded_hash(seed, key), key)
    last = rows.where(F.col("_b") == end).withColumn("_train", F.row_number().over(in_order) <= left)
    dealt = rows.where((F.col("_b") != end) & F.col(label).isNotNull()).withColumn("_train", F.col("_b") < end).unionByName(last)
    return dealt.select(*df.columns, F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test")).alias("split"))


def stratified_kfold(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0..k-1): classes are dealt round-robin in hash order, one after another.

    Within a class fold sizes differ by at most one, and because each class
    starts where the previous one stopped, so do the totals.
    """
    counts = class_counts(df, label)
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running
        running += counts[c]
    ranked = rank_by_hash(df, key, seed, [label])
    return (ranked.withColumn("fold", F.pmod(F.col("_rank") + _quota_column(label, offsets), F.lit(k)).cast("int"))
            .drop("_rank"))

"""Approximate answers with stated error bounds, for logs too large to count exactly.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  relative standard deviation is set well below the allowed error.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``):
  the answer is an actual value whose rank is within ``n / accuracy``.
* Heavy hitters are counted exactly, by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.values import is_missing


def approx_distinct_per_column(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-missing values of every column (NaN counts as missing)."""
    aggs = [F.approx_count_distinct(F.when(~is_missing(df, c), F.col(c)), rsd).alias(f"c{i}")
            for i, c in enumerate(df.columns)]
    stacked = ", ".join(f"'{c}', c{i}" for i, c in enumerate(df.columns))
    return df.agg(*aggs).selectExpr(f"stack({len(df.columns)}, {stacked}) AS (column_name, distinct_estimate)")


def approx_distinct_by(df: DataFrame, key: str, value: str, alias: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``key`` (0 when all are null).

    A sketch of few values is small; one of many has ``2 ** log_size`` bins and an error below one percent.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, log_size))
    return df.groupBy(key).agg(F.coalesce(sketch, F.lit(0)).cast("long").alias(alias))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """One row per probability: an actual value whose rank is within n / accuracy of p * n."""
    v = df.where(~is_missing(df, column)).select(F.col(column).cast("double").alias("v"))
    est = v.agg(F.percentile_approx("v", list(probabilities), accuracy).alias("q"))
    return est.select(F.posexplode("q").alias("i", "estimate")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"), "estimate")


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01) -> DataFrame:
    """Keys that hold at least ``support`` of the rows, with their counts.

    Rows are counted per key before they are moved, so a task sends one row per key.
    """
    counts = df.groupBy(F.col(key).cast("string").alias(key)).agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(support * df.count()))

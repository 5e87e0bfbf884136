"""How unusual each row is among all others, without labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Directions with less than this share of the greatest variance are rounding errors of features that only vary together.
LEAST_VARIANCE = 1e-9


def _sum(terms: Sequence[Column]) -> Column:
    return reduce(add, terms, F.lit(0.0))


def with_distance(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``distance``: the Mahalanobis distance of each row's ``features`` from their mean over all rows.

    Features count in units of their deviation, and features that vary together count once, so neither the unit of a feature nor a copy of
    it changes anything.  Features that never vary take no part; if none varies, all distances are 0.  Missing values are 0.

    ``rows`` is read three times.  Only the features' means, deviations and correlations are fetched.
    """
    values = {f: F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(0.0)), F.lit(0.0)) for f in features}
    ends = (("min", F.min), ("max", F.max), ("mean", F.avg), ("deviation", F.stddev_pop))
    stats = rows.agg(*[end(v).alias(f"{name}_{f}") for f, v in values.items() for name, end in ends]).first().asDict()
    varying = [f for f in features if stats[f"min_{f}"] != stats[f"max_{f}"]]
    if not varying:
        return rows.withColumn("distance", F.lit(0.0))
    z = [(values[f] - F.lit(stats[f"mean_{f}"])) / F.lit(stats[f"deviation_{f}"]) for f in varying]
    pairs = [(i, j) for i in range(len(z)) for j in range(i + 1)]
    products = rows.select(F.array(*z).alias("z")).agg(*[F.avg(F.col("z")[i] * F.col("z")[j]) for i, j in pairs]).first()
    correlation = np.zeros((len(z), len(z)))
    for (i, j), r in zip(pairs, products, strict=True):
        correlation[i, j] = correlation[j, i] = r
    variances, directions = np.linalg.eigh(correlation)
    real = variances > LEAST_VARIANCE * variances[-1]
    parts = [_sum([F.col("_z")[i] * F.lit(float(w)) for i, w in enumerate(direction)])
             for direction in (directions[:, real] / np.sqrt(variances[real])).T]
    return rows.withColumn("_z", F.array(*z)).withColumn("distance", F.sqrt(_sum([p * p for p in parts]))).drop("_z")

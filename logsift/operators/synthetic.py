"""Seeded practice tables of any size.

Every random draw is a hash of (seed, row id, draw name), so a row's values
depend on nothing but the seed and its id: the same table comes out on any
number of partitions or executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, name: str, id_col: str = "id") -> Column:
    """A uniform draw in (0, 1) from the top 53 bits of a 64-bit hash."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(name), F.col(id_col)), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, name: str, id_col: str = "id") -> Column:
    """A standard-normal draw (Box-Muller on two hash uniforms)."""
    u1 = uniform(seed, f"{name}/r", id_col)
    u2 = uniform(seed, f"{name}/a", id_col)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def synthetic_values(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``sample_id, value, category``: value ~ N(0, 1), category uniform on A, B, C."""
    cats = F.array(F.lit("A"), F.lit("B"), F.lit("C"))
    pick = (F.floor(uniform(seed, "category") * F.lit(3.0)) + 1).cast("int")
    return spark.range(n).select(
        F.col("id").alias("sample_id"),
        standard_normal(seed, "value").alias("value"),
        F.element_at(cats, pick).alias("category"))


#: Class centres of the informative features x0, x1, x2.
CLASS_CENTRES = {0: (-1.0, -1.0, -1.0), 1: (1.0, 1.0, 1.0)}


def synthetic_classification(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``point_id, x0..x4, label``: one Gaussian cluster per class in x0..x2; x3, x4 pure noise."""
    label = F.when(uniform(seed, "label") < F.lit(0.5), F.lit(0)).otherwise(F.lit(1))
    rows = spark.range(n).withColumn("label", label.cast("int"))
    cols = [F.col("id").alias("point_id")]
    for j in range(3):
        centre = F.when(F.col("label") == 0, F.lit(CLASS_CENTRES[0][j])).otherwise(F.lit(CLASS_CENTRES[1][j]))
        cols.append((centre + standard_normal(seed, f"x{j}")).alias(f"x{j}"))
    for j in (3, 4):
        cols.append(standard_normal(seed, f"x{j}").alias(f"x{j}"))
    cols.append(F.col("label"))
    return rows.select(*cols)

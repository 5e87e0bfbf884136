"""Table profiles: shapes, schemas, missing values, frequencies and summaries.

Column-wise statistics are computed on a long ``(column_name, value)``
form, so one aggregate covers every column, and quartiles are exact order
statistics found by a balanced global sort instead of a per-group buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from logsift.functions.values import is_missing
from logsift.operators.ordering import order_statistics, running_totals


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _long_form(df: DataFrame, columns: Sequence[str], cast: str) -> DataFrame:
    """One row per (column, non-missing value), from a single scan; NaN counts as missing."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(~is_missing(df, c), F.col(c).cast(cast)).alias("value"))
        for c in columns])
    return (df.select(F.explode(pairs).alias("_kv"))
            .select("_kv.column_name", "_kv.value").where(F.col("value").isNotNull()))


def _names_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    schema = StructType([StructField("position", LongType()), StructField("column_name", StringType())])
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], schema)


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``rows``, ``columns``."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows",
                      F.lit(len(df.columns)).cast("int").alias("columns"))
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _per_column_counts(df: DataFrame, expr_for, alias: str) -> DataFrame:
    """One aggregate pass, unpivoted to ``position, column_name, <alias>``."""
    aggs = [F.count_if(expr_for(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    stacked = ", ".join(f"{i + 1}, '{c}', c{i}" for i, c in enumerate(df.columns))
    return one.selectExpr(f"stack({len(df.columns)}, {stacked}) as (position, column_name, {alias})")


def schema_profile(df: DataFrame) -> DataFrame:
    """Columns in schema order: position, name, SQL type name, non-missing rows."""
    counts = _per_column_counts(df, lambda c: ~is_missing(df, c), "non_null")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_expr = F.create_map(*[x for name, t in types.items() for x in (F.lit(name), F.lit(t))])
    return counts.select(F.col("position").cast("int").alias("position"), "column_name",
                         type_expr[F.col("column_name")].alias("data_type"),
                         F.col("non_null").cast("long").alias("non_null"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column."""
    counts = _per_column_counts(df, lambda c: is_missing(df, c), "missing")
    return counts.select("column_name", F.col("missing").cast("long").alias("missing"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, each non-null value's row count and its rank.

    Rank 1 is the most frequent value; ties go to the smaller value in
    code-point order.
    """
    counts = (_long_form(df, columns, "string")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    ranked = running_totals(counts, ["column_name"],
                            [F.col("count").desc(), F.col("value").asc()], position_col="_pos")
    return ranked.select("column_name", "value", "count",
                         (F.col("_pos") + 1).cast("int").alias("rank"))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of numeric columns."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    values = _long_form(df, columns, "double")
    basic = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = order_statistics(values, "column_name", "value", [0.25, 0.5, 0.75])
    names = _names_frame(spark, columns)
    out = names.join(basic, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, unique, top (ties to the smaller value) and freq of text columns."""
    columns = list(columns) if columns is not None else string_columns(df)
    spark = df.sparkSession
    counts = (_long_form(df, columns, "string")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    stats = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"))
    names = _names_frame(spark, columns)
    out = names.join(stats, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top",
        F.col("freq").cast("long").alias("freq"))


def group_mean(df: DataFrame, key: str, value: str, alias: str = "mean_value") -> DataFrame:
    """Mean of non-missing ``value`` per non-null raw ``key``."""
    v = F.when(~is_missing(df, value), F.col(value))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(v).alias(alias))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """``bins`` equal-width bins from min to max: bin, lower, upper, count (empty bins too).

    Bin i covers [lo + i*w, lo + (i+1)*w); the last bin also holds the
    maximum; a constant column spans its value plus and minus 0.5.
    """
    spark = df.sparkSession
    vals = df.where(~is_missing(df, column)).select(F.col(column).cast("double").alias("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if stats["lo"] is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    raw = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int")
    guess = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    def lower_of(b):
        return F.lit(lo) + b.cast("double") * F.lit(width)
    fixed = (F.when(F.col("v") < lower_of(guess), guess - 1)
              .when((F.col("v") >= lower_of(guess + 1)) & (guess < bins - 1), guess + 1)
              .otherwise(guess))
    counts = vals.groupBy(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    return (edges.join(counts, "bin", "left")
            .select("bin", lower_of(F.col("bin")).alias("lower"),
                    F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(lower_of(F.col("bin") + 1)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def summary_table(describe_num: DataFrame, describe_cat: DataFrame) -> DataFrame:
    """Numeric and text summaries as one table with a column per statistic."""
    return describe_cat.unionByName(describe_num, allowMissingColumns=True)



"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.session import fresh_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder and return a table that reads it back.

    Later reads cost no recomputation, and a lost executor loses none of it.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

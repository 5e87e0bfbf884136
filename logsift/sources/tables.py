"""Parquet log tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read the parquet table ``name`` from the folder ``tables_dir``.

    Parsing log text is CPU-bound, and a small table stored as one large
    row group scans as a single task.  With ``spread``, a scan of one split
    is dealt round-robin over the session's parallelism, which moves at most
    one split's bytes; every other table is left exactly as scanned.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if spread:
        if df.rdd.getNumPartitions() == 1:
            df = df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The parquet table at ``path``, or a table without rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

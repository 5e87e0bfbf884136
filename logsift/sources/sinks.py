"""Writers for reports and documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logsift.sources.tables import read_or_empty


def append_new(rows: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the rows whose ``key`` the parquet table at ``path`` does not hold yet, and return the whole table.

    With ``partition_by``, rows are first brought together by these columns, large groups in several files.
    """
    spark = rows.sparkSession
    fresh = rows.join(read_or_empty(spark, path, rows.schema).select(*key), list(key), "left_anti")
    if partition_by:
        fresh = fresh.hint("rebalance", *partition_by)
    fresh.write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, doubled quotes and values written exactly (no trimming)."""
    (df.write.mode("overwrite")
       .option("header", True).option("escape", '"').option("quote", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """One JSON document per row, in a single file."""
    df.coalesce(1).write.mode("overwrite").json(path)

"""Row filters, missing-value removal and duplicate removal.

Duplicates are found with one aggregate over the compared fields that keeps
the smallest row key: partial aggregation collapses a group of copies on
the map side, so even a group holding a large share of the rows costs one
row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.values import is_missing

#: Columns of the collector log that describe delivery, not the event.
DELIVERY_COLUMNS = ("line_id", "received_at")


def log_fields(df: DataFrame, exclude: Sequence[str] = DELIVERY_COLUMNS) -> list[str]:
    """Columns compared when deciding whether two lines are the same event."""
    return [c for c in df.columns if c not in exclude]


def any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | is_missing(df, c)
    return cond


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any of ``columns`` (default: all) is null or NaN; empty text stays."""
    cols = list(columns) if columns is not None else df.columns
    return df.where(~any_missing(df, cols))


def drop_duplicates(df: DataFrame, fields: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Keep, of each group of rows equal in ``fields``, the row first in ``order_cols``.

    Nulls equal nulls and NaN equals NaN; text compares exactly.  Every
    column of the kept row is returned unchanged.
    """
    order_cols = list(order_cols)
    if len(order_cols) == 1:
        # Fields come back as group keys; what is left is small enough for hash aggregation.
        first = order_cols[0]
        rest = [c for c in df.columns if c not in fields and c != first]
        kept = df.groupBy(*fields).agg(F.min(first).alias(first), *[F.min_by(c, first).alias(c) for c in rest])
        return kept.select(*df.columns)
    rest = [c for c in df.columns if c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}") for c in rest])
    kept = df.groupBy(*fields).agg(F.min(packed).alias("_first"))
    return kept.select([
        F.col(f"_first.{c}").alias(c) if c in order_cols else F.col(f"_first._v_{c}").alias(c)
        for c in df.columns
    ])


def duplicate_count(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row: all rows, groups of equal ``fields`` and rows beyond each group's first."""
    groups = df.groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("groups"),
    ).withColumn("duplicates", F.col("rows") - F.col("groups"))


def clean_log(df: DataFrame, fields: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``fields``, then duplicates, keeping the first row."""
    return drop_duplicates(drop_null_rows(df, fields), fields, order_cols)


def rows_equal(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given values exactly (case-sensitive; null never matches)."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def head_rows(df: DataFrame, n: int = 5, order_col: str = "line_id") -> DataFrame:
    """The ``n`` rows first in ``order_col``, with their 1-based ``position``.

    The limit is a top-n (a bounded sort per task), and the window then
    numbers at most ``n`` rows.
    """
    top = df.orderBy(order_col).limit(n)
    return top.select(F.row_number().over(Window.orderBy(order_col)).cast("int").alias("position"),
                      *df.columns)

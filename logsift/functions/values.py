"""Missing values and schema checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns an operator needs."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"missing required columns: {', '.join(missing)}")


def require_columns(df: DataFrame, needed: Iterable[str]) -> None:
    """Fail, listing the missing names in sorted order, before any plan is built.

    Checking ``df.columns`` matters for ``user``: an unresolved ``user``
    column would otherwise bind to the SQL function ``current_user()``.
    """
    missing = sorted(set(needed) - set(df.columns))
    if missing:
        raise MissingColumnsError(missing)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating column."""
    col = F.col(name)
    if is_floating(df, name):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating column."""
    return df.select([
        (F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
         if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name))
        for f in df.schema.fields
    ])


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace null and NaN by ``value`` in every numeric column, keeping types."""
    return df.select([
        (F.when(is_missing(df, f.name), F.lit(value)).otherwise(F.col(f.name))
         .cast(f.dataType).alias(f.name)
         if isinstance(f.dataType, NumericType) else F.col(f.name))
        for f in df.schema.fields
    ])

"""Shape records and report outputs shared by the jobs."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("logsift")


class ShapeRecorder:
    """Row and column counts of named tables, saved as a small JSON document.

    Counts are taken on tables that are cheap to count: an input scan (a
    parquet row count comes from file footers) or an output read back after
    it was written.
    """

    def __init__(self):
        self._shapes: dict[str, dict[str, int]] = {}

    def record(self, name: str, df: DataFrame) -> DataFrame:
        self._shapes[name] = {"rows": int(df.count()), "columns": len(df.columns)}
        return df

    def shapes(self) -> dict[str, dict[str, int]]:
        return dict(self._shapes)

    def save(self, spark: SparkSession, path: str) -> dict:
        shapes = self.shapes()
        log.info("shapes: %s", shapes)
        spark.createDataFrame([(json.dumps(shapes, sort_keys=True),)], "shapes string") \
            .coalesce(1).write.mode("overwrite").text(path)
        return shapes


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an earlier run there) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Exact positions and running totals when one group holds almost every row."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logsift.operators import ordering
from logsift.operators.ordering import order_statistics, running_totals


@pytest.fixture(scope="module")
def skewed(spark):
    # 20,000 rows: group 'hot' holds 19,990 of them, with repeated values.
    return (spark.range(20_000)
            .withColumn("g", F.when(F.col("id") % 2000 == 0, F.lit("cold")).otherwise(F.lit("hot")))
            .withColumn("v", (F.col("id") * 7919 % 1000).cast("double"))
            .withColumn("w", (F.col("id") % 5).cast("long")))


def _expected(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["g", "v", "id"]).copy()
    pdf["pos"] = pdf.groupby("g").cumcount()
    pdf["cum"] = pdf.groupby("g")["w"].cumsum()
    return pdf.set_index("id")


@pytest.mark.parametrize("bucket", [None, "floor(v / 40)"])
def test_running_totals_with_a_hot_group(spark, skewed, bucket):
    bucket = bucket and F.expr(bucket)
    got = running_totals(skewed, ["g"], ["v", "id"], ["w"], bucket=bucket, blocks=16).toPandas().set_index("id")
    exp = _expected(skewed.toPandas())
    assert (got.loc[exp.index, "_pos"] == exp["pos"]).all()
    assert (got.loc[exp.index, "cum_w"] == exp["cum"]).all()
    assert list(got.columns) == ["g", "v", "w", "_pos", "cum_w"]


def test_descending_order_without_groups(spark, skewed):
    got = running_totals(skewed, [], [F.col("v").desc(), F.col("id").asc()], ["w"]).toPandas()
    pdf = skewed.toPandas().sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    pdf["cum"] = pdf["w"].cumsum()
    merged = got.merge(pdf[["id", "cum"]], on="id")
    assert (merged["cum_w"] == merged["cum"]).all()
    assert sorted(got["_pos"]) == list(range(20_000))


def test_order_statistics_match_pandas(spark, skewed):
    long = skewed.select(F.col("g").alias("column_name"), F.col("v").alias("value"))
    got = {r.column_name: r for r in order_statistics(long, "column_name", "value", [0.25, 0.5, 0.75]).collect()}
    pdf = skewed.toPandas()
    for g, part in pdf.groupby("g"):
        q = part["v"].quantile([0.25, 0.5, 0.75], interpolation="linear").tolist()
        assert [got[g].q0, got[g].q1, got[g].q2] == pytest.approx(q)


@pytest.mark.parametrize("ranges", [10_000, 3])
def test_value_at_a_position_is_found_by_counting(spark, monkeypatch, ranges):
    monkeypatch.setattr(ordering, "_RANGES", ranges)
    values = [-70_000_000_000, -5, -5, 0, 1, 7, 7, 7, 12_345, 90_000_000_000]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "v long")
    assert [ordering.value_at(df, "v", i) for i in range(len(values))] == values

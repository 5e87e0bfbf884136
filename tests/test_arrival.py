"""Features known on arrival, the detector trained on them, and distances without labels."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.operators import arrival
from logsift.operators.anomalies import with_distance
from logsift.operators.arrival import arrival_features
from logsift.plans import features
from logsift.sqlref import load_sql
from tests.compare import same_as_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_bits", [16, 4])
def test_arrival_features_match_sql(spark, data_root, folder, block_bits):
    tables = str(data_root / folder)
    got = arrival_features(spark.read.parquet(f"{tables}/auth_events.parquet"), block_bits=block_bits)
    same_as_sql(got, tables, load_sql("logsift.plans", "arrival_features"), ["line_id"])


def test_late_lines_count_from_their_arrival_on(spark):
    # Made-up lines of one address, the third of them late and the last without a readable time.
    rows = [(1, "2024-05-01T10:00:00", "a"), (2, "2024-05-01T10:08:00", None), (3, "2024-05-01T10:05:00", "b"), (4, "soon", "a")]
    logs = spark.createDataFrame([(*r, "10.0.0.1") for r in rows], "line_id long, timestamp string, user string, ip string")
    got = [(r.count_per_ip, r.unique_users_per_ip, r.events_per_ip_hour, r.secs_since_prev_event, r.events_prev_10min)
           for r in arrival_features(logs).orderBy("line_id").collect()]
    assert got == [(1, 1, 1, 0, 0), (2, 1, 2, 480, 1), (3, 2, 3, 300, 1), (4, 2, 0, 0, 0)]
    assert arrival_features(logs.limit(0)).count() == 0


def test_addresses_with_few_lines_need_no_running_totals(spark, sf0001, monkeypatch):
    monkeypatch.setattr(arrival, "running_totals", None)
    assert features.arrival_features(spark, sf0001).count() == 2652
    with pytest.raises(TypeError):
        arrival_features(spark.read.parquet(f"{sf0001}/auth_events.parquet"), block_bits=4)


def test_other_columns_are_kept(spark, sf0001):
    logs = spark.read.parquet(f"{sf0001}/auth_events.parquet")
    for bits in (18, 4):
        kept = arrival_features(logs, block_bits=bits, keep=["label", "source"])
        assert kept.columns == ["line_id", "label", "source", *arrival.ARRIVAL_COLUMNS]
        assert sorted(kept.select("line_id", "label", "source").collect()) == sorted(logs.select("line_id", "label", "source").collect())


def test_last_line_of_an_address_knows_its_totals(spark, sf0001):
    known = features.arrival_features(spark, sf0001)
    last = known.groupBy("ip_clean").agg(F.max_by(F.struct("count_per_ip", "unique_users_per_ip"), "line_id").alias("t"))
    totals = features.ip_aggregates(spark, sf0001).select("ip_clean", "count_per_ip", "unique_users_per_ip").distinct()
    assert sorted((r.ip_clean, *r.t) for r in last.collect()) == sorted(map(tuple, totals.collect()))


def _distances(x: np.ndarray) -> np.ndarray:
    x = x[:, x.min(0) != x.max(0)]
    z = (x - x.mean(0)) / x.std(0)
    return np.sqrt(np.einsum("ni,ij,nj->n", z, np.linalg.pinv(z.T @ z / len(z), rcond=1e-9, hermitian=True), z))


def test_copies_and_units_of_features_change_nothing(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (2.0, 1.0), (4.0, 2.0), (None, 2.0)], "a double, b double").select(
        "*", (F.col("a") * 60 + 7).alias("minutes"), F.lit(3).alias("same")).fillna(7.0, ["minutes"])
    plain = [r.distance for r in with_distance(rows, ["a", "b"]).collect()]
    assert [r.distance for r in with_distance(rows, ["a", "b", "minutes", "same"]).collect()] == pytest.approx(plain)
    assert sum(d * d for d in plain) / len(plain) == pytest.approx(2)
    assert {r.distance for r in with_distance(rows, ["same"]).collect()} == {0.0}
    assert with_distance(rows.limit(0), ["a"]).count() == 0

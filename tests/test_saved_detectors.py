"""Saved detectors, weekly tests, alerts, ingestion and suspicious logins."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from logsift.operators.login_failures import logins_after_failures
from logsift.operators.ordering import order_statistics
from logsift.plans import log_files


def test_ingested_files_are_added_once(spark, sf0001, tmp_path):
    scanned = log_files.csv_scan(spark, sf0001).count()
    first = log_files.ingest_log_files(spark, sf0001, out_dir=str(tmp_path))
    rows = first.count()
    held = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert rows and held and rows + held == scanned
    assert first.where("date != cast(timestamp_parsed as date)").isEmpty()
    assert log_files.ingest_log_files(spark, sf0001, out_dir=str(tmp_path)).count() == rows
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == held


def test_alerts_come_from_flagged_records(spark, sf0001, tmp_path):
    got = log_files.log_file_alerts(spark, sf0001, out_dir=str(tmp_path)).collect()
    scored = spark.read.parquet(f"{tmp_path}/scored").toPandas()
    assert {r.ip_clean for r in got} == set(scored[scored.prediction == 1].ip_clean)
    for r in got:
        own = scored[scored.ip_clean == r.ip_clean]
        assert (r.records, r.flagged, r.max_score) == (len(own), own.prediction.sum(), own.score.max())
        assert r.max_score >= 0.5


def test_logins_after_failures_at_the_edges(spark):
    # Made-up log-ins: seconds past a slice border, by one address.
    rows = [(1, "a", "login_failed", 0), (2, "b", "login_failed", 599), (3, None, "login_failed", 599), (4, "a", "login_success", 600),
            (5, "b", "login_success", 601), (6, None, "login_success", 601), (7, "c", "login_success", 1200), (9, "d", "login_failed", 2000),
            (8, "d", "login_success", 2000), (10, "d", "login_success", 2000)]
    lines = spark.createDataFrame(rows, "line_id long, user string, event string, s long").select(
        "*", F.lit("x").alias("ip_clean"), F.timestamp_seconds("s").alias("timestamp_parsed"))
    got = {r.line_id: (r.failures, r.failed_users, r.own_failures) for r in logins_after_failures(lines).collect()}
    assert got == {4: (3, 2, 1), 5: (2, 1, 1), 6: (2, 1, 0), 10: (1, 1, 1)}


def test_quartiles_with_a_dominant_value(spark):
    values = [5.0] * 95 + [1.0, 2.0, 7.0, 8.0, 9.0]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", v) for v in (1.0, 2.0, 4.0, 8.0)], "g string, v double")
    got = {r.g: tuple(r)[1:] for r in order_statistics(rows, "g", "v", [0.0, 0.25, 0.5, 0.97, 1.0]).collect()}
    assert got["a"] == pytest.approx((1.0, 5.0, 5.0, 5.06, 9.0))
    assert got["b"] == pytest.approx((1.0, 1.75, 3.0, 7.64, 8.0))

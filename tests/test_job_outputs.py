"""What jobs write, and how good the models are that they fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.operators.features import address_time_features, feature_table
from logsift.plans import detection, features, log_files, reports


def test_event_counts_are_written_in_key_order(spark, sf0001, tmp_path):
    table = log_files.event_count_report(spark, sf0001, out_dir=str(tmp_path)).collect()
    parts = sorted((tmp_path / "event_summary").glob("part-*.csv"))
    frames = [spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema("event string, count long")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(p)).collect() for p in parts]
    written = [(r.event or "", r["count"]) for rows in frames for r in rows]
    assert written == [(r.event or "", r["count"]) for r in table]
    assert [r.event for r in table if r.event is not None] == sorted(r.event for r in table if r.event is not None)


def test_sorted_feature_table(spark, sf0001, tmp_path):
    got = features.feature_table(spark, sf0001, out_dir=str(tmp_path / "t"), sort_output=True)
    files = sorted((tmp_path / "t").glob("part-*"))
    rows = [r for f in files for r in spark.read.parquet(str(f)).select("ip_clean", "timestamp_parsed", "line_id").collect()]
    keys = [(r.ip_clean, r.timestamp_parsed is None, r.timestamp_parsed and r.timestamp_parsed.timestamp(), r.line_id) for r in rows]
    assert len(keys) == got.count() and keys == sorted(keys)


def test_plain_model_is_accurate(spark, sf001):
    assert detection.logreg_plain(spark, sf001).first().accuracy >= 0.90


def test_scores_of_a_given_model(spark, sf0001, tmp_path, monkeypatch):
    made = detection.score_with_model(spark, sf0001)
    monkeypatch.setattr(detection, "fresh_output_dir", lambda *_: str(tmp_path / "detector"))
    detection.score_with_model(spark, sf0001)
    monkeypatch.setattr(detection, "fit_detector", None)
    again = detection.score_with_model(spark, sf0001, model_dir=str(tmp_path / "detector"))
    both = made.alias("a").join(again.alias("b"), "line_id").agg(F.count("*"), F.max(F.abs(F.col("a.score") - F.col("b.score")))).first()
    assert both[0] == made.count() and both[1] == pytest.approx(0, abs=1e-9)


def test_full_run_from_files_to_metrics(spark, sf0001, tmp_path):
    row = detection.full_detection_run(spark, sf0001, out_dir=str(tmp_path)).first()
    n = spark.read.parquet(f"{tmp_path}/features/features").count()
    assert row.n_train + row.n_test == n and row.n_test == -(-n // 4)
    assert sum(map(sum, row.confusion_matrix_test)) == row.n_test
    assert 0.5 < row.cv_roc_auc_train <= 1
    assert (tmp_path / "run" / "model").exists() and (tmp_path / "run" / "metrics").exists()


def test_without_users_every_address_has_one(spark):
    rows = [(1, "2025-10-03 08:00:00", "10.0.0.1"), (2, None, "10.0.0.1"), (3, "2025-10-03 09:00:00", None)]
    got = address_time_features(spark.createDataFrame(rows, "line_id long, timestamp string, ip string"))
    assert "user" not in got.columns
    assert {r.unique_users_per_ip for r in got.collect()} == {1}


def test_sample_report_is_written_in_order_with_its_first_rows(spark, data_root, tmp_path):
    reports.sample_summary_report(spark, str(data_root / "odd"), out_dir=str(tmp_path))
    lines = [line for part in sorted((tmp_path / "summary_csv").glob("part-*.csv")) for line in part.read_text().splitlines()[1:]]
    assert [line.split(",")[1] for line in lines[:12]] == ["count", "count", "mean", "std", "min", "25%", "50%", "75%", "max", "unique", "top", "freq"]
    categories = [line.split(",")[1] for line in lines[12:]]
    assert categories == sorted(categories) and all(line.startswith("mean_per_category,") for line in lines[12:])
    first = spark.read.option("header", True).csv(f"{tmp_path}/first_rows").toPandas()
    smallest = spark.read.parquet(str(data_root / "odd" / "value_samples.parquet")).orderBy("sample_id").limit(5).toPandas()
    assert sorted(first.sample_id.astype(int)) == smallest.sample_id.tolist() and set(first.position) == set("12345")

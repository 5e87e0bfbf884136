"""Writers read back exactly: CSV reports, the metrics document and the saved detector."""

import json

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from logsift.operators import synthetic as syn
from logsift.operators.baseline import METRICS_SCHEMA, metrics_frame, train_baseline
from logsift.sources.sinks import write_csv


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, tmp_path):
    rows = [("plain", 1), ('say "hi"', 2), ("a, b", 3), ("  padded  ", 4), ("line\nbreak", 5), (None, 6)]
    df = spark.createDataFrame(rows, "event string, count long")
    out = str(tmp_path / "report")
    write_csv(df.coalesce(1), out)
    back = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema("event string, count long").csv(out))
    assert sorted(back.collect(), key=lambda r: r["count"]) == sorted(df.collect(), key=lambda r: r["count"])
    text = "".join(open(p).read() for p in sorted((tmp_path / "report").glob("part-*")))
    assert text.startswith("event,count\n") and '"say ""hi"""' in text


def test_baseline_writes_model_and_metrics(spark, tmp_path):
    pts = syn.synthetic_classification(spark, 800, seed=9).withColumn(
        "label", F.when(F.col("point_id") % 4 == 0, F.col("label")).otherwise(F.lit(0)))
    rows = pts.select("point_id", "label", F.col("x0").alias("count_per_ip"), F.col("x1").alias("hour"),
                      F.col("x3").alias("weekday"))
    out = str(tmp_path / "run")
    model, metrics = train_baseline(rows, ["point_id"], "label", seed=42, cv=3, out_dir=out)
    assert metrics["features_used"] == ["count_per_ip", "hour", "weekday"]
    assert metrics["n_train"] + metrics["n_test"] == 800 and metrics["n_test"] == 200
    cm = metrics["confusion_matrix_test"]
    assert sum(map(sum, cm)) == 200
    assert metrics["class_balance_test"]["positives"] == cm[1][0] + cm[1][1]
    doc = json.loads("".join(r.value for r in spark.read.text(f"{out}/metrics", wholetext=True).collect()))
    assert doc == json.loads(json.dumps(metrics))
    loaded = PipelineModel.load(f"{out}/model")
    assert loaded.transform(rows).count() == 800
    frame = metrics_frame(spark, metrics)
    assert frame.schema == METRICS_SCHEMA and frame.count() == 1
    assert frame.first()["classification_report_test"]["accuracy"] == metrics["classification_report_test"]["accuracy"]

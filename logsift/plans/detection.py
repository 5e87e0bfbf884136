"""Splits, metrics, model fitting and scoring jobs."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.labels import proxy_label
from logsift.operators import features as feat
from logsift.operators import metrics as mt
from logsift.operators import sampling as smp
from logsift.operators import synthetic as syn
from logsift.operators.baseline import (
    KEY,
    METRICS_SCHEMA,
    metrics_frame,
    out_of_fold_scores as oof_scores,
    train_baseline,
    with_row_key,
)
from logsift.operators.training import (
    BASELINE_FEATURES,
    PROXY_LABEL,
    fit_detector,
    model_terms,
    pick_numeric_features,
    score,
)
from logsift.operators.ordering import stored
from logsift.plans.recording import write_parquet
from logsift.session import fresh_output_dir
from logsift.sources.tables import read_table

log = logging.getLogger(__name__)

SWEEP_SEEDS = (42, 1337)
POINT_FEATURES = ["x0", "x1", "x2", "x3", "x4"]


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "auth_events")


def _points(spark, tables_dir):
    return read_table(spark, tables_dir, "labeled_points")


# -- splits ---------------------------------------------------------------------

def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 25% hold-out of the classification sample (exact size)."""
    return smp.random_split(_points(spark, tables_dir).select("point_id"), "point_id", 0.25, 42)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 25% hold-out of the labelled log keeping class shares."""
    return smp.stratified_split(_log(spark, tables_dir).select("line_id", "label"), "line_id", "label", 0.25, 42)


def stratified_kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seeded folds of the labelled log, class shares kept."""
    return smp.stratified_kfold(_log(spark, tables_dir).select("line_id", "label"), "line_id", "label", 5, 42)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and class of the stratified hold-out."""
    split = stratified_split(spark, tables_dir)
    return split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


# -- practice tables ---------------------------------------------------------------

def synthetic_values(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 0) -> DataFrame:
    """A clean stand-in for the value sample; n defaults to its row count."""
    n = n if n is not None else read_table(spark, tables_dir, "value_samples").count()
    return syn.synthetic_values(spark, n, seed)


def synthetic_classification(spark: SparkSession, tables_dir: str, n: int | None = None,
                             seed: int = 0) -> DataFrame:
    """A stand-in for the classification sample; n defaults to its row count."""
    n = n if n is not None else _points(spark, tables_dir).count()
    return syn.synthetic_classification(spark, n, seed)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """x0..x4 standardised by mean and population deviation (deviation 0 taken as 1)."""
    points = _points(spark, tables_dir)
    aggs = []
    for f in POINT_FEATURES:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    stats = points.agg(*aggs).first()
    cols = [F.col("point_id")]
    for j, f in enumerate(POINT_FEATURES):
        m = stats[f"m_{f}"] or 0.0
        s = stats[f"s_{f}"] or 0.0
        cols.append(((F.col(f) - F.lit(m)) / F.lit(s if s > 0 else 1.0)).alias(f"z{j}"))
    return points.select(*cols, "label")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weight n / (k * n_c) of every label value."""
    counts = _log(spark, tables_dir).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()  # the table has one row per class
    return counts.select("label", "rows", (F.sum("rows").over(everything).cast("double")
                                           / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))


# -- proxy label against the verdict --------------------------------------------------

def _proxy_vs_verdict(spark, tables_dir):
    return _log(spark, tables_dir).select("label", proxy_label(F.col("event")).alias("label_proxy"))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the proxy label equals the analyst verdict."""
    return mt.accuracy(_proxy_vs_verdict(spark, tables_dir), "label", "label_proxy")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the proxy label against the verdict."""
    return mt.confusion(_proxy_vs_verdict(spark, tables_dir), "label", "label_proxy")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the proxy label against the verdict."""
    return mt.classification_report(confusion_matrix(spark, tables_dir))


# -- the burst count as a score ----------------------------------------------------

def _burst_scores(spark, tables_dir):
    rows = feat.address_time_features(_log(spark, tables_dir))
    return rows.select("label", F.coalesce(F.col("events_prev_10min"), F.lit(0)).cast("double").alias("score"))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of the ten-minute burst count for analyst-confirmed lines."""
    return mt.roc_auc(_burst_scores(spark, tables_dir), "label", "score")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision of the burst count for analyst-confirmed lines."""
    return mt.average_precision(_burst_scores(spark, tables_dir), "label", "score")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ROC point of the burst count."""
    return mt.roc_curve(_burst_scores(spark, tables_dir), "label", "score")


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every precision-recall point of the burst count."""
    return mt.pr_curve(_burst_scores(spark, tables_dir), "label", "score")


# -- models ----------------------------------------------------------------------

def logreg_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain L2 logistic regression on the classification sample, 25% random hold-out."""
    points = _points(spark, tables_dir)
    split = smp.random_split(points, "point_id", 0.25, 42)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = fit_detector(train, POINT_FEATURES, "label", balanced=False, scale=False)
    scored = score(model, test, strict=True)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                     F.count(F.lit(1)).alias("n_test"))
    n_train = train.count()
    return acc.select(F.lit(n_train).cast("long").alias("n_train"), F.col("n_test").cast("long"), "accuracy")


def _feature_rows(spark, tables_dir, columns=None):
    """The feature table, computed once into the checkpoint folder (fits read it many times)."""
    rows = feat.feature_table(_log(spark, tables_dir))
    if columns is not None:
        rows = rows.select(*columns)
    return stored(rows)


def logreg_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the balanced, standardised detector fitted on all labelled rows."""
    rows = _feature_rows(spark, tables_dir, ["line_id", "label", *BASELINE_FEATURES])
    features = pick_numeric_features(rows, BASELINE_FEATURES)
    model = fit_detector(rows, features, "label")
    return spark.createDataFrame(model_terms(model, features), "position int, term string, coefficient double")


def out_of_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated scores of the training rows of the stratified hold-out."""
    rows = with_row_key(_feature_rows(spark, tables_dir, ["line_id", "label", *BASELINE_FEATURES]), ["line_id"])
    features = pick_numeric_features(rows, BASELINE_FEATURES)
    data = rows.select("line_id", KEY, "label", *features)
    split = smp.stratified_split(data, KEY, "label", 0.25, 42)
    train = split.where(F.col("split") == "train").drop("split")
    scored = oof_scores(train, features, "label", 5, 42)
    return scored.select("line_id", "fold", "label", "score")


def score_with_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every log line with a saved detector (trained here when no model is given)."""
    rows = _feature_rows(spark, tables_dir, ["line_id", "label", *BASELINE_FEATURES])
    if model_dir is None:
        model_dir = fresh_output_dir(spark, "detector")
        features = pick_numeric_features(rows, BASELINE_FEATURES)
        keyed = with_row_key(rows, ["line_id"])
        split = smp.stratified_split(keyed.select(KEY, "label", *features), KEY, "label", 0.25, 42)
        fit_detector(split.where(F.col("split") == "train"), features, "label").write().overwrite().save(model_dir)
    model = PipelineModel.load(model_dir)
    return score(model, rows).select("line_id", "score", "prediction")


# -- whole runs --------------------------------------------------------------------

def _used_to_train(rows: DataFrame, label_col: str) -> DataFrame:
    """The columns of the feature table that a baseline run reads."""
    used = {"line_id", "event", PROXY_LABEL, label_col, *BASELINE_FEATURES}
    return rows.select(*[c for c in rows.columns if c in used])


def baseline_run(spark: SparkSession, tables_dir: str, label_col: str = "label", seed: int = 42,
                 out_dir: str | None = None) -> DataFrame:
    """One labelled baseline run as one row: the label used, sizes, test and cross-validated metrics, classification report.

    The detector and the metrics document are written to ``out_dir``, a new folder by default.
    """
    target = out_dir or fresh_output_dir(spark, "baseline")
    rows = feat.feature_table(_log(spark, tables_dir))
    rows = stored(_used_to_train(rows, label_col))
    _, m = train_baseline(rows, ["line_id"], label_col, seed=seed, out_dir=target)
    report = [(name, None, None, r, m["n_test"]) if name == "accuracy" else
              (name, r["precision"], r["recall"], r["f1-score"], int(r["support"]))
              for name, r in m["classification_report_test"].items()]
    balance = m["class_balance_test"]
    return spark.createDataFrame(
        [(m["label_used"], m["features_used"], m["n_train"], m["n_test"], (balance["negatives"], balance["positives"]),
          m["roc_auc_test"], m["pr_auc_test"], report, m["confusion_matrix_test"], m["cv_roc_auc_train"],
          m["cv_pr_auc_train"])],
        "label_used string, features_used array<string>, n_train bigint, n_test bigint, "
        "class_balance_test struct<negatives:bigint,positives:bigint>, roc_auc_test double, pr_auc_test double, "
        "classification_report_test array<struct<row_label:string,precision:double,recall:double,f1_score:double,"
        "support:bigint>>, confusion_matrix_test array<array<bigint>>, cv_roc_auc_train double, cv_pr_auc_train double")


def seed_sweep(spark: SparkSession, tables_dir: str, seeds=SWEEP_SEEDS, cv: int = 5,
               out_dir: str | None = None) -> DataFrame:
    """The labelled baseline once per seed; features are computed once and reused."""
    target = out_dir or fresh_output_dir(spark, "seed_sweep")
    rows = write_parquet(_used_to_train(feat.feature_table(_log(spark, tables_dir)), "label"), f"{target}/features")
    results = []
    for seed in seeds:
        try:
            _, metrics = train_baseline(rows, ["line_id"], "label", seed=seed, cv=cv,
                                        out_dir=f"{target}/seed={seed}")
            results.append((seed, "ok", metrics))
        except Exception:  # a failed seed must not stop the others
            log.exception("seed %s failed", seed)
            results.append((seed, "failed", None))
    docs = []
    for seed, status, m in results:
        if m is None:
            docs.append((seed, status, None, None, None, None, None, None, None, None))
        else:
            docs.append((seed, status, m["n_train"], m["n_test"],
                         (m["class_balance_test"]["negatives"], m["class_balance_test"]["positives"]),
                         m["roc_auc_test"], m["pr_auc_test"], m["confusion_matrix_test"],
                         m["cv_roc_auc_train"], m["cv_pr_auc_train"]))
    schema = ("seed int, status string, n_train bigint, n_test bigint, "
              "class_balance_test struct<negatives:bigint,positives:bigint>, roc_auc_test double, "
              "pr_auc_test double, confusion_matrix_test array<array<bigint>>, cv_roc_auc_train double, "
              "cv_pr_auc_train double")
    return spark.createDataFrame(docs, schema)


def full_detection_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw CSV files to cleaned log, features, proxy-labelled baseline and metrics document."""
    from logsift.plans.log_files import log_files_to_features
    target = out_dir or fresh_output_dir(spark, "full_detection_run")
    rows = log_files_to_features(spark, tables_dir, out_dir=f"{target}/features", write_files=True)
    _, metrics = train_baseline(rows, ["file_name", "record_no"], None, seed=42, cv=5, out_dir=f"{target}/run")
    keep = [f.name for f in METRICS_SCHEMA.fields if f.name != "classification_report_test"]
    return metrics_frame(spark, metrics).select(*keep)



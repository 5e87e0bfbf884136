"""The labelled baseline: split, cross-validate, fit, evaluate and save a detector."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from logsift.operators import metrics as mt
from logsift.operators.ordering import stored
from logsift.operators.sampling import stratified_kfold, stratified_split
from logsift.operators.training import fit_detectors, pick_numeric_features, score, score_left_out, training_label

log = logging.getLogger(__name__)

KEY = "_row_key"

_REPORT = StructType([StructField(n, DoubleType()) for n in ("precision", "recall", "f1-score", "support")])

#: Schema of the metrics document of one baseline run.
METRICS_SCHEMA = StructType([
    StructField("features_used", ArrayType(StringType())),
    StructField("n_train", LongType()),
    StructField("n_test", LongType()),
    StructField("class_balance_test", StructType([StructField("negatives", LongType()),
                                                  StructField("positives", LongType())])),
    StructField("roc_auc_test", DoubleType()),
    StructField("pr_auc_test", DoubleType()),
    StructField("classification_report_test", StructType([
        StructField("0", _REPORT), StructField("1", _REPORT), StructField("accuracy", DoubleType()),
        StructField("macro avg", _REPORT), StructField("weighted avg", _REPORT)])),
    StructField("confusion_matrix_test", ArrayType(ArrayType(LongType()))),
    StructField("cv_roc_auc_train", DoubleType()),
    StructField("cv_pr_auc_train", DoubleType()),
])


def with_row_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """A single text key from the row-order columns, for seeded hashing."""
    key_cols = list(key_cols)
    if len(key_cols) == 1:
        return df.withColumn(KEY, F.col(key_cols[0]).cast("string"))
    return df.withColumn(KEY, F.concat_ws("\u0001", *[F.col(c).cast("string") for c in key_cols]))


def _cross_validated(train: DataFrame, features: Sequence[str], label: str, k: int, seed: int,
                     whole: bool) -> tuple[DataFrame, PipelineModel | None]:
    """:func:`out_of_fold_scores` and, with ``whole``, the detector fitted on all of ``train`` in the same passes."""
    folded = stored(stratified_kfold(train, KEY, label, k, seed))
    models = fit_detectors(folded, features, label, "fold", [*range(k), *([-1] if whole else [])])
    scored = stored(score_left_out(models[:k], folded, "fold").drop(*features))
    return scored, models[k] if whole else None


def out_of_fold_scores(train: DataFrame, features: Sequence[str], label: str, k: int = 5,
                       seed: int = 42) -> DataFrame:
    """Score every training row with a detector refitted on the other folds.

    ``train`` must hold ``_row_key``.  Scaler, class weights and penalty are
    refitted within each fold; all fits share their passes over the rows.
    The features are left out of the result.
    """
    return _cross_validated(train, features, label, k, seed, whole=False)[0]


def _report_value(row) -> dict:
    return {"precision": float(row["precision"]) if row["precision"] is not None else None,
            "recall": float(row["recall"]) if row["recall"] is not None else None,
            "f1-score": float(row["f1_score"]), "support": float(row["support"])}


def evaluate(scored_test: DataFrame, oof: DataFrame, label: str, features: Sequence[str],
             n_train: int) -> dict:
    """The metrics document of one run (a constant number of small aggregates)."""
    conf = mt.confusion(scored_test, label, "prediction").first()
    report = {r["row_label"]: r for r in mt.classification_report(
        scored_test.sparkSession.createDataFrame([conf.asDict()], "tn long, fp long, fn long, tp long")).collect()}
    test = mt.ranking_metrics(scored_test, label, "score").first()
    folds = mt.ranking_metrics(oof, label, "score").first()
    return {
        "label_used": label,
        "features_used": list(features),
        "n_train": int(n_train),
        "n_test": int(test["positives"] + test["negatives"]),
        "class_balance_test": {"negatives": int(test["negatives"]), "positives": int(test["positives"])},
        "roc_auc_test": test["roc_auc"],
        "pr_auc_test": test["average_precision"],
        "classification_report_test": {
            "0": _report_value(report["0"]), "1": _report_value(report["1"]),
            "accuracy": float(report["accuracy"]["f1_score"]),
            "macro avg": _report_value(report["macro avg"]),
            "weighted avg": _report_value(report["weighted avg"]),
        },
        "confusion_matrix_test": [[int(conf["tn"]), int(conf["fp"])], [int(conf["fn"]), int(conf["tp"])]],
        "cv_roc_auc_train": folds["roc_auc"],
        "cv_pr_auc_train": folds["average_precision"],
    }


def metrics_frame(spark: SparkSession, metrics: dict) -> DataFrame:
    """The metrics document as a one-row DataFrame."""
    rep = metrics["classification_report_test"]
    row = (
        metrics["features_used"], metrics["n_train"], metrics["n_test"],
        (metrics["class_balance_test"]["negatives"], metrics["class_balance_test"]["positives"]),
        metrics["roc_auc_test"], metrics["pr_auc_test"],
        tuple(tuple(rep[k][f] for f in ("precision", "recall", "f1-score", "support")) if k != "accuracy"
              else rep[k] for k in ("0", "1", "accuracy", "macro avg", "weighted avg")),
        metrics["confusion_matrix_test"], metrics["cv_roc_auc_train"], metrics["cv_pr_auc_train"],
    )
    return spark.createDataFrame([row], METRICS_SCHEMA)


def save_run(spark: SparkSession, model: PipelineModel | None, metrics: dict, out_dir: str) -> None:
    """Write the detector, if there is one, to ``out_dir/model`` and the metrics document to ``out_dir/metrics`` as JSON."""
    if model is not None:
        model.write().overwrite().save(f"{out_dir}/model")
    spark.createDataFrame([(json.dumps(metrics, indent=2),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{out_dir}/metrics")
    log.info("model and metrics written to %s", out_dir)


def train_baseline(features_df: DataFrame, key_cols: Sequence[str], label_col: str | None = "label",
                   seed: int = 42, test_size: float = 0.25, cv: int = 5,
                   out_dir: str | None = None) -> tuple[object, dict]:
    """Label, split, cross-validate, fit, evaluate and (with ``out_dir``) save.

    Returns the fitted detector and the metrics document.  With ``out_dir``
    the model goes to ``out_dir/model`` and the document to
    ``out_dir/metrics`` as JSON.
    """
    spark = features_df.sparkSession
    label, values = training_label(features_df, label_col)
    features = pick_numeric_features(features_df)
    data = with_row_key(features_df, key_cols).select(KEY, values.cast("int").alias(label), *features)
    split = stratified_split(data, KEY, label, test_size, seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    oof, model = _cross_validated(train, features, label, cv, seed, whole=True)
    n_train = oof.count()
    scored = stored(score(model, test).select(label, "score", "prediction"))
    metrics = evaluate(scored, oof, label, features, n_train)
    if out_dir:
        save_run(spark, model, metrics, out_dir)
    return model, metrics

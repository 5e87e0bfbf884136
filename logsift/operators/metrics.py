"""Classification metrics on any (truth, prediction) or (truth, score) table.

Ranking metrics group rows by distinct score and take running totals of
positives and negatives from the highest score down; the running totals
are taken in even blocks of the order, so the table of distinct scores (as
large as the data for continuous scores) is never ordered in one task.
Ties enter together, as one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.ordering import running_totals


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def accuracy(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: ``rows`` and the share of rows where prediction equals truth."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"))


def confusion(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: tn, fp, fn, tp (0 when empty) and ``matrix`` = [[tn, fp], [fn, tp]]."""
    t, p = F.col(truth), F.col(pred)
    counts = df.agg(
        F.count_if((t == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((t == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((t == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((t == 1) & (p == 1)).cast("long").alias("tp"))
    return counts.withColumn("matrix", F.array(F.array("tn", "fp"), F.array("fn", "tp")))


def _class_row(label: str, tp: Column, fp: Column, fn: Column) -> Column:
    precision = F.coalesce(_ratio(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(_ratio(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(_ratio(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0))
    return F.struct(F.lit(label).alias("row_label"), precision.alias("precision"), recall.alias("recall"),
                    f1.alias("f1_score"), (tp + fn).cast("long").alias("support"))


def classification_report(conf: DataFrame) -> DataFrame:
    """Per class precision, recall, F1, support; accuracy; macro and weighted means.

    Any 0/0 is 0.  Rows: '0', '1', 'accuracy', 'macro avg', 'weighted avg'.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = tn + fp + fn + tp
    c1 = _class_row("1", tp, fp, fn)
    c0 = _class_row("0", tn, fn, fp)
    withs = conf.select(c0.alias("c0"), c1.alias("c1"), rows.alias("n"), (tn + tp).alias("right"))

    def mean(field: str, weighted: bool) -> Column:
        if not weighted:
            return (F.col(f"c0.{field}") + F.col(f"c1.{field}")) / F.lit(2.0)
        return F.coalesce(_ratio(F.col(f"c0.{field}") * F.col("c0.support") + F.col(f"c1.{field}") * F.col("c1.support"),
                                 F.col("n")), F.lit(0.0))

    def avg_row(label: str, weighted: bool) -> Column:
        return F.struct(F.lit(label).alias("row_label"), mean("precision", weighted).alias("precision"),
                        mean("recall", weighted).alias("recall"), mean("f1_score", weighted).alias("f1_score"),
                        F.col("n").cast("long").alias("support"))

    acc = F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                   F.lit(None).cast("double").alias("recall"),
                   F.coalesce(_ratio(F.col("right"), F.col("n")), F.lit(0.0)).alias("f1_score"),
                   F.col("n").cast("long").alias("support"))
    rows_arr = F.array(F.col("c0"), F.col("c1"), acc, avg_row("macro avg", False), avg_row("weighted avg", True))
    return withs.select(F.explode(rows_arr).alias("r")).select("r.*")


def score_steps(df: DataFrame, truth: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: pos, neg, and tp, fp = positives and negatives scoring at least that much.

    With ``by``, each group has its own steps.
    """
    per_score = df.groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(truth) == 1).cast("long").alias("pos"),
        F.count_if(F.col(truth) != 1).cast("long").alias("neg"))
    steps = running_totals(per_score, by, [F.col("score").desc()], ["pos", "neg"])
    return steps.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp").drop("_pos")


def ranking_metrics(df: DataFrame, truth: str, score: str) -> DataFrame:
    """One row: positives, negatives, ROC AUC and step-wise average precision, from one pass over the scores.

    Ties count one half in the area, which is null if a class is absent; precision is null without positives.
    """
    return ranking_of(score_steps(df, truth, score))


def ranking_of(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """:func:`ranking_metrics` from the table of :func:`score_steps`; counts are multiplied as doubles."""
    pos, neg, tp, fp = (F.col(c).cast("double") for c in ("pos", "neg", "tp", "fp"))
    sums = steps.groupBy(*by).agg(
        F.sum(neg * (tp - pos / 2)).alias("area"), F.sum(pos * tp / (tp + fp)).alias("precisions"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"))
    return sums.select(
        *by, "positives", "negatives",
        _ratio(F.col("area"), F.col("positives").cast("double") * F.col("negatives")).alias("roc_auc"),
        _ratio(F.col("precisions"), F.col("positives")).alias("average_precision"))


def roc_auc(df: DataFrame, truth: str, score: str) -> DataFrame:
    """One row: positives, negatives and ROC AUC."""
    return ranking_metrics(df, truth, score).select("positives", "negatives", "roc_auc")


def average_precision(df: DataFrame, truth: str, score: str) -> DataFrame:
    """One row: positives and the average precision."""
    return ranking_metrics(df, truth, score).select("positives", "average_precision")


def _class_totals(steps: DataFrame) -> tuple[int, int]:
    row = steps.agg(F.coalesce(F.sum("pos"), F.lit(0)), F.coalesce(F.sum("neg"), F.lit(0))).first()
    return int(row[0]), int(row[1])


def roc_curve(df: DataFrame, truth: str, score: str) -> DataFrame:
    """Every ROC point: threshold, fpr, tpr, plus the starting point (null, 0, 0)."""
    spark = df.sparkSession
    steps = score_steps(df, truth, score)
    positives, negatives = _class_totals(steps)
    points = steps.select(F.col("score").alias("threshold"),
                          _ratio(F.col("fp"), F.lit(negatives)).alias("fpr"),
                          _ratio(F.col("tp"), F.lit(positives)).alias("tpr"))
    start = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(points)


def pr_curve(df: DataFrame, truth: str, score: str) -> DataFrame:
    """Every precision-recall point: threshold, recall, precision, plus the end point (null, 0, 1)."""
    spark = df.sparkSession
    steps = score_steps(df, truth, score)
    positives, _ = _class_totals(steps)
    points = steps.select(F.col("score").alias("threshold"),
                          _ratio(F.col("tp"), F.lit(positives)).alias("recall"),
                          _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
    end = spark.createDataFrame([(None, 0.0, 1.0)], "threshold double, recall double, precision double")
    return end.unionByName(points)

"""Split, scaling, weight and metric jobs compared with their reference SQL."""

import pytest

from logsift.plans import detection
from logsift.sqlref import load_sql
from tests.compare import same_as_sql

CASES = [
    (detection.random_split, "random_split", ["point_id"]),
    (detection.stratified_split, "stratified_split", ["line_id"]),
    (detection.stratified_kfold, "stratified_kfold", ["line_id"]),
    (detection.class_balance, "class_balance", ["split", "label"]),
    (detection.standard_scale, "standard_scale", ["point_id"]),
    (detection.class_weights, "class_weights", ["label"]),
    (detection.accuracy, "accuracy", None),
    (detection.confusion_matrix, "confusion_matrix", None),
    (detection.classification_report, "classification_report", ["row_label"]),
    (detection.roc_auc, "roc_auc", None),
    (detection.average_precision, "average_precision", None),
    (detection.roc_curve, "roc_curve", ["threshold"]),
    (detection.pr_curve, "pr_curve", ["threshold"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql_name,key", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql_name, key):
    tables = str(data_root / folder)
    same_as_sql(job(spark, tables), tables, load_sql("logsift.operators", sql_name), key)

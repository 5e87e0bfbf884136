"""Report jobs compared with their reference SQL."""

import pytest

from logsift.plans import reports
from logsift.sqlref import load_sql
from tests.compare import same_as_sql

CASES = [
    (reports.log_activity_report, "log_activity_report", ["series", "key"]),
    (reports.log_profile_report, "log_profile_report", ["column"]),
    (reports.sample_summary_report, "sample_summary_report", ["section", "row_label", "column_name"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql_name,key", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, data_root, folder, job, sql_name, key):
    tables = str(data_root / folder)
    same_as_sql(job(spark, tables), tables, load_sql("logsift.operators", sql_name), key)

"""Plans of time-based jobs: what Spark makes of them, beyond their results."""

import pytest

from logsift.plans import features


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_the_time_is_read_for_hourly_counts(spark, sf0001):
    plan = features.events_by_hour(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:string>" in plan

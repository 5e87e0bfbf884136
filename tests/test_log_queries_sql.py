"""Jobs over the log tables compared with their reference SQL."""

import pytest

from logsift.plans import cleaning, features, profiling
from logsift.sqlref import load_sql
from tests.compare import same_as_sql

CASES = [
    (features.time_parts, "time_parts", ["line_id"]),
    (features.parse_timestamps, "parse_timestamps", ["line_id"]),
    (features.ip_aggregates, "ip_aggregates", ["line_id"]),
    (features.ip_time_gaps, "ip_time_gaps", ["line_id"]),
    (features.ip_rolling_counts, "ip_rolling_counts", ["line_id"]),
    (features.peak_hour_flag, "peak_hour_flag", ["line_id"]),
    (features.top_k_hours, "top_k_hours", ["rank"]),
    (features.events_by_hour, "events_by_hour", ["hour"]),
    (features.ip_hour_counts, "ip_hour_counts", ["ip_clean", "hour"]),
    (features.ip_validation, "ip_validation", ["ip"]),
    (features.ip_profile, "ip_profile", ["ip_clean"]),
    (features.proxy_labels, "proxy_labels", ["line_id"]),
    (features.events_per_minute, "events_per_minute", ["minute"]),
    (features.feature_table, "feature_table", ["line_id"]),
    (cleaning.error_rows, "error_rows", ["line_id"]),
    (cleaning.critical_rows, "critical_rows", ["line_id"]),
    (cleaning.drop_null_rows, "drop_null_rows", ["line_id"]),
    (cleaning.drop_bad_timestamps, "drop_bad_timestamps", ["line_id"]),
    (cleaning.drop_duplicates, "drop_duplicates", ["line_id"]),
    (cleaning.duplicate_count, "duplicate_count", None),
    (cleaning.clean_events, "clean_events", ["line_id"]),
    (cleaning.head_rows, "head_rows", ["position"]),
    (profiling.value_counts, "value_counts", ["column_name", "value"]),
    (profiling.table_shape, "table_shape", ["table_name"]),
    (profiling.schema_profile, "schema_profile", ["column_name"]),
    (profiling.null_counts, "null_counts", ["column_name"]),
    (profiling.describe_numeric, "describe_numeric", ["column_name"]),
    (profiling.describe_categorical, "describe_categorical", ["column_name"]),
    (profiling.group_mean, "group_mean", ["category"]),
    (profiling.value_histogram, "value_histogram", ["bin"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_burst_sessions_match_sql(spark, data_root, folder):
    tables = str(data_root / folder)
    same_as_sql(features.ip_burst_sessions(spark, tables), tables,
                load_sql("logsift.plans", "ip_burst_sessions"), ["ip_clean", "session"])

"""Column expressions: time parsing, address cleaning, labels and missing values."""

from logsift.functions.addresses import clean_ip, is_valid_ipv4, strip_space
from logsift.functions.labels import proxy_label
from logsift.functions.timestamps import (
    epoch_micros,
    floor_minute,
    parse_event_time,
    time_part_columns,
)
from logsift.functions.values import (
    fill_numeric_nulls,
    is_missing,
    nan_to_null,
    require_columns,
)

__all__ = [
    "clean_ip", "is_valid_ipv4", "strip_space", "proxy_label", "epoch_micros",
    "floor_minute", "parse_event_time", "time_part_columns", "fill_numeric_nulls",
    "is_missing", "nan_to_null", "require_columns",
]

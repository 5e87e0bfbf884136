"""Proxy training label derived from the event name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Event names, lower-cased, that mark a line as a positive example.
PROXY_POSITIVE_EVENTS = ("error", "admin")


def proxy_label(event: Column, positives=PROXY_POSITIVE_EVENTS) -> Column:
    """1 when the lower-cased (not trimmed) event is a positive name; null gives 0."""
    return F.when(F.lower(event).isin(*positives), F.lit(1)).otherwise(F.lit(0)).cast("int")

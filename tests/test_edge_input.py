"""Input that is rare but must neither fail nor lose rows."""

import pytest
from pyspark.sql import functions as F

from logsift.functions.timestamps import parse_event_time, time_part_columns
from logsift.operators import metrics
from logsift.session import build_session
from logsift.sources.csv_files import csv_scan


def test_event_times_with_pipes_are_unreadable(spark):
    texts = ["2025-10-03 08:10:05||", "25|10|3|8|10", "2025-10-03 08:10:05", "10/3/25 8:10"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time(F.col("t")).alias("t")).collect()
    assert [r.t is None for r in rows] == [True, True, False, False]


@pytest.mark.parametrize(("text", "date", "hour", "minute", "weekday"), [
    ("9999-12-31 23:59:59.999999", "9999-12-31", 23, 59, 4), ("2500-06-01 23:59:59.999999", "2500-06-01", 23, 59, 1),
    ("0001-01-01 00:00:00", "0001-01-01", 0, 0, 0), ("1969-12-31 23:59:59.999999", "1969-12-31", 23, 59, 2)])
def test_time_parts_just_before_midnight(spark, text, date, hour, minute, weekday):
    parts = time_part_columns(parse_event_time(F.lit(text)))
    row = spark.range(1).select(*[c.cast("string").alias(n) for n, c in parts.items()]).first()
    assert (row.date, int(row.hour), int(row.minute), int(row.weekday)) == (date, hour, minute, weekday)


def scanned(spark, *lines):
    table = spark.createDataFrame([(k, "f.csv", k + 1, t) for k, t in enumerate(lines)],
                                  "line_key long, file_name string, line_no long, text string")
    return csv_scan(table).orderBy("record_no").collect()


def test_very_long_quoted_fields(spark):
    text = "x" * 1_000_000 + '"",' * 1000
    rows = scanned(spark, "timestamp,event\n", f'a,"{text}"\n', "b,c\n")
    assert [len(r.event) for r in rows] == [len(text) - 1000, 1]


def test_a_stray_quote_is_plain_text(spark):
    rows = scanned(spark, "timestamp,event\n", 'a,disk 5" full\n', 'b,"two\n', 'lines, 3"" wide"\n', 'c,"x"\n', "d,y")
    assert [(r.timestamp, r.event) for r in rows] == [
        ("a", 'disk 5" full'), ("b", 'two\nlines, 3" wide'), ("c", "x"), ("d", "y")]


def test_a_blank_first_line_is_the_header(spark):
    assert len(scanned(spark, "\n", "a,b\n", "\n", "c,d\n")) == 2


def test_ranking_metrics_of_huge_counts(spark):
    big = 4_000_000_000
    steps = spark.createDataFrame([(2.0, big, 0, big, 0), (1.0, big, big, 2 * big, big)],
                                  "score double, pos long, neg long, tp long, fp long")
    row = metrics.ranking_of(steps).first()
    assert row.roc_auc == pytest.approx(0.75) and row.average_precision == pytest.approx(0.5 + 0.5 * 2 / 3)


def test_sessions_keep_the_settings_they_find(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

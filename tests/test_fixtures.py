"""Hand-worked cases: time forms, addresses, ties at the window edges, metrics, quartiles."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from logsift.functions import clean_ip, is_valid_ipv4, parse_event_time, proxy_label
from logsift.functions.values import MissingColumnsError
from logsift.operators import features as feat
from logsift.operators import metrics as mt
from logsift.operators import profiling as prof
from logsift.operators.cleaning import clean_log, drop_duplicates, duplicate_count, log_fields

UTC = dt.timezone.utc


def _ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


@pytest.mark.parametrize("text,expected", [
    ("2025-10-03 08:10:05", _ts(2025, 10, 3, 8, 10, 5)),
    ("  2025-10-03 08:10:05\t", _ts(2025, 10, 3, 8, 10, 5)),
    ("2025-10-03 08:10:05.123", _ts(2025, 10, 3, 8, 10, 5, 123000)),
    ("2025-10-03 08:10:05.123456", _ts(2025, 10, 3, 8, 10, 5, 123456)),
    ("2025-10-03T08:10:05Z", _ts(2025, 10, 3, 8, 10, 5)),
    ("2025-10-03T08:10:05+02:00", _ts(2025, 10, 3, 6, 10, 5)),
    ("2025-10-03T08:10:05.5-01:30", _ts(2025, 10, 3, 9, 40, 5, 500000)),
    ("10/3/25 8:10", _ts(2025, 10, 3, 8, 10)),
    ("1/2/25 23:59", _ts(2025, 1, 2, 23, 59)),
    ("2025-13-45 10:00:00", None),
    ("2025-02-30 10:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("0000-01-01 00:00:00", None),
    ("2025-10-03 24:00:00", None),
    ("31/31/25 99:99", None),
    ("not-a-date", None),
    ("yesterday", None),
    ("", None),
    (None, None),
    ("2025-10-03 08:10", None),
    ("2025-10-03 08:10:05.1234567", None),
])
def test_parse_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("p")).first().p
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) if got.tzinfo is None else got == expected
        assert got.replace(tzinfo=None) == expected.replace(tzinfo=None)


def test_time_parts_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2025-10-05 23:30:00",), ("2025-10-06T00:30:00+02:00",), (None,)], "timestamp string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = feat.with_time_parts(df).select("date", "hour", "minute", "weekday", "is_weekend").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0].asDict() == {"date": dt.date(2025, 10, 5), "hour": 23, "minute": 30, "weekday": 6, "is_weekend": 1}
    assert rows[1].asDict() == {"date": dt.date(2025, 10, 5), "hour": 22, "minute": 30, "weekday": 6, "is_weekend": 1}
    assert rows[2].asDict() == {"date": None, "hour": None, "minute": None, "weekday": None, "is_weekend": 0}


@pytest.mark.parametrize("raw,clean,valid", [
    ("0.0.0.0", "0.0.0.0", 1), ("255.255.255.255", "255.255.255.255", 1), ("01.2.3.4", "01.2.3.4", 1),
    ("256.1.1.1", "256.1.1.1", 0), ("001.2.3.4", "001.2.3.4", 0), ("1.2.3", "1.2.3", 0),
    ("1.2.3.4.5", "1.2.3.4.5", 0), ("::1", "::1", 0), ("", "", 0), (None, "nan", 0),
    (" 10.0.0.1 ", "10.0.0.1", 1), ("\t10.0.0.1 ", "10.0.0.1", 1), (" 10.0.0.2　", "10.0.0.2", 1),
    ("１.2.3.4", "１.2.3.4", 0), ("host-unknown", "host-unknown", 0), ("10.0.0.1\n", "10.0.0.1", 1),
])
def test_address_cleaning(spark, raw, clean, valid):
    row = spark.createDataFrame([(raw,)], "ip string").select(
        clean_ip(F.col("ip")).alias("c"), is_valid_ipv4(clean_ip(F.col("ip"))).alias("v")).first()
    assert (row.c, row.v) == (clean, valid)


def test_proxy_label_case_but_not_space(spark):
    df = spark.createDataFrame([("ERROR",), ("Admin",), (" error",), ("error ",), (None,), ("login",)], "event string")
    assert [r.p for r in df.select(proxy_label(F.col("event")).alias("p")).collect()] == [1, 1, 0, 0, 0, 0]


def _tie_log(spark):
    # One address; offsets in seconds from a base time, two lines at the same instant.
    base = dt.datetime(2025, 10, 1, 8, 0, 0)
    offsets = [(1, 0), (2, 0), (3, 300), (4, 600), (5, 601), (6, 1800)]
    rows = [(i, (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), "u", "10.0.0.1", "view")
            for i, s in offsets]
    return spark.createDataFrame(rows, "line_id long, timestamp string, user string, ip string, event string")


@pytest.mark.parametrize("bucket_seconds,hot", [(600, None), (1200, None), (3600, None), (3600, 0), (600, 1)])
def test_ties_and_window_edges(spark, bucket_seconds, hot):
    got = (feat.fill_numeric_nulls(feat.address_time_features(_tie_log(spark), bucket_seconds=bucket_seconds,
                                                              hot_bucket_rows=hot))
           .orderBy("line_id").collect())
    assert [r.secs_since_prev_event for r in got] == [0, 0, 300, 300, 1, 1199]
    assert [r.secs_to_next_event for r in got] == [0, 300, 300, 1, 1199, 0]
    assert [r.events_prev_10min for r in got] == [0, 1, 2, 3, 2, 0]
    assert [r.events_next_10min for r in got] == [2, 3, 2, 1, 0, 0]


def test_first_and_last_gaps_are_null_before_filling(spark):
    got = feat.address_time_features(_tie_log(spark)).orderBy("line_id").collect()
    assert got[0].secs_since_prev_event is None and got[-1].secs_to_next_event is None
    assert got[1].secs_since_prev_event == 0.0


def test_gaps_cross_empty_buckets(spark):
    # Lines two days apart: the neighbour is found through the bucket summary.
    rows = [(1, "2025-10-01 08:00:00", "a", "1.1.1.1", "x"), (2, "2025-10-03 09:30:00.25", "b", "1.1.1.1", "x"),
            (3, "junk", "c", "1.1.1.1", "x"), (4, None, None, None, "x")]
    df = spark.createDataFrame(rows, "line_id long, timestamp string, user string, ip string, event string")
    got = {r.line_id: r for r in feat.address_time_features(df).collect()}
    assert got[2].secs_since_prev_event == pytest.approx(2 * 86400 + 5400.25)
    assert got[1].secs_to_next_event == pytest.approx(2 * 86400 + 5400.25)
    assert got[3].secs_since_prev_event is None and got[3].events_prev_10min is None
    assert got[3].count_per_ip == 3 and got[3].unique_users_per_ip == 3
    assert got[4].ip_clean == "nan" and got[4].unique_users_per_ip == 0 and got[4].count_per_ip == 1


def test_feature_table_requires_columns(spark):
    df = spark.createDataFrame([(1, "2025-10-01 08:00:00")], "line_id long, timestamp string")
    with pytest.raises(MissingColumnsError) as err:
        feat.feature_table(df)
    assert err.value.missing == ["event", "ip", "user"]


def test_peak_hours_ties_go_to_earlier_hour(spark):
    rows = [(i, f"2025-10-01 {h:02d}:00:00", "u", "1.1.1.1", "x")
            for i, h in enumerate([5, 5, 7, 7, 9, 9, 3, 1])]
    df = spark.createDataFrame(rows, "line_id long, timestamp string, user string, ip string, event string")
    top = feat.top_hours(feat.with_time_parts(df), 3).orderBy("rank").collect()
    assert [(r["rank"], r["hour"], r["count"]) for r in top] == [(1, 5, 2), (2, 7, 2), (3, 9, 2)]


SCORES = [(0.9, 1), (0.8, 0), (0.5, 1), (0.5, 0), (0.3, 1), (0.1, 0)]


def test_score_fixture(spark):
    df = spark.createDataFrame(SCORES, "score double, label int")
    assert mt.roc_auc(df, "label", "score").first().roc_auc == pytest.approx(11 / 18)
    assert mt.average_precision(df, "label", "score").first().average_precision == pytest.approx(0.7)
    roc = mt.roc_curve(df, "label", "score").collect()
    assert (roc[0].threshold, roc[0].fpr, roc[0].tpr) == (None, 0.0, 0.0)
    last = min((r for r in roc if r.threshold is not None), key=lambda r: r.threshold)
    assert (last.fpr, last.tpr) == (1.0, 1.0)
    pr = {r.threshold: (r.recall, r.precision) for r in mt.pr_curve(df, "label", "score").collect()}
    assert pr[None] == (0.0, 1.0) and pr[0.5] == (pytest.approx(2 / 3), pytest.approx(0.5))


def test_metrics_with_one_class(spark):
    df = spark.createDataFrame([(0.2, 0), (0.4, 0)], "score double, label int")
    assert mt.roc_auc(df, "label", "score").first().roc_auc is None
    assert mt.average_precision(df, "label", "score").first().average_precision is None


def test_published_report_arithmetic(spark):
    # A confusion matrix determines its whole report: a worked case with 5,000 rows.
    conf = spark.createDataFrame([(2554, 2204, 124, 118)], "tn long, fp long, fn long, tp long")
    rep = {r.row_label: r for r in mt.classification_report(conf).collect()}
    assert rep["0"].precision == pytest.approx(0.9536967886482449)
    assert rep["1"].recall == pytest.approx(0.48760330578512395)
    assert rep["1"].f1_score == pytest.approx(0.09204368174726989)
    assert rep["accuracy"].f1_score == pytest.approx(0.5344)
    assert rep["macro avg"].f1_score == pytest.approx(0.3894860689532476)
    assert rep["weighted avg"].f1_score == pytest.approx(0.6581360330776868)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (None,)], "v double")
    r = prof.describe_numeric(df, ["v"]).first()
    assert (r["count"], r.q25, r.q50, r.q75) == (4, 1.75, 2.5, 3.25)
    assert r.std == pytest.approx(1.290994, abs=1e-6)


def test_describe_edge_columns(spark):
    df = spark.createDataFrame([(None, 5.0, "a"), (None, 5.0, "b")], "e double, c double, t string")
    rows = {r.column_name: r for r in prof.describe_numeric(df, ["e", "c"]).collect()}
    assert rows["e"]["count"] == 0 and rows["e"].mean is None and rows["e"].q50 is None
    assert rows["c"].std == 0.0 and rows["c"].q25 == 5.0
    cat = prof.describe_categorical(df.withColumn("n", F.lit(None).cast("string")), ["t", "n"]).collect()
    cat = {r.column_name: r for r in cat}
    assert (cat["t"].top, cat["t"].freq, cat["t"].unique) == ("a", 1, 2)
    assert (cat["n"]["count"], cat["n"].unique, cat["n"].top) == (0, 0, None)


def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h = prof.histogram(df, "v", 20).orderBy("bin").collect()
    assert h[0].lower == 2.5 and h[-1].upper == 3.5 and sum(r["count"] for r in h) == 2
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "v double")
    h = prof.histogram(df, "v", 2).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 2]


def test_dedup_keeps_first_and_is_idempotent(spark):
    rows = [(3, "a", float("nan")), (1, "a", float("nan")), (2, None, 1.0), (5, None, 1.0), (4, "A", 1.0)]
    df = spark.createDataFrame(rows, "line_id long, f string, d double")
    once = drop_duplicates(df, ["f", "d"], ["line_id"])
    assert sorted(r.line_id for r in once.collect()) == [1, 2, 4]
    assert sorted(r.line_id for r in drop_duplicates(once, ["f", "d"], ["line_id"]).collect()) == [1, 2, 4]
    assert duplicate_count(df, ["f", "d"]).first().asDict() == {"rows": 5, "groups": 3, "duplicates": 2}
    cleaned = clean_log(df, ["f", "d"], ["line_id"])
    assert sorted(r.line_id for r in cleaned.collect()) == [4]
    assert log_fields(spark.createDataFrame([(1, None, "x")], "line_id long, received_at timestamp, s string")) == ["s"]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/auth_events.parquet")
    a = feat.feature_table(logs.repartition(1)).orderBy("line_id").collect()
    b = feat.feature_table(logs.repartition(13, "user")).orderBy("line_id").collect()
    assert a == b
    assert math.isclose(sum(r.events_prev_10min for r in a), sum(r.events_next_10min for r in a))


def test_strict_mode_rejects_unreadable_times(spark):
    df = spark.createDataFrame([(1, "junk", "u", "1.1.1.1", "x"), (2, "2025-10-01 08:00:00", "u", "1.1.1.1", "x")],
                               "line_id long, timestamp string, user string, ip string, event string")
    with pytest.raises(feat.UnparsedTimesError):
        feat.feature_table(df, strict=True)
    assert feat.feature_table(df).count() == 2


@pytest.mark.parametrize("hot", [0, 3])
def test_dense_addresses_take_the_positional_path(spark, sf001, hot):
    # hot=0 sends every address through the positional path, hot=3 only the busiest.
    from logsift.sqlref import load_sql
    from tests.compare import same_as_sql
    logs = spark.read.parquet(f"{sf001}/auth_events.parquet")
    got = feat.fill_numeric_nulls(feat.address_time_features(logs, hot_bucket_rows=hot))
    same_as_sql(got, sf001, load_sql("logsift.operators", "feature_table"), ["line_id"])

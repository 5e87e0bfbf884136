"""Raw CSV log files: scanning, header checks, cleaning and the feature chain."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logsift.operators.features import FEATURE_COLUMNS
from logsift.operators.log_files import clean_log_files, clean_records
from logsift.plans import log_files as jobs
from logsift.sources import csv_files
from logsift.sqlref import load_sql
from tests import csv_reference as ref
from tests.compare import assert_same

# Small log files made up for these tests; they carry the awkward cases:
# a byte-order mark, CRLF ends, no final line end, quoted commas and
# doubled quotes, a field spanning two lines, blank lines, missing-value
# tokens, short records and repeated records.
FILES = {
    "logs/a/2025-10-01/one.csv": [
        "﻿timestamp,user,event,status,ip\r\n",
        "2025-10-01 08:00:00,alice,login_success,success,10.0.0.1\r\n",
        "2025-10-01 08:00:00,alice,login_success,success,10.0.0.1\r\n",
        "\r\n",
        '2025-10-01 08:01:00,"bob, jr",error,NA,10.0.0.2\r\n',
        "2025-10-01 08:02:00,carol,logout\r\n",
        "2025-10-01 08:03:00,,admin,success,  10.0.0.3 \r\n",
        "2025-10-01 08:04:00,dave,Error,null,10.0.0.4",
    ],
    "logs/b/2025-10-01/two.csv": [
        "timestamp,user,event,status,ip,message\n",
        '2025-10-01 09:00:00,erin,error,error,10.0.0.5,"said ""hi"", then\n',
        'left"\n',
        "2025-10-01 09:01:00,erin,error,error,10.0.0.5,plain\n",
        "\n",
        '2025-10-01 09:02:00,frank,"",success,10.0.0.6,N/A\n',
        "2025-10-01 09:03:00,gina,view,success,10.0.0.7,#N/A N/A\n",
    ],
    "logs/c/2025-10-01/three.csv": [
        "timestamp,event\n",
        "2025-10-01 10:00:00,view\n",
        "2025-10-01 10:00:00,view\n",
    ],
}


@pytest.fixture(scope="module")
def small_lines(spark):
    rows = []
    key = 0
    for name, lines in FILES.items():
        for i, text in enumerate(lines, start=1):
            key += 1
            rows.append((key, name, i, text))
    return spark.createDataFrame(rows, "line_key long, file_name string, line_no long, text string")


def test_scan_small_files(small_lines):
    got = csv_files.csv_scan(small_lines).toPandas()
    expect = ref.scan(small_lines.toPandas())
    assert_same(got, expect, ["file_name", "record_no"])
    two = got[got.file_name == "logs/b/2025-10-01/two.csv"].sort_values("record_no")
    assert two.message.iloc[0] == 'said "hi", then\nleft'
    assert two.record_no.tolist() == [1, 2, 3, 4]
    one = got[got.file_name == "logs/a/2025-10-01/one.csv"].sort_values("record_no")
    assert one.user.tolist()[2] == "bob, jr"
    assert one.status.isna().tolist() == [False, False, True, True, False, True]
    assert one.ip.tolist()[4] == "  10.0.0.3 "


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_python_csv(spark, data_root, folder):
    lines = spark.read.parquet(str(data_root / folder / "csv_lines.parquet"))
    got = csv_files.csv_scan(lines).toPandas()
    assert_same(got, ref.scan(lines.toPandas()), ["file_name", "record_no"])


def test_event_scan_keeps_tokens(small_lines):
    got = csv_files.event_scan(small_lines).groupBy("event").count().toPandas()
    counts = dict(zip(got.event, got["count"]))
    assert counts[""] == 1 and counts["error"] == 3 and counts["Error"] == 1
    assert sum(counts.values()) == 12


def test_file_column_check(small_lines):
    got = csv_files.file_column_check(small_lines).toPandas().set_index("file_name")
    assert got.loc["logs/a/2025-10-01/one.csv", "columns"].tolist() == ["timestamp", "user", "event", "status", "ip"]
    assert got.loc["logs/c/2025-10-01/three.csv", "missing"].tolist() == ["ip", "user"]
    assert not got.loc["logs/c/2025-10-01/three.csv", "ok"]
    assert got.data_records.to_dict() == {"logs/a/2025-10-01/one.csv": 6,
                                          "logs/b/2025-10-01/two.csv": 4,
                                          "logs/c/2025-10-01/three.csv": 2}


def _clean_reference(lines_pd: pd.DataFrame) -> pd.DataFrame:
    scanned = ref.scan(lines_pd)
    out = []
    for name, g in scanned.groupby("file_name"):
        text = ref.file_texts(lines_pd[lines_pd.file_name == name])[name].lstrip("﻿")
        header = text.splitlines()[0].split(",")
        own = [c for c in ref.LOG_COLUMNS if c in header]
        g = g.dropna(subset=own).sort_values("record_no")
        g = g[~g.duplicated(subset=ref.LOG_COLUMNS, keep="first")]
        out.append(g)
    return pd.concat(out).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["small", "sf0.01", "odd"])
def test_clean_log_files_matches_reference(spark, data_root, small_lines, folder):
    lines = small_lines if folder == "small" else spark.read.parquet(str(data_root / folder / "csv_lines.parquet"))
    got = clean_log_files(lines)
    assert_same(got.toPandas(), _clean_reference(lines.toPandas()), ["file_name", "record_no"])
    # Cleaning the cleaned records again changes nothing.
    once = clean_records(csv_files.scan_all_columns(lines))
    assert_same(clean_records(once).toPandas(), once.toPandas(), ["file_name", "record_no"])


@pytest.fixture
def wide_lines(spark):
    """Made up: a file with columns that are no log columns, one that loses all records, and one without addresses."""
    files = {
        "wide.csv": ['timestamp,user,event,ip,host,"name, long"\n', "t,u,e,i,h1,1\n", "t,u,e,i,h2,1\n", "t,u,e,i,,1\n", "t,u,e,i,h1,1\n",
                     't,u,e,i,h1,"a, ""b"""\n', "t,u,e,i,h1\n"],
        "empty.csv": ["timestamp,user,event,ip,host\n", "t,u,e,i,NA\n"],
        "short.csv": ["timestamp,event\n", "t,e\n"],
    }
    rows = [(k, name, k + 1, text) for name, lines in files.items() for k, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_key long, file_name string, line_no long, text string")


def test_records_are_cleaned_by_all_columns_of_their_file(wide_lines):
    rows = clean_log_files(wide_lines, keep_values=True).orderBy("file_name", "record_no").collect()
    assert [(r.file_name, r.record_no, r["values"][4:]) for r in rows] == [
        ("short.csv", 1, []), ("wide.csv", 1, ["h1", "1"]), ("wide.csv", 2, ["h2", "1"]), ("wide.csv", 5, ["h1", 'a, "b"'])]
    assert {(r.timestamp, r.user, r.event, r.status, r.ip) for r in rows[1:]} == {("t", "u", "e", None, "i")}


def test_cleaned_files_keep_their_columns(spark, wide_lines, tmp_path):
    wide_lines.write.parquet(f"{tmp_path}/tables/csv_lines.parquet")
    jobs.log_files_to_features(spark, f"{tmp_path}/tables", out_dir=f"{tmp_path}/out", write_files=True)
    files = {p.parent.name: p.read_text() for p in (tmp_path / "out" / "cleaned_files").glob("*/part-*")}
    assert files == {"file_name=empty.csv": "timestamp,user,event,ip,host\n",
                     "file_name=wide.csv": 'timestamp,user,event,ip,host,"name, long"\nt,u,e,i,h1,1\nt,u,e,i,h2,1\nt,u,e,i,h1,"a, ""b"""\n'}


def test_written_files_read_back(spark, small_lines, tmp_path):
    cleaned = clean_log_files(small_lines, keep_values=True)
    out = str(tmp_path / "files")
    csv_files.write_log_files(cleaned, csv_files.headers(small_lines), out)
    import glob
    from urllib.parse import unquote
    written = {unquote(p.split("file_name=")[1].split("/")[0]): open(p, newline="").read()
               for p in glob.glob(out + "/file_name=*/part-*")}
    assert sorted(written) == sorted(FILES)
    rows = []
    for i, (name, content) in enumerate(sorted(written.items())):
        for j, t in enumerate(content.splitlines(keepends=True)):
            rows.append((i * 1000 + j, name, j + 1, t))
    back = spark.createDataFrame(rows, "line_key long, file_name string, line_no long, text string")
    assert_same(csv_files.csv_scan(back).toPandas().sort_values(["file_name", "record_no"]).reset_index(drop=True),
                cleaned.drop("values").orderBy("file_name", "record_no").toPandas().assign(record_no=lambda d: d.groupby("file_name").cumcount() + 1)
                .sort_values(["file_name", "record_no"]).reset_index(drop=True),
                ["file_name", "record_no"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_files_to_features(spark, data_root, folder):
    tables = str(data_root / folder)
    lines = spark.read.parquet(f"{tables}/csv_lines.parquet")
    rows, rejected, _ = jobs.features_from_lines(lines)
    got = rows.toPandas()
    assert set(rejected.toPandas().file_name) == set(
        csv_files.file_column_check(lines).where(~F.col("ok")).toPandas().file_name)
    # Reference: features over the brute-force cleaned records of accepted
    # files, with the record order standing in for the collector sequence.
    cleaned = _clean_reference(lines.toPandas())
    ok = set(csv_files.file_column_check(lines).where(F.col("ok")).toPandas().file_name)
    cleaned = cleaned[cleaned.file_name.isin(ok)]
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("cleaned", cleaned)
    con.execute("CREATE VIEW auth_events AS SELECT row_number() OVER (ORDER BY file_name, record_no) AS line_id, "
                "*, 0 AS label FROM cleaned")
    frag = load_sql("logsift.operators", "address_features")
    cols = ", ".join(f'"{c}"' for c in FEATURE_COLUMNS)
    expect = con.execute(f"WITH {frag} SELECT file_name, record_no, \"timestamp\", \"user\", event, status, ip, "
                         f"message, {cols} FROM features").df()
    for c in ["hour", "minute", "weekday", "events_per_ip_hour", "secs_since_prev_event", "secs_to_next_event",
              "events_prev_10min", "events_next_10min"]:
        expect[c] = expect[c].fillna(0)
    assert_same(got, expect, ["file_name", "record_no"])

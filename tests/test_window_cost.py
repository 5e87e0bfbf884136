"""The ten-minute counts of a busy address cost the same per line as those of a quiet one."""

import re

from pyspark.sql import functions as F

from logsift.operators.features import address_time_features


def _busy(spark, lines):
    at = F.date_format(F.timestamp_seconds(F.lit(1759276800) + F.col("id")), "yyyy-MM-dd HH:mm:ss")
    return spark.range(lines).select(F.col("id").alias("line_id"), at.alias("timestamp"), F.lit("view").alias("event"),
                                     F.lit("ann").alias("user"), F.lit("10.0.0.1").alias("ip"))


def test_no_window_counts_its_ten_minutes_anew(spark, capsys):
    rows = address_time_features(_busy(spark, 2000))
    rows.explain("extended")
    frames = re.findall(r"RangeFrame, ([^,]+), ", capsys.readouterr().out)
    assert frames and all("unbounded" in start for start in frames)
    got = {r.line_id: (r.events_prev_10min, r.events_next_10min) for r in rows.collect()}
    assert got == {i: (min(i, 600), min(1999 - i, 600)) for i in range(2000)}

"""Large tables are dealt to more tasks, so that no task grows with the table."""

import pytest

from logsift import session
from logsift.operators import arrival
from logsift.plans import cleaning, features

PARTITIONS = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize("job, module, step", [
    (cleaning.drop_duplicates, cleaning, "write_parquet"),
    (cleaning.clean_events, cleaning, "write_parquet"),
    (cleaning.duplicate_count, cleaning, "materialise"),
    (features.arrival_features, arrival, "materialise"),
])
def test_partitions_grow_with_the_table(spark, sf0001, monkeypatch, job, module, step):
    seen, real = [], getattr(module, step)

    def watched(df, *args):
        seen.append(int(spark.conf.get(PARTITIONS)))
        return real(df, *args)

    before = spark.conf.get(PARTITIONS)
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(module, step, watched)
    job(spark, sf0001).count()
    assert seen and set(seen) == {27}  # the log has 2,652 lines
    assert spark.conf.get(PARTITIONS) == before


def test_partitions_never_fall_and_come_back_after_an_error(spark):
    before = spark.conf.get(PARTITIONS)
    with pytest.raises(KeyError), session.shuffles_for(spark, 1):
        assert spark.conf.get(PARTITIONS) == before
        raise KeyError
    assert spark.conf.get(PARTITIONS) == before

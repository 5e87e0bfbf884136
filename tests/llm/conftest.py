import pytest

DOCS = "doc_id long, text string, lang string, n_chars long, score double, items string, part int"


@pytest.fixture
def documents(spark):
    """Builds documents from ``(doc_id, text)`` pairs, with columns whose names the operations also use."""
    def build(rows):
        return spark.createDataFrame([(d, t, None, None, 0.5, "x", 1) for d, t in rows], DOCS)
    return build


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture
def rows_of(spark):
    """Rows of two columns of a table, as pairs."""
    def read(tables, name, *columns):
        return [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]
    return read

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Make documents from texts, with columns whose names operators might use."""

    def make(texts, ids=None):
        rows = [(i, t, "x", None, 0.5) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, key string, row bigint, score double")

    return make

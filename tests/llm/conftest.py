import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, id string, label int, size int, digest string, part int, passages string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts (ids 1, 2, ...) or (id, text) pairs, with columns that operators use inside."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, 1)]
        return spark.createDataFrame([(*r, "x", 7, 7, "x", 7, "x") for r in rows], COLUMNS).repartition(3, F.col("doc_id"))

    return build


#: Null, empty, blank, equal and very long texts, made up for the tests.
ODD_TEXTS = [None, "", " \n\t ", "a", "A", "a", "word " * 30_000, "ünï cödé 🙂 text", "x" * 100_000]

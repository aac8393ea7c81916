import os

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """Documents of the small tables and of those with nulls and repeated rows."""
    return {name: spark.read.parquet(os.path.join(data_root, name, "documents.parquet")).cache() for name in ("sf0.01", "odd")}


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Rows made up for the tests: nulls in every column, empty and long texts, repeats, and further
    columns whose names the operators use themselves."""
    texts = [(1, "The quick brown fox jumps over the lazy dog.", "en", "a"), (1, "The quick brown fox jumps over the lazy dog.", "en", "a"),
             (2, None, "en", "a"), (3, "", None, None), (None, "no id here", "en", "b"), (4, " \t\n", "de", "b"), (5, "wort " * 60_000, "de", "b"),
             (6, "x" * 300_000, "en", None), (7, "the cat, the dog and the bird", "en", "c"), (8, "der hund und die katze", "de", "c")]
    rows = [(*t, len(t[1]) if t[1] else None, *range(6)) for t in texts]
    return spark.createDataFrame(rows, DOCUMENTS + ", n int, key int, row int, score int, size int, ranges int")


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], DOCUMENTS)

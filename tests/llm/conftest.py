import os

import pytest

# Rows made up for the tests: nulls, empty and blank texts, ties, repeats, odd characters, a very long text.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "A b\x0bC\x1cd é ü ß",
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen",
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen",
    "ONE two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen",
    "x\nx\n\nx\n | | <b>###",
    "İstanbul ſ K \U0001f600 emoji " * 30,
    "long " * 60_000 + "end",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts as documents, with extra columns whose names an operator might use itself."""
    rows = [(i, t, None if i % 3 else "s", "de", i, "kept") for i, t in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, source string, lang string, n_words long, _quality_kept string"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def texts(spark, sf_small):
    """(doc_id, text) of the small documents table, as Python values."""
    return [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def sf_large(sf_mid):
    return os.path.join(os.path.dirname(sf_mid), "sf0.1")

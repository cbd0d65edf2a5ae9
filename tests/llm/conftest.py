import os

import pytest
from pyspark.sql import types as T

DOCUMENT = "doc_id long, text string, lang string, source string, id string, body int"


@pytest.fixture()
def docs_of(spark):
    """Builds documents from texts; the columns `id` and `body` clash with names that jobs use inside."""

    def build(texts, langs=None):
        rows = [(k, t, (langs or {}).get(k), None, "x", 1) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return build


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], T._parse_datatype_string(DOCUMENT))


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder

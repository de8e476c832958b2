"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import write_dataset, edge_case_documents, read_stored_rows
from tests.support import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, tmp_path):
    """Return a directory containing a ``documents`` table, and its (doc_id, text, source) rows."""
    if request.param == "sample":
        data_dir = str(request.getfixturevalue("data_root") / "sf0.001")
    else:
        data_dir = write_dataset(
            tmp_path, edge_case_documents() if request.param == "odd" else []
        )
    return data_dir, read_stored_rows(data_dir)

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """The sample documents keyed by ``doc_id``, in ascending order."""
    rows = (
        pq.read_table(os.path.join(corpus_dir, "documents.parquet"))
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row for row in rows}

import pytest

from frayscan.llm.queries import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_docs(spark, sample):
    return read_table(spark, sample.dir, "documents", spread=True)


@pytest.fixture(scope="session")
def sample_texts(sample):
    return {row["doc_id"]: row["text"] for row in sample.rows("documents")}


@pytest.fixture(scope="session")
def is_good(sample):
    return {row["doc_id"]: row["quality"] == 1 for row in sample.rows("labels")}

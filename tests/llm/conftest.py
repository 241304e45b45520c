import pytest

from tests.llm.support import read_rows


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Sample document texts keyed by ID, read without Spark."""
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(sample_dir, "documents")
    }

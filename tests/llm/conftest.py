import pytest

from quayside.llm.tokens import read_tokenizer
from quayside.session import create_small_df


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` rows."""
    return lambda rows: create_small_df(spark, rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def labels(spark):
    return lambda rows: create_small_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return read_tokenizer()

import pytest

from tillcast.llm import frames
from tillcast.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def corpus(data_root):
    """Path to a dataset of about a thousand documents, some of them labelled."""
    return f"{data_root}/sf0.01"


@pytest.fixture
def all_keys_hot(monkeypatch):
    """Force joins to salt every key with more than a few rows, simulating hot keys in a large corpus."""
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 3)

import os

import pytest

from tickmark.llm import skew


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the directory of the smallest sample dataset."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def salted(monkeypatch):
    """Treat keys with more than three rows as hot keys, and cap the hot-key list at two."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)

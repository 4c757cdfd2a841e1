import pytest

from sheafwork.llm import blocks


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    """Lower the minimum bucket size so that even small test inputs span multiple buckets."""
    monkeypatch.setattr(blocks, "_FEWEST_KEYS", 16)

"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def many_partitions(many_partitions: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Extend the shared fixture to also disable explicit broadcasts of lookup tables."""
    monkeypatch.setattr("tickwright.llm.documents._MAX_BROADCAST_ROWS", -1)

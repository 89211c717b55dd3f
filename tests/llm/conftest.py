"""Fixtures for the corpus operator tests."""

import pytest

from reelwise.llm import frames, line_dedup


@pytest.fixture
def beyond_broadcast(monkeypatch, many_partitions):
    """Lower the broadcast thresholds so small tables use the same join strategies as large ones."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 2)
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_DIGESTS", 0)

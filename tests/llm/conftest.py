"""Fixtures for the corpus operators."""

from __future__ import annotations

from pathlib import Path

import pytest

from tidetable.llm import lookups


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force the join path used when lookup tables are too large to broadcast."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once per lookup join strategy: broadcast and shuffle."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture(scope="session")
def corpus_dir(small_dir) -> str:
    """Directory of a dataset large enough to contain duplicates, low-quality text and leaks."""
    return str(Path(small_dir).parent / "sf0.01")

"""Fixtures for the corpus operators."""

import pytest

from seatmeter.llm import tasks
from seatmeter.llm.tokenization import Tokenizer, vocabulary_path


@pytest.fixture
def as_at_scale(set_conf, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast joins and AQE coalescing, and shrink slices, so small inputs span partitions and slices."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "7")
    monkeypatch.setattr(tasks, "SLICE_BYTES", 1500)


@pytest.fixture(params=["small", "as at scale"])
def any_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "as at scale":
        request.getfixturevalue("as_at_scale")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer(vocabulary_path())

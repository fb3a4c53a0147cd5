"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from touchline.operators.ordering import SLICE_ROWS_SETTING


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate a large dataset by disabling automatic broadcast joins and lowering the hot-key threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(SLICE_ROWS_SETTING, 3)

"""Table folders for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def medium() -> str:
    """Tables large enough to measure accuracy on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

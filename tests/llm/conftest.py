"""Shared helpers of the tests of the text operators."""

import pytest

from patchpulse.sources.scratch import ScratchTables


@pytest.fixture
def scratch(spark):
    return ScratchTables(spark, "test")

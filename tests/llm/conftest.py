"""Fixtures for the text operator tests."""

import pytest


@pytest.fixture
def without_stack_traces(spark):
    """Disable Spark logging to suppress stack traces from expected failures."""
    spark.sparkContext.setLogLevel("OFF")
    yield
    spark.sparkContext.setLogLevel("ERROR")

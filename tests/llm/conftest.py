"""Shared helpers of the corpus tests."""

import pytest


@pytest.fixture
def frame(spark):
    """Build a DataFrame with an explicit schema over several partitions."""
    def build(rows, schema, parts=3):
        return spark.createDataFrame(rows, schema).repartition(parts)
    return build

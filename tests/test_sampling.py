"""Exact stratified split and seeded sampling."""

import pytest

from textsieve.operators.classifiers import balanced_weights


def test_balanced_weights_sum(spark):
    df = spark.createDataFrame([(i, "a" if i < 9 else "b") for i in range(12)] + [(99, None)],
                               "row_id long, class string")
    rows = balanced_weights(df).collect()
    assert sum(r.weight for r in rows) == pytest.approx(12)
    assert sum(r.weight for r in rows if r["class"] == "b") == pytest.approx(6)

"""Spelling, calibration, merging, label review and backtest, against plain Python and their laws."""

import re
from collections import defaultdict

import pytest

from textsieve.operators.evaluation import calibrated_scores
from textsieve.operators.spelling import one_letter_corrections
from textsieve.plans import labels, metrics


def one_apart(a, b):
    """Whether one letter inserted, dropped or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def corrections(counts):
    found = {}
    for term, n in counts.items():
        fits = [(-m, w) for w, m in counts.items() if m >= 10 * n and len(term) > 3 and one_apart(term, w)]
        if fits:
            found[term] = (n, min(fits)[1], -min(fits)[0])
    return found


def test_corrections_equal_all_pairs(spark):
    counts = {"casa": 50, "cassa": 5, "caza": 5, "cas": 50, "cosa": 50, "casas": 6, "asa": 2, "ca": 900, "cancion": 1,
              "canción": 10, "cancio": 1, "aaaa": 1, "aaaaa": 10, "aaa": 10, "b" * 3000: 1, "b" * 2999 + "c": 20, "𝒜bcd": 1, "bcd": 30}
    words = spark.createDataFrame(list(counts.items()), "word string, n_posts long")
    got = {r[0]: tuple(r)[1:] for r in one_letter_corrections(words).collect()}
    assert got == corrections(counts) and got["cassa"] == (5, "casa", 50) and len(got) == 6
    assert one_letter_corrections(words.limit(0)).count() == 0


def pooled(points):
    """Least-squares rising fit of (score, posts, positive posts), by merging neighbours that fall."""
    blocks = []
    for score, n, positive in sorted(points):
        blocks.append([positive, n, [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: p / n for p, n, scores in blocks for s in scores}


def test_calibration_equals_pooling(spark, small):
    scores = defaultdict(lambda: defaultdict(list))
    for r in metrics.positive_scores(spark, small).collect():
        scores[r.model_name][r.score].append(r.y_true)
    expected = {(m, s): p for m, own in scores.items()
                for s, p in pooled([(s, len(y), sum(y)) for s, y in own.items()]).items()}
    got = metrics.calibrated_scores(spark, small).collect()
    assert {(r.model_name, r.score): r.probability for r in got} == pytest.approx(expected) and len(got) == len(expected)
    assert all((r.n_posts, r.n_positive) == (len(y), sum(y)) for r in got for y in [scores[r.model_name][r.score]])


def test_calibration_of_odd_scores(spark):
    inf = float("inf")
    rows = [("m", 1, -inf), ("m", 0, -inf), ("m", 0, -0.0), ("m", 1, 0.0), ("m", 1, inf), ("m", 1, float("nan")), ("one", 0, 2.0)]
    scores = spark.createDataFrame(rows, "model_name string, y_true int, score double")
    got = {(r.model_name, r.score): tuple(r)[2:] for r in calibrated_scores(scores).collect()}
    assert got == {("m", -inf): (2, 1, 0.5), ("m", 0.0): (2, 1, 0.5), ("m", inf): (1, 1, 1.0), ("one", 2.0): (1, 0, 0.0)}
    assert calibrated_scores(scores.limit(0)).count() == 0

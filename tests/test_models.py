"""Classifiers on made-up separable posts, and Naive Bayes by hand."""

import math

import pytest
from pyspark.sql import functions as F

from textsieve.functions.ngrams import CHAR
from textsieve.operators import classifiers as C
from textsieve.operators.features import fit_tfidf, long_weights, to_vectors

# Made-up posts: class "riesgo" always mentions fasting words.
TRAIN = ([(i, "ayuno total hoy ayuno", "riesgo") for i in range(20)]
         + [(100 + i, "futbol con amigos hoy", "control") for i in range(20)]
         + [(200 + i, "ayuno y nada mas", "riesgo") for i in range(5)]
         + [(300 + i, "cine con amigos", "control") for i in range(5)])
TEST = [(1000, "ayuno otra vez"), (1001, "amigos y futbol"), (1002, None)]


@pytest.fixture(scope="module")
def prepared(spark):
    train = spark.createDataFrame(TRAIN, "row_id long, tweet_text string, class string")
    test = spark.createDataFrame(TEST, "row_id long, tweet_text string")
    tfidf = fit_tfidf(train, "tweet_text", CHAR)
    arrays = tfidf.transform(train, keep=("class",)).persist()
    return tfidf, arrays, to_vectors(arrays, tfidf.size).persist(), tfidf.transform(test)


@pytest.mark.parametrize("fit", [
    lambda v: C.fit_linear_svm(v, "class", c=0.5, balanced=True),
    lambda v: C.fit_logistic(v, "class", balanced=True),
    lambda v: C.fit_random_forest(v, "class", num_trees=10, max_depth=5),
])
def test_separable_posts_are_learned(prepared, fit):
    tfidf, _, vectors, test_arrays = prepared
    model = fit(vectors)
    assert model.labels == ["control", "riesgo"]
    got = {r.row_id: r for r in model.predict(to_vectors(test_arrays, tfidf.size)).collect()}
    assert got[1000].predicted == "riesgo" and got[1001].predicted == "control"
    if model.score_from == "rawPrediction":
        for r in got.values():
            assert (r.score > 0) == (r.predicted == "riesgo")


def test_naive_bayes_matches_hand_computation(prepared):
    tfidf, arrays, _, test_arrays = prepared
    model = C.fit_naive_bayes(arrays, "class", tfidf.size)
    rows = long_weights(arrays, keep=("class",)).where(F.col("idx").isNotNull()).collect()
    v = tfidf.size
    n_ct, n_c = {}, {}
    for r in rows:
        n_ct[(r["class"], r.idx)] = n_ct.get((r["class"], r.idx), 0.0) + r.weight
        n_c[r["class"]] = n_c.get(r["class"], 0.0) + r.weight
    prior = {"control": math.log(25 / 50), "riesgo": math.log(25 / 50)}
    test_rows = long_weights(test_arrays).collect()
    got = {r.row_id: r for r in model.predict(test_arrays).collect()}
    for rid in (1000, 1001, 1002):
        scores = {}
        for c in ("control", "riesgo"):
            s = prior[c]
            for t in test_rows:
                if t.row_id == rid and t.idx is not None:
                    s += t.weight * math.log((n_ct.get((c, t.idx), 0.0) + 1) / (n_c[c] + v))
            scores[c] = s
        best = max(scores.values())
        p = math.exp(scores["riesgo"] - best) / sum(math.exp(s - best) for s in scores.values())
        assert got[rid].score == pytest.approx(p)
        assert got[rid].predicted == ("riesgo" if scores["riesgo"] > scores["control"]
                                      else "control")

"""Metrics on small prediction tables with known answers."""

import pytest

from textsieve.operators import evaluation as E

G = ("m",)


def preds(spark, rows):
    return spark.createDataFrame([("x",) + r for r in rows],
                                 "m string, row_id long, real string, predicted string, score double")


@pytest.fixture(scope="module")
def five(spark):
    return preds(spark, [(1, "a", "a", 0.1), (2, "a", "a", 0.4), (3, "a", "b", 0.7),
                         (4, "b", "a", 0.4), (5, "b", "b", 0.9)])


def test_accuracy_f1_auc(five):
    conf = E.confusion_counts(five, G)
    assert E.accuracy(conf, G).first()["accuracy"] == pytest.approx(0.6)
    assert E.weighted_f1(conf, G).first()["weighted_f1"] == pytest.approx(0.6)
    auc = E.roc_auc(E.positive_scores(five, G), G).first()["roc_auc"]
    assert auc == pytest.approx(0.75)


def test_confusion_and_report(five):
    conf = E.confusion_counts(five, G)
    cells = {(r.real_label, r.predicted_label): r.n for r in E.confusion_matrix(conf, G).collect()}
    assert cells == {("a", "a"): 2, ("a", "b"): 1, ("b", "a"): 1, ("b", "b"): 1}
    report = {r.label: r for r in E.classification_report(conf, G).collect()}
    assert report["a"].f1 == pytest.approx(2 / 3) and report["b"].f1 == pytest.approx(0.5)
    assert report["accuracy"].precision is None and report["accuracy"].support == 5
    assert report["weighted avg"].f1 == pytest.approx(0.6)


def test_three_classes_and_unpredicted_class(spark):
    p = preds(spark, [(1, "a", "a", None), (2, "b", "a", None), (3, "c", "c", None),
                      (4, "c", "a", None)])
    conf = E.confusion_counts(p, G)
    report = {r.label: r for r in E.classification_report(conf, G).collect()}
    assert report["b"].precision == 0.0 and report["b"].f1 == 0.0
    assert len(E.confusion_matrix(conf, G).collect()) == 9


def test_null_truth_and_single_class(spark):
    p = preds(spark, [(1, None, "a", 0.2), (2, "a", "a", 0.3)])
    assert E.accuracy(E.confusion_counts(p, G), G).first()["n"] == 1
    assert E.roc_auc(E.positive_scores(p, G), G).first()["roc_auc"] is None


def test_auc_matches_pairwise_count(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.choice("ab"), "a", float(rnd.randint(0, 30))) for i in range(400)]
    p = preds(spark, rows)
    got = E.roc_auc(E.positive_scores(p, G), G, buckets=8).first()["roc_auc"]
    pos = [s for _, r, _, s in rows if r == "b"]
    neg = [s for _, r, _, s in rows if r == "a"]
    want = sum((x > y) + 0.5 * (x == y) for x in pos for y in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want)


def test_error_sets_partition_results(spark):
    results = spark.createDataFrame(
        [("x", 1, "t", "a", "a"), ("x", 2, "t", None, "a"), ("x", 3, "t", "b", "a")],
        "model_name string, row_id long, text string, real string, predicted string")
    right = {r.row_id for r in E.correct_predictions(results).collect()}
    wrong = {r.row_id for r in E.incorrect_predictions(results).collect()}
    assert right == {1} and wrong == {2, 3}
    assert {r.row_id for r in E.false_positives(results, "a").collect()} == {2, 3}
    assert E.false_negatives(results, "b").count() == 1

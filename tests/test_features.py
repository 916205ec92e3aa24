"""N-grams and TF-IDF against hand-worked values."""

import math

import pytest

from textsieve.functions.ngrams import CHAR, WORD_ANALYZER
from textsieve.operators.features import fit_tfidf, long_weights, term_counts


def docs(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "row_id long, tweet_text string")


def test_char_grams_of_a_word(spark):
    got = {(r.term, r.n) for r in term_counts(docs(spark, ["hi"]), "row_id", "tweet_text", CHAR)
           .collect()}
    assert got == {(" ", 2), ("h", 1), ("i", 1), (" h", 1), ("hi", 1), ("i ", 1)}


def test_word_grams_skip_single_letters(spark):
    got = {(r.term, r.n) for r in term_counts(docs(spark, ["a hola y mundo hola"]), "row_id",
                                              "tweet_text", WORD_ANALYZER).collect()}
    assert got == {("hola", 2), ("mundo", 1), ("hola mundo", 1), ("mundo hola", 1)}


def test_no_tokens_give_no_rows(spark):
    assert term_counts(docs(spark, [None, "", "  "]), "row_id", "tweet_text", CHAR).count() == 0


def test_worked_holdout_example(spark):
    # Both training texts have the grams " ", " s", "o" and "s", so each weighs 1 in idf.
    train = docs(spark, ["rojo sol", "se oyó"])
    model = fit_tfidf(train, "tweet_text", CHAR, sublinear=True)
    assert model.terms == [" ", " s", "o", "s"]
    assert all(abs(v - 1.0) < 1e-12 for v in model.idf())
    got = {model.terms[r.idx]: r.weight for r in long_weights(model.transform(docs(spark, ["oso"]))).collect()}
    double = 1 + math.log(2)
    norm = math.sqrt(2 * double ** 2 + 1)
    assert got == pytest.approx({" ": double / norm, "o": double / norm, "s": 1 / norm})


def test_rows_have_unit_norm_or_zero_row(spark):
    train = docs(spark, ["hola hola", "hola mundo", "zzz", None])
    model = fit_tfidf(train, "tweet_text", CHAR)
    rows = long_weights(model.transform(train)).collect()
    norms = {}
    for r in rows:
        norms.setdefault(r.row_id, []).append(r)
    assert set(norms) == {0, 1, 2, 3}
    for rid, items in norms.items():
        if items[0].idx is None:
            assert len(items) == 1 and items[0].weight == 0.0
        else:
            assert math.isclose(sum(x.weight ** 2 for x in items), 1.0, rel_tol=1e-9)


def test_cap_and_min_df(spark):
    train = docs(spark, ["aa bb cc", "aa bb", "aa"])
    model = fit_tfidf(train, "tweet_text", WORD_ANALYZER, sublinear=False, max_features=1)
    assert model.terms == ["aa"]
    with pytest.raises(ValueError):
        fit_tfidf(docs(spark, ["uno", "dos"]), "tweet_text", WORD_ANALYZER)


def test_test_terms_never_enter_vocabulary(spark):
    model = fit_tfidf(docs(spark, ["abc abc", "abc"]), "tweet_text", WORD_ANALYZER)
    rows = long_weights(model.transform(docs(spark, ["xyz xyz"]))).collect()
    assert model.terms == ["abc"] and rows[0].idx is None and rows[0].weight == 0.0

"""Cleaning rules on literal inputs, odd ones included."""

import pytest
from pyspark.sql import functions as F

from textsieve.functions import text as T
from textsieve.functions.slang import slang_map

# Slang dictionary rows for the tests (a few real entries plus an emoticon).
DICT = [("xq", "porque", "abreviatura"), ("tqm", "te quiero mucho", "abreviatura"),
        ("xd", "riendo", "emocion"), (":(", "triste", "emocion"),
        ("mia", "bulimia", "dominio"), ("thinspo", "inspiracion delgada", "dominio")]


def one(spark, fn, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(fn(F.col("t")).alias("o")).first()["o"]


@pytest.fixture(scope="module")
def slang(spark):
    return slang_map(spark.createDataFrame(DICT, "term string, expansion string, category string"))


@pytest.mark.parametrize("fn,value,expected", [
    (T.remove_urls, "ver http://a.example/x?y=1 luego", "ver  luego"),
    (T.remove_urls, "awwww", "a"),
    (T.remove_urls, "http", "http"),
    (T.remove_urls, "HTTP://X", "HTTP://X"),
    (T.remove_mentions, "gracias @ana_9 !", "gracias  !"),
    (T.remove_mentions, "@niño_7!", "!"),
    (T.remove_mentions, "a@b.com", "a.com"),
    (T.remove_mentions, "a @ b", "a @ b"),
    (T.normalize_hashtags, "#Lunes gris", "Lunes gris"),
    (T.normalize_hashtags, "##x #a#b", "#x ab"),
    (T.normalize_hashtags, "# lone", "# lone"),
    (T.normalize_whitespace, "uno   dos\t tres", "uno dos tres"),
    (T.normalize_whitespace, "a \tb\n", "a b"),
    (T.normalize_whitespace, "   ", ""),
    (T.lowercase, "BUEN Día", "buen día"),
    (T.lowercase, "ÑANDÚ Á", "ñandú á"),
    (T.clean_text_light, "#XD HTTP://A.B", "xd"),
    (T.clean_text_light, "@solo", ""),
])
def test_rules(spark, fn, value, expected):
    assert one(spark, fn, value) == expected


@pytest.mark.parametrize("fn", [T.lowercase, T.remove_urls, T.remove_mentions,
                                T.normalize_hashtags, T.normalize_whitespace,
                                T.clean_text_light])
def test_null_passes_through(spark, fn):
    assert one(spark, fn, None) is None


def test_idempotent(spark):
    once = one(spark, T.normalize_whitespace, "  a \t\t b  ")
    assert one(spark, T.normalize_whitespace, once) == once
    low = one(spark, T.lowercase, "ÀÉ Σ")
    assert one(spark, T.lowercase, low) == low


@pytest.mark.parametrize("value,expected", [
    ("¿xq? tqm", "porque te quiero mucho"),
    (":( mía XQ", ":( mía XQ"),
    ("mia", "bulimia"),
    ("", ""),
    ("   ", ""),
])
def test_expand_slang(spark, slang, value, expected):
    assert one(spark, lambda c: T.expand_slang(c, slang), value) == expected


def test_full_clean_order(spark, slang):
    assert one(spark, lambda c: T.clean_text(c, slang), "#XD HTTP://A.B") == "riendo"
    assert one(spark, lambda c: T.clean_text(c, slang), None) is None


def test_large_dictionary_cleans_every_term(spark):
    terms = spark.range(25_000).selectExpr("concat('t', id) AS term", "concat('x y', id) AS expansion")
    rows = spark.range(0, 25_000, 97).selectExpr("id", "concat('¿T', id, '? t', id, 'z') AS t")
    got = rows.select("id", T.clean_text("t", slang_map(terms)).alias("o")).collect()
    assert len(got) == 258 and all(r.o == f"x y{r.id} t{r.id}z" for r in got)


def test_text_length_counts_code_points(spark):
    assert one(spark, T.text_length, "a😀é") == 3
    assert one(spark, T.text_length, "") == 0
    assert one(spark, T.text_length, None) is None

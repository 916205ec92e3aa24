"""Likely misspellings: rare words one letter away from far more common ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_each_letter(word: Column, mark: str) -> Column:
    """The word with each of its letters in turn replaced by ``mark``."""
    return F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.lit(mark), F.substring(word, i + 1, F.char_length(word))))


def one_letter_corrections(words: DataFrame, ratio: int = 10, min_letters: int = 4) -> DataFrame:
    """``(term, n_posts, expansion, expansion_posts)`` for words of the table (``word``, ``n_posts``).

    ``expansion`` is the most frequent word that inserting, dropping or replacing one letter
    makes of the term, and has at least ``ratio`` times its posts; of equally frequent
    words it is the first in code-point order.

    Two words are one letter apart if they agree on a form: a word with one letter masked
    (replaced), or one word that equals another without a letter. Each form keeps only its most frequent word, so no
    pairs of words are built. Forms are hashed, which keeps those of very long words short.
    """
    word = F.col("word")
    masked, cut = _without_each_letter(word, "*"), _without_each_letter(word, "")
    longer = lambda forms: F.transform(forms, lambda f: F.concat(F.lit("+"), f))
    shorter = lambda forms: F.transform(forms, lambda f: F.concat(F.lit("-"), f))
    hashed = lambda *forms: F.explode(F.array_distinct(F.transform(F.concat(*forms), F.md5))).alias("form")
    # The least of these is the most frequent word, and the first of equal ones.
    found = F.struct((-F.col("n_posts")).alias("rank"), "word")
    best = (words.where(F.col("n_posts") >= ratio).select(found.alias("found"), hashed(masked, longer(cut), shorter(F.array(word))))
            .groupBy("form").agg(F.min("found").alias("found")))
    terms = words.where(F.char_length(word) >= min_letters).select(
        F.col("word").alias("term"), "n_posts", hashed(masked, longer(F.array(word)), shorter(cut)))
    return (terms.join(best, "form").groupBy("term", "n_posts").agg(F.min("found").alias("found"))
            .select("term", "n_posts", F.col("found.word").alias("expansion"), (-F.col("found.rank")).alias("expansion_posts"))
            .where(F.col("expansion_posts") >= ratio * F.col("n_posts")))

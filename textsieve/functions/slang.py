"""Slang dictionaries as Spark columns."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.functions.text import WORD, term_bucket, token_key, whitespace_tokens


def matchable_terms(dictionary: DataFrame, term_col: str = "term",
                    expansion_col: str = "expansion") -> DataFrame:
    """Terms that a token key can equal: those made only of word characters.

    A token's key never holds punctuation, so a term such as ``:(`` can
    never match; dropping such terms up front changes no result.
    """
    return (dictionary
            .where(F.col(term_col).rlike(rf"^{WORD}+$"))
            .select(F.col(term_col).alias("term"),
                    F.col(expansion_col).alias("expansion"))
            .dropDuplicates(["term"]))


def slang_map(dictionary: DataFrame, term_col: str = "term",
              expansion_col: str = "expansion") -> Column:
    """The dictionary as one literal: small maps ``term -> expansion`` by hash of the term.

    A lookup reads a map of a few terms whatever the size of the dictionary, so
    cleaning stays a map over the rows. The dictionary is a list that people
    keep; it is read on the driver.
    """
    return lookup_column(lookup_text(matchable_terms(dictionary, term_col, expansion_col)))


def lookup_text(terms: DataFrame) -> str:
    """A table of (``term``, ``expansion``) as JSON text of small maps, for ``lookup_column``."""
    rows = terms.select("term", F.coalesce("expansion", F.lit("")).alias("expansion"))
    buckets = max(1, rows.count() // 4)
    found = rows.select(term_bucket(F.col("term"), F.lit(buckets)).alias("b"), "term", "expansion").collect()
    maps: list[dict] = [{} for _ in range(buckets)]
    for r in found:
        maps[r["b"]][r["term"]] = r["expansion"]
    return json.dumps(maps, ensure_ascii=False)


def lookup_column(text: str) -> Column:
    """The maps of ``lookup_text`` as a literal column."""
    return F.from_json(F.lit(text), "array<map<string,string>>")


def slang_hits(df: DataFrame, id_col: str, text_col: str,
               dictionary: DataFrame, term_col: str = "term",
               expansion_col: str = "expansion") -> DataFrame:
    """``(id, term)`` for every token of ``text_col`` whose key is a term."""
    terms = matchable_terms(dictionary, term_col, expansion_col).select("term")
    tokens = (df.select(id_col, F.explode(whitespace_tokens(text_col)).alias("tok"))
              .select(id_col, token_key(F.col("tok")).alias("term")))
    return tokens.join(terms, "term", "inner")


__all__ = ["slang_map", "lookup_text", "lookup_column", "matchable_terms", "slang_hits"]

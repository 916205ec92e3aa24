"""TF-IDF over character or word n-grams.

Fitting reads the corpus once: each task counts the grams of its own rows, a
slice of them at a time, and only the sums per term are shuffled. The kept
vocabulary (at most ``max_features`` terms) is collected as the model state.
Transforming is a map over the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsieve.functions.ngrams import CHAR, count_grams, gram_words, slices

DEFAULT_MAX_FEATURES = 10_000


def term_counts(df: DataFrame, id_col: str, text_col: str, analyzer: str = CHAR) -> DataFrame:
    """``(id, term, n)``: each distinct gram of a row with its count."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in slices(batch.column(1)):
                g = count_grams(words, analyzer)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(g.row + at)), g.terms.take(pa.array(g.term)), pa.array(g.n)],
                    names=[id_col, "term", "n"])

    words = df.select(id_col, gram_words(text_col, analyzer).alias("_words"))
    return words.mapInArrow(counted, T.StructType([words.schema[0]]).add("term", "string").add("n", "long"))


def vocabulary_stats(df: DataFrame, text_col: str, analyzer: str = CHAR) -> DataFrame:
    """``(term, df, total)`` over the corpus: document frequency and raw count."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in slices(batch.column(0)):
                g = count_grams(words, analyzer)
                totals = np.bincount(g.term, g.n, len(g.terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [g.terms, pa.array(np.bincount(g.term, minlength=len(g.terms))), pa.array(totals)],
                    names=["term", "df", "total"])

    return (df.select(gram_words(text_col, analyzer).alias("_words"))
            .mapInArrow(counted, "term string, df bigint, total bigint")
            .groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total")))


def top_terms(stats: DataFrame, min_df: int = 2,
              max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """Terms in at least ``min_df`` documents, the ``max_features`` most frequent.

    Ties at the cut are broken by term; the result is a distributed top-k.
    """
    return (stats.where(F.col("df") >= min_df)
            .orderBy(F.desc("total"), F.asc("term")).limit(max_features))


def _weigher(terms: list[str], idf: list[float], analyzer: str, sublinear: bool) -> Callable[[Column], Column]:
    """A column function from words to the sorted ``indices`` and unit-norm ``values`` of their known grams."""
    @F.arrow_udf("indices array<int>, values array<double>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, weights, size = pa.array(terms, pa.string()), np.array(idf), len(terms)
        for batch in batches:
            for _, words in slices(batch):
                g = count_grams(words, analyzer)
                index = pc.index_in(g.terms, value_set=vocabulary).fill_null(-1).to_numpy()[g.term]
                known, most = index >= 0, g.n.max(initial=0) + 1
                # Row, index and count as one number, which sorts faster than their order would be found.
                place, n = np.divmod(np.sort(((g.row * size + index) * most + g.n)[known]), most)
                row, index = np.divmod(place, size)
                raw = (1.0 + np.log(n) if sublinear else n) * weights[index]
                norms = np.sqrt(np.bincount(row, raw * raw, len(words)))
                ends = np.cumsum(np.bincount(row, minlength=len(words)))
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(offsets, pa.array(index.astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(raw / norms[row]))], names=["indices", "values"])

    return weigh


@dataclass
class TfidfModel:
    """Fitted vocabulary and IDF; terms are numbered in code-point order."""

    analyzer: str
    sublinear: bool
    n_docs: int
    terms: list[str]
    df: list[int]
    total: list[int]
    _vocab: DataFrame | None = field(default=None, repr=False, compare=False)

    @property
    def size(self) -> int:
        return len(self.terms)

    def idf(self) -> list[float]:
        """``ln((1 + N) / (1 + df)) + 1``: a term in every document weighs 1."""
        return [math.log((1 + self.n_docs) / (1 + d)) + 1.0 for d in self.df]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """``(term, idx, total, df, idf)``, one row per kept term."""
        if self._vocab is None or self._vocab.sparkSession is not spark:
            rows = list(zip(self.terms, range(self.size), self.total, self.df, self.idf()))
            self._vocab = spark.createDataFrame(
                rows, "term string, idx int, total bigint, df bigint, idf double")
        return self._vocab

    def transform(self, df: DataFrame, id_col: str = "row_id", text_col: str = "tweet_text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
        """``(id, *keep, indices, values)``: sorted term indices and unit-norm weights.

        A row without known terms keeps empty arrays. Rows are counted and
        weighted in place; nothing is shuffled.
        """
        weigh = _weigher(self.terms, self.idf(), self.analyzer, self.sublinear)
        weighted = df.select(id_col, *keep, weigh(gram_words(text_col, self.analyzer)).alias("_weighted"))
        return weighted.select(id_col, *keep, "_weighted.indices", "_weighted.values")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary and settings as Parquet under ``path``."""
        self.vocabulary(spark).write.parquet(f"{path}/vocabulary")
        spark.createDataFrame(
            [(self.analyzer, self.sublinear, self.n_docs)],
            "analyzer string, sublinear boolean, n_docs bigint").write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TfidfModel":
        s = spark.read.parquet(f"{path}/settings").first()
        rows = spark.read.parquet(f"{path}/vocabulary").orderBy("idx").collect()
        return cls(s["analyzer"], s["sublinear"], s["n_docs"], [r["term"] for r in rows],
                   [r["df"] for r in rows], [r["total"] for r in rows])


def fit_tfidf(df: DataFrame, text_col: str = "tweet_text", analyzer: str = CHAR,
              sublinear: bool = True, min_df: int = 2,
              max_features: int = DEFAULT_MAX_FEATURES) -> TfidfModel:
    """Fit the vocabulary and IDF; every row counts as a document."""
    if not max_features or max_features <= 0:
        raise ValueError("max_features must be a positive cap")
    kept = top_terms(vocabulary_stats(df, text_col, analyzer), min_df, max_features).collect()
    if not kept:
        raise ValueError("empty vocabulary: no term occurs in enough documents")
    kept.sort(key=lambda r: r["term"])
    n_docs = df.count()
    return TfidfModel(analyzer, sublinear, n_docs, [r["term"] for r in kept],
                      [r["df"] for r in kept], [r["total"] for r in kept])


def long_weights(arrays: DataFrame, id_col: str = "row_id",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, *keep, idx, weight)``; a row with no known term gives ``(NULL, 0)``."""
    z = arrays.select(id_col, *keep, F.explode_outer(
        F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v"))).alias("z"))
    return z.select(id_col, *keep, F.col("z.i").cast("int").alias("idx"),
                    F.coalesce(F.col("z.v"), F.lit(0.0)).alias("weight"))


def to_vectors(arrays: DataFrame, size: int, out_col: str = "features") -> DataFrame:
    """Replace the index and weight arrays by an MLlib sparse vector column."""
    @F.arrow_udf(VectorUDT())
    def vector(indices: pa.Array, values: pa.Array) -> pa.Array:
        n = len(indices)
        return pa.StructArray.from_arrays([pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, size, np.int32)),
                                           indices, values], names=["type", "size", "indices", "values"])

    return arrays.withColumn(out_col, vector("indices", "values")).drop("indices", "values")

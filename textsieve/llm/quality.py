"""Text quality classifier: hashed word n-grams and logistic regression trained online."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.tables import by_slices

SPACE_BITS = 18
SAME = np.uint64(1 << 16)  # the shape of a word that repeats the one before
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]|_")


@dataclass(frozen=True)
class Model:
    """Weights of hashed n-grams and the constant term."""

    weights: np.ndarray
    bias: float


class _Codes(dict):
    """A code per distinct token: 48 bits for the word, the low 16 for its shape."""

    def __missing__(self, token: str) -> int:
        if token[0].isalpha():
            letters = "A" if token.isupper() and len(token) > 1 else "a"
            shape = "Aa" if token.istitle() and len(token) > 1 else letters
        else:
            shape = "0" if token[0].isdigit() else token
        if len(self) > 100_000:  # a worker's memory stays bounded
            self.clear()
        self[token] = code = _hash(token.lower()) & ~0xFFFF | _hash(shape) & 0xFFFF
        return code


def _hash(token: str) -> int:
    return xxhash.xxh64_intdigest(token.encode("utf-8", "replace"))


def features(text: str | None, codes: dict) -> np.ndarray:
    """Places of a text's n-grams in the weight table, repeats included.

    Words count as single words and pairs, and their shapes (capitals,
    digits, the symbol itself, or "same as the word before") as singles,
    pairs and triples, so that layouts are learnt apart from vocabulary.
    """
    tokens = TOKEN.findall(text or "")
    if not tokens:
        return np.zeros(0, np.int64)
    both = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    words, shapes = both >> np.uint64(16), both & np.uint64(0xFFFF)
    shapes[1:][words[1:] == words[:-1]] = SAME
    mix, rise = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x632BE59BD9B4E019)
    grams = [words, words[:-1] * mix + words[1:], shapes, shapes[:-1] * mix + shapes[1:],
             (shapes[:-2] * mix + shapes[1:-1]) * rise + shapes[2:]]
    return (np.concatenate(grams) * mix >> np.uint64(64 - SPACE_BITS)).astype(np.int64)


def _train(rows: Iterator[tuple[np.ndarray, int]], alpha: float, beta: float, l1: float,
           l2: float) -> Model:
    """Follow the regularised leader, one row at a time."""
    size = (1 << SPACE_BITS) + 1  # the last place is the constant term
    z, n = np.zeros(size), np.zeros(size)
    for found, label in rows:
        at, counts = np.unique(found, return_counts=True)
        at = np.append(at, size - 1)
        x = np.append(_values(counts, len(found)), 1.0)
        zs, ns = z[at], n[at]
        w = _weights(zs, ns, alpha, beta, l1, l2)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        z[at] += g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * w
        n[at] += g * g
    w = _weights(z, n, alpha, beta, l1, l2)
    return Model(w[:-1].astype(np.float32), float(w[-1]))


def _values(counts: np.ndarray, total: int) -> np.ndarray:
    """Feature values: shares of the text's n-grams, scaled to be near one in all."""
    return 10.0 * counts / total


def _weights(z, n, alpha, beta, l1, l2):
    w = -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2)
    return np.where(np.abs(z) <= l1, 0.0, w)


def fit(docs: DataFrame, labels: DataFrame, label: str, text: str = "text",
        doc_id: str = "doc_id", sample: int = 12_000, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.1) -> Model | None:
    """Train on at most ``sample`` labelled documents; None if there are none.

    The sample is the labelled ids of the smallest hashes, so it is the same
    for every partitioning. Only its rows, a bounded number, go to the one
    task that trains; the weights come back as one row. Null labels and null
    ids are left out, and repeated labels of an id count once.
    """
    chosen = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .dropna().groupBy("_id").agg(F.max("_label").alias("_label"))
              .withColumn("_order", F.xxhash64("_id")).orderBy("_order", "_id").limit(sample))
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
            .join(F.broadcast(chosen), "_id").select("_order", "_id", "_text", "_label")
            .repartition(1).sortWithinPartitions("_order", "_id", "_text"))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, seen = _Codes(), [0]

        def read():
            for batch in batches:
                for t, y in zip(batch["_text"], batch["_label"]):
                    if len(found := features(t, codes)):
                        seen[0] += 1
                        yield found, y

        model = _train(read(), alpha, beta, l1, l2)
        if seen[0]:
            yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    found = rows.mapInPandas(train, "weights binary, bias double").collect()
    return Model(np.frombuffer(found[0][0], np.float32), found[0][1]) if found else None


def score(text: Column, model: Model | None) -> Column:
    """Probability of label 1 for whole texts.

    A text without words, or null, is scored by the constant term alone;
    without a model every text scores 0.5.
    """
    if model is None:
        return F.lit(0.5)
    # Shipped as a plain value: the table has a fixed size.
    weights, bias = model.weights, model.bias

    def scorer():
        codes = _Codes()

        def one(text: str | None) -> float:
            found = features(text, codes)
            total = 10.0 * float(weights[found].mean(dtype=np.float64)) if len(found) else 0.0
            return float(1 / (1 + np.exp(-np.clip(total + bias, -35, 35))))

        return lambda texts: [one(t) for t in texts]

    return by_slices("double", scorer)(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the ids of the fold that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality",
                   text: str = "text", doc_id: str = "doc_id",
                   threshold: float = 0.3) -> DataFrame:
    """One row (``doc_id``, ``held_out``, ``score``, ``predicted``) for each row of ``docs``.

    Labels of the held-out fold are never used, so they measure the model.
    """
    model = fit(docs, labels.where(~held_out(F.col(doc_id))), label, text, doc_id)
    return (docs.select(F.col(doc_id).alias("doc_id"), held_out(F.col(doc_id)).alias("held_out"),
                        score(F.col(text), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
              doc_id: str = "doc_id", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, all columns kept."""
    model = fit(docs, labels.where(~held_out(F.col(doc_id))), label, text, doc_id)
    return docs.where(score(F.col(text), model) >= threshold)

"""Passages of documents that copy test items, also edited ones: rare seeds, then alignment."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.tables import by_slices, free_name, row_key, written

#: Thai, Lao, Burmese, Khmer, kana and Chinese characters, which are written without spaces.
UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u1000-\u1049\u1780-\u17d3\u3005-\u3007\u3041-\u309a"
            "\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
            "\U00020000-\U0003ffff")
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
MIX = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation; single characters in scripts without spaces."""
    return WORD.findall((text or "").lower())


def _code(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) | 1


def _seeds(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all sequences of ``length`` words; 0 where a word is unknown."""
    size = max(0, len(codes) - length + 1)
    out, known = np.zeros(size, "u8"), np.ones(size, bool)
    for i in range(length):
        own = codes[i:i + size]
        out = (out ^ own) * np.uint64(MIX)
        out ^= out >> np.uint64(31)
        known &= own > 0
    return np.where(known, out, np.uint64(0))


def _item_seeds(words: list[str], length: int) -> np.ndarray:
    """Seeds of one item; an item of fewer than ``length`` words is a seed as a whole."""
    return np.unique(_seeds(np.array([_code(w) for w in words], "u8"), min(length, len(words)))) \
        if words else np.zeros(0, "u8")


def alignment(item: list[str], passage: list[str]) -> float:
    """Smith-Waterman score of two word sequences, relative to a full copy of the item.

    A matching word counts 1; another, a missing or an added one counts -1.
    """
    numbers: dict[str, int] = {}
    a, b = (np.array([numbers.setdefault(w, len(numbers)) for w in s]) for s in (item, passage))
    if not len(a) or not len(b):
        return 0.0
    steps, row, best = np.arange(len(b) + 1), np.zeros(len(b) + 1, "i8"), 0
    for word in a:
        cells = np.maximum(row - 1, 0)
        cells[1:] = np.maximum(cells[1:], row[:-1] + np.where(b == word, 1, -1))
        # Added words: the best cell to the left, less its distance.
        row = np.maximum.accumulate(cells + steps) - steps
        best = max(best, int(row.max()))
    return best / len(a)


def _passages(docs: DataFrame, items: list[list[str]], length: int) -> DataFrame:
    """Passages around seeds of ``items``: document, words and the seeds they hold."""
    codes = {w: _code(w) for item in items for w in item}
    reach = max(map(len, items), default=0)
    known = {n: np.unique(np.concatenate([_item_seeds(i, length) for i in items if min(length, len(i)) == n]))
             for n in {min(length, len(i)) for i in items if i}}

    def seeded(text: str | None) -> list[tuple[str, np.ndarray]] | None:
        words = words_of(text)
        own_codes = np.fromiter(map(codes.get, words, repeat(0)), "u8", len(words))
        at, seeds = [], []
        for n, of_items in known.items():
            all_seeds = _seeds(own_codes, n)
            places = np.flatnonzero(all_seeds)
            met = all_seeds[places]
            fits = of_items[np.searchsorted(of_items[:-1], met)] == met
            at.append(places[fits])
            seeds.append(met[fits])
        if not sum(map(len, at)):
            return None
        at, seeds = np.concatenate(at), np.concatenate(seeds)
        order = np.argsort(at, kind="stable")
        at, seeds = at[order], seeds[order]
        cuts = np.flatnonzero(np.diff(at) > reach) + 1
        return [(" ".join(words[max(0, own[0] - reach):own[-1] + length + reach]), np.unique(met).view("i8"))
                for own, met in zip(np.split(at, cuts), np.split(seeds, cuts))]

    found = by_slices("array<struct<passage: string, seeds: array<bigint>>>",
                      lambda: lambda texts: [seeded(t) for t in texts])
    return docs.select("doc_id", F.inline_outer(found(F.col("text")))).where("passage is not null")


def _leaks_of(docs: DataFrame, block: DataFrame, length: int, least: float) -> DataFrame:
    """Leaks of the items of ``block``, which a task can hold."""
    spark = docs.sparkSession
    kind = block.schema["item_id"].dataType.simpleString()
    block = block.collect()
    texts = [words_of(r["text"]) for r in block]
    seeds = [(i, int(s)) for i, words in enumerate(texts) for s in _item_seeds(words, length).view("i8")]
    items = spark.createDataFrame(seeds or [(0, 0)], "item int, seed long")
    found = written(_passages(docs, texts, length), "seeded-passages")

    met = found.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("n"))
    counted = items.join(met, "seed")
    usual = counted.groupBy("item").agg(F.percentile("n", 0.5).alias("usual"))
    ranked = written(counted.join(usual, "item").select(
        "seed", "item", (F.col("n") <= F.col("usual")).alias("rare")), "ranked-seeds")
    pairs = (found.select("doc_id", "passage", F.explode("seeds").alias("seed")).join(ranked, "seed")
             .groupBy("doc_id", "passage", "item")
             .agg(F.count("*").alias("n_seeds"), F.max("rare").alias("rare"))
             .where("rare or n_seeds > 1").drop("rare"))

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["score"] = [alignment(texts[i], p.split(" "))
                              for i, p in zip(batch["item"], batch["passage"])]
            yield batch[batch["score"] >= least]

    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], f"item int, item_id {kind}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (pairs.mapInPandas(scores, f"doc_id {kind}, passage string, item int, n_seeds long, score double")
            .join(names, "item").groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score"), F.max_by("passage", "score").alias("passage")))


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id",
               item_text: str = "text", item_id: str = "item_id", length: int = 4,
               least: float = 0.5, block: int = 20_000) -> DataFrame:
    """One row for each document and test item that it copies, with ``score`` and ``passage``.

    Sequences of ``length`` words are seeds. How often the corpus has each one
    decides which count as rare: for each item, those up to the median of its
    seeds. A passage that shares a rare seed with an item, or several others, is
    aligned with it, and counts as a copy from ``least`` of the score of a full
    copy on. Only a single stock phrase leads to no alignment. Test items
    are compared in blocks of ``block``, so that a task holds a bounded number
    of them. An item of fewer than ``length`` words is one seed, so its exact copies
    are found; if it is a single word, every document with that word has one. In
    scripts without spaces, characters count as words. Null and empty texts match
    nothing. A null id stays null, also that of a test item; items without an id
    count as one. Repeated rows count once.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tests = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).dropna(subset="text").distinct()
    blocks = max(1, math.ceil(tests.count() / block))
    found = None
    for i in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        own = _leaks_of(rows, part, length, least)
        found = own if found is None else found.unionAll(own)
    return found if blocks == 1 else found.groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"), F.max_by("passage", "score").alias("passage"))


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text",
                  doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that copy no test item, all columns kept; ids may be null or repeated."""
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, row_key(F.col(doc_id), F.col(text)))
    leaks = written(find_leaks(keyed, items, text, key, **options)
                    .select(F.col("doc_id").alias(key)).distinct(), "leaking-documents")
    return keyed.join(leaks, key, "left_anti").drop(key)

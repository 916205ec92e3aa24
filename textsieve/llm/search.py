"""Ranked search by words over an index whose documents are grouped by length.

The score of a word depends on how often a document has it and on the document's
normaliser, which only its length decides. Documents of one normaliser form a stratum. There
the score of a word is computed once for each number of occurrences, and the most
frequent word of a stratum bounds what its documents can reach, so that a search
visits the strata from the highest bound on and leaves out those that can't matter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.llm.tables import by_slices, written

#: Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
SCALE = 1_000_000_000
POSTINGS = 1_000_000  # words of documents that are searched at once


def terms_of(text: str | None) -> list[str]:
    """Words of a text: runs of ASCII letters and digits and of all other characters."""
    return [t for t in (text or "").encode("utf-8", "replace").translate(PLAIN).decode().split(" ") if t]


@dataclass
class Index:
    """Documents with the words they hold, by normaliser ``m``, and how many there are.

    ``documents`` has one row (``doc_id``, ``m``, ``terms``, ``counts``) for each document with a word.
    """

    documents: DataFrame
    size: int


def build_index(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> Index:
    """Index all words of all documents; those without a word are left out.

    Documents are dealt into parts of even size, which hold a mix of lengths and are
    sorted by normaliser, so that each stratum is shared by all tasks.
    """
    def count(t: str | None) -> tuple:
        found = Counter(terms_of(t))
        return found.total(), list(found), list(found.values())

    counted = by_slices("struct<n: bigint, terms: array<string>, counts: array<int>>",
                        lambda: lambda texts: [count(t) for t in texts])
    found = written(docs.select(F.col(doc_id).alias("doc_id"), counted(F.col(text)).alias("found"))
                    .select("doc_id", "found.*").where("n > 0"), "document-words")
    size, total = found.agg(F.count("*"), F.sum("n")).first()
    m = F.expr(f"100 - 75 + (75 * n * {size}) div {total or 1}")
    placed = (found.select("doc_id", m.alias("m"), "terms", "counts")
              .hint("rebalance").sortWithinPartitions("m"))
    return Index(written(placed, "search-index"), size)


@dataclass
class _Queries:
    """Distinct words of several queries with their weights, and which query has which words how often."""

    terms: list[str]
    weights: np.ndarray
    words: list[tuple[np.ndarray, np.ndarray]]  # numbers of the words and their repeats, by query


class _Postings:
    """Occurrences of the queries' words in some documents, by word, stratum and count."""

    def __init__(self, batch: pa.RecordBatch, queries: _Queries):
        lists = batch.column("terms")
        term = pc.fill_null(pc.index_in(lists.flatten(), value_set=pa.array(queries.terms, pa.string())), -1).to_numpy()
        count = batch.column("counts").flatten().to_numpy().astype("i8")
        self.doc = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())
        m, stratum = np.unique(batch.column("m").to_numpy(), return_inverse=True)
        self.stratum, self.strata = stratum, len(m)
        known = np.flatnonzero(term >= 0)
        group = term[known].astype("i8") * len(m) + stratum[self.doc[known]]
        order = np.lexsort((count[known], group))
        group, self.doc, count = group[order], self.doc[known][order], count[known][order]
        # The score of a count within a stratum, computed once for all words.
        impacts, place = np.unique(group % len(m) << 32 | count, return_inverse=True)
        own, times = m[impacts >> 32], impacts & 0xFFFFFFFF
        self.value = (SCALE * times // (1000 * times + 8 * own))[place] * queries.weights[group // len(m)]
        self.start = np.flatnonzero(np.diff(group, prepend=-1))  # of each word in each stratum
        self.stop = np.append(self.start[1:], len(group))
        self.bound = self.value[self.stop - 1]  # that of the largest count
        self.group_stratum = group[self.start] % len(m)
        self.of_term = np.searchsorted(group[self.start] // len(m), np.arange(len(queries.terms) + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, least: int, top: int,
             rank: np.ndarray) -> list[tuple[int, int]]:
        """(score, document) of the ``top`` documents for one query that reach ``least``."""
        groups, times = _ranges(self.of_term[terms], self.of_term[terms + 1], repeats)
        bounds = np.bincount(self.group_stratum[groups], self.bound[groups] * times, self.strata)
        order, found, at, width = np.argsort(-bounds), [], 0, 1
        while at < len(order) and bounds[order[at]] >= max(least, 1):
            chosen = np.zeros(self.strata, bool)
            chosen[order[at:at + width]] = True
            own = chosen[self.group_stratum[groups]]
            places, again = _ranges(self.start[groups[own]], self.stop[groups[own]], times[own])
            # Sums stay below 2**53, so they are exact.
            scores = np.bincount(self.doc[places], self.value[places] * again, len(rank)).astype("i8")
            reached = np.flatnonzero(scores >= max(least, 1))
            found += zip(scores[reached].tolist(), rank[reached].tolist(), reached.tolist())
            found = sorted(found, key=lambda f: (-f[0], f[1]))[:top]
            least = max(least, found[-1][0]) if len(found) == top else least
            at, width = at + width, 2 * width
        return [(score, doc) for score, _, doc in found]


def _ranges(start: np.ndarray, stop: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the value of each one's range."""
    sizes = stop - start
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), np.repeat(value, sizes)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive documents with about ``POSTINGS`` words together."""
    ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy()) // POSTINGS
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _search(index: Index, texts: list[str], top: int) -> DataFrame:
    """The best documents of each task for queries that a task can hold: ``query``, ``doc_id`` and ``score``."""
    spark = index.documents.sparkSession
    words = [Counter(terms_of(t)) for t in texts]
    terms = sorted(set().union(*words))
    asked = spark.createDataFrame([(t,) for t in terms], "term string")
    # The outer form and the join by name keep Spark from reading the lists twice.
    held = (index.documents.select(F.explode_outer("terms").alias("term")).join(F.broadcast(asked), "term")
            .groupBy("term").agg(F.count("*").alias("n")).collect())
    held = {r["term"]: r["n"] for r in held}
    terms = [t for t in terms if t in held]
    number = {t: i for i, t in enumerate(terms)}
    weights = [math.floor(1000 * math.log((2 * index.size + 2) / (2 * held[t] + 1))) for t in terms]
    queries = _Queries(terms, np.array(weights, "i8"), [
        tuple(np.array([(number[t], n) for t, n in own.items() if t in number], "i8").reshape(-1, 2).T) for own in words])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.words]
        for batch in chain.from_iterable(map(_slices, batches)):
            if not queries.terms:
                continue
            ids = batch.column("doc_id")
            rank = np.empty(len(batch), "i8")
            rank[pc.sort_indices(ids).to_numpy()] = np.arange(len(batch))
            postings = _Postings(batch, queries)
            for i, (own, repeats) in enumerate(queries.words):
                least = best[i][-1][0] if len(best[i]) == top else 1
                new = [(score, ids[doc].as_py()) for score, doc in postings.best(own, repeats, least, top, rank)]
                if new:
                    best[i] = sorted(best[i] + new, key=lambda f: (-f[0], f[1] is None, f[1]))[:top]
        rows = [(i, doc, score) for i, own in enumerate(best) for score, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
            zip(*rows) if rows else ([], [], []), (pa.int32(), id_type, pa.int64()))], ["query", "doc_id", "score"])

    rows = index.documents.select("doc_id", "m", "terms", "counts")
    id_type = rows.limit(0).toArrow().schema.field("doc_id").type
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"query int, doc_id {kind}, score bigint")


def search(index: Index, items: DataFrame, text: str = "text", item_id: str = "item_id", top: int = 10,
           block: int = 1000) -> DataFrame:
    """The ``top`` documents of the index for each text of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A word counts more the rarer it is in the corpus, the more often a document has
    it and the shorter the document is; words that a text repeats count again. Equal
    scores rank by id, null last. Only documents with a score above 0 are listed, so null and
    empty texts find none. Repeated rows of ``items`` count once; texts that share an id
    are ranked apart. Repeated documents are listed each. Items are compared in blocks
    of ``block``, so that a task holds a bounded number of them.
    """
    asked = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).dropna(subset="text").distinct()
    blocks = max(1, math.ceil(asked.count() / block))
    found = None
    for i in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        names = asked.sparkSession.createDataFrame(
            [(n, r["item_id"]) for n, r in enumerate(part)], f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        # Written, so that few large partitions follow the many of the index; each sends on only its best.
        best = written(_search(index, [r["text"] for r in part], top), "found-documents")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        own = (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
               .join(names, "query").select("item_id", "rank", "doc_id", "score"))
        found = own if found is None else found.unionAll(own)
    return found

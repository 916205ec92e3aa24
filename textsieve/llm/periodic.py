"""Periodic runs of words in texts, from a dictionary of basic factors.

For lengths 1, 2, 4 and so on, every sequence of that many words (a factor) gets a
name that only equal sequences of its text share. Where a factor comes again after at
most its own length, the distance is a period, and a stretch of such places with one
distance is a run. Each period belongs to the shortest factor that is at least as long,
so no run is found twice.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.tables import by_slices

FOUND = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept_text: string>"


def periodic_runs(words: np.ndarray, text: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` holds the numbers of the words of several texts, one after the other, and
    ``text`` the number of each word's text. A run has at least ``least`` words and
    ``times`` periods.
    """
    count, found, size = len(words), [np.zeros((0, 3), "i8")], 1
    longest = np.bincount(text).max(initial=0)
    # Words of different texts differ, so factors across a border equal no other.
    places, names = np.arange(count), words.astype("i8") * (int(text.max(initial=0)) + 1) + text
    while len(places) and (size // 2 + 1) * times <= longest:
        order = np.argsort(names, kind="stable")
        places, names = places[order], names[order]
        same = names[1:] == names[:-1]
        distance = np.zeros(count + 1, "i8")
        distance[places[:-1]] = np.where(same, np.diff(places), 0)
        near = np.flatnonzero((2 * distance > size) & (distance <= size))
        first = np.flatnonzero((np.diff(near, prepend=-2) > 1) | (np.diff(distance[near], prepend=0) != 0))
        start, period = near[first], distance[near[first]]
        length = np.diff(np.append(first, len(near))) - 1 + size + period
        runs = np.stack([start, length, period], axis=1)
        found.append(runs[length >= np.maximum(least, times * period)])

        # Only factors that come again can be parts of a longer one that does.
        again = np.append(same, False) | np.append(False, same)
        number = np.full(count + size, -1, "i8")
        number[places[again]] = np.cumsum(np.append(True, ~same))[again]
        places = np.flatnonzero((number[:count] >= 0) & (number[size:] >= 0))
        names = number[places] * (count + 1) + number[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[str | None], least: int, times: int) -> list[tuple]:
    """``FOUND`` of several texts."""
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
    words = [(t or "").encode("utf-8", "replace").split() for t in texts]
    sizes = np.array([len(w) for w in words], "i8")
    starts = np.cumsum(sizes) - sizes
    every = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), "i8", int(sizes.sum()))
    runs = periodic_runs(every, np.repeat(np.arange(len(texts)), sizes), least, times)
    repeats = np.zeros(len(every) + 1, "i8")
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(every)))
    found = []
    for i, own in enumerate(words):
        start = int(starts[i])
        mine = runs[cuts[i]:cuts[i + 1]] - (start, 0, 0)
        if len(mine):
            own = [own[j] for j in np.flatnonzero(kept[start:start + len(own)]).tolist()]
        found.append((int(sizes[i]), list(map(tuple, mine.tolist())), b" ".join(own).decode("utf-8", "replace")))
    return found


def find_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: int = 6,
              times: int = 4) -> DataFrame:
    """One row (``doc_id``, ``n_words``, ``runs``, ``kept_text``) for each row of ``docs``.

    A run is a stretch of words in which each word equals the one ``period`` places
    before, for the smallest such period, and which no word beside it extends. It counts
    from ``least`` words and ``times`` periods on. ``runs`` lists the first word
    (from 0), length and period of each by place, and ``kept_text`` joins the words
    that no run repeats by single spaces. Null and empty texts have no words. Repeated rows
    stay. Runs are found for a slice of texts at once; texts are never split.
    """
    if times < 3:
        raise ValueError("runs of fewer than three periods are not found")
    found = by_slices(FOUND, lambda: lambda texts: runs_of_texts(texts, least, times))
    return docs.select(F.col(doc_id).alias("doc_id"), found(F.col(text)).alias("found")).select("doc_id", "found.*")


def describe_runs(found: DataFrame) -> DataFrame:
    """The number of runs of each text, its strongest one, and digests of all runs and of the kept text.

    The strongest run has most periods; of equal ones the first counts, then that
    with the smaller period. Its columns are null for texts without runs.
    """
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    none = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    best = F.aggregate("runs", none, lambda a, r: F.when(
        a.isNull() | (r["length"] * a["period"] > a["length"] * r["period"]), r).otherwise(a))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("kept_text")).alias("collapsed_sha256"))

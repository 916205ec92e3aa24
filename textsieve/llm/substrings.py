"""Removal of long word sequences that occur earlier in the corpus, by super-k-mers.

Every window of consecutive words has a minimiser: the smallest hash of its
short word sequences. Neighbouring windows mostly share it and travel together,
as one packed string of words, to the bucket of the minimiser. Equal windows
have equal minimisers, so each bucket can tell on its own which windows are new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.tables import written

GRAM = 4  # words that are hashed for a minimiser
ROW = ["doc_id", "row"]


class WordCodes(dict):
    """64-bit codes of words, kept while the cache stays small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def packed_runs(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: first window, number of windows, minimiser.

    A run whose minimiser is met twice in the text is listed twice, since its
    own windows may repeat.
    """
    if len(codes) < window:
        return np.zeros(0, "i4"), np.zeros(0, "i4"), np.zeros(0, "i8")
    grams = np.zeros(len(codes) - GRAM + 1, "u8")
    for i in range(GRAM):
        grams = (grams ^ codes[i:i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    least, width, wanted = grams, 1, window - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    sizes = np.diff(np.append(starts, len(least)))
    keys = least[starts]
    seen, counts = np.unique(grams, return_counts=True)
    if len(seen) < len(grams):
        times = np.where(counts[np.searchsorted(seen, keys)] > 1, 2, 1)
        starts, sizes, keys = (np.repeat(x, times) for x in (starts, sizes, keys))
    return starts.astype("i4"), sizes.astype("i4"), keys.view("i8")


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """One row for each run of windows: its document, ``start``, ``n`` and ``key``."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = split_words(text)
                found.append(packed_runs(np.fromiter(map(codes.__getitem__, words), "u8", len(words)),
                                         window))
            sizes = [len(f[0]) for f in found]
            rows = batch[ROW].loc[batch.index.repeat(sizes)].reset_index(drop=True)
            for i, name in enumerate(("start", "n", "key")):
                rows[name] = np.concatenate([f[i] for f in found])
            yield rows

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(of, f"doc_id {kind}, row int, start int, n int, key long")


def _starts_and_sizes(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of marked runs."""
    return marks >> 32, (marks & 0xFFFFFFFF) >> 1


def _packed(docs: DataFrame, window: int) -> DataFrame:
    """The words of marked runs as strings with their ``bucket``.

    Runs of a crowded bucket are cut into single windows, each of which has a
    bucket of its own. Of equal strings in a batch only the first place leaves
    the task, so a passage that everyone copies does not fill its bucket.
    """
    def strings(text: str, marks: np.ndarray, codes: WordCodes):
        words = split_words(text)
        starts, _, keys = packed_runs(np.fromiter(map(codes.__getitem__, words), "u8", len(words)), window)
        own, sizes = _starts_and_sizes(marks)
        keys = keys[np.searchsorted(starts, own)]
        for start, n, key, crowded in zip(*(x.tolist() for x in (own, sizes, keys, marks & 1))):
            if not crowded:
                yield start, key, b" ".join(words[start:start + n + window - 1])
                continue
            for at in range(start, start + n):
                packed = b" ".join(words[at:at + window])
                yield at, xxhash.xxh64_intdigest(packed) - (1 << 63), packed

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            batch = batch[batch["marks"].notna()]
            ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            first = {}
            for doc_id, row, text, marks in zip(ids, batch["row"], batch["text"], batch["marks"]):
                for start, key, packed in strings(text, marks, codes):
                    place = (doc_id is not None, doc_id, start, row)
                    if place < first.get((key, packed), (2,)):
                        first[key, packed] = place
            yield pd.DataFrame([(*place[1:], *found) for found, place in first.items()],
                               columns=["doc_id", "start", "row", "bucket", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(of, f"doc_id {kind}, start int, row int, bucket long, packed binary")


def _new_windows(strings: DataFrame, window: int) -> DataFrame:
    """Runs of windows (``start``, ``n``) that no earlier place has.

    Expects the strings of a bucket together, in the order of their places, and
    holds the windows of one bucket at a time.
    """
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, seen = None, set()
        for batch in batches:
            found = []
            for doc_id, row, start, key, packed in zip(*(batch[c] for c in (
                    "doc_id", "row", "start", "bucket", "packed"))):
                if key != bucket:
                    bucket, seen = key, set()
                words = packed.split()
                since = None
                for i in range(len(words) - window + 1):
                    own = b" ".join(words[i:i + window])
                    if own in seen:
                        if since is not None:
                            found.append((doc_id, row, start + since, i - since))
                        since = None
                    else:
                        seen.add(own)
                        since = i if since is None else since
                if since is not None:
                    found.append((doc_id, row, start + since, len(words) - window + 1 - since))
            yield pd.DataFrame(found, columns=["doc_id", "row", "start", "n"])

    kind = strings.schema["doc_id"].dataType.simpleString()
    return strings.mapInPandas(of, f"doc_id {kind}, row int, start int, n int")


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Cut the words out that repeated windows cover."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, marks, new in zip(batch["text"], batch["marks"], batch["new"]):
                words = split_words(text)
                if marks is None:
                    found.append((len(words), 0, b" ".join(words).decode()))
                    continue
                old = np.zeros(len(words) + 1, bool)
                for start, n in zip(*_starts_and_sizes(marks)):
                    old[start:start + n] = True
                for run in new if new is not None else ():
                    old[run["start"]:run["start"] + run["n"]] = False
                edges = np.zeros(len(words) + window + 1, "i8")
                at = np.flatnonzero(old)
                edges[at] += 1
                edges[at + window] -= 1
                kept = np.flatnonzero(np.cumsum(edges)[:len(words)] == 0)
                found.append((len(words), len(words) - len(kept),
                              b" ".join([words[i] for i in kept]).decode()))
            out = pd.DataFrame(found, columns=["n_words", "n_removed", "kept_text"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(of, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   window: int = 20, crowded: int = 10_000) -> DataFrame:
    """One row (``doc_id``, ``n_words``, ``n_removed``, ``kept_text``) for each row of ``docs``.

    A word goes if a window of ``window`` words that covers it also starts
    earlier: in a document of smaller id, or before in the same one. The
    kept words are joined by single spaces. Windows are judged on the input,
    not on what is left of it. Null texts have no words. Repeated rows count as
    one text and lose the same words; of other texts with the same id, that
    with the smaller hash counts as earlier at the same place. A null id comes
    before all others.

    Only minimisers with more than one run can hold repeats, so a first pass
    moves plain numbers, and only the words of repeated runs travel. The windows of a minimiser with over
    ``crowded`` runs are spread over buckets of their own.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.hash(text).alias("row"),
                       F.col(text).alias("text"))
    found = written(_runs(rows, window), "window-runs")
    repeated = found.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    # One number for each run keeps this shuffle small: start, size and whether it is crowded.
    mark = (F.shiftleft(F.col("start").cast("long"), 32) + 2 * F.col("n")
            + (F.col("times") > crowded).cast("int"))
    marked = found.join(repeated, "key").groupBy(*ROW).agg(F.collect_list(mark).alias("marks"))

    same = lambda other: rows["doc_id"].eqNullSafe(other["doc_id"]) & (rows["row"] == other["row"])
    with_marks = rows.join(marked, same(marked), "left")
    strings = (_packed(with_marks.select(rows["*"], "marks"), window).repartition("bucket")
               .sortWithinPartitions("bucket", "doc_id", "start", "row"))
    new = (_new_windows(strings, window).groupBy(*ROW)
           .agg(F.collect_list(F.struct("start", "n")).alias("new")))
    return _without_repeats(
        with_marks.join(new, same(new), "left").select(rows["*"], "marks", "new"), window)

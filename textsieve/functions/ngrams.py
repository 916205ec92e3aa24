"""Character and word n-grams, counted for a few thousand texts at a time.

Spark splits the texts into words. Their n-grams become numbers in numpy, so that
one sort counts all n-grams of a slice of rows; nothing is shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from textsieve.functions.text import WORD, _col, whitespace_tokens

CHAR = "char"
WORD_ANALYZER = "word"
SLICE = 500_000  # bytes of words whose n-grams are counted at once


def _lowered(c: Column | str) -> Column:
    return F.lower(F.coalesce(_col(c), F.lit("")))


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of two or more word characters of the lower-cased text."""
    return F.regexp_extract_all(_lowered(c), F.lit(f"{WORD}{{2,}}"), 0)


def gram_words(c: Column | str, analyzer: str) -> Column:
    """The lower-cased words (NULL as none) that the n-grams of an analyzer are made of."""
    if analyzer == CHAR:
        return whitespace_tokens(_lowered(c))
    if analyzer == WORD_ANALYZER:
        return word_tokens(c)
    raise ValueError(f"unknown analyzer {analyzer!r}")


@dataclass
class GramCounts:
    """How often each n-gram occurs in each row: ``terms[term[i]]`` is ``n[i]`` times in ``row[i]``.

    Entries are sorted by term, then row.
    """

    terms: pa.Array
    term: np.ndarray
    row: np.ndarray
    n: np.ndarray


def slices(words: pa.ListArray) -> Iterator[tuple[int, pa.ListArray]]:
    """Parts of a batch of about ``SLICE`` bytes, each with the number of its first row."""
    rows = max(1, len(words) * SLICE // max(1, words.nbytes))
    for at in range(0, len(words), rows):
        yield at, words.slice(at, rows)


def count_grams(words: pa.ListArray, analyzer: str) -> GramCounts:
    """Count the 1- and 2-grams of rows of words.

    Character n-grams are the substrings of each word between two spaces: ``hi`` gives
    ``' ', 'h', 'i', ' ', ' h', 'hi', 'i '``. Word 2-grams are neighbours joined by one space.
    """
    flat, n_rows = words.flatten(), len(words)
    row = np.repeat(np.arange(n_rows), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    if not len(flat):
        return GramCounts(pa.array([], pa.string()), row, row, row)
    # A pair of units is one number, with 0 in place of the second unit for a 1-gram.
    if analyzer == CHAR:
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(flat)], flat), " ")[0].as_py() + " "
        unit, base = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64), 0x110001
        row = np.repeat(row, pc.utf8_length(flat).to_numpy() + 1)
        space = unit == ord(" ")  # one after each word; the one before it counts too
        keys = np.concatenate([unit * base, unit[space] * base, np.roll(unit, 1) * base + unit + 1])
        rows = np.concatenate([row, row[space], row])
    else:
        known = flat.dictionary_encode()
        unit, base = known.indices.to_numpy().astype(np.int64), len(known.dictionary) + 1
        pair = row[1:] == row[:-1]
        keys = np.concatenate([unit * base, (unit[:-1] * base + unit[1:] + 1)[pair]])
        rows = np.concatenate([row, row[1:][pair]])
    found = np.sort(keys * n_rows + rows)
    starts = np.flatnonzero(np.diff(found, prepend=-1))
    key, row = np.divmod(found[starts], n_rows)
    new = np.diff(key, prepend=-1) != 0
    first, second = np.divmod(key[new], base)
    if analyzer == CHAR:
        terms = pa.array([chr(a) + (chr(b - 1) if b else "") for a, b in zip(first.tolist(), second.tolist())], pa.string())
    else:
        after = known.dictionary.take(pa.array(second - 1, mask=second == 0))
        terms = pc.binary_join_element_wise(known.dictionary.take(pa.array(first)), after, " ", null_handling="skip")
    return GramCounts(terms, np.cumsum(new) - 1, row, np.diff(starts, append=len(found)))

"""Removal of repeated word windows, against a loop over all windows."""

import random
import re

import pytest

from textsieve.llm.substrings import remove_repeats


def expected(docs, window):
    """Result by remembering every window in the order of places."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        words = re.findall(r"[^ \t-\r]+", text or "")
        covered = set()
        for i in range(len(words) - window + 1):
            own = tuple(words[i:i + window])
            if own in seen:
                covered.update(range(i, i + window))
            seen.add(own)
        out[doc_id] = (len(words), len(covered),
                       " ".join(w for i, w in enumerate(words) if i not in covered))
    return out


def corpus():
    """Made-up texts that share passages, repeat themselves or are copies."""
    draw = random.Random(3)
    words = lambda n, kinds=400: " ".join(f"w{draw.randrange(kinds)}" for _ in range(n))
    passage, other = words(45), words(22)
    texts = [f"{words(draw.randrange(40))} {passage} {words(draw.randrange(30))}" for _ in range(12)]
    texts += [words(60), words(60), other, f"{other} {other}", "a " * 90, "a b c " * 20,
              passage, passage, "", None, "short text", words(3000, 3), f"é x {passage}\nz"]
    return list(enumerate(texts))


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_equals_loop_over_windows(frame, crowded):
    docs = corpus()
    got = remove_repeats(frame(docs, "doc_id long, text string"), crowded=crowded).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected(docs, 20)


def test_repeated_rows_null_ids_and_clashing_columns(frame):
    text = " ".join(f"w{i}" for i in range(30))
    docs = frame([(1, text, 0), (1, text, 0), (None, text, 0), (2, text, 0)],
                 "doc_id long, text string, row int")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 30), (1, 30), (2, 30)]


def test_empty_table(frame):
    assert remove_repeats(frame([], "doc_id long, text string")).count() == 0

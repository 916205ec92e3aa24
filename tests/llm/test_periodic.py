"""Periodic runs, against all stretches of words."""

import random

import pytest

from textsieve.llm.periodic import describe_runs, find_runs, runs_of_texts


def loop_runs(words, least=6, times=4):
    """Extend every period from every place, and keep stretches without a smaller period."""
    found, n = set(), len(words)
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            stretch = words[start:start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(least, times * period) and not smaller:
                found.add((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    draw = random.Random(8)
    texts = []
    for _ in range(400):
        words = [draw.choice("ab" if draw.random() < 0.5 else "abcdefgh") for _ in range(draw.randrange(40))]
        part = [draw.choice("abcd") for _ in range(draw.randrange(1, 12))]
        words[draw.randrange(len(words) + 1):0] = part * draw.randrange(1, 7) + part[:draw.randrange(len(part))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("times", [3, 4])
def test_equals_all_stretches(times):
    texts = made_up_texts()
    for text, (n_words, runs, kept) in zip(texts, runs_of_texts(texts, 6, times)):
        words = text.split()
        assert runs == loop_runs(words, 6, times) and n_words == len(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert kept.split() == [w for i, w in enumerate(words) if i not in dropped]


def test_rows_and_odd_texts(frame):
    texts = [(1, "x " * 7), (1, "x " * 7), (2, None), (3, ""), (4, "a b a b a b"), (None, "A a " * 5),
             (5, "long " * 100_000), (6, "u v w u v w u v w u v w u q q q q q q")]
    found = find_runs(frame([(*t, "z") for t in texts], "doc_id long, text string, runs string"))
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(texts)
    assert [tuple(r) for r in got[1].runs] == [(0, 7, 1)] and got[1].kept_text == "x"
    assert not got[2].runs and got[2].kept_text == got[3].kept_text == "" and not got[4].runs
    assert tuple(got[5].runs[0]) == (0, 100_000, 1) and got[None].kept_text == "A a"
    best = {r.doc_id: r for r in describe_runs(found).collect()}
    assert (best[6].n_runs, best[6].start, best[6].length, best[6].period, best[6].exponent_milli) == (2, 13, 6, 1, 6000)
    assert best[3].n_runs == 0 and best[3].period is None and best[3].runs_sha256 == best[3].collapsed_sha256
    assert find_runs(frame([], "doc_id long, text string")).count() == 0

"""Ranked search, against scores of all documents."""

import math
import random
import re
from collections import Counter

import pytest

from textsieve.llm.search import build_index, search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def loop_search(docs, items, top=10):
    """Score every document for every item, as the ranking is defined."""
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    counts = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    size, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in TERM.findall(lower(text)) if t in c)
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_terms():
    text = "Naïve CAFÉ x, a_b-9 ÉÀ\u0085\x1fz 日本 🎉!"
    assert terms_of(text) == TERM.findall("".join(c.lower() if c.isascii() else c for c in text))
    assert terms_of(None) == terms_of(" .,") == []


@pytest.mark.parametrize("block", [1000, 3])
def test_equals_scores_of_all_documents(frame, block):
    draw = random.Random(6)
    words = lambda n: " ".join(f"w{int(draw.paretovariate(0.7)) % 400}" for _ in range(n))
    docs = [(i, words(draw.choice([3, 9, 9, 9, 40, 200]))) for i in range(400)]
    docs += [(500 + i, docs[7][1].upper()) for i in range(15)] + [(600, None), (601, ""), (602, "w1 " * 4000)]
    items = [(i, words(12)) for i in range(12)] + [(20, docs[7][1]), (21, "w1 w1 w2"), (22, "unseen"), (23, None), (24, "")]
    index = build_index(frame([(*d, 1) for d in docs], "doc_id long, text string, m int"))
    got = search(index, frame(items + items[:2], "item_id int, text string"), block=block).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == loop_search(docs, items)


def test_empty_tables(frame):
    schema = "doc_id string, text string"
    docs, items = frame([("a", "x y"), (None, "x y"), ("a", "x y")], schema), frame([(1, "x")], "item_id int, text string")
    assert [r.doc_id for r in search(build_index(docs), items).orderBy("rank").collect()] == ["a", "a", None]
    assert search(build_index(docs.limit(0)), items).count() == search(build_index(docs), items.limit(0)).count() == 0

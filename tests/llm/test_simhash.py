"""Fingerprints and near-duplicate groups, against all pairs."""

import random

import pytest
import xxhash

from textsieve.llm.simhash import keep_one_of_each, near_duplicates, ring_links, simhash


def loop_fingerprint(text, size=3):
    """Majority of the hash bits, one bit at a time."""
    words = (text or "").lower().split()
    if not words:
        return 0
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_loop():
    for text in (None, "", " \n", "One", "one two", "a b c d e f g a b c", "É É é x y " * 40):
        ascii_lower = None if text is None else "".join(c.lower() if c.isascii() else c for c in text)
        words = (ascii_lower or "").split()
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash(text, 3) % (1 << 64) == expected
    assert simhash("a b c d", 3) % (1 << 64) == loop_fingerprint("a b c d")


@pytest.mark.parametrize("pair_limit", [64, 2])
def test_links_connect_all_close_pairs(spark, pair_limit):
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(30)}
    for v in list(values):
        for _ in range(4):
            for _ in range(draw.randrange(1, 4)):
                v ^= 1 << draw.randrange(64)
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = ring_links(spark.createDataFrame([(v,) for v in signed], "fp long"), pair_limit=pair_limit)
    links = [(r.a, r.b) for r in found.collect()]
    close = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2

    def groups(edges):
        root = {v: v for v in signed}
        def top(v):
            while root[v] != v:
                v = root[v]
            return v
        for a, b in edges:
            a, b = sorted((top(a), top(b)))
            root[b] = a
        return {v: top(v) for v in signed}

    assert all(close(a, b) for a, b in links)
    assert groups(links) == groups([(a, b) for a in signed for b in signed if a < b and close(a, b)])


def test_rows_stay_and_one_of_each_is_kept(frame):
    text = "the same words in a text of some length that repeats"
    rows = frame([(5, text, 1), (3, text.upper(), 1), (9, "something else entirely here", 1), (7, None, 1),
                  (8, "", 1), (3, text.upper(), 1), (None, text, 1)], "doc_id long, text string, fp int")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(rows).collect())
    assert got == [(0, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9)]
    kept = keep_one_of_each(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert near_duplicates(rows.limit(0)).count() == keep_one_of_each(rows.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(frame):
    texts = ["one text about boats and the sea", "another on trains that run at night", "a third of bread and salt"]
    rows = [(i, t, n) for i in (None, 4) for n, t in enumerate(texts)] + [(None, texts[0], 0), (4, texts[1], 1)]
    rows += [(None, "no row with this text has an id", 3), (None, "nor has any row with that one here", 4)]
    kept = keep_one_of_each(frame(rows, "doc_id long, text string, n int")).collect()
    assert sorted((r.n, r.doc_id) for r in kept) == [(0, 4), (1, 4), (2, 4), (3, None), (4, None)]

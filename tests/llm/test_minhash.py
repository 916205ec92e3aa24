"""Near duplicates by sketches, against the full sets of all pairs."""

import random

import pytest

from textsieve.llm.minhash import near_duplicates, shingles


def loop_components(docs, words, least):
    """Compare all pairs and merge their groups."""
    root = {i: i for i, _ in docs}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, shingles(t, words)) for i, t in docs]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= least * len(a | b):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: top(i) for i in root}


def test_shingles():
    assert shingles("A b  C\td b a B c d", 4) == {b"a b c d", b"b c d b", b"c d b a", b"d b a b", b"b a b c"}
    assert shingles(" É x ", 4) == {"É x".encode()} and shingles(None, 4) == shingles(" \n", 4) == set()


@pytest.mark.parametrize("words", [4, 5])
def test_equals_all_pairs(frame, words):
    draw = random.Random(3)
    text = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passage, docs = text(70), []
    for n in (3, 6, 20, 150, 150, 400):
        base = text(n)
        for edits in [0, 0, *(draw.randrange(1, 2 + n // 50) for _ in range(25))]:
            own = list(base)
            for _ in range(edits):
                own[draw.randrange(n)] = "new" + str(draw.random())
            docs.append(" ".join(own))
    docs += [" ".join(text(50) + passage) for _ in range(60)]  # share over half their words, and aren't similar
    docs = [*enumerate(docs), (900, None), (901, ""), (902, " "), (903, docs[40].upper().replace(" ", "\n"))]
    draw.shuffle(docs)
    got = near_duplicates(frame([(*d, 0) for d in docs], "doc_id long, text string, id int"), words=words).collect()
    expected = loop_components(docs, words, 80)
    assert {r.doc_id: r.component_id for r in got} == expected and len(got) == len(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, words)) for i, t in docs}
    assert 62 < len(set(expected.values())) < len(docs) - 60


def test_many_edited_copies_that_are_hardly_similar(frame):
    draw = random.Random(5)
    base = [f"w{draw.randrange(5000)}" for _ in range(120)]
    docs = []
    for i in range(250):
        own = list(base if i < 50 or i % 3 else docs[i - 50][1].split())  # some are copies of copies
        for _ in range(draw.randrange(1, 7)):
            at = draw.randrange(len(own))
            own[at:at + draw.randrange(2)] = [f"new{draw.random()}"] * draw.randrange(2)
        docs.append((i, " ".join(own)))
    expected = loop_components(docs, 4, 80)
    got = near_duplicates(frame(docs, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: r.component_id for r in got} == expected and 5 < len(set(expected.values())) < 200


def test_null_and_repeated_ids(frame):
    a, b = "one text on boats and the sea", "another on trains at night"
    rows = frame([(4, a), (4, a), (None, a), (None, b), (None, None), (5, a), (5, b)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(rows).collect())
    assert got == [(0, 0, True), (0, 4, False), (0, 5, False), (4, 4, True), (4, 4, True), (5, 4, False), (5, 5, True)]
    assert near_duplicates(rows.limit(0)).count() == near_duplicates(rows.where("text is null")).count() - 1 == 0

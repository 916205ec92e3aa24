"""Copies of test items in documents, against an alignment of all pairs."""

import random

import pytest

from textsieve.llm.leaks import alignment, find_leaks, without_leaks, words_of


def loop_alignment(a, b):
    """The textbook table of local alignment scores."""
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1),
                              table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table)) / max(len(a), 1)


def corpus():
    """Made-up items, and texts with exact, edited, partial and unrelated passages."""
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(300)}" for _ in range(n)]
    items = [(i, " ".join([*words(18), "as", "of", "the", "end", *words(18)])) for i in range(6)]
    docs = []
    for i, text in items:
        own = text.split()
        edited = [w if draw.random() > 0.12 else "new" for w in own]
        shorter = [w for w in own if draw.random() > 0.1]
        for part in (own, edited, shorter, own[:25], own[:8], ["as", "of", "the", "end"]):
            docs.append((len(docs), ", ".join([*words(50), *part, *words(20)]).upper()))
    return items, [*docs, (900, None), (901, ""), (902, "short"), (903, " ".join(words(9000)))]


def test_alignment_equals_table():
    draw = random.Random(1)
    for _ in range(60):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(0, 14))] for _ in "ab")
        assert alignment(a, b) == pytest.approx(loop_alignment(a, b))


@pytest.mark.parametrize("block", [20_000, 2])
def test_equals_alignment_of_all_pairs(frame, block):
    items, docs = corpus()
    expected = {(d, i): alignment(words_of(t), words_of(text)) for d, text in docs for i, t in items}
    expected = {k: round(s, 6) for k, s in expected.items() if s >= 0.5}
    got = find_leaks(frame(docs + docs[:1], "doc_id long, text string"),
                     frame([*items, (98, None), (99, "x")], "item_id long, text string"), block=block)
    assert {(r.doc_id, r.item_id): round(r.score, 6) for r in got.collect()} == expected
    assert len(expected) >= 20


def test_clean_rows_and_columns_stay(frame):
    items, docs = corpus()
    rows = frame([(d, t, 7) for d, t in docs] + [(None, "free of copies", 7)],
                 "doc_id long, text string, item int")
    kept = without_leaks(rows, frame(items, "item_id long, text string"))
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} >= {None, 900, 901, 902, 903, 4, 5}
    assert without_leaks(rows, frame([], "item_id long, text string")).count() == rows.count()
    assert find_leaks(rows.limit(0), frame(items, "item_id long, text string")).count() == 0


def test_only_the_copy_goes_where_ids_are_null_or_repeated(frame):
    items, _ = corpus()
    rows = [(i, t) for i in (None, 3) for t in (f"see {items[0][1]} here", "free of copies", "this one is free too")]
    kept = without_leaks(frame(rows, "doc_id long, text string"), frame(items, "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (i, t) for i in (0, 3) for t in ("free of copies", "this one is free too")]


def test_short_items_and_scripts_without_spaces(frame):
    items = [(1, "Who was Ada?"), (2, "Photosynthesis"), (3, "水在多少度沸腾？"), (4, "น้ำเดือดที่กี่องศา"), (5, "?!"),
             (6, "a longer item of more than a few words")]
    docs = [(1, "They asked: who was Ada, and why"), (2, "on photosynthesis in leaves"), (3, "问题是水在多少度沸腾，请回答"),
            (4, "คำถามคือน้ำเดือดที่กี่องศาครับ"), (5, "Ada was who they said"), (6, "今天天气很好"), (7, "?!")]
    got = find_leaks(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.score) for r in got.collect()) == [(i, i, 1.0) for i in range(1, 5)]


def test_items_without_an_id_and_columns_of_any_name(frame):
    items, _ = corpus()
    docs = frame([(1, items[0][1], "a"), (2, "free of copies", "b")], "doc_id long, text string, _key string")
    kept = without_leaks(docs, frame([(None, items[0][1])], "item_id long, text string"))
    assert [tuple(r) for r in kept.collect()] == [(2, "free of copies", "b")]

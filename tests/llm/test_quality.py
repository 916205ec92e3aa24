"""The quality classifier on made-up texts: held-out accuracy and odd rows."""

import random

from textsieve.llm.quality import keep_good, quality_scores


def corpus(n=400):
    """Made-up prose, and texts broken up by symbols."""
    draw = random.Random(8)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(draw.choice("aeioutnrs") for _ in range(draw.randrange(2, 9))) for _ in range(60)]
        good = i % 3 > 0
        docs.append((i, " ".join(words) + "." if good else "$$$ ".join(words)))
        labels.append((i, int(good)))
    return docs, labels


def test_held_out_accuracy_and_odd_rows(frame):
    docs, labels = corpus()
    odd = [(1000, None), (1001, ""), (None, "no id at all"), (0, docs[0][1])]
    rows = frame(docs + odd, "doc_id long, text string")
    truth = frame([*labels, (None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    got = quality_scores(rows, truth).collect()
    assert len(got) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and r.doc_id in dict(labels)]
    right = sum(r.predicted == dict(labels)[r.doc_id] for r in held)
    assert len(held) > 40 and right / len(held) > 0.95

    kept = keep_good(rows, truth)
    assert kept.columns == rows.columns and kept.count() < rows.count()
    assert quality_scores(rows.limit(0), truth).count() == 0


def test_without_labels_everything_is_even(frame):
    got = quality_scores(frame([(1, "a text")], "doc_id long, text string"),
                         frame([], "doc_id long, quality int")).first()
    assert (got.score, got.predicted) == (0.5, 1)

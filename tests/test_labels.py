"""Keywords of labels and repeated texts, against counting in Python."""

import math
import re
from collections import Counter, defaultdict

import pytest

from textsieve.functions.text import MISSING_TOKENS
from textsieve.plans import jobs, labels


@pytest.fixture(scope="module")
def posts(spark, small, tmp_path_factory):
    return jobs.repair_clean_export(spark, small, str(tmp_path_factory.mktemp("export"))).collect()


def test_keywords_equal_counts(spark, small, posts):
    own = [(r["class"], set(re.findall(r"\w\w+", (r.tweet_text_clean or "").lower()))) for r in posts
           if r.table == "train" and r["class"] is not None]
    sizes, counts = Counter(c for c, _ in own), Counter((c, w) for c, words in own for w in words)
    totals = Counter(w for _, words in own for w in words)
    got = {(r["class"], r.word): r for r in labels.label_keywords(spark, small).collect()}
    assert {k: r.n_posts for k, r in got.items()} == counts
    for (label, word), r in got.items():
        a, c = r.n_posts, totals[word] - r.n_posts
        cells = [x + 0.5 for x in (a, sizes[label] - a, c, len(own) - sizes[label] - c)]
        odds = math.log(cells[0] * cells[3] / (cells[1] * cells[2]))
        assert r.n_other == c and r.log_odds == pytest.approx(odds)
        assert r.z == pytest.approx(odds / math.sqrt(sum(1 / x for x in cells)))


def test_repeated_texts_equal_counts(spark, small, posts):
    groups = defaultdict(list)
    for r in posts:
        groups[r.tweet_text_clean or ""].append((r.table, None if r["class"] in MISSING_TOKENS else r["class"]))
    expected = {}
    for text, own in groups.items():
        named = Counter(label for _, label in own if label is not None)
        if len(own) > 1:
            expected[text] = (sum(t == "train" for t, _ in own), sum(t == "test" for t, _ in own), len(named),
                              named.total() - max(named.values(), default=0))
    got = {r.text_clean: tuple(r)[1:] for r in labels.repeated_texts(spark, small).collect()}
    assert got == expected and len(got) > 5

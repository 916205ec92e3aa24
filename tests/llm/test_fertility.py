"""Text quality rules: counts by hand, and verdicts within a language."""

import random
from collections import Counter

from textsieve.llm.fertility import default_vocabularies, judge, repeated_lines, repeated_words


def test_counts():
    draw = random.Random(7)
    for _ in range(40):
        words = [draw.choice("ab").encode() for _ in range(draw.randrange(0, 25))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert repeated_words(words) == len(covered)
    assert repeated_lines("a\nb\na\n\n\n \n \na") == 2


def test_verdicts(frame):
    draw = random.Random(9)
    common = "the of and to in that was for with his from they have this would there which their about".split()
    text = lambda: " ".join(draw.choice(common) for _ in range(80))
    rows = [(i, text(), "en") for i in range(60)]
    rows += [(100, " ".join("".join(chr(draw.randrange(0x1400, 0x1600)) for _ in range(6)) for _ in range(80)), "en"),
             (101, "too short", "en"), (102, None, None), (103, "", "en"), (104, "a b c d e " * 9, "en"),
             (0, rows[0][1], "en")]
    docs = frame([(*r, "x") for r in rows], "doc_id long, text string, lang string, group string")
    got = {r.doc_id: r for r in judge(docs, default_vocabularies()).collect()}
    assert sum(got[i].kept for i in range(60)) >= 58
    assert not got[100].kept and not got[100].base_failed and got[100].byte_share > 0.5
    assert all(got[i].base_failed and not got[i].kept for i in (101, 102, 103, 104))
    assert (got[102].n_words, got[104].n_repeat_words, got[101].word_chars) == (0, 45, 8)
    assert judge(docs.limit(0), default_vocabularies()).count() == 0


def test_short_junk_is_rejected_and_short_clean_text_kept(frame):
    """Texts of 12 to 40 words; the junk is made up for the test."""
    draw = random.Random(3)
    common = ("the of and to in that was for with his from they have this would there which their about people "
              "water house small great never under world school night story between country").split()
    clean = lambda n: " ".join(draw.choice(common) for _ in range(n))
    symbols = lambda n: " ".join("".join(draw.choice("!@^&*(){}<>") for _ in range(6)) for _ in range(n))
    # Two words in an order without repeated windows: only entropy tells.
    dull = "the the the the the of the the the of of the the of the of the the of of of of the".split()
    rows = [(i, clean(draw.randrange(100, 300)), "en") for i in range(80)]
    rows += [(i, clean(draw.randrange(12, 40)), "en") for i in range(100, 180)]
    rows += [(200 + n, symbols(n), "en") for n in (12, 20, 40)] + [(300, " ".join(dull), "en")]
    got = {r.doc_id: r for r in judge(frame(rows, "doc_id long, text string, lang string"),
                                      default_vocabularies()).collect()}
    assert sum(got[i].kept for i in range(100, 180)) >= 77
    assert not any(got[i].kept or got[i].base_failed for i in (212, 220, 240, 300))

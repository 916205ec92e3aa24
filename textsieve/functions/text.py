"""Cleaning rules for post text, as JVM-side ``Column -> Column`` functions.

Spark's ``\\w`` and ``\\s`` are ASCII-only, which would cut ``@niño`` at the
``ñ``. The classes below spell out the Unicode sets instead; DuckDB's RE2
accepts the same syntax, so the SQL checks use identical patterns.

Every function returns NULL for NULL input and stays inside whole-stage
code generation (no Python in the hot path).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word character: Unicode letters, Unicode digits and the underscore.
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"
# Whitespace: tab to carriage return, U+001C to U+001F, U+0085 and every
# Unicode separator (space, line and paragraph separators).
SPACE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
NON_SPACE = r"[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

URL_PATTERN = rf"(?:http|www){NON_SPACE}+"
MENTION_PATTERN = rf"@{WORD}+"
HASHTAG_PATTERN = rf"#({WORD}+)"
# Characters that usually mean UTF-8 was decoded as Latin-1 or Windows-1252.
SUSPICIOUS_PATTERN = "[ÃÂâ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Full Unicode lower-casing (final sigma and dotted capital I included)."""
    return F.lower(_col(c))


def remove_urls(c: Column | str) -> Column:
    """Delete ``http`` or ``www`` and the non-space run after it.

    Case-sensitive and without a word boundary, so ``awwww`` becomes ``a``.
    """
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def remove_mentions(c: Column | str) -> Column:
    """Delete ``@`` with the word after it; ``a@b.com`` becomes ``a.com``."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def normalize_hashtags(c: Column | str) -> Column:
    """Drop the ``#`` of each hashtag in one pass: ``##x`` -> ``#x``, ``#a#b`` -> ``ab``."""
    return F.regexp_replace(_col(c), HASHTAG_PATTERN, "$1")


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse Unicode whitespace runs to one space and strip both ends."""
    return F.trim(F.regexp_replace(_col(c), rf"{SPACE}+", " "))


def whitespace_tokens(c: Column | str) -> Column:
    """Split on whitespace runs, dropping empty tokens (``''`` gives ``[]``)."""
    return F.filter(F.split(_col(c), rf"{SPACE}+"), lambda t: t != "")


def token_key(token: Column) -> Column:
    """Lookup key of a token: the token with every non-word character removed."""
    return F.regexp_replace(token, NON_WORD, "")


def term_bucket(key: Column, buckets: Column) -> Column:
    """Which of several small maps holds a term."""
    return F.pmod(F.hash(key), buckets)


def looked_up(key: Column, maps: Column) -> Column:
    """What several small maps give for a term, or NULL."""
    return F.try_element_at(F.get(maps, term_bucket(key, F.size(maps))), key)


def expand_slang(c: Column | str, slang: Column) -> Column:
    """Replace whole whitespace tokens whose key is a dictionary term.

    ``slang`` is a dictionary column made by
    ``textsieve.functions.slang.slang_map``. A hit replaces the token with
    its punctuation (``¿xq?`` -> ``porque``); a miss keeps the token. Tokens
    are joined with single spaces.
    """
    # The one-element array binds the key, so that it is computed once a token.
    replaced = F.transform(whitespace_tokens(c), lambda t: F.coalesce(
        F.get(F.transform(F.array(token_key(t)), lambda key: looked_up(key, slang)), F.lit(0)), t))
    return F.array_join(replaced, " ")


def clean_text_light(c: Column | str) -> Column:
    """Lower-case, remove links and mentions, unwrap hashtags, collapse spaces."""
    return normalize_whitespace(
        normalize_hashtags(remove_mentions(remove_urls(lowercase(c)))))


def clean_text(c: Column | str, slang: Column | None = None) -> Column:
    """Full cleaning: :func:`clean_text_light`, then slang expansion."""
    light = clean_text_light(c)
    return light if slang is None else expand_slang(light, slang)


def text_length(c: Column | str) -> Column:
    """Length in Unicode code points (an astral emoji counts 1)."""
    return F.char_length(_col(c))


def is_suspicious(c: Column | str, pattern: str = SUSPICIOUS_PATTERN) -> Column:
    """True when the text holds a character typical of mojibake; NULL is false."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL text that is empty or only whitespace."""
    return _col(c).rlike(rf"^{SPACE}*$")


def hashtags(c: Column | str) -> Column:
    """Hashtags of the lower-cased raw text, left to right, without ``#``."""
    return F.regexp_extract_all(lowercase(c), F.lit(HASHTAG_PATTERN), 1)


# Tokens a CSV reader treats as a missing value.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def null_if_missing(c: Column | str, tokens: list[str] | None = None) -> Column:
    """NULL when the value is exactly one of the missing-value tokens."""
    col = _col(c)
    return F.when(col.isin(tokens if tokens is not None else MISSING_TOKENS),
                  F.lit(None)).otherwise(col)

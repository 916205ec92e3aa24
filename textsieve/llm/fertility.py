"""Quality rules for text: counts of repeats and symbols, and how a tokeniser splits it."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Sequence
from itertools import chain

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.tables import by_slices, written

SYMBOLS = re.compile(r"[#*$%&|<>]+")
WINDOW = 5
SCRIPTS = {"latin": r"\p{IsLatin}", "cyrillic": r"\p{IsCyrillic}", "greek": r"\p{IsGreek}",
           "arabic": r"\p{IsArabic}", "hebrew": r"\p{IsHebrew}", "devanagari": r"\p{IsDevanagari}",
           "han": r"\p{IsHan}", "kana": r"[\p{IsHiragana}\p{IsKatakana}]", "hangul": r"\p{IsHangul}"}
PROFILE = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
           "n_repeat_words: bigint, n_tokens: bigint, chars_per_token: array<double>, byte_share: double, "
           "entropy: double>")
#: How the vocabularies of ranks split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabularies() -> list[str]:
    """Public vocabularies in the folder that TOKENIZER_DIR names: pieces, English bytes, bytes of many languages."""
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (
        "piece_bpe_32k.model", "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur at least twice, the first included."""
    windows = lambda: zip(*(words[i:] for i in range(WINDOW)))
    counts = Counter(windows())
    if len(counts) == max(0, len(words) - WINDOW + 1):
        return 0
    covered = reach = 0
    for i, window in enumerate(windows()):
        if counts[window] > 1:
            covered += i + WINDOW - max(i, reach)
            reach = i + WINDOW
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    counts = Counter(text.split("\n"))
    return sum(n - 1 for line, n in counts.items() if n > 1 and line.strip(" \t\n\v\f\r"))


class _Splits(dict):
    """Token ids of words, then their number in each other vocabulary, while they stay in the bounded cache."""

    def __init__(self, model: bytes, ranks: list[bytes]):
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.others = [tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())
        }).encode_ordinary for table in ranks]

    def add(self, texts: list[list[bytes]]) -> None:
        """Split all words of several texts that are not known yet, together."""
        if len(self) > 100_000:
            self.clear()
        words = list(set(chain.from_iterable(texts)).difference(self))
        spelt = [w.decode("utf-8", "replace") for w in words]
        numbers = [[len(own(f" {w}")) for w in spelt] for own in self.others]
        self.update(zip(words, zip(self.encode(spelt, num_threads=1), *numbers)))


def profile(text: Column, vocabularies: Sequence[str]) -> Column:
    """Counts of the base rules and tokeniser measures of whole texts, as a struct.

    The first vocabulary is a SentencePiece model, the others are files of ranks.
    ``chars_per_token`` counts characters of words, for each vocabulary. By the
    first one, ``byte_share`` is the share of tokens that stand for single bytes,
    and ``entropy`` that of the tokens relative to the most that so many tokens can
    have. The measures are null for texts without words.
    """
    model, *ranks = map(_read, vocabularies)

    def profiler():
        splits = _Splits(model, ranks)
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        is_byte = np.array([known.is_byte(i) for i in range(known.get_piece_size())])

        def one(text: str, words: list[bytes]) -> tuple:
            chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
            base = (len(words), chars, sum(map(len, SYMBOLS.findall(text))),
                    repeated_lines(text), repeated_words(words))
            if not words:
                return (*base, 0, None, None, None)
            parts, *others = zip(*map(splits.__getitem__, words))
            ids = np.fromiter(chain.from_iterable(parts), np.int32)
            counts = np.bincount(ids, minlength=len(is_byte))
            shares = counts[counts > 0] / len(ids)
            bits = float(-(shares * np.log2(shares)).sum())
            most = np.log2(min(len(ids), len(is_byte)))
            return (*base, len(ids), [chars / n for n in (len(ids), *map(sum, others))],
                    float(counts[is_byte].sum() / len(ids)), bits / most if most else 1.0)

        def several(texts: list[str | None]) -> list[tuple]:
            texts = [t or "" for t in texts]
            words = [t.encode("utf-8", "replace").split() for t in texts]
            splits.add(words)
            return list(map(one, texts, words))

        return several

    return by_slices(PROFILE, profiler)(text)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def script(text: Column) -> Column:
    """Script of the first letter that belongs to a known one, else "other"."""
    first = F.regexp_extract(text, "(" + "|".join(SCRIPTS.values()) + ")", 1)
    found = F.lit("other")
    for name, letters in SCRIPTS.items():
        found = F.when(first.rlike(letters), name).otherwise(found)
    return found


def judge(docs: DataFrame, vocabularies: Sequence[str], text: str = "text", doc_id: str = "doc_id",
          language: str | None = "lang", width: float = 4.0) -> DataFrame:
    """One row of counts, measures and verdicts for each row of ``docs``.

    ``base_failed`` marks texts of under ten words, and those with over a fifth
    of their words in repeated windows. The others are kept if each tokeniser
    measure lies within the band of their language, or of their script where
    the language is missing; characters per token must do so for each vocabulary. A band reaches ``width`` quartile ranges beyond
    the quartiles over all documents of the group, and more for texts of under
    200 tokens, whose measures scatter. Entropy falls with the length of a text,
    so its bands are those of texts in the group with a similar number of tokens,
    from one power of two to the next. Null texts count as empty.
    """
    groups = F.coalesce(F.col(language), script(F.col(text))) if language in docs.columns else \
        script(F.col(text))
    found = written(docs.select(F.col(doc_id).alias("doc_id"), groups.alias("group"),
                                profile(F.col(text), vocabularies).alias("p"))
                    .select("doc_id", "group", "p.*"), "text-profiles")
    found = found.withColumn("group", F.coalesce("group", F.lit("other"))).withColumn(
        "base_failed", (F.col("n_words") < 10)
        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    found = found.withColumn("length_class", F.length(F.bin("n_tokens")))
    measures = {f"chars_per_token_{i}": F.get("chars_per_token", F.lit(i)) for i in range(len(vocabularies))}
    measures["byte_share"] = F.col("byte_share")
    quartiles = lambda c, name: F.percentile_approx(c, [0.25, 0.75], 1000).alias(f"{name}_band")
    good = found.where("not base_failed")
    # Written first, so that Spark knows how small the tables are when it joins.
    bands = written(good.groupBy("group").agg(*(quartiles(c, m) for m, c in measures.items())), "tokeniser-bands")
    by_length = written(good.groupBy("group", "length_class").agg(quartiles("entropy", "entropy")), "entropy-bands")
    slack = F.greatest(F.lit(1.0), F.sqrt(200 / F.greatest("n_tokens", F.lit(1))))
    within = F.lit(True)
    for m, value in (measures | {"entropy": F.col("entropy")}).items():
        low, high = F.col(f"{m}_band")[0], F.col(f"{m}_band")[1]
        reach = (high - low + 0.01) * width * (1 if m == "entropy" else slack)
        within = within & value.between(low - reach, high + reach)
    return found.join(bands, "group", "left").join(by_length, ["group", "length_class"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
        "n_tokens", "chars_per_token", "byte_share", "entropy")

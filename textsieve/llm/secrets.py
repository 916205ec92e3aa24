"""Secrets in text: known formats, and strings that pass a battery of randomness tests."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.tables import by_slices, free_name, written

# Letters in either case; the value is kept if it has six characters.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters that make up most of ordinary words.
COMMON = frozenset("ETAOINSRHLetaoinsrhl")
#: Encodings by the characters they use, most specific first. Strings without digits are apart.
ENCODINGS = {
    "hex": (re.compile(r"[0-9a-f]+|[0-9A-F]+"), "0123456789abcdef"),
    "capitals": (re.compile(r"[A-Z]+=*"), CAPITALS),
    "letters": (re.compile(r"[A-Za-z]+=*"), CAPITALS + SMALL),
    "undigited": (re.compile(r"[^0-9]+"), CAPITALS + SMALL + "+/"),
    "base32": (re.compile(r"[A-Z2-7]+=*"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": (re.compile(r".+"),
               "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
#: p-values are counted in steps of a twentieth of a power of ten, down to 10**-15.
STEPS, LOWEST = 20, 300

SPANS = "array<struct<start: int, kind: int, stop: int, class: string, step: int>>"


def _normal(z: float) -> float:
    """Two-sided p-value of a standard normal value."""
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared(x: float, df: int) -> float:
    """Upper tail by the cube-root normal approximation."""
    z = ((x / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df))
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(text: str) -> tuple[str, float]:
    """The inferred encoding and the p-value of "these are uniform random symbols".

    The smallest of three tests counts, times three: use of all parts of the
    alphabet, runs above and below its middle, and correlation of neighbours.
    Without digits, the parts are common and rare letters of either case, which
    tells keys from words.
    """
    name, alphabet = next((k, a) for k, (p, a) in ENCODINGS.items() if p.fullmatch(text))
    symbols = text.rstrip("=").replace("-", "+").replace("_", "/")
    symbols = symbols.lower() if name == "hex" else symbols
    values = [alphabet.index(c) for c in symbols]
    n, size = len(values), len(alphabet)
    if name == "hex":
        cells = [(sum(v // 4 == i for v in values), 0.25) for i in range(4)]
    elif name in ("capitals", "letters", "undigited"):
        part = lambda c: (c.isalpha(), c.isupper(), c in COMMON)
        seen = Counter(map(part, symbols))
        cells = [(seen[k], n / size) for k, n in Counter(map(part, alphabet)).items()]
    else:
        cells = [(sum(c.isdigit() or c in "+/" for c in symbols),
                  sum(not c.isalpha() for c in alphabet) / size)]
        cells += [(sum(c in half for c in symbols), len(half) / size) for half in (
            ("ABCDEFGHIJKLM", "NOPQRSTUVWXYZ") if name == "base32" else
            ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))]
    uniform = _chi_squared(sum((seen - n * p) ** 2 / (n * p) for seen, p in cells), len(cells) - 1)

    high = [v >= size // 2 for v in values]
    above = sum(high)
    below = n - above
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    if above and below and n > 2:
        mean = 2 * above * below / n + 1
        spread = math.sqrt((mean - 1) * (mean - 2) / (n - 1))
        in_runs = _normal((runs - mean) / spread) if spread else 1.0
    else:
        in_runs = 2.0 ** (1 - n)

    mean = sum(values) / n
    var = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / var if var else 1.0
    correlated = _normal((serial + 1 / n) * math.sqrt(n))
    return name, min(1.0, 3 * min(uniform, in_runs, correlated))


def scan(text: str | None) -> list[tuple[int, int, int, str | None, int | None]]:
    """All spans of known formats, and tested strings outside them, by start and kind.

    Strings of 20 characters or more are tested if they have a letter, and a digit or a
    capital. Small letters alone are not: the tests take many compound words for keys.
    """
    if not text:
        return []
    found = [(m.start(), 0, m.end(), None, None) for m in ASSIGN.finditer(text)
             if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), None, None) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), None, None) for m in HEX.finditer(text)]
    found.sort()
    known, at = found[:], 0
    reach = 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach > m.start() or not (re.search("[A-Za-z]", m[0]) and re.search("[0-9A-Z]", m[0])):
            continue
        name, p = randomness(m[0])
        length = min(1 << (m.end() - m.start()).bit_length() - 1, 1024)
        step = min(LOWEST, int(-STEPS * math.log10(max(p, 1e-300))))
        found.append((m.start(), 3, m.end(), f"{name} {length}", step))
    return sorted(found, key=lambda s: s[:3])


def spans(text: Column) -> Column:
    """``scan`` of whole texts as an array of structs."""
    return by_slices(SPANS, lambda: lambda texts: [scan(t) for t in texts])(text)


def dismissed_from(found: DataFrame, rate: float = 0.01) -> dict[str, int]:
    """For each class of strings the step of p-values from which they count as ordinary.

    Real secrets have uniform p-values, so the step-up rule for false
    discoveries bounds the share of secrets among the dismissed strings by
    ``rate``. It is applied within each class of encoding and length, since
    short strings give the tests less to go by. Only counts per class and
    step, a bounded number, reach the driver.
    """
    # The outer form keeps Spark from testing the spans, and so finding them, twice.
    counts = (found.select(F.explode_outer("spans").alias("s")).where("s.kind = 3")
              .groupBy("s.class", "s.step").count().collect())
    cuts = {}
    for name in {r["class"] for r in counts}:
        own = sorted(((r["step"], r["count"]) for r in counts if r["class"] == name), reverse=True)
        total, rank, cut = sum(n for _, n in own), 0, LOWEST + 1
        for step, n in own:
            rank += n
            if 10 ** (-step / STEPS) <= rate * rank / total:
                cut = step
        cuts[name] = cut
    return cuts


def _confirmed(found: Column, cuts: dict[str, int]) -> Column:
    """The spans without tested strings that count as ordinary."""
    def keep(s: Column) -> Column:
        passes = F.lit(False)
        for name, cut in cuts.items():
            passes = passes | ((s["class"] == name) & (s["step"] < cut))
        return (s["kind"] < 3) | passes

    return F.filter(found, keep)


def _listed(found: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["stop"])), ",")


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 rate: float = 0.01) -> DataFrame:
    """One row for each row of ``docs`` with the secrets of its whole text.

    ``spans`` has every secret as ``kind:start:stop`` in code points, ``base``
    only those of known formats, and ``n_assign``, ``n_access`` and ``n_hex`` count
    these. Strings of small letters alone count as words and are never reported.
    Null texts count as empty and have none. Repeated rows stay.
    """
    found = written(docs.select(F.col(doc_id).alias("doc_id"), spans(F.col(text)).alias("spans")),
                    "secret-spans")
    cuts = dismissed_from(found, rate)
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"),
                        count(2).alias("n_hex"), _listed(base).alias("base"),
                        _listed(_confirmed(F.col("spans"), cuts)).alias("spans"))


def redact_secrets(docs: DataFrame, text: str = "text", length: str | None = "n_chars",
                   mark: str = "[secret]", rate: float = 0.01) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``.

    Rows and columns stay as they are; ``length``, if there is such a column,
    is set to the new number of characters where the text has changed.
    """
    cuts = dismissed_from(docs.select(spans(F.col(text)).alias("spans")), rate)

    def redacted(t: str | None) -> str | None:
        parts, at = [], 0
        for start, kind, stop, name, step in scan(t):
            if (kind < 3 or step < cuts.get(name, 0)) and stop > at:
                if start >= at:
                    parts += [t[at:start], mark]
                at = stop
        return "".join([*parts, t[at:]]) if parts else None

    # Only texts that change come back from Python.
    name = free_name(docs, "_redacted")
    changed = docs.withColumn(name, by_slices(
        "string", lambda: lambda texts: [redacted(t) for t in texts])(F.col(text)))
    new = {text: F.coalesce(name, text)}
    if length in docs.columns:
        new[length] = F.coalesce(F.length(name).cast(docs.schema[length].dataType), length)
    return changed.withColumns(new).drop(name)

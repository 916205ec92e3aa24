"""Near-duplicate documents by SimHash fingerprints and ring-shaped segment filtering."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.components import connected_components
from textsieve.llm.tables import by_slices, free_name, row_key, written

BITS = 64
HASH_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of one text; see ``fingerprint``."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.split(hashes, range(65536, len(hashes), 65536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of whole texts as a signed long.

    A-Z are lower-cased, words are runs of anything but ASCII white space,
    and each shingle of ``shingle`` words, repeats included, votes with its
    XXH64. A text with fewer words is one shingle; one without words, or
    null, has fingerprint zero.
    """
    return by_slices("bigint", lambda: lambda texts: [simhash(t, shingle) for t in texts])(text)


def _rotated(fp: Column, start: int) -> Column:
    """The fingerprint turned so that bit ``start`` comes first."""
    if start == 0:
        return fp
    return F.shiftleft(fp, BITS - start).bitwiseOR(F.shiftrightunsigned(fp, start))


def _low(value: Column, bits: int) -> Column:
    return value.bitwiseAND(F.lit((1 << bits) - 1)) if bits < BITS else value


def ring_links(fps: DataFrame, max_distance: int = 2, segments: int = 16,
               pair_limit: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that join every two fingerprints within ``max_distance`` bits.

    ``fps`` has one distinct ``fp`` per row. The bits form a ring of equal
    segments. If two fingerprints differ in at most d bits over m segments,
    then from some segment on, every chain of l consecutive segments differs
    in at most l*d/m bits. For the chains with a budget below one, this means
    equality, so the leading segments of the chain serve as join key; the
    longer chains are checked on each pair before the full distance.

    A key shared by more than ``pair_limit`` fingerprints is not paired up.
    Its members are grouped by the points halfway between them instead:
    two members within the distance share such a point, and all that share one
    are within the distance. Each is linked to the smallest of its point, so
    the links grow with the members, not with their square, and connect the
    same fingerprints.
    """
    width = BITS // segments
    budgets = [n * max_distance // segments for n in range(1, segments + 1)]
    equal = sum(b == 0 for b in budgets)
    keyed = fps.select("fp", F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), _low(_rotated(F.col("fp"), i * width), equal * width)
                 .alias("head")) for i in range(segments)))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = keyed.join(sizes, "key")

    few = members.where(F.col("n") <= pair_limit)
    start = F.col("key.start") * width
    turned = F.when(start == 0, F.col("d")).otherwise(
        F.call_function("shiftleft", F.col("d"), F.lit(BITS) - start)
        .bitwiseOR(F.call_function("shiftrightunsigned", F.col("d"), start)))
    # A chain's check covers the shorter chains of the same budget.
    chains = [F.bit_count(_low(F.col("ring"), (n + 1) * width)) <= budgets[n]
              for n in range(equal, segments - 1) if budgets[n + 1] > budgets[n]]
    within = chains[0] if chains else F.lit(True)
    for chain in chains[1:]:
        within = within & chain
    pairs = (few.select("key", F.col("fp").alias("a"))
             .join(few.select("key", F.col("fp").alias("b")), "key").where("a < b")
             .withColumn("d", F.col("a").bitwiseXOR(F.col("b")))
             .withColumn("ring", turned)
             .where(within & (F.bit_count("d") <= max_distance)).select("a", "b"))

    many = members.where(F.col("n") > pair_limit).select("fp").distinct()
    points = [(0, sum(1 << b for b in flips)) for k in range(max_distance // 2 + 1)
              for flips in combinations(range(BITS), k)]
    if max_distance % 2:  # one differing bit is masked, the rest is halved
        points = [(1 << b, f) for b in range(BITS) for _, f in points if not f >> b & 1]
    signed = lambda v: v - (1 << BITS) if v >> (BITS - 1) else v
    near = many.select("fp", F.explode(F.array(*(
        F.struct(F.lit(signed(m)).alias("masked"),
                 F.col("fp").bitwiseAND(F.lit(signed(~m & (1 << BITS) - 1)))
                 .bitwiseXOR(F.lit(signed(f))).alias("point")) for m, f in points))).alias("at"))
    least = near.groupBy("at").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(least, "at").where("a < fp").select("a", F.col("fp").alias("b"))
    return pairs.unionAll(stars).distinct()


def _components(marked: DataFrame, max_distance: int) -> DataFrame:
    """``fp``, the smallest fingerprint of its group (``component``) and the smallest id with it (``first``)."""
    least = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = ring_links(marked.select("fp").distinct(), max_distance)
    roots = connected_components(links).select(F.col("id").alias("fp"), "component")
    return least.join(roots, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row (``doc_id``, ``fingerprint``, ``component_id``) for each row of ``docs``.

    Fingerprints at ``max_distance`` or fewer differing bits are linked, and
    ``component_id`` is the smallest id reachable over links. Equal texts
    share one fingerprint and cost one node of the graph, however many there
    are. Null texts count as empty; empty texts are linked to each other. A
    repeated row stays repeated. A null id is kept as a row but never names a
    component, unless no member has an id.
    """
    marked = written(docs.select(F.col(doc_id).alias("doc_id"),
                                 fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    rooted = _components(marked, max_distance)
    named = rooted.join(rooted.groupBy("component").agg(F.min("first").alias("component_id")),
                        "component")
    return marked.join(named.select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, that with the smallest id.

    All columns are kept. Rows without an id come last in their group. Where
    rows share the smallest id of a group, one of them stays. Groups are told
    apart by their texts, so ids may be null or repeated.
    """
    key = row_key(F.col(doc_id), F.col(text))
    marked = written(docs.select(F.col(doc_id).alias("doc_id"), key.alias("key"),
                                 fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    least = marked.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("one"))
    first = (least.join(_components(marked, max_distance).select("fp", "component"), "fp")
             .groupBy("component").agg(F.min("one").alias("one")))
    name = free_name(docs, "_key")
    return (docs.withColumn(name, key).join(first.select(F.col("one.key").alias(name)), name)
            .dropDuplicates([name]).drop(name))

"""Near-duplicate documents by sketches of the smallest hashes of their word sequences.

The sketch of a text holds the ``k`` smallest hashes of its shingles, by one hash function.
Texts that share retained values meet in the inverted lists of these; how alike two
sketches are tells which pairs are worth the comparison of their full sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.llm.components import connected_components
from textsieve.llm.tables import by_slices, row_key, written

#: Part of a sketch's values that two similar texts surely share, at a similarity of 0.8.
SHARED = 0.4


def shingles(text: str | None, words: int) -> set[bytes]:
    """Distinct sequences of ``words`` words; a shorter text is one, and an empty one has none."""
    own = (text or "").encode("utf-8", "replace").lower().split()
    if len(own) <= words:
        return {b" ".join(own)} if own else set()
    return set(map(b" ".join, zip(*(own[i:] for i in range(words)))))


def sketch(text: str | None, words: int, k: int) -> tuple[int, int | None, list[int]]:
    """Number of shingles, a digest of the whole set, and its ``k`` smallest hashes."""
    found = shingles(text, words)
    if not found:
        return 0, None, []
    hashes = np.sort(np.fromiter(map(xxhash.xxh64_intdigest, found), "u8", len(found)))
    return len(found), xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63), hashes[:k].view("i8").tolist()


def _likeness(a: Column, b: Column, k: int) -> Column:
    """Part of the smallest values of both sketches together that both have."""
    # Unsigned order, as the sketches were cut by it.
    unsigned = lambda c: F.transform(c, lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))
    least = F.slice(F.array_sort(unsigned(F.array_union(a, b))), 1, k)
    return F.size(F.array_intersect(least, unsigned(F.array_intersect(a, b)))) / F.size(least)


def _led_pairs(sets: DataFrame) -> DataFrame:
    """(``a``, ``b``): each set ``b`` of an inverted list with the set ``a`` that leads the list.

    Similar sets share at least a part ``SHARED`` of their sketches, so they also
    share one of the others. The lists leave out the most common values of each set, which
    keeps a passage that many texts have from bringing them all together. Of all sets that
    retain a value, the one whose values the others have most often leads its list; among edited
    copies of a text, that is the one with the fewest edits. Sets that share a list share its leader.
    """
    values = sets.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    met = (values.join(common, "value").groupBy("id", "size")
           .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("met"), F.sum("n").alias("shared")))
    met = written(met, "met-values")
    # Values that no other set has come first in the order, and need no list.
    wanted = F.col("size") - F.greatest(F.floor(F.col("size") * SHARED), F.lit(1)) + 1 - (F.col("size") - F.size("met"))
    lists = met.select("id", F.explode(F.slice("met.value", 1, F.greatest(wanted, F.lit(0)).cast("int"))).alias("value"))
    leaders = (met.select("id", "shared", F.explode("met.value").alias("value"))
               .groupBy("value").agg(F.max(F.struct("shared", "id"))["id"].alias("a")))
    # A leader gives way to the one that leads most of its own values: the original may lack a few values
    # that its copies retain.
    leading = met.join(leaders.select(F.col("a").alias("id")).distinct(), "id", "left_semi")
    above = (leading.select(F.col("id").alias("own"), F.explode("met.value").alias("value")).join(leaders, "value")
             .groupBy("own", "a").agg(F.count("*").alias("n")).groupBy("own").agg(F.max(F.struct("n", "a"))["a"].alias("a")))
    leaders = leaders.withColumnRenamed("a", "own").join(above, "own").select("value", "a")
    several = lists.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    return (lists.join(leaders.join(several, "value"), "value").where("a <> id")
            .select("a", F.col("id").alias("b")).distinct())


def _compared(pairs: DataFrame, texts: DataFrame, words: int, least: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) with the differences of their full sets.

    ``linked`` tells whether they are similar, and ``apart`` lists the sequences that only one of the two
    has. In any order that all sets compared with ``a`` follow, another set that is similar to ``b``
    has one of the first ``many`` of them apart from ``a`` as well, and one of the first ``few`` if
    it isn't linked with ``a``. Two sets are similar if ``2 * (100 + least)`` times the differences that
    they share reach the sum of their ``excess``.
    """
    near, far = 100 + least, 100 - least

    def compare():
        recent = lru_cache(64)(lambda text: shingles(text, words))
        hashes = lambda found: [xxhash.xxh64_intdigest(s) - (1 << 63) for s in found]

        def differences(pair: dict) -> dict:
            a, b = recent(pair["text_a"]), recent(pair["text_b"])
            apart = hashes(a ^ b)
            n = len(apart)
            many = min(n, far * len(b) // least + 1)
            common = (near * n - far * (len(b) - len(a))) // (2 * near) + 1
            few, linked = min(many, n - common + 1), near * n <= far * (len(a) + len(b))
            return {"linked": linked, "few": few, "many": few if linked else many,
                    "excess": near * n - far * len(b), "apart": apart}

        return lambda pairs: [differences(p) for p in pairs]

    of = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    found = by_slices("struct<linked: boolean, few: int, many: int, excess: bigint, apart: array<bigint>>", compare)
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .select("a", "b", found(F.struct("text_a", "text_b")).alias("found")).select("a", "b", "found.*"))


def _marked_pairs(near: DataFrame, groups: DataFrame, least: int) -> DataFrame:
    """Pairs (``x``, ``y``) of different groups that differ from one text ``a`` in the same way.

    All that two sets share comes after their first common difference, so a pair is left out where
    too few differences follow for it to be similar.
    """
    placed = (near.join(groups.withColumnRenamed("id", "b"), "b", "left")
              .withColumn("own", F.coalesce("component", "b")))
    mixed = placed.groupBy("a").agg(F.min("own").alias("one"), F.max("own").alias("other")).where("one <> other")
    marks = written(placed.join(mixed, "a", "left_semi")
                    .select("a", "b", "own", "linked", "few", "many", "excess",
                            F.size("apart").alias("size"), F.explode("apart").alias("mark")), "marks")
    # Rare differences come first, and those of a single set need no list.
    common = marks.groupBy("a", "mark").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy("n", "mark"))
    marks = (marks.join(common, ["a", "mark"]).withColumn("place", place).where("place <= many and n > 1")
             .select("a", "mark", "b", "own", "linked", F.expr("place <= few").alias("few"), "excess",
                     F.expr("size - place + 1").alias("left")))
    marks = written(marks, "rare-marks")
    main = (marks.groupBy("a", "mark", "own").agg(F.count("*").alias("n")).groupBy("a", "mark")
            .agg(F.max(F.struct("n", "own"))["own"].alias("main"), F.count("*").alias("groups")).where("groups > 1"))
    marks = written(marks.join(main.drop("groups"), ["a", "mark"]), "shared-marks")
    # The members of the largest group of a mark are compared with those of the others only.
    x = marks.where("few").select("a", "mark", F.col("b").alias("x"), F.col("own").alias("own_x"), "linked", "main",
                                 F.col("excess").alias("excess_x"), F.col("left").alias("left_x"))
    y = marks.select("a", "mark", F.col("b").alias("y"), F.col("own").alias("own_y"), "few", F.expr("own <> main").alias("beside"),
                     F.col("excess").alias("excess_y"), F.col("left").alias("left_y"))
    pairs = (x.where("own_x <> main").join(y, ["a", "mark"])
             .unionAll(x.where("own_x = main").join(y.where("beside"), ["a", "mark"])))
    enough = 2 * (100 + least) * F.least("left_x", "left_y") >= F.col("excess_x") + F.col("excess_y")
    return (pairs.where("own_x <> own_y and (linked or few)").where(enough)
            .groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).agg(F.min("a").alias("a")))


def _links(sets: DataFrame, texts: DataFrame, words: int, k: int, least: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) that connect all similar sets.

    Every member of a list is compared with the set that leads it. Thousands of edited copies of a text are mostly alike
    without being similar. Two of them that aren't both linked with the leading set can only be similar if
    they differ from it in the same way, so only such pairs are compared, by
    their differences.
    """
    near = written(_led_pairs(sets), "led-pairs")
    wanted = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = written(texts.join(wanted, "id", "left_semi"), "led-texts")
    near = written(_compared(near, texts, words, least), "differences")
    links = near.where("linked").select("a", "b")

    pairs = written(_marked_pairs(near, written(connected_components(links), "first-groups"), least), "marked-pairs")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    likely = (pairs.join(side("x"), "x").join(side("y"), "y")
              .where(_likeness(F.col("sketch_x"), F.col("sketch_y"), k) >= SHARED).select("a", "x", "y", "n_x", "n_y"))
    of = lambda name: near.select("a", F.col("b").alias(name), F.col("apart").alias(f"apart_{name}"))
    both = F.size(F.array_intersect("apart_x", "apart_y"))
    differences = F.size("apart_x") + F.size("apart_y") - 2 * both
    similar = (100 + least) * differences <= (100 - least) * (F.col("n_x") + F.col("n_y"))
    return links.unionAll(likely.join(of("x"), ["a", "x"]).join(of("y"), ["a", "y"]).where(similar)
                          .select(F.col("x").alias("a"), F.col("y").alias("b")))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                    least: int = 80, k: int = 32) -> DataFrame:
    """One row (``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for each row of ``docs``.

    Two texts are linked if their sets of ``words``-word sequences have at least
    ``least`` percent of their union in common, which is confirmed on the full sets. A-Z are
    lower-cased and white space doesn't count. ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the row that has it. Null and empty texts are linked with
    nothing. Repeated rows stay, and all with the smallest id are kept. A null id names a component
    only if no member has an id; such rows are kept. Sketches miss a pair at the least similarity
    about once in a million.
    """
    if least < 80:
        raise ValueError("sketches of texts less than 80 percent similar share too few values")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = by_slices("struct<n: bigint, id: bigint, sketch: array<bigint>>",
                      lambda: lambda texts: [sketch(t, words, k) for t in texts])
    marked = written(rows.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"),
                                 found(F.col("text")).alias("found")).select("doc_id", "key", "found.*"), "sketches")
    sets = written(marked.where("n > 0").groupBy("id").agg(
        F.min("doc_id").alias("first"), F.min("key").alias("key"), F.any_value("n").alias("n"),
        F.any_value("sketch").alias("sketch")), "distinct-sets")
    texts = (rows.withColumn("key", row_key(F.col("doc_id"), F.col("text")))
             .join(sets.select("id", "key"), "key").select("id", "text").dropDuplicates(["id"]))
    roots = connected_components(_links(sets, texts, words, k, least))
    rooted = sets.select("id", "first").join(roots, "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = rooted.join(rooted.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return (marked.join(named.select("id", "component_id"), "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

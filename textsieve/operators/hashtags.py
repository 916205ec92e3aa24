"""Hashtag occurrences and frequency rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textsieve.functions.text import hashtags


def extract_hashtags(df: DataFrame, id_col: str = "row_id",
                     text_col: str = "tweet_text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per hashtag occurrence: ``(id, *keep, pos, hashtag)``.

    Tags come from the lower-cased raw text, left to right, ``pos`` counting
    from 1 within the row. A narrow ``posexplode``; no shuffle.
    """
    return (df.where(F.col(text_col).isNotNull())
            .select(id_col, *keep, F.posexplode(hashtags(text_col)).alias("pos", "hashtag"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def _tag_counts(occurrences: DataFrame, id_col: str, group: tuple[str, ...]) -> DataFrame:
    # Partial aggregation collapses each task's occurrences before the
    # shuffle, so a very frequent tag costs one row per task.
    return (occurrences.groupBy(*group, "hashtag")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(F.struct(F.col(id_col), F.col("pos"))).alias("first_seen")))


def top_hashtags(occurrences: DataFrame, k: int = 20, id_col: str = "row_id") -> DataFrame:
    """The ``k`` most frequent tags, ties broken by first appearance."""
    counts = _tag_counts(occurrences, id_col, ())
    top = counts.orderBy(F.desc("n"), F.asc("first_seen")).limit(k)
    # The window below sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("first_seen")))
    return top.select(rank.cast("int").alias("rank"), "hashtag", "n")


def top_hashtags_by(occurrences: DataFrame, group_col: str, k: int = 10,
                    id_col: str = "row_id") -> DataFrame:
    """The ``k`` most frequent tags within each value of ``group_col``.

    The ``rank <= k`` filter over a row-number window becomes a group limit
    that Spark also applies before the shuffle.
    """
    counts = _tag_counts(occurrences, id_col, (group_col,))
    w = Window.partitionBy(group_col).orderBy(F.desc("n"), F.asc("first_seen"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(group_col, "rank", "hashtag", "n"))

"""What the labels of the posts rest on: telling words, and texts that occur more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.ngrams import word_tokens
from textsieve.functions.repair import repair_string_columns
from textsieve.functions.slang import slang_map
from textsieve.functions.text import clean_text, null_if_missing
from textsieve.session import stored
from textsieve.tables import POSTS_TEST, POSTS_TRAIN, SLANG_TERMS, read_dealt, read_table


def cleaned_posts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``class`` and ``text_clean`` of all posts, repaired and fully cleaned."""
    posts = repair_string_columns(read_dealt(spark, folder, table, "row_id", "tweet_text", "class"))
    return posts.select("class", clean_text("tweet_text", slang_map(read_table(spark, folder, SLANG_TERMS)))
                        .alias("text_clean"))


def label_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often posts of a label have a word than all others, and how sure that is.

    A word counts once for each post. ``log_odds`` compares the odds of having the
    word within the label and outside of it, with half a post added everywhere, and ``z``
    divides it by its standard error.
    """
    posts = cleaned_posts(spark, folder, POSTS_TRAIN).where("class is not null").select(
        "class", F.array_distinct(word_tokens("text_clean")).alias("words"))
    posts = stored(posts, "post_words")
    found = stored(posts.select("class", F.explode("words").alias("word")).groupBy("class", "word")
                   .agg(F.count("*").alias("n_posts")), "label_words")
    sizes = stored(posts.groupBy("class").agg(F.count("*").alias("size")), "label_sizes")
    every = sizes.agg(F.sum("size")).first()[0] or 0
    a, c = F.col("n_posts") + 0.5, F.col("n_other") + 0.5
    b, d = F.col("size") - F.col("n_posts") + 0.5, every - F.col("size") - F.col("n_other") + 0.5
    totals = found.groupBy("word").agg(F.sum("n_posts").alias("n"))
    return (found.join(totals, "word").join(sizes, "class")
            .withColumn("n_other", F.col("n") - F.col("n_posts"))
            .withColumn("log_odds", F.log(a * d / (b * c)))
            .select("class", "word", "n_posts", "n_other", "log_odds",
                    (F.col("log_odds") / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("z")))


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned texts that several posts share, with their posts in each table and their labels.

    ``n_minority`` counts labelled posts without the text's most frequent label, so it shows
    contradictions. NULL counts as the empty text, and missing-value tokens are no label.
    """
    sides = [cleaned_posts(spark, folder, table).withColumn("train", F.lit(n)) for n, table in ((0, POSTS_TEST), (1, POSTS_TRAIN))]
    posts = sides[0].unionAll(sides[1]).select(
        F.coalesce("text_clean", F.lit("")).alias("text_clean"), null_if_missing("class").alias("label"), "train")
    # First by label: the empty text alone can be a good part of all posts.
    by_label = posts.groupBy("text_clean", "label").agg(F.count("*").alias("n"), F.sum("train").alias("n_train"))
    labelled = F.when(F.col("label").isNotNull(), F.col("n"))
    return (by_label.groupBy("text_clean")
            .agg(F.sum("n_train").alias("n_train"), F.sum(F.col("n") - F.col("n_train")).alias("n_test"),
                 F.count("label").alias("n_labels"),
                 F.coalesce(F.sum(labelled) - F.max(labelled), F.lit(0)).alias("n_minority"))
            .where("n_train + n_test > 1"))

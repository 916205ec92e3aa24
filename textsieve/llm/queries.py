"""Ready jobs of (spark, folder) over the corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import (archives, fertility, html_text, leaks, minhash, pieces, quality, search, secrets, simhash,
                           substrings, url_filter)
from textsieve.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from textsieve.tables import read_table


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return quality.quality_scores(read_table(spark, folder, DOCUMENTS),
                                  read_table(spark, folder, LABELS))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, DOCUMENTS))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, known formats also as one digest."""
    found = secrets.find_secrets(read_table(spark, folder, DOCUMENTS))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base", 256).alias("base_sha256"), "spans")


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokeniser measures and verdict of every document."""
    return fertility.judge(read_table(spark, folder, DOCUMENTS), fertility.default_vocabularies())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages met earlier, and a digest of the rest."""
    found = substrings.remove_repeats(read_table(spark, folder, DOCUMENTS))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    written = archives.write_archives(read_table(spark, folder, PAGES))
    return archives.payloads(archives.read_archives(spark, written)).drop("payload")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL and the links of its host."""
    return url_filter.judge_urls(read_table(spark, folder, PAGES))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of test items, exact or edited."""
    return leaks.find_leaks(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, BENCHMARK))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    found = html_text.extract_text(read_table(spark, folder, PAGES))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    model = pieces.default_model()
    docs = read_table(spark, folder, DOCUMENTS).select(
        "doc_id", pieces.encode_and_verify(F.col("text"), model).alias("found"))
    return docs.select("doc_id", "found.token_ids", F.size("found.token_ids").cast("long").alias("n_tokens"),
                       "found.restored")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each test item best."""
    return search.search(search.build_index(read_table(spark, folder, DOCUMENTS)), read_table(spark, folder, BENCHMARK))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document among texts that share most of their sequences of four words."""
    return minhash.near_duplicates(read_table(spark, folder, DOCUMENTS), words=4)

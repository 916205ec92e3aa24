"""Training-corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written to shared storage and read back as the documents of the next stage,
so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsieve.llm import leaks, pieces, quality, secrets, simhash
from textsieve.llm.tables import BENCHMARK, DOCUMENTS, LABELS, written
from textsieve.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, folder, LABELS))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that copy benchmark items."""
    return leaks.without_leaks(docs, read_table(spark, folder, BENCHMARK))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts."""
    return secrets.redact_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as token ids."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", without_test_items),
    ("secret scan", without_secrets),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, DOCUMENTS)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

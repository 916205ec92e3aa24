"""Reading the named tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS_TRAIN = "posts_train"
POSTS_TEST = "posts_test"
MODEL_OUTPUTS = "model_outputs"
SHEET_CELLS = "sheet_cells"
SHARED_STRINGS = "shared_strings"
SLANG_TERMS = "slang_terms"
PARTS_PER_CORE = 4


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_dealt(spark: SparkSession, folder: str, name: str, *columns: str, key: str = "row_id") -> DataFrame:
    """The ``columns`` of a table, all by default, with its rows dealt out by ``key``.

    For work on each text that costs far more than a shuffle of the text: a file's row
    groups can't be split, so few or uneven ones would leave most cores idle. Each core gets
    several parts: with hardly more parts than cores, most would wait for the last few.
    """
    table = read_table(spark, folder, name)
    return (table.select(*columns) if columns else table).repartition(PARTS_PER_CORE * spark.sparkContext.defaultParallelism, key)

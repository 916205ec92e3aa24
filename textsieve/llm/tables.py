"""Shared steps: writing intermediate results once, and Python functions over long texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from textsieve.session import run_dir

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
BENCHMARK = "benchmark"
SLICE = 2_000_000  # bytes of a column that a worker turns into Python values at once


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Costly intermediate results are computed once this way; a lost executor
    rereads the files instead of repeating the work.
    """
    spark: SparkSession = df.sparkSession
    path = f"{run_dir(spark, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_slices(kind: str, make: Callable[[], Callable[[list], Iterable]]) -> Callable[[Column], Column]:
    """A column function of type ``kind`` that Python computes for a few rows at a time.

    ``make`` runs once in each task and returns the function, which takes and
    returns a list of values. The rest of a batch stays in Arrow's form, so that a
    worker needs little memory however long the texts are.
    """
    arrow = to_arrow_type(DataType.fromDDL(kind))

    @F.arrow_udf(kind)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for batch in batches:
            rows = max(1, len(batch) * SLICE // max(1, batch.nbytes))
            for at in range(0, len(batch), rows):
                yield pa.array(function(batch.slice(at, rows).to_pylist()), arrow)

    return of


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(doc_id: Column, text: Column) -> Column:
    """A key that only rows with the same id and text share, also where ids are null or repeated."""
    return F.concat_ws(":", F.xxhash64(doc_id.isNull(), doc_id), F.xxhash64(text.isNull(), text))

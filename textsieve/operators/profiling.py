"""Data profiling: table shape, missing values, text lengths, damaged text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsieve.functions.text import (MISSING_TOKENS, clean_text_light, is_blank,
                                      is_suspicious, text_length)


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, text flag, table size."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString(), isinstance(f.dataType, T.StringType))
              for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, is_text boolean"
    cols = spark.createDataFrame(fields, schema)
    n_rows = df.select(F.count(F.lit(1))).scalar()
    return cols.select("*", n_rows.alias("n_rows"),
                       F.lit(len(fields)).cast("int").alias("n_columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column in one pass (NaN counts for floating columns)."""
    aggs = []
    for f in df.schema.fields:
        missing: Column = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in df.schema.fields)
    return wide.selectExpr(
        f"stack({len(df.schema.fields)}, {pairs}) as (column_name, n_missing)")


def with_text_length(df: DataFrame, text_col: str = "tweet_text",
                     out_col: str = "tweet_text_len") -> DataFrame:
    return df.withColumn(out_col, text_length(text_col))


def length_summary(df: DataFrame, text_col: str = "tweet_text",
                   group_cols: tuple[str, ...] = ()) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of lengths.

    The exact ``percentile`` keeps one counter per distinct length, so its
    state is bounded by the longest text, not by the row count.
    """
    length = text_length(text_col).cast("double")
    q = F.percentile(length, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    summary = (df.groupBy(*group_cols)
               .agg(F.count(length).alias("n"), F.avg(length).alias("mean"),
                    F.stddev_samp(length).alias("std"), F.min(length).alias("min"),
                    q.alias("q"), F.max(length).alias("max")))
    return summary.select(*group_cols, "n", "mean", "std", "min",
                          F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                          F.col("q")[2].alias("p75"), "max")


def first_rows(df: DataFrame, n: int, order_col: str = "row_id",
               condition: Column | None = None) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (a distributed top-k)."""
    src = df if condition is None else df.where(condition)
    return src.orderBy(order_col).limit(n)


def short_texts(df: DataFrame, text_col: str = "tweet_text", max_len: int = 10,
                n: int = 20, order_col: str = "row_id") -> DataFrame:
    return first_rows(df, n, order_col, text_length(text_col) < max_len)


def suspicious_rows(df: DataFrame, text_col: str = "tweet_text", n: int = 10,
                    order_col: str = "row_id") -> DataFrame:
    return first_rows(df, n, order_col, is_suspicious(text_col))


def suspicious_count(df: DataFrame, text_col: str = "tweet_text",
                     group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose text holds a mojibake-typical character, with totals."""
    return (df.groupBy(*group_cols)
            .agg(F.count_if(is_suspicious(text_col)).alias("n_suspicious"),
                 F.count(F.lit(1)).alias("n_rows")))


def before_after(df: DataFrame, text_col: str = "tweet_text", n: int = 10,
                 order_col: str = "row_id") -> DataFrame:
    return (first_rows(df, n, order_col)
            .select(order_col, F.col(text_col).alias("before"),
                    clean_text_light(text_col).alias("after")))


def class_distribution(df: DataFrame, label_col: str = "class") -> DataFrame:
    """Count and share of each non-NULL label, most frequent first."""
    labelled = df.where(F.col(label_col).isNotNull())
    total = labelled.select(F.count(F.lit(1))).scalar()
    return (labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
            .select(label_col, "n", (F.col("n") / total).alias("share"))
            .orderBy(F.desc("n"), F.asc(label_col)))


def is_missing_label(c: Column) -> Column:
    """NULL, empty, or a CSV missing-value token."""
    return c.isNull() | c.cast("string").isin(MISSING_TOKENS)


def label_quality(df: DataFrame, table: str, text_col: str = "tweet_text",
                  label_col: str = "class") -> DataFrame:
    """Row, unlabelled, missing-text, blank-text and usable counts of a table."""
    label = F.col(label_col)
    text = F.col(text_col)
    no_label = is_missing_label(label)
    usable = ~no_label & text.isNotNull() & ~is_blank(text)
    return df.agg(
        F.lit(table).alias("table"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(no_label).alias("n_no_label"),
        F.count_if(text.isNull()).alias("n_null_text"),
        F.count_if(text.isNotNull() & is_blank(text)).alias("n_blank_text"),
        F.count_if(usable).alias("n_usable"),
        F.count_distinct(F.when(usable, label)).cast("int").alias("n_classes"))

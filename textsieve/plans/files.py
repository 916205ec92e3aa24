"""File jobs: CSV export and read-back, workbook ingest, encoding repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsieve.functions.repair import repair_string_columns
from textsieve.functions.text import clean_text_light as light, text_length
from textsieve.operators import hashtags as H
from textsieve.operators import profiling as P
from textsieve.session import run_dir
from textsieve.sources.csv import read_csv, write_csv
from textsieve.sources.workbook import cells_to_posts
from textsieve.tables import POSTS_TRAIN, SHARED_STRINGS, SHEET_CELLS, read_dealt, read_table

# A read-back treats only the empty field as missing, so texts such as "NA"
# survive a round trip unchanged.
ROUND_TRIP_TOKENS = [""]


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Posts from a headed CSV: missing tokens to NULL, ``row_id`` as BIGINT."""
    return read_csv(spark, path, {"row_id": "bigint"}).select("row_id", "tweet_text", "class")


def repair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Training posts with every text column repaired; other columns unchanged."""
    return repair_string_columns(read_dealt(spark, folder, POSTS_TRAIN))


def csv_sink_bom(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write id, text and label as UTF-8 CSV with BOM, and read the files back."""
    path = (out_dir or run_dir(spark, "csv_sink_bom")) + "/posts"
    posts = read_table(spark, folder, POSTS_TRAIN).select("row_id", "tweet_text", "class")
    write_csv(posts, path, bom=True)
    return read_csv(spark, path, {"row_id": "bigint"}, ROUND_TRIP_TOKENS)


def csv_sink(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write posts as UTF-8 CSV without BOM in overwrite mode, and read them back."""
    path = (out_dir or run_dir(spark, "csv_sink")) + "/posts"
    posts = read_table(spark, folder, POSTS_TRAIN).select(
        "row_id", "tweet_text", "class", "source_file")
    write_csv(posts, path, bom=False, mode="overwrite")
    return read_csv(spark, path, {"row_id": "bigint"}, ROUND_TRIP_TOKENS)


def xlsx_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Post rows of the first sheet of every workbook in the cell tables."""
    return cells_to_posts(read_table(spark, folder, SHEET_CELLS),
                          read_table(spark, folder, SHARED_STRINGS))


def repair_export_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Workbook rows with repaired text, exported as CSV with BOM and read back."""
    path = (out_dir or run_dir(spark, "repair_export_job")) + "/repaired"
    rows = repair_string_columns(xlsx_ingest(spark, folder), ["tweet_text", "class"])
    write_csv(rows, path, bom=True)
    back = read_csv(spark, path, {"row_num": "int"}, ROUND_TRIP_TOKENS)
    return back.select("file_name", "row_num", "tweet_text", "class")


def profile_clean_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Profile the training posts and export them with length and light-clean columns.

    The profile tables (overview, null counts, length summary, short and
    damaged-looking texts, before/after, top hashtags) are written as Parquet
    under ``out_dir``; the table itself as headed CSV without BOM. Repeated
    rows are kept.
    """
    out = out_dir or run_dir(spark, "profile_clean_job")
    posts = read_table(spark, folder, POSTS_TRAIN)
    profiles = {
        "table_overview": P.table_overview(posts),
        "null_counts": P.null_counts(posts),
        "length_summary": P.length_summary(posts),
        "short_texts": P.short_texts(posts).select("row_id", "tweet_text", "class"),
        "suspicious_count": P.suspicious_count(posts),
        "suspicious_rows": P.suspicious_rows(posts).select("row_id", "tweet_text"),
        "before_after": P.before_after(posts),
        "top_hashtags": H.top_hashtags(H.extract_hashtags(posts), 20),
    }
    for name, table in profiles.items():
        table.write.parquet(f"{out}/{name}")
    result = posts.select("*", text_length("tweet_text").alias("tweet_text_len"),
                          light("tweet_text").alias("tweet_text_clean"))
    write_csv(result, f"{out}/posts_clean", bom=False)
    return result


# --- DuckDB statements of the same results -------------------------------

CSV_SINK_BOM_SQL = """
SELECT row_id, NULLIF(tweet_text, '') AS tweet_text, NULLIF(class, '') AS class FROM posts_train
"""
CSV_SINK_SQL = """
SELECT row_id, NULLIF(tweet_text, '') AS tweet_text, NULLIF(class, '') AS class,
       NULLIF(source_file, '') AS source_file FROM posts_train
"""
XLSX_INGEST_SQL = """
WITH c AS (SELECT DISTINCT ON (file_name, sheet_name, cell_ref) * FROM sheet_cells),
s AS (SELECT DISTINCT ON (file_name, string_idx) * FROM shared_strings),
f AS (SELECT file_name, min(sheet_pos) AS sp FROM c GROUP BY file_name),
l AS (SELECT c.file_name, regexp_extract(c.cell_ref, '^([A-Za-z]+)', 1) AS col,
             CAST(regexp_extract(c.cell_ref, '([0-9]+)$', 1) AS INTEGER) AS row_num,
             CASE WHEN c.cell_type = 's' THEN s.text ELSE c.raw_value END AS value
      FROM c JOIN f ON c.file_name = f.file_name AND c.sheet_pos = f.sp
      LEFT JOIN s ON c.cell_type = 's' AND s.file_name = c.file_name
                 AND s.string_idx = TRY_CAST(c.raw_value AS INTEGER)),
h AS (SELECT file_name, min(CASE WHEN value = 'tweet_text' THEN col END) AS tc,
             min(CASE WHEN value = 'class' THEN col END) AS lc
      FROM l WHERE row_num = 1 GROUP BY file_name)
SELECT l.file_name, l.row_num,
       max(CASE WHEN l.col = h.tc THEN l.value END) AS tweet_text,
       max(CASE WHEN l.col = h.lc THEN l.value END) AS class
FROM l LEFT JOIN h ON l.file_name = h.file_name
WHERE l.row_num > 1 GROUP BY l.file_name, l.row_num
"""


"""Profiling, hashtag, sampling and splitting jobs over the posts tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.text import text_length as length_of
from textsieve.operators import hashtags as H
from textsieve.operators import profiling as P
from textsieve.operators import sampling as S
from textsieve.operators import sketches as K
from textsieve.operators.classifiers import balanced_weights as weights_for
from textsieve.tables import POSTS_TEST, POSTS_TRAIN, read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSTS_TRAIN)


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Name, Spark type and text flag of each posts column, with table size."""
    return P.table_overview(_posts(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per posts column."""
    return P.null_counts(_posts(spark, folder))


def text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each post in code points."""
    return _posts(spark, folder).select(
        "row_id", length_of("tweet_text").alias("tweet_text_len"))


def length_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of post length."""
    return P.length_summary(_posts(spark, folder))


def length_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The length summary per label (NULL label as its own group)."""
    return P.length_summary(_posts(spark, folder), group_cols=("class",))


def short_texts(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 posts (by id) shorter than 10 code points."""
    return P.short_texts(_posts(spark, folder)).select("row_id", "tweet_text", "class")


def suspicious_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many posts look damaged by encoding errors."""
    return P.suspicious_count(_posts(spark, folder))


def suspicious_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First 10 posts (by id) that look damaged by encoding errors."""
    return P.suspicious_rows(_posts(spark, folder)).select("row_id", "tweet_text")


def suspicious_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Share of damaged-looking posts per source workbook, to find bad loads."""
    counts = P.suspicious_count(_posts(spark, folder), group_cols=("source_file",))
    return counts.select("source_file", "n_rows", "n_suspicious",
                         (F.col("n_suspicious") / F.col("n_rows")).alias("share"))


def before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Raw beside lightly cleaned text for the first 10 posts."""
    return P.before_after(_posts(spark, folder))


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag occurrence of the raw posts."""
    return H.extract_hashtags(_posts(spark, folder))


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most used hashtags."""
    return H.top_hashtags(H.extract_hashtags(_posts(spark, folder)), 20)


def hashtags_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most used hashtags within each label."""
    posts = _posts(spark, folder).where(F.col("class").isNotNull())
    return H.top_hashtags_by(H.extract_hashtags(posts, keep=("class",)), "class", 10)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each label."""
    return P.class_distribution(_posts(spark, folder))


def select_text_label(spark: SparkSession, folder: str) -> DataFrame:
    """The id, text and label columns."""
    return _posts(spark, folder).select("row_id", "tweet_text", "class")


def head_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` posts by id."""
    return S.head_rows(_posts(spark, folder), n)


def sample_rows(spark: SparkSession, folder: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``n`` posts."""
    return S.sample_rows(_posts(spark, folder), n, seed).select("row_id", "tweet_text", "class")


def stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Exact 80/20 stratified split of the labelled posts."""
    return S.stratified_split(_posts(spark, folder), "class", "row_id", 0.2, seed)


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balancing weight of each labelled post."""
    return weights_for(_posts(spark, folder), "class").select("row_id", "class", "weight")


def label_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Usable, unlabelled and empty-text counts of the train and test tables."""
    train = P.label_quality(_posts(spark, folder), "train")
    test = P.label_quality(read_table(spark, folder, POSTS_TEST), "test")
    return train.unionByName(test)


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 20 most used hashtags from one pass with a frequent-items sketch."""
    return K.approx_top_items(H.extract_hashtags(_posts(spark, folder)), "hashtag", 20)


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of post length (rank error below 0.0001 of the count)."""
    q = K.approx_quantiles(length_of("tweet_text"), DECILES)
    return (_posts(spark, folder).agg(q.alias("v"))
            .select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in DECILES]).alias("q"),
                                          F.col("v").alias("length_est"))))
            .select(F.col("q").cast("double"), F.col("length_est").cast("int")))


def approx_distinct_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct hashtags per source workbook."""
    tags = H.extract_hashtags(_posts(spark, folder), keep=("source_file",))
    return tags.groupBy("source_file").agg(
        K.approx_distinct(F.col("hashtag")).alias("n_distinct_est"))


# --- DuckDB statements of the same results -------------------------------

_W = r"[\p{L}\p{N}_]"
_S = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_TAGS = f"""
WITH t AS (SELECT row_id, class, regexp_extract_all(lower(tweet_text), '#({_W}+)', 1) AS tags
           FROM posts_train WHERE tweet_text IS NOT NULL)
SELECT row_id, class, CAST(generate_subscripts(tags, 1) AS INTEGER) AS pos,
       unnest(tags) AS hashtag FROM t
"""

TABLE_OVERVIEW_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       data_type = 'VARCHAR' AS is_text,
       (SELECT count(*) FROM posts_train) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns
             WHERE table_name = 'posts_train') AS INTEGER) AS n_columns
FROM information_schema.columns WHERE table_name = 'posts_train'
"""
NULL_COUNTS_SQL = """
SELECT 'row_id' AS column_name, count(*) - count(row_id) AS n_missing FROM posts_train
UNION ALL SELECT 'tweet_text', count(*) - count(tweet_text) FROM posts_train
UNION ALL SELECT 'class', count(*) - count(class) FROM posts_train
UNION ALL SELECT 'source_file', count(*) - count(source_file) FROM posts_train
UNION ALL SELECT 'created_at', count(*) - count(created_at) FROM posts_train
UNION ALL SELECT 'loaded_at', count(*) - count(loaded_at) FROM posts_train
"""
TEXT_LENGTH_SQL = (
    "SELECT row_id, CAST(length(tweet_text) AS INTEGER) AS tweet_text_len FROM posts_train")
_SUMMARY = """count(l) AS n, avg(l) AS mean, stddev_samp(l) AS std, min(l) AS min,
       quantile_cont(l, 0.25) AS p25, quantile_cont(l, 0.5) AS p50,
       quantile_cont(l, 0.75) AS p75, max(l) AS max"""
LENGTH_SUMMARY_SQL = f"""
SELECT {_SUMMARY}
FROM (SELECT CAST(length(tweet_text) AS DOUBLE) AS l FROM posts_train)
"""
LENGTH_BY_CLASS_SQL = f"""
SELECT class, {_SUMMARY}
FROM (SELECT class, CAST(length(tweet_text) AS DOUBLE) AS l FROM posts_train)
GROUP BY class
"""
SHORT_TEXTS_SQL = """
SELECT row_id, tweet_text, class FROM posts_train
WHERE length(tweet_text) < 10 ORDER BY row_id LIMIT 20
"""
SUSPICIOUS_COUNT_SQL = """
SELECT count(*) FILTER (WHERE regexp_matches(tweet_text, '[ÃÂâ]')) AS n_suspicious,
       count(*) AS n_rows FROM posts_train
"""
SUSPICIOUS_ROWS_SQL = """
SELECT row_id, tweet_text FROM posts_train
WHERE regexp_matches(tweet_text, '[ÃÂâ]') ORDER BY row_id LIMIT 10
"""
SUSPICIOUS_BY_SOURCE_SQL = """
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE regexp_matches(tweet_text, '[ÃÂâ]')) AS n_suspicious,
       count(*) FILTER (WHERE regexp_matches(tweet_text, '[ÃÂâ]')) / count(*) AS share
FROM posts_train GROUP BY source_file
"""


def _before_after_sql() -> str:
    from textsieve.plans.cleaning import light_clean_sql
    return f"""
SELECT row_id, tweet_text AS before, {light_clean_sql('tweet_text')} AS after
FROM posts_train ORDER BY row_id LIMIT 10
"""


BEFORE_AFTER_SQL = _before_after_sql()
EXTRACT_HASHTAGS_SQL = f"SELECT row_id, pos, hashtag FROM ({_TAGS})"
TOP_HASHTAGS_SQL = f"""
WITH o AS ({_TAGS}),
c AS (SELECT hashtag, count(*) AS n, min((row_id, pos)) AS first_seen FROM o GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_seen) AS INTEGER) AS rank, hashtag, n
FROM c ORDER BY n DESC, first_seen LIMIT 20
"""
HASHTAGS_BY_CLASS_SQL = f"""
WITH o AS ({_TAGS}),
c AS (SELECT class, hashtag, count(*) AS n, min((row_id, pos)) AS first_seen
      FROM o WHERE class IS NOT NULL GROUP BY class, hashtag),
r AS (SELECT class, CAST(row_number() OVER (PARTITION BY class ORDER BY n DESC, first_seen)
             AS INTEGER) AS rank, hashtag, n FROM c)
SELECT class, rank, hashtag, n FROM r WHERE rank <= 10
"""
CLASS_DISTRIBUTION_SQL = """
SELECT class, count(*) AS n,
       count(*) / (SELECT count(class) FROM posts_train) AS share
FROM posts_train WHERE class IS NOT NULL GROUP BY class ORDER BY n DESC, class
"""
SELECT_TEXT_LABEL_SQL = "SELECT row_id, tweet_text, class FROM posts_train"
HEAD_ROWS_SQL = "SELECT * FROM posts_train ORDER BY row_id LIMIT 5"
SAMPLE_ROWS_SQL = """
SELECT row_id, tweet_text, class FROM posts_train
ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id LIMIT 20
"""
STRATIFIED_SPLIT_SQL = """
WITH lab AS (SELECT row_id, class, md5('42:' || CAST(row_id AS VARCHAR)) AS h
             FROM posts_train WHERE class IS NOT NULL),
c AS (SELECT class, count(*) AS m FROM lab GROUP BY class),
sz AS (SELECT sum(m) AS n, sum(m) - CAST(ceil(0.2 * sum(m)) AS BIGINT) AS n_train FROM c),
q AS (SELECT c.class, (c.m * sz.n_train) // sz.n AS base, (c.m * sz.n_train) % sz.n AS rem
      FROM c, sz),
lo AS (SELECT max(sz.n_train) - sum(q.base) AS lft FROM q, sz),
q2 AS (SELECT class, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, class)
                                      <= (SELECT lft FROM lo) THEN 1 ELSE 0 END AS quota
       FROM q),
r AS (SELECT row_id, class, row_number() OVER (PARTITION BY class ORDER BY h, row_id) AS rk
      FROM lab)
SELECT r.row_id, r.class, CASE WHEN r.rk <= q2.quota THEN 'train' ELSE 'validation' END AS split
FROM r JOIN q2 ON r.class = q2.class
"""
BALANCED_WEIGHTS_SQL = """
WITH c AS (SELECT class, count(*) AS m FROM posts_train WHERE class IS NOT NULL GROUP BY class),
t AS (SELECT sum(m) AS n, count(*) AS k FROM c)
SELECT p.row_id, p.class, t.n / (t.k * c.m) AS weight
FROM posts_train p JOIN c ON p.class = c.class CROSS JOIN t
"""
_MISSING = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
            "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _quality_sql(table: str, name: str) -> str:
    no_label = f"(class IS NULL OR class IN ({_MISSING}))"
    blank = f"regexp_full_match(tweet_text, '{_S}*')"
    usable = f"(NOT {no_label} AND tweet_text IS NOT NULL AND NOT {blank})"
    return f"""
SELECT '{name}' AS "table", count(*) AS n_rows,
       count(*) FILTER (WHERE {no_label}) AS n_no_label,
       count(*) FILTER (WHERE tweet_text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE tweet_text IS NOT NULL AND {blank}) AS n_blank_text,
       count(*) FILTER (WHERE {usable}) AS n_usable,
       CAST(count(DISTINCT CASE WHEN {usable} THEN class END) AS INTEGER) AS n_classes
FROM {table}"""


LABEL_QUALITY_REPORT_SQL = (_quality_sql("posts_train", "train") + "\nUNION ALL\n"
                            + _quality_sql("posts_test", "test"))


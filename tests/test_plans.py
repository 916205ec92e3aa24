"""Plan shapes that matter at scale."""

from pyspark.sql import functions as F

from textsieve.functions import text as T
from textsieve.functions.ngrams import CHAR
from textsieve.operators import evaluation as E
from textsieve.operators.features import fit_tfidf, term_counts, to_vectors, vocabulary_stats
from textsieve.tables import read_dealt


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_jvm_stage(spark, small):
    posts = spark.read.parquet(f"{small}/posts_train.parquet")
    p = plan(posts.select("row_id", T.clean_text_light("tweet_text")))
    assert "Exchange" not in p and "Python" not in p


def test_scan_reads_only_needed_columns(spark, small):
    posts = spark.read.parquet(f"{small}/posts_train.parquet")
    p = plan(posts.where(F.col("class") == "riesgo").select("row_id"))
    assert "ReadSchema: struct<row_id:bigint,class:string>" in p
    assert "PushedFilters: [IsNotNull(class), EqualTo(class,riesgo)]" in p


def test_term_counts_need_no_shuffle(spark, small):
    posts = spark.read.parquet(f"{small}/posts_train.parquet")
    assert "Exchange" not in plan(term_counts(posts, "row_id", "tweet_text", CHAR))


def test_transform_shuffles_nothing(spark, small):
    posts = spark.read.parquet(f"{small}/posts_train.parquet")
    model = fit_tfidf(posts, "tweet_text", CHAR)
    p = plan(model.transform(posts))
    assert "Exchange" not in p and "Join" not in p


def test_vocabulary_shuffles_sums_not_the_grams_of_each_row(spark, small):
    posts = spark.read.parquet(f"{small}/posts_train.parquet").coalesce(1)
    stats = vocabulary_stats(posts, "tweet_text", CHAR)
    assert "Generate" not in plan(stats)
    assert stats.agg(F.sum("total")).first()[0] == term_counts(posts, "row_id", "tweet_text", CHAR).agg(F.sum("n")).first()[0]


def test_vectors_are_not_written_as_text(spark):
    arrays = spark.createDataFrame([(1, [0, 2], [0.6, 0.8])], "row_id long, indices array<int>, values array<double>")
    vectors = to_vectors(arrays, 3)
    assert "json" not in plan(vectors).lower()
    assert vectors.first()["features"].toArray().tolist() == [0.6, 0.0, 0.8]


def test_group_limit_before_shuffle(spark):
    results = spark.range(1000).select(
        (F.col("id") % 3).cast("string").alias("model_name"), F.col("id").alias("row_id"),
        F.lit("t").alias("text"), F.lit("a").alias("real"), F.lit("a").alias("predicted"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(E.error_examples(results, 10))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p


def test_dealt_rows_come_in_several_parts_for_each_core(spark, tmp_path):
    spark.range(1000).selectExpr("id AS row_id", "'x' AS tweet_text").coalesce(1).write.parquet(f"{tmp_path}/posts_train.parquet")
    dealt = read_dealt(spark, str(tmp_path), "posts_train", "row_id")
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 3 * spark.sparkContext.defaultParallelism
    assert sum(r["count"] for r in sizes) == 1000 == dealt.distinct().count()

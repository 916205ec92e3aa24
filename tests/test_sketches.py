"""Approximate summaries against exact answers on the small tables."""

from pyspark.sql import functions as F

from textsieve.plans import profiles


def test_top_hashtags_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.hashtag: r.n for r in profiles.extract_hashtags(spark, folder)
             .groupBy("hashtag").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    got = profiles.approx_top_hashtags(spark, folder).collect()
    assert 0 < len(got) <= 20
    for r in got:
        assert abs(r.n_est - exact[r.hashtag]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {t for t, n in exact.items() if n > twentieth + 0.002 * total}
    assert must <= {r.hashtag for r in got}


def test_deciles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lengths = sorted(r.tweet_text_len for r in profiles.text_length(spark, folder).collect()
                     if r.tweet_text_len is not None)
    n = len(lengths)
    for r in profiles.approx_length_quantiles(spark, folder).collect():
        ranks = [i for i, v in enumerate(lengths, start=1) if v == r.length_est]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_distinct_hashtags_per_source(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.source_file: r.n for r in profiles.extract_hashtags(spark, folder)
             .join(spark.read.parquet(f"{folder}/posts_train.parquet")
                   .select("row_id", "source_file"), "row_id")
             .groupBy("source_file").agg(F.countDistinct("hashtag").alias("n")).collect()}
    got = {r.source_file: r.n_distinct_est
           for r in profiles.approx_distinct_hashtags(spark, folder).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)

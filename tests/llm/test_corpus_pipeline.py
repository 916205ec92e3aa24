"""The corpus pipeline over small made-up tables."""

import random

import corpus_pipeline


def test_stages_decide_and_keep_clean_documents(spark, tmp_path):
    draw = random.Random(11)
    words = lambda n: " ".join("".join(draw.choice("aeioutnrs") for _ in range(5)) for _ in range(n))
    good = [(i, words(60), "en", "s", 360) for i in range(60)]
    bad = [(i, words(60).replace(" ", "$$$ "), "en", "s", 1) for i in range(60, 90)]
    item = words(30)
    odd = [(200, good[0][1], "en", "s", 1), (201, f"{words(20)} {item} {words(9)}", "en", "s", 1),
           (202, f"{words(40)} password: hunter22", None, None, None)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept >= {r[0] for r in good} | {202}
    assert not kept & {200, 201} and len(kept & set(range(60, 90))) <= 1

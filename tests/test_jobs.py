"""Laws of the training jobs, model comparisons and reports over the small tables."""

import pytest
from textsieve.plans import jobs, metrics, profiles


def rows(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_stemmed_job_repeats_the_plain_job(spark, small, tmp_path):
    both = rows(jobs.train_evaluate_stemmed_job(spark, small, str(tmp_path / "a")), "stemmed", "split")
    plain = rows(jobs.train_evaluate_job(spark, small, str(tmp_path / "b")), "split")
    assert len(both) == 6
    for (split,), r in plain.items():
        own = both[False, split]
        assert own.n_rows == both[True, split].n_rows == r.n_rows
        assert own.accuracy == pytest.approx(r.accuracy) and own.roc_auc == pytest.approx(r.roc_auc)
    examples = spark.read.parquet(str(tmp_path / "a/stemmed/test_examples"))
    assert 0 < examples.count() <= 20
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_word_baseline_reports(spark, small, tmp_path):
    r = jobs.word_baseline_job(spark, small, str(tmp_path)).first()
    labelled = spark.read.parquet(f"{small}/posts_train.parquet").where("class is not null").count()
    assert r.n_train + r.n_validation == labelled and 0.5 < r.accuracy <= 1
    assert spark.read.parquet(str(tmp_path / "incorrect_sample")).count() <= 20


def test_threshold_report_equals_counting(spark, small):
    scores = {}
    for r in metrics.positive_scores(spark, small).collect():
        scores.setdefault(r.model_name, []).append((r.score, r.y_true))
    got = rows(metrics.threshold_report(spark, small), "model_name", "threshold")
    assert len(got) == sum(len({s for s, _ in own}) for own in scores.values())
    for (model, threshold), r in list(got.items())[::7]:
        flagged = [y for s, y in scores[model] if s >= threshold]
        assert (r.n_flagged, r.n_hits) == (len(flagged), sum(flagged))
        assert r.precision == pytest.approx(sum(flagged) / len(flagged))
        assert r.recall == pytest.approx(sum(flagged) / sum(y for _, y in scores[model]))


def test_profiles_agree(spark, small):
    found = profiles.suspicious_rows(spark, small).count()
    assert found == min(10, profiles.suspicious_count(spark, small).first()[0])
    assert profiles.head_rows(spark, small).count() <= profiles.select_text_label(spark, small).count()

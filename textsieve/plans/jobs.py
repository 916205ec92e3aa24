"""End-to-end jobs: repair and clean, train and evaluate, word-level baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.ngrams import CHAR, WORD_ANALYZER
from textsieve.functions.repair import repair_string_columns
from textsieve.functions.slang import slang_map
from textsieve.functions.stemming import known_stems, stem_text
from textsieve.functions.text import clean_text, clean_text_light, null_if_missing
from textsieve.operators import classifiers as C
from textsieve.operators import evaluation as E
from textsieve.operators.features import fit_tfidf, to_vectors
from textsieve.operators.profiling import class_distribution
from textsieve.operators.sampling import sample_rows, stratified_split
from textsieve.session import run_dir, stored
from textsieve.sources.csv import write_csv
from textsieve.tables import POSTS_TEST, POSTS_TRAIN, SLANG_TERMS, read_dealt, read_table

SPLIT = ("split",)


def repair_and_clean(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Repair and clean both post tables, writing repaired and cleaned CSV with BOM.

    Returns the cleaned tables (all columns plus ``tweet_text_clean``) as they
    were stored, so the files and later steps share one computation.
    """
    slang = slang_map(read_table(spark, folder, SLANG_TERMS))
    result = {}
    for name, table in (("train", POSTS_TRAIN), ("test", POSTS_TEST)):
        cleaned = stored(repair_string_columns(read_dealt(spark, folder, table)).withColumn(
            "tweet_text_clean", clean_text("tweet_text", slang)), f"cleaned_{name}")
        write_csv(cleaned.drop("tweet_text_clean"), f"{out}/repaired_{name}", bom=True)
        write_csv(cleaned, f"{out}/cleaned_{name}", bom=True)
        result[name] = cleaned
    return result


def repair_clean_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Repaired and cleaned rows of both post tables; copies are written as CSV."""
    out = out_dir or run_dir(spark, "repair_clean_export")
    tables = repair_and_clean(spark, folder, out)
    return (tables["train"].select(F.lit("train").alias("table"), "row_id", "tweet_text",
                                   "class", "tweet_text_clean")
            .unionByName(tables["test"].select(F.lit("test").alias("table"), "row_id",
                                               "tweet_text", "class", "tweet_text_clean")))


def _metrics(preds: DataFrame, group: tuple[str, ...], with_auc: bool = True) -> DataFrame:
    conf = E.confusion_counts(preds, group)
    out = E.accuracy(conf, group).join(E.weighted_f1(conf, group), list(group))
    if with_auc:
        out = out.join(E.roc_auc(E.positive_scores(preds, group), group), list(group), "left")
    return out


def train_evaluate_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                       seed: int = 42) -> DataFrame:
    """Whole training job; returns accuracy, weighted F1 and AUC per split.

    Steps: repair and clean both tables (CSV copies written); test labels with
    a missing-value token count as missing; rows without a label are left out
    (their count is written); an exact stratified 80/20 split of the labelled training posts;
    character TF-IDF and a balanced linear SVM (C 0.5) fitted on the training
    split only; metrics on train, validation and the external test posts; 10
    correct and 10 incorrect test examples written for inspection.
    """
    out = out_dir or run_dir(spark, "train_evaluate_job")
    tables = repair_and_clean(spark, folder, out)
    return _fit_and_evaluate(tables, out, seed)


def train_evaluate_stemmed_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                               seed: int = 42) -> DataFrame:
    """The training job without and with stemming as the last cleaning step.

    Both runs use the same split. The stemmed tables are written as CSV too, and
    each run writes its own label counts and test examples.
    """
    out = out_dir or run_dir(spark, "train_evaluate_stemmed_job")
    tables = repair_and_clean(spark, folder, out)
    stemmed = {name: stored(table.withColumn("tweet_text_stemmed", stem_text("tweet_text_clean", known_stems(table, "tweet_text_clean"))),
                            f"stemmed_{name}") for name, table in tables.items()}
    for name, table in stemmed.items():
        write_csv(table, f"{out}/stemmed_{name}", bom=True)
    plain = _fit_and_evaluate(tables, f"{out}/plain", seed)
    other = _fit_and_evaluate(stemmed, f"{out}/stemmed", seed, "tweet_text_stemmed")
    return (plain.select(F.lit(False).alias("stemmed"), "*")
            .unionByName(other.select(F.lit(True).alias("stemmed"), "*")))


def _fit_and_evaluate(tables: dict[str, DataFrame], out: str, seed: int,
                      clean: str = "tweet_text_clean") -> DataFrame:
    """Split, train on the ``clean`` column and measure; see ``train_evaluate_job``."""
    columns = ("row_id", "tweet_text", clean)
    train_all = tables["train"].select(*columns, "class")
    test_all = tables["test"].select(*columns, null_if_missing(F.col("class")).alias("class"))
    (train_all.agg(F.lit("train").alias("table"), F.count_if(F.col("class").isNull())
                   .alias("n_without_label"))
     .unionByName(test_all.agg(F.lit("test").alias("table"),
                               F.count_if(F.col("class").isNull()).alias("n_without_label")))
     .write.parquet(f"{out}/unlabelled_counts"))

    labelled = train_all.where(F.col("class").isNotNull())
    split = stratified_split(labelled, "class", "row_id", 0.2, seed).select("row_id", "split")
    rows = stored(labelled.join(split, "row_id"), "split_rows")
    train = rows.where(F.col("split") == "train")
    tfidf = fit_tfidf(train.select(clean), clean, CHAR, sublinear=True)
    arrays = tfidf.transform(rows, "row_id", clean, keep=("class", "split"))
    vectors = stored(to_vectors(arrays, tfidf.size), "vectors")
    model = C.fit_linear_svm(vectors.where(F.col("split") == "train"), "class", c=0.5,
                             balanced=True)
    seen = model.predict(vectors, keep=("class", "split")).withColumnRenamed("class", "real")
    test = test_all.where(F.col("class").isNotNull())
    test_vec = to_vectors(tfidf.transform(test, "row_id", clean, keep=("class",)),
                          tfidf.size)
    scored_test = (model.predict(test_vec, keep=("class",)).withColumnRenamed("class", "real")
                   .withColumn("split", F.lit("test")))
    preds = stored(seen.unionByName(scored_test), "predictions")

    examples = (E.error_examples(
        preds.where("split = 'test'").join(test_all.select("row_id", F.col("tweet_text").alias("text")), "row_id")
        .withColumn("model", F.lit(C.SVM_BALANCED)), 10, seed, ("model",)))
    examples.write.parquet(f"{out}/test_examples")
    return (_metrics(preds, SPLIT)
            .select("split", F.col("n").alias("n_rows"), "accuracy", "weighted_f1", "roc_auc"))


def word_baseline_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                      seed: int = 42) -> DataFrame:
    """Word-level baseline on lightly cleaned posts; one row of validation metrics.

    Writes the class distribution, the validation classification report and
    confusion matrix, and up to 20 sampled incorrect validation rows.
    """
    out = out_dir or run_dir(spark, "word_baseline_job")
    posts = read_dealt(spark, folder, POSTS_TRAIN, "row_id", "class", "tweet_text").select(
        "row_id", "class", "tweet_text", clean_text_light("tweet_text").alias("tweet_text_clean"))
    labelled = posts.where(F.col("class").isNotNull())
    class_distribution(labelled).write.parquet(f"{out}/class_distribution")
    split = stratified_split(labelled, "class", "row_id", 0.2, seed).select("row_id", "split")
    rows = stored(labelled.join(split, "row_id"), "split_rows")
    train = rows.where(F.col("split") == "train")
    valid = rows.where(F.col("split") == "validation")
    tfidf = fit_tfidf(train.select("tweet_text_clean"), "tweet_text_clean", WORD_ANALYZER,
                      sublinear=False)
    vectors = stored(to_vectors(tfidf.transform(rows, "row_id", "tweet_text_clean",
                                                keep=("class", "split")), tfidf.size), "vectors")
    model = C.fit_linear_svm(vectors.where(F.col("split") == "train"), "class", c=1.0,
                             balanced=False)
    preds = stored(model.predict(vectors.where(F.col("split") == "validation"), keep=("class",))
                   .withColumnRenamed("class", "real").withColumn("split", F.lit("validation")),
                   "predictions")
    conf = E.confusion_counts(preds, SPLIT)
    E.classification_report(conf, SPLIT).write.parquet(f"{out}/classification_report")
    E.confusion_matrix(conf, SPLIT).write.parquet(f"{out}/confusion_matrix")
    wrong = E.incorrect_predictions(
        preds.join(valid.select("row_id", F.col("tweet_text").alias("text")), "row_id"))
    sample_rows(wrong, 20, seed).write.parquet(f"{out}/incorrect_sample")
    n_train = train.select(F.count(F.lit(1))).scalar()
    metrics = _metrics(preds, SPLIT, with_auc=False)
    return metrics.select(n_train.alias("n_train"), F.col("n").alias("n_validation"),
                          "accuracy", "weighted_f1")


__all__ = ["repair_and_clean", "repair_clean_export", "train_evaluate_job",
           "train_evaluate_stemmed_job",
           "word_baseline_job"]

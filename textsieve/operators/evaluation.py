"""Classification metrics and error analysis over prediction tables.

A prediction table has a truth column, a predicted column and optionally a
score; ``group`` columns (such as the model name) keep several models apart.
Metrics are computed from the confusion counts, a table with one row per
(group, truth, prediction), so every aggregate after the first pass is sized
by the number of labels rather than by the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textsieve.operators.sampling import seeded_hash
from textsieve.session import stored

# Score ranges per group used to spread the exact AUC prefix sums.
AUC_BUCKETS = 256


def _div(a: Column, b: Column) -> Column:
    """a / b, with 0 for a zero denominator."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def confusion_counts(preds: DataFrame, group: tuple[str, ...] = ("model_name",),
                     real: str = "real", predicted: str = "predicted") -> DataFrame:
    """``(group, real, predicted, n)`` over rows with a known truth."""
    return (preds.where(F.col(real).isNotNull())
            .groupBy(*group, F.col(real).alias("real"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def label_stats(conf: DataFrame, group: tuple[str, ...] = ("model_name",)) -> DataFrame:
    """Per (group, label): true positives, predicted count, true count.

    Labels are the union of truths and non-NULL predictions.
    """
    as_true = conf.select(*group, F.col("real").alias("label"),
                          F.when(F.col("real") == F.col("predicted"), F.col("n"))
                          .otherwise(F.lit(0)).alias("tp"),
                          F.lit(0).cast("long").alias("n_pred"), F.col("n").alias("n_true"))
    as_pred = conf.where(F.col("predicted").isNotNull()).select(
        *group, F.col("predicted").alias("label"), F.lit(0).cast("long").alias("tp"),
        F.col("n").alias("n_pred"), F.lit(0).cast("long").alias("n_true"))
    return (as_true.unionByName(as_pred).groupBy(*group, "label")
            .agg(F.sum("tp").alias("tp"), F.sum("n_pred").alias("n_pred"),
                 F.sum("n_true").alias("n_true")))


def per_label_metrics(stats: DataFrame, group: tuple[str, ...] = ("model_name",)) -> DataFrame:
    """precision, recall, f1 and support per label; zero denominators give 0."""
    p = _div(F.col("tp"), F.col("n_pred"))
    r = _div(F.col("tp"), F.col("n_true"))
    return stats.select(*group, "label", p.alias("precision"), r.alias("recall"),
                        _div(2 * p * r, p + r).alias("f1"), F.col("n_true").alias("support"))


def accuracy(conf: DataFrame, group: tuple[str, ...] = ("model_name",)) -> DataFrame:
    """``(group, n, accuracy)``; a NULL prediction counts as wrong."""
    return conf.groupBy(*group).agg(
        F.sum("n").alias("n"),
        (F.sum(F.when(F.col("real") == F.col("predicted"), F.col("n")).otherwise(F.lit(0)))
         / F.sum("n")).alias("accuracy"))


def weighted_f1(conf: DataFrame, group: tuple[str, ...] = ("model_name",)) -> DataFrame:
    """F1 per label weighted by its true count, divided by the row count."""
    m = per_label_metrics(label_stats(conf, group), group)
    return m.groupBy(*group).agg(
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def classification_report(conf: DataFrame, group: tuple[str, ...] = ("model_name",)) -> DataFrame:
    """Per-label rows, then ``accuracy``, ``macro avg`` and ``weighted avg``."""
    m = per_label_metrics(label_stats(conf, group), group)
    acc = accuracy(conf, group)
    labels = m.select(*group, "label", "precision", "recall", "f1",
                      F.col("support").cast("long").alias("support"))
    acc_row = acc.select(*group, F.lit("accuracy").alias("label"),
                         F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         F.col("accuracy").alias("f1"), F.col("n").cast("long").alias("support"))
    avgs = m.groupBy(*group).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").cast("long").alias("support"))
    macro = avgs.select(*group, F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = avgs.select(*group, F.lit("weighted avg").alias("label"),
                           F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                           F.col("wf").alias("f1"), "support")
    return labels.unionByName(acc_row).unionByName(macro).unionByName(weighted)


def confusion_matrix(conf: DataFrame, group: tuple[str, ...] = ("model_name",)) -> DataFrame:
    """Every (truth, prediction) pair of a group's labels, zero cells included.

    The grid is generated from each group's label list (k labels give k*k
    cells), then the observed counts are joined in.
    """
    labels = (label_stats(conf, group).groupBy(*group)
              .agg(F.collect_set("label").alias("labels")))
    grid = (labels.select(*group, F.explode("labels").alias("real_label"), "labels")
            .select(*group, "real_label", F.explode("labels").alias("predicted_label")))
    seen = conf.where(F.col("predicted").isNotNull()).select(
        *group, F.col("real").alias("real_label"),
        F.col("predicted").alias("predicted_label"), F.col("n").alias("cnt"))
    return (grid.join(seen, [*group, "real_label", "predicted_label"], "left")
            .select(*group, "real_label", "predicted_label",
                    F.coalesce("cnt", F.lit(0)).cast("long").alias("n")))


def positive_labels(preds: DataFrame, group: tuple[str, ...] = ("model_name",),
                    real: str = "real", predicted: str = "predicted") -> DataFrame:
    """The positive class per group: second of the sorted non-NULL labels."""
    labels = (preds.select(*group, F.col(real).alias("label"))
              .unionByName(preds.select(*group, F.col(predicted).alias("label")))
              .where(F.col("label").isNotNull()).distinct())
    w = Window.partitionBy(*group).orderBy("label")
    return (labels.withColumn("_i", F.row_number().over(w)).where(F.col("_i") == 2)
            .select(*group, F.col("label").alias("positive")))


def positive_scores(preds: DataFrame, group: tuple[str, ...] = ("model_name",),
                    id_col: str = "row_id", real: str = "real",
                    predicted: str = "predicted", score: str = "score") -> DataFrame:
    """``(group, id, y_true, score)`` for rows with both a truth and a score."""
    # Written first: Spark then knows that it joins a row per group, and does not
    # deal all predictions out by group.
    pos = stored(positive_labels(preds, group, real, predicted), "positive_labels")
    scored = preds.where(F.col(real).isNotNull() & F.col(score).isNotNull())
    return (scored.join(pos, list(group), "left")
            .select(*group, id_col,
                    F.coalesce((F.col(real) == F.col("positive")), F.lit(False))
                    .cast("int").alias("y_true"),
                    F.col(score).alias("score")))


def _counts_below(scores: DataFrame, group: tuple[str, ...], y: str, score: str,
                  buckets: int) -> DataFrame:
    """``(group, s, pos, neg, pos_below, neg_below)`` for each distinct score ``s``.

    The running counts are split in two levels so no task holds a whole group:
    approximate quantiles cut each group's distinct scores into ranges, a small
    table of per-range totals gives each range's offset, and the running sum
    inside a range is a window over that range only.
    """
    per_score = (scores.groupBy(*group, F.col(score).alias("s"))
                 .agg(F.sum(F.col(y)).alias("pos"), F.sum(1 - F.col(y)).alias("neg")))
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = stored(per_score.groupBy(*group).agg(
        F.percentile_approx("s", probs, 10000).alias("_bounds")), "score_ranges")
    bucketed = (per_score.join(bounds, list(group))
                .withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col("s"))))
                .drop("_bounds"))
    totals = bucketed.groupBy(*group, "_b").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_b", F.sum("_pos").over(before).alias("_pos"),
                            F.sum("_neg").over(before).alias("_neg"))
    inside = Window.partitionBy(*group, "_b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    running = lambda c: F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"{c}_inside")
    below = lambda c: (F.coalesce(f"_{c}", F.lit(0)) + F.col(f"{c}_inside")).alias(f"{c}_below")
    return (bucketed.select("*", running("pos"), running("neg")).join(offsets, [*group, "_b"])
            .select(*group, "s", "pos", "neg", below("pos"), below("neg")))


def roc_auc(scores: DataFrame, group: tuple[str, ...] = ("model_name",),
            y: str = "y_true", score: str = "score", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; NULL if a class is absent.

    ``AUC = sum over distinct scores of pos * (neg below + neg / 2) / (P N)``.
    """
    contrib = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    agg = _counts_below(scores, group, y, score, buckets).groupBy(*group).agg(
        F.sum(contrib).alias("_u"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select(*group, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                     F.col("_u") / (F.col("_p") * F.col("_n")))
                      .alias("roc_auc"))


def threshold_report(scores: DataFrame, group: tuple[str, ...] = ("model_name",),
                     y: str = "y_true", score: str = "score", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Precision and recall of each group if rows from each distinct score on are flagged.

    NaN scores are left out; recall is NULL for a group without positive rows.
    """
    counts = _counts_below(scores.where(~F.isnan(score)), group, y, score, buckets)
    totals = stored(counts.groupBy(*group).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n")),
                    "score_totals")
    hits = F.col("_p") - F.col("pos_below")
    flagged = hits + F.col("_n") - F.col("neg_below")
    return counts.join(totals, list(group)).select(
        *group, F.col("s").alias("threshold"), flagged.alias("n_flagged"), hits.alias("n_hits"),
        (hits / flagged).alias("precision"), F.when(F.col("_p") > 0, hits / F.col("_p")).alias("recall"))


def calibrated_scores(scores: DataFrame, group: tuple[str, ...] = ("model_name",),
                      y: str = "y_true", score: str = "score", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Each distinct score with its posts, its positive posts and the ``probability`` it stands for.

    The probability never falls as the score rises, and among such functions it has the least
    squared error. It is fitted for each group in turn, on the number of posts below a score,
    so only the order of the scores matters. NaN scores are left out.
    """
    n = F.col("pos") + F.col("neg")
    counts = stored(_counts_below(scores.where(~F.isnan(score)), group, y, score, buckets).select(
        *group, (F.col("s") + F.lit(0.0)).alias("score"), n.alias("n_posts"), F.col("pos").alias("n_positive"),
        n.cast("double").alias("_weight"), (F.col("pos") / n).alias("_share"),
        (F.col("pos_below") + F.col("neg_below")).cast("double").alias("_below")), "score_counts")
    isotonic = IsotonicRegression(featuresCol="_below", labelCol="_share", weightCol="_weight", predictionCol="_fitted")
    parts = [counts.limit(0).withColumn("_fitted", F.lit(0.0))]
    for row in counts.select(*group).distinct().collect():  # a row for each model
        own = counts.where(reduce(Column.__and__, [F.col(g) == F.lit(row[g]) for g in group]))
        parts.append(isotonic.fit(own).transform(own))
    # Rounding can leave the last digit of a mean outside of the range.
    probability = F.least(F.greatest("_fitted", F.lit(0.0)), F.lit(1.0)).alias("probability")
    return reduce(DataFrame.unionByName, parts).select(*group, "score", "n_posts", "n_positive", probability)


def results_table(preds: DataFrame, posts: DataFrame, id_col: str = "row_id",
                  text_col: str = "tweet_text", group: tuple[str, ...] = ("model_name",),
                  real: str = "real", predicted: str = "predicted") -> DataFrame:
    """Each prediction beside its post text; repeated prediction rows once.

    Predictions are clustered by id once, so the de-duplication and the join
    to the posts share one shuffle of the prediction table.
    """
    dedup = (preds.select(*group, id_col, real, predicted).repartition(id_col)
             .dropDuplicates([*group, id_col]))
    texts = posts.select(id_col, F.col(text_col).alias("text"))
    return dedup.join(texts, id_col, "left").select(
        *group, id_col, "text", F.col(real).alias("real"), F.col(predicted).alias("predicted"))


def is_correct(real: str = "real", predicted: str = "predicted") -> Column:
    """Truth and prediction both present and equal."""
    return F.coalesce(F.col(real) == F.col(predicted), F.lit(False))


def correct_predictions(results: DataFrame) -> DataFrame:
    return results.where(is_correct())


def incorrect_predictions(results: DataFrame) -> DataFrame:
    """Rows that are not correct, a missing truth or prediction included."""
    return results.where(~is_correct())


def false_positives(results: DataFrame, positive: str) -> DataFrame:
    """Predicted ``positive`` while the truth is anything else (NULL included)."""
    return results.where((F.col("predicted") == positive)
                         & ~F.col("real").eqNullSafe(F.lit(positive)))


def false_negatives(results: DataFrame, positive: str) -> DataFrame:
    """Truth ``positive`` while the prediction is anything else (NULL included)."""
    return results.where((F.col("real") == positive)
                         & ~F.col("predicted").eqNullSafe(F.lit(positive)))


def error_examples(results: DataFrame, n: int = 10, seed: int = 42,
                   group: tuple[str, ...] = ("model_name",), id_col: str = "row_id") -> DataFrame:
    """Up to ``n`` seeded correct and ``n`` incorrect rows per group.

    The ``rank <= n`` filter over the row-number window is planned as a group
    limit that is also applied before the shuffle, so only ``n`` rows per
    group and task travel.
    """
    kinds = results.withColumn(
        "kind", F.when(is_correct(), F.lit("correct")).otherwise(F.lit("incorrect")))
    w = Window.partitionBy(*group, "kind").orderBy(seeded_hash(seed, *group, id_col), id_col)
    return (kinds.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .select(*group, "kind", id_col, "text", "real", "predicted"))

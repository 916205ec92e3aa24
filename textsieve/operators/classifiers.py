"""Classifiers over TF-IDF features: weights, MLlib models, Naive Bayes.

Labels are indexed in sorted order of their own type, so the positive class
of a binary problem is the second sorted label. Only bounded state reaches
the driver: the label list, class counts and the fitted parameters.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import (LinearSVC, LogisticRegression, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.operators.features import long_weights
from textsieve.session import stored

SVM_BALANCED = "svm_balanced"
SVM_BASELINE = "svm_baseline"
LOGISTIC = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
RANDOM_FOREST = "random_forest"


def balanced_weights(df: DataFrame, label_col: str = "class",
                     out_col: str = "weight") -> DataFrame:
    """Rows with a label, each weighted ``n / (k * n_class)``.

    The counts per class are written first, so that Spark sees the size of the
    table and picks the join by it.
    """
    labelled = df.where(F.col(label_col).isNotNull())
    counts = stored(labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("_nc")), "class_counts")
    whole = counts.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k")).first()
    factors = counts.select(label_col, ((whole["_n"] or 0) / (whole["_k"] * F.col("_nc"))).alias(out_col))
    return labelled.join(factors, label_col)


def sorted_labels(df: DataFrame, label_col: str) -> list:
    """Distinct non-NULL labels in sorted order: the classes of the model."""
    rows = df.where(F.col(label_col).isNotNull()).select(label_col).distinct().collect()
    labels = sorted(r[0] for r in rows)
    if len(labels) < 2:
        raise ValueError("training needs at least two classes")
    return labels


def label_index(label_col: str, labels: list) -> Column:
    """0-based position of the label in ``labels``, as a double."""
    return (F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(label_col)) - 1
            ).cast("double")


def label_of(index: Column, labels: list) -> Column:
    """Original label value for a 0-based index column."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), index.cast("int") + 1)


@dataclass
class FittedClassifier:
    """An MLlib model with its labels and how to read its scores."""

    kind: str
    labels: list
    model: object
    score_from: str  # "rawPrediction" (margin) or "probability"

    def predict(self, features: DataFrame, id_col: str = "row_id",
                keep: tuple[str, ...] = ()) -> DataFrame:
        """``(id, *keep, predicted, score)``: score toward the second label."""
        scored = self.model.transform(features)
        return scored.select(
            id_col, *keep, label_of(F.col("prediction"), self.labels).alias("predicted"),
            vector_to_array(F.col(self.score_from))[1].alias("score"))


def _with_label_and_weight(train: DataFrame, label_col: str, labels: list,
                           balanced: bool) -> DataFrame:
    out = train.withColumn("_label", label_index(label_col, labels))
    if balanced:
        out = balanced_weights(out, label_col, "_weight")
    return out


def fit_linear_svm(train: DataFrame, label_col: str, c: float = 1.0, balanced: bool = False,
                   max_iter: int = 100, tol: float = 1e-6,
                   features_col: str = "features") -> FittedClassifier:
    """Linear SVM with penalty ``C`` (one-vs-rest above two classes).

    ``regParam = 1 / (C * n)`` matches a ``C``-weighted sum of losses; balanced
    weights sum to ``n``, so the same conversion holds with them. MLlib uses
    the plain hinge loss.
    """
    labels = sorted_labels(train, label_col)
    data = _with_label_and_weight(train, label_col, labels, balanced)
    n = data.count()
    params = dict(featuresCol=features_col, labelCol="_label", regParam=1.0 / (c * n),
                  standardization=False, maxIter=max_iter, tol=tol)
    if balanced:
        params["weightCol"] = "_weight"
    svc = LinearSVC(**params)
    if len(labels) == 2:
        model = svc.fit(data)
    else:
        ovr = OneVsRest(classifier=svc, featuresCol=features_col, labelCol="_label")
        if balanced:
            ovr = ovr.setWeightCol("_weight")
        model = ovr.fit(data)
    return FittedClassifier(SVM_BALANCED if balanced else SVM_BASELINE, labels, model,
                            "rawPrediction")


def fit_logistic(train: DataFrame, label_col: str, c: float = 1.0, balanced: bool = True,
                 max_iter: int = 1000, tol: float = 1e-6,
                 features_col: str = "features") -> FittedClassifier:
    """L2 logistic regression with penalty ``C``; multinomial above two classes."""
    labels = sorted_labels(train, label_col)
    data = _with_label_and_weight(train, label_col, labels, balanced)
    n = data.count()
    params = dict(featuresCol=features_col, labelCol="_label", regParam=1.0 / (c * n),
                  elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=tol)
    if balanced:
        params["weightCol"] = "_weight"
    model = LogisticRegression(**params).fit(data)
    return FittedClassifier(LOGISTIC, labels, model, "rawPrediction")


def fit_random_forest(train: DataFrame, label_col: str, num_trees: int = 100, seed: int = 42,
                      max_depth: int = 30, max_bins: int = 32, features_col: str = "features",
                      id_col: str = "row_id", rows_per_part: int = 10_000) -> FittedClassifier:
    """Random forest of Gini trees on bootstrap samples, sqrt features per split.

    MLlib caps the depth at 30; thresholds are binned into ``max_bins``. It draws
    its samples by partition and row, so the rows are dealt by id into sorted
    partitions, as many as their number asks for: equal data and seed give equal trees.
    """
    labels = sorted_labels(train, label_col)
    parts = math.ceil(train.count() / rows_per_part)
    data = (train.withColumn("_label", label_index(label_col, labels))
            .repartition(parts, id_col).sortWithinPartitions(id_col))
    rf = RandomForestClassifier(featuresCol=features_col, labelCol="_label", numTrees=num_trees,
                                seed=seed, featureSubsetStrategy="sqrt", impurity="gini",
                                maxDepth=max_depth, maxBins=max_bins, bootstrap=True,
                                subsamplingRate=1.0, cacheNodeIds=True)
    return FittedClassifier(RANDOM_FOREST, labels, rf.fit(data), "probability")


@dataclass
class NaiveBayesModel:
    """Multinomial Naive Bayes with add-one smoothing over TF-IDF weights.

    ``log_theta`` holds, for each class in label order, the log probability of
    every term by its index, so its size is bounded by the vocabulary cap times
    the number of classes.
    """

    labels: list
    log_prior: list[float]
    log_theta: list[list[float]]

    def predict(self, arrays: DataFrame, id_col: str = "row_id",
                keep: tuple[str, ...] = ()) -> DataFrame:
        """``(id, *keep, predicted, score)`` from ``(id, indices, values)`` rows.

        Each row's terms are weighted and summed in place; a row without
        known terms is scored by the priors alone. predicted is the arg-max (ties
        to the first label), score the softmax probability of the second label.
        """
        k = len(self.labels)
        theta = F.from_json(F.lit(json.dumps(self.log_theta)), "array<array<double>>")
        log_odds = lambda c: F.aggregate(F.zip_with("indices", "values", lambda i, v: v * F.get(F.get(theta, F.lit(c)), i)),
                                         F.lit(0.0), lambda total, w: total + w)
        per_row = arrays.select(id_col, *keep, *(log_odds(c).alias(f"_s{c}") for c in range(k)))
        scores = [F.col(f"_s{c}") + F.lit(self.log_prior[c]) for c in range(k)]
        best = F.greatest(*scores)
        first_best = F.coalesce(*[F.when(scores[c] == best, F.lit(c)) for c in range(k)])
        denom = sum((F.exp(s - best) for s in scores), F.lit(0.0))
        return per_row.select(id_col, *keep,
                              label_of(first_best, self.labels).alias("predicted"),
                              (F.exp(scores[1] - best) / denom).alias("score"))


def fit_naive_bayes(train_arrays: DataFrame, label_col: str, vocab_size: int,
                    alpha: float = 1.0, id_col: str = "row_id") -> NaiveBayesModel:
    """Fit from ``(id, label, indices, values)`` rows of labelled training posts.

    ``theta_ct = (N_ct + alpha) / (N_c + alpha * V)`` over the full class by
    term grid (terms a class never uses get ``alpha / (N_c + alpha V)``);
    ``prior_c = n_c / n``.
    """
    labels = sorted_labels(train_arrays, label_col)
    class_rows = train_arrays.groupBy(label_col).count().collect()
    n_c = {r[0]: r[1] for r in class_rows}
    n = sum(n_c.values())
    log_prior = [math.log(n_c[lab] / n) for lab in labels]

    terms = long_weights(train_arrays, id_col, (label_col,)).where(F.col("idx").isNotNull())
    n_ct = stored(terms.groupBy(label_col, "idx").agg(F.sum("weight").alias("n_ct")), "class_terms")
    totals = {r[0]: r[1] for r in n_ct.groupBy(label_col).agg(F.sum("n_ct")).collect()}
    denom = [totals.get(lab, 0.0) + alpha * vocab_size for lab in labels]

    theta = [[math.log(alpha / d)] * vocab_size for d in denom]
    for r in n_ct.select(label_index(label_col, labels).cast("int").alias("c"), "idx", "n_ct").collect():
        theta[r["c"]][r["idx"]] = math.log((r["n_ct"] + alpha) / denom[r["c"]])
    return NaiveBayesModel(labels, log_prior, theta)

"""Evaluation jobs over the stored predictions of earlier model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsieve.operators import evaluation as E
from textsieve.session import run_dir, stored
from textsieve.tables import MODEL_OUTPUTS, POSTS_TEST, read_table

GROUP = ("model_name",)


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions with delivered-twice lines collapsed to one."""
    return read_table(spark, folder, MODEL_OUTPUTS).dropDuplicates(["model_name", "row_id"])


def _confusion(spark: SparkSession, folder: str) -> DataFrame:
    return E.confusion_counts(_predictions(spark, folder), GROUP)


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return E.results_table(read_table(spark, folder, MODEL_OUTPUTS),
                           read_table(spark, folder, POSTS_TEST))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct predictions per model."""
    return E.accuracy(_confusion(spark, folder), GROUP)


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted F1 per model."""
    return E.weighted_f1(_confusion(spark, folder), GROUP)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per label and model, with summary rows."""
    return E.classification_report(_confusion(spark, folder), GROUP)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Truth by prediction counts per model, zero cells included."""
    return E.confusion_matrix(_confusion(spark, folder), GROUP)


def positive_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Binary truth and positive-class score per scored prediction."""
    return E.positive_scores(_predictions(spark, folder), GROUP)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per model that has scores."""
    return E.roc_auc(E.positive_scores(_predictions(spark, folder), GROUP), GROUP)


def threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each model at every possible score threshold."""
    return E.threshold_report(E.positive_scores(_predictions(spark, folder), GROUP), GROUP)


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a post is at risk for each score of each model, so that models can be compared."""
    return E.calibrated_scores(E.positive_scores(_predictions(spark, folder), GROUP), GROUP)


def evaluate_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Headline metrics per model in one row.

    The classification report and confusion matrix of every model are written
    as Parquet tables under ``out_dir`` (a fresh folder under the shared
    checkpoint root by default).
    """
    preds = stored(_predictions(spark, folder), "predictions")
    conf = stored(E.confusion_counts(preds, GROUP), "confusion_counts")
    out_dir = out_dir or run_dir(spark, "evaluate_model")
    E.classification_report(conf, GROUP).write.parquet(f"{out_dir}/classification_report")
    E.confusion_matrix(conf, GROUP).write.parquet(f"{out_dir}/confusion_matrix")
    models = preds.select(*GROUP).distinct()
    return (models.join(E.accuracy(conf, GROUP), list(GROUP), "left")
            .join(E.weighted_f1(conf, GROUP), list(GROUP), "left")
            .join(E.roc_auc(E.positive_scores(preds, GROUP), GROUP), list(GROUP), "left")
            .select(*GROUP, "n", "accuracy", "weighted_f1", "roc_auc"))


def results_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored prediction beside its post text and truth."""
    return _results(spark, folder)


def correct_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return E.correct_predictions(_results(spark, folder))


def incorrect_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return E.incorrect_predictions(_results(spark, folder))


def false_positives(spark: SparkSession, folder: str, positive: str = "riesgo") -> DataFrame:
    return E.false_positives(_results(spark, folder), positive)


def false_negatives(spark: SparkSession, folder: str, positive: str = "riesgo") -> DataFrame:
    return E.false_negatives(_results(spark, folder), positive)


def error_examples(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded sample of up to 10 correct and 10 incorrect rows per model."""
    return E.error_examples(_results(spark, folder), 10, seed, GROUP)


# --- DuckDB statements of the same results -------------------------------

_D = "(SELECT DISTINCT * FROM model_outputs)"
_LABEL_STATS = f"""
d AS (SELECT * FROM {_D} WHERE real IS NOT NULL),
labels AS (SELECT model_name, real AS label FROM d
           UNION SELECT model_name, predicted FROM d WHERE predicted IS NOT NULL),
s AS (SELECT l.model_name, l.label,
             count(*) FILTER (WHERE d.real = l.label AND d.predicted = l.label) AS tp,
             count(*) FILTER (WHERE d.predicted = l.label) AS np,
             count(*) FILTER (WHERE d.real = l.label) AS nt
      FROM labels l JOIN d ON d.model_name = l.model_name GROUP BY l.model_name, l.label),
m AS (SELECT model_name, label, nt,
             CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS p,
             CASE WHEN nt = 0 THEN 0.0 ELSE tp / nt END AS r FROM s),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m)"""

ACCURACY_SQL = f"""
SELECT model_name, count(*) AS n,
       avg(CASE WHEN predicted = real THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {_D} WHERE real IS NOT NULL GROUP BY model_name
"""
WEIGHTED_F1_SQL = f"""
WITH {_LABEL_STATS}
SELECT model_name, sum(f1 * nt) / sum(nt) AS weighted_f1 FROM f GROUP BY model_name
"""
CLASSIFICATION_REPORT_SQL = f"""
WITH {_LABEL_STATS},
acc AS (SELECT model_name, count(*) AS n,
               avg(CASE WHEN predicted = real THEN 1.0 ELSE 0.0 END) AS a
        FROM d GROUP BY model_name)
SELECT model_name, label, p AS precision, r AS recall, f1, nt AS support FROM f
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, a, n FROM acc
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(nt) FROM f GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(p * nt) / sum(nt), sum(r * nt) / sum(nt),
       sum(f1 * nt) / sum(nt), sum(nt) FROM f GROUP BY model_name
"""
CONFUSION_MATRIX_SQL = f"""
WITH {_LABEL_STATS}
SELECT a.model_name, a.label AS real_label, b.label AS predicted_label,
       (SELECT count(*) FROM d WHERE d.model_name = a.model_name AND d.real = a.label
                                 AND d.predicted = b.label) AS n
FROM labels a JOIN labels b ON a.model_name = b.model_name
"""
_POSITIVE_SCORES = f"""
d AS {_D},
lab AS (SELECT model_name, label FROM (SELECT model_name, real AS label FROM d
                                       UNION SELECT model_name, predicted FROM d)
        WHERE label IS NOT NULL),
pos AS (SELECT model_name, label AS positive FROM (
          SELECT model_name, label,
                 row_number() OVER (PARTITION BY model_name ORDER BY label) AS i FROM lab)
        WHERE i = 2),
ps AS (SELECT d.model_name, d.row_id,
              CAST(CASE WHEN d.real = pos.positive THEN 1 ELSE 0 END AS INTEGER) AS y_true,
              d.score
       FROM d LEFT JOIN pos ON d.model_name = pos.model_name
       WHERE d.real IS NOT NULL AND d.score IS NOT NULL)"""
POSITIVE_SCORES_SQL = f"WITH {_POSITIVE_SCORES} SELECT * FROM ps"
ROC_AUC_SQL = f"""
WITH {_POSITIVE_SCORES},
g AS (SELECT model_name, score, sum(y_true) AS p, sum(1 - y_true) AS n FROM ps
      GROUP BY model_name, score),
c AS (SELECT model_name, p, n,
             coalesce(sum(n) OVER (PARTITION BY model_name ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
      FROM g)
SELECT model_name,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(p * (nb + n / 2.0)) / (sum(p) * sum(n)) END AS roc_auc
FROM c GROUP BY model_name
"""
EVALUATE_MODEL_SQL = f"""
SELECT m.model_name, a.n, a.accuracy, w.weighted_f1, r.roc_auc
FROM (SELECT DISTINCT model_name FROM model_outputs) m
LEFT JOIN ({ACCURACY_SQL}) a ON a.model_name = m.model_name
LEFT JOIN ({WEIGHTED_F1_SQL}) w ON w.model_name = m.model_name
LEFT JOIN ({ROC_AUC_SQL}) r ON r.model_name = m.model_name
"""
RESULTS_TABLE_SQL = """
SELECT d.model_name, d.row_id, p.tweet_text AS text, d.real, d.predicted
FROM (SELECT DISTINCT model_name, row_id, real, predicted FROM model_outputs) d
LEFT JOIN posts_test p ON d.row_id = p.row_id
"""
CORRECT_PREDICTIONS_SQL = (
    f"SELECT * FROM ({RESULTS_TABLE_SQL}) WHERE real IS NOT NULL AND real = predicted")
INCORRECT_PREDICTIONS_SQL = (
    f"SELECT * FROM ({RESULTS_TABLE_SQL}) WHERE NOT coalesce(real = predicted, false)")
FALSE_POSITIVES_SQL = (
    f"SELECT * FROM ({RESULTS_TABLE_SQL}) "
    "WHERE predicted = 'riesgo' AND real IS DISTINCT FROM 'riesgo'")
FALSE_NEGATIVES_SQL = (
    f"SELECT * FROM ({RESULTS_TABLE_SQL}) "
    "WHERE real = 'riesgo' AND predicted IS DISTINCT FROM 'riesgo'")
ERROR_EXAMPLES_SQL = f"""
WITH r AS (SELECT *, CASE WHEN coalesce(real = predicted, false) THEN 'correct'
                          ELSE 'incorrect' END AS kind FROM ({RESULTS_TABLE_SQL})),
k AS (SELECT *, row_number() OVER (
        PARTITION BY model_name, kind
        ORDER BY md5('42:' || model_name || ':' || CAST(row_id AS VARCHAR)), row_id) AS i
      FROM r)
SELECT model_name, kind, row_id, text, real, predicted FROM k WHERE i <= 10
"""

THRESHOLD_REPORT_SQL = f"""
WITH p AS ({POSITIVE_SCORES_SQL}),
s AS (SELECT model_name, score, count(*) AS n, sum(y_true) AS hits
      FROM p WHERE NOT isnan(score) GROUP BY ALL),
r AS (SELECT model_name, score AS threshold,
             sum(n) OVER down AS n_flagged, sum(hits) OVER down AS n_hits,
             sum(hits) OVER (PARTITION BY model_name) AS total
      FROM s WINDOW down AS (PARTITION BY model_name ORDER BY score DESC))
SELECT model_name, threshold, CAST(n_flagged AS BIGINT) AS n_flagged, CAST(n_hits AS BIGINT) AS n_hits,
       n_hits / n_flagged AS precision, CASE WHEN total > 0 THEN n_hits / total END AS recall
FROM r
"""

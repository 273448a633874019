"""Evaluation jobs on a stand-in tackle predictor.

The stand-in scores each labelled tackle row with its play's pre-snap pass
probability and predicts a made tackle when that score is above 0.5.  It
needs no trained model, so the evaluation operators can be checked exactly
against SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions import derive_class
from huddle.operators import evaluation as ev
from huddle.operators.relational import checked_broadcast
from huddle.sources import read_table


def scored_rows(tackles: DataFrame, plays: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Labelled tackle rows (repeats counted) with their play's pass
    probability as ``score`` and ``prediction = score > threshold``.

    Plays listed twice count once; rows without a play or with a NULL or
    NaN score are dropped.
    """
    labelled = tackles.select("gameId", "playId", "nflId", derive_class().alias("Class")).where(
        F.col("Class").isNotNull()
    )
    scores = plays.select("gameId", "playId", F.col("passProbability").alias("score"))
    scores = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).distinct()
    scores, _ = checked_broadcast(scores)
    joined = labelled.join(scores, ["gameId", "playId"])
    return joined.withColumn("prediction", (F.col("score") > threshold).cast("int"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(read_table(spark, data_dir, "tackles"), read_table(spark, data_dir, "plays"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn, fn of the stand-in predictor."""
    return ev.confusion_counts(_scored(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, accuracy, F1, TPR and TNR of the stand-in predictor."""
    return ev.binary_metrics(_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two confusion matrix of the stand-in predictor."""
    return ev.confusion_matrix(_scored(spark, data_dir))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1."""
    return ev.weighted_metrics(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the stand-in score, one per distinct score."""
    return ev.roc_curve(_scored(spark, data_dir))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the stand-in score."""
    return ev.area_under_roc(_scored(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Area under the ROC curve with scores grouped into at most ``bins`` bins."""
    return ev.area_under_roc_binned(_scored(spark, data_dir), bins=bins)


_SCORED_CTE = """
scored AS (
  SELECT CASE WHEN t.tackle = 1 THEN 1 ELSE 0 END AS Class, p.score,
         CASE WHEN p.score > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM tackles t
  JOIN (SELECT DISTINCT gameId, playId, passProbability AS score FROM plays) p USING (gameId, playId)
  WHERE (t.tackle = 1 OR t.pff_missedTackle = 1) AND p.score IS NOT NULL AND NOT isnan(p.score)
), c AS (
  SELECT CAST(SUM(CASE WHEN prediction = 1 AND Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(SUM(CASE WHEN prediction = 1 AND Class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(SUM(CASE WHEN prediction = 0 AND Class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
         CAST(SUM(CASE WHEN prediction = 0 AND Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn
  FROM scored
)"""

CONFUSION_COUNTS_SQL = f"WITH {_SCORED_CTE} SELECT COALESCE(tp, 0) AS tp, COALESCE(fp, 0) AS fp, COALESCE(tn, 0) AS tn, COALESCE(fn, 0) AS fn FROM c"

BINARY_METRICS_SQL = f"""
WITH {_SCORED_CTE}, m AS (
  SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
         CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS tnr
  FROM c
)
SELECT precision, recall, accuracy,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       recall AS tpr, tnr
FROM m
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED_CTE}
SELECT 0 AS actual, COALESCE(tn, 0) AS predicted_0, COALESCE(fp, 0) AS predicted_1 FROM c
UNION ALL
SELECT 1, COALESCE(fn, 0), COALESCE(tp, 0) FROM c
"""

WEIGHTED_METRICS_SQL = f"""
WITH {_SCORED_CTE}, r AS (
  SELECT tp::DOUBLE AS tp, fp::DOUBLE AS fp, tn::DOUBLE AS tn, fn::DOUBLE AS fn,
         (tp + fp + tn + fn)::DOUBLE AS total FROM c
), pr AS (
  SELECT *,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN total = 0 THEN 0 ELSE (tp + fn) / total END AS w1,
         CASE WHEN total = 0 THEN 0 ELSE (tn + fp) / total END AS w0
  FROM r
)
SELECT CASE WHEN total > 0 THEN (tp + tn) / total END AS accuracy,
       w0 * p0 + w1 * p1 AS weighted_precision,
       w0 * r0 + w1 * r1 AS weighted_recall,
       w0 * (CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END)
         + w1 * (CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END) AS weighted_f1
FROM pr
"""

ROC_CURVE_SQL = f"""
WITH {_SCORED_CTE}, s AS (
  SELECT score, SUM(Class) AS pos, SUM(1 - Class) AS neg FROM scored GROUP BY score
), cum AS (
  SELECT score,
         SUM(pos) OVER (ORDER BY score DESC) AS cp, SUM(neg) OVER (ORDER BY score DESC) AS cn,
         SUM(pos) OVER () AS P, SUM(neg) OVER () AS N
  FROM s
)
SELECT score AS threshold,
       CASE WHEN N > 0 THEN cn / N END AS fpr,
       CASE WHEN P > 0 THEN cp / P END AS tpr
FROM cum
"""

AREA_UNDER_ROC_SQL = f"""
WITH {_SCORED_CTE}, r AS (
  SELECT Class,
         RANK() OVER (ORDER BY score) + (COUNT(*) OVER (PARTITION BY score) - 1) / 2.0 AS avg_rank
  FROM scored
), n AS (
  SELECT SUM(Class)::DOUBLE AS P, SUM(1 - Class)::DOUBLE AS N,
         SUM(CASE WHEN Class = 1 THEN avg_rank ELSE 0 END) AS rank_sum
  FROM r
)
SELECT CASE WHEN P > 0 AND N > 0 THEN (rank_sum - P * (P + 1) / 2) / (P * N) END AS auc FROM n
"""

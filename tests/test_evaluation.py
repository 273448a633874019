"""Metrics on hand-scored rows, checked against worked answers, Spark's own
evaluators and a brute-force ROC."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from huddle.operators import evaluation as ev

POSITIVE = [0.9, 0.8, 0.6, 0.4]
NEGATIVE = [0.7, 0.6, 0.3, 0.2, 0.1, 0.1]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, s) for s in POSITIVE] + [(0, s) for s in NEGATIVE]
    df = spark.createDataFrame(rows, "Class int, score double")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def test_confusion(scored):
    assert tuple(ev.confusion_counts(scored).first()) == (3, 2, 4, 1)
    matrix = [tuple(r) for r in ev.confusion_matrix(scored).orderBy("actual").collect()]
    assert matrix == [(0, 4, 2), (1, 1, 3)]


def test_binary_metrics(scored):
    m = ev.binary_metrics(scored).first().asDict()
    assert m == pytest.approx(
        {"precision": 0.6, "recall": 0.75, "accuracy": 0.7, "f1": 2 / 3, "tpr": 0.75, "tnr": 2 / 3}
    )


def test_zero_denominators_give_null(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "Class int, prediction int")
    m = ev.binary_metrics(df).first().asDict()
    assert m["precision"] is None and m["recall"] is None and m["f1"] is None
    assert m["accuracy"] == 1.0 and m["tnr"] == 1.0


def test_weighted_metrics_match_spark(scored):
    m = ev.weighted_metrics(scored).first().asDict()
    assert m == pytest.approx(
        {"accuracy": 0.7, "weighted_precision": 0.72, "weighted_recall": 0.7, "weighted_f1": 0.703030303}
    )
    data = scored.select(F.col("Class").cast("double").alias("label"), F.col("prediction").cast("double"))
    for metric, key in [("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall"), ("f1", "weighted_f1")]:
        spark_value = MulticlassClassificationEvaluator(metricName=metric, labelCol="label").evaluate(data)
        assert m[key] == pytest.approx(spark_value)


def test_auc_ties_count_half(scored):
    assert ev.area_under_roc(scored).first()[0] == pytest.approx(20.5 / 24)
    assert ev.area_under_roc_binned(scored).first()[0] == pytest.approx(20.5 / 24)


def test_auc_reversed_score_and_one_class(scored, spark):
    flipped = scored.withColumn("score", -F.col("score"))
    assert ev.area_under_roc(flipped).first()[0] == pytest.approx(1 - 20.5 / 24)
    assert ev.area_under_roc(scored.where(F.col("Class") == 1)).first()[0] is None


def _brute_roc(rows):
    pos = sum(1 for y, _ in rows if y == 1)
    neg = len(rows) - pos
    out = {}
    for t in {s for _, s in rows}:
        tp = sum(1 for y, s in rows if y == 1 and s >= t)
        fp = sum(1 for y, s in rows if y == 0 and s >= t)
        out[t] = (fp / neg, tp / pos)
    return out


@pytest.mark.parametrize("ranges", [1, 3, 50])
def test_roc_curve_matches_brute_force_across_ranges(spark, ranges):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "Class int, score double").repartition(5)
    got = {r["threshold"]: (r["fpr"], r["tpr"]) for r in ev.roc_curve(df, ranges=ranges).collect()}
    want = _brute_roc(rows)
    assert got.keys() == want.keys()
    for t in want:
        assert got[t] == pytest.approx(want[t])
    auc = ev.area_under_roc(df, ranges=ranges).first()[0]
    spark_auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="Class", numBins=0).evaluate(
        df.withColumn("Class", F.col("Class").cast("double"))
    )
    assert auc == pytest.approx(spark_auc)


def test_rank_by_magnitude(spark):
    df = spark.createDataFrame([("a", -5.0), ("b", 1.0), ("c", 3.0), ("d", 1.0)], "feature string, importance double")
    out = {r["feature"]: (r["rank"], r["position"]) for r in ev.rank_by_magnitude(df, "importance", "feature", k=1).collect()}
    assert out == {"a": (1, "top"), "c": (2, None), "b": (3, None), "d": (4, "bottom")}


def test_binned_auc_follows_rows_not_scores(spark):
    """Most rows on two neighbouring scores among many rare ones keep their order."""
    rows = [(1, 0.51)] * 900 + [(0, 0.5)] * 900 + [(i % 2, i / 4000) for i in range(4000)]
    df = spark.createDataFrame(rows, "Class int, score double")
    exact, binned = (f(df).first()["auc"] for f in (ev.area_under_roc, ev.area_under_roc_binned))
    assert abs(exact - binned) <= 0.005


def test_binned_auc_without_rows_is_null(spark):
    assert ev.area_under_roc_binned(spark.createDataFrame([], "Class int, score double")).first()["auc"] is None


def test_area_of_more_pairs_than_fit_in_64_bits(spark):
    """Made-up counts: four billion rows of each class at two scores."""
    billion = 10**9
    counts = spark.createDataFrame([(0.9, 3 * billion, billion), (0.1, billion, 3 * billion)], "score double, pos long, neg long")
    want = (3 * 3 + 0.5 * 3 + 0.5 * 3) / 16
    assert ev.area_of_counts(counts).first()[0] == pytest.approx(want)
    assert ev.binned_area_of_counts(counts).first()[0] == pytest.approx(want)

"""Classifier trainers, batch scoring and model comparison.

Every trainer takes ``(train, features, label, seed)`` and returns a fitted
``pyspark.ml`` model; all fitting is distributed by Spark.  Seeds are always
passed so a rerun gives the same model.  :func:`score_batch` gives every
model the same output: the input columns plus an integer ``prediction`` and
a ``score`` (probability of class 1, or the raw margin where a model has no
probability).
"""

from __future__ import annotations

import time
import traceback
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions import positive_probability

SEED = 42
HIDDEN_LAYERS = (8,)


def logistic_regression(train: DataFrame, features: str = "pca_features", label: str = "Class", seed: int = SEED):
    """Binary logistic regression, unregularised, up to 100 iterations."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=100, regParam=0.0, threshold=0.5).fit(train)


def random_forest(train: DataFrame, features: str = "pca_features", label: str = "Class", seed: int = SEED):
    """Random forest: 20 trees, depth at most 5, Gini impurity."""
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=20, maxDepth=5, impurity="gini", seed=seed
    ).fit(train)


def decision_tree(train: DataFrame, features: str = "pca_features", label: str = "Class", seed: int = SEED):
    """One decision tree: depth at most 5, 32 bins, Gini impurity."""
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, maxDepth=5, maxBins=32, impurity="gini", seed=seed
    ).fit(train)


def linear_svc(train: DataFrame, features: str = "pca_features", label: str = "Class", seed: int = SEED):
    """Linear SVM with hinge loss, up to 100 iterations, threshold 0."""
    return LinearSVC(featuresCol=features, labelCol=label, maxIter=100, threshold=0.0).fit(train)


def gradient_boosted_trees(
    train: DataFrame,
    features: str = "pca_features",
    label: str = "Class",
    seed: int = SEED,
    depth: int = 5,
    rounds: int = 20,
):
    """Gradient-boosted trees: 20 rounds, depth at most 5, step 0.1."""
    return GBTClassifier(
        featuresCol=features, labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=0.1, seed=seed
    ).fit(train)


def multilayer_perceptron(
    train: DataFrame,
    features: str = "pca_features",
    label: str = "Class",
    seed: int = SEED,
    hidden: Sequence[int] = HIDDEN_LAYERS,
):
    """Feed-forward network: inputs, ``hidden`` layers, 2 softmax outputs."""
    attrs = train.schema[features].metadata.get("ml_attr", {})
    width = attrs.get("num_attrs") or len(train.select(features).first()[0])
    return MultilayerPerceptronClassifier(
        featuresCol=features, labelCol=label, layers=[width, *hidden, 2], seed=seed
    ).fit(train)


def naive_bayes(train: DataFrame, features: str = "pca_features", label: str = "Class", seed: int = SEED):
    """Gaussian naive Bayes (components may be negative)."""
    return NaiveBayes(featuresCol=features, labelCol=label, modelType="gaussian").fit(train)


@dataclass
class ClusterClassifier:
    """k-means with each cluster mapped to its majority training label."""

    model: object
    labels: DataFrame  # cluster -> label, one row per cluster


def kmeans(train: DataFrame, features: str = "pca_features", label: str = "Class", seed: int = SEED, k: int = 2):
    """Cluster into ``k`` groups; each cluster predicts the more frequent
    label of its training rows (ties to 1)."""
    model = KMeans(featuresCol=features, k=k, seed=seed, predictionCol="cluster").fit(train)
    counts = model.transform(train).groupBy("cluster").agg(
        F.count_if(F.col(label) == 1).alias("n1"), F.count_if(F.col(label) == 0).alias("n0")
    )
    labels = counts.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.when(F.col("n1") >= F.col("n0"), 1).otherwise(0).alias("_cluster_label"),
    )
    # At most k rows: fixed now, so scoring never re-assigns the training rows.
    fixed = train.sparkSession.createDataFrame(labels.collect(), labels.schema)
    return ClusterClassifier(model, fixed)


TRAINERS: dict[str, Callable] = {
    "logistic_regression": logistic_regression,
    "random_forest": random_forest,
    "decision_tree": decision_tree,
    "linear_svc": linear_svc,
    "gradient_boosted_trees": gradient_boosted_trees,
    "perceptron": multilayer_perceptron,
    "naive_bayes": naive_bayes,
    "kmeans": kmeans,
}

def score_batch(model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score rows: ``keep`` columns plus ``prediction`` (int) and ``score``.

    For a cluster model the output has ``cluster`` and the cluster's label as
    ``prediction`` and no score.
    """
    if isinstance(model, ClusterClassifier):
        clustered = model.model.transform(df).withColumn("cluster", F.col("cluster").cast("int"))
        out = clustered.join(F.broadcast(model.labels), "cluster", "left")
        return out.select(*keep, "cluster", F.col("_cluster_label").cast("int").alias("prediction"))
    scored = model.transform(df)
    if "probability" in scored.columns:
        score = positive_probability("probability")
    else:
        score = positive_probability("rawPrediction")
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"), score.alias("score"))


@dataclass
class FittedModel:
    name: str
    model: object | None
    train_seconds: float | None
    error: str | None


def fit_one(name: str, train: DataFrame, trainers: Mapping[str, Callable] = TRAINERS, **kwargs) -> FittedModel:
    """Fit one named model; a failure is recorded, not raised."""
    start = time.perf_counter()
    try:
        model = trainers[name](train, **kwargs)
        return FittedModel(name, model, time.perf_counter() - start, None)
    except Exception as exc:  # a failing model keeps its row with the error text
        detail = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        return FittedModel(name, None, None, detail)


def run_parallel(fn: Callable, items: Sequence, parallelism: int = 1, spark: SparkSession | None = None) -> list:
    """``fn`` over ``items`` from up to ``parallelism`` driver threads, in order.

    Each call submits its own Spark jobs, as ``CrossValidator(parallelism=...)``
    does for model fits; threads inherit the caller's job group, local
    properties and the tags of ``spark``.
    """
    if parallelism <= 1 or len(items) <= 1:
        return [fn(item) for item in items]
    session = spark or SparkSession.getActiveSession()
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(inheritable_thread_target(session)(fn), items))


def fit_all(
    train: DataFrame,
    names: Sequence[str],
    trainers: Mapping[str, Callable] = TRAINERS,
    parallelism: int = 1,
    **kwargs,
) -> list[FittedModel]:
    """Fit each named model, up to ``parallelism`` at a time; one failure is
    recorded and does not stop the rest."""
    return run_parallel(
        lambda name: fit_one(name, train, trainers, **kwargs), list(names), parallelism, train.sparkSession
    )

"""Laws of the trained models on the regular test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from huddle.plans import features, modelling


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_logistic_predictions_follow_score(spark, folder):
    out = modelling.logistic_regression_tackles(spark, folder)
    test_rows = features.keyed_train_test_split(spark, folder).where(F.col("split") == "test").count()
    assert out.count() == test_rows
    assert out.where((F.col("prediction") == 1) != (F.col("score") > 0.5)).count() == 0


def test_svm_margin_and_kmeans_clusters(spark, folder):
    svm = modelling.linear_svc_tackles(spark, folder)
    assert svm.where((F.col("prediction") == 1) != (F.col("score") > 0)).count() == 0
    km = modelling.kmeans_tackle_clusters(spark, folder)
    per_cluster = km.groupBy("cluster").agg(F.count_distinct("prediction").alias("labels")).collect()
    assert all(r["labels"] == 1 for r in per_cluster)


def test_projection_variance_is_ordered(spark, folder):
    rows = modelling.pca_explained_variance(spark, folder).orderBy("component").collect()
    assert [r["component"] for r in rows] == list(range(1, 11))
    variances = [r["variance"] for r in rows]
    assert variances == sorted(variances, reverse=True)
    assert sum(r["explained_ratio"] for r in rows) <= 1 + 1e-9


def test_balanced_rows_keep_majority(spark, folder):
    balanced = modelling.balanced_training_rows(spark, folder)
    train = features.keyed_train_test_split(spark, folder).where(F.col("split") == "train")
    majority = features.class_balance(spark, folder).first()["majority_label"]
    assert balanced.where((F.col("Class") == majority) & (F.col("copy") == 0)).count() == train.where(
        F.col("Class") == majority
    ).count()
    assert balanced.where(F.col("copy") == 0).count() == train.count()


def test_label_is_never_a_feature(spark):
    from huddle.operators.features import feature_pipeline

    df = spark.createDataFrame([(1.0, 1)], "x double, Class int")
    with pytest.raises(ValueError):
        feature_pipeline(df, ["x", "Class"], k=1)


def test_explained_variance_matches_numpy(spark, folder):
    """Eigenvalues of the sample covariance of the 17 features over the
    balanced train rows (copies included), computed in NumPy."""
    import numpy as np

    data = modelling.prepare(spark, folder)
    matrix = data.train_features.select(*features.FEATURES).toPandas().to_numpy(dtype=float)
    eig = np.sort(np.linalg.eigvalsh(np.cov(matrix, rowvar=False)))[::-1]
    assert len(matrix) == modelling.balanced_training_rows(spark, folder).count()
    got = modelling.pca_explained_variance(spark, folder).orderBy("component").collect()
    assert [r["variance"] for r in got] == pytest.approx(list(eig[:10]), rel=1e-6)
    assert [r["explained_ratio"] for r in got] == pytest.approx(list(eig[:10] / eig.sum()), rel=1e-6)

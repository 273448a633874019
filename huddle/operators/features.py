"""Feature vectors, standardisation and principal components.

Transforms are fitted on training rows only and then applied to every split,
so test rows never influence them.  Fitting is distributed (the covariance of
the features is a tree aggregate); only the d-by-d matrix reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, PCAModel, StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features_vector", label: str | None = "Class") -> DataFrame:
    """Pack numeric columns into one vector, in the given order.

    The label may not be a feature: a label inside the inputs leaks the answer.
    """
    if label is not None and label in cols:
        raise ValueError(f"label column {label!r} must not be a feature")
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def standardize(train: DataFrame, col: str = "features_vector", out: str = "scaled_features") -> StandardScalerModel:
    """Fit centring and scaling to unit sample deviation on ``train``."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True).fit(train)


def fit_pca(train: DataFrame, col: str = "features_vector", k: int = 10, out: str = "pca_features") -> PCAModel:
    """Fit the top ``k`` principal components on ``train`` (unscaled unless
    the input column was standardised)."""
    return PCA(k=k, inputCol=col, outputCol=out).fit(train)


def feature_pipeline(
    train: DataFrame, cols: Sequence[str], k: int = 10, scale: bool = False, label: str | None = "Class"
) -> PipelineModel:
    """Assemble, optionally standardise, and project on ``k`` components,
    all fitted on ``train`` only."""
    if label is not None and label in cols:
        raise ValueError(f"label column {label!r} must not be a feature")
    stages = [VectorAssembler(inputCols=list(cols), outputCol="features_vector")]
    pca_input = "features_vector"
    if scale:
        stages.append(StandardScaler(inputCol="features_vector", outputCol="scaled_features", withMean=True, withStd=True))
        pca_input = "scaled_features"
    stages.append(PCA(k=k, inputCol=pca_input, outputCol="pca_features"))
    return Pipeline(stages=stages).fit(train)


def explained_variance(model: PCAModel, total_variance: float) -> list[tuple[int, float, float]]:
    """(component, variance, explained ratio) for each fitted component.

    Spark reports each eigenvalue as a share of the sum of all eigenvalues,
    which equals the total sample variance of the inputs (the covariance
    trace), so the eigenvalue is the share times that total.
    """
    ratios = model.explainedVariance.toArray().tolist()
    return [(i + 1, r * total_variance, r) for i, r in enumerate(ratios)]


def total_variance(df: DataFrame, cols: Sequence[str]) -> float:
    """Sum of the columns' sample variances, in one aggregate."""
    row = df.agg(*[F.var_samp(F.col(c)).alias(c) for c in cols]).first()
    return float(sum(v for v in row if v is not None))

"""Training data preparation, classifiers of tackle success and their
evaluation.

Preparation, shared by every model:

1. build the clean feature rows (keys, 17 features, label) and checkpoint
   them to the shared folder, which cuts the join lineage and survives the
   loss of executors;
2. split by play with a keyed hash (all frames of a play on one side);
3. oversample the minority label in train only, by key;
4. fit the feature vector and an unscaled ten-component projection on the
   balanced train rows, and apply it to train and test.

Models are then fitted on the projected train rows and score the test rows.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from huddle.functions import array_as_json, vector_as_array
from huddle.operators import evaluation as ev
from huddle.operators.features import assemble_features, explained_variance, feature_pipeline, fit_pca
from huddle.operators.models import (
    TRAINERS,
    ClusterClassifier,
    FittedModel,
    fit_all,
    fit_one,
    run_parallel,
    score_batch,
)
from huddle.operators.relational import attach_lookup
from huddle.operators.sampling import oversample_minority
from huddle.operators.summaries import mean_stddev_profile, preview_rows
from huddle.plans.features import CLEAN_ROWS_CTE
from huddle.plans.features import FEATURES, KEYS, LABEL, clean_feature_rows, split_rows
from huddle.plans.sides import player_physical_profile
from huddle.session import fresh_path
from huddle.sources import write_csv

MAIN_MODELS = ("logistic_regression", "random_forest", "decision_tree", "linear_svc")
ALL_MODELS = (*MAIN_MODELS, "gradient_boosted_trees", "perceptron", "naive_bayes", "kmeans")
COMPONENTS = 10
SPLIT_SEED = 37
SAMPLE_SEED = 42
MODEL_SEED = 42


@dataclass
class TrainingData:
    """Projected train and test rows and the fitted feature pipeline."""

    train: DataFrame  # keys, Class, copy, pca_features (balanced when oversampled)
    test: DataFrame  # keys, Class, pca_features
    pipeline: PipelineModel
    train_features: DataFrame  # keys, Class, copy and the 17 raw features of train
    test_features: DataFrame  # keys, Class and the 17 raw features of test

    @property
    def loadings(self) -> np.ndarray:
        """Component loadings, features by components."""
        return self.pipeline.stages[-1].pc.toArray()

    def release(self) -> None:
        """Drop the cached training rows once the fits are done; later uses
        recompute them from the written clean rows."""
        self.train.unpersist()
        self.train_features.unpersist()


def clean_rows_checkpointed(spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """Clean feature rows with keys, written once as a Parquet table in the
    shared folder and read back.

    Writing cuts the join lineage (a lost executor re-reads the table rather
    than re-running the joins) and computes the rows once.  Reading it back
    packs the files into input splits of ``spark.sql.files.maxPartitionBytes``,
    so the iterative fits get partitions sized to the data.
    """
    path = fresh_path(spark, "clean_rows")
    clean_feature_rows(spark, data_dir, features=features).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare(
    spark: SparkSession, data_dir: str, k: int = COMPONENTS, oversample: bool = True, scale: bool = False,
    clean: DataFrame | None = None, features: Sequence[str] = FEATURES,
) -> TrainingData:
    """Split, balance, and fit the projection of ``features`` on train only (see module doc).

    ``clean`` takes rows that :func:`clean_rows_checkpointed` has already written, so
    that several models share them.
    """
    rows = split_rows(clean_rows_checkpointed(spark, data_dir) if clean is None else clean, SPLIT_SEED)
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    if oversample:
        train = oversample_minority(train, LABEL, keys=KEYS, seed=SAMPLE_SEED)
    else:
        train = train.withColumn("copy", F.lit(0))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = feature_pipeline(train, features, k=k, scale=scale, label=LABEL)
    keep = [*KEYS, LABEL]
    train_p = pipeline.transform(train).select(*keep, "copy", "pca_features").persist(StorageLevel.MEMORY_AND_DISK)
    # Test rows are read once per model and are cheap to recompute from the
    # written clean rows, so they are not cached.
    test_p = pipeline.transform(test).select(*keep, "pca_features")
    return TrainingData(train_p, test_p, pipeline, train, test)


def balanced_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows with minority copies: keys, label and copy number."""
    rows = split_rows(clean_rows_checkpointed(spark, data_dir), SPLIT_SEED)
    train = rows.where(F.col("split") == "train").drop("split")
    balanced = oversample_minority(train, LABEL, keys=KEYS, seed=SAMPLE_SEED)
    return balanced.select(*KEYS, LABEL, F.col("copy").cast("int"))


def pca_explained_variance(spark: SparkSession, data_dir: str, k: int = COMPONENTS) -> DataFrame:
    """Variance captured by each of the top ``k`` components fitted on the
    balanced train rows (eigenvalues of the sample covariance)."""
    data = prepare(spark, data_dir, k=k)
    totals = data.train_features.agg(*[F.var_samp(F.col(c)).alias(c) for c in FEATURES]).first()
    total = float(sum(v for v in totals if v is not None))
    rows = explained_variance(data.pipeline.stages[-1], total)
    data.release()
    schema = StructType(
        [StructField("component", IntegerType()), StructField("variance", DoubleType()), StructField("explained_ratio", DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def predictions(spark: SparkSession, data_dir: str, name: str, clean: DataFrame | None = None) -> DataFrame:
    """Fit model ``name`` on the prepared train rows and score the test rows."""
    data = prepare(spark, data_dir, clean=clean)
    model = TRAINERS[name](data.train, "pca_features", LABEL, MODEL_SEED)
    data.release()
    return score_batch(model, data.test, [*KEYS, LABEL])


def logistic_regression_tackles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by logistic regression on projected features."""
    return predictions(spark, data_dir, "logistic_regression")


def random_forest_tackles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a random forest on projected features."""
    return predictions(spark, data_dir, "random_forest")


def decision_tree_tackles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a decision tree on projected features."""
    return predictions(spark, data_dir, "decision_tree")


def linear_svc_tackles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a linear SVM (score is the margin)."""
    return predictions(spark, data_dir, "linear_svc")


def gradient_boosted_tackles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by gradient-boosted trees on projected features."""
    return predictions(spark, data_dir, "gradient_boosted_trees")


def perceptron_tackles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a feed-forward network on projected features."""
    return predictions(spark, data_dir, "perceptron")


def naive_bayes_tackles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by Gaussian naive Bayes on projected features."""
    return predictions(spark, data_dir, "naive_bayes")


def kmeans_tackle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with their k-means cluster and the cluster's majority label."""
    return predictions(spark, data_dir, "kmeans")


def preview_predictions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` logistic-regression test predictions in key order."""
    scored = predictions(spark, data_dir, "logistic_regression")
    return preview_rows(scored, [*KEYS, LABEL, "prediction"], KEYS, n)


def evaluate_scored(scored: DataFrame, with_auc: bool = True) -> dict:
    """Confusion counts, binary and weighted metrics and AUC of scored rows,
    as driver-side scalars (see :func:`huddle.operators.evaluation.evaluate_binary`)."""
    return ev.evaluate_binary(scored, with_auc=with_auc)


COMPARE_SCHEMA = StructType(
    [StructField("model", StringType())]
    + [StructField(c, DoubleType()) for c in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "auc")]
    + [StructField("error", StringType())]
)


# Models fitted and evaluated at the same time; each fit is a series of
# small jobs, so running several keeps the cluster busy.
PARALLEL_MODELS = 4


def _metrics_row(fitted: FittedModel, data: TrainingData, columns: Sequence[str]) -> dict:
    """Score the test rows with a fitted model and compute its metrics; a
    fitting or scoring failure leaves NULL metrics and the error text."""
    row = {"model": fitted.name, "error": fitted.error}
    if fitted.model is not None:
        try:
            scored = score_batch(fitted.model, data.test, [*KEYS, LABEL])
            m = evaluate_scored(scored, with_auc=not isinstance(fitted.model, ClusterClassifier))
            row.update({c: m[c] for c in columns if c in m})
        except Exception as exc:  # scoring failure: keep the row, record why
            row["error"] = f"{type(exc).__name__}: {exc}"
    return row


def evaluate_models(
    data: TrainingData, names: Sequence[str], columns: Sequence[str], parallelism: int = PARALLEL_MODELS
) -> tuple[list[FittedModel], list[dict]]:
    """Fit, score and evaluate each named model on the prepared data."""

    def one(name: str) -> tuple[FittedModel, dict]:
        fitted = fit_one(name, data.train, features="pca_features", label=LABEL, seed=MODEL_SEED)
        return fitted, _metrics_row(fitted, data, columns)

    results = run_parallel(one, list(names), parallelism, data.train.sparkSession)
    return [f for f, _ in results], [r for _, r in results]


def compare_all_models(spark: SparkSession, data_dir: str, names: Sequence[str] = ALL_MODELS) -> DataFrame:
    """Eight classifiers on one split: accuracy, weighted precision, recall
    and F1, and AUC (none for k-means); a failing model keeps its row."""
    data = prepare(spark, data_dir)
    columns = [f.name for f in COMPARE_SCHEMA.fields]
    _, rows = evaluate_models(data, names, columns)
    data.release()
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], COMPARE_SCHEMA)


REPORT_SCHEMA = StructType(
    [StructField("model", StringType())]
    + [StructField(c, LongType()) for c in ("tp", "fp", "tn", "fn")]
    + [StructField(c, DoubleType()) for c in ("precision", "recall", "accuracy", "f1", "tpr", "tnr", "auc")]
    + [StructField("error", StringType())]
)


@dataclass
class ModelReport:
    metrics: DataFrame
    importance: DataFrame


def model_report_tables(spark: SparkSession, data_dir: str, names: Sequence[str] = MAIN_MODELS) -> ModelReport:
    """Held-out metrics of the four main models and their ranked inputs."""
    data = prepare(spark, data_dir)
    columns = [f.name for f in REPORT_SCHEMA.fields]
    fitted, rows = evaluate_models(data, names, columns)
    metrics = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], REPORT_SCHEMA)
    importance = importance_table(spark, data, [f for f in fitted if f.model is not None])
    data.release()
    return ModelReport(metrics, importance)


def model_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Held-out metrics of logistic regression, random forest, decision tree
    and linear SVM on one split.

    The metrics and, beside them, each model's ranked inputs are written as
    Parquet under ``out_path`` (``metrics`` and ``importance``).
    """
    path = out_path or fresh_path(spark, "model_report")
    report = model_report_tables(spark, data_dir)
    report.importance.write.mode("overwrite").parquet(f"{path}/importance")
    report.metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{path}/metrics")


BODY = ("height_cm", "weight_kg", "age")


def body_features_gain(spark: SparkSession, data_dir: str, names: Sequence[str] = MAIN_MODELS) -> DataFrame:
    """Whether the tackler's height, weight and age improve the tackle models.

    Each model is fitted twice on the same balanced train rows: on the clean features,
    and on those and the three, with as many more components.  Rows whose player lacks
    one of the three have no part.  The areas under the ROC curve are NULL where a
    model fails, or where train or test rows lack a label.
    """
    body = player_physical_profile(spark, data_dir).select("nflId", *BODY).dropna()
    path = fresh_path(spark, "clean_rows_with_body")
    attach_lookup(clean_feature_rows(spark, data_dir), body, "nflId", BODY).dropna(subset=list(BODY)).write.parquet(path)
    clean = spark.read.parquet(path)
    sizes = {(r["split"], r[LABEL]): r["count"] for r in split_rows(clean, SPLIT_SEED).groupBy("split", LABEL).count().collect()}
    test_rows = sum(n for (side, _), n in sizes.items() if side == "test")
    areas: list[dict[str, float | None]] = [{}, {}]
    if len(sizes) == 4:  # both labels on both sides
        for i, added in enumerate(((), BODY)):
            data = prepare(spark, data_dir, k=COMPONENTS + len(added), clean=clean, features=[*FEATURES, *added])
            _, rows = evaluate_models(data, names, ["auc"])
            data.release()
            areas[i] = {r["model"]: r.get("auc") for r in rows}
    out = []
    for name in names:
        without, with_body = (x.get(name) for x in areas)
        if without is None or with_body is None:
            without = with_body = None
        out.append((name, test_rows, without, with_body, None if without is None else with_body - without))
    return spark.createDataFrame(out, "model string, test_rows bigint, auc_without double, auc_with double, gain double")


IMPORTANCE_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("feature", StringType()),
        StructField("importance", DoubleType()),
        StructField("method", StringType()),
    ]
)


def column_importance(model, loadings: np.ndarray, stddev: np.ndarray) -> tuple[np.ndarray, str]:
    """Importance of each input column through the projection.

    Linear models: loadings times coefficients, times each column's training
    standard deviation, sign kept (exact).  Trees: squared loadings weighted
    by component importances (a heuristic).
    """
    if hasattr(model, "coefficients"):
        w = model.coefficients.toArray()
        return (loadings @ w) * stddev, "linear"
    if hasattr(model, "featureImportances"):
        imp = model.featureImportances.toArray()
        return (loadings**2) @ imp, "heuristic"
    raise ValueError(f"{type(model).__name__} exposes no coefficients or importances")


def importance_table(spark: SparkSession, data: TrainingData, fitted) -> DataFrame:
    """Per model and input column: importance, method, rank and top/bottom
    position (ranks 1-3 and the last three)."""
    stats = {r["column"]: r["stddev"] for r in mean_stddev_profile(data.train_features, FEATURES).collect()}
    stddev = np.array([stats[c] or 0.0 for c in FEATURES])
    rows = []
    for f in fitted:
        values, method = column_importance(f.model, data.loadings, stddev)
        rows += [(f.name, name, float(v), method) for name, v in zip(FEATURES, values)]
    table = spark.createDataFrame(rows, IMPORTANCE_SCHEMA)
    ranked = ev.rank_by_magnitude(table, "importance", "feature", k=3, partition_by=["model"])
    return ranked.select("model", "feature", "importance", "method", "rank", "position")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 input columns ranked by importance for each main model."""
    data = prepare(spark, data_dir)
    fitted = fit_all(
        data.train, MAIN_MODELS, parallelism=PARALLEL_MODELS, features="pca_features", label=LABEL, seed=MODEL_SEED
    )
    table = importance_table(spark, data, [f for f in fitted if f.model is not None])
    data.release()
    return table


EVALUATE_SCHEMA = StructType(
    [StructField("model", StringType())]
    + [StructField(c, DoubleType()) for c in ("precision", "recall", "f1")]
    + [StructField(c, LongType()) for c in ("tn", "fp", "fn", "tp")]
    + [StructField(c, DoubleType()) for c in ("auc", "train_seconds", "eval_seconds", "total_seconds")]
)


def evaluate_with_pca(
    spark: SparkSession, data_dir: str, names: Sequence[str] = MAIN_MODELS, k: int = COMPONENTS
) -> DataFrame:
    """Per named model: fit on projected train rows, then held-out precision,
    recall, F1, confusion counts and AUC, with measured fit and evaluation
    seconds."""
    data = prepare(spark, data_dir, k=k, oversample=False)
    data.train.count()  # fills the cache, so that no model's clock covers the projection
    rows = []
    for name in names:
        start = time.perf_counter()
        model = TRAINERS[name](data.train, "pca_features", LABEL, MODEL_SEED)
        trained = time.perf_counter()
        m = evaluate_scored(score_batch(model, data.test, [*KEYS, LABEL]))
        done = time.perf_counter()
        rows.append(
            (name, m["precision"], m["recall"], m["f1"], m["tn"], m["fp"], m["fn"], m["tp"], m["auc"],
             trained - start, done - trained, done - start)
        )
    data.release()
    return spark.createDataFrame(rows, EVALUATE_SCHEMA)


def _json_vectors(df: DataFrame) -> DataFrame:
    return df.select(array_as_json(vector_as_array("pca_features")).alias("pca_features_str"))


def prepare_training_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split by play, oversample train, fit the projection on train, and
    export raw and projected train and test sets.  Returns rows per dataset,
    read back from what was written."""
    data = prepare(spark, data_dir)
    exported = export_splits(data, out_dir or fresh_path(spark, "training_data"))
    data.release()
    return exported


def export_splits(data: TrainingData, out: str) -> DataFrame:
    """Write prepared training data as four text datasets under ``out``: raw and
    projected train and test rows.  Returns rows per dataset, read back."""
    spark = data.train.sparkSession
    datasets = {
        "train": data.train_features.select(*FEATURES, LABEL),
        "test": data.test_features.select(*FEATURES, LABEL),
        "train_pca": _json_vectors(data.train),
        "test_pca": _json_vectors(data.test),
    }
    counts = []
    for name, df in datasets.items():
        path = f"{out}/{name}"
        write_csv(df, path)
        counts.append(
            spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"), "rows"
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def export_training_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, data: TrainingData | None = None
) -> DataFrame:
    """Write the four training datasets of ``data``, which models may be using, as
    text; without it, of the tables in ``data_dir``.  Returns rows per dataset."""
    if data is None:
        return prepare_training_data(spark, data_dir, out_dir)
    return export_splits(data, out_dir or fresh_path(spark, "training_data"))


PROJECTION_SCHEMA = "feature string, kept_unscaled double, kept_scaled double"


def kept_variance(model: PCAModel, variances: np.ndarray) -> list[float | None]:
    """The share of each input's variance that the components keep; None for a constant."""
    components = np.square(model.pc.toArray()) @ (model.explainedVariance.toArray() * variances.sum())
    return [min(1.0, float(kept / v)) if v > 0 else None for kept, v in zip(components, variances)]


def standardised_projection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardise the features before projecting them, and show what that changes.

    Without scaling, the two angles have most of the variance and take most of the
    components.  Scaling and both projections are fitted on the train rows.  The
    standardised, projected rows of both splits are written under ``out_dir`` (``train``
    and ``test``) for later training.  Returns the share of each feature's variance that
    the components keep, with and without scaling.
    """
    out = out_dir or fresh_path(spark, "standardised_projection")
    clean = clean_rows_checkpointed(spark, data_dir)
    train = split_rows(clean, SPLIT_SEED).where(F.col("split") == "train")
    spread = train.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in FEATURES]).first()
    if None in spread:  # fewer than two rows
        return spark.createDataFrame([(c, None, None) for c in FEATURES], PROJECTION_SCHEMA)
    variances = np.array(spread)
    data = prepare(spark, data_dir, oversample=False, scale=True, clean=clean)
    for name, rows in {"train": data.train.drop("copy"), "test": data.test}.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
    unscaled = fit_pca(assemble_features(data.train_features, FEATURES), k=COMPONENTS)
    kept = kept_variance(unscaled, variances), kept_variance(data.pipeline.stages[-1], (variances > 0).astype(float))
    data.release()
    return spark.createDataFrame([*zip(FEATURES, *kept)], PROJECTION_SCHEMA)


BALANCED_TRAINING_ROWS_SQL = (
    "WITH "
    + CLEAN_ROWS_CTE
    + """, tr AS (
  SELECT * FROM clean
  WHERE CAST(concat('0x', substr(md5(concat('37:', gameId, ':', playId)), 1, 8)) AS BIGINT) % 100 < 80
), c AS (SELECT Class, COUNT(*) AS n FROM tr GROUP BY Class),
f AS (
  SELECT (SELECT Class FROM c ORDER BY n, Class LIMIT 1) AS minority,
         (SELECT MAX(n) - MIN(n) FROM c)::DOUBLE / (SELECT MIN(n) FROM c) AS f
), x AS (
  SELECT tr.gameId, tr.playId, tr.nflId, tr.frameId, tr.Class,
         CASE WHEN tr.Class = (SELECT minority FROM f) THEN
           CAST(floor((SELECT f FROM f)) AS INT)
           + CASE WHEN CAST(concat('0x', substr(md5(concat('42:', tr.gameId, ':', tr.playId, ':', tr.nflId, ':', tr.frameId)), 1, 8)) AS BIGINT)::DOUBLE
                       / 4294967296.0 < (SELECT f FROM f) - floor((SELECT f FROM f)) THEN 1 ELSE 0 END
         ELSE 0 END AS extra
  FROM tr
)
SELECT gameId, playId, nflId, frameId, Class, CAST(UNNEST(range(0, extra + 1)) AS INT) AS copy FROM x
"""
)

"""Uses of the tackle model beyond one train and test split: the newest week's
outcomes, tackles over expectation, and the choice of the boosted trees' settings.

Each fits on other plays than it scores, and writes the clean rows once before
the repeated fits read them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.functions import keyed_bucket
from huddle.operators.evaluation import area_under_roc
from huddle.operators.features import feature_pipeline
from huddle.operators.models import gradient_boosted_trees, logistic_regression, run_parallel, score_batch
from huddle.operators.relational import attach_lookup, checked_broadcast
from huddle.operators.sampling import oversample_minority
from huddle.plans.features import CLEAN_ROWS_CTE, FEATURES, KEYS, LABEL, split_rows
from huddle.plans.modelling import (
    COMPONENTS,
    MODEL_SEED,
    PARALLEL_MODELS,
    SAMPLE_SEED,
    SPLIT_SEED,
    clean_rows_checkpointed,
)
from huddle.plans.tracking import game_weeks
from huddle.session import fresh_path
from huddle.sources import read_table

OUTCOME = ["gameId", "playId", "nflId", LABEL]

# What is known of the situation: pass length is missing on runs, and assists and
# fumbles are recorded with the result.
SITUATION = [f for f in FEATURES if f not in ("passLength", "assist", "forcedFumble")]


def play_fold(folds: int):
    """Fold of a row's play, from the bucket that also splits train from test."""
    return keyed_bucket(SPLIT_SEED, ["gameId", "playId"]) % folds


def forecast_newest_week(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the tackle model on all earlier weeks, save it under ``model_path``, load
    it back and score each outcome of the newest week.

    A row belongs to the week of its game, even when it was delivered later.  The score
    is the mean over the outcome's frames; it is NULL when there is no earlier week.
    """
    path = model_path or fresh_path(spark, "weekly_model")
    weeks, _ = checked_broadcast(game_weeks(read_table(spark, data_dir, "games")))
    rows = clean_rows_checkpointed(spark, data_dir).join(weeks, "gameId").withColumnRenamed("game_week", "week")
    newest = rows.agg(F.max("week")).first()[0]
    earlier, current = rows.where(F.col("week") < F.lit(newest)), rows.where(F.col("week") == F.lit(newest))
    if earlier.isEmpty():
        scored = current.withColumn("score", F.lit(None).cast("double"))
    else:
        train = oversample_minority(earlier, LABEL, keys=KEYS, seed=SAMPLE_SEED).persist(StorageLevel.MEMORY_AND_DISK)
        projection = feature_pipeline(train, FEATURES, k=COMPONENTS, label=LABEL)
        model = logistic_regression(projection.transform(train), label=LABEL)
        PipelineModel([*projection.stages, model]).write().overwrite().save(path)
        train.unpersist()
        scored = score_batch(PipelineModel.load(path), current, [*KEYS, LABEL, "week"])
    outcomes = scored.groupBy(*OUTCOME, "week").agg(
        F.count_distinct("frameId").alias("frames"), F.avg("score").alias("score")
    )
    prediction = F.when(F.col("score") > 0.5, 1).otherwise(0)
    return outcomes.select(*OUTCOME, "week", "frames", "score", prediction.alias("prediction"))


def tackles_over_expected(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Per defender, tackles made beyond those a model expects from the situation.

    Plays are cut into ``folds``; each is scored by a logistic model of the other
    folds.  An outcome's chance is the mean over its frames.  With all plays in one
    fold there is no model, and expectations are NULL.
    """
    rows = clean_rows_checkpointed(spark, data_dir, SITUATION).withColumn("fold", play_fold(folds))

    def score_fold(fold: int) -> DataFrame:
        train, held_out = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if train.isEmpty():
            return held_out.select(*OUTCOME, F.lit(None).cast("double").alias("score"))
        assembler = VectorAssembler(inputCols=SITUATION, outputCol="situation")
        model = logistic_regression(assembler.transform(train), features="situation", label=LABEL)
        return score_batch(model, assembler.transform(held_out), OUTCOME).drop("prediction")

    scored = reduce(DataFrame.unionByName, run_parallel(score_fold, range(folds), PARALLEL_MODELS, spark))
    chances = scored.groupBy(*OUTCOME).agg(F.avg("score").alias("chance"))
    players = chances.groupBy("nflId").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.sum(LABEL).cast("bigint").alias("made"),
        F.sum("chance").alias("expected_made"),
    )
    named = attach_lookup(players, read_table(spark, data_dir, "players"), "nflId", ["displayName"])
    over = F.col("made") - F.col("expected_made")
    return named.select("nflId", "displayName", "outcomes", "made", "expected_made", over.alias("over_expected"))


def _has_both_labels(rows: DataFrame) -> bool:
    return rows.agg(F.count_distinct(LABEL)).first()[0] == 2


def _boosted_auc(train: DataFrame, held_out: DataFrame, settings: list[tuple[int, int]]) -> list[float | None]:
    """Held-out area under the ROC curve of boosted trees fitted on ``train`` with
    each (depth, rounds); None where either side lacks a label."""
    if not (_has_both_labels(train) and _has_both_labels(held_out)):
        return [None] * len(settings)
    balanced = oversample_minority(train, LABEL, keys=KEYS, seed=SAMPLE_SEED)
    projection = feature_pipeline(balanced, FEATURES, k=COMPONENTS, label=LABEL)
    projected = projection.transform(balanced).select(LABEL, "pca_features").persist(StorageLevel.MEMORY_AND_DISK)

    def auc(setting: tuple[int, int]) -> float | None:
        depth, rounds = setting
        model = gradient_boosted_trees(projected, label=LABEL, seed=MODEL_SEED, depth=depth, rounds=rounds)
        return area_under_roc(score_batch(model, projection.transform(held_out), [LABEL])).first()[0]

    try:
        return run_parallel(auc, settings, PARALLEL_MODELS, train.sparkSession)
    finally:
        projected.unpersist()


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    depths: tuple[int, ...] = (3, 5),
    rounds: tuple[int, ...] = (10, 20),
    folds: int = 3,
) -> DataFrame:
    """Choose depth and rounds of the boosted trees by cross-validation over plays.

    One row per combination with its mean area under the ROC curve over the folds
    that hold both labels.  The best (ties to the smaller trees) is fitted again on
    all train rows and measured on the test rows, which have no part in the choice.
    """
    rows = split_rows(clean_rows_checkpointed(spark, data_dir), SPLIT_SEED).withColumn("fold", play_fold(folds))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    settings = [(d, r) for d in sorted(depths) for r in sorted(rounds)]
    by_fold = [
        _boosted_auc(train.where(F.col("fold") != fold), train.where(F.col("fold") == fold), settings)
        for fold in range(folds)
    ]
    usable = [aucs for aucs in by_fold if aucs[0] is not None]
    means = [sum(a[i] for a in usable) / len(usable) if usable else None for i in range(len(settings))]
    best = max(range(len(settings)), key=lambda i: (means[i] or 0.0, -i))
    test_auc = _boosted_auc(train, test, [settings[best]])[0]
    return spark.createDataFrame(
        [(*s, means[i], i == best, test_auc if i == best else None) for i, s in enumerate(settings)],
        "max_depth int, rounds int, mean_auc double, best boolean, test_auc double",
    )


def largest_gap(counts: DataFrame, ranges: int = 256) -> DataFrame:
    """Per feature: the largest difference between the two groups' shares of rows up to any value.

    counts: feature, value, earlier, newest (rows of each group with that value).  Values
    are cut into quantile ranges, whose totals are added up first, so that no task
    orders all values of a feature.
    """
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = counts.groupBy("feature").agg(F.percentile_approx("value", shares).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), "feature")  # a row per feature
    placed = placed.withColumn("part", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")
    parts = placed.groupBy("feature", "part").agg(F.sum("earlier").alias("e"), F.sum("newest").alias("n"))
    feature = Window.partitionBy("feature")
    before = [(F.sum(x).over(feature.orderBy("part")) - F.col(x)).alias(f"{x}_before") for x in ("e", "n")]
    parts = parts.select("feature", "part", *before, *[F.sum(x).over(feature).alias(f"{x}_all") for x in ("e", "n")])
    within = Window.partitionBy("feature", "part").orderBy("value")
    share = lambda rows, x: F.try_divide(F.col(f"{x}_before") + F.sum(rows).over(within), F.col(f"{x}_all"))
    gaps = placed.join(F.broadcast(parts), ["feature", "part"])  # at most ranges rows per feature
    return gaps.select("feature", F.abs(share("earlier", "e") - share("newest", "n")).alias("gap")).groupBy("feature").agg(F.max("gap").alias("distance"))


def newest_week_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: rows, means and the distance (Kolmogorov-Smirnov) between the newest
    week's values and those of all earlier weeks, to check before a forecast is trusted."""
    weeks, _ = checked_broadcast(game_weeks(read_table(spark, data_dir, "games")))
    rows = clean_rows_checkpointed(spark, data_dir).join(weeks, "gameId")
    newest = F.col("game_week") == F.lit(rows.agg(F.max("game_week")).first()[0])
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES]
    cells = rows.select(newest.alias("is_newest"), F.explode(F.array(cells)).alias("cell")).select("is_newest", "cell.*")
    counts = cells.groupBy("feature", "value").agg(F.count_if(~F.col("is_newest")).alias("earlier"), F.count_if("is_newest").alias("newest"))
    mean = lambda n: F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n)).alias(f"{n}_mean")
    sizes = counts.groupBy("feature").agg(F.sum("earlier").alias("earlier_rows"), F.sum("newest").alias("newest_rows"), mean("earlier"), mean("newest"))
    return sizes.join(largest_gap(counts), "feature")


NEWEST_WEEK_DRIFT_SQL = f"""
WITH {CLEAN_ROWS_CTE}, wk AS (
  SELECT c.*, g.week AS game_week FROM clean c JOIN (SELECT DISTINCT gameId, week FROM games) g ON c.gameId = g.gameId
), cells AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, {c}::DOUBLE AS value, game_week = (SELECT MAX(game_week) FROM wk) AS newest FROM wk" for c in FEATURES)}
), n AS (
  SELECT feature, COUNT(*) FILTER (NOT newest) AS earlier_rows, COUNT(*) FILTER (newest) AS newest_rows,
         AVG(value) FILTER (NOT newest) AS earlier_mean, AVG(value) FILTER (newest) AS newest_mean
  FROM cells GROUP BY feature
), v AS (
  SELECT feature, value, COUNT(*) FILTER (NOT newest) AS e, COUNT(*) FILTER (newest) AS w FROM cells GROUP BY feature, value
), s AS (
  SELECT feature, SUM(e) OVER o AS e, SUM(w) OVER o AS w FROM v WINDOW o AS (PARTITION BY feature ORDER BY value)
)
SELECT n.feature, earlier_rows, newest_rows, earlier_mean, newest_mean,
       MAX(ABS(s.e / NULLIF(earlier_rows, 0) - s.w / newest_rows)) AS distance
FROM n JOIN s ON n.feature = s.feature GROUP BY ALL
"""

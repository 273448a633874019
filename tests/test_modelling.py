"""Model jobs: held-out scores, failures, importances, exports and forecasts."""

from __future__ import annotations

import json
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from huddle.operators import models
from huddle.operators.evaluation import area_under_roc
from huddle.plans import forecasts, modelling
from huddle.plans.features import FEATURES, KEYS, split_rows
from huddle.session import fresh_path
from huddle.sources import read_table


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return modelling.clean_rows_checkpointed(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="module")
def data(spark, clean):
    prepared = modelling.prepare(spark, "", clean=clean)
    yield prepared
    prepared.release()


@pytest.mark.parametrize("name", modelling.ALL_MODELS)
def test_model_scores_every_test_row_better_than_chance(clean, data, name):
    model = models.TRAINERS[name](data.train)
    scored = models.score_batch(model, data.test, [*KEYS, "Class"]).persist()
    test_keys = split_rows(clean).where("split = 'test'").select(*KEYS)
    assert scored.count() == test_keys.count()
    assert scored.select(*KEYS).exceptAll(test_keys).isEmpty()
    if name == "kmeans":
        assert scored.groupBy("cluster").agg(F.count_distinct("prediction").alias("n")).where("n <> 1").isEmpty()
    else:
        cut = 0.0 if name == "linear_svc" else 0.5
        clear = scored.where(F.abs(F.col("score") - cut) > 1e-9)
        assert clear.where((F.col("score") > cut).cast("int") != F.col("prediction")).isEmpty()
        assert area_under_roc(scored).first()[0] > 0.5
    scored.unpersist()


def test_rerun_gives_the_same_predictions(spark, small):
    rows = modelling.clean_rows_checkpointed(spark, small)
    first, second = (modelling.predictions(spark, small, "random_forest", clean=rows) for _ in range(2))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_failing_model_keeps_its_row(spark, small, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("no such luck " * 300)

    monkeypatch.setitem(models.TRAINERS, "decision_tree", broken)
    rows = {r["model"]: r for r in modelling.compare_all_models(spark, small, ("decision_tree", "naive_bayes")).collect()}
    assert rows["decision_tree"]["error"].count("no such luck") == 300
    assert rows["decision_tree"]["accuracy"] is None
    assert rows["naive_bayes"]["error"] is None and 0 <= rows["naive_bayes"]["accuracy"] <= 1


def test_column_importance_by_hand():
    loadings = np.array([[1.0, 0.0], [0.5, 2.0], [0.0, -1.0]])
    linear = SimpleNamespace(coefficients=Vectors.dense([2.0, -1.0]))
    values, method = modelling.column_importance(linear, loadings, np.array([1.0, 10.0, 3.0]))
    assert values.tolist() == [2.0, -10.0, 3.0] and method == "linear"
    tree = SimpleNamespace(featureImportances=Vectors.dense([0.75, 0.25]))
    values, method = modelling.column_importance(tree, loadings, np.ones(3))
    assert values.tolist() == [0.75, 1.1875, 0.25] and method == "heuristic"


def test_report_writes_ranked_inputs_beside_the_metrics(spark, small):
    path = fresh_path(spark, "report")
    report = modelling.model_report(spark, small, path).collect()
    assert {r["model"] for r in report} == set(modelling.MAIN_MODELS)
    assert all(r["error"] is None for r in report)
    ranked = spark.read.parquet(f"{path}/importance").collect()
    for name in modelling.MAIN_MODELS:
        rows = sorted((r for r in ranked if r["model"] == name), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(FEATURES) + 1))
        sizes = [abs(r["importance"]) for r in rows]
        assert sizes == sorted(sizes, reverse=True)
        assert [r["position"] for r in rows] == ["top"] * 3 + [None] * 11 + ["bottom"] * 3


def test_evaluation_times_and_metrics(spark, small):
    rows = modelling.evaluate_with_pca(spark, small, ("naive_bayes", "decision_tree")).collect()
    assert [r["model"] for r in rows] == ["naive_bayes", "decision_tree"]
    for r in rows:
        assert r["total_seconds"] == pytest.approx(r["train_seconds"] + r["eval_seconds"])
    assert len({r["tp"] + r["fp"] + r["tn"] + r["fn"] for r in rows}) == 1


def test_exported_datasets_match_the_split(spark, small):
    out = fresh_path(spark, "exports")
    counts = {r["dataset"]: r["rows"] for r in modelling.prepare_training_data(spark, small, out).collect()}
    test_rows = split_rows(modelling.clean_rows_checkpointed(spark, small)).where("split = 'test'").count()
    assert counts["test"] == counts["test_pca"] == test_rows
    assert counts["train"] == counts["train_pca"] == modelling.balanced_training_rows(spark, small).count()
    text = spark.read.option("header", True).option("escape", '"').csv(f"{out}/test_pca").first()[0]
    assert len([float(v) for v in json.loads(text)]) == 10


def test_newest_week_is_scored_by_a_model_of_earlier_weeks(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = forecasts.forecast_newest_week(spark, folder).persist()
    newest = read_table(spark, folder, "games").agg(F.max("week")).first()[0]
    assert {r[0] for r in scored.select("week").distinct().collect()} == {newest}
    assert scored.count() == scored.select(*forecasts.OUTCOME).distinct().count()
    assert scored.where((F.col("score") > 0.5).cast("int") != F.col("prediction")).isEmpty()
    labels = {r["Class"]: r["count"] for r in scored.groupBy("Class").count().collect()}
    if min(labels.get(0, 0), labels.get(1, 0)) >= 40:
        assert area_under_roc(scored).first()[0] > 0.5


def test_expected_tackles_add_up(spark, data_root):
    players = forecasts.tackles_over_expected(spark, f"{data_root}/sf0.1").collect()
    assert all(0 <= p["expected_made"] <= p["outcomes"] and p["made"] <= p["outcomes"] for p in players)
    outcomes, made, expected = (sum(p[c] for p in players) for c in ("outcomes", "made", "expected_made"))
    assert outcomes >= 500 and abs(expected - made) <= 0.1 * made


def test_tuning_marks_the_best_setting(spark, small):
    rows = forecasts.tune_boosted_trees(spark, small, depths=(2, 1), rounds=(2,)).collect()
    assert [(r["max_depth"], r["rounds"]) for r in rows] == [(1, 2), (2, 2)]
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["mean_auc"] == max(r["mean_auc"] for r in rows)
    assert [r["test_auc"] is None for r in rows] == [not r["best"] for r in rows]


def test_preview_is_the_first_test_rows_in_key_order(spark, small):
    preview = [tuple(r)[1:] for r in modelling.preview_predictions(spark, small).orderBy("rank").collect()]
    scored = modelling.predictions(spark, small, "logistic_regression").select(*KEYS, "Class", "prediction")
    assert preview == [tuple(r) for r in sorted(scored.collect(), key=lambda r: tuple(r)[: len(KEYS)])[:5]]


def test_prepared_data_is_exported_as_it_is(spark, data, clean):
    counts = {r["dataset"]: r["rows"] for r in modelling.export_training_splits(spark, "", data=data).collect()}
    train, test = data.train.count(), split_rows(clean).where("split = 'test'").count()
    assert counts == {"train": train, "train_pca": train, "test": test, "test_pca": test}


def test_projection_with_and_without_scaling_against_numpy(spark, small):
    out = fresh_path(spark, "projection_test")
    got = {r["feature"]: tuple(r)[1:] for r in modelling.standardised_projection(spark, small, out).collect()}
    rows = split_rows(modelling.clean_rows_checkpointed(spark, small))
    train = np.array(rows.where("split = 'train'").select(*[F.col(c).cast("double") for c in FEATURES]).collect(), float)
    for number, values in enumerate((train, (train - train.mean(axis=0)) / train.std(axis=0, ddof=1))):
        eigenvalues, vectors = np.linalg.eigh(np.cov(values.T))
        kept = np.square(vectors[:, -10:]) @ eigenvalues[-10:] / values.var(axis=0, ddof=1)
        assert [got[c][number] for c in FEATURES] == pytest.approx(kept.tolist(), abs=1e-6)
    written = spark.read.parquet(f"{out}/train")
    assert written.count() == len(train) and spark.read.parquet(f"{out}/test").count() == rows.where("split = 'test'").count()
    assert np.allclose(np.mean([r[0].toArray() for r in written.select("pca_features").collect()], axis=0), 0, atol=1e-8)


def test_body_features_are_compared_on_the_same_rows(spark, small):
    gain = {r["model"]: r for r in modelling.body_features_gain(spark, small, ("logistic_regression", "decision_tree")).collect()}
    body = {r["nflId"] for r in modelling.player_physical_profile(spark, small).dropna(subset=list(modelling.BODY)).collect()}
    test_keys = split_rows(modelling.clean_rows_checkpointed(spark, small)).where("split = 'test'").select("nflId").collect()
    assert set(gain) == {"logistic_regression", "decision_tree"}
    for row in gain.values():
        assert row["test_rows"] == sum(r["nflId"] in body for r in test_keys) > 0
        assert 0 <= row["auc_without"] <= 1 and row["gain"] == row["auc_with"] - row["auc_without"]

"""Jobs without an exact SQL statement, checked by round trip or against the
exact answer within their stated tolerance."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from huddle.plans import features, scoring, tracking
from huddle.sources import read_table
from huddle.sources.schemas import TRACKING


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_text_read_round_trips(spark, data_root):
    folder = f"{data_root}/odd"
    text = tracking.read_tracking_as_text(spark, folder)
    assert all(t == "string" for _, t in text.dtypes)
    back = text.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TRACKING.fields])
    source = read_table(spark, folder, "tracking")
    assert back.exceptAll(source).count() == 0
    assert source.exceptAll(back).count() == 0


def test_approx_distinct_players_within_five_percent(spark, folder):
    got = {r["club"]: r["players"] for r in tracking.approx_distinct_players_per_club(spark, folder).collect()}
    exact = read_table(spark, folder, "tracking").groupBy("club").agg(F.count_distinct("nflId").alias("n")).collect()
    for r in exact:
        assert abs(got[r["club"]] - r["n"]) <= 0.05 * r["n"]


def test_approx_speed_quantiles_rank_error(spark, folder):
    out = {r["position"]: r for r in tracking.approx_speed_quantiles(spark, folder).collect()}
    rows = read_table(spark, folder, "tracking").where(F.col("nflId").isNotNull())
    players = read_table(spark, folder, "players").select("nflId", "position")
    speeds = rows.join(players, "nflId", "left").select("position", "s").toPandas()
    for position, grp in speeds.groupby("position", dropna=False):
        key = None if isinstance(position, float) and math.isnan(position) else position
        r = out[key]
        values = sorted(grp["s"])
        n = len(values)
        assert r["rows"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = q * n
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_binned_auc_close_to_exact(spark, folder):
    exact = scoring.area_under_roc(spark, folder).first()[0]
    binned = scoring.roc_auc_binned(spark, folder).first()[0]
    assert abs(exact - binned) <= 0.005


def test_resample_draw_size(spark, folder):
    r = features.resample_with_replacement(spark, folder).first()
    balance = features.class_balance(spark, folder).first()
    assert r["input_rows"] == balance["minority_count"]
    assert r["fraction"] == pytest.approx(balance["gap"] / balance["minority_count"])
    expected = r["fraction"] * r["input_rows"]
    assert abs(r["sampled_rows"] - expected) <= 4 * math.sqrt(expected) + 1
    assert features.resample_with_replacement(spark, folder).first()["sampled_rows"] == r["sampled_rows"]

"""Scalar conversions and column filters on hand-built rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.functions import (
    age_in_year,
    clock_to_units,
    encode_binary,
    height_to_cm,
    keyed_hash,
    parse_number,
    week_from_file,
    weight_to_kg,
)
from huddle.operators.cleaning import drop_low_variance, low_variance_report
from huddle.operators.summaries import class_balance, null_profile


def _values(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_height(spark):
    got = _values(spark, ["6-2", "5-11", "6", "", None, "5' 8\"", "x-1"], "string", height_to_cm)
    assert got[0] == pytest.approx(187.96)
    assert got[1] == pytest.approx(180.34)
    assert got[2:] == [None] * 5


def test_weight(spark):
    assert _values(spark, [200, 0, None], "bigint", weight_to_kg) == [pytest.approx(90.7184), None, None]


def test_age(spark):
    got = _values(spark, ["1995-12-31", "NA", "01/01/1995", "1995-13-45", None], "string", age_in_year)
    assert got == [29, None, None, None, None]


def test_clock(spark):
    got = _values(spark, ["14:05", "0:00", "7", "", None, "a:b", "1:2:3"], "string", clock_to_units)
    assert got == [845, 0, None, None, None, None, None]


def test_encode_direction(spark):
    got = _values(spark, ["left", "right", "LEFT", " left", None], "string", lambda c: encode_binary(c, "left"))
    assert got == [0, 1, 1, 1, 1]


def test_parse_number_never_fails(spark):
    got = _values(spark, ["4", " 4.5 ", "-3", "NA", "", None, "12abc", "1e2"], "string", parse_number)
    assert got == [4.0, 4.5, -3.0, None, None, None, None, 100.0]


def test_week_from_file(spark):
    got = _values(spark, ["tracking_week_7.csv", "tracking_week_10.csv", "notes.csv", None], "string", week_from_file)
    assert got == [7, 10, None, None]


def test_keyed_hash_is_md5_prefix(spark):
    df = spark.createDataFrame([(203109140000, 95)], "g bigint, p bigint")
    got = df.select(keyed_hash(37, "g", "p")).first()[0]
    assert got == int(hashlib.md5(b"37:203109140000:95").hexdigest()[:8], 16)


def test_sparse_columns_boundary(spark):
    rows = [(None if i < 6 else 1, None if i < 7 else 1) for i in range(10)]
    df = spark.createDataFrame(rows, "six int, seven int")
    prof = {r["column"]: r["null_fraction"] for r in null_profile(df).collect()}
    assert prof == {"six": 0.6, "seven": 0.7}


def test_low_variance_keeps_exempt(spark):
    df = spark.createDataFrame([(1.0, 5.0, 5.0), (3.0, 5.0, 5.0)], "a double, b double, label double")
    report = {r["column"]: (r["variance"], r["kept"]) for r in low_variance_report(df, ["a", "b", "label"], exempt=["label"]).collect()}
    assert report == {"a": (2.0, True), "b": (0.0, False), "label": (0.0, True)}
    assert drop_low_variance(df, ["a", "b", "label"], exempt=["label"]).columns == ["a", "label"]


def test_class_balance_ties_and_empty(spark):
    even = spark.createDataFrame([(1,), (0,), (1,), (0,)], "Class int")
    assert tuple(class_balance(even).first()) == (0, 2, 1, 2, 0)
    one = spark.createDataFrame([(1,), (1,)], "Class int")
    assert tuple(class_balance(one).first()) == (1, 2, 1, 2, 0)
    empty = spark.createDataFrame([], "Class int")
    with pytest.raises(Exception, match="no rows"):
        class_balance(empty).collect()


@pytest.mark.parametrize("k,expected", [(2, 15.0), (3, 20.0), (5, 40.0)])
def test_knn_impute_fixture(spark, k, expected):
    """Row 5 lacks c; donors 1-4 are at squared distances 0, 1, 1 and 162,
    the tie going to the smaller id."""
    from huddle.operators.cleaning import knn_impute

    rows = [(0, 1, 0.0, 0.0, 10.0), (0, 2, 1.0, 0.0, 20.0), (0, 3, 0.0, 1.0, 30.0), (0, 4, 9.0, 9.0, 100.0), (0, 5, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "blk int, id int, a double, b double, c double")
    out = knn_impute(df, "blk", "id", ["a", "b", "c"], ["c"], k=k)
    got = {r["id"]: r["c"] for r in out.collect()}
    assert got == {1: 10.0, 2: 20.0, 3: 30.0, 4: 100.0, 5: pytest.approx(expected)}


def test_knn_impute_matches_brute_force(spark):
    """Random rows in several blocks, some missing one or both fill columns;
    the search by cells must give the brute-force nearest-donor means."""
    import random

    from huddle.operators.cleaning import knn_impute

    rng = random.Random(11)
    rows = []
    for blk in range(3):
        for i in range(60):
            f1 = None if rng.random() < 0.3 else float(rng.randint(0, 20))
            f2 = None if rng.random() < 0.2 else float(rng.randint(0, 5))
            rows.append((blk, i, rng.randint(0, 40), rng.randint(0, 15), f1, f2))
    df = spark.createDataFrame(rows, "blk int, id int, x int, y int, f1 double, f2 double")
    out = knn_impute(df, "blk", "id", ["x", "y", "f1", "f2"], ["f1", "f2"], k=5)
    got = {(r["blk"], r["id"]): (r["f1"], r["f2"]) for r in out.collect()}
    for blk, i, x, y, f1, f2 in rows:
        donors = [r for r in rows if r[0] == blk and r[4] is not None and r[5] is not None]
        if f1 is not None and f2 is not None:
            assert got[(blk, i)] == (f1, f2)
            continue

        def d2(r):
            return (r[2] - x) ** 2 + (r[3] - y) ** 2 + sum((r[j] - v) ** 2 for j, v in ((4, f1), (5, f2)) if v is not None)

        near = sorted(donors, key=lambda r: (d2(r), r[1]))[:5]
        want1 = f1 if f1 is not None else sum(r[4] for r in near) / len(near)
        want2 = f2 if f2 is not None else sum(r[5] for r in near) / len(near)
        assert got[(blk, i)] == (pytest.approx(want1), pytest.approx(want2))


def test_knn_search_of_a_crowded_block(spark):
    """Most rows of one block lie close together: few pairs are compared, and fills are exact."""
    from huddle.operators.cleaning import donor_pairs, knn_impute

    random = np.random.default_rng(5)
    x = np.where(random.random(2400) < 0.9, random.normal(50, 0.5, 2400), random.uniform(0, 100, 2400))
    y = random.normal(3, 0.5, 2400)
    rows = [(1, i, float(x[i]), float(y[i]), None if i % 4 == 0 else float(i)) for i in range(2400)]
    df = spark.createDataFrame(rows, "blk int, id int, x double, y double, v double")
    got = {r["id"]: r["v"] for r in knn_impute(df, "blk", "id", ["x", "y"], ["v"]).collect()}
    donors = np.arange(2400)[np.arange(2400) % 4 > 0]
    for i in range(0, 2400, 4):
        distance = (x[donors] - x[i]) ** 2 + (y[donors] - y[i]) ** 2
        assert got[i] == pytest.approx(donors[np.lexsort((donors, distance))[:5]].mean())
    at = F.array("x", "y")
    recipients = df.where("v IS NULL").select(F.col("blk").alias("_blk"), F.col("id").alias("_rid"), at.alias("_from"))
    given = df.where("v IS NOT NULL").select(F.col("blk").alias("_blk"), F.col("id").alias("_did"), at.alias("_at"))
    assert donor_pairs(recipients, given, 2, 5).count() < 0.15 * 600 * 1800


def test_drop_sparse_columns_operator(spark):
    from huddle.operators.cleaning import drop_sparse_columns

    rows = [(None if i < 6 else 1, None if i < 7 else 1, "NA" if i < 7 else "x") for i in range(10)]
    df = spark.createDataFrame(rows, "six int, seven int, marked string")
    assert drop_sparse_columns(df).columns == ["six", "marked"]
    assert drop_sparse_columns(df, markers={"marked": "NA"}).columns == ["six"]


def test_top_entities_names_after_ranking(spark):
    from huddle.operators.summaries import top_entities

    # Made up: five outcome rows over three players, one missing from the roster.
    rows = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,)], "nflId long")
    roster = spark.createDataFrame([(1, "Ada"), (2, "Bo")], "nflId long, displayName string")
    got = [tuple(r) for r in top_entities(rows, "nflId", roster, "displayName", k=2).orderBy("rank").collect()]
    assert got == [(1, "Ada", 2, 1), (3, None, 2, 2)]

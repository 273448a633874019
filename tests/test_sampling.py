"""Keyed splits and oversampling: repeatable, partitioning-independent and
faithful to the copy rule."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from huddle.operators.sampling import keyed_train_test_split, oversample_minority


def _rows(spark, n=600):
    rows = [(g, p, i, i % 7, 1 if (g * 31 + p) % 5 else 0) for g in range(3) for p in range(n // 30) for i in range(10)]
    return spark.createDataFrame(rows, "gameId bigint, playId bigint, nflId bigint, frameId bigint, Class int")


def _collect(df):
    return sorted(map(tuple, df.collect()))


def test_split_is_disjoint_complete_and_by_play(spark):
    df = _rows(spark)
    train, test = keyed_train_test_split(df, ["gameId", "playId"])
    assert train.count() + test.count() == df.count()
    assert train.join(test, ["gameId", "playId"], "inner").count() == 0


def test_split_survives_repartitioning(spark):
    df = _rows(spark)
    a, _ = keyed_train_test_split(df.repartition(1), ["gameId", "playId"])
    b, _ = keyed_train_test_split(df.repartition(7, "nflId"), ["gameId", "playId"])
    assert _collect(a) == _collect(b)


def test_oversampling_follows_copy_rule(spark):
    df = _rows(spark)
    keys = ["gameId", "playId", "nflId", "frameId"]
    out = oversample_minority(df, "Class", keys=keys, seed=42)
    counts = {r["Class"]: r["n"] for r in df.groupBy("Class").agg(F.count(F.lit(1)).alias("n")).collect()}
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = 1 - minority
    f = (counts[majority] - counts[minority]) / counts[minority]

    def copies(r):
        if r["Class"] != minority:
            return 1
        text = f"42:{r['gameId']}:{r['playId']}:{r['nflId']}:{r['frameId']}".encode()
        h = int(hashlib.md5(text).hexdigest()[:8], 16)
        return 1 + math.floor(f) + (1 if h / 2**32 < f - math.floor(f) else 0)

    expected = sum(copies(r) for r in df.collect())
    assert out.count() == expected
    # Majority rows are unchanged and carry copy 0 only.
    assert _collect(out.where(F.col("Class") == majority).drop("copy")) == _collect(df.where(F.col("Class") == majority))
    assert out.where((F.col("Class") == majority) & (F.col("copy") != 0)).count() == 0
    # Same result whatever the partitioning.
    again = oversample_minority(df.repartition(5), "Class", keys=keys, seed=42)
    assert _collect(out) == _collect(again)


def test_oversampling_keeps_rows_with_null_keys(spark):
    rows = [(1, None, 1), (1, 2, 1), (None, 3, 1), (None, None, 0), (2, 5, 0)]
    df = spark.createDataFrame(rows, "gameId bigint, nflId bigint, Class int")
    out = oversample_minority(df, "Class", keys=["gameId", "nflId"])
    assert sorted(map(repr, out.where("copy = 0").drop("copy").collect())) == sorted(map(repr, df.collect()))

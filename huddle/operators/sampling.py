"""Repeatable splits and resampling.

Two modes.  The native mode uses Spark's seeded samplers, whose draw depends
on partitioning.  The keyed mode hashes ``seed:key`` (see
:func:`huddle.functions.keyed_hash`), so a row's side of a split or its number
of copies depends only on its key: results survive repartitioning, retries
after executor loss, and reruns on other clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import keyed_bucket, keyed_hash_fraction
from huddle.operators.summaries import class_balance


def keyed_split_column(keys: Sequence[str], seed: int = 37, train_percent: int = 80, buckets: int = 100):
    """'train' when the key's hash bucket is below ``train_percent``, else 'test'."""
    bucket = keyed_bucket(seed, list(keys), buckets)
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def keyed_train_test_split(
    df: DataFrame, keys: Sequence[str], seed: int = 37, train_percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Split by key: every row of one key lands on the same side."""
    side = df.withColumn("_split", keyed_split_column(keys, seed, train_percent))
    train = side.where(F.col("_split") == "train").drop("_split")
    test = side.where(F.col("_split") == "test").drop("_split")
    return train, test


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 37) -> tuple[DataFrame, ...]:
    """Native random split; persist the input first for a stable split."""
    return tuple(df.randomSplit(list(weights), seed))


def keyed_copies(df: DataFrame, fraction_col: str, keys: Sequence[str], seed: int = 42, copy_col: str = "copy") -> DataFrame:
    """Every row with copy 0, plus copies 1..c where c = floor(f), plus one
    more when hash(seed:key) / 2^32 < f - floor(f).  Rows with a NULL
    fraction get no extra copies."""
    f = F.coalesce(F.col(fraction_col), F.lit(0.0))
    whole = F.floor(f).cast("int")
    extra = (keyed_hash_fraction(seed, list(keys)) < (f - F.floor(f))).cast("int")
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(0), whole + extra)))


def oversample_minority(
    df: DataFrame, label: str = "Class", keys: Sequence[str] = (), seed: int = 42, copy_col: str = "copy"
) -> DataFrame:
    """Append minority-label copies at rate (majority - minority) / minority.

    With ``keys`` the copies are chosen by key (repeatable and independent of
    partitioning) and every row carries ``copy_col`` (0 for the original);
    the class balance is a one-row table joined on the minority label, so no
    count passes through the driver.  Without ``keys`` Spark's Poisson
    sampler draws the copies, which depends on partitioning.
    """
    balance = class_balance(df, label)
    if not keys:
        row = balance.first()
        fraction = row["gap"] / row["minority_count"]
        extra = sample_with_replacement(df.where(F.col(label) == row["minority_label"]), fraction, seed)
        return df.unionByName(extra)
    rate = balance.select(
        F.col("minority_label").alias(label),
        F.try_divide(F.col("gap").cast("double"), F.col("minority_count")).alias("_f"),
    )
    with_f = df.join(F.broadcast(rate), label, "left")
    out = keyed_copies(with_f, "_f", keys, seed, copy_col)
    return out.select(*df.columns, copy_col)


def sample_with_replacement(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Spark's Poisson sampler; ``fraction`` may exceed 1 and is an expectation."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)

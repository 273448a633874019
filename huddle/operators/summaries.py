"""Aggregations, profiles and top-k reports.

Profiles over many columns run as one aggregate (one scan, one tiny shuffle
of partial results) and are then unpivoted to one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.relational import attach_lookup


def top_k(df: DataFrame, order: Sequence[Column], k: int, partition_by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k, per partition.

    Without ``partition_by`` this plans as a distributed take-ordered (each
    task keeps its own k best), so it never sorts the whole input.
    """
    if not partition_by:
        limited = df.orderBy(*order).limit(k)
        return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_groups(
    df: DataFrame,
    key: str,
    where: Column | None = None,
    k: int = 3,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Top ``k`` values of ``key`` by row count (or by distinct ``distinct_on``
    tuples), ties to the smaller key, NULL last."""
    if where is not None:
        df = df.where(where)
    if distinct_on:
        agg = F.count_distinct(F.struct(*distinct_on)).alias("count")
    else:
        agg = F.count(F.lit(1)).alias("count")
    counts = df.groupBy(key).agg(agg)
    return top_k(counts, [F.desc("count"), F.asc_nulls_last(key)], k)


def top_entities(
    df: DataFrame,
    key: str,
    dim: DataFrame,
    name_col: str,
    where: Column | None = None,
    k: int = 3,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Top ``k`` entities by count as ``(key, name, count, rank)``; names come
    from ``dim`` after the top ``k`` are chosen, NULL when absent."""
    top = top_groups(df, key, where, k, distinct_on)
    named = attach_lookup(top, dim, key, [name_col])
    return named.select(key, name_col, "count", "rank")


def class_balance(df: DataFrame, label: str = "Class") -> DataFrame:
    """Minority and majority label, their counts and the gap between them.

    On equal counts the smaller label is the minority; with one label both
    sides hold it and the gap is 0.  Empty input raises when evaluated.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    by_count = F.struct(F.col("n"), F.col(label))
    out = counts.agg(
        F.min(by_count).alias("lo"),
        F.max(by_count).alias("hi"),
    )
    empty = F.raise_error(F.lit("class_balance: input has no rows"))
    return out.select(
        F.when(F.col("lo").isNull(), empty).otherwise(F.col(f"lo.{label}")).cast("int").alias("minority_label"),
        F.col("lo.n").alias("minority_count"),
        F.col(f"hi.{label}").cast("int").alias("majority_label"),
        F.col("hi.n").alias("majority_count"),
        (F.col("hi.n") - F.col("lo.n")).alias("gap"),
    )


def _unpivot(wide: DataFrame, cols: Sequence[str], value: str, dtype: str) -> DataFrame:
    wide = wide.select([F.col(f"`{c}`").cast(dtype).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column", value)


def null_profile(df: DataFrame, cols: Sequence[str] | None = None, markers: Mapping[str, str] | None = None) -> DataFrame:
    """NULL count per column (a marker text also counts as missing for the
    columns named in ``markers``), with the row total and the fraction."""
    cols = list(cols or df.columns)
    markers = dict(markers or {})

    def missing(c: str) -> Column:
        m = F.col(f"`{c}`").isNull()
        if c in markers:
            m = m | (F.col(f"`{c}`") == F.lit(markers[c]))
        return m

    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(missing(c)).alias(c) for c in cols],
    )
    long = wide.unpivot(["__rows"], cols, "column", "nulls")
    return long.select(
        "column",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("__rows").alias("rows"),
        F.try_divide(F.col("nulls"), F.col("__rows")).cast("double").alias("null_fraction"),
    )


def variance_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample variance (divisor n - 1) per column; NULL with under two rows."""
    wide = df.agg(*[F.var_samp(F.col(f"`{c}`")).alias(c) for c in cols])
    return _unpivot(wide, cols, "variance", "double")


def mean_stddev_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation per column, in one aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(f"`{c}`")).alias(f"m{i}"), F.stddev_samp(F.col(f"`{c}`")).alias(f"s{i}")]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', m{i}, s{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column, mean, stddev)").select(
        "column", F.col("mean").cast("double"), F.col("stddev").cast("double")
    )


def preview_rows(df: DataFrame, cols: Sequence[str], order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order, numbered from 1."""
    order = [F.asc_nulls_first(c) for c in order_by]
    return top_k(df.select(*cols), order, n).select("rank", *cols)

"""Projections, filters, labels and joins.

The central operator is :func:`full_join`.  A full outer join is computed as

    left LEFT JOIN right                         (matched pairs, unmatched left)
    UNION ALL right rows whose key no left row has  (unmatched right)

which gives the same rows as ``FULL OUTER JOIN`` (keys coalesced, NULL keys
never matching) but plans better at scale:

* the large left side is never shuffled when the right side is proven small,
  because a left join can broadcast its right side and a full join cannot;
* when it must shuffle, adaptive execution can split a skewed left partition
  of a left join, which it cannot do for a full join;
* the unmatched-right branch carries NULL literals for left columns, so a
  later filter such as ``isNotNull(dis)`` folds that branch away, and a filter
  on right columns turns the left join into an inner join.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions import derive_class, encode_binary

# Size in bytes up to which a join side is broadcast.
BROADCAST_MAX_BYTES = 64 << 20

# Size in bytes, as stored, of the rows that one task groups.
GROUPED_BYTES = 8 << 20


def is_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the optimizer's size estimate is at most ``max_bytes``.

    The estimate comes from file sizes and the columns read, so no job runs.
    Tables of unknown size count as large; Spark may still broadcast them at run
    time, once it has measured them.
    """
    return estimated_bytes(df) <= max_bytes


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal rows over tasks by ``keys``, so that a task's share stays the same as the table grows.

    Grouping by these and further columns then needs no other shuffle.  It suits
    groups of few rows, which would fill the memory of the reading tasks in vain.
    """
    size = estimated_bytes(df)
    if size >= 1 << 50:  # not known
        return df.repartition(*keys)
    return df.repartition(size // GROUPED_BYTES + 1, *keys)


def small_tables(tables: Mapping[str, DataFrame], max_bytes: int = BROADCAST_MAX_BYTES) -> dict[str, bool]:
    """Which tables are small (see :func:`is_small`)."""
    return {name: is_small(df, max_bytes) for name, df in tables.items()}


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """``broadcast(df)`` when it is small, else ``df`` unchanged, so that Spark
    chooses the join."""
    if is_small(df, max_bytes):
        return F.broadcast(df), True
    return df, False


def _clashes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[str]:
    key_set = {k.lower() for k in keys}
    left_names = {c.lower() for c in left.columns if c.lower() not in key_set}
    return [c for c in right.columns if c.lower() in left_names]


def full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffix: str = "_right",
    left_keys: DataFrame | None = None,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    right_small: bool | None = None,
) -> DataFrame:
    """Full outer equi-join on same-named ``keys``.

    Each key appears once, first, as the coalesce of both sides; NULL keys
    never match; repeated rows multiply as in SQL.  Right non-key columns whose
    names clash with left ones get ``suffix`` so both stay distinguishable.

    ``left_keys`` may give the distinct key values of ``left`` when a cheaper
    plan than ``left`` itself produces them (for instance the fact table under
    a chain of left joins).  It must hold exactly the keys that left rows with
    no NULL key part carry.  ``right_small`` skips the size check when the
    caller has already proven (or ruled out) a small right side.
    """
    keys = list(keys)
    clash = _clashes(left, right, keys)
    if clash:
        right = right.withColumnsRenamed({c: f"{c}{suffix}" for c in clash})

    if right_small is None:
        small_right, right_is_small = checked_broadcast(right, max_broadcast_bytes)
    else:
        small_right, right_is_small = (F.broadcast(right) if right_small else right), right_small
    matched = left.join(small_right, keys, "left")

    if left_keys is None:
        left_keys = left.select(*keys)
    unmatched = unmatched_rows(right, keys, left_keys, right_is_small)

    return matched.unionByName(pad_columns(unmatched, matched))


def unmatched_rows(
    side: DataFrame, keys: Sequence[str], present: DataFrame, side_small: bool
) -> DataFrame:
    """Rows of ``side`` whose key (no part NULL) is not among ``present`` keys.

    With a small side, the present keys are first cut down to those the side
    has, by a broadcast semi join, so the large key set is never shuffled.
    """
    keys = list(keys)
    not_null = reduce(operator.and_, [F.col(k).isNotNull() for k in keys])
    present = present.select(*keys).where(not_null)
    if side_small:
        side_keys = F.broadcast(side.select(*keys).where(not_null).distinct())
        hit = present.join(side_keys, keys, "left_semi").distinct()
        return side.join(F.broadcast(hit), keys, "left_anti")
    return side.join(present.distinct(), keys, "left_anti")


def pad_columns(rows: DataFrame, like: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``rows`` laid out with the columns of ``like``, in its order: columns
    ``rows`` has are kept, the others are typed NULLs.  Ready to union by
    name with ``like``."""
    have = set(rows.columns)
    types = dict(like.dtypes)
    return rows.select(
        [F.col(c) if c in have else F.lit(None).cast(types[c]).alias(c) for c in like.columns]
    )


def attach_lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str | Sequence[str],
    cols: Sequence[str],
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Left-join display columns of a dimension; unmatched rows keep NULLs.

    The dimension is broadcast only when its size is proven small.
    """
    keys = [key] if isinstance(key, str) else list(key)
    side, _ = checked_broadcast(dim.select(*keys, *cols), max_broadcast_bytes)
    return df.join(side, keys, "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def exclude_value(df: DataFrame, col: str, value: object) -> DataFrame:
    """Rows whose column differs from ``value``; NULL rows are removed too."""
    return df.where(F.col(col) != F.lit(value))


def filter_any(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Rows where any predicate is true; unknown counts as false."""
    return df.where(reduce(operator.or_, predicates))


def derive_label(
    df: DataFrame,
    made: str = "tackle",
    missed: str = "pff_missedTackle",
    out: str = "Class",
    drop_sources: bool = True,
) -> DataFrame:
    """Label 1 when ``made`` is 1, else 0 when ``missed`` is 1, else NULL.

    The two source flags are dropped afterwards unless ``drop_sources`` is off.
    """
    df = df.withColumn(out, derive_class(made, missed))
    return df.drop(made, missed) if drop_sources else df


def encode_column(df: DataFrame, col: str, zero_value: object) -> DataFrame:
    """Replace a column by 0 where it equals ``zero_value``, else 1."""
    return df.withColumn(col, encode_binary(col, zero_value))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Lenient casts: text that does not parse becomes NULL, never an error."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})

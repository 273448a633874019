"""Row and column cleaning: complete rows, sparse and constant columns."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from huddle.operators.summaries import null_profile, variance_profile


def complete(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """True when none of ``cols`` is NULL or NaN.

    Written as explicit ``isNotNull`` tests (rather than ``na.drop``) so the
    optimizer can use them to turn outer joins below into inner joins.
    """
    cols = list(cols or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    tests = []
    for c in cols:
        t = F.col(f"`{c}`").isNotNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            t = t & ~F.isnan(F.col(f"`{c}`"))
        tests.append(t)
    return reduce(operator.and_, tests)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL or NaN in ``cols`` (all columns by default)."""
    return df.where(complete(df, cols))


def drop_sparse_columns(
    df: DataFrame, max_null_fraction: float = 0.6, markers: dict[str, str] | None = None
) -> DataFrame:
    """Drop columns whose missing fraction is strictly above the bound.

    One aggregate measures every column; only the per-column fractions reach
    the driver.  ``markers`` names text that also counts as missing.
    """
    profile = null_profile(df, df.columns, markers).where(F.col("null_fraction") > max_null_fraction)
    sparse = {r["column"] for r in profile.select("column").collect()}
    return df.select([F.col(f"`{c}`") for c in df.columns if c not in sparse])


def low_variance_report(
    df: DataFrame, cols: Sequence[str], threshold: float = 0.0, exempt: Sequence[str] = ()
) -> DataFrame:
    """Per column: sample variance and whether it is kept.

    A column is kept when exempt or when its variance is strictly above the
    threshold; NULL variance (under two rows) drops it unless exempt.
    """
    profile = variance_profile(df, cols)
    exempt_col = F.col("column").isin(list(exempt)) if exempt else F.lit(False)
    kept = exempt_col | F.coalesce(F.col("variance") > F.lit(threshold), F.lit(False))
    return profile.select("column", "variance", kept.alias("kept"))


def drop_low_variance(
    df: DataFrame, cols: Sequence[str], threshold: float = 0.0, exempt: Sequence[str] = ()
) -> DataFrame:
    """Keep exempt columns and those with variance above the threshold.

    One aggregate decides; only the per-column decisions reach the driver.
    """
    report = low_variance_report(df, cols, threshold, exempt).collect()
    dropped = {r["column"] for r in report if not r["kept"]}
    return df.select([c for c in df.columns if c not in dropped])


def donor_cells(donors: DataFrame, dims: int, k: int) -> DataFrame:
    """Deal the donors of each block into cells of about equal size, however crowded.

    donors: ``_blk``, ``_did`` and ``_at`` (an array of coordinates, of which some may
    be NULL).  Adds ``_cell``.  Donors are lined up by the interleaved binary digits of
    their coordinates, in one unit for all of them, so that neighbours in the line are
    close together, and the line is cut into runs of about the square root of its
    length, ``k`` at least.
    """
    bits = min(20, 62 // dims)
    block = Window.partitionBy("_blk")
    coordinates = [F.col("_at")[i] for i in range(dims)]
    lows = [F.min(x).over(block) for x in coordinates]
    span = F.greatest(*[F.coalesce(F.max(x).over(block) - low, F.lit(0.0)) for x, low in zip(coordinates, lows)], F.lit(0.0))
    placed = donors.withColumns({f"_low{i}": low for i, low in enumerate(lows)}).withColumn("_span", span)
    steps = [
        F.coalesce(F.floor((x - F.col(f"_low{i}")) / F.nullif(F.col("_span"), F.lit(0.0)) * ((1 << bits) - 1)), F.lit(0))
        for i, x in enumerate(coordinates)
    ]
    placed = placed.withColumns({f"_step{i}": step.cast("long") for i, step in enumerate(steps)})
    digits = [
        F.shiftleft(F.shiftright(f"_step{i}", bit).bitwiseAND(F.lit(1).cast("long")), bit * dims + i)
        for bit in range(bits)
        for i in range(dims)
    ]
    line = block.orderBy(reduce(Column.bitwiseOR, digits), "_did")
    size = F.greatest(F.lit(k), F.ceil(F.sqrt(F.count(F.lit(1)).over(block))))
    cell = F.floor((F.row_number().over(line) - 1) / size)
    return placed.withColumn("_cell", cell).select(*donors.columns, "_cell")


def donor_pairs(recipients: DataFrame, donors: DataFrame, dims: int, k: int) -> DataFrame:
    """Each recipient (``_blk``, ``_rid``, ``_from``) with all donors that may be among
    its ``k`` nearest, and their squared distance ``_d2``.

    The cell whose farthest corner is nearest is opened first.  Then only cells with a
    corner or side as near as its ``k``-th donor can hold a nearer one, and they are
    opened too.  Coordinates that the recipient or the donor lacks do not count.
    """
    donors = donor_cells(donors, dims, k)
    infinite = F.lit(float("inf"))
    # A cell with a donor that lacks a coordinate has no bounds there.
    bound = lambda least, x, open_end: F.when(F.count(x) == F.count(F.lit(1)), least(x)).otherwise(open_end)
    boxes = donors.groupBy("_blk", "_cell").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[bound(F.min, F.col("_at")[i], -infinite) for i in range(dims)]).alias("low"),
        F.array(*[bound(F.max, F.col("_at")[i], infinite) for i in range(dims)]).alias("high"),
    )
    boxes = boxes.groupBy("_blk").agg(F.collect_list(F.struct("_cell", "n", "low", "high")).alias("_boxes"))

    def squares(differences: list[Column]) -> Column:
        return reduce(operator.add, [F.coalesce(F.pow(x, 2), F.lit(0.0)) for x in differences])

    start = [F.col("_from")[i] for i in range(dims)]
    nearest = lambda box: squares([F.when(x.isNotNull(), F.greatest(box["low"][i] - x, x - box["high"][i], F.lit(0.0))) for i, x in enumerate(start)])
    farthest = lambda box: squares([F.when(x.isNotNull(), F.greatest(x - box["low"][i], box["high"][i] - x)) for i, x in enumerate(start)])
    distance = lambda at: squares([at[i] - x for i, x in enumerate(start)])
    corner = lambda box: F.struct(farthest(box).alias("far"), box["_cell"].alias("cell"))
    first = F.array_min(F.transform(F.filter("_boxes", lambda box: box["n"] >= k), corner))["cell"]
    members = donors.groupBy("_blk", "_cell").agg(F.collect_list("_at").alias("_members"))
    opened = recipients.join(boxes, "_blk").withColumn("_cell", first).join(members, ["_blk", "_cell"], "left")
    opened = opened.withColumn("_reach", F.coalesce(F.array_sort(F.transform("_members", distance))[k - 1], infinite))
    opened = opened.withColumn("_open", F.filter("_boxes", lambda box: nearest(box) <= F.col("_reach")))
    opened = opened.select("_blk", "_rid", "_from", F.explode("_open._cell").alias("_cell"))
    pairs = opened.join(donors, ["_blk", "_cell"])
    return pairs.withColumn("_d2", distance(F.col("_at"))).drop("_from", "_at", "_cell")


def knn_impute(
    df: DataFrame, block: str, row_id: str, dist_cols: Sequence[str], fill_cols: Sequence[str], k: int = 5
) -> DataFrame:
    """Fill missing ``fill_cols`` from the ``k`` nearest complete rows of the
    same ``block``.

    Donors are rows of the block with every fill column present.  For a row
    missing a fill column, the distance to a donor is the sum of squared
    differences over the distance columns that both have; the ``k`` nearest
    donors (ties to the smaller ``row_id``) give the mean as the fill.  With
    fewer donors all are used; with none the value stays NULL.  Present values
    never change.  ``df`` must hold one row per (block, row_id).

    The search is exact without comparing every row with every donor of its block:
    see :func:`donor_pairs`.  For n donors, a row looks at the bounds of about
    sqrt(n) cells and opens those that may hold a nearest donor.
    """
    dist_cols, fill_cols = list(dist_cols), list(fill_cols)
    has_all = reduce(operator.and_, [F.col(c).isNotNull() for c in fill_cols])
    coordinates = F.array(*[F.col(c).cast("double") for c in dist_cols])
    donors = df.where(has_all).select(
        F.col(block).alias("_blk"), F.col(row_id).alias("_did"), coordinates.alias("_at"),
        *[F.col(c).cast("double").alias(f"_f_{c}") for c in fill_cols],
    )
    recipients = df.where(~has_all).select(F.col(block).alias("_blk"), F.col(row_id).alias("_rid"), coordinates.alias("_from"))
    order = Window.partitionBy("_blk", "_rid").orderBy("_d2", "_did")
    nearest = donor_pairs(recipients, donors, len(dist_cols), k).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)
    fills = nearest.groupBy(F.col("_blk").alias(block), F.col("_rid").alias(row_id)).agg(
        *[F.avg(f"_f_{c}").alias(f"_fill_{c}") for c in fill_cols]
    )
    filled = {c: F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}")) for c in fill_cols}
    return df.join(fills, [block, row_id], "left").withColumns(filled).drop(*[f"_fill_{c}" for c in fill_cols])

"""Writers for feature tables, snapshots and exported splits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Partitions that a task writes at once; only for more of them it sorts rows first.
OPEN_PARTITIONS = 64


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Let writes with ``partitionBy`` keep a file open per partition instead of sorting
    all rows by partition, which takes memory and disk for whole rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV parts, one per partition."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with Parquet, optionally partitioned by columns.

    Parquet needs unique column names; join outputs must have their clashing
    names resolved first (see :func:`huddle.operators.relational.full_join`).
    """
    names = [n.lower() for n in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names must be unique to write Parquet: {dupes}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_partitions(df.sparkSession):
        writer.parquet(path)

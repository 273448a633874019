"""Readers for the tracking feed and the side tables.

Every reader declares its schema, so there is no inference pass, and every
reader is a single scan: a multi-file feed becomes one relation whose rows
carry the name of the file they came from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from huddle.functions import week_from_file
from huddle.sources.schemas import MISSING_MARKER, SCHEMAS, TRACKING_FILE


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the five input tables as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = ("tracking", "games", "plays", "players", "tackles")
) -> dict[str, DataFrame]:
    """Load a set of tables by name, for jobs that address tables by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def tracking_with_week(tracking: DataFrame, file_col: str = "source_file", week_col: str = "week") -> DataFrame:
    """Tag each tracking row with the week in the name of its delivery file.

    A late row keeps the week of the file it arrived in, not of its game.
    """
    return tracking.withColumn(week_col, week_from_file(F.col(file_col)))


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    null_value: str = MISSING_MARKER,
    **options: object,
) -> DataFrame:
    """Read headed CSV; ``null_value`` text becomes NULL.

    With a declared ``schema`` there is no inference pass.  Without one the
    types are inferred, which costs an extra pass over the files.  Further
    ``options`` go to Spark's reader.
    """
    reader = spark.read.options(header=True, nullValue=null_value, mode="PERMISSIVE", **options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_text(spark: SparkSession, path: str | Sequence[str], **options: object) -> DataFrame:
    """Read headed CSV with every column as text, markers untouched."""
    return spark.read.options(header=True, **options).csv(path)


def read_tagged(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = TRACKING_FILE,
    tag_col: str = "week",
    tag: Callable[[Column], Column] = week_from_file,
    **options: object,
) -> DataFrame:
    """Read many same-schema CSV files in one scan, tagging rows by their file.

    ``tag`` makes the tag from the file's path; by default it is the number in the
    name (``tracking_week_7.csv`` gives 7).  The path comes from the hidden
    ``_metadata`` column, so files can be listed in any order and the tag is always
    right.  Further ``options`` go to Spark's reader; text stays as it is.
    """
    df = spark.read.schema(schema).options(header=True, **options).csv(paths)
    return df.withColumn(tag_col, tag(F.col("_metadata.file_path")))


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, same names and order; NULL stays NULL.

    Timestamps keep their fractional seconds and doubles print exactly, so
    casting the text back gives the original values.
    """
    return df.select([F.col(f.name).cast(StringType()).alias(f.name) for f in df.schema.fields])


def text_schema(schema: StructType) -> StructType:
    """The same column names with every type text."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])

"""Import a season delivered as CSV into the tables that the jobs read.

A delivery folder holds ``tracking_week_<n>.csv`` for each week and one CSV for each
side table (``games.csv``, ...).  Each may be a file or a folder of part files.
Quoted text may hold line breaks, so Spark cannot split a file: deliver large
weeks in parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from huddle.functions import week_from_file
from huddle.sources.readers import read_csv, read_csv_text, read_table, read_tagged, table_path
from huddle.sources.schemas import MISSING_MARKER, SCHEMAS, TRACKING_FILE
from huddle.sources.writers import write_parquet

# A delivered file's name, also where it is a folder of parts.
_FILE_NAME = r"([^/]+\.csv)(/[^/]+)?$"
QUOTED_TEXT = {"multiLine": True, "escape": '"'}


def delivered_file(path: Column) -> Column:
    """A delivered file's name from a path, as ``_FILE_NAME`` finds it; searching each
    row's path for that pattern takes longer than reading the row."""
    folder, file = F.substring_index(F.substring_index(path, "/", -2), "/", 1), F.substring_index(path, "/", -1)
    return F.when(folder.endswith(".csv"), folder).when(file.endswith(".csv"), file).otherwise("")


def read_delivered(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a CSV delivery with its declared schema.

    Text stays as it is, the missing-value marker too, but empty text is NULL.
    All tracking files are one scan; ``source_file`` is the name of a row's file.
    """
    folder = csv_dir.rstrip("/")
    if name == "tracking":
        rows = read_tagged(spark, f"{folder}/tracking*.csv", TRACKING_FILE, "source_file", delivered_file, enforceSchema=False, **QUOTED_TEXT)
    else:
        rows = read_csv(spark, f"{folder}/{name}.csv", SCHEMAS[name], null_value="", enforceSchema=False, **QUOTED_TEXT)
    return rows.select(
        [
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in SCHEMAS[name].fields
        ]
    )


def column_receipt(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, NULLs and distinct non-NULL values (NaN is one).

    Values are counted per column and value first, so that frequent values
    collapse before the shuffle.
    """

    def text(field):
        # Adding zero makes negative zero equal to zero.
        value = F.col(field.name) + F.lit(0.0) if isinstance(field.dataType, DoubleType) else F.col(field.name)
        return F.struct(F.lit(field.name).alias("column"), value.cast("string").alias("value"))

    cells = table.select(F.explode(F.array([text(f) for f in table.schema.fields])).alias("c")).select("c.*")
    per_value = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
        F.count("value").alias("distinct_values"),
    )
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column string")
    return columns.join(counts, "column", "left").select(
        F.lit(name).alias("table"),
        "column",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "missing", "distinct_values")],
    )


def import_season(spark: SparkSession, csv_dir: str, data_dir: str) -> DataFrame:
    """Store a CSV delivery as the five Parquet tables under ``data_dir``,
    overwriting them, and return a receipt per column of the stored tables."""
    for name in SCHEMAS:
        write_parquet(read_delivered(spark, csv_dir, name), table_path(data_dir, name))
    receipts = [column_receipt(read_table(spark, data_dir, name), name) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, receipts)


# What all values of a column must look like for each type, narrowest first.
_VALUE_PATTERNS = {
    "bigint": r"^-?[0-9]+$",
    "double": r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$",
    "timestamp": r"^[0-9]{4}-[01][0-9]-[0-3][0-9] [0-2][0-9]:[0-5][0-9]:[0-5][0-9]\.[0-9]{6}$",
}


def file_columns(rows: DataFrame, file: str) -> DataFrame:
    """Per column of a file read as text: rows, missing values and the narrowest type."""
    cells = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in rows.columns]
    cells = rows.select(F.explode(F.array(cells)).alias("cell")).select("cell.*")
    given = F.col("value").isNotNull() & ~F.col("value").isin("", MISSING_MARKER)
    fits = {kind: F.every(F.when(given, F.trim("value").rlike(pattern))) for kind, pattern in _VALUE_PATTERNS.items()}
    found = cells.groupBy("column").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~given).alias("missing"), *[x.alias(kind) for kind, x in fits.items()])
    kind = F.coalesce(*[F.when(F.col(kind), kind) for kind in fits], F.lit("string"))
    counts = found.select("column", "rows", "missing", kind.alias("type"))
    columns = rows.sparkSession.createDataFrame([(c,) for c in rows.columns], "column string")  # a file may have no rows
    return columns.join(counts, "column", "left").select(
        F.lit(file).alias("file"), "column", week_from_file(F.lit(file)).cast("int").alias("week"),
        F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("missing", F.lit(0)).alias("missing"), F.coalesce("type", F.lit("string")).alias("type"),
    )


def check_delivery(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The type that each column of each delivered CSV file holds once the missing-value
    marker is left out, so that a changed file is noticed before import.

    Every file is read with its own header, as a changed one may have other columns.
    """
    folder = csv_dir.rstrip("/")
    paths = spark.read.format("binaryFile").load(f"{folder}/*.csv").select(F.regexp_extract("path", _FILE_NAME, 1).alias("file"))
    files = sorted(r["file"] for r in paths.distinct().collect())  # one for each delivered file
    return reduce(DataFrame.unionByName, [file_columns(read_csv_text(spark, f"{folder}/{x}", **QUOTED_TEXT), x) for x in files])

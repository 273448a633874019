"""The clean feature table and the jobs built on it.

Raw tables become a complete, numeric, labelled table in five stages:

1. labelled    the labelled wide table (see :mod:`huddle.plans.wide`);
2. first_drop  only the features, the penalty flag and the label kept;
3. penalty     plays nullified by a penalty removed (a NULL flag too);
4. typed       the penalty flag removed, angles and pass and box columns
               parsed to float, play direction encoded 0/1;
5. complete    rows with any NULL or NaN removed (this also removes rows
               without a label).

The jobs keep the frame keys of each row beside the features, so train and
test can be split by play; the label is never a feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from huddle.functions import encode_binary, parse_number
from huddle.operators.cleaning import complete, low_variance_report
from huddle.operators.relational import exclude_value
from huddle.operators.sampling import keyed_split_column, sample_with_replacement
from huddle.operators.summaries import class_balance as class_balance_of
from huddle.operators.summaries import mean_stddev_profile, variance_profile
from huddle.plans.wide import tracked_outcomes, wide_table
from huddle.session import fresh_path
from huddle.sources import load_tables, write_csv

LABEL = "Class"
KEYS = ["gameId", "playId", "nflId", "frameId"]

# Text columns parsed to float in the typed stage.
PARSED = ["o", "dir", "passLength", "defendersInTheBox"]

# The 17 features, in table order, and their types.
FEATURE_TYPES = [
    ("playDirection", IntegerType()),
    ("dis", DoubleType()),
    ("o", FloatType()),
    ("dir", FloatType()),
    ("quarter", LongType()),
    ("down", LongType()),
    ("yardsToGo", LongType()),
    ("yardlineNumber", LongType()),
    ("preSnapHomeScore", LongType()),
    ("preSnapVisitorScore", LongType()),
    ("passLength", FloatType()),
    ("absoluteYardlineNumber", LongType()),
    ("defendersInTheBox", FloatType()),
    ("preSnapHomeTeamWinProbability", DoubleType()),
    ("preSnapVisitorTeamWinProbability", DoubleType()),
    ("assist", LongType()),
    ("forcedFumble", LongType()),
]
FEATURES = [name for name, _ in FEATURE_TYPES]
FEATURE_TABLE_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in FEATURE_TYPES] + [StructField(LABEL, IntegerType(), True)]
)


def typed_features(features: Sequence[str] = FEATURES) -> list:
    """Expressions of the named features in the typed stage, in table order."""
    cols = []
    for name, dtype in FEATURE_TYPES:
        if name not in features:
            continue
        if name == "playDirection":
            cols.append(encode_binary("playDirection", "left").alias(name))
        elif name in PARSED:
            cols.append(parse_number(name, "float").alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return cols


def clean_rows(wide: DataFrame, keys: Sequence[str] = KEYS, features: Sequence[str] = FEATURES) -> DataFrame:
    """Stages 3 to 5 on labelled rows, keeping ``keys`` beside the features and
    the label.  One row per surviving row; only the named features must be present."""
    penalty_ok = exclude_value(wide, "playNullifiedByPenalty", "Y")
    typed = penalty_ok.select(*keys, *typed_features(features), F.col(LABEL))
    return typed.where(complete(typed, [*features, LABEL]))


# Wide-table columns the clean rows are computed from.
SOURCE_COLUMNS = ["frameId", "playNullifiedByPenalty", *FEATURES]


def clean_feature_rows(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = KEYS, features: Sequence[str] = FEATURES
) -> DataFrame:
    """The clean feature rows of the tables in ``data_dir``, with keys."""
    return clean_rows(tracked_outcomes(load_tables(spark, data_dir), SOURCE_COLUMNS), keys, features)


def stage_counts(tables: dict[str, DataFrame], whole: DataFrame) -> DataFrame:
    """Rows and columns after each cleaning stage; ``whole`` is the last stage's rows.

    The columns are those of the frames that the stages build.  For the rows
    before completeness only keys and the penalty flag matter, so the frames of a
    player, play and file are counted and written first, and the joins read the counts.
    """
    wide = wide_table(tables, columns=SOURCE_COLUMNS)
    kept = len(["playNullifiedByPenalty", *FEATURES, LABEL])
    frames = tables["tracking"].groupBy("gameId", "playId", "nflId", "source_file").agg(F.count(F.lit(1)).alias("_frames"))
    path = fresh_path(frames.sparkSession, "frame_counts")
    frames.write.parquet(path)
    frames = frames.sparkSession.read.schema(frames.schema).parquet(path)
    counted = wide_table({**tables, "tracking": frames}, columns=["_frames", "playNullifiedByPenalty"])
    n = F.coalesce("_frames", F.lit(1))
    counts = counted.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("labelled"),
        F.coalesce(F.sum(F.when(F.col("playNullifiedByPenalty") != "Y", n)), F.lit(0)).alias("valid"),
    )
    early = counts.selectExpr(
        f"""stack(4, 1, 'labelled', labelled, {len(wide.columns)}, 2, 'first_drop', labelled, {kept},
            3, 'penalty', valid, {kept}, 4, 'typed', valid, {kept - 1}) AS (stage_no, stage, rows, columns)"""
    )
    last = whole.agg(F.count(F.lit(1)).alias("rows")).selectExpr(
        "5 AS stage_no", "'complete' AS stage", "rows", f"{kept - 1} AS columns"
    )
    return early.unionByName(last)


def clean_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts after each of the five cleaning stages."""
    return stage_counts(load_tables(spark, data_dir), clean_feature_rows(spark, data_dir, keys=[]))


def clean_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the feature table, write it as headed CSV (overwriting) and return it
    as written (read back with its declared schema).

    Beside it, under ``<out_path>_stages``, lie the rows and columns after each
    cleaning stage, as an audit of where rows are lost.
    """
    path = out_path or fresh_path(spark, "clean_feature_table")
    write_csv(clean_feature_rows(spark, data_dir, keys=[]), path)
    table = spark.read.schema(FEATURE_TABLE_SCHEMA).option("header", True).csv(path)
    write_csv(stage_counts(load_tables(spark, data_dir), table), f"{path}_stages")
    return table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minority and majority label of the clean table, counts and gap."""
    return class_balance_of(clean_feature_rows(spark, data_dir, keys=[]), LABEL)


def variance_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of each of the 17 clean features."""
    return variance_profile(clean_feature_rows(spark, data_dir, keys=[]), FEATURES)


def drop_low_variance(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Which clean columns to keep: variance above ``threshold``, label exempt."""
    rows = clean_feature_rows(spark, data_dir, keys=[])
    return low_variance_report(rows, [*FEATURES, LABEL], threshold, exempt=[LABEL])


def rank_features_by_variance(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top and bottom ``k`` features by sample variance (descending, ties to
    name, NULL last), with their rank in the full order."""
    profile = variance_profile(clean_feature_rows(spark, data_dir, keys=[]), FEATURES)
    w = Window.orderBy(F.desc_nulls_last("variance"), F.asc("column"))
    n = len(FEATURES)
    ranked = profile.withColumn("rank", F.row_number().over(w).cast("int"))
    position = F.when(F.col("rank") <= k, "top").when(F.col("rank") > n - k, "bottom")
    out = ranked.withColumn("position", position).where(F.col("position").isNotNull())
    return out.select("position", "rank", "column", "variance")


def split_rows(rows: DataFrame, seed: int = 37, train_percent: int = 80) -> DataFrame:
    """Add ``split`` ('train'/'test') by the hash of (gameId, playId), so all
    frames of a play fall on one side whatever the partitioning."""
    return rows.withColumn("split", keyed_split_column(["gameId", "playId"], seed, train_percent))


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean feature row's keys, label and side of the 80/20 split."""
    split = split_rows(clean_feature_rows(spark, data_dir))
    return split.select(*KEYS, LABEL, "split")


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each feature on train rows."""
    train = split_rows(clean_feature_rows(spark, data_dir)).where(F.col("split") == "train")
    return mean_stddev_profile(train, FEATURES)


def resample_with_replacement(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw the extra minority rows by Poisson sampling with replacement at
    the rate that evens out the classes; reports the draw's size."""
    rows = clean_feature_rows(spark, data_dir, keys=[])
    balance = class_balance_of(rows, LABEL).first()
    n = balance["minority_count"]
    fraction = balance["gap"] / n
    minority = rows.where(F.col(LABEL) == balance["minority_label"])
    drawn = sample_with_replacement(minority, fraction, seed)
    return drawn.agg(F.count(F.lit(1)).alias("sampled_rows")).select(
        F.lit(n).cast("bigint").alias("input_rows"),
        F.lit(float(fraction)).alias("fraction"),
        "sampled_rows",
    )


CLEAN_ROWS_CTE = """
t AS (
  SELECT *, CAST(regexp_extract(source_file, '(\\d+)\\D*$', 1) AS BIGINT) AS week FROM tracking
), tg AS (
  SELECT t.gameId, t.playId, t.nflId, t.frameId, t.playDirection, t.dis, t.o, t.dir
  FROM t LEFT JOIN games g ON t.gameId = g.gameId AND t.week = g.week
), w AS (
  SELECT tg.gameId, tg.playId, tg.nflId, tg.frameId,
         CASE WHEN tg.playDirection = 'left' THEN 0 ELSE 1 END AS playDirection,
         tg.dis, TRY_CAST(trim(tg.o) AS FLOAT) AS o, TRY_CAST(trim(tg.dir) AS FLOAT) AS dir,
         p.quarter, p.down, p.yardsToGo, p.yardlineNumber, p.preSnapHomeScore, p.preSnapVisitorScore,
         TRY_CAST(trim(p.passLength) AS FLOAT) AS passLength, p.absoluteYardlineNumber,
         TRY_CAST(trim(p.defendersInTheBox) AS FLOAT) AS defendersInTheBox,
         p.preSnapHomeTeamWinProbability, p.preSnapVisitorTeamWinProbability,
         k.assist, k.forcedFumble,
         CASE WHEN k.tackle = 1 THEN 1 WHEN k.pff_missedTackle = 1 THEN 0 END AS Class
  FROM tg JOIN plays p ON tg.gameId = p.gameId AND tg.playId = p.playId
  JOIN tackles k ON tg.gameId = k.gameId AND tg.playId = k.playId AND tg.nflId = k.nflId
  WHERE p.playNullifiedByPenalty <> 'Y'
), clean AS (
  SELECT * FROM w
  WHERE playDirection IS NOT NULL AND dis IS NOT NULL AND NOT isnan(dis)
    AND o IS NOT NULL AND NOT isnan(o) AND dir IS NOT NULL AND NOT isnan(dir)
    AND quarter IS NOT NULL AND down IS NOT NULL AND yardsToGo IS NOT NULL AND yardlineNumber IS NOT NULL
    AND preSnapHomeScore IS NOT NULL AND preSnapVisitorScore IS NOT NULL
    AND passLength IS NOT NULL AND NOT isnan(passLength) AND absoluteYardlineNumber IS NOT NULL
    AND defendersInTheBox IS NOT NULL AND NOT isnan(defendersInTheBox)
    AND preSnapHomeTeamWinProbability IS NOT NULL AND NOT isnan(preSnapHomeTeamWinProbability)
    AND preSnapVisitorTeamWinProbability IS NOT NULL AND NOT isnan(preSnapVisitorTeamWinProbability)
    AND assist IS NOT NULL AND forcedFumble IS NOT NULL AND Class IS NOT NULL
)"""

CLEAN_FEATURE_TABLE_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT playDirection, dis, o, dir, quarter, down, yardsToGo, yardlineNumber, preSnapHomeScore,
       preSnapVisitorScore, passLength, absoluteYardlineNumber, defendersInTheBox,
       preSnapHomeTeamWinProbability, preSnapVisitorTeamWinProbability, assist, forcedFumble, Class
FROM clean
"""

KEYED_TRAIN_TEST_SPLIT_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT gameId, playId, nflId, frameId, Class,
       CASE WHEN CAST(concat('0x', substr(md5(concat('37:', gameId, ':', playId)), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM clean
"""

CLASS_BALANCE_SQL = f"""
WITH {CLEAN_ROWS_CTE}, c AS (SELECT Class, COUNT(*) AS n FROM clean GROUP BY Class)
SELECT (SELECT Class FROM c ORDER BY n, Class LIMIT 1) AS minority_label,
       (SELECT n FROM c ORDER BY n, Class LIMIT 1) AS minority_count,
       (SELECT Class FROM c ORDER BY n DESC, Class DESC LIMIT 1) AS majority_label,
       (SELECT n FROM c ORDER BY n DESC, Class DESC LIMIT 1) AS majority_count,
       (SELECT MAX(n) - MIN(n) FROM c) AS gap
"""

VARIANCE_PROFILE_SQL = f"""
WITH {CLEAN_ROWS_CTE}
UNPIVOT (
  SELECT {", ".join(f"var_samp({c})::DOUBLE AS {c}" for c in FEATURES)} FROM clean
) ON COLUMNS(*) INTO NAME "column" VALUE variance
"""

FEATURE_SCALING_STATS_SQL = f"""
WITH {CLEAN_ROWS_CTE}, tr AS (
  SELECT * FROM clean
  WHERE CAST(concat('0x', substr(md5(concat('37:', gameId, ':', playId)), 1, 8)) AS BIGINT) % 100 < 80
)
{" UNION ALL ".join(f"SELECT '{c}' AS \"column\", avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS stddev FROM tr" for c in FEATURES)}
"""

_STAGE_COUNTS_SQL_TEMPLATE = """
WITH t AS (
  SELECT *, CAST(regexp_extract(source_file, '(\\d+)\\D*$', 1) AS BIGINT) AS week FROM tracking
), tg AS (
  SELECT COALESCE(t.gameId, g.gameId) AS gameId, COALESCE(t.week, g.week) AS week, t.playId, t.nflId,
         t.playDirection, t.dis, t.o, t.dir
  FROM t FULL OUTER JOIN games g ON t.gameId = g.gameId AND t.week = g.week
), tgp AS (
  SELECT COALESCE(tg.gameId, p.gameId) AS gameId, COALESCE(tg.playId, p.playId) AS playId, tg.nflId,
         tg.playDirection, tg.dis, tg.o, tg.dir, p.quarter, p.down, p.yardsToGo, p.yardlineNumber,
         p.preSnapHomeScore, p.preSnapVisitorScore, p.passLength, p.absoluteYardlineNumber,
         p.defendersInTheBox, p.preSnapHomeTeamWinProbability, p.preSnapVisitorTeamWinProbability,
         p.playNullifiedByPenalty
  FROM tg FULL OUTER JOIN plays p ON tg.gameId = p.gameId AND tg.playId = p.playId
), pt AS (
  SELECT COALESCE(pl.nflId, tk.nflId) AS nflId, tk.gameId, tk.playId, tk.assist, tk.forcedFumble,
         CASE WHEN tk.tackle = 1 THEN 1 WHEN tk.pff_missedTackle = 1 THEN 0 END AS Class
  FROM players pl FULL OUTER JOIN tackles tk ON pl.nflId = tk.nflId
), w AS (
  SELECT CASE WHEN tgp.playDirection = 'left' THEN 0 ELSE 1 END AS playDirection, tgp.dis,
         TRY_CAST(trim(tgp.o) AS FLOAT) AS o, TRY_CAST(trim(tgp.dir) AS FLOAT) AS dir,
         tgp.quarter, tgp.down, tgp.yardsToGo, tgp.yardlineNumber, tgp.preSnapHomeScore, tgp.preSnapVisitorScore,
         TRY_CAST(trim(tgp.passLength) AS FLOAT) AS passLength, tgp.absoluteYardlineNumber,
         TRY_CAST(trim(tgp.defendersInTheBox) AS FLOAT) AS defendersInTheBox,
         tgp.preSnapHomeTeamWinProbability, tgp.preSnapVisitorTeamWinProbability, pt.assist, pt.forcedFumble,
         pt.Class, tgp.playNullifiedByPenalty
  FROM tgp FULL OUTER JOIN pt ON tgp.gameId = pt.gameId AND tgp.nflId = pt.nflId AND tgp.playId = pt.playId
), r AS (
  SELECT COUNT(*) AS r1,
         SUM(CASE WHEN playNullifiedByPenalty <> 'Y' THEN 1 ELSE 0 END) AS r3,
         SUM(CASE WHEN playNullifiedByPenalty <> 'Y' AND COMPLETE THEN 1 ELSE 0 END) AS r5
  FROM w
)
SELECT 1 AS stage_no, 'labelled' AS stage, r1 AS rows, COLS1 AS columns FROM r
UNION ALL SELECT 2, 'first_drop', r1, COLS2 FROM r
UNION ALL SELECT 3, 'penalty', r3, COLS2 FROM r
UNION ALL SELECT 4, 'typed', r3, COLS4 FROM r
UNION ALL SELECT 5, 'complete', r5, 18 FROM r
"""


def _complete_sql() -> str:
    floats = {"dis", "o", "dir", "passLength", "defendersInTheBox",
              "preSnapHomeTeamWinProbability", "preSnapVisitorTeamWinProbability"}
    parts = [f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in floats else "") for c in [*FEATURES, LABEL]]
    return "(" + " AND ".join(parts) + ")"


# Stage column counts of this library's wide table: 67 labelled columns,
# 33 after the first drop, 18 after the second.
CLEAN_STAGE_COUNTS_SQL = (
    _STAGE_COUNTS_SQL_TEMPLATE.replace("COMPLETE", _complete_sql())
    .replace("COLS1", "24").replace("COLS2", "19").replace("COLS4", "18")
)

DROP_LOW_VARIANCE_SQL = f"""
WITH {CLEAN_ROWS_CTE}, v AS (
  UNPIVOT (
    SELECT {", ".join(f"var_samp({c})::DOUBLE AS {c}" for c in [*FEATURES, LABEL])} FROM clean
  ) ON COLUMNS(*) INTO NAME "column" VALUE variance
)
SELECT "column", variance, ("column" = 'Class' OR COALESCE(variance > 0, false)) AS kept FROM v
"""

RANK_FEATURES_BY_VARIANCE_SQL = f"""
WITH {CLEAN_ROWS_CTE}, v AS (
  UNPIVOT (
    SELECT {", ".join(f"var_samp({c})::DOUBLE AS {c}" for c in FEATURES)} FROM clean
  ) ON COLUMNS(*) INTO NAME "column" VALUE variance
), r AS (
  SELECT "column", variance, CAST(ROW_NUMBER() OVER (ORDER BY variance DESC NULLS LAST, "column") AS INT) AS rank FROM v
)
SELECT CASE WHEN rank <= 3 THEN 'top' ELSE 'bottom' END AS position, rank, "column", variance
FROM r WHERE rank <= 3 OR rank > 14
"""

"""Jobs over the side tables: loading, lenient parsing, label derivation,
roster conversions and column profiles of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions import age_in_year, clock_to_units, derive_class, height_to_cm, parse_number, weight_to_kg
from huddle.operators.relational import exclude_value, filter_any, full_join
from huddle.operators.cleaning import knn_impute
from huddle.operators.summaries import null_profile
from huddle.sources import read_table
from huddle.sources.schemas import MISSING_MARKER, NUMERIC_TEXT, SCHEMAS, SIDE_TABLES


def read_side_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Games, plays, players and tackles by name, declared schemas, with the
    missing-value marker in numeric text columns read as NULL."""
    tables = {}
    for name in SIDE_TABLES:
        df = read_table(spark, data_dir, name)
        marked = NUMERIC_TEXT.get(name, ())
        if marked:
            df = df.withColumns({c: F.when(F.col(c) != MISSING_MARKER, F.col(c)) for c in marked})
        tables[name] = df
    return tables


def load_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of each side table as loaded."""
    tables = read_side_tables(spark, data_dir)
    sizes = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = sizes[0]
    for s in sizes[1:]:
        out = out.unionByName(s)
    return out


def derive_tackle_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tackle row with its two flags turned into one label."""
    tackles = read_table(spark, data_dir, "tackles")
    return tackles.select("gameId", "playId", "nflId", "assist", "forcedFumble", derive_class().alias("Class"))


def filter_any_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tackle rows where either flag is not 1; unknown comparisons are false."""
    tackles = read_table(spark, data_dir, "tackles")
    return filter_any(tackles, [F.col("tackle") != 1, F.col("pff_missedTackle") != 1])


def penalty_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays not nullified by a penalty; a NULL flag is removed too."""
    plays = read_table(spark, data_dir, "plays").select("gameId", "playId", "playNullifiedByPenalty")
    return exclude_value(plays, "playNullifiedByPenalty", "Y")


def parse_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass length and box count parsed from text to float, never failing."""
    plays = read_table(spark, data_dir, "plays")
    return plays.select(
        "gameId",
        "playId",
        parse_number("passLength", "float").alias("passLength"),
        parse_number("defendersInTheBox", "float").alias("defendersInTheBox"),
    )


def game_clock_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game clock text ``a:b`` as ``a * 60 + b``."""
    plays = read_table(spark, data_dir, "plays")
    return plays.select("gameId", "playId", clock_to_units("gameClock").alias("clock_units"))


def player_physical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's height, weight and age in metric units and years."""
    players = read_table(spark, data_dir, "players")
    return players.select(
        "nflId",
        "displayName",
        "position",
        height_to_cm("height").alias("height_cm"),
        weight_to_kg("weight").alias("weight_kg"),
        age_in_year("birthDate").alias("age"),
    )


def players_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster full-joined to tackle outcomes on nflId."""
    tackles = read_table(spark, data_dir, "tackles")
    players = read_table(spark, data_dir, "players").select("nflId", "displayName", "position")
    joined = full_join(tackles, players, ["nflId"])
    return joined.select(
        "nflId", "displayName", "position", "gameId", "playId", "tackle", "assist", "forcedFumble", "pff_missedTackle"
    )


def plays_null_profile(plays: DataFrame) -> DataFrame:
    """Missing values per plays column, the marker text counting as missing."""
    markers = {c: MISSING_MARKER for c in NUMERIC_TEXT["plays"]}
    return null_profile(plays, plays.columns, markers)


def null_profile_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the plays table."""
    return plays_null_profile(read_table(spark, data_dir, "plays"))


def drop_sparse_columns(spark: SparkSession, data_dir: str, max_null_fraction: float = 0.6) -> DataFrame:
    """Which plays columns to keep: those at most ``max_null_fraction`` missing."""
    profile = plays_null_profile(read_table(spark, data_dir, "plays"))
    return profile.select(
        "column",
        "null_fraction",
        F.coalesce(F.col("null_fraction") <= F.lit(max_null_fraction), F.lit(True)).alias("kept"),
    )


def _plays_columns() -> list[str]:
    return [f.name for f in SCHEMAS["plays"].fields]


def _null_profile_sql() -> str:
    parts = []
    for c in _plays_columns():
        cond = f"{c} IS NULL" + (f" OR {c} = 'NA'" if c in NUMERIC_TEXT["plays"] else "")
        parts.append(
            f"SELECT '{c}' AS \"column\", CAST(SUM(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT) AS nulls, "
            f"COUNT(*) AS rows FROM plays"
        )
    body = "\nUNION ALL\n".join(parts)
    return f'WITH p AS (\n{body}\n)\nSELECT "column", nulls, rows, nulls / rows AS null_fraction FROM p'


NULL_PROFILE_SQL = _null_profile_sql()

DROP_SPARSE_COLUMNS_SQL = f"""
WITH n AS ({NULL_PROFILE_SQL})
SELECT "column", null_fraction, null_fraction <= 0.6 AS kept FROM n
"""

LOAD_SIDE_TABLES_SQL = """
SELECT 'games' AS "table", COUNT(*) AS rows, 9 AS columns FROM games
UNION ALL SELECT 'plays', COUNT(*), 35 FROM plays
UNION ALL SELECT 'players', COUNT(*), 7 FROM players
UNION ALL SELECT 'tackles', COUNT(*), 7 FROM tackles
"""

DERIVE_TACKLE_LABEL_SQL = """
SELECT gameId, playId, nflId, assist, forcedFumble,
       CASE WHEN tackle = 1 THEN 1 WHEN pff_missedTackle = 1 THEN 0 END AS Class
FROM tackles
"""

FILTER_ANY_OUTCOME_SQL = "SELECT * FROM tackles WHERE tackle <> 1 OR pff_missedTackle <> 1"

PENALTY_FILTER_SQL = """
SELECT gameId, playId, playNullifiedByPenalty FROM plays WHERE playNullifiedByPenalty <> 'Y'
"""

PARSE_NUMERIC_TEXT_SQL = """
SELECT gameId, playId, TRY_CAST(trim(passLength) AS FLOAT) AS passLength,
       TRY_CAST(trim(defendersInTheBox) AS FLOAT) AS defendersInTheBox
FROM plays
"""

GAME_CLOCK_SECONDS_SQL = """
SELECT gameId, playId,
       CASE WHEN regexp_full_match(gameClock, '(\\d+):(\\d+)')
            THEN CAST(split_part(gameClock, ':', 1) AS INT) * 60 + CAST(split_part(gameClock, ':', 2) AS INT) END AS clock_units
FROM plays
"""

PLAYER_PHYSICAL_PROFILE_SQL = """
SELECT nflId, displayName, position,
       CASE WHEN regexp_full_match(height, '(\\d+)-(\\d+)')
            THEN CAST(split_part(height, '-', 1) AS INT) * 30.48::DOUBLE + CAST(split_part(height, '-', 2) AS INT) * 2.54::DOUBLE END AS height_cm,
       CASE WHEN weight <> 0 THEN weight * 0.453592::DOUBLE END AS weight_kg,
       CASE WHEN regexp_full_match(birthDate, '\\d{4}-\\d{2}-\\d{2}') AND TRY_CAST(birthDate AS DATE) IS NOT NULL
            THEN 2024 - CAST(substr(birthDate, 1, 4) AS INT) END AS age
FROM players
"""

PLAYERS_WITH_OUTCOMES_SQL = """
SELECT COALESCE(p.nflId, t.nflId) AS nflId, p.displayName, p.position, t.gameId, t.playId,
       t.tackle, t.assist, t.forcedFumble, t.pff_missedTackle
FROM players p FULL OUTER JOIN tackles t ON p.nflId = t.nflId
"""


# Columns that measure how alike two plays are, and the two that get filled.
KNN_DISTANCE_COLUMNS = [
    "quarter", "down", "yardsToGo", "yardlineNumber", "absoluteYardlineNumber",
    "preSnapHomeScore", "preSnapVisitorScore", "passLength", "defendersInTheBox",
]
KNN_FILL_COLUMNS = ["passLength", "defendersInTheBox"]


def knn_impute_plays(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fill missing pass length and box count of each play from the ``k``
    most similar complete plays of the same game (see
    :func:`huddle.operators.cleaning.knn_impute`)."""
    plays = read_table(spark, data_dir, "plays").select(
        "gameId", "playId",
        *[c for c in KNN_DISTANCE_COLUMNS if c not in KNN_FILL_COLUMNS],
        *[parse_number(c, "double").alias(c) for c in KNN_FILL_COLUMNS],
    ).distinct()
    filled = knn_impute(
        plays,
        block="gameId",
        row_id="playId",
        dist_cols=KNN_DISTANCE_COLUMNS,
        fill_cols=KNN_FILL_COLUMNS,
        k=k,
    )
    return filled.select("gameId", "playId", *KNN_FILL_COLUMNS)

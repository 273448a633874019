"""The labelled wide table: tracking joined to games, plays, players and
tackle outcomes, each row labelled made (1), missed (0) or unknown (NULL).

The table is the result of three full outer joins with keys coalesced:

1. tracking (week from its delivery file) with games on (gameId, week);
2. the result with plays on (gameId, playId);
3. the result with players-and-outcomes on (gameId, nflId, playId), where
   players-and-outcomes is tackles full-joined to the roster on nflId.

Repeated input rows are kept and multiply, as SQL joins do.  Only tracking
rows can carry a play and a player, so the same rows come from four parts:

A. every tracking row, left-joined to games, plays and players-and-outcomes;
B. games whose (gameId, week) no tracking row has;
C. plays whose (gameId, playId) no tracking row has;
D. players-and-outcomes rows whose (gameId, nflId, playId) no tracking row has.

Part A never shuffles tracking for a side that is proven small (broadcast
after one size check of all sides), and shuffles it once for a single large side.  With two or more large sides, all sides are
joined to tracking's distinct keys first, of which a player has one for all frames
of a play, and tracking is shuffled once to meet the result.  B to D each need a
scan of the key columns of tracking, and later filters on the label or on tracking columns let the
optimizer drop the parts that cannot pass them.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.relational import (
    BROADCAST_MAX_BYTES,
    derive_label,
    full_join,
    pad_columns,
    small_tables,
    union_all,
    unmatched_rows,
)
from huddle.session import fresh_path
from huddle.sources import load_tables, tracking_with_week, write_parquet

GAME_KEYS = ["gameId", "week"]
PLAY_KEYS = ["gameId", "playId"]
OUTCOME_KEYS = ["gameId", "nflId", "playId"]

# Suffix for roster columns whose names tracking already uses (displayName).
PLAYER_SUFFIX = "_player"


def tracking_fact(tracking: DataFrame) -> DataFrame:
    """Tracking rows tagged with the week of their delivery file."""
    return tracking_with_week(tracking).drop("source_file")


def players_and_outcomes(players: DataFrame, tackles: DataFrame, players_small: bool | None = None) -> DataFrame:
    """Tackle outcomes full-joined to the roster on nflId.

    Players without an outcome and outcomes of unknown players both stay.
    The roster is the small side and is broadcast after a size check.
    """
    return full_join(tackles, players, ["nflId"], right_small=players_small)


# Columns each input must keep for the joins and the label.
_JOIN_COLUMNS = {
    "tracking": {"gameId", "playId", "nflId", "source_file"},
    "games": {"gameId", "week"},
    "plays": {"gameId", "playId"},
    "players": {"nflId"},
    "tackles": {"gameId", "playId", "nflId", "tackle", "pff_missedTackle"},
}


def _narrow(tables: dict[str, DataFrame], columns: Sequence[str] | None) -> dict[str, DataFrame]:
    if columns is None:
        return tables
    wanted = set(columns)
    return {
        name: df.select([c for c in df.columns if c in wanted or c in _JOIN_COLUMNS[name]])
        for name, df in tables.items()
    }


def join_by_keys(fact: DataFrame, sides: Sequence[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Left-join several large sides (table, key columns) with one shuffle of ``fact``.

    Keys of ``fact`` may be NULL; such rows stay, without a match on that key.
    """
    keys = list(dict.fromkeys(key for _, on in sides for key in on))
    found = fact.select(*keys).distinct()
    for side, on in sides:
        found = found.join(side, on, "left")
    found = found.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = reduce(operator.and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return fact.join(found, same).drop(*[f"_{key}" for key in keys])


def wide_table(
    tables: dict[str, DataFrame],
    label: bool = True,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build the wide table from the five input tables (see module doc).

    With ``label`` the two outcome flags become ``Class`` and are dropped.
    ``columns`` limits the carried non-key columns to those named (the rows
    are the same), which keeps plans small for jobs that need a few columns.
    """
    tables = _narrow(tables, columns)
    fact = tracking_fact(tables["tracking"])
    games, plays = tables["games"], tables["plays"]
    small = small_tables(
        {"games": games, "plays": plays, "players": tables["players"], "tackles": tables["tackles"]},
        max_broadcast_bytes,
    )
    outcomes = players_and_outcomes(tables["players"], tables["tackles"], small["players"])
    outcomes = outcomes.withColumnsRenamed(
        {c: f"{c}{PLAYER_SUFFIX}" for c in outcomes.columns if c not in OUTCOME_KEYS and c in fact.columns}
    )
    # |outcomes| <= |tackles| + |players| because nflId is unique in players.
    small["outcomes"] = small["players"] and small["tackles"]

    sides = {"games": (games, GAME_KEYS), "plays": (plays, PLAY_KEYS), "outcomes": (outcomes, OUTCOME_KEYS)}
    if sum(not small[name] for name in sides) > 1:
        tracked = join_by_keys(fact, list(sides.values()))
    else:
        tracked = fact
        # A large side comes first, so that only tracking's own columns are shuffled, and is hashed, so
        # that frames are not sorted.
        for name in sorted(sides, key=small.get):
            side, on = sides[name]
            tracked = tracked.join(F.broadcast(side) if small[name] else side.hint("shuffle_hash"), on, "left")
    # Each part reads only its own key columns of tracking, so map-side
    # aggregation collapses them to at most one row per side key and task.
    parts = [
        tracked,
        pad_columns(unmatched_rows(games, GAME_KEYS, fact, small["games"]), tracked),
        pad_columns(unmatched_rows(plays, PLAY_KEYS, fact, small["plays"]), tracked),
        pad_columns(unmatched_rows(outcomes, OUTCOME_KEYS, fact, small["outcomes"]), tracked),
    ]
    wide = union_all(parts)
    return derive_label(wide) if label else wide


def tracked_outcomes(
    tables: dict[str, DataFrame],
    columns: Sequence[str],
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """The wide-table rows that hold a frame, its play and a labelled outcome.

    They are the rows that :func:`wide_table` gives after such a filter, repeats
    included, without roster columns.  Small sides are broadcast, so tracking is
    not shuffled.  Otherwise outcomes and plays are joined first and tracking
    is shuffled once, on its player and play; a game listed several times for the
    week of a row's file then repeats that row by a count instead of by a join.
    """
    tables = _narrow(tables, columns)
    fact = tracking_fact(tables["tracking"])
    games, plays = tables["games"].select(*GAME_KEYS), tables["plays"]
    outcomes = derive_label(tables["tackles"]).where(F.col("Class").isNotNull())
    small = small_tables({"games": games, "plays": plays, "outcomes": outcomes}, max_broadcast_bytes)
    if all(small.values()):
        return (
            fact.join(F.broadcast(games), GAME_KEYS, "left")
            .join(F.broadcast(plays), PLAY_KEYS)
            .join(F.broadcast(outcomes), OUTCOME_KEYS)
        )
    listed = (
        games.dropna().groupBy(*GAME_KEYS).agg(F.count(F.lit(1)).cast("int").alias("n"))
        .groupBy("gameId").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("_listed"))
    )
    sides = outcomes.join(plays, PLAY_KEYS).join(listed, "gameId", "left")
    copies = F.coalesce(F.try_element_at("_listed", F.col("week")), F.lit(1))
    rows = fact.join(sides, OUTCOME_KEYS)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy", "_listed")


def labelled_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide-table row with its keys, week, frame, club and label."""
    wide = wide_table(load_tables(spark, data_dir), columns=["frameId", "club"])
    return wide.select("gameId", "playId", "nflId", "week", "frameId", "club", "Class")


def write_wide_table_parquet(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Snapshot the labelled wide table as Parquet partitioned by week.

    Returns rows per week, read back from the written files; NULL is a week.
    """
    path = out_path or fresh_path(spark, "wide_table")
    write_parquet(wide_table(load_tables(spark, data_dir)), path, partition_by=["week"])
    snapshot = spark.read.parquet(path)
    return snapshot.groupBy("week").agg(F.count(F.lit(1)).alias("rows"))


# Rows per week of the labelled wide table, as DuckDB SQL over the raw tables.
WIDE_TABLE_ROWS_PER_WEEK_SQL = """
WITH t AS (
  SELECT *, CAST(regexp_extract(source_file, '(\\d+)\\D*$', 1) AS BIGINT) AS week FROM tracking
), tg AS (
  SELECT COALESCE(t.gameId, g.gameId) AS gameId, COALESCE(t.week, g.week) AS week,
         t.playId, t.nflId
  FROM t FULL OUTER JOIN games g ON t.gameId = g.gameId AND t.week = g.week
), tgp AS (
  SELECT COALESCE(tg.gameId, p.gameId) AS gameId, COALESCE(tg.playId, p.playId) AS playId,
         tg.week, tg.nflId
  FROM tg FULL OUTER JOIN plays p ON tg.gameId = p.gameId AND tg.playId = p.playId
), pt AS (
  SELECT COALESCE(pl.nflId, tk.nflId) AS nflId, tk.gameId, tk.playId
  FROM players pl FULL OUTER JOIN tackles tk ON pl.nflId = tk.nflId
)
SELECT tgp.week AS week, COUNT(*) AS rows
FROM tgp FULL OUTER JOIN pt
  ON tgp.gameId = pt.gameId AND tgp.nflId = pt.nflId AND tgp.playId = pt.playId
GROUP BY tgp.week
"""

# Every labelled wide-table row's keys, week, frame, club and label.
LABELLED_WIDE_TABLE_SQL = """
WITH t AS (
  SELECT *, CAST(regexp_extract(source_file, '(\\d+)\\D*$', 1) AS BIGINT) AS week FROM tracking
), tg AS (
  SELECT COALESCE(t.gameId, g.gameId) AS gameId, COALESCE(t.week, g.week) AS week,
         t.playId, t.nflId, t.frameId, t.club
  FROM t FULL OUTER JOIN games g ON t.gameId = g.gameId AND t.week = g.week
), tgp AS (
  SELECT COALESCE(tg.gameId, p.gameId) AS gameId, COALESCE(tg.playId, p.playId) AS playId,
         tg.week, tg.nflId, tg.frameId, tg.club
  FROM tg FULL OUTER JOIN plays p ON tg.gameId = p.gameId AND tg.playId = p.playId
), pt AS (
  SELECT COALESCE(pl.nflId, tk.nflId) AS nflId, tk.gameId, tk.playId,
         CASE WHEN tk.tackle = 1 THEN 1 WHEN tk.pff_missedTackle = 1 THEN 0 END AS Class
  FROM players pl FULL OUTER JOIN tackles tk ON pl.nflId = tk.nflId
)
SELECT COALESCE(tgp.gameId, pt.gameId) AS gameId, COALESCE(tgp.playId, pt.playId) AS playId,
       COALESCE(tgp.nflId, pt.nflId) AS nflId, tgp.week, tgp.frameId, tgp.club, pt.Class
FROM tgp FULL OUTER JOIN pt
  ON tgp.gameId = pt.gameId AND tgp.nflId = pt.nflId AND tgp.playId = pt.playId
"""

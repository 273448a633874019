"""A consistent season from the tables as delivered.

Every row gets one status, the first that applies:

* ``repeated``: equal in all columns to another row, which is kept;
* ``unknown_game``, ``unknown_play``, ``unknown_player``: its game, play or player is
  in no table;
* ``untracked_player``: an outcome of a player without frames on that play;
* ``accepted``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.relational import checked_broadcast, is_small, spread
from huddle.session import fresh_path
from huddle.sources import SCHEMAS, load_tables, table_path, write_parquet

GAME, PLAY, PLAYER, PLAYED = ["gameId"], ["gameId", "playId"], ["nflId"], ["gameId", "playId", "nflId"]
#: What each table's rows must be found in: status of a row that is not, table, key.
LOOKUPS = {
    "games": [],
    "players": [],
    "plays": [("unknown_game", "games", GAME)],
    "tracking": [("unknown_game", "games", GAME), ("unknown_play", "plays", PLAY), ("unknown_player", "players", PLAYER)],
    "tackles": [
        ("unknown_game", "games", GAME),
        ("unknown_play", "plays", PLAY),
        ("unknown_player", "players", PLAYER),
        ("untracked_player", "tracking", PLAYED),
    ],
}


def mark_found(rows: DataFrame, table: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add ``flag``: true where the row's key is in ``table``, else NULL."""
    present = table.select(*keys)
    if is_small(rows):  # few rows ask, so only their keys need a place in memory
        present = present.join(F.broadcast(rows.select(*keys).distinct()), keys, "left_semi")
    known, _ = checked_broadcast(present.distinct())
    return rows.join(known.withColumn(flag, F.lit(True)), keys, "left")


def with_status(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The distinct rows of a table with their ``status`` and number of ``copies``."""
    columns = tables[name].columns
    rows = spread(tables[name], [c for c in PLAY if c in columns] or PLAYER).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    status: Column = F.lit("accepted")
    for missing, other, keys in reversed(LOOKUPS[name]):
        rows = mark_found(rows, tables[other], keys, f"_{missing}")
        # Tracking has no player for the ball.
        asked = F.col("nflId").isNotNull() if keys == PLAYER else F.lit(True)
        status = F.when(F.col(f"_{missing}").isNull() & asked, missing).otherwise(status)
    return rows.select(*columns, "copies", status.alias("status"))


def publish_clean_season(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the accepted rows as five tables that every job can read, and all others
    apart with their status; returns rows per table and status.

    Under ``out_dir``, ``season`` holds the tables and ``set_aside`` the other rows.
    """
    out, tables, counts = out_dir or fresh_path(spark, "clean_season"), load_tables(spark, data_dir), []
    for name in tables:
        path = fresh_path(spark, f"status_of_{name}")
        write_parquet(with_status(tables, name), path, partition_by=["status"])
        rows = spark.read.parquet(path).select(*tables[name].columns, "copies", F.col("status").cast("string"))
        write_parquet(rows.where("status = 'accepted'").drop("copies", "status"), table_path(f"{out}/season", name))
        repeated = rows.where("copies > 1").withColumns({"status": F.lit("repeated"), "copies": F.explode(F.sequence(F.lit(2), "copies"))})
        write_parquet(rows.where("status <> 'accepted'").union(repeated).drop("copies"), f"{out}/set_aside/{name}.parquet")
        status = F.explode(F.array(F.struct("status", F.lit(1).cast("long").alias("n")), F.struct(F.lit("repeated").alias("status"), (F.col("copies") - 1).alias("n"))))
        found = rows.select(status.alias("x")).groupBy("x.status").agg(F.sum("x.n").alias("rows")).where("rows > 0")
        counts.append(found.select(F.lit(name).alias("table"), "status", "rows"))
    return reduce(DataFrame.unionByName, counts)


def _status_sql(name: str, columns: list[str]) -> str:
    cases = " ".join(
        f"WHEN {'d.nflId IS NOT NULL AND ' if keys == PLAYER else ''}NOT EXISTS "
        f"(SELECT 1 FROM {other} o WHERE {' AND '.join(f'o.{k} = d.{k}' for k in keys)}) THEN '{missing}'"
        for missing, other, keys in LOOKUPS[name]
    )
    status = f"CASE {cases} ELSE 'accepted' END" if cases else "'accepted'"
    listed = ", ".join(f'"{c}"' for c in columns)
    return (
        f"""SELECT '{name}' AS "table", status, CAST(COUNT(*) AS BIGINT) AS rows FROM (SELECT {status} AS status FROM (SELECT DISTINCT {listed} FROM {name}) d) GROUP BY status """
        f"""UNION ALL SELECT '{name}', 'repeated', a - b FROM (SELECT (SELECT COUNT(*) FROM {name}) AS a, (SELECT COUNT(*) FROM (SELECT DISTINCT {listed} FROM {name})) AS b) WHERE a > b"""
    )


PUBLISH_CLEAN_SEASON_SQL = " UNION ALL ".join(_status_sql(name, SCHEMAS[name].names) for name in LOOKUPS)

"""Tackle leaderboards and outcome rates.

Leaderboards rank clubs and players by made and missed tackles on the
labelled wide table.  All four boards come from one grouping-sets aggregate
over one pass of the wide table, so the join tree is built once; display
names are attached after the top three are chosen.

Outcome rates count each tackle outcome once: an outcome is a distinct
(gameId, playId, nflId, Class) of the tackles table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.functions import derive_class, height_to_cm, parse_number, weight_to_kg
from huddle.operators.relational import attach_lookup, checked_broadcast
from huddle.plans.wide import wide_table
from huddle.sources import load_tables, read_table

def leaderboards(wide: DataFrame, players: DataFrame, k: int = 3, by_event: bool = False) -> DataFrame:
    """Top ``k`` clubs and players by made and by missed tackles.

    Counts wide rows (tracking frames) by default; with ``by_event`` counts
    distinct (gameId, playId, nflId) outcomes.  Ties go to the smaller key,
    NULL last; a NULL club or player is a group.
    """
    labelled = wide.where(F.col("Class").isNotNull()).select("club", "nflId", "gameId", "playId", "Class")
    if by_event:
        measure = F.count_distinct(F.struct("gameId", "playId", "nflId"))
    else:
        measure = F.count(F.lit(1))
    grouped = labelled.groupingSets([["club", "Class"], ["nflId", "Class"]], "club", "nflId", "Class").agg(
        measure.alias("count"), F.grouping("club").alias("_no_club")
    )
    board = (
        F.when((F.col("_no_club") == 0) & (F.col("Class") == 1), "club_made")
        .when(F.col("_no_club") == 0, "club_missed")
        .when(F.col("Class") == 1, "player_made")
        .otherwise("player_missed")
    )
    grouped = grouped.withColumn("board", board).withColumn(
        "_key_order", F.when(F.col("_no_club") == 0, F.col("club")).otherwise(F.lit(None))
    )
    w = Window.partitionBy("board").orderBy(
        F.desc("count"), F.asc_nulls_last("_key_order"), F.asc_nulls_last("nflId")
    )
    top = grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    named = attach_lookup(top, players, "nflId", ["displayName"])
    return named.select(
        "board",
        F.col("rank").cast("int").alias("rank"),
        F.when(F.col("_no_club") == 0, F.col("club")).alias("club"),
        F.when(F.col("_no_club") == 1, F.col("nflId")).alias("nflId"),
        F.when(F.col("_no_club") == 1, F.col("displayName")).alias("displayName"),
        F.col("count").cast("bigint").alias("count"),
    )


def tackle_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three clubs and players by made and by missed tackles, counting
    joined tracking rows (frames)."""
    tables = load_tables(spark, data_dir)
    return leaderboards(wide_table(tables, columns=["club"]), tables["players"])


def tackle_leaderboards_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same four boards counting distinct tackle outcomes."""
    tables = load_tables(spark, data_dir)
    return leaderboards(wide_table(tables, columns=["club"]), tables["players"], by_event=True)


def tackle_outcomes(tackles: DataFrame) -> DataFrame:
    """Distinct labelled outcomes (gameId, playId, nflId, Class)."""
    return (
        tackles.select("gameId", "playId", "nflId", derive_class().alias("Class"))
        .where(F.col("Class").isNotNull())
        .distinct()
    )


def _made_missed(df: DataFrame, keys: list[str], rate: bool = True) -> DataFrame:
    made = F.count_if(F.col("Class") == 1)
    missed = F.count_if(F.col("Class") == 0)
    cols = [made.alias("made"), missed.alias("missed")]
    out = df.groupBy(*keys).agg(*cols)
    if rate:
        out = out.withColumn(
            "miss_rate", F.try_divide(F.col("missed"), F.col("made") + F.col("missed")).cast("double")
        )
    return out


def _one_per_key(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One row per key of a table whose rows equal in ``keys`` are copies
    (a hash-aggregated distinct)."""
    return df.select(*keys, *cols).distinct()


def weekly_club_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Made and missed tackles per game week and defending club."""
    outcomes = tackle_outcomes(read_table(spark, data_dir, "tackles"))
    plays = _one_per_key(read_table(spark, data_dir, "plays"), ["gameId", "playId"], ["defensiveTeam"])
    games = _one_per_key(read_table(spark, data_dir, "games"), ["gameId"], ["week"])
    games, _ = checked_broadcast(games)
    joined = outcomes.join(plays, ["gameId", "playId"]).join(games, "gameId")
    out = _made_missed(joined.withColumnRenamed("defensiveTeam", "club"), ["week", "club"], rate=False)
    return out.select("week", "club", "made", "missed")


def player_tackle_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: tackles made and missed, miss rate, height and weight."""
    outcomes = tackle_outcomes(read_table(spark, data_dir, "tackles"))
    players = read_table(spark, data_dir, "players").select(
        "nflId",
        "displayName",
        "position",
        height_to_cm("height").alias("height_cm"),
        weight_to_kg("weight").alias("weight_kg"),
    )
    rates = _made_missed(outcomes, ["nflId"])
    out = attach_lookup(rates, players, "nflId", ["displayName", "position", "height_cm", "weight_kg"])
    return out.select("nflId", "displayName", "position", "height_cm", "weight_kg", "made", "missed", "miss_rate")


def position_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed-tackle rate by roster position (unknown players form NULL)."""
    outcomes = tackle_outcomes(read_table(spark, data_dir, "tackles"))
    with_pos = attach_lookup(outcomes, read_table(spark, data_dir, "players"), "nflId", ["position"])
    return _made_missed(with_pos, ["position"]).select("position", "made", "missed", "miss_rate")


def miss_rate_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed-tackle rate by defenders in the box before the snap."""
    outcomes = tackle_outcomes(read_table(spark, data_dir, "tackles"))
    plays = _one_per_key(read_table(spark, data_dir, "plays"), ["gameId", "playId"], ["defendersInTheBox"])
    plays = plays.select("gameId", "playId", parse_number("defendersInTheBox", "int").alias("defenders_in_box"))
    joined = outcomes.join(plays, ["gameId", "playId"])
    return _made_missed(joined, ["defenders_in_box"]).select("defenders_in_box", "made", "missed", "miss_rate")


def miss_rate_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Made and missed tackles and the miss rate by quarter and down of the
    play, counting each outcome once (plays listed twice count once)."""
    outcomes = tackle_outcomes(read_table(spark, data_dir, "tackles"))
    plays = _one_per_key(read_table(spark, data_dir, "plays"), ["gameId", "playId"], ["quarter", "down"])
    plays, _ = checked_broadcast(plays)
    joined = outcomes.join(plays, ["gameId", "playId"])
    return _made_missed(joined, ["quarter", "down"]).select("quarter", "down", "made", "missed", "miss_rate")


def ball_carrier_elusiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Made and missed tackles against each ball carrier and the share missed,
    counting each outcome once (plays listed twice count once); the carrier's
    name is the one the play records."""
    outcomes = tackle_outcomes(read_table(spark, data_dir, "tackles"))
    plays = _one_per_key(
        read_table(spark, data_dir, "plays"), ["gameId", "playId"], ["ballCarrierId", "ballCarrierDisplayName"]
    )
    plays, _ = checked_broadcast(plays)
    joined = outcomes.join(plays, ["gameId", "playId"])
    made, missed = F.count_if(F.col("Class") == 1), F.count_if(F.col("Class") == 0)
    out = joined.groupBy("ballCarrierId").agg(
        F.min("ballCarrierDisplayName").alias("ballCarrierDisplayName"),
        made.alias("made"),
        missed.alias("missed"),
    )
    rate = F.try_divide(F.col("missed"), F.col("made") + F.col("missed")).cast("double")
    return out.select("ballCarrierId", "ballCarrierDisplayName", "made", "missed", rate.alias("miss_rate"))


def club_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won, lost and tied games and points for and against per club."""
    games = read_table(spark, data_dir, "games").distinct()
    sides = games.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("homeTeamAbbr").alias("club"),
                    F.col("homeFinalScore").alias("pf"),
                    F.col("visitorFinalScore").alias("pa"),
                ),
                F.struct(
                    F.col("visitorTeamAbbr").alias("club"),
                    F.col("visitorFinalScore").alias("pf"),
                    F.col("homeFinalScore").alias("pa"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    return sides.groupBy("club").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pf") > F.col("pa")).alias("wins"),
        F.count_if(F.col("pf") < F.col("pa")).alias("losses"),
        F.count_if(F.col("pf") == F.col("pa")).alias("ties"),
        F.sum("pf").cast("bigint").alias("points_for"),
        F.sum("pa").cast("bigint").alias("points_against"),
    )


def player_max_speed_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` players with the highest recorded speed, with names."""
    tracking = read_table(spark, data_dir, "tracking").where(F.col("nflId").isNotNull())
    speeds = tracking.groupBy("nflId").agg(F.max("s").alias("max_speed"))
    order = [F.desc_nulls_last("max_speed"), F.asc("nflId")]
    top = speeds.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    named = attach_lookup(top, read_table(spark, data_dir, "players"), "nflId", ["displayName"])
    return named.select(F.col("rank").cast("int"), "nflId", "displayName", "max_speed")


# Oracles: DuckDB SQL over the raw tables stating what each query returns.
_OUTCOMES_CTE = """
outcomes AS (
  SELECT DISTINCT gameId, playId, nflId,
         CASE WHEN tackle = 1 THEN 1 WHEN pff_missedTackle = 1 THEN 0 END AS Class
  FROM tackles
  WHERE tackle = 1 OR pff_missedTackle = 1
)"""

WEEKLY_CLUB_OUTCOMES_SQL = f"""
WITH {_OUTCOMES_CTE},
p AS (SELECT DISTINCT gameId, playId, defensiveTeam FROM plays),
g AS (SELECT DISTINCT gameId, week FROM games)
SELECT g.week, p.defensiveTeam AS club,
       CAST(SUM(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS made,
       CAST(SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missed
FROM outcomes o JOIN p USING (gameId, playId) JOIN g USING (gameId)
GROUP BY 1, 2
"""

PLAYER_TACKLE_RATES_SQL = f"""
WITH {_OUTCOMES_CTE},
r AS (
  SELECT nflId, CAST(SUM(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS made,
         CAST(SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missed
  FROM outcomes GROUP BY nflId
)
SELECT r.nflId, p.displayName, p.position,
       CASE WHEN regexp_full_match(p.height, '(\\d+)-(\\d+)')
            THEN CAST(split_part(p.height, '-', 1) AS INT) * 30.48::DOUBLE + CAST(split_part(p.height, '-', 2) AS INT) * 2.54::DOUBLE END AS height_cm,
       CASE WHEN p.weight <> 0 THEN p.weight * 0.453592::DOUBLE END AS weight_kg,
       r.made, r.missed, r.missed / (r.made + r.missed) AS miss_rate
FROM r LEFT JOIN players p USING (nflId)
"""

POSITION_MISS_RATES_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT p.position,
       CAST(SUM(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS made,
       CAST(SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missed,
       SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) / COUNT(*) AS miss_rate
FROM outcomes o LEFT JOIN players p USING (nflId)
GROUP BY p.position
"""

MISS_RATE_BY_BOX_SQL = f"""
WITH {_OUTCOMES_CTE},
p AS (SELECT DISTINCT gameId, playId, TRY_CAST(trim(defendersInTheBox) AS INT) AS defenders_in_box FROM plays)
SELECT defenders_in_box,
       CAST(SUM(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS made,
       CAST(SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missed,
       SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) / COUNT(*) AS miss_rate
FROM outcomes o JOIN p USING (gameId, playId)
GROUP BY 1
"""

CLUB_GAME_RECORDS_SQL = """
WITH g AS (SELECT DISTINCT * FROM games),
s AS (
  SELECT homeTeamAbbr AS club, homeFinalScore AS pf, visitorFinalScore AS pa FROM g
  UNION ALL
  SELECT visitorTeamAbbr, visitorFinalScore, homeFinalScore FROM g
)
SELECT club, COUNT(*) AS games,
       CAST(SUM(CASE WHEN pf > pa THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(SUM(CASE WHEN pf < pa THEN 1 ELSE 0 END) AS BIGINT) AS losses,
       CAST(SUM(CASE WHEN pf = pa THEN 1 ELSE 0 END) AS BIGINT) AS ties,
       CAST(SUM(pf) AS BIGINT) AS points_for, CAST(SUM(pa) AS BIGINT) AS points_against
FROM s GROUP BY club
"""

FASTEST_PLAYERS_SQL = """
WITH m AS (SELECT nflId, MAX(s) AS max_speed FROM tracking WHERE nflId IS NOT NULL GROUP BY nflId),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY max_speed DESC NULLS LAST, nflId) AS INT) AS rank, nflId, max_speed FROM m)
SELECT r.rank, r.nflId, p.displayName, r.max_speed
FROM r LEFT JOIN players p USING (nflId) WHERE r.rank <= 10
"""

_WIDE_CTE = """
t AS (
  SELECT *, CAST(regexp_extract(source_file, '(\\d+)\\D*$', 1) AS BIGINT) AS week FROM tracking
), tg AS (
  SELECT COALESCE(t.gameId, g.gameId) AS gameId, COALESCE(t.week, g.week) AS week,
         t.playId, t.nflId, t.club
  FROM t FULL OUTER JOIN games g ON t.gameId = g.gameId AND t.week = g.week
), tgp AS (
  SELECT COALESCE(tg.gameId, p.gameId) AS gameId, COALESCE(tg.playId, p.playId) AS playId,
         tg.nflId, tg.club
  FROM tg FULL OUTER JOIN plays p ON tg.gameId = p.gameId AND tg.playId = p.playId
), pt AS (
  SELECT COALESCE(pl.nflId, tk.nflId) AS nflId, tk.gameId, tk.playId,
         CASE WHEN tk.tackle = 1 THEN 1 WHEN tk.pff_missedTackle = 1 THEN 0 END AS Class
  FROM players pl FULL OUTER JOIN tackles tk ON pl.nflId = tk.nflId
), w AS (
  SELECT COALESCE(tgp.gameId, pt.gameId) AS gameId, COALESCE(tgp.playId, pt.playId) AS playId,
         COALESCE(tgp.nflId, pt.nflId) AS nflId, tgp.club, pt.Class
  FROM tgp FULL OUTER JOIN pt
    ON tgp.gameId = pt.gameId AND tgp.nflId = pt.nflId AND tgp.playId = pt.playId
)"""

_BOARDS_SQL = """
WITH {wide},
c AS (
  SELECT 'club_made' AS board, club, NULL::BIGINT AS nflId, {measure} AS count FROM w WHERE Class = 1 GROUP BY club
  UNION ALL
  SELECT 'club_missed', club, NULL, {measure} FROM w WHERE Class = 0 GROUP BY club
  UNION ALL
  SELECT 'player_made', NULL, nflId, {measure} FROM w WHERE Class = 1 GROUP BY nflId
  UNION ALL
  SELECT 'player_missed', NULL, nflId, {measure} FROM w WHERE Class = 0 GROUP BY nflId
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY board ORDER BY count DESC, club NULLS LAST, nflId NULLS LAST) AS INT) AS rank FROM c
)
SELECT r.board, r.rank, r.club, r.nflId, p.displayName, CAST(r.count AS BIGINT) AS count
FROM r LEFT JOIN players p ON r.nflId = p.nflId
WHERE r.rank <= 3
"""

TACKLE_LEADERBOARDS_SQL = _BOARDS_SQL.format(wide=_WIDE_CTE, measure="COUNT(*)")
TACKLE_LEADERBOARDS_BY_EVENT_SQL = _BOARDS_SQL.format(
    wide=_WIDE_CTE, measure="COUNT(DISTINCT (gameId, playId, nflId))"
)

MISS_RATE_BY_SITUATION_SQL = f"""
WITH {_OUTCOMES_CTE},
p AS (SELECT DISTINCT gameId, playId, quarter, down FROM plays)
SELECT quarter, down,
       CAST(SUM(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS made,
       CAST(SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missed,
       SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) / COUNT(*) AS miss_rate
FROM outcomes o JOIN p USING (gameId, playId)
GROUP BY quarter, down
"""

BALL_CARRIER_ELUSIVENESS_SQL = f"""
WITH {_OUTCOMES_CTE},
p AS (SELECT DISTINCT gameId, playId, ballCarrierId, ballCarrierDisplayName FROM plays)
SELECT ballCarrierId, MIN(ballCarrierDisplayName) AS ballCarrierDisplayName,
       CAST(SUM(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS made,
       CAST(SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missed,
       SUM(CASE WHEN Class = 0 THEN 1 ELSE 0 END) / COUNT(*) AS miss_rate
FROM outcomes o JOIN p USING (gameId, playId)
GROUP BY ballCarrierId
"""

"""Jobs over the tracking feed: quality audit, de-duplication, ingest, and
per-play and per-player movement summaries.

Tracking is the large table.  These jobs read only the columns they need
(Parquet column pruning), push event filters into the scan, and aggregate in
stages so that each shuffle carries partial aggregates rather than raw
frames.  Where nearly every row is a group of its own, rows are dealt over tasks
by their play first, so that no task holds more groups as the feed grows.  The tables promise that tracking rows equal in (gameId,
playId, nflId, frameId) are copies, so repeats are detected on those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.functions import encode_binary, parse_number, week_from_file
from huddle.operators.relational import attach_lookup, checked_broadcast, spread
from huddle.plans.leaderboards import tackle_outcomes
from huddle.session import fresh_path
from huddle.sources import as_text, read_table, write_parquet
from huddle.sources.schemas import MISSING_MARKER

FRAME_KEYS = ["gameId", "playId", "nflId", "frameId"]
FRAMES_PER_SECOND = 10


def game_weeks(games: DataFrame) -> DataFrame:
    """One (gameId, game_week) per game; repeated game rows count once."""
    return games.select("gameId", F.col("week").alias("game_week")).distinct()


def tracking_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: rows, exact repeats, missing angles, late rows,
    missing clubs and irregular direction text."""
    tracking = read_table(spark, data_dir, "tracking")
    flags = {
        "na": (F.col("nflId").isNotNull() & ((F.col("o") == MISSING_MARKER) | (F.col("dir") == MISSING_MARKER))),
        "null_club": F.col("club").isNull(),
        "irregular": ~F.coalesce(F.col("playDirection").isin("left", "right"), F.lit(False)),
    }
    # Stage 1: one row per distinct frame key within a file, with its copy
    # count.  Copies are identical, so any copy's flags stand for all.
    flagged = tracking.select("source_file", *FRAME_KEYS, *[c.cast("int").alias(name) for name, c in flags.items()])
    per_key = spread(flagged, ["gameId", "playId"]).groupBy("source_file", *FRAME_KEYS).agg(
        F.count(F.lit(1)).alias("n"), *[F.max(name).alias(name) for name in flags]
    )
    weeks, _ = checked_broadcast(game_weeks(read_table(spark, data_dir, "games")))
    per_key = per_key.join(weeks, "gameId", "left").withColumn(
        "late", F.coalesce((week_from_file("source_file") > F.col("game_week")).cast("int"), F.lit(0))
    )
    n = F.col("n")
    return per_key.groupBy("source_file").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.sum(n - 1).cast("bigint").alias("repeated_rows"),
        F.sum(n * F.col("na")).cast("bigint").alias("na_angle_rows"),
        F.sum(n * F.col("late")).cast("bigint").alias("late_rows"),
        F.sum(n * F.col("null_club")).cast("bigint").alias("null_club_rows"),
        F.sum(n * F.col("irregular")).cast("bigint").alias("irregular_direction_rows"),
    )


def weekly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of repeated and late rows per weekly delivery and their change from
    the nearest earlier week, to watch feed quality over a season.

    Rows of files without a week in their name form the NULL week, which has no
    earlier one.
    """
    files = tracking_quality_report(spark, data_dir)
    weeks = files.groupBy(week_from_file("source_file").cast("int").alias("week")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "repeated_rows", "late_rows")]
    )
    rates = weeks.withColumns(
        {"repeat_rate": F.col("repeated_rows") / F.col("rows"), "late_rate": F.col("late_rows") / F.col("rows")}
    )
    # One row per week by now, so the window is small.
    before = Window.partitionBy(F.col("week").isNull()).orderBy("week")
    return rates.withColumns(
        {f"{c}_change": F.col(c) - F.lag(c).over(before) for c in ("repeat_rate", "late_rate")}
    )


def tracking_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tracked entity and frame, repeats removed, with the week
    of the delivery file and the week of the game."""
    tracking = read_table(spark, data_dir, "tracking")
    cols = ["time", "club", "playDirection", "x", "y", "s", "a", "dis", "o", "dir"]
    # Rows equal in the frame keys are copies, so a distinct over the kept
    # columns is one row per key; unlike keeping the first of each key it
    # runs as a hash aggregate.
    one = spread(tracking.select(*FRAME_KEYS, *cols, "event", "source_file"), ["gameId", "playId"]).distinct()
    weeks, _ = checked_broadcast(game_weeks(read_table(spark, data_dir, "games")))
    out = one.withColumn("file_week", week_from_file("source_file")).join(weeks, "gameId", "left")
    return out.select(*FRAME_KEYS, *cols, "event", "file_week", "game_week")


def play_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked play: distinct frames, distinct players, whether the ball
    is tracked, and seconds from the first to the last frame."""
    tracking = read_table(spark, data_dir, "tracking")
    # Stage 1 collapses repeats and frames per (play, entity); stage 2 counts.
    per_entity = tracking.groupBy("gameId", "playId", "nflId").agg(
        F.min("time").alias("t0"), F.max("time").alias("t1")
    )
    entities = per_entity.groupBy("gameId", "playId").agg(
        F.count("nflId").alias("players"),
        F.max(F.col("nflId").isNull()).alias("has_ball"),
        F.min("t0").alias("t0"),
        F.max("t1").alias("t1"),
    )
    frames = tracking.select("gameId", "playId", "frameId").distinct().groupBy("gameId", "playId").agg(
        F.count("frameId").alias("frames")
    )
    seconds = F.expr("timestampdiff(MICROSECOND, t0, t1)") / F.lit(1e6)
    out = entities.join(frames, ["gameId", "playId"], "left")
    return out.select(
        "gameId", "playId", F.coalesce("frames", F.lit(0)).cast("bigint").alias("frames"),
        F.col("players").cast("bigint"), "has_ball", seconds.cast("double").alias("seconds"),
    )


def player_distance_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, frames and plays per player and game, repeats removed."""
    tracking = read_table(spark, data_dir, "tracking").where(F.col("nflId").isNotNull())
    per_frame = tracking.groupBy(*FRAME_KEYS).agg(F.first("dis").alias("dis"))
    per_play = per_frame.groupBy("gameId", "nflId", "playId").agg(
        F.sum("dis").alias("dis"), F.count(F.lit(1)).alias("frames")
    )
    return per_play.groupBy("gameId", "nflId").agg(
        F.sum("dis").alias("distance"),
        F.sum("frames").cast("bigint").alias("frames"),
        F.count(F.lit(1)).alias("plays"),
    )


def tackler_speed_at_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every labelled tackle outcome, the player's speed and acceleration
    at the play's first-contact frame."""
    tracking = read_table(spark, data_dir, "tracking")
    outcomes = tackle_outcomes(read_table(spark, data_dir, "tackles"))
    contact = (
        tracking.where(F.col("event") == "first_contact")
        .groupBy("gameId", "playId")
        .agg(F.min("frameId").alias("contact_frame"))
    )
    at_contact = outcomes.join(contact, ["gameId", "playId"], "left")
    wanted, _ = checked_broadcast(
        at_contact.where(F.col("contact_frame").isNotNull())
        .select("gameId", "playId", "nflId", F.col("contact_frame").alias("frameId"))
        .distinct()
    )
    motion = (
        tracking.select(*FRAME_KEYS, "s", "a")
        .join(wanted, FRAME_KEYS, "left_semi")
        .groupBy(*FRAME_KEYS)
        .agg(F.first("s").alias("s"), F.first("a").alias("a"))
        .withColumnRenamed("frameId", "contact_frame")
    )
    out = at_contact.join(motion, ["gameId", "playId", "nflId", "contact_frame"], "left")
    return out.select("gameId", "playId", "nflId", "Class", "contact_frame", "s", "a")


def pursuit_to_ball_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every labelled tackle outcome, the defender's distance to the ball
    carrier at the snap, at first contact and at its smallest, and the yards per
    second by which it shrank from snap to contact.

    A distance is NULL where either player has no row in that frame.
    """
    play = ["gameId", "playId"]
    tracking = read_table(spark, data_dir, "tracking")
    outcomes = tackle_outcomes(read_table(spark, data_dir, "tackles"))
    carriers = read_table(spark, data_dir, "plays").select(*play, F.col("ballCarrierId").alias("carrier_id")).distinct()
    chases = outcomes.join(carriers, play, "left")

    def first_frame(event: str):
        return F.min(F.when(F.col("event") == event, F.col("frameId")))

    moments = tracking.where(F.col("event").isin("ball_snap", "first_contact")).groupBy(*play).agg(
        first_frame("ball_snap").alias("snap"), first_frame("first_contact").alias("contact")
    )
    # Two or three of a play's 23 tracked entities matter; the rest go before any shuffle.
    wanted, _ = checked_broadcast(outcomes.select(*play, "nflId").union(carriers).distinct())
    places = tracking.select(*FRAME_KEYS, "x", "y").join(wanted, [*play, "nflId"], "left_semi").distinct()
    carried = places.select(*play, "frameId", F.col("nflId").alias("carrier_id"), F.col("x").alias("cx"), F.col("y").alias("cy"))
    pairs = chases.select(*play, "nflId", "carrier_id").distinct()
    gap = F.hypot(F.col("x") - F.col("cx"), F.col("y") - F.col("cy"))
    gaps = (
        pairs.join(places, [*play, "nflId"])
        .join(carried, [*play, "carrier_id", "frameId"])
        .join(moments, play, "left")
        .groupBy(*play, "nflId", "carrier_id", "snap", "contact")
        .agg(
            F.max(F.when(F.col("frameId") == F.col("snap"), gap)).alias("snap_gap"),
            F.max(F.when(F.col("frameId") == F.col("contact"), gap)).alias("contact_gap"),
            F.min(gap).alias("closest_gap"),
        )
    )
    frames = F.col("contact") - F.col("snap")
    speed = F.when(frames > 0, (F.col("snap_gap") - F.col("contact_gap")) * FRAMES_PER_SECOND / frames)
    return chases.join(gaps, [*play, "nflId", "carrier_id"], "left").select(
        *play, "nflId", "Class", "carrier_id", "snap_gap", "contact_gap", "closest_gap", speed.alias("closing_speed")
    )


def tackle_chances(spark: SparkSession, data_dir: str, reach: float = 2.0) -> DataFrame:
    """Per defender, how often coming within ``reach`` yards of the ball carrier ended in
    a made tackle, a missed one or neither, which the outcome table alone cannot show.

    Only frames from the snap on count; a play without a snap event counts whole.  A play
    that is not listed or names no defending team has no defenders.
    """
    play = ["gameId", "playId"]
    tracking = read_table(spark, data_dir, "tracking")
    team = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    plays = read_table(spark, data_dir, "plays").select(
        *play, F.col("ballCarrierId").alias("carrier_id"), team("defensiveTeam").alias("team")
    ).distinct()
    plays, _ = checked_broadcast(plays)
    carried = tracking.join(
        plays.select(*play, F.col("carrier_id").alias("nflId")), [*play, "nflId"], "left_semi"
    ).select(*play, "frameId", F.col("x").alias("cx"), F.col("y").alias("cy")).distinct()
    gap = F.round(F.hypot(F.col("x") - F.col("cx"), F.col("y") - F.col("cy")), 2)
    # The last frame within reach tells whether any came after the snap, so that the snap
    # is looked up among a play's few players and not joined to its frames.
    players = (
        tracking.select(*FRAME_KEYS, "club", "event", "x", "y")
        .join(plays, play)
        .join(carried, [*play, "frameId"], "left")
        .groupBy(*play, "nflId", "carrier_id")
        .agg(
            F.max(F.coalesce(team("club") == F.col("team"), F.lit(False))).alias("defends"),
            F.max(F.when(gap <= reach, F.col("frameId"))).alias("last_near"),
            F.min(F.when(F.col("event") == "ball_snap", F.col("frameId"))).alias("snap"),
        )
        .withColumn("snap", F.min("snap").over(Window.partitionBy(*play)))
        .where(F.col("defends") & F.col("nflId").isNotNull() & ~F.col("nflId").eqNullSafe(F.col("carrier_id")))
    )
    near = F.col("last_near").isNotNull() & (F.col("snap").isNull() | (F.col("last_near") >= F.col("snap")))
    outcomes = tackle_outcomes(read_table(spark, data_dir, "tackles")).groupBy(*play, "nflId").agg(F.max("Class").alias("Class"))
    ended = players.select(*play, "nflId", near.alias("near")).join(outcomes, [*play, "nflId"], "left")
    counts = ended.groupBy("nflId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if("near").alias("chances"),
        F.count_if(F.col("near") & (F.col("Class") == 1)).alias("made"),
        F.count_if(F.col("near") & (F.col("Class") == 0)).alias("missed"),
        F.count_if(F.col("near") & F.col("Class").isNull()).alias("no_outcome"),
    )
    named = attach_lookup(counts, read_table(spark, data_dir, "players"), "nflId", ["displayName"])
    rate = F.try_divide(F.col("made").cast("double"), F.col("chances"))
    return named.select("nflId", "displayName", "plays", "chances", "made", "missed", "no_outcome", rate.alias("made_rate"))


def contact_speed_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tackler speed and acceleration at first contact per roster position and
    outcome: outcomes, outcomes with a tracked contact frame, and mean speed
    and acceleration over those (unknown players form the NULL position)."""
    at_contact = tackler_speed_at_contact(spark, data_dir)
    with_pos = attach_lookup(at_contact, read_table(spark, data_dir, "players"), "nflId", ["position"])
    return with_pos.groupBy("position", "Class").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.count("s").alias("measured"),
        F.avg("s").alias("mean_speed"),
        F.avg("a").alias("mean_acceleration"),
    )


def orphan_tackles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tackle rows pointing to a missing play or to a player not
    tracked on that play, with the reason."""
    tackles = read_table(spark, data_dir, "tackles").distinct()
    play_keys = read_table(spark, data_dir, "plays").select("gameId", "playId").distinct()
    tracked = read_table(spark, data_dir, "tracking").select("gameId", "playId", "nflId").distinct()
    missing_play = tackles.join(play_keys, ["gameId", "playId"], "left_anti").withColumn(
        "reason", F.lit("missing_play")
    )
    untracked = (
        tackles.join(play_keys, ["gameId", "playId"], "left_semi")
        .join(tracked, ["gameId", "playId", "nflId"], "left_anti")
        .withColumn("reason", F.lit("untracked_player"))
    )
    return missing_play.unionByName(untracked)


def with_parsed_angles(tracking: DataFrame) -> DataFrame:
    """Tracking with ``o`` and ``dir`` parsed from text to double."""
    return tracking.withColumns({"o": parse_number("o", "double"), "dir": parse_number("dir", "double")})


INGEST_COLUMNS = [
    "gameId", "playId", "nflId", "displayName", "frameId", "time", "jerseyNumber", "club",
    "playDirection", "x", "y", "s", "a", "dis", "o", "dir", "event", "week",
]


def ingest_tracking(tracking: DataFrame, out_path: str) -> None:
    """Store a tracking delivery as Parquet partitioned by the week of its
    file, angles parsed; overwrites ``out_path``."""
    typed = with_parsed_angles(tracking).withColumn("week", week_from_file("source_file"))
    write_parquet(typed.select(*INGEST_COLUMNS), out_path, partition_by=["week"])


def ingest_tracking_weeks(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Ingest the weekly feed into a week-partitioned table; returns the
    stored rows read back."""
    path = out_path or fresh_path(spark, "tracking_by_week")
    ingest_tracking(read_table(spark, data_dir, "tracking"), path)
    stored = spark.read.parquet(path)
    return stored.select(*INGEST_COLUMNS[:-1], F.col("week").cast("bigint").alias("week"))


def read_tracking_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracking feed with every column as text, for inspection."""
    return as_text(read_table(spark, data_dir, "tracking"))


def encode_play_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play direction as 0 for exactly 'left', 1 for anything else."""
    tracking = read_table(spark, data_dir, "tracking")
    return tracking.select(*FRAME_KEYS, encode_binary("playDirection", "left").alias("playDirection"))


def approx_distinct_players_per_club(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per club text (HyperLogLog++ sketch)."""
    tracking = read_table(spark, data_dir, "tracking")
    return tracking.groupBy("club").agg(F.approx_count_distinct("nflId", rsd).cast("bigint").alias("players"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th-percentile speed per roster position.

    ``accuracy`` bounds the rank error by rows / accuracy.
    """
    tracking = read_table(spark, data_dir, "tracking").where(F.col("nflId").isNotNull())
    with_pos = attach_lookup(tracking.select("nflId", "s"), read_table(spark, data_dir, "players"), "nflId", ["position"])
    q = F.percentile_approx("s", [0.5, 0.9], accuracy)
    out = with_pos.groupBy("position").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("position", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def _week_sql(col: str) -> str:
    return f"CAST(regexp_extract({col}, '(\\d+)\\D*$', 1) AS BIGINT)"


TRACKING_QUALITY_REPORT_SQL = f"""
WITH gw AS (SELECT DISTINCT gameId, week AS game_week FROM games),
d AS (SELECT source_file, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM tracking) GROUP BY source_file)
SELECT t.source_file,
       COUNT(*) AS rows,
       COUNT(*) - MAX(d.distinct_rows) AS repeated_rows,
       CAST(SUM(CASE WHEN t.nflId IS NOT NULL AND (t.o = 'NA' OR t.dir = 'NA') THEN 1 ELSE 0 END) AS BIGINT) AS na_angle_rows,
       CAST(SUM(CASE WHEN {_week_sql('t.source_file')} > gw.game_week THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(SUM(CASE WHEN t.club IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_club_rows,
       CAST(SUM(CASE WHEN t.playDirection IN ('left', 'right') THEN 0 ELSE 1 END) AS BIGINT) AS irregular_direction_rows
FROM tracking t LEFT JOIN gw USING (gameId) JOIN d USING (source_file)
GROUP BY t.source_file
"""

TRACKING_DEDUP_SQL = f"""
WITH gw AS (SELECT DISTINCT gameId, week AS game_week FROM games)
SELECT DISTINCT gameId, playId, nflId, frameId, time, club, playDirection, x, y, s, a, dis, o, dir, event,
       {_week_sql('source_file')} AS file_week, gw.game_week
FROM tracking LEFT JOIN gw USING (gameId)
"""

PLAY_DURATIONS_SQL = """
SELECT gameId, playId, COUNT(DISTINCT frameId) AS frames, COUNT(DISTINCT nflId) AS players,
       BOOL_OR(nflId IS NULL) AS has_ball,
       CAST(epoch_us(MAX(time)) - epoch_us(MIN(time)) AS DOUBLE) / 1e6 AS seconds
FROM tracking GROUP BY gameId, playId
"""

PLAYER_DISTANCE_PER_GAME_SQL = """
WITH d AS (SELECT DISTINCT gameId, playId, nflId, frameId, dis FROM tracking WHERE nflId IS NOT NULL)
SELECT gameId, nflId, SUM(dis) AS distance, COUNT(*) AS frames, COUNT(DISTINCT playId) AS plays
FROM d GROUP BY gameId, nflId
"""

TACKLER_SPEED_AT_CONTACT_SQL = """
WITH o AS (
  SELECT DISTINCT gameId, playId, nflId,
         CASE WHEN tackle = 1 THEN 1 WHEN pff_missedTackle = 1 THEN 0 END AS Class
  FROM tackles WHERE tackle = 1 OR pff_missedTackle = 1
), c AS (
  SELECT gameId, playId, MIN(frameId) AS contact_frame FROM tracking WHERE event = 'first_contact' GROUP BY 1, 2
), m AS (
  SELECT DISTINCT gameId, playId, nflId, frameId, s, a FROM tracking
)
SELECT o.gameId, o.playId, o.nflId, o.Class, c.contact_frame, m.s, m.a
FROM o LEFT JOIN c USING (gameId, playId)
LEFT JOIN m ON m.gameId = o.gameId AND m.playId = o.playId AND m.nflId = o.nflId AND m.frameId = c.contact_frame
"""

ORPHAN_TACKLES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tackles)
SELECT t.*, CASE WHEN NOT EXISTS (SELECT 1 FROM plays p WHERE p.gameId = t.gameId AND p.playId = t.playId)
                 THEN 'missing_play' ELSE 'untracked_player' END AS reason
FROM t
WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.gameId = t.gameId AND p.playId = t.playId)
   OR NOT EXISTS (SELECT 1 FROM tracking k WHERE k.gameId = t.gameId AND k.playId = t.playId AND k.nflId = t.nflId)
"""

ENCODE_PLAY_DIRECTION_SQL = """
SELECT gameId, playId, nflId, frameId, CASE WHEN playDirection = 'left' THEN 0 ELSE 1 END AS playDirection
FROM tracking
"""

INGEST_TRACKING_WEEKS_SQL = f"""
SELECT gameId, playId, nflId, displayName, frameId, time, jerseyNumber, club, playDirection, x, y, s, a, dis,
       TRY_CAST(trim(o) AS DOUBLE) AS o, TRY_CAST(trim(dir) AS DOUBLE) AS dir, event,
       {_week_sql('source_file')} AS week
FROM tracking
"""

APPROX_DISTINCT_PLAYERS_PER_CLUB_EXACT_SQL = """
SELECT club, COUNT(DISTINCT nflId) AS players FROM tracking GROUP BY club
"""


CONTACT_SPEED_BY_POSITION_SQL = f"""
WITH c AS ({TACKLER_SPEED_AT_CONTACT_SQL})
SELECT p.position, c.Class, COUNT(*) AS outcomes, COUNT(c.s) AS measured,
       AVG(c.s) AS mean_speed, AVG(c.a) AS mean_acceleration
FROM c LEFT JOIN players p USING (nflId)
GROUP BY p.position, c.Class
"""

WEEKLY_QUALITY_TREND_SQL = f"""
WITH f AS ({TRACKING_QUALITY_REPORT_SQL}), w AS (
  SELECT CAST({_week_sql('source_file')} AS INT) AS week, CAST(SUM(rows) AS BIGINT) AS rows,
         CAST(SUM(repeated_rows) AS BIGINT) AS repeated_rows, CAST(SUM(COALESCE(late_rows, 0)) AS BIGINT) AS late_rows
  FROM f GROUP BY 1
), r AS (SELECT *, repeated_rows / rows AS repeat_rate, late_rows / rows AS late_rate FROM w)
SELECT *, repeat_rate - LAG(repeat_rate) OVER (ORDER BY week) AS repeat_rate_change,
       late_rate - LAG(late_rate) OVER (ORDER BY week) AS late_rate_change
FROM r
"""

PURSUIT_TO_BALL_CARRIER_SQL = """
WITH o AS (
  SELECT DISTINCT gameId, playId, nflId,
         CASE WHEN tackle = 1 THEN 1 WHEN pff_missedTackle = 1 THEN 0 END AS Class
  FROM tackles WHERE tackle = 1 OR pff_missedTackle = 1
), p AS (SELECT DISTINCT gameId, playId, ballCarrierId AS carrier_id FROM plays),
e AS (
  SELECT gameId, playId, MIN(frameId) FILTER (event = 'ball_snap') AS snap,
         MIN(frameId) FILTER (event = 'first_contact') AS contact
  FROM tracking GROUP BY ALL
), t AS (SELECT DISTINCT gameId, playId, nflId, frameId, x, y FROM tracking),
g AS (
  SELECT o.gameId, o.playId, o.nflId, o.Class, p.carrier_id, a.frameId, e.snap, e.contact,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS gap
  FROM o LEFT JOIN p USING (gameId, playId) LEFT JOIN e USING (gameId, playId)
  LEFT JOIN t a ON a.gameId = o.gameId AND a.playId = o.playId AND a.nflId = o.nflId
  LEFT JOIN t b ON b.gameId = o.gameId AND b.playId = o.playId AND b.nflId = p.carrier_id AND b.frameId = a.frameId
), s AS (
  SELECT gameId, playId, nflId, Class, carrier_id, snap, contact, MAX(gap) FILTER (frameId = snap) AS snap_gap,
         MAX(gap) FILTER (frameId = contact) AS contact_gap, MIN(gap) AS closest_gap
  FROM g GROUP BY ALL
)
SELECT gameId, playId, nflId, Class, carrier_id, snap_gap, contact_gap, closest_gap,
       CASE WHEN contact > snap THEN (snap_gap - contact_gap) * 10 / (contact - snap) END AS closing_speed
FROM s
"""

TACKLE_CHANCES_SQL = r"""
WITH p AS (
  SELECT DISTINCT gameId, playId, ballCarrierId AS carrier, lower(regexp_replace(defensiveTeam, '^\s+|\s+$', '', 'g')) AS team FROM plays
), t AS (SELECT DISTINCT gameId, playId, nflId, frameId, x, y FROM tracking),
d AS (
  SELECT DISTINCT k.gameId, k.playId, k.nflId, p.carrier FROM tracking k JOIN p USING (gameId, playId)
  WHERE k.nflId IS NOT NULL AND k.nflId IS DISTINCT FROM p.carrier AND lower(regexp_replace(k.club, '^\s+|\s+$', '', 'g')) = p.team
), s AS (SELECT gameId, playId, MIN(frameId) AS snap FROM tracking WHERE event = 'ball_snap' GROUP BY ALL),
c AS (
  SELECT DISTINCT d.gameId, d.playId, d.nflId FROM d LEFT JOIN s USING (gameId, playId)
  JOIN t a ON a.gameId = d.gameId AND a.playId = d.playId AND a.nflId = d.nflId
  JOIN t b ON b.gameId = d.gameId AND b.playId = d.playId AND b.nflId = d.carrier AND b.frameId = a.frameId
  WHERE a.frameId >= COALESCE(s.snap, a.frameId) AND round(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2), 2) <= 2
), o AS (
  SELECT gameId, playId, nflId, MAX(CASE WHEN tackle = 1 THEN 1 ELSE 0 END) AS Class
  FROM tackles WHERE tackle = 1 OR pff_missedTackle = 1 GROUP BY ALL
), e AS (
  SELECT d.nflId, c.nflId IS NOT NULL AS near, o.Class
  FROM d LEFT JOIN c USING (gameId, playId, nflId) LEFT JOIN o USING (gameId, playId, nflId)
), n AS (
  SELECT nflId, COUNT(*) AS plays, COUNT(*) FILTER (near) AS chances, COUNT(*) FILTER (near AND Class = 1) AS made,
         COUNT(*) FILTER (near AND Class = 0) AS missed, COUNT(*) FILTER (near AND Class IS NULL) AS no_outcome
  FROM e GROUP BY nflId
)
SELECT n.nflId, r.displayName, plays, chances, made, missed, no_outcome, made / NULLIF(chances, 0) AS made_rate
FROM n LEFT JOIN players r USING (nflId)
"""

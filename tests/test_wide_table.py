"""Joins, labels and leaderboards on a small hand-built set of tables.

Rows are made up for the test: ten tracking rows over three weekly files,
three games, five plays (one nullified by a penalty), four players and six
tackle outcomes, including a ball row, a play missing from tracking, an
outcome of an untracked player and a player with no outcome.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from huddle.operators.relational import full_join
from huddle.plans.leaderboards import leaderboards
from huddle.plans.wide import wide_table
from huddle.sources.schemas import SCHEMAS

T0 = dt.datetime(2031, 9, 14, 13, 0, 0)

# week, gameId, playId, nflId, frameId, club, playDirection, o
TRACKING = [
    (1, 100, 1, 1, 1, "AAA", "left", "10.5"),
    (1, 100, 1, 1, 2, "AAA", "left", "NA"),
    (1, 100, 1, 2, 1, "AAA", "left", "30"),
    (1, 100, 1, None, 1, "ball", "left", "NA"),
    (1, 100, 2, 1, 1, "AAA", "right", "40"),
    (5, 500, 1, 3, 1, "BBB", "right", "50"),
    (5, 500, 1, 3, 2, "BBB", "right", "60"),
    (5, 500, 1, 3, 3, "BBB", "right", "70"),
    (5, 500, 1, 3, 4, "BBB", "right", "80"),
    (9, 900, 1, 2, 1, "AAA", "right", "90"),
]
GAMES = [(100, 1), (500, 5), (900, 9)]
PLAYS = [(100, 1, "N", "4"), (100, 2, "Y", "7"), (500, 1, "N", "NA"), (900, 1, "N", "-3"), (900, 2, "N", "10")]
PLAYERS = [(1, "Ada"), (2, "Bo"), (3, "Cy"), (4, "Di")]
TACKLES = [
    (100, 1, 1, 1, 0, 0, 0),
    (100, 1, 2, 0, 0, 0, 1),
    (100, 2, 1, 1, 0, 0, 0),
    (500, 1, 3, 1, 0, 1, 1),
    (900, 1, 2, 0, 1, 0, 0),
    (900, 2, 3, 0, 0, 0, 1),
]


def _table(spark, name, rows, cols):
    schema = SCHEMAS[name]
    filled = []
    for r in rows:
        given = dict(zip(cols, r))
        filled.append(tuple(given.get(f.name) for f in schema.fields))
    return spark.createDataFrame(filled, schema)


@pytest.fixture(scope="module")
def tables(spark):
    tracking = [
        (g, p, n, f, T0 + dt.timedelta(seconds=f / 10), club, d, o, f"tracking_week_{w}.csv")
        for w, g, p, n, f, club, d, o in TRACKING
    ]
    return {
        "tracking": _table(
            spark, "tracking", tracking, ["gameId", "playId", "nflId", "frameId", "time", "club", "playDirection", "o", "source_file"]
        ),
        "games": _table(spark, "games", GAMES, ["gameId", "week"]),
        "plays": _table(spark, "plays", PLAYS, ["gameId", "playId", "playNullifiedByPenalty", "passLength"]),
        "players": _table(spark, "players", PLAYERS, ["nflId", "displayName"]),
        "tackles": _table(
            spark, "tackles", TACKLES, ["gameId", "playId", "nflId", "tackle", "assist", "forcedFumble", "pff_missedTackle"]
        ),
    }


@pytest.mark.parametrize("max_bytes", [1 << 63, 0], ids=["broadcast", "shuffle"])
def test_wide_rows_and_labels(tables, max_bytes):
    wide = wide_table(tables, max_broadcast_bytes=max_bytes)
    assert wide.count() == 13
    labels = {r["Class"]: r["n"] for r in wide.groupBy("Class").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert labels == {1: 7, 0: 2, None: 4}
    assert wide.where(F.col("playNullifiedByPenalty") != "Y").count() == 10


def test_wide_matches_sql_full_joins(spark, tables):
    """The union of parts equals three chained FULL OUTER JOINs in Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"fx_{name}")
    sql = """
    WITH t AS (SELECT *, CAST(regexp_extract(source_file, '(\\\\d+)\\\\D*$', 1) AS BIGINT) AS week FROM fx_tracking),
    a AS (SELECT coalesce(t.gameId, g.gameId) gameId, coalesce(t.week, g.week) week, t.playId, t.nflId, t.frameId
          FROM t FULL JOIN fx_games g ON t.gameId = g.gameId AND t.week = g.week),
    b AS (SELECT coalesce(a.gameId, p.gameId) gameId, coalesce(a.playId, p.playId) playId, a.nflId, a.frameId, a.week
          FROM a FULL JOIN fx_plays p ON a.gameId = p.gameId AND a.playId = p.playId),
    pt AS (SELECT coalesce(k.nflId, pl.nflId) nflId, k.gameId, k.playId, k.tackle, k.pff_missedTackle
           FROM fx_tackles k FULL JOIN fx_players pl ON k.nflId = pl.nflId)
    SELECT coalesce(b.gameId, pt.gameId) gameId, coalesce(b.playId, pt.playId) playId,
           coalesce(b.nflId, pt.nflId) nflId, b.frameId, b.week,
           CASE WHEN pt.tackle = 1 THEN 1 WHEN pt.pff_missedTackle = 1 THEN 0 END AS Class
    FROM b FULL JOIN pt ON b.gameId = pt.gameId AND b.nflId = pt.nflId AND b.playId = pt.playId
    """
    want = sorted(map(tuple, spark.sql(sql).collect()), key=repr)
    got = wide_table(tables).select("gameId", "playId", "nflId", "frameId", "week", "Class")
    assert sorted(map(tuple, got.collect()), key=repr) == want


def _board(out, board):
    rows = out.where(F.col("board") == board).orderBy("rank").collect()
    return [(r["club"] if board.startswith("club") else r["displayName"], r["count"]) for r in rows]


def test_boards_by_rows(tables):
    out = leaderboards(wide_table(tables), tables["players"])
    assert _board(out, "club_made") == [("BBB", 4), ("AAA", 3)]
    assert _board(out, "club_missed") == [("AAA", 1), (None, 1)]
    assert _board(out, "player_made") == [("Cy", 4), ("Ada", 3)]
    assert _board(out, "player_missed") == [("Bo", 1), ("Cy", 1)]


def test_boards_by_event_flip_order(tables):
    out = leaderboards(wide_table(tables), tables["players"], by_event=True)
    assert _board(out, "club_made") == [("AAA", 2), ("BBB", 1)]


def test_full_join_keys_coalesce_and_null_keys_never_match(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n"), (2, "b"), (2, "b2")], "k int, l string")
    right = spark.createDataFrame([(2, "x"), (3, "y"), (None, "z")], "k int, r string")
    for max_bytes in (1 << 63, 0):
        got = sorted(map(tuple, full_join(left, right, ["k"], max_broadcast_bytes=max_bytes).collect()), key=repr)
        want = sorted(
            [(1, "a", None), (None, "n", None), (2, "b", "x"), (2, "b2", "x"), (3, None, "y"), (None, None, "z")],
            key=repr,
        )
        assert got == want


def test_full_join_renames_clashing_columns(spark):
    left = spark.createDataFrame([(1, "track")], "k int, displayName string")
    right = spark.createDataFrame([(1, "roster")], "k int, displayName string")
    out = full_join(left, right, ["k"], suffix="_player")
    assert out.columns == ["k", "displayName", "displayName_player"]
    assert tuple(out.first()) == (1, "track", "roster")


def test_full_join_matches_native_full_outer_join(spark):
    """Random tables with NULL and repeated keys: the left-join-plus-unmatched
    plan gives the rows of Spark's own FULL OUTER JOIN, on both the broadcast
    and the shuffle path."""
    key = st.one_of(st.none(), st.integers(0, 4))
    rows = st.lists(st.tuples(key, key, st.integers(0, 9)), max_size=12)

    @settings(max_examples=8, deadline=None)
    @given(rows, rows)
    def check(left_rows, right_rows):
        left = spark.createDataFrame(left_rows, "a int, b int, l int")
        right = spark.createDataFrame(right_rows, "a int, b int, r int")
        left.createOrReplaceTempView("fj_left")
        right.createOrReplaceTempView("fj_right")
        want = spark.sql(
            "SELECT coalesce(x.a, y.a) AS a, coalesce(x.b, y.b) AS b, x.l, y.r "
            "FROM fj_left x FULL OUTER JOIN fj_right y ON x.a = y.a AND x.b = y.b"
        ).collect()
        for max_bytes in (1 << 63, 0):
            got = full_join(left, right, ["a", "b"], max_broadcast_bytes=max_bytes).collect()
            assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)

    check()

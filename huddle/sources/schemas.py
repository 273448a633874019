"""Declared schemas of the five input tables.

Declaring schemas avoids an inference pass over every file and keeps types
stable across weekly deliveries.  Integers are 64-bit, decimals double and
free text string.  Columns that carry numbers as text with an ``NA`` marker
(``o``, ``dir``, ``passLength``, ``defendersInTheBox``) stay strings here and
are parsed leniently by :mod:`huddle.functions`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_L, _D, _S = LongType(), DoubleType(), StringType()

# One tracked entity (player or ball) in one frame of one play.
TRACKING = _struct(
    ("gameId", _L),
    ("playId", _L),
    ("nflId", _L),
    ("displayName", _S),
    ("frameId", _L),
    ("time", TimestampNTZType()),
    ("jerseyNumber", _L),
    ("club", _S),
    ("playDirection", _S),
    ("x", _D),
    ("y", _D),
    ("s", _D),
    ("a", _D),
    ("dis", _D),
    ("o", _S),
    ("dir", _S),
    ("event", _S),
    ("source_file", _S),
)

# The same columns as delivered in weekly CSV files, where the file name
# carries the week instead of a ``source_file`` column.
TRACKING_FILE = StructType([f for f in TRACKING.fields if f.name != "source_file"])

GAMES = _struct(
    ("gameId", _L),
    ("season", _L),
    ("week", _L),
    ("gameDate", _S),
    ("gameTimeEastern", _S),
    ("homeTeamAbbr", _S),
    ("visitorTeamAbbr", _S),
    ("homeFinalScore", _L),
    ("visitorFinalScore", _L),
)

PLAYS = _struct(
    ("gameId", _L),
    ("playId", _L),
    ("ballCarrierId", _L),
    ("ballCarrierDisplayName", _S),
    ("playDescription", _S),
    ("quarter", _L),
    ("down", _L),
    ("yardsToGo", _L),
    ("possessionTeam", _S),
    ("defensiveTeam", _S),
    ("yardlineSide", _S),
    ("yardlineNumber", _L),
    ("gameClock", _S),
    ("preSnapHomeScore", _L),
    ("preSnapVisitorScore", _L),
    ("passResult", _S),
    ("passLength", _S),
    ("penaltyYards", _L),
    ("prePenaltyPlayResult", _L),
    ("playResult", _L),
    ("playNullifiedByPenalty", _S),
    ("absoluteYardlineNumber", _L),
    ("offenseFormation", _S),
    ("defendersInTheBox", _S),
    ("passProbability", _D),
    ("preSnapHomeTeamWinProbability", _D),
    ("preSnapVisitorTeamWinProbability", _D),
    ("homeTeamWinProbabilityAdded", _D),
    ("visitorTeamWinProbilityAdded", _D),
    ("expectedPoints", _D),
    ("expectedPointsAdded", _D),
    ("foulName1", _S),
    ("foulName2", _S),
    ("foulNFLId1", _L),
    ("foulNFLId2", _L),
)

PLAYERS = _struct(
    ("nflId", _L),
    ("height", _S),
    ("weight", _L),
    ("birthDate", _S),
    ("collegeName", _S),
    ("position", _S),
    ("displayName", _S),
)

TACKLES = _struct(
    ("gameId", _L),
    ("playId", _L),
    ("nflId", _L),
    ("tackle", _L),
    ("assist", _L),
    ("forcedFumble", _L),
    ("pff_missedTackle", _L),
)

SCHEMAS: dict[str, StructType] = {
    "tracking": TRACKING,
    "games": GAMES,
    "plays": PLAYS,
    "players": PLAYERS,
    "tackles": TACKLES,
}

SIDE_TABLES = ("games", "plays", "players", "tackles")

# Text columns that hold a number or the missing-value marker.
NUMERIC_TEXT = {
    "tracking": ("o", "dir"),
    "plays": ("passLength", "defendersInTheBox"),
}

# The marker the feeds use for a missing value in numeric text columns.
MISSING_MARKER = "NA"

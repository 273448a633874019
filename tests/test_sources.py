"""Readers and writers on small files written by the test."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from huddle.sources import as_text, read_csv, read_csv_text, read_tagged, write_csv, write_parquet
from huddle.plans.leaderboards import tackle_leaderboards
from huddle.sources import read_table
from huddle.sources.schemas import PLAYS, SCHEMAS, TRACKING_FILE
from huddle.plans.publishing import publish_clean_season
from huddle.sources.season import check_delivery, delivered_file, import_season

HEADER = [f.name for f in TRACKING_FILE.fields]


def _tracking_csv(folder: str, week: int, rows: int) -> str:
    """A made-up weekly tracking file: ``rows`` frames of one player."""
    path = os.path.join(folder, f"tracking_week_{week}.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(HEADER)
        for f in range(1, rows + 1):
            values = {
                "gameId": 100 + week, "playId": 1, "nflId": 7, "displayName": "Made Up", "frameId": f,
                "time": f"2031-09-14 13:00:0{f % 10}.5", "jerseyNumber": 9, "club": "AAA",
                "playDirection": "left", "x": 1.5, "y": 2.5, "s": 3.0, "a": 0.5, "dis": 0.1,
                "o": "NA" if f == 1 else "12.5", "dir": "90", "event": "",
            }
            w.writerow([values[h] for h in HEADER])
    return path


def test_read_tagged_takes_week_from_file_name(spark):
    folder = tempfile.mkdtemp(prefix="weeks-")
    paths = [_tracking_csv(folder, 9, 2), _tracking_csv(folder, 1, 3), _tracking_csv(folder, 10, 1)]
    df = read_tagged(spark, paths)
    weeks = {r["week"]: r["n"] for r in df.groupBy("week").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert weeks == {9: 2, 1: 3, 10: 1}
    # Declared types, and the marker text stays text until it is parsed.
    assert dict(df.dtypes)["frameId"] == "bigint"
    assert df.where(F.col("o") == "NA").count() == 3


def test_read_csv_marker_is_null_and_text_read_keeps_it(spark):
    folder = tempfile.mkdtemp(prefix="plays-")
    path = os.path.join(folder, "plays.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow([f.name for f in PLAYS.fields])
        w.writerow(["1" if f.name in ("gameId", "playId") else ("NA" if f.name == "passLength" else "") for f in PLAYS.fields])
    typed = read_csv(spark, path, schema=PLAYS)
    assert typed.first()["passLength"] is None
    text = read_csv_text(spark, path)
    assert text.first()["passLength"] == "NA"


def test_writers(spark):
    out = tempfile.mkdtemp(prefix="out-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_csv(df, f"{out}/csv")
    write_csv(df, f"{out}/csv")  # overwrites
    assert read_csv_text(spark, f"{out}/csv").count() == 2
    write_parquet(df, f"{out}/pq", partition_by=["k"])
    assert spark.read.parquet(f"{out}/pq").count() == 2
    clash = df.join(df.withColumnRenamed("v", "V"), "k")
    with pytest.raises(ValueError):
        write_parquet(clash, f"{out}/bad")


def test_as_text_keeps_nulls(spark):
    df = spark.createDataFrame([(None, 1.25)], "a string, b double")
    assert tuple(as_text(df).first()) == (None, "1.25")


def test_season_import_equals_the_tables_delivered(spark, data_root):
    """Tables written as CSV by pandas come back equal, apart from empty text."""
    folder, out = tempfile.mkdtemp(prefix="delivery-"), tempfile.mkdtemp(prefix="season-")
    source = f"{data_root}/odd"
    given = {}
    for name in SCHEMAS:
        table = read_table(spark, source, name)
        given[name] = table.replace("", None)
        # Exact text of every value: pandas would print 64-bit integers with gaps as decimals.
        rows = as_text(table).toPandas()
        groups = rows.groupby("source_file") if name == "tracking" else [(f"{name}.csv", rows)]
        for file, part in groups:
            part.drop(columns="source_file", errors="ignore").to_csv(os.path.join(folder, file), index=False)
    receipt = import_season(spark, folder, out).collect()
    assert len(receipt) == sum(len(s.fields) for s in SCHEMAS.values())
    for name, table in given.items():
        stored = read_table(spark, out, name)
        assert stored.exceptAll(table).isEmpty() and table.exceptAll(stored).isEmpty(), name
    boards = [sorted(map(repr, tackle_leaderboards(spark, d).collect())) for d in (source, out)]
    assert boards[0] == boards[1]


def test_season_import_keeps_unusual_text(spark):
    """Made-up plays with commas, quotes, line breaks, accents and outer spaces."""
    folder, out = tempfile.mkdtemp(prefix="delivery-"), tempfile.mkdtemp(prefix="season-")
    texts = ['a, "b"', "two\nlines", "  outer ", "Zoë \\", "NA", '"', ""]
    for name, schema in SCHEMAS.items():
        file = "tracking_week_3.csv" if name == "tracking" else f"{name}.csv"
        header = [f.name for f in schema.fields if f.name != "source_file"]
        with open(os.path.join(folder, file), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh, lineterminator="\n")
            w.writerow(header)
            if name == "plays":
                w.writerows([i if h == "playId" else t if h == "playDescription" else "" for h in header] for i, t in enumerate(texts))
    receipt = {(r["table"], r["column"]): tuple(r)[2:] for r in import_season(spark, folder, out).collect()}
    stored = read_table(spark, out, "plays").orderBy("playId").select("playDescription").collect()
    assert [r[0] for r in stored] == [*texts[:-1], None]
    assert receipt["plays", "playDescription"] == (7, 1, 6)
    assert receipt["tracking", "x"] == (0, 0, 0)


def test_changed_files_show_in_the_check_of_a_delivery(spark):
    """Made-up files: one week has text in a number column, another lacks a column."""
    folder = tempfile.mkdtemp(prefix="delivery-")
    files = {
        "tracking_week_1.csv": 'id,o,note\n1,1.5,"a, ""b"""\n-2, 3 ,"two\nlines"\n3,NA,\n',
        "tracking_week_2.csv": "id,o\nx1,NaN\n2,1e5\n",
        "games.csv": "id,at,none\n7,2031-09-14 13:00:00.000000,NA\n",
        "empty.csv": "id\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {(r["file"], r["column"]): tuple(r)[2:] for r in check_delivery(spark, folder).collect()}
    assert got == {
        ("tracking_week_1.csv", "id"): (1, 3, 0, "bigint"),
        ("tracking_week_1.csv", "o"): (1, 3, 1, "double"),
        ("tracking_week_1.csv", "note"): (1, 3, 1, "string"),
        ("tracking_week_2.csv", "id"): (2, 2, 0, "string"),
        ("tracking_week_2.csv", "o"): (2, 2, 0, "double"),
        ("games.csv", "id"): (None, 1, 0, "bigint"),
        ("games.csv", "at"): (None, 1, 0, "timestamp"),
        ("games.csv", "none"): (None, 1, 1, "string"),
        ("empty.csv", "id"): (None, 0, 0, "string"),
    }


def test_a_published_season_is_accepted_whole(spark, data_root):
    out = tempfile.mkdtemp(prefix="season-")
    source = f"{data_root}/odd"
    counts = {(r["table"], r["status"]): r["rows"] for r in publish_clean_season(spark, source, out).collect()}
    for name in SCHEMAS:
        assert sum(n for (table, _), n in counts.items() if table == name) == read_table(spark, source, name).count()
        aside = spark.read.parquet(f"{out}/set_aside/{name}.parquet").groupBy("status").count().collect()
        assert {(name, r[0]): r[1] for r in aside} == {k: n for k, n in counts.items() if k[0] == name and k[1] != "accepted"}
    again = publish_clean_season(spark, f"{out}/season", tempfile.mkdtemp(prefix="season-")).collect()
    assert {(r["table"], r["status"]): r["rows"] for r in again} == {k: n for k, n in counts.items() if k[1] == "accepted"}


def test_name_of_a_delivered_file(spark):
    paths = ["s3://b/in/tracking_week_1.csv", "s3://b/in/tracking_week_2.csv/part-0.csv", "/in/tracking_week_3.csv/part-0", "/in/notes.txt"]
    names = spark.createDataFrame([(p,) for p in paths], "path string").select(delivered_file(F.col("path"))).collect()
    assert [r[0] for r in names] == ["tracking_week_1.csv", "tracking_week_2.csv", "tracking_week_3.csv", ""]

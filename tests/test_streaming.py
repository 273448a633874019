"""Streams neither lose nor repeat rows over restarts, late deliveries and re-sent files."""

from __future__ import annotations

from pyspark.sql import functions as F

from huddle.functions import week_from_file
from huddle.plans.leaderboards import tackle_outcomes
from huddle.plans.tracking import INGEST_COLUMNS, with_parsed_angles
from huddle.session import fresh_path
from huddle.sources import read_table
from huddle.streaming import (
    frames_per_minute_stream,
    jobs,
    latest_outcome_table,
    outcome_upsert_stream,
    read_frames_per_minute,
    read_ingested_tracking,
    tracking_ingest_stream,
)

KEYS = ["gameId", "playId", "nflId", "frameId"]


def test_ingest_takes_old_deliveries_after_new_ones(spark, data_root):
    """Deliveries land newest first, each followed by a restart, and one is sent again."""
    tracking = read_table(spark, f"{data_root}/sf0.001", "tracking").withColumn("_week", week_from_file("source_file"))
    landing, table, checkpoint = (fresh_path(spark, x) for x in ("landing", "ingested", "ingest_checkpoint"))
    for low, high in ((7, 99), (4, 6), (0, 3), (7, 99)):
        part = tracking.where(F.col("_week").between(low, high)).drop("_week")
        part.write.mode("append").parquet(landing)
        tracking_ingest_stream(spark, landing, table, checkpoint).awaitTermination()
    stored = read_ingested_tracking(spark, table)
    expected = with_parsed_angles(tracking).withColumnRenamed("_week", "week").select(*INGEST_COLUMNS).distinct()
    assert stored.count() == expected.count() == tracking.select(*KEYS).distinct().count()
    assert stored.select(*expected.columns).exceptAll(expected).isEmpty()


def test_ingest_deals_a_batch_over_tasks(spark, data_root, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_ROWS", 1000)
    tracking = read_table(spark, f"{data_root}/sf0.001", "tracking")
    landing, table, checkpoint = (fresh_path(spark, x) for x in ("landing", "ingested", "ingest_checkpoint"))
    tracking.write.parquet(landing)
    tracking_ingest_stream(spark, landing, table, checkpoint).awaitTermination()
    stored = read_ingested_tracking(spark, table)
    assert stored.count() == stored.select(*KEYS).distinct().count() == tracking.select(*KEYS).distinct().count()


def test_frames_per_minute_resume_after_a_stop(spark, data_root):
    """Deliveries land in two steps with a restart between; counts cover all rows."""
    tracking = read_table(spark, f"{data_root}/sf0.001", "tracking")
    landing, table, checkpoint = (fresh_path(spark, x) for x in ("landing", "per_minute", "per_minute_checkpoint"))
    early = week_from_file("source_file") <= 3
    for part in (tracking.where(early), tracking.where(~early)):
        part.write.mode("append").parquet(landing)
        frames_per_minute_stream(spark, landing, table, checkpoint).awaitTermination()
    got = {(r["gameId"], r["window_start"]): r["rows"] for r in read_frames_per_minute(spark, table).collect()}
    counts = tracking.groupBy("gameId", F.date_trunc("minute", "time").alias("minute")).count()
    assert got == {(r["gameId"], r["minute"]): r["count"] for r in counts.collect()}


def test_resent_outcomes_count_once(spark, data_root):
    tackles = read_table(spark, f"{data_root}/sf0.001", "tackles")
    landing, table, checkpoint = (fresh_path(spark, x) for x in ("landing", "outcomes", "outcomes_checkpoint"))
    half = F.col("playId") % 2 == 0
    for part in (tackles.where(half), tackles.where(~half), tackles.where(half)):
        part.write.mode("append").parquet(landing)
        outcome_upsert_stream(spark, landing, table, checkpoint).awaitTermination()
    outcomes = tackle_outcomes(tackles).groupBy("nflId").agg(F.sum("Class"), F.sum(1 - F.col("Class")))
    assert sorted(map(tuple, latest_outcome_table(spark, table).collect())) == sorted(map(tuple, outcomes.collect()))

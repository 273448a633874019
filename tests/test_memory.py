"""Jobs over large tables group and write rows in shares that stay the same as tables grow."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from huddle.operators import relational
from huddle.plans import publishing, tracking, wide
from huddle.sources import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def writers_per_task(spark, monkeypatch) -> list[str]:
    """How many partitions each later write may keep open in a task."""
    seen, parquet = [], DataFrameWriter.parquet

    def spy(writer, *args, **kwargs):
        seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        return parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return seen


@pytest.mark.parametrize("job", [wide.write_wide_table_parquet, tracking.ingest_tracking_weeks])
def test_weeks_are_written_without_sorting(spark, data_root, monkeypatch, job):
    before, seen = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"), writers_per_task(spark, monkeypatch)
    job(spark, f"{data_root}/sf0.001")
    assert seen == ["64"]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_rows_are_dealt_over_tasks_before_copies_are_counted(spark, data_root, monkeypatch):
    monkeypatch.setattr(relational, "GROUPED_BYTES", 10_000)
    assert "REPARTITION_BY_NUM" in plan(publishing.with_status(load_tables(spark, f"{data_root}/sf0.001"), "tracking"))


def test_frames_are_dealt_over_tasks_before_repeats_are_removed(spark, data_root, monkeypatch):
    monkeypatch.setattr(relational, "GROUPED_BYTES", 10_000)
    assert "REPARTITION_BY_NUM" in plan(tracking.tracking_dedup(spark, f"{data_root}/sf0.001"))


def test_frames_are_dealt_over_tasks_before_repeats_are_counted(spark, data_root, monkeypatch):
    monkeypatch.setattr(relational, "GROUPED_BYTES", 10_000)
    assert "REPARTITION_BY_NUM" in plan(tracking.tracking_quality_report(spark, f"{data_root}/sf0.001"))


def test_frames_are_not_sorted_to_meet_one_large_side(spark, data_root, monkeypatch):
    tables = load_tables(spark, f"{data_root}/sf0.001")
    rows = lambda: wide.wide_table(tables).groupBy("week", "quarter", "Class").count().collect()
    expected = sorted(rows(), key=repr)
    monkeypatch.setattr(wide, "small_tables", lambda sides, _: {name: name != "plays" for name in sides})
    joins = [x for x in plan(wide.wide_table(tables)).splitlines() if "LeftOuter" in x]
    assert any("ShuffledHashJoin" in x for x in joins) and not any("SortMergeJoin" in x for x in joins)
    assert sorted(rows(), key=repr) == expected

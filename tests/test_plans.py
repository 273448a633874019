"""Plan shape: no Python evaluation, no Cartesian products, pruned scans,
and no shuffle of the tracking table for sides proven small."""

from __future__ import annotations

import pytest

from huddle.plans import features, leaderboards, scoring, tracking, wide

JOBS = [
    leaderboards.tackle_leaderboards,
    leaderboards.weekly_club_outcomes,
    wide.labelled_wide_table,
    tracking.tracking_quality_report,
    tracking.tackler_speed_at_contact,
    tracking.orphan_tackles,
    scoring.area_under_roc,
    features.keyed_train_test_split,
    features.clean_stage_counts,
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_feature_table_reads_only_needed_columns(spark, data_root):
    rows = features.clean_feature_rows(spark, f"{data_root}/sf0.001")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    tracking_scans = [line for line in plan.splitlines() if "tracking.parquet" in line]
    assert tracking_scans
    # Tracking columns that no feature needs are never read.
    for line in tracking_scans:
        read = line.split("ReadSchema:")[-1]
        for unused in ("jerseyNumber", "displayName", "event", "x:", "time"):
            assert unused not in read


def test_labelled_rows_skip_unmatched_parts(spark, data_root):
    """A filter on the label drops the games-only and plays-only parts: only
    two tracking scans remain (the fact pass and the outcome key set)."""
    wide_df = wide.wide_table(features.load_tables(spark, f"{data_root}/sf0.001"))
    plan = _plan(wide_df.where("Class IS NOT NULL").select("club", "Class"))
    assert plan.count("tracking.parquet") == 2


@pytest.mark.parametrize(
    "job",
    [tracking.tracking_dedup, tracking.tracking_quality_report, tracking.player_distance_per_game, tracking.play_durations],
    ids=lambda j: j.__name__,
)
def test_dedup_and_audits_use_hash_aggregation(spark, data_root, job):
    """Repeats collapse in hash aggregates with map-side combining, never in
    the sort-based fallback that string payloads of first() would force."""
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan


def test_clean_rows_never_shuffle_tracking_when_sides_are_small(spark, data_root):
    """With every side proven small, the feature rows are one pass over
    tracking with broadcast joins: no shuffle at all."""
    rows = features.clean_feature_rows(spark, f"{data_root}/sf0.001")
    plan = _plan(rows)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_large_sides_shuffle_tracking_once(spark, data_root):
    """When no side may be broadcast, tracking is shuffled once, and the rows are
    those of the joins of small sides."""
    tables = features.load_tables(spark, f"{data_root}/odd")
    broadcast = features.clean_rows(wide.tracked_outcomes(tables, features.SOURCE_COLUMNS))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffled = features.clean_rows(wide.tracked_outcomes(tables, features.SOURCE_COLUMNS, max_broadcast_bytes=0))
        plan = shuffled._jdf.queryExecution().sparkPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line]
        on_tracking = [j for j in joins if "nflId" in j]
        assert len(on_tracking) == 1 and not any("Broadcast" in j for j in joins)
        rows = sorted(map(repr, shuffled.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows and rows == sorted(map(repr, broadcast.collect()))


def test_repeated_games_repeat_rows_on_both_join_paths(spark, data_root):
    tables = features.load_tables(spark, f"{data_root}/sf0.001")
    tables["games"] = tables["games"].unionByName(tables["games"])
    counts = {
        features.clean_rows(wide.tracked_outcomes(tables, features.SOURCE_COLUMNS, size)).count() for size in (0, 64 << 20)
    }
    once = features.clean_feature_rows(spark, f"{data_root}/sf0.001").count()
    assert len(counts) == 1 and once < counts.pop() <= 2 * once


def _shuffled_columns(node) -> list[str]:
    """The output columns of every shuffle in a physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return _shuffled_columns(node.initialPlan())
    own = [node.output().mkString(",")] if node.nodeName() == "Exchange" else []
    children = node.children()
    return own + [x for i in range(children.size()) for x in _shuffled_columns(children.apply(i))]


def test_full_wide_table_shuffles_tracking_once(spark, data_root):
    """When no side may be broadcast, frames are shuffled once, and the rows are those of
    the joins of small sides."""
    tables = features.load_tables(spark, f"{data_root}/odd")
    columns = ["frameId", "club", "playResult", "gameDate", "position"]
    small = wide.wide_table(tables, columns=columns)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        large = wide.wide_table(tables, max_broadcast_bytes=0, columns=columns)
        shuffles = _shuffled_columns(large._jdf.queryExecution().executedPlan())
        assert sum("frameId" in x for x in shuffles) == 1
        large = large.select(small.columns).groupBy(*small.columns).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(map(repr, large)) == sorted(map(repr, small.groupBy(*small.columns).count().collect()))

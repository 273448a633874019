"""Every job with an SQL statement of its result must return exactly what the SQL returns,
on a regular scale and on the copy with NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from huddle.plans import features, forecasts, leaderboards, modelling, publishing, scoring, sides, tracking, wide
from tests.conftest import duck_for, normalise

CASES = [
    (leaderboards.tackle_leaderboards, leaderboards.TACKLE_LEADERBOARDS_SQL),
    (leaderboards.tackle_leaderboards_by_event, leaderboards.TACKLE_LEADERBOARDS_BY_EVENT_SQL),
    (leaderboards.weekly_club_outcomes, leaderboards.WEEKLY_CLUB_OUTCOMES_SQL),
    (leaderboards.player_tackle_rates, leaderboards.PLAYER_TACKLE_RATES_SQL),
    (leaderboards.position_miss_rates, leaderboards.POSITION_MISS_RATES_SQL),
    (leaderboards.miss_rate_by_box, leaderboards.MISS_RATE_BY_BOX_SQL),
    (leaderboards.club_game_records, leaderboards.CLUB_GAME_RECORDS_SQL),
    (leaderboards.miss_rate_by_situation, leaderboards.MISS_RATE_BY_SITUATION_SQL),
    (leaderboards.ball_carrier_elusiveness, leaderboards.BALL_CARRIER_ELUSIVENESS_SQL),
    (leaderboards.player_max_speed_top10, leaderboards.FASTEST_PLAYERS_SQL),
    (wide.write_wide_table_parquet, wide.WIDE_TABLE_ROWS_PER_WEEK_SQL),
    (tracking.tracking_quality_report, tracking.TRACKING_QUALITY_REPORT_SQL),
    (tracking.tracking_dedup, tracking.TRACKING_DEDUP_SQL),
    (tracking.play_durations, tracking.PLAY_DURATIONS_SQL),
    (tracking.player_distance_per_game, tracking.PLAYER_DISTANCE_PER_GAME_SQL),
    (tracking.tackler_speed_at_contact, tracking.TACKLER_SPEED_AT_CONTACT_SQL),
    (tracking.orphan_tackles, tracking.ORPHAN_TACKLES_SQL),
    (tracking.contact_speed_by_position, tracking.CONTACT_SPEED_BY_POSITION_SQL),
    (tracking.weekly_quality_trend, tracking.WEEKLY_QUALITY_TREND_SQL),
    (tracking.pursuit_to_ball_carrier, tracking.PURSUIT_TO_BALL_CARRIER_SQL),
    (tracking.tackle_chances, tracking.TACKLE_CHANCES_SQL),
    (tracking.encode_play_direction, tracking.ENCODE_PLAY_DIRECTION_SQL),
    (tracking.ingest_tracking_weeks, tracking.INGEST_TRACKING_WEEKS_SQL),
    (sides.load_side_tables, sides.LOAD_SIDE_TABLES_SQL),
    (sides.derive_tackle_label, sides.DERIVE_TACKLE_LABEL_SQL),
    (sides.filter_any_outcome, sides.FILTER_ANY_OUTCOME_SQL),
    (sides.penalty_filter, sides.PENALTY_FILTER_SQL),
    (sides.parse_numeric_text, sides.PARSE_NUMERIC_TEXT_SQL),
    (sides.game_clock_seconds, sides.GAME_CLOCK_SECONDS_SQL),
    (sides.player_physical_profile, sides.PLAYER_PHYSICAL_PROFILE_SQL),
    (sides.players_with_outcomes, sides.PLAYERS_WITH_OUTCOMES_SQL),
    (sides.null_profile_plays, sides.NULL_PROFILE_SQL),
    (sides.drop_sparse_columns, sides.DROP_SPARSE_COLUMNS_SQL),
    (scoring.confusion_counts, scoring.CONFUSION_COUNTS_SQL),
    (scoring.binary_metrics, scoring.BINARY_METRICS_SQL),
    (scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    (scoring.weighted_metrics, scoring.WEIGHTED_METRICS_SQL),
    (scoring.roc_curve, scoring.ROC_CURVE_SQL),
    (scoring.area_under_roc, scoring.AREA_UNDER_ROC_SQL),
    (features.clean_feature_table, features.CLEAN_FEATURE_TABLE_SQL),
    (features.class_balance, features.CLASS_BALANCE_SQL),
    (features.variance_profile_features, features.VARIANCE_PROFILE_SQL),
    (features.keyed_train_test_split, features.KEYED_TRAIN_TEST_SPLIT_SQL),
    (features.feature_scaling_stats, features.FEATURE_SCALING_STATS_SQL),
    (features.clean_stage_counts, features.CLEAN_STAGE_COUNTS_SQL),
    (features.drop_low_variance, features.DROP_LOW_VARIANCE_SQL),
    (features.rank_features_by_variance, features.RANK_FEATURES_BY_VARIANCE_SQL),
    (wide.labelled_wide_table, wide.LABELLED_WIDE_TABLE_SQL),
    (forecasts.newest_week_drift, forecasts.NEWEST_WEEK_DRIFT_SQL),
    (publishing.publish_clean_season, publishing.PUBLISH_CLEAN_SEASON_SQL),
    (modelling.balanced_training_rows, modelling.BALANCED_TRAINING_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    got = job(spark, folder).collect()
    want = duck_for(folder).execute(sql).fetchall()
    assert normalise(got) == normalise(want)

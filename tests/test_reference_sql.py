"""Every job with reference SQL returns exactly what the SQL returns.

The SQL runs in DuckDB over the same parquet tables. Rows are compared as bags
(order-free), doubles to 6 decimals.
"""

import duckdb
import pytest

from conftest import as_bag
from liftlog.plans import coaching, dashboard, exports
from liftlog.plans import reference_sql as sql
from liftlog.streaming import insights as insight_stream
from liftlog.streaming import refresh

TABLES = ["workout_sets", "uploads", "body_part_map", "summary_files", "annotations", "model_replies"]

CASES = {
    "build_summary": (exports.build_summary_job, sql.BUILD_SUMMARY_SQL),
    "current_summaries": (exports.current_summaries_job, sql.CURRENT_SUMMARIES_SQL),
    "refresh_summaries_on_upload": (refresh.refresh_summaries_on_upload_job, sql.CURRENT_SUMMARIES_SQL),
    "workout_trends": (dashboard.workout_trends_job, sql.WORKOUT_TRENDS_SQL),
    "current_workout_trends": (coaching.current_workout_trends_job, sql.CURRENT_WORKOUT_TRENDS_SQL),
    "explain_trend_changes": (coaching.explain_trend_changes_job, sql.EXPLAIN_TREND_CHANGES_SQL),
    "weekly_body_part_rpe_from_uploads": (
        coaching.weekly_body_part_rpe_from_uploads, sql.WEEKLY_BODY_PART_RPE_FROM_UPLOADS_SQL),
    "export_summary_csv": (coaching.export_summary_csv_job, sql.EXPORT_SUMMARY_CSV_SQL),
    "clean_annotations": (coaching.clean_annotations_job, sql.CLEAN_ANNOTATIONS_SQL),
    "extract_insights": (coaching.extract_insights_job, sql.EXTRACT_INSIGHTS_SQL),
    "latest_insight_per_group": (coaching.latest_insight_per_group_job, sql.LATEST_INSIGHT_PER_GROUP_SQL),
    "stream_latest_insights": (insight_stream.stream_latest_insights_job, sql.LATEST_INSIGHT_PER_GROUP_SQL),
    "trends_with_latest_insight": (coaching.trends_with_latest_insight_job, sql.TRENDS_WITH_LATEST_INSIGHT_SQL),
    "load_workout_exports": (exports.load_workout_exports, sql.LOAD_WORKOUT_EXPORTS_SQL),
    "complete_sets": (exports.complete_sets_job, sql.COMPLETE_SETS_SQL),
    "order_sets": (exports.order_sets_job, sql.ORDER_SETS_SQL),
    "weekly_training_load": (coaching.weekly_training_load_job, sql.WEEKLY_TRAINING_LOAD_SQL),
    "rpe_imputation_rate": (exports.rpe_imputation_rate_job, sql.RPE_IMPUTATION_RATE_SQL),
    "exercise_name_variants": (exports.exercise_name_variants_job, sql.EXERCISE_NAME_VARIANTS_SQL),
    "stale_annotations": (coaching.stale_annotations_job, sql.STALE_ANNOTATIONS_SQL),
    "exercise_progression": (exports.exercise_progression_job, sql.EXERCISE_PROGRESSION_SQL),
    "weekly_training_time": (exports.weekly_training_time_job, sql.WEEKLY_TRAINING_TIME_SQL),
    "weekly_cardio": (exports.weekly_cardio_job, sql.WEEKLY_CARDIO_SQL),
    "exercise_plateaus": (exports.exercise_plateaus_job, sql.EXERCISE_PLATEAUS_SQL),
    "peer_progress": (exports.peer_progress_job, sql.PEER_PROGRESS_SQL),
    "suggest_body_parts": (exports.suggest_body_parts_job, sql.SUGGEST_BODY_PARTS_SQL),
    "incomplete_sets_report": (exports.incomplete_sets_job, sql.INCOMPLETE_SETS_REPORT_SQL),
    "rpe_from_history": (exports.rpe_from_history_job, sql.RPE_FROM_HISTORY_SQL),
    "rpe_from_session": (exports.rpe_from_session_job, sql.RPE_FROM_SESSION_SQL),
    "enriched_sets": (exports.enriched_sets_job, sql.ENRICHED_SETS_SQL),
    "rpe_fill_sources": (exports.rpe_fill_sources_job, sql.RPE_FILL_SOURCES_SQL),
    "unmapped_exercises": (exports.unmapped_exercises_job, sql.UNMAPPED_EXERCISES_SQL),
    "load_body_part_map": (exports.load_body_part_map_job, sql.LOAD_BODY_PART_MAP_SQL),
    "current_set_log": (exports.current_set_log_job, sql.CURRENT_SET_LOG_SQL),
    "upload_processing_status": (exports.upload_processing_status_job, sql.UPLOAD_PROCESSING_STATUS_SQL),
    "load_summary_files": (dashboard.load_summary_files_job, sql.LOAD_SUMMARY_FILES_SQL),
    "exercise_row_counts": (dashboard.exercise_row_counts_job, sql.EXERCISE_ROW_COUNTS_SQL),
    "supported_exercises": (dashboard.supported_exercises_job, sql.SUPPORTED_EXERCISES_SQL),
    "selectable_groups": (dashboard.selectable_groups_job, sql.SELECTABLE_GROUPS_SQL),
    "group_slice": (dashboard.group_slice_job, sql.GROUP_SLICE_SQL),
    "rejected_annotations": (coaching.rejected_annotations_job, sql.REJECTED_ANNOTATIONS_SQL),
    "weekly_total_volume_by_exercise": (
        dashboard.weekly_total_volume_by_exercise, sql.WEEKLY_TOTAL_VOLUME_BY_EXERCISE_SQL),
    "weekly_total_reps_by_exercise": (dashboard.weekly_total_reps_by_exercise, sql.WEEKLY_TOTAL_REPS_BY_EXERCISE_SQL),
    "weekly_average_rpe_by_exercise": (
        dashboard.weekly_average_rpe_by_exercise, sql.WEEKLY_AVERAGE_RPE_BY_EXERCISE_SQL),
    "weekly_total_volume_by_body_part": (
        dashboard.weekly_total_volume_by_body_part, sql.WEEKLY_TOTAL_VOLUME_BY_BODY_PART_SQL),
    "weekly_total_reps_by_body_part": (
        dashboard.weekly_total_reps_by_body_part, sql.WEEKLY_TOTAL_REPS_BY_BODY_PART_SQL),
    "weekly_average_rpe_by_body_part": (
        dashboard.weekly_average_rpe_by_body_part, sql.WEEKLY_AVERAGE_RPE_BY_BODY_PART_SQL),
    "monthly_total_volume_by_exercise": (
        dashboard.monthly_total_volume_by_exercise, sql.MONTHLY_TOTAL_VOLUME_BY_EXERCISE_SQL),
    "monthly_total_reps_by_exercise": (
        dashboard.monthly_total_reps_by_exercise, sql.MONTHLY_TOTAL_REPS_BY_EXERCISE_SQL),
    "monthly_average_rpe_by_exercise": (
        dashboard.monthly_average_rpe_by_exercise, sql.MONTHLY_AVERAGE_RPE_BY_EXERCISE_SQL),
    "monthly_total_volume_by_body_part": (
        dashboard.monthly_total_volume_by_body_part, sql.MONTHLY_TOTAL_VOLUME_BY_BODY_PART_SQL),
    "monthly_total_reps_by_body_part": (
        dashboard.monthly_total_reps_by_body_part, sql.MONTHLY_TOTAL_REPS_BY_BODY_PART_SQL),
    "monthly_average_rpe_by_body_part": (
        dashboard.monthly_average_rpe_by_body_part, sql.MONTHLY_AVERAGE_RPE_BY_BODY_PART_SQL),
}

# Jobs run on the odd-rows copy too (nulls, repeated rows and repeated keys).
ODD_CASES = [
    "build_summary", "current_summaries", "workout_trends", "load_workout_exports", "enriched_sets",
    "rpe_fill_sources", "load_summary_files", "extract_insights", "latest_insight_per_group",
    "upload_processing_status", "clean_annotations", "current_set_log", "order_sets",
    "weekly_training_load", "rpe_imputation_rate", "exercise_name_variants",
    "stale_annotations", "exercise_progression", "weekly_training_time",
    "weekly_cardio", "explain_trend_changes",
]


def _duckdb_rows(tables_dir: str, statement: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    result = con.execute(statement)
    columns = [d[0] for d in result.description]
    return columns, as_bag(result.fetchall())


def _check(spark, tables_dir, name):
    job, statement = CASES[name]
    columns, expected = _duckdb_rows(tables_dir, statement)
    got_df = job(spark, tables_dir)
    assert got_df.columns == columns
    assert as_bag(got_df.collect()) == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf0001, name):
    _check(spark, sf0001, name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)

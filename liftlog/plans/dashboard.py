"""Jobs over saved weekly summaries: trends, selections and prompt contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.operators.contexts import insight_contexts, training_contexts
from liftlog.operators.trends import (
    all_trends,
    exercise_row_counts,
    group_slice,
    selectable_groups,
    supported_exercises,
    workout_trend,
)
from liftlog.plans import inputs

# The exercise the group-slice report shows: the most common one.
SLICE_EXERCISE = "Bench Press (Barbell)"
CAPPED_CONTEXT_ROWS = 200


def load_summary_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved summaries with dates parsed and reps coerced to whole numbers."""
    return inputs.typed_saved_summary(spark, tables_dir)


def exercise_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows per athlete and exercise."""
    return exercise_row_counts(inputs.saved_summary(spark, tables_dir))


def supported_exercises_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exercises each athlete may chart or annotate (at least 25 summary rows)."""
    return supported_exercises(inputs.saved_summary(spark, tables_dir))


def selectable_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted exercise and body-part lists each athlete can pick from."""
    return selectable_groups(inputs.saved_summary(spark, tables_dir))


def group_slice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows behind the most common exercise's chart, for every athlete tracking it."""
    return group_slice(inputs.typed_saved_summary(spark, tables_dir), "exercise_name", SLICE_EXERCISE)


def workout_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve dashboard trends for every athlete and group."""
    return all_trends(inputs.typed_saved_summary(spark, tables_dir))


def trend_job(period: str, dimension: str, metric: str):
    """A job computing one dashboard trend from the saved summaries."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return workout_trend(inputs.typed_saved_summary(spark, tables_dir), period, dimension, metric)

    job.__name__ = f"{period}ly_{metric}_by_{dimension}"
    job.__doc__ = f"Dashboard trend: {period}ly {metric} per {dimension} for every athlete."
    return job


def weekly_total_volume_by_exercise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly total volume per exercise for every athlete."""
    return trend_job("week", "exercise_name", "total_volume")(spark, tables_dir)


def weekly_total_reps_by_exercise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly total reps per exercise for every athlete."""
    return trend_job("week", "exercise_name", "total_reps")(spark, tables_dir)


def weekly_average_rpe_by_exercise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly set-weighted average RPE per exercise for every athlete."""
    return trend_job("week", "exercise_name", "average_rpe")(spark, tables_dir)


def weekly_total_volume_by_body_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly total volume per body part for every athlete."""
    return trend_job("week", "body_part", "total_volume")(spark, tables_dir)


def weekly_total_reps_by_body_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly total reps per body part for every athlete."""
    return trend_job("week", "body_part", "total_reps")(spark, tables_dir)


def weekly_average_rpe_by_body_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly set-weighted average RPE per body part for every athlete."""
    return trend_job("week", "body_part", "average_rpe")(spark, tables_dir)


def monthly_total_volume_by_exercise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total volume per exercise for every athlete."""
    return trend_job("month", "exercise_name", "total_volume")(spark, tables_dir)


def monthly_total_reps_by_exercise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total reps per exercise for every athlete."""
    return trend_job("month", "exercise_name", "total_reps")(spark, tables_dir)


def monthly_average_rpe_by_exercise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly set-weighted average RPE per exercise for every athlete."""
    return trend_job("month", "exercise_name", "average_rpe")(spark, tables_dir)


def monthly_total_volume_by_body_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total volume per body part for every athlete."""
    return trend_job("month", "body_part", "total_volume")(spark, tables_dir)


def monthly_total_reps_by_body_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total reps per body part for every athlete."""
    return trend_job("month", "body_part", "total_reps")(spark, tables_dir)


def monthly_average_rpe_by_body_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly set-weighted average RPE per body part for every athlete."""
    return trend_job("month", "body_part", "average_rpe")(spark, tables_dir)


def insight_contexts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend group, the trend records and the group's summary records as JSON arrays."""
    return insight_contexts(inputs.typed_saved_summary(spark, tables_dir))


def training_contexts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supported exercise, its records and all the athlete's supported records."""
    return training_contexts(inputs.saved_summary(spark, tables_dir))


def capped_training_contexts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training contexts limited to each athlete's 200 newest summary rows."""
    return training_contexts(inputs.saved_summary(spark, tables_dir), max_context_rows=CAPPED_CONTEXT_ROWS)

"""Filling missing RPE (rating of perceived exertion) of complete sets.

Priority for each complete line of one export file:

1. its own RPE, when the exercise is named;
2. history: the latest earlier RPE of a line of the same file with equal
   exercise name, weight and reps, ordered by workout date then file position
   with undated lines last; no time limit, never looking ahead;
3. session: within the lines of one exact workout timestamp, ordered by exercise
   name (code points, nulls last), weight, reps and file position, the nearest
   preceding history value, else the nearest following one;
4. the default (7.0).

Lines without a workout date always take the default. Lines without an
exercise name or workout name still pass values on within their session.

Both fills are running windows, so they stay linear in the group size.
History groups are keyed by file, exercise, weight and reps, and sessions by
file and timestamp, so no single export lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liftlog.functions.calendar import month_start, week_start
from liftlog.functions.dealing import dealt

#: What tells one export file from another. Without any, all lines are one file.
FILE = ("upload_id", "athlete_id")

# Where a line's final RPE came from.
FILL_SOURCES = ("observed", "history", "session_forward", "session_backward", "default")


def _history_order(entity_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*entity_cols, "exercise_name", "weight", "reps").orderBy(
        F.col("workout_date").asc_nulls_last(), F.col("row_seq").asc()
    )


def _session_order(entity_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*entity_cols, "week_start", "month_start", "workout_date").orderBy(
        F.col("exercise_name").asc_nulls_last(),
        F.col("weight").asc(),
        F.col("reps").asc(),
        F.col("row_seq").asc(),
    )


def with_history_rpe(complete: DataFrame, entity_cols: Sequence[str] = FILE) -> DataFrame:
    """Adds ``history_rpe`` (fill steps 1 and 2).

    It is null when the exercise name is null, even if the line has its own RPE,
    and when no earlier value exists. ``complete`` holds distinct lines.
    """
    named = F.col("exercise_name").isNotNull()
    running = _history_order(entity_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.when(named, F.col("rpe"))
    return complete.withColumn(
        "history_rpe", F.when(named, F.last(own, ignorenulls=True).over(running))
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Adds ``week_start`` and ``month_start`` of the workout date (null when undated)."""
    return df.withColumns(
        {"week_start": week_start("workout_date"), "month_start": month_start("workout_date")}
    )


def with_session_rpe(
    history: DataFrame, colocate_weeks: bool = True, entity_cols: Sequence[str] = FILE
) -> DataFrame:
    """Adds ``session_rpe`` (fill step 3) and ``rpe_fill_source``.

    Sessions are partitioned together with their week and month. Because the
    timestamp fixes both, this changes no result, but it lets the summary
    aggregate (keyed by file, week and month, among others) reuse the same
    partitioning instead of shuffling again.
    """
    df = history if "week_start" in history.columns else with_calendar(history)
    if colocate_weeks:
        df = dealt(df, *entity_cols, "week_start", "month_start")
    dated = F.col("workout_date").isNotNull()
    forward = F.last("history_rpe", ignorenulls=True).over(
        _session_order(entity_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    backward = F.first("history_rpe", ignorenulls=True).over(
        _session_order(entity_cols).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    df = df.withColumns(
        {"_forward": F.when(dated, forward), "_backward": F.when(dated, backward)}
    )
    df = df.withColumn("session_rpe", F.coalesce("_forward", "_backward"))
    return df.withColumn("rpe_fill_source", _fill_source()).drop("_forward", "_backward")


def _fill_source() -> Column:
    return (
        F.when(F.col("workout_date").isNull() | F.col("session_rpe").isNull(), F.lit("default"))
        .when(F.col("exercise_name").isNotNull() & F.col("rpe").isNotNull(), F.lit("observed"))
        .when(F.col("history_rpe").isNotNull(), F.lit("history"))
        .when(F.col("_forward").isNotNull(), F.lit("session_forward"))
        .otherwise(F.lit("session_backward"))
    )


def finalize_rpe(filled: DataFrame, default_rpe: float = 7.0) -> DataFrame:
    """Final ``rpe`` (the default when no fill applies) and ``rpe_was_imputed``."""
    return filled.withColumns(
        {
            "rpe_was_imputed": F.col("rpe").isNull(),
            "rpe": F.coalesce(F.col("session_rpe"), F.lit(float(default_rpe))),
        }
    )

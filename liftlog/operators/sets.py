"""Complete and incomplete set lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPLETE_SET_COLUMNS = [
    "upload_id",
    "row_seq",
    "athlete_id",
    "workout_date",
    "workout_name",
    "exercise_name",
    "set_order",
    "weight",
    "reps",
    "rpe",
    "volume",
]


def _is_complete():
    return F.col("weight").isNotNull() & F.col("reps").isNotNull() & F.col("set_order").isNotNull()


def complete_sets(set_log: DataFrame) -> DataFrame:
    """Lines with weight, reps and set order present, with ``volume = weight × reps``.

    Zero weight or reps are kept; set order is any text and is never parsed; no
    unit conversion is applied. Ids that ``set_log`` doesn't have are left out.
    """
    complete = set_log.where(_is_complete()).withColumn("volume", F.col("weight") * F.col("reps"))
    return complete.select(*(c for c in COMPLETE_SET_COLUMNS if c in complete.columns))


def incomplete_sets_report(set_log: DataFrame) -> DataFrame:
    """Lines the summary drops, with which of weight, reps and set order is missing."""
    return set_log.where(~_is_complete()).select(
        "upload_id",
        "row_seq",
        "athlete_id",
        "exercise_name",
        F.col("weight").isNull().alias("missing_weight"),
        F.col("reps").isNull().alias("missing_reps"),
        F.col("set_order").isNull().alias("missing_set_order"),
    )


def order_sets(complete: DataFrame) -> DataFrame:
    """Complete lines in the order the RPE fill reads them.

    ``history_position`` is a line's place among the lines of its file with the
    same exercise, weight and reps (by date, undated last, then file position);
    ``session_position`` its place within its session (by exercise name with
    nulls last, weight, reps, file position). Rows come back sorted by file,
    exercise, weight, reps, date and position; the global sort is range
    partitioned, so a large file is spread over several tasks.
    """
    history = Window.partitionBy("upload_id", "exercise_name", "weight", "reps").orderBy(
        F.col("workout_date").asc_nulls_last(), "row_seq"
    )
    session = Window.partitionBy("upload_id", "workout_date").orderBy(
        F.col("exercise_name").asc_nulls_last(), "weight", "reps", "row_seq"
    )
    positioned = complete.withColumns(
        {
            "history_position": F.row_number().over(history),
            "session_position": F.when(
                F.col("workout_date").isNotNull(), F.row_number().over(session)
            ),
        }
    )
    return positioned.orderBy(
        "upload_id",
        F.col("exercise_name").asc_nulls_last(),
        "weight",
        "reps",
        F.col("workout_date").asc_nulls_last(),
        "row_seq",
    )


def personal_records(complete: DataFrame) -> DataFrame:
    """Sets that beat every earlier weight at the same or more reps, with that weight.

    Lines of one athlete and exercise are taken by date, then file position. Undated
    and unnamed lines and those without reps don't count.

    A first window keeps the lines that beat all earlier ones at exactly their reps:
    no other line can be a record or a former best. The few that stay are repeated for
    each rep count up to their own, so a running maximum per rep count sees every line
    with as many reps or more.
    """
    keys = ["athlete_id", "exercise_name"]
    order = ["workout_date", "row_seq"]
    earlier = lambda *by: Window.partitionBy(*keys, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    beats = F.coalesce(F.col("weight") > F.col("best"), F.lit(True))
    lines = complete.where("exercise_name is not null and workout_date is not null and reps > 0")
    rising = lines.withColumn("best", F.max("weight").over(earlier("reps"))).where(beats)
    levels = F.collect_set("reps").over(Window.partitionBy(*keys))
    spread = rising.withColumn("levels", levels).withColumn(
        "level", F.explode(F.filter("levels", lambda level: level <= F.col("reps")))
    )
    best = spread.withColumn("best", F.max("weight").over(earlier("level")))
    return best.where((F.col("level") == F.col("reps")) & beats).select(
        "athlete_id", "upload_id", "row_seq", "workout_date", "exercise_name", "weight", "reps",
        F.col("best").alias("previous_weight"),
    )


def exercise_progression(complete: DataFrame) -> DataFrame:
    """Per athlete, exercise, month and rep count: the heaviest weight and the sets done.

    Only dated lines of a named exercise with at least one rep count; the result
    is the strength curve read next to the volume trend. A plain aggregate, so
    map-side partial maxima absorb any hot exercise.
    """
    lines = complete.where(
        F.col("exercise_name").isNotNull() & F.col("workout_date").isNotNull() & (F.col("reps") > 0)
    )
    return lines.groupBy(
        "athlete_id", "exercise_name", F.trunc(F.col("workout_date").cast("date"), "month").alias("month_start"), "reps"
    ).agg(
        F.max("weight").alias("max_weight"),
        F.count(F.lit(1)).alias("n_sets"),
    )

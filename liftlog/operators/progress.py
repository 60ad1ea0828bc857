"""Who is getting stronger, who has stopped, and how athletes compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions.calendar import month_start, week_start
from liftlog.functions.sums import exact_sum
from liftlog.operators.trends import DEFAULT_MIN_ROWS

EXERCISE = ["athlete_id", "exercise_name"]
#: Decimals of progress within which two athletes count as equal.
PROGRESS_DECIMALS = 6


def exercise_plateaus(
    records: DataFrame, summary: DataFrame, min_rows: int = DEFAULT_MIN_ROWS
) -> DataFrame:
    """Per well-recorded exercise: weeks trained since the last record, and the effort.

    ``records`` are personal records, ``summary`` the weekly rows of the same exports.
    An exercise counts with at least ``min_rows`` rows. Its weeks are split behind the
    week of the last record; without a record all are later ones. ``rpe_since_record``
    and ``rpe_until_record`` are the average RPE per set of the two parts, null for an
    empty part. Weeks are added up before the join, so it moves one row a week at most.
    """
    last = records.groupBy(*EXERCISE).agg(F.max(week_start("workout_date")).alias("last_record_week"))
    weeks = summary.groupBy(*EXERCISE, "week_start").agg(
        F.count("*").alias("n_rows"), F.sum("sets").alias("sets"), exact_sum("sum_rpe").alias("sum_rpe")
    )
    since = F.col("last_record_week").isNull() | (F.col("week_start") > F.col("last_record_week"))
    parts = weeks.join(last, EXERCISE, "left").withColumn("since", since)
    for name in ("sets", "sum_rpe"):
        parts = parts.withColumn(f"{name}_since", F.when(F.col("since"), F.col(name)))
        parts = parts.withColumn(f"{name}_until", F.when(~F.col("since"), F.col(name)))
    average = lambda part: F.try_divide(exact_sum(f"sum_rpe_{part}"), F.sum(f"sets_{part}"))
    return (
        parts.groupBy(*EXERCISE)
        .agg(
            F.max("last_record_week").alias("last_record_week"),
            F.count_if("since").alias("weeks_since_record"),
            average("since").alias("rpe_since_record"),
            average("until").alias("rpe_until_record"),
            F.sum("n_rows").alias("n_rows"),
        )
        .where(F.col("n_rows") >= min_rows)
        .drop("n_rows")
    )


def peer_progress(complete: DataFrame) -> DataFrame:
    """Each athlete's strength gain per exercise and month, beside that of all others.

    ``progress`` is a month's heaviest weight over that of the first month, so the unit
    of weight cancels out. Peers are the other athletes as many months after their own
    first month; ``ahead_of`` is the share of them with less progress, equals counting
    half, and null without peers.

    Peers are ranked by counts per value of progress. A popular exercise thus costs one
    short row for each different value, not a sort of all its athletes in one task.
    """
    lines = complete.where(
        "workout_date is not null and exercise_name is not null and weight > 0 and reps > 0"
    )
    months = lines.groupBy(*EXERCISE, month_start("workout_date").alias("month_start")).agg(
        F.max("weight").alias("top_weight")
    )
    own = Window.partitionBy(*EXERCISE).orderBy("month_start")
    first = lambda column: F.first(column).over(own)
    number = lambda day: F.year(day) * 12 + F.month(day)
    gains = months.select(
        *EXERCISE,
        "month_start",
        (number(F.col("month_start")) - number(first("month_start"))).cast("long").alias("months_in"),
        "top_weight",
        (F.col("top_weight") / first("top_weight")).alias("progress"),
    ).where("months_in > 0")
    gains = gains.withColumn("level", F.round("progress", PROGRESS_DECIMALS))

    group = ["exercise_name", "months_in"]
    levels = gains.groupBy(*group, "level").agg(F.count("*").alias("equal"))
    upwards = Window.partitionBy(*group).orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.select(
        *group,
        "level",
        "equal",
        F.coalesce(F.sum("equal").over(upwards), F.lit(0)).alias("less"),
        (F.sum("equal").over(Window.partitionBy(*group)) - 1).alias("peers"),
    )
    ahead_of = F.try_divide(F.col("less") + (F.col("equal") - 1) / 2, F.col("peers"))
    return gains.join(ranked, [*group, "level"]).select(
        *EXERCISE, "month_start", "months_in", "top_weight", "progress", "peers", ahead_of.alias("ahead_of")
    )


def _words(name: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{Nd}\p{M}]+"), F.lit(0)))


def suggest_body_parts(unmapped: DataFrame, body_parts: DataFrame) -> DataFrame:
    """A body part for each unmapped exercise name, from the listed name most like it.

    Likeness is the share of words in both names among those in either, whatever their
    case, order and punctuation; ties go to the name that sorts first. A name that
    shares no word with the map gets nulls and likeness 0. Names meet the map through
    their words, so none is compared with entries it has nothing in common with.
    """
    names = unmapped.select("exercise_name", "n_lines", _words("exercise_name").alias("words"))
    listed = body_parts.where("body_part is not null").select(
        F.col("exercise_name").alias("similar_exercise"), "body_part", _words("exercise_name").alias("words")
    )
    shared = (
        names.select("exercise_name", F.size("words").alias("n"), F.explode("words").alias("word"))
        .join(
            listed.select("similar_exercise", "body_part", F.size("words").alias("m"), F.explode("words").alias("word")),
            "word",
        )
        .groupBy("exercise_name", "n", "similar_exercise", "body_part", "m")
        .agg(F.count("*").alias("both"))
    )
    likeness = F.col("both") / (F.col("n") + F.col("m") - F.col("both"))
    best = shared.groupBy("exercise_name").agg(
        F.min(F.struct((-likeness).alias("unlike"), "similar_exercise", "body_part")).alias("best")
    )
    return names.join(best, "exercise_name", "left").select(
        "exercise_name",
        "n_lines",
        "best.similar_exercise",
        "best.body_part",
        F.coalesce(-F.col("best.unlike"), F.lit(0.0)).alias("similarity"),
    )

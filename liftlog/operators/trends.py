"""Dashboard trends over weekly summaries.

A trend sums one measure and the set count per period (week or month) and group
(exercise or body part). Only well-recorded exercises count: those with at least
``min_rows`` summary rows for the athlete (rows, not sets; exact names). The
threshold is applied before grouping, so body-part totals omit rare exercises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions.cleaning import nan_to_null
from liftlog.functions.sums import exact_sum

PERIODS = {"week": "week_start", "month": "month_start"}
DIMENSIONS = ("exercise_name", "body_part")
# Metric name -> the summary column it sums.
METRICS = {"total_volume": "total_volume", "total_reps": "total_reps", "average_rpe": "sum_rpe"}

DEFAULT_MIN_ROWS = 25
ENTITY = ("athlete_id",)

TREND_COLUMNS = [
    "athlete_id",
    "period",
    "dimension",
    "metric",
    "date",
    "group_label",
    "sets",
    "metric_value",
]


def _check(period: str, dimension: str, metric: str) -> None:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {sorted(PERIODS)}, got {period!r}")
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}, got {dimension!r}")
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}, got {metric!r}")


def exercise_row_counts(summary: DataFrame, entity_cols: Sequence[str] = ENTITY) -> DataFrame:
    """Summary rows per athlete and non-null exercise name (repeated rows count)."""
    return (
        summary.where(F.col("exercise_name").isNotNull())
        .groupBy(*entity_cols, "exercise_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def supported_exercises(
    summary: DataFrame, min_rows: int = DEFAULT_MIN_ROWS, entity_cols: Sequence[str] = ENTITY
) -> DataFrame:
    """Exercises with at least ``min_rows`` summary rows (inclusive)."""
    return exercise_row_counts(summary, entity_cols).where(F.col("n_rows") >= min_rows)


def keep_supported(
    summary: DataFrame, min_rows: int = DEFAULT_MIN_ROWS, entity_cols: Sequence[str] = ENTITY
) -> DataFrame:
    """Only rows of supported exercises.

    The counts are a grouped aggregate (partial counts per task) and the filter a
    left-semi join, which adaptive execution can split when one athlete and
    exercise is far larger than the rest.
    """
    supported = supported_exercises(summary, min_rows, entity_cols).select(*entity_cols, "exercise_name")
    return summary.join(supported, [*entity_cols, "exercise_name"], "left_semi")


def _measures(df: DataFrame) -> list[Column]:
    return [
        F.col("sets"),
        nan_to_null("total_volume").alias("total_volume"),
        F.col("total_reps"),
        nan_to_null("sum_rpe").alias("sum_rpe"),
    ]


def _sums() -> list[Column]:
    # NaN was turned into null; sums skip nulls and are 0 when nothing remains.
    return [
        F.sum("sets").alias("sets"),
        F.coalesce(exact_sum("total_volume"), F.lit(0.0)).alias("total_volume"),
        F.coalesce(F.sum("total_reps"), F.lit(0)).cast("long").alias("total_reps"),
        F.coalesce(exact_sum("sum_rpe"), F.lit(0.0)).alias("sum_rpe"),
    ]


def _average(sum_rpe: Column, sets: Column) -> Column:
    """Set-weighted mean RPE, a ratio of sums; null when there are no sets."""
    return F.when(sets != 0, sum_rpe / sets)


def workout_trend(
    typed_summary: DataFrame,
    period: str,
    dimension: str,
    metric: str,
    value: str | None = None,
    min_rows: int = DEFAULT_MIN_ROWS,
    entity_cols: Sequence[str] = ENTITY,
) -> DataFrame:
    """One dashboard trend: ``entity…, date, group_label, <measure>, sets, metric_value``.

    ``typed_summary`` has whole-number ``total_reps``. ``value`` keeps a single
    exercise or body part (after the support threshold). The measure column is
    ``total_volume``, ``total_reps`` or ``sum_rpe``; ``metric_value`` is that sum,
    or ``sum_rpe / sets`` for average RPE. Reps stay whole numbers.
    """
    _check(period, dimension, metric)
    kept = keep_supported(typed_summary, min_rows, entity_cols)
    kept = kept.where(F.col(dimension).isNotNull())
    if value is not None:
        kept = kept.where(F.col(dimension) == F.lit(value))
    measure = METRICS[metric]
    grouped = kept.select(
        *entity_cols,
        F.col(PERIODS[period]).alias("date"),
        F.col(dimension).alias("group_label"),
        *_measures(kept),
    ).groupBy(*entity_cols, "date", "group_label").agg(*_sums())
    if metric == "average_rpe":
        metric_value = _average(F.col("sum_rpe"), F.col("sets"))
    else:
        metric_value = F.col(measure)
    return grouped.select(
        *entity_cols, "date", "group_label", measure, "sets", metric_value.alias("metric_value")
    )


def _period_group_pairs() -> Column:
    """The four (period, dimension) views of one summary row."""
    return F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("period"),
                    F.lit(d).alias("dimension"),
                    F.col(col).alias("date"),
                    F.col(d).alias("group_label"),
                )
                for p, col in PERIODS.items()
                for d in DIMENSIONS
            ]
        )
    )


def trend_rollup(
    typed_summary: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    entity_cols: Sequence[str] = ENTITY,
) -> DataFrame:
    """Sums of every measure per entity, period, dimension, date and group, in one pass.

    Each kept summary row is viewed four times (week/month × exercise/body part)
    and one aggregate produces all groups; map-side partial sums collapse the
    copies before the shuffle. Columns: ``entity…, period, dimension, date,
    group_label, sets, total_volume, total_reps, sum_rpe``.
    """
    kept = keep_supported(typed_summary, min_rows, entity_cols)
    views = kept.select(*entity_cols, _period_group_pairs().alias("v"), *_measures(kept))
    views = views.select(
        *entity_cols, "v.period", "v.dimension", "v.date", "v.group_label",
        "sets", "total_volume", "total_reps", "sum_rpe",
    ).where(F.col("group_label").isNotNull())
    return views.groupBy(*entity_cols, "period", "dimension", "date", "group_label").agg(*_sums())


def trends_from_rollup(rollup: DataFrame, entity_cols: Sequence[str] = ENTITY) -> DataFrame:
    """The rollup with one row per metric: ``metric`` and its double ``metric_value``."""
    metric_rows = F.explode(
        F.array(
            F.struct(F.lit("total_volume").alias("metric"), F.col("total_volume").cast("double").alias("metric_value")),
            F.struct(F.lit("total_reps").alias("metric"), F.col("total_reps").cast("double").alias("metric_value")),
            F.struct(
                F.lit("average_rpe").alias("metric"),
                _average(F.col("sum_rpe"), F.col("sets")).alias("metric_value"),
            ),
        )
    )
    return rollup.select(
        *entity_cols, "period", "dimension", "date", "group_label", "sets",
        "total_volume", "total_reps", "sum_rpe", metric_rows.alias("m"),
    ).select(
        *entity_cols, "period", "dimension", "m.metric", "date", "group_label", "sets", "m.metric_value",
        "total_volume", "total_reps", "sum_rpe",
    )


def all_trends(
    typed_summary: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    entity_cols: Sequence[str] = ENTITY,
) -> DataFrame:
    """All twelve trends (2 periods × 2 dimensions × 3 metrics) for every entity and group."""
    rolled = trends_from_rollup(trend_rollup(typed_summary, min_rows, entity_cols), entity_cols)
    return rolled.select(*entity_cols, *TREND_COLUMNS[1:])


def selectable_groups(
    summary: DataFrame, min_rows: int = DEFAULT_MIN_ROWS, entity_cols: Sequence[str] = ENTITY
) -> DataFrame:
    """Per entity and dimension, the sorted distinct groups a user can pick.

    Sorting is by code point (upper case before lower case; a trailing space is a
    separate entry). Dimensions with no non-null value give no row.
    """
    kept = keep_supported(summary, min_rows, entity_cols)
    pairs = kept.select(
        *entity_cols,
        F.explode(
            F.array(
                *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS]
            )
        ).alias("p"),
    ).select(*entity_cols, "p.dimension", "p.value").where(F.col("value").isNotNull())
    return pairs.groupBy(*entity_cols, "dimension").agg(
        F.array_sort(F.collect_set("value")).alias("groups")
    )


def group_slice(
    typed_summary: DataFrame,
    dimension: str,
    value: str,
    min_rows: int = DEFAULT_MIN_ROWS,
    entity_cols: Sequence[str] = ENTITY,
) -> DataFrame:
    """The summary rows behind one chart selection (exact match, repeated rows kept)."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}, got {dimension!r}")
    kept = keep_supported(typed_summary, min_rows, entity_cols)
    columns = [c for c in typed_summary.columns]
    return kept.where(F.col(dimension) == F.lit(value)).select(*columns)


def weekly_training_load(typed_summary: DataFrame, entity_cols: Sequence[str] = ENTITY) -> DataFrame:
    """Per entity and week: total sets, volume and reps, and set-weighted average RPE.

    Every summary row counts (no support threshold); ``average_rpe`` is the ratio
    of summed RPE to summed sets, null when there are no sets.
    """
    week = typed_summary.select(*entity_cols, F.col("week_start").alias("week_start"), *_measures(typed_summary))
    totals = week.where(F.col("week_start").isNotNull()).groupBy(*entity_cols, "week_start").agg(*_sums())
    return totals.select(
        *entity_cols,
        "week_start",
        "sets",
        "total_volume",
        "total_reps",
        _average(F.col("sum_rpe"), F.col("sets")).alias("average_rpe"),
    )


#: A smaller difference between two weeks is rounding, not change.
LEAST_CHANGE = 1e-6


def trend_changes(
    typed_summary: DataFrame, min_rows: int = DEFAULT_MIN_ROWS, entity_cols: Sequence[str] = ENTITY
) -> DataFrame:
    """What changed in each exercise since the week it was last trained, and in the others.

    One row per entity, supported exercise and week with rows, except the exercise's
    first week. ``other_rpe`` is the average RPE of all other supported exercises in that
    week, a ratio of sums, and ``other_rpe_change`` compares it with the same figure in
    the exercise's previous week. Both are null where there are no other exercises.

    Rows are added up per exercise and week first. Everything after that works on at
    most one row for each, however many rows the summary has.
    """
    exercise, week = [*entity_cols, "exercise_name"], [*entity_cols, "week_start"]
    kept = keep_supported(typed_summary, min_rows, entity_cols).where("week_start is not null")
    weekly = kept.select(*exercise, "week_start", *_measures(kept)).groupBy(*exercise, "week_start").agg(*_sums())
    of_all = Window.partitionBy(*week)
    others = {c: F.sum(c).over(of_all) - F.col(c) for c in ("sum_rpe", "sets")}
    figures = {
        "volume": F.col("total_volume"),
        "reps": F.col("total_reps").cast("double"),
        "rpe": _average(F.col("sum_rpe"), F.col("sets")),
        "other_rpe": _average(others["sum_rpe"], others["sets"]),
    }
    weekly = weekly.select(*exercise, "week_start", *(value.alias(name) for name, value in figures.items()))
    before = Window.partitionBy(*exercise).orderBy("week_start")
    changes = []
    for name in figures:
        change = F.col(name) - F.lag(name).over(before)
        changes.append(F.when(F.abs(change) < LEAST_CHANGE, 0.0).otherwise(change).alias(f"{name}_change"))
    compared = weekly.select("*", F.lag("week_start").over(before).alias("previous_week"), *changes)
    return compared.where("previous_week is not null").select(
        *exercise, "week_start", "previous_week",
        "volume_change", "reps_change", "rpe_change", "other_rpe", "other_rpe_change",
    )

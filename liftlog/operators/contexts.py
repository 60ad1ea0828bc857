"""The record sets a coaching prompt embeds, built for every group in one job.

A prompt shows a *focus* (what the athlete is looking at) and a *context* (the
summary rows behind it), each as a JSON array of records. Records are collected
per group with ``collect_list`` and ordered with ``array_sort``; a context that
many groups share is built once and joined to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions.records import json_safe, records_json, sorted_record_list
from liftlog.operators.trends import (
    DEFAULT_MIN_ROWS,
    DIMENSIONS,
    ENTITY,
    keep_supported,
    trend_rollup,
)
from liftlog.schemas import SUMMARY_KEYS

RECORD_COLUMNS = [*SUMMARY_KEYS, "sets", "total_volume", "total_reps", "sum_rpe"]


def _summary_record(df: DataFrame) -> Column:
    return F.struct(*json_safe(df, RECORD_COLUMNS))


def _summary_order() -> list[Column]:
    return [F.col(c) for c in SUMMARY_KEYS]


def insight_contexts(
    typed_summary: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    entity_cols: Sequence[str] = ENTITY,
    max_context_rows: int | None = None,
    period: str | None = None,
    dimension: str | None = None,
    metric: str | None = None,
    value: str | None = None,
    groups_wanted: DataFrame | None = None,
) -> DataFrame:
    """Per trend group: the trend rows (focus) and that group's kept summary rows (context).

    Focus records hold ``date, group_label, <measure>, sets, metric_value`` in date
    order, where the measure is the metric's summed column. Context records are the
    group's rows of supported exercises, as restored summary rows without the
    entity, ordered by the five summary keys. With ``max_context_rows`` a group's
    context keeps only its newest rows. ``period``, ``dimension``, ``metric`` and
    ``value`` narrow the result to one dashboard selection; ``groups_wanted`` keeps the
    groups it lists by entity, period, dimension, metric and label.
    """
    rollup = trend_rollup(typed_summary, min_rows, entity_cols)
    for name, wanted in {"period": period, "dimension": dimension, "group_label": value}.items():
        if wanted is not None:
            rollup = rollup.where(F.col(name) == F.lit(wanted))
    # Each group's periods are collected and sorted once, then rendered as the
    # focus array of each metric.
    period_row = F.struct(
        F.col("date").cast("string").alias("date"),
        F.col("sets"),
        F.col("total_volume"),
        F.col("total_reps"),
        F.col("sum_rpe"),
    )
    groups = rollup.groupBy(*entity_cols, "period", "dimension", "group_label").agg(
        F.count(F.lit(1)).alias("n_focus"),
        sorted_record_list(period_row, [F.col("date")]).alias("_periods"),
    )

    def focus_array(source: str, metric_value) -> Column:
        return records_json(
            F.transform(
                "_periods",
                lambda p: F.struct(
                    p["date"].alias("date"),
                    F.col("group_label").alias("group_label"),
                    p[source].alias(source),
                    p["sets"].alias("sets"),
                    metric_value(p).alias("metric_value"),
                ),
            )
        )

    per_metric = {
        "total_volume": focus_array("total_volume", lambda p: p["total_volume"]),
        "total_reps": focus_array("total_reps", lambda p: p["total_reps"].cast("double")),
        "average_rpe": focus_array(
            "sum_rpe", lambda p: F.when(p["sets"] != 0, p["sum_rpe"] / p["sets"])
        ),
    }
    wanted_metrics = [m for m in per_metric if metric is None or m == metric]
    focus = groups.select(
        *entity_cols, "period", "dimension", "group_label", "n_focus",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), per_metric[m].alias("focus_json")) for m in wanted_metrics])
        ).alias("f"),
    ).select(*entity_cols, "period", "dimension", "f.metric", "group_label", "n_focus", "f.focus_json")
    if groups_wanted is not None:
        # Before the context, which is much longer and shared by a group's six trends.
        focus = focus.join(groups_wanted, [*entity_cols, "period", "dimension", "metric", "group_label"], "left_semi")

    kept = keep_supported(typed_summary, min_rows, entity_cols)
    per_dimension = kept.select(
        *entity_cols,
        *RECORD_COLUMNS,
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in DIMENSIONS])
        ).alias("g"),
    ).select(*entity_cols, *RECORD_COLUMNS, "g.dimension", F.col("g.label").alias("group_label"))
    per_dimension = per_dimension.where(F.col("group_label").isNotNull())
    if dimension is not None:
        per_dimension = per_dimension.where(F.col("dimension") == F.lit(dimension))
    if value is not None:
        per_dimension = per_dimension.where(F.col("group_label") == F.lit(value))
    if max_context_rows is not None:
        per_dimension = newest_rows(
            per_dimension, [*entity_cols, "dimension", "group_label"], _newest_first(), max_context_rows
        )
    context = per_dimension.groupBy(*entity_cols, "dimension", "group_label").agg(
        F.count(F.lit(1)).alias("n_context"),
        records_json(sorted_record_list(_summary_record(per_dimension), _summary_order())).alias("context_json"),
    )
    joined = focus.join(context, [*entity_cols, "dimension", "group_label"], "inner")
    return joined.select(
        *entity_cols, "period", "dimension", "metric", "group_label",
        "n_focus", "n_context", "focus_json", "context_json",
    )


def _newest_first() -> list[Column]:
    """Newest summary rows first: greatest week, then month; ties by the names ascending."""
    return [
        F.col("week_start").desc_nulls_last(),
        F.col("month_start").desc_nulls_last(),
        F.col("body_part").asc_nulls_last(),
        F.col("workout_name").asc_nulls_last(),
        F.col("exercise_name").asc_nulls_last(),
    ]


def newest_rows(
    df: DataFrame,
    entity_cols: Sequence[str],
    newest_first: Sequence[Column],
    n: int,
    salt_buckets: int = 32,
) -> DataFrame:
    """The ``n`` first rows per entity in ``newest_first`` order.

    Done in two rounds so that no entity has to be sorted by one task: rows are
    first cut to ``n`` within (entity, hash bucket) groups, then the at most
    ``n × salt_buckets`` survivors per entity are cut to ``n``. The result is
    exact; equal rows are interchangeable.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    first_round = Window.partitionBy(*entity_cols, "_bucket").orderBy(*newest_first)
    survivors = salted.withColumn("_rank", F.row_number().over(first_round)).where(F.col("_rank") <= n)
    second_round = Window.partitionBy(*entity_cols).orderBy(*newest_first)
    return (
        survivors.withColumn("_rank", F.row_number().over(second_round))
        .where(F.col("_rank") <= n)
        .drop("_rank", "_bucket")
    )


def training_contexts(
    summary: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    max_context_rows: int | None = None,
    entity_cols: Sequence[str] = ENTITY,
    annotated: DataFrame | None = None,
) -> DataFrame:
    """Per supported exercise: its rows (focus) and all supported rows of the entity (context).

    Rows are taken as they are: ``total_reps`` keeps its saved text; NaN becomes
    JSON null. With ``max_context_rows`` the context keeps only that many newest
    rows (greatest week, then month; ties by body part, workout and exercise),
    listed oldest first. The context is built once per entity and joined to each
    of its exercises. With ``annotated`` only the exercises named there are built,
    and only the rows of its entities are read further than the scan.
    """
    if annotated is not None and entity_cols:
        summary = summary.join(annotated, list(entity_cols), "left_semi")
    kept = keep_supported(summary, min_rows, entity_cols)
    records = kept.select(*entity_cols, *RECORD_COLUMNS)
    focus_rows = records
    if annotated is not None:
        focus_rows = records.join(annotated, [*entity_cols, "exercise_name"], "left_semi")
    focus = focus_rows.groupBy(*entity_cols, "exercise_name").agg(
        F.count(F.lit(1)).alias("n_focus"),
        records_json(sorted_record_list(_summary_record(records), _summary_order())).alias("focus_json"),
    )
    context_rows = records
    if max_context_rows is not None:
        context_rows = newest_rows(records, entity_cols, _newest_first(), max_context_rows)
    context = context_rows.groupBy(*entity_cols).agg(
        F.count(F.lit(1)).alias("n_context"),
        records_json(sorted_record_list(_summary_record(context_rows), _summary_order())).alias("context_json"),
    )
    if entity_cols:
        joined = focus.join(context, list(entity_cols), "inner")
    else:
        # One shared context of one row, which grows with the log and so is not broadcast.
        joined = focus.withColumn("_all", F.lit(1)).join(context.withColumn("_all", F.lit(1)), "_all")
    return joined.select(*entity_cols, "exercise_name", "n_focus", "n_context", "focus_json", "context_json")

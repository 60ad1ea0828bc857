"""Coaching prompts and chat-format training examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions.cleaning import strip_unicode_space
from liftlog.operators.trends import DEFAULT_MIN_ROWS, ENTITY, exercise_row_counts

FOCUS = "{focus}"
CONTEXT = "{context}"

# The wording used when a job is given none. The two JSON arrays take the places of
# ``{focus}`` and ``{context}``; everything else is sent as it stands.
DEFAULT_TEMPLATE = """Act as the coach of the lifter whose diary follows. Reply to the lifter directly.

CHART (JSON, one object per period): {focus}

DIARY (JSON, one object per exercise and period, what the chart was drawn from): {context}

Write three short paragraphs, each naming the dates and numbers it rests on.
First, what has changed in the chart since its early periods.
Second, which entries of the diary best explain that change; say so if none does.
Third, one thing to do differently in the coming weeks, with a number to aim for.
"""


def render_prompt(focus_json: Column, context_json: Column, template: str = DEFAULT_TEMPLATE) -> Column:
    """The template with the focus array, then the context array, filled in.

    Each placeholder must occur exactly once, focus first; the arrays are inserted
    verbatim so they parse back unchanged.
    """
    if template.count(FOCUS) != 1 or template.count(CONTEXT) != 1:
        raise ValueError("template needs exactly one {focus} and one {context}")
    head, rest = template.split(FOCUS)
    if CONTEXT not in rest:
        raise ValueError("{focus} must come before {context} in the template")
    middle, tail = rest.split(CONTEXT)
    return F.concat(F.lit(head), focus_json, F.lit(middle), context_json, F.lit(tail))


def insight_prompts(contexts: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One prompt per trend group of ``insight_contexts``."""
    keys = [c for c in contexts.columns if c not in ("n_focus", "n_context", "focus_json", "context_json")]
    return contexts.select(
        *keys, render_prompt(F.col("focus_json"), F.col("context_json"), template).alias("prompt")
    )


def clean_annotations(annotations: DataFrame) -> DataFrame:
    """Coach answers ready for training: outer white space stripped, all else kept."""
    return annotations.select(
        "annotation_id", "athlete_id", "exercise_name", strip_unicode_space("ideal_response").alias("answer")
    )


def chat_messages(prompt: Column, answer: Column) -> Column:
    """A user turn with the prompt, then an assistant turn with the answer."""
    return F.array(
        F.struct(F.lit("user").alias("role"), prompt.alias("content")),
        F.struct(F.lit("assistant").alias("role"), answer.alias("content")),
    )


def training_dataset(
    contexts: DataFrame,
    annotations: DataFrame,
    template: str = DEFAULT_TEMPLATE,
    entity_cols: Sequence[str] = ENTITY,
) -> DataFrame:
    """One chat example per annotation of a supported exercise.

    ``contexts`` is ``training_contexts``. The match on exercise name is exact.
    Repeated annotations give repeated examples and empty answers are kept.
    """
    cleaned = clean_annotations(annotations)
    joined = cleaned.join(contexts, [*entity_cols, "exercise_name"], "inner")
    prompt = render_prompt(F.col("focus_json"), F.col("context_json"), template)
    return joined.select(
        "annotation_id",
        *entity_cols,
        "exercise_name",
        "n_focus",
        "n_context",
        "answer",
        chat_messages(prompt, F.col("answer")).alias("messages"),
    )


def rejected_annotations(
    annotations: DataFrame,
    summary: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    entity_cols: Sequence[str] = ENTITY,
) -> DataFrame:
    """Annotations that give no example, with the exercise's row count and a reason.

    ``unknown`` when the athlete has no summary row with exactly that name,
    ``unsupported`` when it has fewer than ``min_rows``.
    """
    counts = exercise_row_counts(summary, entity_cols)
    joined = annotations.join(counts, [*entity_cols, "exercise_name"], "left").withColumn(
        "n_rows", F.coalesce("n_rows", F.lit(0)).cast("long")
    )
    return joined.where(F.col("n_rows") < min_rows).select(
        "annotation_id",
        *entity_cols,
        "exercise_name",
        "n_rows",
        F.when(F.col("n_rows") == 0, F.lit("unknown")).otherwise(F.lit("unsupported")).alias("reason"),
    )


def stale_annotations(
    annotations: DataFrame,
    summary: DataFrame,
    entity_cols: Sequence[str] = ENTITY,
) -> DataFrame:
    """Per annotation, the summary rows of its exercise dated after the answer was written.

    ``n_rows_after`` counts the athlete's rows with exactly that exercise name and
    a ``week_start`` after the day of ``written_at``; ``last_week_start`` is the
    newest such week and ``stale`` says whether there is any, so coaches can
    review answers written against an older history.

    Rows are first counted per exercise and week, then merged with the
    annotations and summed from the newest week backwards in one window per
    athlete and exercise; that window holds at most one row per calendar week
    plus the annotations, however many rows the summary has.
    """
    keys = [*entity_cols, "exercise_name"]
    weekly = (
        summary.where(F.col("exercise_name").isNotNull() & F.col("week_start").isNotNull())
        .groupBy(*keys, "week_start")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            *keys,
            F.col("week_start").alias("t"),
            F.lit(0).alias("kind"),
            "n",
            F.lit(None).cast("long").alias("annotation_id"),
            F.lit(None).cast("timestamp_ntz").alias("written_at"),
        )
    )
    notes = annotations.select(
        *keys,
        F.col("written_at").cast("date").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("long").alias("n"),
        "annotation_id",
        "written_at",
    )
    # Newest first; on the same day an annotation precedes that day's week rows,
    # which therefore do not count as after it.
    newer = (
        Window.partitionBy(*keys)
        .orderBy(F.col("t").desc(), F.col("kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = weekly.unionByName(notes).select(
        "*",
        F.coalesce(F.sum("n").over(newer), F.lit(0)).alias("n_rows_after"),
        F.max(F.when(F.col("kind") == 0, F.col("t"))).over(newer).alias("last_week_start"),
    )
    return merged.where(F.col("kind") == 1).select(
        "annotation_id",
        *entity_cols,
        "exercise_name",
        "written_at",
        F.col("n_rows_after").cast("long").alias("n_rows_after"),
        "last_week_start",
        (F.col("n_rows_after") > 0).alias("stale"),
    )


__all__ = [
    "DEFAULT_MIN_ROWS",
    "DEFAULT_TEMPLATE",
    "chat_messages",
    "clean_annotations",
    "insight_prompts",
    "rejected_annotations",
    "stale_annotations",
    "render_prompt",
    "training_dataset",
]

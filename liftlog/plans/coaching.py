"""Jobs that turn trends into prompts, model insights and training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.operators.contexts import insight_contexts, training_contexts
from liftlog.operators.insights import (
    GROUP_KEYS,
    Completion,
    batch_completions,
    chat_requests,
    extract_insights,
    insights_for_prompts,
    latest_insight_per_group,
    offline_completion,
    trends_with_latest_insight,
)
from liftlog.operators.prompts import (
    DEFAULT_TEMPLATE,
    clean_annotations,
    insight_prompts,
    rejected_annotations,
    render_prompt,
    stale_annotations,
    training_dataset,
)
from liftlog.operators.snapshots import current_uploads
from liftlog.operators.trends import all_trends, trend_changes, weekly_training_load, workout_trend
from liftlog.plans import inputs
from liftlog.plans.exports import current_summary_rows
from liftlog.sinks.files import append_training_jsonl, write_summary_csv
from liftlog.workspace import job_dir, materialize, new_run_dir

INSIGHT_COLUMNS = [
    "athlete_id", "period", "dimension", "metric", "group_label",
    "n_focus", "n_context", "prompt", "insight",
]


def _current_typed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current summaries with reps truncated toward zero per row, as trends need."""
    return current_summary_rows(spark, tables_dir).withColumn("total_reps", F.col("total_reps").cast("long"))


def current_workout_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve trends from summaries built from each athlete's newest export."""
    return all_trends(_current_typed_summary(spark, tables_dir))


def weekly_training_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete and week, from newest exports: sets, volume, reps and set-weighted RPE.

    All mapped exercises count, supported or not; weeks spanning two months add
    up both halves.
    """
    return weekly_training_load(_current_typed_summary(spark, tables_dir))


def explain_trend_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What rose or fell in each exercise of the newest exports, with the effort in all others."""
    return trend_changes(_current_typed_summary(spark, tables_dir))


def weekly_body_part_rpe_from_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exports to one answer: weekly set-weighted RPE per body part, newest exports only."""
    return workout_trend(_current_typed_summary(spark, tables_dir), "week", "body_part", "average_rpe")


def trend_insights(
    spark: SparkSession,
    typed_summary: DataFrame,
    complete: Completion,
    store_dir: str,
    template: str = DEFAULT_TEMPLATE,
    period: str | None = None,
    dimension: str | None = None,
    metric: str | None = None,
    value: str | None = None,
    min_rows: int = 25,
    max_context_rows: int | None = None,
) -> DataFrame:
    """Insight text for every trend group, or for one dashboard selection.

    ``typed_summary`` has whole-number reps. Each group's prompt is sent once to
    ``complete``; replies are stored in ``store_dir`` by request id before use.
    ``period``, ``dimension``, ``metric`` and ``value`` narrow the groups;
    ``max_context_rows`` keeps only each group's newest context rows.
    """
    contexts = materialize(
        insight_contexts(
            typed_summary,
            min_rows=min_rows,
            max_context_rows=max_context_rows,
            period=period,
            dimension=dimension,
            metric=metric,
            value=value,
        )
    )
    prompt = render_prompt(F.col("focus_json"), F.col("context_json"), template)
    prompts = contexts.select(*GROUP_KEYS, "n_focus", "n_context", prompt.alias("prompt"))
    return insights_for_prompts(spark, prompts, complete, store_dir).select(*INSIGHT_COLUMNS)


def trend_insights_job(
    spark: SparkSession,
    tables_dir: str,
    complete: Completion = offline_completion,
    template: str = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Coaching insight for every trend group of the saved summaries.

    Each prompt is sent once to ``complete`` and the reply is stored by request
    id before use. The default model is the offline stand-in.
    """
    store = f"{new_run_dir(spark, 'trend_insights')}/replies"
    return trend_insights(spark, inputs.typed_saved_summary(spark, tables_dir), complete, store, template)


def current_trend_insights_job(
    spark: SparkSession,
    tables_dir: str,
    complete: Completion = offline_completion,
    template: str = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Coaching insight for every trend group of summaries built from newest exports."""
    store = f"{new_run_dir(spark, 'current_trend_insights')}/replies"
    typed = materialize(_current_typed_summary(spark, tables_dir))
    return trend_insights(spark, typed, complete, store, template)


def refresh_stale_insights(
    spark: SparkSession,
    typed_summary: DataFrame,
    uploads: DataFrame,
    replies: DataFrame,
    complete: Completion,
    store_dir: str,
    template: str = DEFAULT_TEMPLATE,
) -> DataFrame:
    """The insight of every current trend group, asked for again only where data is newer.

    A group is ``asked`` about when it has no usable insight in ``replies``, or when its
    athlete's current upload landed after the newest one arrived. All other groups keep
    that insight and cause no request; their contexts aren't built either.
    """
    latest = latest_insight_per_group(extract_insights(replies))
    landed = current_uploads(uploads).select("athlete_id", "landed_at")
    groups = all_trends(typed_summary).select(*GROUP_KEYS).distinct()
    newer = F.col("reply_id").isNull() | F.coalesce(F.col("landed_at") > F.col("received_at"), F.lit(False))
    groups = materialize(
        groups.join(latest, GROUP_KEYS, "left")
        .join(landed, "athlete_id", "left")
        .select(*GROUP_KEYS, F.col("reply_id").alias("previous_reply_id"), newer.alias("asked"), "insight")
    )
    stale = groups.where("asked").select(*GROUP_KEYS)
    athletes = typed_summary.join(stale, "athlete_id", "left_semi")
    contexts = materialize(insight_contexts(athletes, groups_wanted=stale))
    fresh = insights_for_prompts(spark, insight_prompts(contexts, template), complete, store_dir)
    fresh = fresh.select(*GROUP_KEYS, F.col("insight").alias("new_insight"))
    insight = F.when(F.col("asked"), F.col("new_insight")).otherwise(F.col("insight"))
    return groups.join(fresh, GROUP_KEYS, "left").select(
        *GROUP_KEYS, "previous_reply_id", "asked", insight.alias("insight")
    )


def refresh_stale_insights_job(
    spark: SparkSession, tables_dir: str, complete: Completion = offline_completion
) -> DataFrame:
    """Insights of all groups in the newest exports, with the model asked only about stale ones."""
    store = f"{new_run_dir(spark, 'refresh_stale_insights')}/replies"
    return refresh_stale_insights(
        spark,
        materialize(_current_typed_summary(spark, tables_dir)),
        inputs.uploads(spark, tables_dir),
        inputs.model_replies(spark, tables_dir),
        complete,
        store,
    )


def insight_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rendered coaching prompt per trend group."""
    return insight_prompts(insight_contexts(inputs.typed_saved_summary(spark, tables_dir)))


def chat_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chat-completion request per coaching prompt."""
    return chat_requests(insight_prompts_job(spark, tables_dir))


def batch_completions_job(
    spark: SparkSession, tables_dir: str, complete: Completion = offline_completion
) -> DataFrame:
    """The stored raw reply of every distinct request."""
    store = f"{new_run_dir(spark, 'batch_completions')}/replies"
    return batch_completions(spark, chat_requests_job(spark, tables_dir), complete, store)


def clean_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coach answers with outer white space stripped."""
    return clean_annotations(inputs.annotations(spark, tables_dir))


def training_dataset_job(
    spark: SparkSession, tables_dir: str, template: str = DEFAULT_TEMPLATE
) -> DataFrame:
    """One chat-format training example per annotation of a supported exercise."""
    annotations = inputs.annotations(spark, tables_dir)
    contexts = training_contexts(inputs.saved_summary(spark, tables_dir), annotated=annotations)
    return training_dataset(contexts, annotations, template)


def rejected_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotations that give no example, with the reason."""
    return rejected_annotations(inputs.annotations(spark, tables_dir), inputs.saved_summary(spark, tables_dir))


def stale_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotations whose exercise has summary weeks newer than the answer."""
    return stale_annotations(inputs.annotations(spark, tables_dir), inputs.saved_summary(spark, tables_dir))


def append_training_jsonl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append this run's training examples to the JSON-lines training folder."""
    folder = f"{job_dir(spark, 'append_training_jsonl', tables_dir)}/training"
    examples = materialize(training_dataset_job(spark, tables_dir))
    return append_training_jsonl(spark, examples, folder)


def export_summary_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each athlete's current summary as CSV with a header; return it read back."""
    out = f"{job_dir(spark, 'export_summary_csv', tables_dir)}/csv"
    athletes = inputs.uploads(spark, tables_dir).select("athlete_id")
    return write_summary_csv(current_summary_rows(spark, tables_dir), out, owners=athletes)


def extract_insights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insight text of every raw model reply."""
    return extract_insights(inputs.model_replies(spark, tables_dir))


def latest_insight_per_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest usable insight of every trend group."""
    return latest_insight_per_group(extract_insights_job(spark, tables_dir))


def trends_with_latest_insight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trend row with its group's newest usable insight."""
    trends = all_trends(inputs.typed_saved_summary(spark, tables_dir))
    return trends_with_latest_insight(trends, latest_insight_per_group_job(spark, tables_dir))

"""Jobs from landed export lines: the set log, RPE fill, summaries and upload status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog.operators.progress import exercise_plateaus, peer_progress, suggest_body_parts
from liftlog.operators.rpe import finalize_rpe, with_history_rpe, with_session_rpe
from liftlog.operators.sets import (
    complete_sets,
    exercise_progression,
    incomplete_sets_report,
    order_sets,
    personal_records,
)
from liftlog.operators.snapshots import (
    current_set_log,
    lines_of_current_uploads,
    upload_processing_status,
)
from liftlog.operators.summary import (
    ENRICHED_COLUMNS,
    SUMMARY_COLUMNS,
    attach_body_part,
    build_summary,
    exercise_name_variants,
    summary_changes,
    unmapped_exercises,
)
from liftlog.functions.calendar import week_start
from liftlog.functions.cleaning import duration_minutes
from liftlog.plans import inputs
from liftlog.sources.export_texts import parse_export_texts
from liftlog.sources.exports import type_export_lines
from liftlog.sources.tables import read_table
from liftlog.sinks.files import write_summary_csv
from liftlog.sinks.tables import read_athlete_table, write_athlete_table
from liftlog.workspace import job_dir

CURRENT_SUMMARY_COLUMNS = ["athlete_id", "upload_id", *SUMMARY_COLUMNS[2:]]


def load_workout_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed export lines as the typed set log, one row per distinct file line."""
    return inputs.set_log(spark, tables_dir)


def complete_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete set lines with their volume."""
    return complete_sets(inputs.sets(spark, tables_dir))


def order_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete lines with their positions in the history and session fill orders."""
    return order_sets(complete_sets(inputs.sets(spark, tables_dir)))


def incomplete_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped for missing weight, reps or set order, written to a quarantine table."""
    report = incomplete_sets_report(inputs.sets(spark, tables_dir))
    path = f"{job_dir(spark, 'incomplete_sets', tables_dir)}/quarantine"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete lines with the history fill."""
    return with_history_rpe(complete_sets(inputs.sets(spark, tables_dir)))


def rpe_from_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete line's RPE after the history fill."""
    return _history(spark, tables_dir).select("upload_id", "row_seq", "history_rpe")


def rpe_from_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete line's RPE after the session fill."""
    return with_session_rpe(_history(spark, tables_dir)).select("upload_id", "row_seq", "session_rpe")


def enriched_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete sets with final RPE, imputation flag, calendar buckets and body part."""
    filled = finalize_rpe(with_session_rpe(_history(spark, tables_dir)))
    return attach_body_part(filled, inputs.body_parts(spark, tables_dir)).select(*ENRICHED_COLUMNS)


def rpe_fill_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and fill step, how many complete lines took their final RPE from it."""
    filled = with_session_rpe(_history(spark, tables_dir))
    return filled.groupBy("upload_id", "athlete_id", F.col("rpe_fill_source").alias("source")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def rpe_imputation_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete and month, how many complete dated lines of the newest export had RPE filled in.

    Effort trends of athletes who rarely log RPE rest mostly on imputed values;
    this shows how much.
    """
    up = inputs.uploads(spark, tables_dir)
    lines = lines_of_current_uploads(inputs.sets(spark, tables_dir), up)
    filled = finalize_rpe(with_session_rpe(with_history_rpe(complete_sets(lines))))
    dated = filled.where(F.col("month_start").isNotNull())
    return dated.groupBy("athlete_id", "month_start").agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.count(F.when(F.col("rpe_was_imputed"), F.lit(1))).alias("n_imputed"),
    ).withColumn("imputed_share", F.col("n_imputed") / F.col("n_sets"))


def weekly_training_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete and week of the newest export: sessions and minutes trained.

    A session is one exact timestamp; its length is the ``duration`` text of its
    lines (the longest one when lines disagree, as when two workouts share a
    timestamp). Sessions without a readable duration are counted apart.
    """
    up = inputs.uploads(spark, tables_dir)
    lines = type_export_lines(inputs.raw_lines(spark, tables_dir), columns=["workout_date", "duration"])
    current = lines_of_current_uploads(lines, up).where(F.col("workout_date").isNotNull())
    sessions = current.groupBy("athlete_id", "upload_id", "workout_date").agg(
        F.max(duration_minutes("duration")).alias("minutes")
    )
    return sessions.groupBy("athlete_id", week_start("workout_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.coalesce(F.sum("minutes"), F.lit(0)).alias("total_minutes"),
        F.count(F.when(F.col("minutes").isNull(), F.lit(1))).alias("n_sessions_without_duration"),
    )


def weekly_cardio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete, week and exercise of the newest export: cardio distance and time.

    Cardio lines carry distance or seconds instead of weight and reps, so the
    weekly summary drops them; this report keeps them. Lines with neither are
    left out; units are the athlete's own, as in the export.
    """
    up = inputs.uploads(spark, tables_dir)
    columns = ["workout_date", "exercise_name", "distance", "seconds"]
    lines = lines_of_current_uploads(type_export_lines(inputs.raw_lines(spark, tables_dir), columns=columns), up)
    cardio = lines.where(
        F.col("workout_date").isNotNull()
        & F.col("exercise_name").isNotNull()
        & (F.col("distance").isNotNull() | F.col("seconds").isNotNull())
    )
    return cardio.groupBy("athlete_id", week_start("workout_date").alias("week_start"), "exercise_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("total_distance"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("total_seconds"),
    )


def exercise_progression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete's newest export: heaviest weight per exercise, month and rep count."""
    up = inputs.uploads(spark, tables_dir)
    return exercise_progression(complete_sets(lines_of_current_uploads(inputs.sets(spark, tables_dir), up)))


def personal_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete's newest export: the sets that beat all earlier ones of their exercise."""
    up = inputs.uploads(spark, tables_dir)
    return personal_records(complete_sets(lines_of_current_uploads(inputs.sets(spark, tables_dir), up)))


def exercise_plateaus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where athletes have stopped setting records, and whether effort rose meanwhile."""
    return exercise_plateaus(personal_records_job(spark, tables_dir), current_summary_rows(spark, tables_dir))


def peer_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength gains per exercise beside those of all other athletes after the same time."""
    up = inputs.uploads(spark, tables_dir)
    return peer_progress(complete_sets(lines_of_current_uploads(inputs.sets(spark, tables_dir), up)))


def exercise_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exercise names written several ways (case, outer spaces) in athletes' newest exports."""
    up = inputs.uploads(spark, tables_dir)
    lines = lines_of_current_uploads(inputs.sets(spark, tables_dir), up)
    return exercise_name_variants(complete_sets(lines), inputs.body_parts(spark, tables_dir))


def unmapped_exercises_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exercise names the body-part map does not cover, with their line and athlete counts."""
    return unmapped_exercises(
        complete_sets(inputs.sets(spark, tables_dir)), inputs.body_parts(spark, tables_dir)
    )


def suggest_body_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A body part for every exercise name that the map doesn't cover."""
    return suggest_body_parts(unmapped_exercises_job(spark, tables_dir), inputs.body_parts(spark, tables_dir))


def load_body_part_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exercise to body-part lookup; fails on a repeated exercise name."""
    return inputs.body_parts(spark, tables_dir)


def summary_of_all_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy summary of every landed file (nothing written)."""
    return build_summary(inputs.sets(spark, tables_dir), inputs.body_parts(spark, tables_dir))


def _rebuilt(rows: DataFrame, path: str, sort_cols: Sequence[str] = ()) -> DataFrame:
    """``rows`` written as an athlete table that replaces all before it, and read back.

    The schema is passed on, because types guessed from folder names depend on the data.
    """
    write_athlete_table(rows, path, sort_cols=sort_cols, replace_all=True)
    schema = T.StructType([*rows.schema.fields, T.StructField("is_placeholder", T.BooleanType())])
    return read_athlete_table(rows.sparkSession, path, schema).select(*rows.columns)


def build_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file's weekly summary, written as a table partitioned by athlete."""
    path = f"{job_dir(spark, 'build_summary', tables_dir)}/summary"
    return _rebuilt(summary_of_all_uploads(spark, tables_dir), path).select(*SUMMARY_COLUMNS)


def summary_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each export added to, changed in or removed from its athlete's summary."""
    return summary_changes(summary_of_all_uploads(spark, tables_dir), inputs.uploads(spark, tables_dir))


def publish_export_texts(files: DataFrame, body_parts: DataFrame, path: str) -> DataFrame:
    """Summaries of raw CSV exports, published under ``path`` and read back.

    ``files`` has ``file_id``, ``object_key`` and ``content``. Each file is one person's
    log and is summarised alone, into ``<path>/csv/file_id=<id>``; a rerun replaces what
    was there. Rejected files are listed with the reason in ``<path>/rejected``. A good
    file without any complete, dated and mapped set gets a CSV with the header alone.
    """
    lines, rejected = parse_export_texts(files)
    reasons = files.select("file_id", "object_key").join(rejected, "file_id")
    reasons.write.mode("overwrite").parquet(f"{path}/rejected")
    log = lines.withColumnRenamed("file_id", "upload_id").withColumn("athlete_id", F.lit(None).cast("long"))
    summary = build_summary(log, body_parts).withColumnRenamed("upload_id", "file_id")
    accepted = files.select("file_id").join(rejected, "file_id", "left_anti")
    return write_summary_csv(summary, f"{path}/csv", "file_id", accepted)


def publish_summaries_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw CSV exports to published weekly summaries, one CSV per good file."""
    files = read_table(spark, tables_dir, "export_files")
    path = job_dir(spark, "publish_summaries_from_csv", tables_dir)
    return publish_export_texts(files, inputs.body_parts(spark, tables_dir), path)


def current_summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy summary of each athlete's newest export only (nothing written).

    Lines are cut to the current uploads before any shuffle, so older snapshots
    cost only their scan.
    """
    up = inputs.uploads(spark, tables_dir)
    lines = lines_of_current_uploads(inputs.sets(spark, tables_dir), up)
    return build_summary(lines, inputs.body_parts(spark, tables_dir)).select(*CURRENT_SUMMARY_COLUMNS)


def current_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete's summary from their newest export, replacing the whole table."""
    path = f"{job_dir(spark, 'current_summaries', tables_dir)}/summary"
    return _rebuilt(current_summary_rows(spark, tables_dir), path, ["week_start", "month_start"])


def current_set_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete's lines from their newest export, replacing the whole table."""
    path = f"{job_dir(spark, 'current_set_log', tables_dir)}/set_log"
    lines = current_set_log(inputs.sets(spark, tables_dir), inputs.uploads(spark, tables_dir))
    return _rebuilt(lines, path, ["row_seq"])


def upload_processing_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A status row for every landed upload, empty files included."""
    return upload_processing_status(
        inputs.uploads(spark, tables_dir),
        type_export_lines(inputs.raw_lines(spark, tables_dir), deduplicate=False, columns=inputs.SET_COLUMNS),
        summary_of_all_uploads(spark, tables_dir),
    )

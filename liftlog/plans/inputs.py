"""The landed tables, read once per job with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.sources.body_parts import load_body_part_map
from liftlog.sources.exports import type_export_lines
from liftlog.sources.summaries import restore_summary_types
from liftlog.sources.tables import read_table


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workout_sets")


# Columns the fill and the summary read from a line.
SET_COLUMNS = [
    "workout_date", "workout_name", "exercise_name", "set_order", "weight", "reps", "rpe",
]


def set_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, distinct export lines, all columns."""
    return type_export_lines(raw_lines(spark, tables_dir))


def sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, distinct export lines with only the columns sets need (no notes)."""
    return type_export_lines(raw_lines(spark, tables_dir), columns=SET_COLUMNS)


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uploads")


def body_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_body_part_map(read_table(spark, tables_dir, "body_part_map"))


def saved_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved summary rows as they are (reps still text)."""
    return read_table(spark, tables_dir, "summary_files")


def typed_saved_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restore_summary_types(saved_summary(spark, tables_dir))


def annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "annotations")


def model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies")

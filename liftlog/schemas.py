"""Declared schemas for every table the library reads or writes.

Nothing is inferred: raw export lines arrive as text and are typed by name, so a
file with a stray value fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text a phone export writes for "no value". Any column holding exactly one of
# these strings is treated as missing, names included (a workout may be named
# "NULL"). This is the default missing-value list of common CSV readers.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Header names of a raw export file and the snake-case column each becomes.
EXPORT_HEADER_TO_COLUMN = {
    "Date": "workout_date",
    "Workout Name": "workout_name",
    "Duration": "duration",
    "Exercise Name": "exercise_name",
    "Set Order": "set_order",
    "Weight": "weight",
    "Reps": "reps",
    "Distance": "distance",
    "Seconds": "seconds",
    "Notes": "notes",
    "Workout Notes": "workout_notes",
    "RPE": "rpe",
}

EXPORT_TEXT_COLUMNS = list(EXPORT_HEADER_TO_COLUMN.values())

# One line of a landed export file, every value still text.
RAW_EXPORT_LINES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in EXPORT_TEXT_COLUMNS]
)

NUMERIC_EXPORT_COLUMNS = ("weight", "reps", "distance", "seconds", "rpe")

# The typed set log: one row per distinct file line.
SET_LOG = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("workout_date", T.TimestampNTZType()),
        T.StructField("workout_name", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("exercise_name", T.StringType()),
        T.StructField("set_order", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("reps", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("notes", T.StringType()),
        T.StructField("workout_notes", T.StringType()),
        T.StructField("rpe", T.DoubleType()),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

BODY_PART_MAP = T.StructType(
    [
        T.StructField("exercise_name", T.StringType()),
        T.StructField("body_part", T.StringType()),
    ]
)

SUMMARY_KEYS = ["week_start", "month_start", "body_part", "workout_name", "exercise_name"]
SUMMARY_MEASURES = ["sets", "total_volume", "total_reps", "sum_rpe"]

# Weekly summary rows as an earlier app version saved them: reps as text.
SAVED_SUMMARY = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("body_part", T.StringType()),
        T.StructField("workout_name", T.StringType()),
        T.StructField("exercise_name", T.StringType()),
        T.StructField("sets", T.LongType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("total_reps", T.StringType()),
        T.StructField("sum_rpe", T.DoubleType()),
    ]
)

# The summary this library builds from set logs.
SUMMARY = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("body_part", T.StringType()),
        T.StructField("workout_name", T.StringType()),
        T.StructField("exercise_name", T.StringType()),
        T.StructField("sets", T.LongType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("total_reps", T.DoubleType()),
        T.StructField("sum_rpe", T.DoubleType()),
    ]
)

ANNOTATIONS = T.StructType(
    [
        T.StructField("annotation_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("exercise_name", T.StringType()),
        T.StructField("ideal_response", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("group_label", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

CHAT_MESSAGES = T.ArrayType(
    T.StructType(
        [
            T.StructField("role", T.StringType()),
            T.StructField("content", T.StringType()),
        ]
    )
)

# Raw CSV exports as whole texts, one row per file.
EXPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "export_files": EXPORT_FILES,
    "workout_sets": RAW_EXPORT_LINES,
    "uploads": UPLOADS,
    "body_part_map": BODY_PART_MAP,
    "summary_files": SAVED_SUMMARY,
    "annotations": ANNOTATIONS,
    "model_replies": MODEL_REPLIES,
}

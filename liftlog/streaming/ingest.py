"""Streaming ingest of export lines into the typed set log, each line once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liftlog.schemas import RAW_EXPORT_LINES
from liftlog.sinks.tables import append_athlete_rows, stored_for_athletes
from liftlog.sources.exports import type_export_lines
from liftlog.streaming.common import ensure_table, run_to_end, stream_table
from liftlog.workspace import new_run_dir

SET_LOG_COLUMNS = [
    "upload_id", "row_seq", "athlete_id", "workout_date", "workout_name", "exercise_name",
    "set_order", "weight", "reps", "rpe",
]

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("workout_date", T.TimestampNTZType()),
        T.StructField("workout_name", T.StringType()),
        T.StructField("exercise_name", T.StringType()),
        T.StructField("set_order", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("reps", T.DoubleType()),
        T.StructField("rpe", T.DoubleType()),
        T.StructField("athlete_id", T.LongType()),
    ]
)


def merge_lines(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Append the batch's lines that the set log does not hold yet.

    Copies within the batch collapse to one line; lines already stored (an earlier
    batch, or a replay of this one) are skipped with an anti join against the
    table, of which only the buckets of the batch's athletes are read.
    """
    typed = type_export_lines(batch, columns=SET_LOG_COLUMNS).select(*SET_LOG_COLUMNS)
    stored = stored_for_athletes(spark, table, TABLE_SCHEMA, batch.select("athlete_id").distinct())
    new = typed.join(stored.select("upload_id", "row_seq"), ["upload_id", "row_seq"], "left_anti")
    append_athlete_rows(new.select(*[f.name for f in TABLE_SCHEMA.fields]), table)


def start_ingest(
    spark: SparkSession, lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    ensure_table(spark, table, TABLE_SCHEMA, partition_by="athlete_id")
    writer = lines.writeStream.foreachBatch(lambda batch, _id: merge_lines(spark, batch, table)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_set_log(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(table).select(*SET_LOG_COLUMNS)


def stream_ingest_export_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed export lines into a set-log table; return the table."""
    run = new_run_dir(spark, "stream_ingest_export_lines")
    lines = stream_table(spark, tables_dir, "workout_sets", RAW_EXPORT_LINES)
    run_to_end(start_ingest(spark, lines, f"{run}/set_log", f"{run}/checkpoint"))
    return read_set_log(spark, f"{run}/set_log")

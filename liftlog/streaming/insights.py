"""Streaming upkeep of the newest usable insight per trend group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liftlog.operators.insights import GROUP_KEYS, extract_insights, latest_insight_per_group
from liftlog.schemas import MODEL_REPLIES
from liftlog.sinks.tables import stored_for_athletes, write_athlete_table
from liftlog.streaming.common import ensure_table, run_to_end, stream_table
from liftlog.workspace import new_run_dir, replaced

INSIGHT_COLUMNS = [*GROUP_KEYS, "reply_id", "received_at", "insight"]

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("group_label", T.StringType()),
        T.StructField("reply_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("insight", T.StringType()),
        T.StructField("is_placeholder", T.BooleanType()),
        T.StructField("athlete_id", T.LongType()),
    ]
)


def upsert_insights(spark: SparkSession, replies: DataFrame, table: str, scratch: str) -> None:
    """Merge a batch of replies: per group keep the newest usable insight.

    The batch's best reply per group competes with the stored one; only the
    athletes the batch touches are read and rewritten. The merged rows go to ``scratch``
    first, where they replace those of the batch before.
    """
    fresh = latest_insight_per_group(extract_insights(replies))
    stored = stored_for_athletes(spark, table, TABLE_SCHEMA, fresh.select("athlete_id").distinct())
    merged = latest_insight_per_group(fresh.select(*INSIGHT_COLUMNS).unionByName(stored.select(*INSIGHT_COLUMNS)))
    merged = replaced(merged, f"{scratch}/merged")
    write_athlete_table(merged.select(*INSIGHT_COLUMNS), table)


def start_insight_stream(
    spark: SparkSession, replies: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    ensure_table(spark, table, TABLE_SCHEMA, partition_by="athlete_id")
    scratch = new_run_dir(spark, "insight-scratch")
    writer = replies.writeStream.foreachBatch(
        lambda batch, _id: upsert_insights(spark, batch, table, scratch)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_insights(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(table).select(*INSIGHT_COLUMNS)


def stream_latest_insights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the model replies into the insight table; return the table."""
    run = new_run_dir(spark, "stream_latest_insights")
    replies = stream_table(spark, tables_dir, "model_replies", MODEL_REPLIES)
    run_to_end(start_insight_stream(spark, replies, f"{run}/insights", f"{run}/checkpoint"))
    return read_insights(spark, f"{run}/insights")

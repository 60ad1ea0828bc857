"""Streaming training examples: each saved annotation appended exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftlog.operators.contexts import training_contexts
from liftlog.operators.prompts import DEFAULT_TEMPLATE, training_dataset
from liftlog.plans import inputs
from liftlog.schemas import ANNOTATIONS, CHAT_MESSAGES
from liftlog.streaming.common import run_to_end, stream_table
from liftlog.workspace import new_run_dir

EXAMPLE_SCHEMA = (
    "annotation_id bigint, athlete_id bigint, exercise_name string, answer string, "
    f"messages {CHAT_MESSAGES.simpleString()}"
)


def write_examples(batch: DataFrame, batch_id: int, summary: DataFrame, folder: str, template: str) -> None:
    """Write one batch's examples to ``<folder>/batch=<id>``, replacing a replayed attempt."""
    examples = training_dataset(training_contexts(summary, annotated=batch), batch, template).select(
        "annotation_id", "athlete_id", "exercise_name", "answer", "messages"
    )
    examples.write.mode("overwrite").option("encoding", "UTF-8").json(f"{folder}/batch={batch_id:010d}")


def start_training_stream(
    spark: SparkSession,
    annotations: DataFrame,
    summary: DataFrame,
    folder: str,
    checkpoint: str,
    template: str = DEFAULT_TEMPLATE,
    available_now: bool = True,
) -> StreamingQuery:
    """Append examples for streamed annotations; contexts come from ``summary``, for each batch's exercises only."""
    writer = annotations.writeStream.foreachBatch(
        lambda batch, batch_id: write_examples(batch, batch_id, summary, folder, template)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_examples(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").schema(EXAMPLE_SCHEMA).json(folder)


def stream_training_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the saved annotations into a training folder; return its examples."""
    run = new_run_dir(spark, "stream_training_examples")
    summary = inputs.saved_summary(spark, tables_dir)
    annotations = stream_table(spark, tables_dir, "annotations", ANNOTATIONS)
    run_to_end(start_training_stream(spark, annotations, summary, f"{run}/training", f"{run}/checkpoint"))
    return read_examples(spark, f"{run}/training")

"""Published files: the per-athlete summary CSV and training examples as JSON lines."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlog.schemas import CHAT_MESSAGES, SUMMARY_KEYS

CSV_COLUMNS = [*SUMMARY_KEYS, "sets", "total_volume", "total_reps", "sum_rpe"]
CSV_SCHEMA = (
    "week_start date, month_start date, body_part string, workout_name string, "
    "exercise_name string, sets bigint, total_volume double, total_reps double, sum_rpe double"
)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_summary_csv(
    summary: DataFrame, out_dir: str, owner: str = "athlete_id", owners: DataFrame | None = None
) -> DataFrame:
    """Publish each owner's summary as one CSV file with a header under ``out_dir``.

    Files are laid out as ``<owner>=<id>/part-*.csv`` with rows ordered by the
    five summary keys in code-point order. Names keep leading and trailing
    spaces, quotes, commas and newlines, quoted by CSV rules. The whole folder is
    replaced. Those of ``owners`` who have no rows get a file with the header alone.
    Returns the published rows, read back. Finding the files again takes long when there
    are many owners, so that is done once.
    """
    ordered = (
        summary.select(owner, *CSV_COLUMNS)
        .repartition(owner)
        .sortWithinPartitions(owner, *SUMMARY_KEYS)
    )
    ordered.write.mode("overwrite").options(**_CSV_OPTIONS).partitionBy(owner).csv(out_dir)
    written = read_summary_csv_export(summary.sparkSession, out_dir, owner)
    if owners is None:
        return written
    # Spark writes no file for a partition without rows, so the header is written as one.
    header = owners.select(owner).distinct().join(written.select(owner).distinct(), owner, "left_anti")
    header = header.select(owner, *(F.lit(name).alias(name) for name in CSV_COLUMNS)).repartition(owner)
    header.write.mode("append").options(**_CSV_OPTIONS | {"header": "false"}).partitionBy(owner).csv(out_dir)
    return written


def read_summary_csv_export(spark: SparkSession, out_dir: str, owner: str = "athlete_id") -> DataFrame:
    """The published CSV files read back and typed, one row per summary row."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .schema(f"{CSV_SCHEMA}, {owner} bigint")
        .csv(out_dir)
        .select(owner, *CSV_COLUMNS)
    )


def append_training_jsonl(spark: SparkSession, examples: DataFrame, folder: str) -> DataFrame:
    """Append the examples to a JSON-lines training folder and return what was written.

    Each example is one UTF-8 line ``{"messages": [...]}``. Every run writes its
    own sub-folder ``batch=<time>-<id>`` so earlier lines are never touched and
    nothing is deduplicated. Plain readers of the folder follow such folders.

    The lines of this run are read back and matched to the annotation they came
    from by content: equal examples are interchangeable, so the i-th copy of a
    line is paired with the i-th annotation (by id) having that content.
    """
    run = f"{folder.rstrip('/')}/batch={time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    examples.select("messages").write.mode("errorifexists").option("encoding", "UTF-8").json(run)
    lines = spark.read.schema(f"messages {CHAT_MESSAGES.simpleString()}").json(run)
    key = F.sha2(F.to_json("messages"), 256)
    written = lines.withColumn("_key", key).withColumn(
        "_copy", F.row_number().over(Window.partitionBy("_key").orderBy(F.monotonically_increasing_id()))
    )
    sources = examples.select("annotation_id", F.sha2(F.to_json("messages"), 256).alias("_key")).withColumn(
        "_copy", F.row_number().over(Window.partitionBy("_key").orderBy("annotation_id"))
    )
    return written.join(sources, ["_key", "_copy"], "inner").select("annotation_id", "messages")


def read_training_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Every training example of a folder written by :func:`append_training_jsonl`."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .schema(f"messages {CHAT_MESSAGES.simpleString()}")
        .json(folder)
    )

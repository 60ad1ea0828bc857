"""Streaming refresh of the current summary table as export files land.

Every export is a full snapshot, so a landed upload either replaces its athlete's
summary (when it is newer than the one applied so far) or changes nothing.
Each summary row carries its snapshot's ``upload_id``, ``exported_at`` and
``landed_at``; that is the only state, read back from the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liftlog.operators.snapshots import current_uploads
from liftlog.operators.summary import build_summary
from liftlog.plans import inputs
from liftlog.plans.exports import CURRENT_SUMMARY_COLUMNS
from liftlog.schemas import SUMMARY, UPLOADS
from liftlog.sinks.tables import read_athlete_table, stored_for_athletes, with_placeholders, write_athlete_table
from liftlog.streaming.common import ensure_table, run_to_end, stream_table
from liftlog.workspace import new_run_dir, replaced

TABLE_SCHEMA = T.StructType(
    [f for f in SUMMARY.fields if f.name != "athlete_id"]
    + [
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("is_placeholder", T.BooleanType()),
        T.StructField("athlete_id", T.LongType()),
    ]
)


def _snapshot_key(prefix: str = ""):
    return F.struct(F.col(f"{prefix}exported_at"), F.col(f"{prefix}landed_at"), F.col(f"{prefix}upload_id"))


def lines_of_uploads(lines: DataFrame, upload_ids: DataFrame) -> DataFrame:
    """The lines of the given uploads, without scanning every landed line.

    The smallest and largest id become a range filter that reaches the parquet scan,
    where file and row-group statistics skip older uploads; a semi join then keeps
    the exact ids, however many there are.
    """
    ends = upload_ids.agg(F.min("upload_id").alias("lo"), F.max("upload_id").alias("hi")).first()
    return lines.where(F.col("upload_id").between(ends.lo, ends.hi)).join(
        upload_ids, "upload_id", "left_semi"
    )


def apply_uploads(
    spark: SparkSession,
    landed: DataFrame,
    lines: DataFrame,
    body_parts: DataFrame,
    table: str,
    scratch: str,
) -> None:
    """Merge one batch of landed uploads into the summary table at ``table``.

    Athletes whose newest upload in the batch is newer than the snapshot already
    applied are rebuilt from that upload; an upload that yields no rows leaves a
    placeholder that clears the athlete. Older exports change nothing. Intermediate
    tables go to ``scratch``, where they replace those of the batch before.
    """
    newest = current_uploads(landed)
    applied = (
        stored_for_athletes(spark, table, TABLE_SCHEMA, newest)
        .select("athlete_id", F.struct("exported_at", "landed_at", "upload_id").alias("applied"))
        .distinct()
    )
    touched = newest.join(applied, "athlete_id", "left").where(
        F.col("applied").isNull() | (_snapshot_key() > F.col("applied"))
    ).drop("applied")
    touched = replaced(touched, f"{scratch}/touched")
    if touched.isEmpty():
        return
    snapshot_lines = lines_of_uploads(lines, touched.select("upload_id"))
    summary = build_summary(snapshot_lines, body_parts).join(
        touched.select("upload_id", "exported_at", "landed_at"), "upload_id"
    )
    summary = replaced(summary, f"{scratch}/summary")
    rows = with_placeholders(summary, touched)
    write_athlete_table(rows.select(*[f.name for f in TABLE_SCHEMA.fields]), table, sort_cols=["week_start"])


def start_refresh(
    spark: SparkSession,
    landed_uploads: DataFrame,
    lines: DataFrame,
    body_parts: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the refresh stream over ``landed_uploads`` (a streaming uploads DataFrame)."""
    ensure_table(spark, table, TABLE_SCHEMA, partition_by="athlete_id")
    scratch = new_run_dir(spark, "refresh-scratch")
    writer = landed_uploads.writeStream.foreachBatch(
        lambda batch, _batch_id: apply_uploads(spark, batch, lines, body_parts, table, scratch)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_current_summaries(spark: SparkSession, table: str) -> DataFrame:
    return read_athlete_table(spark, table, schema=TABLE_SCHEMA).select(*CURRENT_SUMMARY_COLUMNS)


def refresh_summaries_on_upload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh stream over the landed uploads to the end; return the summary table."""
    run = new_run_dir(spark, "refresh_summaries_on_upload")
    landed = stream_table(spark, tables_dir, "uploads", UPLOADS)
    query = start_refresh(
        spark,
        landed,
        inputs.sets(spark, tables_dir),
        inputs.body_parts(spark, tables_dir),
        f"{run}/summary",
        f"{run}/checkpoint",
    )
    run_to_end(query)
    return read_current_summaries(spark, f"{run}/summary")

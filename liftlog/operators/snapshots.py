"""Exports as snapshots: which upload is each athlete's current one.

Every export is a full copy of an athlete's history, so only the newest export
counts: the one with the greatest ``exported_at``, then ``landed_at``, then
``upload_id``. Arrival order does not matter; an old export that lands late does
not replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def current_uploads(uploads: DataFrame) -> DataFrame:
    """One row per athlete: ``athlete_id, upload_id, exported_at, landed_at`` of the newest export.

    A max over a struct is a plain aggregate with map-side partial results, so an
    athlete with very many uploads does not need one task to sort them.
    """
    newest = uploads.groupBy("athlete_id").agg(
        F.max(F.struct("exported_at", "landed_at", "upload_id")).alias("newest")
    )
    return newest.select(
        "athlete_id",
        F.col("newest.upload_id").alias("upload_id"),
        F.col("newest.exported_at").alias("exported_at"),
        F.col("newest.landed_at").alias("landed_at"),
    )


def lines_of_current_uploads(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Only the lines of each athlete's current upload (filtered before any heavy work)."""
    current = current_uploads(uploads).select("upload_id")
    return lines.join(current, "upload_id", "left_semi")


def current_set_log(set_log: DataFrame, uploads: DataFrame) -> DataFrame:
    """The live set log: the typed lines of each athlete's newest export only."""
    return lines_of_current_uploads(set_log, uploads).select(
        "athlete_id",
        "upload_id",
        "row_seq",
        "workout_date",
        "workout_name",
        "exercise_name",
        "set_order",
        "weight",
        "reps",
        "rpe",
    )


def _micros(ts: str):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def upload_flags(uploads: DataFrame) -> DataFrame:
    """Per upload: ``is_current`` and ``landed_late``.

    An upload landed late when another upload of the same athlete was exported
    later but landed earlier. Going through the exports from the newest down, the
    earliest landing among those already passed is a running minimum.
    """
    later_exports = (
        Window.partitionBy("athlete_id")
        .orderBy(-_micros("exported_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    current = current_uploads(uploads).select("upload_id", F.lit(True).alias("is_current"))
    flagged = uploads.withColumn(
        "landed_late",
        F.coalesce(F.min("landed_at").over(later_exports) < F.col("landed_at"), F.lit(False)),
    )
    return flagged.join(current, "upload_id", "left").withColumn(
        "is_current", F.coalesce("is_current", F.lit(False))
    )


def upload_processing_status(uploads: DataFrame, set_log: DataFrame, summary: DataFrame) -> DataFrame:
    """One status row per landed upload, empty files included.

    ``n_lines`` distinct lines, ``n_complete`` those with weight, reps and set
    order, ``n_summary_rows`` summary rows built from the file, plus
    ``is_current`` and ``landed_late``. ``set_log`` may still hold exact copies:
    lines are first folded per ``(upload_id, row_seq)`` (a partial aggregate that
    collapses copies before the shuffle), then counted per upload.
    """
    complete = F.col("weight").isNotNull() & F.col("reps").isNotNull() & F.col("set_order").isNotNull()
    per_line = set_log.groupBy("upload_id", "row_seq").agg(F.max(complete).alias("_complete"))
    counts = per_line.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_complete"), F.lit(1))).alias("n_complete"),
    )
    n_summary = summary.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_summary_rows"))
    status = upload_flags(uploads).join(counts, "upload_id", "left").join(n_summary, "upload_id", "left")
    return status.select(
        "upload_id",
        "athlete_id",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_complete", F.lit(0)).cast("long").alias("n_complete"),
        F.coalesce("n_summary_rows", F.lit(0)).cast("long").alias("n_summary_rows"),
        "is_current",
        "landed_late",
    )

"""Landed export lines: reading raw CSV files and typing lines into the set log."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog.functions.cleaning import (
    null_if_token,
    parse_double_strict,
    parse_timestamp_strict,
)
from liftlog.functions.dealing import dealt
from liftlog.schemas import (
    EXPORT_HEADER_TO_COLUMN,
    EXPORT_TEXT_COLUMNS,
    NUMERIC_EXPORT_COLUMNS,
)


def type_export_lines(
    lines: DataFrame,
    deduplicate: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Raw text lines as the typed set log.

    Every missing-value token becomes null in every column, names included; other
    text is kept exactly. Weight, reps, RPE, distance and seconds become doubles and
    the workout date a zone-less timestamp; text that does not parse fails the job.
    No value is range-checked. ``columns`` limits the result to the columns a job
    needs (the keys are always kept).

    With ``deduplicate``, exact copies of one ``(upload_id, row_seq)`` line count
    once. Copies are identical rows, so a ``distinct`` over the selected columns
    removes them. Lines are dealt to tasks before that, so that no task holds all lines
    of the files it reads; a huge group of copies passes through one hash aggregate that
    keeps a single line of it. They are dealt by athlete and exercise, which windows over
    an exercise's sets can use without another shuffle.
    """
    keys = ["upload_id", "row_seq", "athlete_id"]
    wanted = [c for c in (columns if columns is not None else EXPORT_TEXT_COLUMNS) if c not in keys]
    lines = lines.select(*keys, *[c for c in wanted if c in lines.columns])
    cleaned = {c: null_if_token(c) for c in wanted if c in lines.columns}
    typed = lines.withColumns(cleaned)
    typed = typed.withColumns(
        {c: parse_double_strict(c, c) for c in NUMERIC_EXPORT_COLUMNS if c in typed.columns}
    )
    if "workout_date" in typed.columns:
        typed = typed.withColumn("workout_date", parse_timestamp_strict("workout_date", "workout_date"))
    if not deduplicate:
        return typed
    return dealt(typed, "athlete_id", "exercise_name" if "exercise_name" in typed.columns else "row_seq").distinct()


def read_export_csv(
    spark: SparkSession,
    path: str,
) -> DataFrame:
    """Raw export CSV files as text lines with their file and line position.

    Each file is one export: ``upload_id`` is a hash of its path (or the value of
    an ``upload_id=<id>`` folder) and ``row_seq`` the 1-based position of the line
    in the file. ``multiLine`` keeps quoted newlines
    inside a value and reads a file in one task, in file order, so lines are counted
    while they are read: each file is scanned once, and nothing is shuffled.
    Files laid out as ``athlete_id=<id>/<file>.csv`` carry the athlete id.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # Headers are matched by name; a byte-order mark before the first one is ignored.
    by_header = {name.lstrip("\ufeff"): name for name in raw.columns}
    renamed = raw.withColumnsRenamed(
        {by_header[h]: c for h, c in EXPORT_HEADER_TO_COLUMN.items() if h in by_header}
    )
    for c in EXPORT_TEXT_COLUMNS:
        if c not in renamed.columns:
            renamed = renamed.withColumn(c, F.lit(None).cast("string"))
    if "athlete_id" in renamed.columns:
        athlete = F.col("athlete_id").cast("long")
    else:
        athlete = F.lit(None).cast(T.LongType())
    if "upload_id" in renamed.columns:
        upload = F.col("upload_id").cast("long")
    else:
        upload = F.xxhash64(F.col("_metadata.file_path"))
    lines = renamed.select(
        F.col("_metadata.file_path").alias("file"),
        upload.alias("upload_id"),
        athlete.alias("athlete_id"),
        *[F.col(c).cast("string").alias(c) for c in EXPORT_TEXT_COLUMNS],
    )
    text = ", ".join(f"{c} string" for c in EXPORT_TEXT_COLUMNS)
    return lines.mapInArrow(_number_lines, f"upload_id long, row_seq long, athlete_id long, {text}")


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of each line in its file; the lines of a file come in one run."""
    last, reached = None, 0
    for batch in batches:
        files = batch.column("file").to_numpy(zero_copy_only=False)
        if not len(files):
            continue
        starts = np.flatnonzero(np.r_[True, files[1:] != files[:-1]])
        places = np.arange(len(files)) - np.repeat(starts, np.diff(np.r_[starts, len(files)])) + 1
        if files[0] == last:
            places[: starts[1] if len(starts) > 1 else None] += reached
        last, reached = files[-1], int(places[-1])
        columns = [batch.column(name) for name in ("athlete_id", *EXPORT_TEXT_COLUMNS)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("upload_id"), pa.array(places, pa.int64()), *columns],
            ["upload_id", "row_seq", "athlete_id", *EXPORT_TEXT_COLUMNS],
        )

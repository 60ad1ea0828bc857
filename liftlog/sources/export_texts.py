"""Raw CSV exports held as whole texts, one row per file."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.functions.cleaning import null_if_token, number_or_null, timestamp_or_null
from liftlog.schemas import EXPORT_HEADER_TO_COLUMN
from liftlog.workspace import materialize

#: Columns without which a file is no set log.
NEEDED = ("Date", "Workout Name", "Exercise Name", "Set Order", "Weight", "Reps", "RPE")
#: Lines handed to Spark in one go, so a huge file is never held as a table in Python.
LINES_AT_ONCE = 20_000
#: Fields may be as long as the file.
LONGEST_FIELD = 2**31 - 1


LAYOUT = pa.schema(
    [
        ("file_id", pa.int64()),
        ("row_seq", pa.int64()),
        *((EXPORT_HEADER_TO_COLUMN[name], pa.string()) for name in NEEDED),
        ("problem", pa.string()),
    ]
)


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), LAYOUT, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=LAYOUT)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(LONGEST_FIELD)
    for batch in batches:
        # Only one file at a time becomes Python text.
        for file_id, content in zip(batch.column("file_id"), batch.column("content"), strict=True):
            file_id = file_id.as_py()
            text = io.StringIO((content.as_py() or "").removeprefix("\ufeff"), newline="")
            lines = (line for line in csv.reader(text) if line)
            header = next(lines, [])
            missing = [name for name in NEEDED if name not in header]
            if missing:
                problem = f"no column {', '.join(missing)}" if header else "empty file"
                yield _batch([[file_id, 0, *(None for _ in NEEDED), problem]])
                continue
            places = [header.index(name) for name in NEEDED]
            for some in batched(enumerate(lines, 1), LINES_AT_ONCE):
                yield _batch([[file_id, n, *(x[k] if k < len(x) else None for k in places), None] for n, x in some])


def parse_export_texts(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed lines of all good files, and the rejected files with the reason.

    ``files`` has ``file_id`` and ``content``. Columns are found by their header, in any
    order; blank lines, the style of line ends and a leading byte-order mark don't
    matter. A file that is empty, lacks a needed column or has a date or number that
    doesn't parse is rejected whole. ``row_seq`` is a line's place in its file.
    """
    text = ", ".join(f"{EXPORT_HEADER_TO_COLUMN[name]} string" for name in NEEDED)
    raw = files.select("file_id", "content").mapInArrow(
        _lines, f"file_id long, row_seq long, {text}, problem string"
    )
    raw = raw.withColumns({c: null_if_token(c) for c in map(EXPORT_HEADER_TO_COLUMN.get, NEEDED)})
    typed = {c: number_or_null(F.col(c)) for c in ("weight", "reps", "rpe")}
    typed["workout_date"] = timestamp_or_null(F.col("workout_date"))
    unreadable = [
        F.when(F.col(c).isNotNull() & value.isNull(), F.lit(f"unreadable {c}")) for c, value in typed.items()
    ]
    lines = materialize(raw.withColumn("problem", F.coalesce("problem", *unreadable)).withColumns(typed))
    rejected = lines.where("problem is not null").groupBy("file_id").agg(
        F.min_by("problem", "row_seq").alias("reason")
    )
    good = lines.join(rejected, "file_id", "left_anti").drop("problem")
    return good, rejected

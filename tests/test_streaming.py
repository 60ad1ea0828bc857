"""Streaming jobs: results over a whole stream, restarts and replayed batches."""

import datetime as dt
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import as_bag
from liftlog.operators.contexts import training_contexts
from liftlog.operators.insights import extract_insights, latest_insight_per_group
from liftlog.operators.prompts import training_dataset
from liftlog.plans import inputs
from liftlog.plans.exports import current_summary_rows
from liftlog.schemas import ANNOTATIONS, MODEL_REPLIES, RAW_EXPORT_LINES, UPLOADS
from liftlog.streaming.ingest import merge_lines, read_set_log, start_ingest
from liftlog.streaming.insights import read_insights, start_insight_stream
from liftlog.streaming.refresh import apply_uploads, read_current_summaries, start_refresh
from liftlog.streaming.training import read_examples, start_training_stream


def _arrow_schema(schema):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _land_rows(spark, df, folder, name, schema):
    """Drop one parquet file into a landing folder, as an upstream system would."""
    pdf = df.toPandas()
    table = pa.Table.from_pandas(pdf, schema=_arrow_schema(schema), preserve_index=False)
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}.parquet")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_refresh_over_a_restarted_stream_equals_current_summaries(spark, sf0001, scratch):
    uploads = inputs.uploads(spark, sf0001).orderBy("landed_at").collect()
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/summary", f"{scratch}/checkpoint"
    lines = inputs.sets(spark, sf0001)
    body_parts = inputs.body_parts(spark, sf0001)
    half = len(uploads) // 2
    for phase, chunk in enumerate((uploads[:half], uploads[half:])):
        for i, row in enumerate(chunk):
            _land_rows(spark, spark.createDataFrame([row], UPLOADS), landing, f"upload-{phase}-{i:04d}", UPLOADS)
        stream = spark.readStream.schema(UPLOADS).option("maxFilesPerTrigger", 2).parquet(landing)
        _run(start_refresh(spark, stream, lines, body_parts, table, checkpoint))
    expected = current_summary_rows(spark, sf0001)
    assert as_bag(read_current_summaries(spark, table).collect()) == as_bag(expected.collect())


def _one_athlete_tables(spark):
    t = dt.datetime(2024, 3, 1, 9, 0, 0)
    uploads = spark.createDataFrame(
        [
            (10, 7, "export.csv", "6.1.4", t, t),  # first export
            (11, 7, "export.csv", "6.1.4", t - dt.timedelta(days=30), t + dt.timedelta(days=1)),  # older, lands late
            (12, 7, "export.csv", "6.1.4", t + dt.timedelta(days=5), t + dt.timedelta(days=5)),  # newer, empty
        ],
        UPLOADS,
    )
    line = (7, "2024-02-26 18:00:00", "Push", "1h", "Bench", "1", "100", "5", None, None, None, None, "8")
    older = (7, "2024-01-01 18:00:00", "Push", "1h", "Bench", "1", "90", "5", None, None, None, None, "8")
    lines = spark.createDataFrame(
        [(10, 1, *line), (11, 1, *older)],
        RAW_EXPORT_LINES,
    )
    return uploads, lines


def test_refresh_ignores_late_old_exports_and_clears_on_empty_newer(spark, scratch):
    from liftlog.sources.exports import type_export_lines
    from liftlog.streaming.common import ensure_table
    from liftlog.streaming.refresh import TABLE_SCHEMA

    uploads, raw = _one_athlete_tables(spark)
    lines = type_export_lines(raw)
    body_parts = spark.createDataFrame([("Bench", "Chest")], "exercise_name string, body_part string")
    table, work = f"{scratch}/summary", f"{scratch}/work"
    ensure_table(spark, table, TABLE_SCHEMA, partition_by="athlete_id")
    apply_uploads(spark, uploads.where("upload_id = 10"), lines, body_parts, table, work)
    assert [r.upload_id for r in read_current_summaries(spark, table).collect()] == [10]
    apply_uploads(spark, uploads.where("upload_id = 11"), lines, body_parts, table, work)
    assert [r.upload_id for r in read_current_summaries(spark, table).collect()] == [10]
    apply_uploads(spark, uploads.where("upload_id = 10"), lines, body_parts, table, work)  # a replayed batch
    assert [r.upload_id for r in read_current_summaries(spark, table).collect()] == [10]
    apply_uploads(spark, uploads.where("upload_id = 12"), lines, body_parts, table, work)
    assert read_current_summaries(spark, table).count() == 0


def test_ingest_writes_each_line_once_across_restarts_and_replays(spark, sf0001, scratch):
    raw = inputs.raw_lines(spark, sf0001)
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/set_log", f"{scratch}/checkpoint"
    first = raw.where(F.col("row_seq") % 2 == 0)
    _land_rows(spark, first, landing, "part-0", RAW_EXPORT_LINES)
    stream = spark.readStream.schema(RAW_EXPORT_LINES).parquet(landing)
    _run(start_ingest(spark, stream, table, checkpoint))
    _land_rows(spark, raw, landing, "part-1", RAW_EXPORT_LINES)  # holds every line again
    stream = spark.readStream.schema(RAW_EXPORT_LINES).parquet(landing)
    _run(start_ingest(spark, stream, table, checkpoint))
    merge_lines(spark, raw, table)  # a replayed batch adds nothing
    expected = inputs.set_log(spark, sf0001).select(*read_set_log(spark, table).columns)
    assert as_bag(read_set_log(spark, table).collect()) == as_bag(expected.collect())


def test_training_stream_writes_each_annotation_once(spark, sf0001, scratch):
    annotations = inputs.annotations(spark, sf0001)
    summary = inputs.saved_summary(spark, sf0001)
    landing, folder, checkpoint = f"{scratch}/landing", f"{scratch}/training", f"{scratch}/checkpoint"
    rows = annotations.orderBy("written_at").collect()
    for phase, chunk in enumerate((rows[:3], rows[3:])):
        _land_rows(spark, spark.createDataFrame(chunk, ANNOTATIONS), landing, f"notes-{phase}", ANNOTATIONS)
        stream = spark.readStream.schema(ANNOTATIONS).parquet(landing)
        _run(start_training_stream(spark, stream, summary, folder, checkpoint))
    expected = training_dataset(training_contexts(summary), annotations).select(
        "annotation_id", "athlete_id", "exercise_name", "answer", "messages"
    )
    got = read_examples(spark, folder)
    assert as_bag(got.collect()) == as_bag(expected.collect())
    assert got.select("annotation_id").distinct().count() == got.count()


def test_insight_stream_keeps_newest_usable_reply(spark, sf0001, scratch):
    replies = inputs.model_replies(spark, sf0001)
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/insights", f"{scratch}/checkpoint"
    newest_first = replies.orderBy(F.col("received_at").desc()).collect()
    half = len(newest_first) // 2
    for phase, chunk in enumerate((newest_first[:half], newest_first[half:])):  # older replies land later
        _land_rows(spark, spark.createDataFrame(chunk, MODEL_REPLIES), landing, f"replies-{phase}", MODEL_REPLIES)
        stream = spark.readStream.schema(MODEL_REPLIES).parquet(landing)
        _run(start_insight_stream(spark, stream, table, checkpoint))
    expected = latest_insight_per_group(extract_insights(replies))
    assert as_bag(read_insights(spark, table).collect()) == as_bag(expected.collect())


def test_batches_read_only_the_buckets_they_touch(spark, scratch):
    from liftlog.sinks.tables import athlete_bucket, stored_for_athletes, write_athlete_table
    from liftlog.streaming.insights import TABLE_SCHEMA

    table = f"{scratch}/insights"
    rows = spark.range(40).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA.fields[:-2]),
        F.lit(False).alias("is_placeholder"), F.col("id").alias("athlete_id"),
    )
    write_athlete_table(rows, table)
    athletes = spark.createDataFrame([(3,), (99,)], "athlete_id long")
    stored = stored_for_athletes(spark, table, TABLE_SCHEMA, athletes)
    buckets = sorted(r[0] for r in athletes.select(athlete_bucket()).collect())
    plan = stored._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\], ", plan).group(1)
    assert "bucket" in filters and all(str(b) in filters for b in buckets)
    assert [r.athlete_id for r in stored.collect()] == [3]


def test_a_long_stream_leaves_a_fixed_number_of_folders(spark, sf0001, scratch):
    uploads = inputs.uploads(spark, sf0001).orderBy("landed_at").limit(6).collect()
    lines, body_parts = inputs.sets(spark, sf0001), inputs.body_parts(spark, sf0001)
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    left = []
    for n in (2, 6):
        landing, before = f"{scratch}/landing-{n}", {p for p in shared.rglob("*") if p.is_dir()}
        for i, row in enumerate(uploads[:n]):
            _land_rows(spark, spark.createDataFrame([row], UPLOADS), landing, f"upload-{i}", UPLOADS)
        stream = spark.readStream.schema(UPLOADS).option("maxFilesPerTrigger", 1).parquet(landing)
        _run(start_refresh(spark, stream, lines, body_parts, f"{scratch}/summary-{n}", f"{scratch}/checkpoint-{n}"))
        left.append(len({p for p in shared.rglob("*") if p.is_dir()} - before))
    assert left[0] == left[1]

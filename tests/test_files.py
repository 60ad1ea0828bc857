"""Round trips through the CSV and JSON-lines files the library reads and writes."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from conftest import as_bag
from fixture_data import write_export
from liftlog.operators.prompts import chat_messages
from liftlog.sinks.files import (
    append_training_jsonl,
    read_summary_csv_export,
    read_training_jsonl,
    write_summary_csv,
)
from liftlog.sources.body_parts import read_body_part_json
from liftlog.sources.exports import read_export_csv
from liftlog.sources.summaries import read_summary_csv

SUMMARY = (
    "athlete_id long, week_start date, month_start date, body_part string, workout_name string, "
    "exercise_name string, sets long, total_volume double, total_reps double, sum_rpe double"
)


def _summary_rows():
    d = dt.date(2024, 1, 29)
    m = dt.date(2024, 1, 1)
    return [
        (1, d, m, "Chest", "Push ", "Bench Press (Barbell)", 3, 1600.0, 20.0, 24.0),
        (1, d, m, "Chest", ' "Heavy", day', "bench press (barbell)", 1, 500.0, 5.0, 8.0),
        (1, d, m, "Chest", "Push", "Squat (Barbell) ", 2, 10.0, 4.0, 14.0),
        (1, d, dt.date(2024, 2, 1), "Legs", "multi\nline", "Squat", 1, 600.0, 5.0, 7.0),
        (2, d, m, "Back", "Pull", "Row", 1, 100.0, 10.0, 7.5),
    ]


def test_summary_csv_keeps_text_and_orders_rows(spark, scratch):
    df = spark.createDataFrame(_summary_rows(), SUMMARY)
    out = f"{scratch}/csv"
    write_summary_csv(df, out)
    files = sorted(Path(out).glob("athlete_id=1/*.csv"))
    assert len(files) == 1
    text = files[0].read_text(encoding="utf-8")
    assert text.splitlines()[0] == "week_start,month_start,body_part,workout_name,exercise_name,sets,total_volume,total_reps,sum_rpe"
    back = read_summary_csv_export(spark, out)
    assert as_bag(back.collect()) == as_bag(df.collect())
    one = back.where(F.col("athlete_id") == 1).collect()
    assert [r.workout_name for r in one] == [' "Heavy", day', "Push", "Push ", "multi\nline"]


def test_summary_csv_rerun_replaces_earlier_files(spark, scratch):
    out = f"{scratch}/csv"
    write_summary_csv(spark.createDataFrame(_summary_rows(), SUMMARY), out)
    write_summary_csv(spark.createDataFrame(_summary_rows()[-1:], SUMMARY), out)
    back = read_summary_csv_export(spark, out)
    assert [r.athlete_id for r in back.collect()] == [2]


def test_owners_without_rows_get_a_header(spark, scratch):
    out, owners = f"{scratch}/csv", spark.createDataFrame([(1,), (2,), (3,), (3,)], "athlete_id long")
    df = spark.createDataFrame(_summary_rows(), SUMMARY)
    for rows in (df, df.limit(0)):
        published = write_summary_csv(rows, out, owners=owners)
        assert as_bag(published.collect()) == as_bag(rows.collect())
        files = {p.parent.name: p.read_text(encoding="utf-8").splitlines() for p in Path(out).glob("*/*.csv")}
        assert sorted(files) == ["athlete_id=1", "athlete_id=2", "athlete_id=3"]
        assert {lines[0] for lines in files.values()} == {files["athlete_id=3"][0]}
        assert files["athlete_id=3"] == ["week_start,month_start,body_part,workout_name,exercise_name,sets,total_volume,total_reps,sum_rpe"]
        assert as_bag(read_summary_csv_export(spark, out).collect()) == as_bag(rows.collect())


def test_summary_csv_reads_back_as_saved_summary(spark, scratch):
    df = spark.createDataFrame(_summary_rows(), SUMMARY)
    write_summary_csv(df, f"{scratch}/csv")
    saved = read_summary_csv(spark, f"{scratch}/csv")
    assert saved.schema["total_reps"].dataType.typeName() == "string"
    assert saved.count() == len(_summary_rows())


def _examples(spark):
    rows = [(1, "prompt one", "Add weight."), (2, "prompt one", "Add weight."), (3, "prompt ü", "")]
    df = spark.createDataFrame(rows, "annotation_id long, prompt string, answer string")
    return df.select("annotation_id", chat_messages(F.col("prompt"), F.col("answer")).alias("messages"))


def test_training_lines_append_without_deduplication(spark, scratch):
    folder = f"{scratch}/training"
    examples = _examples(spark)
    first = append_training_jsonl(spark, examples, folder)
    assert sorted(r.annotation_id for r in first.collect()) == [1, 2, 3]
    second = append_training_jsonl(spark, examples, folder)
    assert sorted(r.annotation_id for r in second.collect()) == [1, 2, 3]
    assert read_training_jsonl(spark, folder).count() == 6
    lines = [
        line for p in Path(folder).rglob("*.json") for line in p.read_text(encoding="utf-8").splitlines() if line
    ]
    assert len(lines) == 6
    parsed = [json.loads(line) for line in lines]
    assert all(list(obj) == ["messages"] for obj in parsed)
    assert {obj["messages"][0]["content"] for obj in parsed} == {"prompt one", "prompt ü"}
    assert [m["role"] for m in parsed[0]["messages"]] == ["user", "assistant"]


def test_export_csv_files_get_their_own_ids_and_positions(spark, scratch):
    write_export(scratch, athlete_id=1, name="a.csv")
    write_export(scratch, athlete_id=2, name="b.csv")
    lines = read_export_csv(spark, scratch)
    per_file = lines.groupBy("upload_id", "athlete_id").agg(
        F.min("row_seq").alias("lo"), F.max("row_seq").alias("hi"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert sorted((r.athlete_id, r.lo, r.hi, r.n) for r in per_file) == [(1, 1, 16, 16), (2, 1, 16, 16)]


def test_lines_are_counted_in_one_scan(spark, scratch):
    for k in range(7):
        write_export(scratch, athlete_id=k, name=f"{k}.csv")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        lines = read_export_csv(spark, scratch).coalesce(1)
        assert sorted(r.row_seq for r in lines.collect()) == sorted(7 * [*range(1, 17)])
        first = lines.where("row_seq = 1").select("workout_date", "weight").distinct().collect()
        assert [tuple(r) for r in first] == [("2024-01-29 18:00:00", "100")]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "Exchange" not in plan


def test_body_part_json_object(spark, scratch):
    path = Path(scratch) / "map.json"
    path.write_text(json.dumps({"Bench": "Chest", "Dip": "Chest", "Squat": "Legs"}), encoding="utf-8")
    got = sorted(tuple(r) for r in read_body_part_json(spark, str(path)).collect())
    assert got == [("Bench", "Chest"), ("Dip", "Chest"), ("Squat", "Legs")]


def test_export_with_byte_order_mark(spark, scratch):
    from fixture_data import EXPORT_CSV

    write_export(scratch, text="\ufeff" + EXPORT_CSV)  # a byte-order mark, as some apps write
    lines = read_export_csv(spark, scratch)
    dated = lines.where(F.col("workout_date").isNotNull()).count()
    assert dated == 15  # every line but the one exported without a date


def test_texts_are_parsed_one_file_at_a_time():
    import tracemalloc

    import pyarrow as pa

    from liftlog.sources.export_texts import _lines

    # Files made up for the test, 20 MB in all.
    line = "2024-01-01 10:00:00,Day,Bench,1,100,5,8\n"
    content = "Date,Workout Name,Exercise Name,Set Order,Weight,Reps,RPE\n" + line * 500
    files = pa.RecordBatch.from_pydict({"file_id": range(1000), "content": [content] * 1000})
    tracemalloc.start()
    lines = sum(part.num_rows for part in _lines(iter([files])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lines == 500_000 and peak < files.nbytes / 10

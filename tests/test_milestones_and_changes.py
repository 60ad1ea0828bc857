"""Personal records, summary changes and published CSV exports, on small made-up logs."""

import csv
import datetime as dt
import io

import pytest
from conftest import as_bag

from liftlog.operators.sets import personal_records
from liftlog.operators.summary import summary_changes
from liftlog.plans import exports
from liftlog.plans.exports import publish_export_texts

LINES = "upload_id long, row_seq long, athlete_id long, exercise_name string, workout_date string, weight double, reps double"
SUMMARY = (
    "upload_id long, athlete_id long, week_start date, month_start date, body_part string, workout_name string, "
    "exercise_name string, sets long, total_volume double, total_reps double, sum_rpe double"
)
UPLOADS = "upload_id long, athlete_id long, exported_at timestamp_ntz, landed_at timestamp_ntz"
MONDAY, MONTH = dt.date(2024, 1, 29), dt.date(2024, 1, 1)


def test_records_beat_every_earlier_set_of_as_many_reps(spark):
    day = "2024-01-0{} 10:00:00".format
    rows = [
        (1, 1, 7, "Squat", day(1), 100.0, 5.0),  # the first set
        (1, 2, 7, "Squat", day(1), 100.0, 5.0),  # equal: no record
        (1, 3, 7, "Squat", day(1), 90.0, 3.0),  # 100 was lifted more often
        (1, 4, 7, "Squat", day(2), 60.0, 8.0),  # more reps than ever
        (1, 5, 7, "Squat", day(2), 110.0, 3.0),
        (1, 6, 7, "Squat", day(3), 105.0, 5.0),  # 110 had fewer reps
        (1, 7, 7, "Squat", day(3), 108.0, 3.0),
        (1, 8, 7, "squat", day(3), 10.0, 3.0),  # another spelling is another exercise
        (1, 9, 7, "Squat", None, 500.0, 3.0),
        (1, 10, 7, "Squat", day(4), 500.0, 0.0),
        (1, 11, 7, None, day(4), 500.0, 3.0),
    ]
    found = personal_records(spark.createDataFrame(rows, LINES)).collect()
    assert {r.row_seq: r.previous_weight for r in found} == {1: None, 4: None, 5: 100.0, 6: 100.0, 8: None}


def test_records_match_a_plain_search(spark, odd):
    log = [
        r
        for r in exports.current_set_log_job(spark, odd).collect()
        if None not in (r.weight, r.reps, r.set_order, r.workout_date, r.exercise_name) and r.reps > 0
    ]
    groups = {}
    for r in sorted(log, key=lambda r: (r.workout_date, r.row_seq)):
        groups.setdefault((r.athlete_id, r.exercise_name), []).append(r)
    expected = []
    for lines in groups.values():
        for k, r in enumerate(lines):
            before = max((x.weight for x in lines[:k] if x.reps >= r.reps), default=None)
            if before is None or r.weight > before:
                expected.append((r.upload_id, r.row_seq, before))
    found = exports.personal_records_job(spark, odd).select("upload_id", "row_seq", "previous_weight").collect()
    assert expected and as_bag(found) == as_bag(expected)


def test_each_export_is_compared_with_the_one_before(spark):
    at = lambda day: dt.datetime(2024, 2, day)
    uploads = [(1, 7, at(1), at(9)), (2, 7, at(2), at(3)), (3, 7, at(3), at(3)), (4, 7, at(4), at(4)), (5, 8, at(1), at(1))]
    row = lambda upload, athlete, name, volume: (upload, athlete, MONDAY, MONTH, "Legs", "A", name, 1, volume, 5.0, 7.0)
    summary = [
        row(1, 7, "Squat", 500.0), row(1, 7, "Lunge", 100.0), row(1, 7, "Press", 0.0),
        row(2, 7, "Squat", 510.0), row(2, 7, "Press", 0.0), row(2, 7, "Row", 80.0),
        row(4, 7, "Row", 80.0),  # upload 3 is empty
        row(5, 8, "Row", 1.0),
    ]
    found = summary_changes(spark.createDataFrame(summary, SUMMARY), spark.createDataFrame(uploads, UPLOADS)).collect()
    assert {(r.upload_id, r.exercise_name, r.change, r.previous_upload_id, r.total_volume) for r in found} == {
        (1, "Squat", "added", None, 500.0), (1, "Lunge", "added", None, 100.0), (1, "Press", "added", None, 0.0),
        (2, "Squat", "changed", 1, 510.0), (2, "Lunge", "removed", 1, None), (2, "Row", "added", 1, 80.0),
        (3, "Squat", "removed", 2, None), (3, "Press", "removed", 2, None), (3, "Row", "removed", 2, None),
        (4, "Row", "added", 3, 80.0), (5, "Row", "added", None, 1.0),
    }


def test_changes_in_order_give_the_current_summaries(spark, odd):
    up = {r.upload_id: (r.exported_at, r.landed_at, r.upload_id) for r in exports.inputs.uploads(spark, odd).collect()}
    state = {}
    for r in sorted(exports.summary_change_log_job(spark, odd).collect(), key=lambda r: up[r.upload_id]):
        key = (r.athlete_id, *r[4:9])
        if r.change == "removed":
            del state[key]
        else:
            assert (key in state) == (r.change == "changed")
            state[key] = tuple(r[9:])
    current = exports.current_summaries_job(spark, odd).drop("upload_id").collect()
    assert current and as_bag((*k, *v) for k, v in state.items()) == as_bag(current)


HEADER = ["Date", "Workout Name", "Exercise Name", "Set Order", "Weight", "Reps", "RPE"]
BENCH = {"Date": "2024-01-31 10:00:00", "Workout Name": "Push\n\"A\"", "Exercise Name": "Bench", "Set Order": "1", "Weight": "100", "Reps": "5", "RPE": "8"}


def _file(rows, header=HEADER, end="\n"):
    text = io.StringIO(newline="")
    writer = csv.DictWriter(text, header, extrasaction="ignore", restval="", lineterminator=end)
    writer.writeheader()
    writer.writerows(rows)
    return text.getvalue()


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    good = [BENCH, BENCH, BENCH | {"RPE": "", "Reps": "6"}]
    files = {
        1: _file(good),
        2: "﻿" + _file(good, HEADER[::-1] + ["Notes"], "\r\n") + "\r\n",
        3: None,
        4: _file(good, HEADER[:-1]),
        5: _file([BENCH, BENCH | {"Weight": "82,5"}]),
        6: _file([BENCH | {"Date": "31.01.2024"}]),
        7: _file([]),
        8: "",
    }
    rows = [(k, f"in/{k}.csv", text) for k, text in files.items()]
    path = str(tmp_path_factory.mktemp("published"))
    parts = spark.createDataFrame([("Bench", "Chest")], "exercise_name string, body_part string")
    table = spark.createDataFrame(rows, "file_id long, object_key string, content string")
    return publish_export_texts(table, parts, path), path


def test_good_files_are_summarised_alike_whatever_their_layout(published):
    expected = (MONDAY, MONTH, "Chest", 'Push\n"A"', "Bench", 3, 1600.0, 16.0, 24.0)
    assert as_bag(published[0].collect()) == as_bag([(1, *expected), (2, *expected)])


def test_rejected_files_are_listed_with_the_reason(spark, published):
    reasons = {r.file_id: r.reason for r in spark.read.parquet(f"{published[1]}/rejected").collect()}
    assert reasons == {
        3: "empty file", 4: "no column RPE", 5: "unreadable weight", 6: "unreadable workout_date", 8: "empty file"
    }

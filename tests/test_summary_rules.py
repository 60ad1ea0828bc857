"""Hand-derived cases for cleaning, RPE filling and the weekly summary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixture_data import BODY_PARTS, EXPECTED_RPE, EXPECTED_SUMMARY, write_export
from liftlog.operators.rpe import with_history_rpe, with_session_rpe
from liftlog.operators.sets import complete_sets, incomplete_sets_report
from liftlog.operators.summary import build_summary, enrich_sets
from liftlog.sources.body_parts import load_body_part_map
from liftlog.sources.exports import read_export_csv, type_export_lines


@pytest.fixture()
def body_parts(spark):
    return spark.createDataFrame(list(BODY_PARTS.items()), "exercise_name string, body_part string")


@pytest.fixture()
def lines(spark, scratch):
    return type_export_lines(read_export_csv(spark, write_export(scratch)))


def test_export_lines_are_positioned_and_typed(lines):
    rows = {r.row_seq: r for r in lines.collect()}
    assert sorted(rows) == list(range(1, 17))
    assert rows[1].notes == 'paused, "strict"'
    assert rows[6].rpe is None  # N/A is a missing-value token
    assert rows[11].reps is None  # NaN is a missing-value token
    assert rows[13].workout_name is None
    assert rows[16].workout_date is None
    assert rows[12].weight == 122.5
    assert rows[1].workout_date == dt.datetime(2024, 1, 29, 18, 0, 0)


def test_incomplete_lines_are_reported_not_filled(lines):
    report = {r.row_seq: r for r in incomplete_sets_report(lines).collect()}
    assert set(report) == {9, 10, 11}
    assert report[9].missing_weight and not report[9].missing_reps
    assert report[10].missing_set_order
    assert report[11].missing_reps
    complete = {r.row_seq for r in complete_sets(lines).collect()}
    assert complete.isdisjoint(report) and len(complete) == 13


def test_final_rpe_follows_fill_priority(lines, body_parts):
    enriched = enrich_sets(lines, body_parts)
    got = {r.row_seq: (r.rpe, r.rpe_was_imputed) for r in enriched.collect()}
    assert got == EXPECTED_RPE


def test_zero_weight_is_kept_and_unmapped_exercise_still_donates(lines, body_parts):
    enriched = {r.row_seq: r for r in enrich_sets(lines, body_parts).collect()}
    assert enriched[4].volume == 0.0
    assert enriched[5].body_part is None  # Cable Fly is unmapped, yet row 4 takes its RPE
    assert enriched[4].rpe == 9.5


def test_week_spanning_two_months_gives_two_buckets(lines, body_parts):
    enriched = {r.row_seq: r for r in enrich_sets(lines, body_parts).collect()}
    assert enriched[1].week_start == enriched[6].week_start == dt.date(2024, 1, 29)
    assert enriched[1].month_start == dt.date(2024, 1, 1)
    assert enriched[6].month_start == dt.date(2024, 2, 1)
    assert enriched[7].week_start == dt.date(2024, 1, 29)  # Sunday closes the week
    assert enriched[8].week_start == dt.date(2024, 2, 5)  # Monday opens one


def test_summary_matches_hand_derived_table(lines, body_parts):
    summary = build_summary(lines, body_parts)
    got = sorted(
        (str(r.week_start), str(r.month_start), r.body_part, r.workout_name, r.exercise_name,
         r.sets, r.total_volume, r.total_reps, r.sum_rpe)
        for r in summary.collect()
    )
    assert got == sorted(EXPECTED_SUMMARY)


def test_exact_copies_count_once(spark, scratch, body_parts):
    raw = read_export_csv(spark, write_export(scratch))
    doubled = raw.unionByName(raw.where(F.col("row_seq").isin(1, 8, 14)))
    once = build_summary(type_export_lines(raw), body_parts)
    twice = build_summary(type_export_lines(doubled), body_parts)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_each_file_is_filled_alone(spark, scratch, body_parts):
    # Two exports of one athlete: the second lacks the observed Bench RPE, so it
    # must not borrow the first file's value.
    second = "\n".join(
        line for line in open(f"{write_export(scratch)}/athlete_id=1/export.csv").read().splitlines()
        if not line.startswith("2024-01-29 18:00:00,Push,Bench,1,100,5,8")
    ) + "\n"
    write_export(scratch, name="later.csv", text=second)
    lines = type_export_lines(read_export_csv(spark, scratch))
    filled = with_history_rpe(complete_sets(lines))
    per_file = filled.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert len(per_file) == 2
    later = [r for r in filled.collect() if r.row_seq == 1 and r.exercise_name == "Bench" and r.rpe is None]
    assert later and all(r.history_rpe is None for r in later)


def test_null_names_still_take_session_values(lines):
    filled = {r.row_seq: r for r in with_session_rpe(with_history_rpe(complete_sets(lines))).collect()}
    assert filled[15].history_rpe is None and filled[15].session_rpe == 6.5
    assert filled[16].session_rpe is None  # undated lines get no session value
    assert filled[4].rpe_fill_source == "session_forward"
    assert filled[3].rpe_fill_source == "session_backward"
    assert filled[2].rpe_fill_source == "history"
    assert filled[7].rpe_fill_source == "default"


def test_repeated_body_part_name_fails(spark):
    doubled = spark.createDataFrame([("Bench", "Chest"), ("Bench", "Arms")], "exercise_name string, body_part string")
    with pytest.raises(Exception, match="repeated exercise name"):
        load_body_part_map(doubled).collect()


def test_unparseable_number_fails(spark):
    raw = spark.createDataFrame(
        [(1, 1, 1, "2024-01-01 10:00:00", "W", "Bench", "1", "heavy", "5", None)],
        "upload_id long, row_seq long, athlete_id long, workout_date string, workout_name string, "
        "exercise_name string, set_order string, weight string, reps string, rpe string",
    )
    with pytest.raises(Exception, match="cannot parse weight"):
        type_export_lines(raw).collect()


def test_dates_must_have_the_export_layout(spark):
    raw = spark.createDataFrame(
        [(1, 1, 1, "2024-01-01", "W", "Bench", "1", "100", "5", None)],
        "upload_id long, row_seq long, athlete_id long, workout_date string, workout_name string, "
        "exercise_name string, set_order string, weight string, reps string, rpe string",
    )
    with pytest.raises(Exception, match="cannot parse workout_date"):
        type_export_lines(raw).collect()


def test_session_length_text_in_minutes(spark):
    from liftlog.functions.cleaning import duration_minutes

    texts = ["1h 5m", "48m", "2h", " 3h 0m ", "abc", "", None, "5"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.m for r in df.select(duration_minutes("d").alias("m")).collect()]
    assert got == [65, 48, 120, 180, None, None, None, None]


def test_a_log_without_ids_is_one_file(lines, body_parts):
    alone = build_summary(lines.drop("upload_id", "athlete_id"), body_parts, entity_cols=())
    with_ids = build_summary(lines, body_parts).drop("upload_id", "athlete_id")
    assert alone.columns == with_ids.columns
    assert sorted(alone.collect()) == sorted(with_ids.collect()) and alone.count() == len(EXPECTED_SUMMARY)


def test_copies_whose_numbers_are_written_differently_count_once(spark):
    raw = spark.createDataFrame(
        [(1, 1, 7, "100", "8.0"), (1, 1, 7, "100.0", "8"), (1, 2, 7, "100", "8")],
        "upload_id long, row_seq long, athlete_id long, weight string, reps string",
    )
    lines = type_export_lines(raw, columns=["weight", "reps"]).collect()
    assert sorted(map(tuple, lines)) == [(1, 1, 7, 100.0, 8.0), (1, 2, 7, 100.0, 8.0)]

"""Hand-derived cases for trends, the support threshold and saved-summary typing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixture_data import BODY_PARTS, write_export
from liftlog.operators.summary import build_summary
from liftlog.operators.trends import all_trends, selectable_groups, supported_exercises, workout_trend
from liftlog.sources.exports import read_export_csv, type_export_lines
from liftlog.sources.summaries import restore_summary_types

SAVED = (
    "athlete_id long, week_start date, month_start date, body_part string, workout_name string, "
    "exercise_name string, sets long, total_volume double, total_reps string, sum_rpe double"
)


@pytest.fixture()
def summary(spark, scratch):
    body_parts = spark.createDataFrame(list(BODY_PARTS.items()), "exercise_name string, body_part string")
    lines = type_export_lines(read_export_csv(spark, write_export(scratch)))
    built = build_summary(lines, body_parts)
    return built.withColumn("total_reps", F.col("total_reps").cast("long")).drop("upload_id")


def _values(df):
    return {str(r.date): r.metric_value for r in df.collect()}


def test_weekly_average_rpe_is_a_ratio_of_sums(summary):
    trend = workout_trend(summary, "week", "body_part", "average_rpe", value="Chest", min_rows=1)
    got = _values(trend)
    assert got["2024-01-29"] == pytest.approx(41.5 / 5)
    assert got["2024-02-05"] == pytest.approx(6.5)


def test_weekly_total_reps_and_monthly_volume(summary):
    reps = workout_trend(summary, "week", "body_part", "total_reps", value="Chest", min_rows=1)
    assert _values(reps) == {"2024-01-29": 37, "2024-02-05": 5}
    volume = workout_trend(summary, "month", "body_part", "total_volume", value="Chest", min_rows=1)
    assert _values(volume) == {"2024-01-01": 1600.0, "2024-02-01": 1000.0}


def test_threshold_counts_rows_not_sets(summary):
    kept = {r.exercise_name for r in supported_exercises(summary, min_rows=3).collect()}
    assert kept == {"Bench"}  # Squat has three sets but two summary rows
    assert workout_trend(summary, "week", "exercise_name", "total_volume").count() == 0


def test_threshold_boundary_is_inclusive(spark):
    monday = dt.date(2024, 1, 1)
    rows = [
        (1, monday + dt.timedelta(weeks=i), monday, "Chest", "Push", "Bench", 1, 100.0, "5", 8.0) for i in range(25)
    ] + [
        (1, monday + dt.timedelta(weeks=i), monday, "Chest", "Push", "Dip", 10, 0.0, "50", 80.0) for i in range(24)
    ]
    typed = restore_summary_types(spark.createDataFrame(rows, SAVED))
    chest = workout_trend(typed, "week", "body_part", "total_volume")
    bench = workout_trend(typed, "week", "exercise_name", "total_volume", value="Bench")
    assert sorted(map(lambda r: (r.date, r.metric_value, r.sets), chest.collect())) == sorted(
        map(lambda r: (r.date, r.metric_value, r.sets), bench.collect())
    )
    assert chest.count() == 25


def test_saved_reps_text_is_coerced_per_row(spark):
    texts = ["12.0", "8.7", "-8.7", "abc", "NaN", "", None, "4e+01", "NA"]
    rows = [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 1), "Chest", "Push", "Bench", 1, 1.0, t, 1.0) for t in texts]
    typed = restore_summary_types(spark.createDataFrame(rows, SAVED))
    assert [r.total_reps for r in typed.collect()] == [12, 8, -8, 0, 0, 0, 0, 40, 0]


def test_two_truncated_rows_sum_after_truncation(spark):
    rows = [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 1), "Chest", "Push", "Bench", 1, 1.0, "8.7", 1.0)] * 2
    typed = restore_summary_types(spark.createDataFrame(rows, SAVED))
    trend = workout_trend(typed, "week", "exercise_name", "total_reps", min_rows=1)
    assert [r.metric_value for r in trend.collect()] == [16]


def test_infinite_reps_fail(spark):
    rows = [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 1), "Chest", "Push", "Bench", 1, 1.0, "inf", 1.0)]
    with pytest.raises(Exception, match="infinite"):
        restore_summary_types(spark.createDataFrame(rows, SAVED)).collect()


def test_missing_reps_column_fails_before_any_rows(spark):
    df = spark.createDataFrame([(1, 2)], "athlete_id long, sets long")
    with pytest.raises(ValueError, match="total_reps"):
        restore_summary_types(df)


def test_nan_measures_are_skipped_and_zero_sets_give_null_average(spark):
    rows = [
        (1, dt.date(2024, 1, 1), dt.date(2024, 1, 1), "Chest", "Push", "Bench", 0, float("nan"), "1", float("nan")),
        (1, dt.date(2024, 1, 8), dt.date(2024, 1, 1), "Chest", "Push", "Bench", 2, 10.0, "1", 16.0),
    ]
    typed = restore_summary_types(spark.createDataFrame(rows, SAVED))
    avg = {str(r.date): (r.sum_rpe, r.metric_value) for r in workout_trend(typed, "week", "exercise_name", "average_rpe", min_rows=1).collect()}
    assert avg["2024-01-01"] == (0.0, None)
    assert avg["2024-01-08"] == (16.0, 8.0)
    vol = {str(r.date): r.metric_value for r in workout_trend(typed, "week", "exercise_name", "total_volume", min_rows=1).collect()}
    assert vol["2024-01-01"] == 0.0


def test_weekly_and_monthly_set_totals_agree(spark, sf0001):
    from liftlog.plans.inputs import typed_saved_summary

    trends = all_trends(typed_saved_summary(spark, sf0001)).where(F.col("metric") == "total_volume")
    totals = trends.groupBy("athlete_id", "dimension", "group_label").pivot("period", ["week", "month"]).agg(F.sum("sets"))
    assert totals.where(F.col("week") != F.col("month")).count() == 0


def test_selectable_groups_sort_by_code_point(spark):
    rows = [
        (1, dt.date(2024, 1, 1) + dt.timedelta(weeks=i), dt.date(2024, 1, 1), bp, "W", ex, 1, 1.0, "1", 1.0)
        for ex, bp in (("bench", "Chest"), ("Bench", "Chest"), ("Bench ", "Arms"))
        for i in range(25)
    ]
    groups = {r.dimension: r.groups for r in selectable_groups(spark.createDataFrame(rows, SAVED)).collect()}
    assert groups["exercise_name"] == ["Bench", "Bench ", "bench"]
    assert groups["body_part"] == ["Arms", "Chest"]

"""Plateaus, peers and suggested body parts on small made-up logs."""

import datetime as dt

import pytest

from liftlog.operators.progress import exercise_plateaus, peer_progress, suggest_body_parts

LINES = "athlete_id long, exercise_name string, workout_date string, weight double, reps double"
RECORDS = "athlete_id long, exercise_name string, workout_date date"
SUMMARY = "athlete_id long, exercise_name string, week_start date, sets long, sum_rpe double"
MONDAYS = [dt.date(2024, 1, 1) + dt.timedelta(weeks=k) for k in range(4)]


def test_weeks_are_split_behind_the_last_record(spark):
    rows = [(1, "Squat", day, 2, 14.0 + 2 * k) for k, day in enumerate(MONDAYS)]
    rows += [(1, "Row", MONDAYS[0], 1, 9.0), (2, "Squat", MONDAYS[0], 1, 8.0), (2, "Squat", MONDAYS[0], 3, 24.0)]
    sunday = MONDAYS[1] + dt.timedelta(days=6)
    records = spark.createDataFrame([(1, "Squat", MONDAYS[0]), (1, "Squat", sunday)], RECORDS)
    found = exercise_plateaus(records, spark.createDataFrame(rows, SUMMARY), min_rows=2).collect()
    assert sorted(map(tuple, found)) == [
        (1, "Squat", MONDAYS[1], 2, 9.5, 7.5),
        (2, "Squat", None, 1, 8.0, None),
    ]


def test_peers_are_compared_after_the_same_time(spark):
    def log(athlete, start, *weights):
        return [(athlete, "Squat", f"2024-0{start + k}-03", w, 5.0) for k, w in enumerate(weights) if w]

    rows = [*log(1, 1, 100.0, 110.0), *log(2, 4, 200.0, 220.0), *log(3, 2, 50.0, 50.0, 75.0), *log(4, 1, 80.0, None, 90.0)]
    rows += [(1, "Squat", "2023-01-01", 0.0, 5.0), (1, "Squat", None, 900.0, 5.0), (5, None, "2024-01-01", 9.0, 5.0)]
    found = {(r.athlete_id, r.months_in): r for r in peer_progress(spark.createDataFrame(rows, LINES)).collect()}
    assert {k: (r.peers, r.ahead_of) for k, r in found.items()} == {
        (1, 1): (2, 0.75), (2, 1): (2, 0.75), (3, 1): (2, 0.0), (3, 2): (1, 1.0), (4, 2): (1, 0.0),
    }
    assert found[3, 2].progress == 1.5
    assert peer_progress(spark.createDataFrame(log(1, 1, 1.0, 2.0), LINES)).first().ahead_of is None


def test_names_find_the_listed_name_most_like_them(spark):
    listed = [("Bench Press (Barbell)", "Chest"), ("Bench Press (Dumbbell)", "Chest"), ("Plank", None), ("Café Row", "Back")]
    names = ["barbell, PRESS bench-bench", "Bench Press", "Plank", "row CAFÉ", "!?"]
    found = suggest_body_parts(
        spark.createDataFrame([(n, 3) for n in names], "exercise_name string, n_lines long"),
        spark.createDataFrame(listed, "exercise_name string, body_part string"),
    )
    assert {r.exercise_name: tuple(r)[1:] for r in found.collect()} == {
        names[0]: (3, "Bench Press (Barbell)", "Chest", 1.0),
        names[1]: (3, "Bench Press (Barbell)", "Chest", pytest.approx(2 / 3)),
        names[2]: (3, None, None, 0.0),
        names[3]: (3, "Café Row", "Back", 1.0),
        names[4]: (3, None, None, 0.0),
    }

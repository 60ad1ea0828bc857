"""Trend changes and refreshed insights against plain searches and counted requests."""

import datetime as dt
import json
import random

from conftest import as_bag
from liftlog.operators.trends import all_trends, trend_changes
from liftlog.plans.coaching import refresh_stale_insights

SUMMARY = (
    "athlete_id long, week_start date, month_start date, body_part string, workout_name string, exercise_name string, "
    "sets long, total_volume double, total_reps long, sum_rpe double"
)
MONDAY = dt.date(2024, 1, 1)


def _rows(seed=1):
    """A made-up summary with gaps, several rows a week and weights that no binary number holds."""
    rng = random.Random(seed)
    for athlete in (1, 2):
        for exercise in ("Bench", "bench", "Squat ", "Rare"):
            for k in range(3 if exercise == "Rare" else 30):
                week = MONDAY + dt.timedelta(weeks=rng.randrange(25))
                sets = rng.randrange(1, 6)
                yield (athlete, week, week.replace(day=1), "Legs", "A", exercise, sets,
                       rng.randrange(9999) * 0.4535924, rng.randrange(50), sets * rng.choice([7.1, 8.3]))


def test_changes_equal_those_of_a_plain_search(spark):
    rows = [r for r in _rows() if r[5] != "Rare"]
    expected = []
    totals = {}
    for athlete, week, _, _, _, exercise, *sums in rows:
        own = totals.setdefault((athlete, exercise, week), [0, 0.0, 0, 0.0])
        for k, x in enumerate(sums):
            own[k] += x

    def effort_elsewhere(athlete, exercise, week):
        others = [v for (a, e, w), v in totals.items() if a == athlete and w == week and e != exercise]
        return sum(v[3] for v in others) / sum(v[0] for v in others) if others else None

    for (athlete, exercise, week), (sets, volume, reps, rpe) in totals.items():
        earlier = [w for a, e, w in totals if (a, e) == (athlete, exercise) and w < week]
        if earlier:
            old = totals[athlete, exercise, max(earlier)]
            now, then = effort_elsewhere(athlete, exercise, week), effort_elsewhere(athlete, exercise, max(earlier))
            expected.append((athlete, exercise, week, max(earlier), volume - old[1], float(reps - old[2]),
                             rpe / sets - old[3] / old[0], now, None if None in (now, then) else now - then))
    found = trend_changes(spark.createDataFrame(list(_rows()), SUMMARY))
    assert as_bag(found.collect()) == as_bag(expected)


def test_trends_sum_exactly_in_any_order(spark):
    rows = list(_rows(2))
    one = [(9, MONDAY, MONDAY, "Legs", "A", "Deadlift", 1, 0.4535924 if k == 0 else None, 1, 7.0) for k in range(25)]
    frames = [spark.createDataFrame(random.Random(k).sample(rows + one, len(rows + one)), SUMMARY).repartition(k + 1) for k in range(3)]
    found = [sorted(map(str, all_trends(f).collect())) for f in frames]
    assert found[0] == found[1] == found[2]
    volume = all_trends(frames[0]).where("athlete_id = 9 and metric = 'total_volume'").first().metric_value
    assert volume == 0.4535924


def test_only_stale_groups_are_asked_about(spark, scratch):
    noon = dt.datetime(2025, 1, 1, 12)
    summary = spark.createDataFrame(list(_rows()), SUMMARY)
    uploads = spark.createDataFrame(
        [(10, 1, noon, noon), (11, 1, noon - dt.timedelta(days=9), noon + dt.timedelta(days=9)), (20, 2, noon, noon)],
        "upload_id long, athlete_id long, exported_at timestamp_ntz, landed_at timestamp_ntz",
    )
    # Replies made up for the test: at the landing time, before it, unusable, and for no current group.
    text = lambda t: json.dumps({"choices": [{"message": {"content": t}}]})
    replies = [(1, 1, "Bench", noon, text("kept")), (2, 1, "bench", noon - dt.timedelta(seconds=1), text("old")),
               (3, 2, "Bench", noon, "{}"), (4, 2, "Gone", noon, text("unused"))]
    replies = spark.createDataFrame(
        [(i, a, "week", "exercise_name", "total_volume", g, t, b) for i, a, g, t, b in replies],
        "reply_id long, athlete_id long, period string, dimension string, metric string, group_label string, "
        "received_at timestamp_ntz, body string",
    )
    calls = spark.sparkContext.accumulator(0)

    def model(request):
        calls.add(1)
        return text("new")

    found = refresh_stale_insights(spark, summary, uploads, replies, model, f"{scratch}/replies").collect()
    assert {r.group_label for r in found} == {"Bench", "bench", "Squat ", "Legs"}
    weekly = {(r.athlete_id, r.group_label): tuple(r)[5:] for r in found if (r.period, r.metric) == ("week", "total_volume")}
    assert weekly[1, "Bench"] == (1, False, "kept")
    assert weekly[1, "bench"] == (2, True, "new")
    assert weekly[2, "Bench"] == (None, True, "new")
    assert len(found) == 2 * 4 * 6 and sum(r.asked for r in found) == calls.value == len(found) - 1

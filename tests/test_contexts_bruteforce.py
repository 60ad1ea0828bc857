"""Prompt contexts checked against a plain pandas computation of the same records."""

import json
import math
from collections import Counter

import pandas as pd
import pytest

from liftlog.plans import dashboard

KEYS = ["week_start", "month_start", "body_part", "workout_name", "exercise_name"]


def _clean(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if hasattr(value, "isoformat"):
        return value.isoformat()[:10]
    if isinstance(value, float):
        return round(value, 6)
    return value


def _record(row, columns):
    return {c: _clean(row[c]) for c in columns}


def _sort_key(rec):
    return tuple((rec[k] is None, rec[k] or "") for k in KEYS)


def _norm(records):
    return [{k: (round(v, 6) if isinstance(v, float) else v) for k, v in r.items()} for r in records]


def _same(got_json, expected_records):
    got = _norm(json.loads(got_json))
    assert [_sort_key(r) for r in got] == sorted(_sort_key(r) for r in got)
    assert Counter(json.dumps(r, sort_keys=True) for r in got) == Counter(
        json.dumps(r, sort_keys=True) for r in _norm(expected_records)
    )


def _saved(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/summary_files.parquet")
    counts = df[df.exercise_name.notna()].groupby(["athlete_id", "exercise_name"]).size()
    supported = set(counts[counts >= 25].index)
    kept = df[[(a, e) in supported for a, e in zip(df.athlete_id, df.exercise_name)]]
    return kept, supported


COLUMNS = [*KEYS, "sets", "total_volume", "total_reps", "sum_rpe"]


@pytest.mark.parametrize("capped", [False, True])
def test_training_contexts_match_pandas(spark, odd, capped):
    kept, supported = _saved(odd)
    job = dashboard.capped_training_contexts_job if capped else dashboard.training_contexts_job
    got = {(r.athlete_id, r.exercise_name): r for r in job(spark, odd).collect()}
    assert set(got) == supported
    for (athlete, exercise), row in got.items():
        mine = kept[kept.athlete_id == athlete]
        focus = [_record(r, COLUMNS) for _, r in mine[mine.exercise_name == exercise].iterrows()]
        context = [_record(r, COLUMNS) for _, r in mine.iterrows()]
        if capped:
            # Ties by body part, workout and exercise ascending (nulls last), then
            # newest week and month first; Python's sort is stable.
            by_ties = sorted(context, key=lambda r: tuple((r[k] is None, r[k] or "") for k in KEYS[2:]))
            newest = sorted(by_ties, key=lambda r: (r["week_start"] or "", r["month_start"] or ""), reverse=True)
            context = newest[:200]
        assert (row.n_focus, row.n_context) == (len(focus), len(context))
        _same(row.focus_json, focus)
        _same(row.context_json, context)


def test_insight_contexts_match_pandas(spark, sf0001):
    kept, _ = _saved(sf0001)
    kept = kept.copy()
    reps = pd.to_numeric(kept.total_reps, errors="coerce").fillna(0)
    kept["total_reps"] = reps.astype("int64")
    kept["sum_rpe"] = kept.sum_rpe.where(~kept.sum_rpe.isna(), None)
    got = {(r.athlete_id, r.period, r.dimension, r.metric, r.group_label): r
           for r in dashboard.insight_contexts_job(spark, sf0001).collect()}
    source = {"total_volume": "total_volume", "total_reps": "total_reps", "average_rpe": "sum_rpe"}
    expected_keys = set()
    for period, date_col in (("week", "week_start"), ("month", "month_start")):
        for dimension in ("exercise_name", "body_part"):
            rows = kept[kept[dimension].notna()]
            for (athlete, label), group in rows.groupby(["athlete_id", dimension]):
                context = [_record(r, COLUMNS) for _, r in group.iterrows()]
                trend = group.groupby(date_col).agg(
                    sets=("sets", "sum"), total_volume=("total_volume", "sum"),
                    total_reps=("total_reps", "sum"), sum_rpe=("sum_rpe", "sum"),
                ).reset_index()
                for metric, col in source.items():
                    key = (athlete, period, dimension, metric, label)
                    expected_keys.add(key)
                    row = got[key]
                    focus = []
                    for _, t in trend.sort_values(date_col).iterrows():
                        value = t[col] / t.sets if metric == "average_rpe" and t.sets else t[col]
                        if metric == "average_rpe" and not t.sets:
                            value = None
                        focus.append({"date": _clean(t[date_col]), "group_label": label, col: _clean(float(t[col]) if col != "total_reps" else int(t[col])),
                                      "sets": int(t.sets), "metric_value": _clean(float(value) if value is not None else None)})
                    assert (row.n_focus, row.n_context) == (len(focus), len(context))
                    got_focus = _norm(json.loads(row.focus_json))
                    assert [r["date"] for r in got_focus] == sorted(r["date"] for r in got_focus)
                    assert _norm(focus) == got_focus
                    _same(row.context_json, context)
    assert set(got) == expected_keys

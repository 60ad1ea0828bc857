"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is a complete statement over the landed tables registered as views
under their own names (``workout_sets``, ``uploads``, ``body_part_map``,
``summary_files``, ``annotations``, ``model_replies``). The statements are
written from the job descriptions, not from the Spark code, and the tests run
both and compare; they are kept small and direct rather than fast.
"""

from __future__ import annotations

from liftlog.schemas import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _isnan(col: str) -> str:
    """NaN of either sign (DuckDB's isnan misses some negative NaN bit patterns)."""
    return f"(isnan({col}) OR lower(CAST({col} AS VARCHAR)) LIKE '%nan%')"


def _nt(col: str) -> str:
    """The column, or NULL when it holds a missing-value token."""
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


# Typed distinct export lines (all columns).
_SET_LOG = f"""
distinct_lines AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, row_seq) AS copy_no FROM workout_sets
  ) WHERE copy_no = 1
),
set_log AS (
  SELECT upload_id, row_seq, athlete_id,
    CAST({_nt('workout_date')} AS TIMESTAMP) AS workout_date,
    {_nt('workout_name')} AS workout_name,
    {_nt('duration')} AS duration,
    {_nt('exercise_name')} AS exercise_name,
    {_nt('set_order')} AS set_order,
    CAST({_nt('weight')} AS DOUBLE) AS weight,
    CAST({_nt('reps')} AS DOUBLE) AS reps,
    CAST({_nt('distance')} AS DOUBLE) AS distance,
    CAST({_nt('seconds')} AS DOUBLE) AS seconds,
    {_nt('notes')} AS notes,
    {_nt('workout_notes')} AS workout_notes,
    CAST({_nt('rpe')} AS DOUBLE) AS rpe
  FROM distinct_lines
)"""

_COMPLETE = """
complete AS (
  SELECT upload_id, row_seq, athlete_id, workout_date, workout_name, exercise_name, set_order,
         weight, reps, rpe, weight * reps AS volume
  FROM set_log
  WHERE weight IS NOT NULL AND reps IS NOT NULL AND set_order IS NOT NULL
)"""

# History fill: the latest earlier own RPE of equal exercise, weight and reps.
_HISTORY = """
history AS (
  SELECT *,
    CASE WHEN exercise_name IS NOT NULL THEN
      last_value(rpe IGNORE NULLS) OVER (
        PARTITION BY upload_id, exercise_name, weight, reps
        ORDER BY workout_date ASC NULLS LAST, row_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    END AS history_rpe
  FROM complete
)"""

# Session fill: nearest preceding history value, else the nearest following one.
_SESSION = """
session AS (
  SELECT *,
    CASE WHEN workout_date IS NOT NULL THEN
      last_value(history_rpe IGNORE NULLS) OVER (
        PARTITION BY upload_id, workout_date
        ORDER BY exercise_name ASC NULLS LAST, weight, reps, row_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    END AS fwd,
    CASE WHEN workout_date IS NOT NULL THEN
      first_value(history_rpe IGNORE NULLS) OVER (
        PARTITION BY upload_id, workout_date
        ORDER BY exercise_name ASC NULLS LAST, weight, reps, row_seq
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    END AS bwd
  FROM history
),
filled AS (
  SELECT *, coalesce(fwd, bwd) AS session_rpe FROM session
)"""

_ENRICHED = """
enriched AS (
  SELECT f.upload_id, f.row_seq, f.athlete_id, f.workout_date, f.workout_name, f.exercise_name,
         f.set_order, f.weight, f.reps, f.volume,
         coalesce(f.session_rpe, 7.0) AS rpe,
         f.rpe IS NULL AS rpe_was_imputed,
         CAST(date_trunc('week', f.workout_date) AS DATE) AS week_start,
         CAST(date_trunc('month', f.workout_date) AS DATE) AS month_start,
         m.body_part
  FROM filled f LEFT JOIN body_part_map m ON m.exercise_name = f.exercise_name
)"""

_SUMMARY = """
summary AS (
  SELECT upload_id, athlete_id, week_start, month_start, body_part, workout_name, exercise_name,
         CAST(count(*) AS BIGINT) AS sets,
         sum(volume) AS total_volume,
         sum(reps) AS total_reps,
         sum(rpe) AS sum_rpe
  FROM enriched
  WHERE week_start IS NOT NULL AND month_start IS NOT NULL AND body_part IS NOT NULL
    AND workout_name IS NOT NULL AND exercise_name IS NOT NULL
  GROUP BY ALL
)"""

_CURRENT = """
current_upload AS (
  SELECT athlete_id, arg_max(upload_id, (exported_at, landed_at, upload_id)) AS upload_id
  FROM uploads GROUP BY athlete_id
),
current_summary AS (
  SELECT s.* FROM summary s JOIN current_upload c USING (upload_id)
)"""

_PIPELINE = ",".join([_SET_LOG, _COMPLETE, _HISTORY, _SESSION, _ENRICHED, _SUMMARY])

LOAD_WORKOUT_EXPORTS_SQL = f"WITH {_SET_LOG}\nSELECT * FROM set_log"

COMPLETE_SETS_SQL = f"WITH {_SET_LOG},{_COMPLETE}\nSELECT * FROM complete"

ORDER_SETS_SQL = f"""WITH {_SET_LOG},{_COMPLETE}
SELECT *,
  row_number() OVER (PARTITION BY upload_id, exercise_name, weight, reps
                     ORDER BY workout_date ASC NULLS LAST, row_seq) AS history_position,
  CASE WHEN workout_date IS NOT NULL THEN
    row_number() OVER (PARTITION BY upload_id, workout_date
                       ORDER BY exercise_name ASC NULLS LAST, weight, reps, row_seq) END AS session_position
FROM complete"""

INCOMPLETE_SETS_REPORT_SQL = f"""WITH {_SET_LOG}
SELECT upload_id, row_seq, athlete_id, exercise_name,
       weight IS NULL AS missing_weight, reps IS NULL AS missing_reps, set_order IS NULL AS missing_set_order
FROM set_log
WHERE weight IS NULL OR reps IS NULL OR set_order IS NULL"""

RPE_FROM_HISTORY_SQL = f"WITH {_SET_LOG},{_COMPLETE},{_HISTORY}\nSELECT upload_id, row_seq, history_rpe FROM history"

RPE_FROM_SESSION_SQL = (
    f"WITH {_SET_LOG},{_COMPLETE},{_HISTORY},{_SESSION}\nSELECT upload_id, row_seq, session_rpe FROM filled"
)

ENRICHED_SETS_SQL = f"WITH {_SET_LOG},{_COMPLETE},{_HISTORY},{_SESSION},{_ENRICHED}\nSELECT * FROM enriched"

RPE_FILL_SOURCES_SQL = f"""WITH {_SET_LOG},{_COMPLETE},{_HISTORY},{_SESSION},
sourced AS (
  SELECT upload_id, athlete_id,
    CASE WHEN workout_date IS NULL OR session_rpe IS NULL THEN 'default'
         WHEN exercise_name IS NOT NULL AND rpe IS NOT NULL THEN 'observed'
         WHEN history_rpe IS NOT NULL THEN 'history'
         WHEN fwd IS NOT NULL THEN 'session_forward'
         ELSE 'session_backward' END AS source
  FROM filled
)
SELECT upload_id, athlete_id, source, CAST(count(*) AS BIGINT) AS n_lines FROM sourced GROUP BY ALL"""

BUILD_SUMMARY_SQL = f"WITH {_PIPELINE}\nSELECT * FROM summary"

CURRENT_SUMMARIES_SQL = f"""WITH {_PIPELINE},{_CURRENT}
SELECT athlete_id, upload_id, week_start, month_start, body_part, workout_name, exercise_name,
       sets, total_volume, total_reps, sum_rpe
FROM current_summary"""

EXPORT_SUMMARY_CSV_SQL = f"""WITH {_PIPELINE},{_CURRENT}
SELECT athlete_id, week_start, month_start, body_part, workout_name, exercise_name,
       sets, total_volume, total_reps, sum_rpe
FROM current_summary"""

CURRENT_SET_LOG_SQL = f"""WITH {_SET_LOG},
current_upload AS (
  SELECT athlete_id, arg_max(upload_id, (exported_at, landed_at, upload_id)) AS upload_id
  FROM uploads GROUP BY athlete_id
)
SELECT l.athlete_id, l.upload_id, l.row_seq, l.workout_date, l.workout_name, l.exercise_name,
       l.set_order, l.weight, l.reps, l.rpe
FROM set_log l JOIN current_upload c USING (upload_id)"""

UNMAPPED_EXERCISES_SQL = f"""WITH {_SET_LOG},{_COMPLETE}
SELECT exercise_name, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT athlete_id) AS BIGINT) AS n_athletes
FROM complete
WHERE exercise_name IS NOT NULL
  AND exercise_name NOT IN (SELECT exercise_name FROM body_part_map WHERE body_part IS NOT NULL)
GROUP BY exercise_name"""

LOAD_BODY_PART_MAP_SQL = "SELECT exercise_name, body_part FROM body_part_map"

UPLOAD_PROCESSING_STATUS_SQL = f"""WITH {_PIPELINE},
current_upload AS (
  SELECT athlete_id, arg_max(upload_id, (exported_at, landed_at, upload_id)) AS upload_id
  FROM uploads GROUP BY athlete_id
)
SELECT u.upload_id, u.athlete_id,
  CAST((SELECT count(DISTINCT row_seq) FROM workout_sets w WHERE w.upload_id = u.upload_id) AS BIGINT) AS n_lines,
  CAST((SELECT count(*) FROM complete c WHERE c.upload_id = u.upload_id) AS BIGINT) AS n_complete,
  CAST((SELECT count(*) FROM summary s WHERE s.upload_id = u.upload_id) AS BIGINT) AS n_summary_rows,
  u.upload_id IN (SELECT upload_id FROM current_upload) AS is_current,
  EXISTS (SELECT 1 FROM uploads o WHERE o.athlete_id = u.athlete_id
          AND o.exported_at > u.exported_at AND o.landed_at < u.landed_at) AS landed_late
FROM uploads u"""

# Saved summaries with whole-number reps.
_TYPED_SUMMARY = f"""
typed_summary AS (
  SELECT athlete_id, week_start, month_start, body_part, workout_name, exercise_name, sets, total_volume,
    CASE WHEN TRY_CAST(total_reps AS DOUBLE) IS NULL OR {_isnan('TRY_CAST(total_reps AS DOUBLE)')} THEN 0
         ELSE CAST(trunc(TRY_CAST(total_reps AS DOUBLE)) AS BIGINT) END AS total_reps,
    CASE WHEN {_isnan('sum_rpe')} THEN NULL ELSE sum_rpe END AS sum_rpe
  FROM summary_files
)"""

_KEPT = """
row_counts AS (
  SELECT athlete_id, exercise_name, count(*) AS n_rows FROM {src}
  WHERE exercise_name IS NOT NULL GROUP BY ALL
),
kept AS (
  SELECT s.* FROM {src} s JOIN row_counts r USING (athlete_id, exercise_name) WHERE r.n_rows >= 25
)"""

LOAD_SUMMARY_FILES_SQL = f"WITH {_TYPED_SUMMARY}\nSELECT * FROM typed_summary"

EXERCISE_ROW_COUNTS_SQL = """SELECT athlete_id, exercise_name, CAST(count(*) AS BIGINT) AS n_rows
FROM summary_files WHERE exercise_name IS NOT NULL GROUP BY ALL"""

SUPPORTED_EXERCISES_SQL = """SELECT athlete_id, exercise_name, CAST(count(*) AS BIGINT) AS n_rows
FROM summary_files WHERE exercise_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 25"""

SELECTABLE_GROUPS_SQL = f"""WITH {_KEPT.format(src='summary_files')},
pairs AS (
  SELECT athlete_id, 'exercise_name' AS dimension, exercise_name AS value FROM kept
  UNION ALL
  SELECT athlete_id, 'body_part', body_part FROM kept
)
SELECT athlete_id, dimension, list_sort(list(DISTINCT value)) AS groups
FROM pairs WHERE value IS NOT NULL GROUP BY ALL"""

GROUP_SLICE_SQL = f"""WITH {_TYPED_SUMMARY},{_KEPT.format(src='typed_summary')}
SELECT athlete_id, week_start, month_start, body_part, workout_name, exercise_name,
       sets, total_volume, total_reps, sum_rpe
FROM kept WHERE exercise_name = 'Bench Press (Barbell)'"""


def _one_trend(period_col: str, dimension: str, metric: str, src: str = "kept") -> str:
    if metric == "total_volume":
        measure = f"coalesce(sum(CASE WHEN {_isnan('total_volume')} THEN NULL ELSE total_volume END), 0) AS total_volume"
        value = "total_volume"
        col = "total_volume"
    elif metric == "total_reps":
        measure = "CAST(coalesce(sum(total_reps), 0) AS BIGINT) AS total_reps"
        value = "total_reps"
        col = "total_reps"
    else:
        measure = f"coalesce(sum(CASE WHEN {_isnan('sum_rpe')} THEN NULL ELSE sum_rpe END), 0) AS sum_rpe"
        value = "CASE WHEN sets <> 0 THEN sum_rpe / sets END"
        col = "sum_rpe"
    return f"""
SELECT athlete_id, date, group_label, {col}, sets, {value} AS metric_value FROM (
  SELECT athlete_id, {period_col} AS date, {dimension} AS group_label, {measure},
         CAST(sum(sets) AS BIGINT) AS sets
  FROM {src} WHERE {dimension} IS NOT NULL GROUP BY ALL
)"""


def _trend_sql(period: str, dimension: str, metric: str) -> str:
    period_col = {"week": "week_start", "month": "month_start"}[period]
    kept = _KEPT.format(src="typed_summary")
    return f"WITH {_TYPED_SUMMARY},{kept}{_one_trend(period_col, dimension, metric)}"


WEEKLY_TOTAL_VOLUME_BY_EXERCISE_SQL = _trend_sql("week", "exercise_name", "total_volume")
WEEKLY_TOTAL_REPS_BY_EXERCISE_SQL = _trend_sql("week", "exercise_name", "total_reps")
WEEKLY_AVERAGE_RPE_BY_EXERCISE_SQL = _trend_sql("week", "exercise_name", "average_rpe")
WEEKLY_TOTAL_VOLUME_BY_BODY_PART_SQL = _trend_sql("week", "body_part", "total_volume")
WEEKLY_TOTAL_REPS_BY_BODY_PART_SQL = _trend_sql("week", "body_part", "total_reps")
WEEKLY_AVERAGE_RPE_BY_BODY_PART_SQL = _trend_sql("week", "body_part", "average_rpe")
MONTHLY_TOTAL_VOLUME_BY_EXERCISE_SQL = _trend_sql("month", "exercise_name", "total_volume")
MONTHLY_TOTAL_REPS_BY_EXERCISE_SQL = _trend_sql("month", "exercise_name", "total_reps")
MONTHLY_AVERAGE_RPE_BY_EXERCISE_SQL = _trend_sql("month", "exercise_name", "average_rpe")
MONTHLY_TOTAL_VOLUME_BY_BODY_PART_SQL = _trend_sql("month", "body_part", "total_volume")
MONTHLY_TOTAL_REPS_BY_BODY_PART_SQL = _trend_sql("month", "body_part", "total_reps")
MONTHLY_AVERAGE_RPE_BY_BODY_PART_SQL = _trend_sql("month", "body_part", "average_rpe")


def _all_trends(src_ctes: str) -> str:
    parts = []
    for period, period_col in (("week", "week_start"), ("month", "month_start")):
        for dimension in ("exercise_name", "body_part"):
            for metric in ("total_volume", "total_reps", "average_rpe"):
                one = _one_trend(period_col, dimension, metric)
                parts.append(
                    f"SELECT athlete_id, '{period}' AS period, '{dimension}' AS dimension, '{metric}' AS metric, "
                    f"date, group_label, sets, CAST(metric_value AS DOUBLE) AS metric_value FROM ({one})"
                )
    return f"WITH {src_ctes}\n" + "\nUNION ALL\n".join(parts)


WORKOUT_TRENDS_SQL = _all_trends(f"{_TYPED_SUMMARY},{_KEPT.format(src='typed_summary')}")

_CURRENT_TYPED = """
current_typed AS (
  SELECT athlete_id, week_start, month_start, body_part, workout_name, exercise_name, sets, total_volume,
         CAST(trunc(total_reps) AS BIGINT) AS total_reps, sum_rpe
  FROM current_summary
)"""

CURRENT_WORKOUT_TRENDS_SQL = _all_trends(
    f"{_PIPELINE},{_CURRENT},{_CURRENT_TYPED},{_KEPT.format(src='current_typed')}"
)

WEEKLY_BODY_PART_RPE_FROM_UPLOADS_SQL = (
    f"WITH {_PIPELINE},{_CURRENT},{_CURRENT_TYPED},{_KEPT.format(src='current_typed')}"
    + _one_trend("week_start", "body_part", "average_rpe")
)

REJECTED_ANNOTATIONS_SQL = """WITH row_counts AS (
  SELECT athlete_id, exercise_name, count(*) AS n_rows FROM summary_files
  WHERE exercise_name IS NOT NULL GROUP BY ALL
)
SELECT a.annotation_id, a.athlete_id, a.exercise_name, CAST(coalesce(r.n_rows, 0) AS BIGINT) AS n_rows,
       CASE WHEN coalesce(r.n_rows, 0) = 0 THEN 'unknown' ELSE 'unsupported' END AS reason
FROM annotations a LEFT JOIN row_counts r USING (athlete_id, exercise_name)
WHERE coalesce(r.n_rows, 0) < 25"""

# Unicode white space: ASCII spaces and controls, vertical tab, NEL and separators.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"

CLEAN_ANNOTATIONS_SQL = f"""SELECT annotation_id, athlete_id, exercise_name,
  regexp_replace(ideal_response, '^{_WS}+|{_WS}+$', '', 'g') AS answer
FROM annotations"""

_INSIGHTS = """
insights AS (
  SELECT reply_id, athlete_id, period, dimension, metric, group_label, received_at,
    CASE WHEN body IS NOT NULL AND json_valid(body)
         THEN json_extract_string(body, '$.choices[0].message.content') END AS insight
  FROM model_replies
)"""

EXTRACT_INSIGHTS_SQL = f"WITH {_INSIGHTS}\nSELECT * FROM insights"

_LATEST = """
latest AS (
  SELECT athlete_id, period, dimension, metric, group_label,
    arg_max(reply_id, (received_at, reply_id)) AS reply_id,
    max(received_at) AS received_at,
    arg_max(insight, (received_at, reply_id)) AS insight
  FROM insights WHERE insight IS NOT NULL GROUP BY ALL
)"""

LATEST_INSIGHT_PER_GROUP_SQL = f"WITH {_INSIGHTS},{_LATEST}\nSELECT * FROM latest"

TRENDS_WITH_LATEST_INSIGHT_SQL = f"""WITH {_INSIGHTS},{_LATEST},
trends AS ({WORKOUT_TRENDS_SQL})
SELECT t.athlete_id, t.period, t.dimension, t.metric, t.date, t.group_label, t.sets, t.metric_value,
       l.insight, l.received_at AS insight_received_at
FROM trends t LEFT JOIN latest l USING (athlete_id, period, dimension, metric, group_label)"""

WEEKLY_TRAINING_LOAD_SQL = f"""WITH {_PIPELINE},{_CURRENT},{_CURRENT_TYPED}
SELECT athlete_id, week_start, CAST(sum(sets) AS BIGINT) AS sets,
       coalesce(sum(CASE WHEN {_isnan('total_volume')} THEN NULL ELSE total_volume END), 0) AS total_volume,
       CAST(coalesce(sum(total_reps), 0) AS BIGINT) AS total_reps,
       CASE WHEN sum(sets) <> 0
            THEN coalesce(sum(CASE WHEN {_isnan('sum_rpe')} THEN NULL ELSE sum_rpe END), 0) / sum(sets) END
         AS average_rpe
FROM current_typed GROUP BY ALL"""

RPE_IMPUTATION_RATE_SQL = f"""WITH {_PIPELINE},
current_upload AS (
  SELECT athlete_id, arg_max(upload_id, (exported_at, landed_at, upload_id)) AS upload_id
  FROM uploads GROUP BY athlete_id
)
SELECT e.athlete_id, e.month_start, CAST(count(*) AS BIGINT) AS n_sets,
       CAST(count(*) FILTER (WHERE e.rpe_was_imputed) AS BIGINT) AS n_imputed,
       count(*) FILTER (WHERE e.rpe_was_imputed) / count(*) AS imputed_share
FROM enriched e JOIN current_upload c USING (upload_id)
WHERE e.month_start IS NOT NULL
GROUP BY ALL"""

EXERCISE_NAME_VARIANTS_SQL = f"""WITH {_SET_LOG},{_COMPLETE},
current_upload AS (
  SELECT athlete_id, arg_max(upload_id, (exported_at, landed_at, upload_id)) AS upload_id
  FROM uploads GROUP BY athlete_id
),
spellings AS (
  SELECT lower(regexp_replace(c.exercise_name, '^{_WS}+|{_WS}+$', '', 'g')) AS folded_name,
         c.exercise_name, count(*) AS n_lines, count(DISTINCT c.athlete_id) AS n_athletes
  FROM complete c JOIN current_upload u USING (upload_id)
  WHERE c.exercise_name IS NOT NULL
  GROUP BY ALL
)
SELECT s.folded_name, s.exercise_name, CAST(s.n_lines AS BIGINT) AS n_lines,
       CAST(s.n_athletes AS BIGINT) AS n_athletes,
       s.exercise_name IN (SELECT exercise_name FROM body_part_map WHERE body_part IS NOT NULL) AS mapped
FROM spellings s
WHERE (SELECT count(*) FROM spellings o WHERE o.folded_name = s.folded_name) > 1"""

STALE_ANNOTATIONS_SQL = """SELECT a.annotation_id, a.athlete_id, a.exercise_name, a.written_at,
  CAST((SELECT count(*) FROM summary_files s WHERE s.athlete_id = a.athlete_id
          AND s.exercise_name = a.exercise_name AND s.week_start > CAST(a.written_at AS DATE)) AS BIGINT)
    AS n_rows_after,
  (SELECT max(s.week_start) FROM summary_files s WHERE s.athlete_id = a.athlete_id
          AND s.exercise_name = a.exercise_name AND s.week_start > CAST(a.written_at AS DATE)) AS last_week_start,
  EXISTS (SELECT 1 FROM summary_files s WHERE s.athlete_id = a.athlete_id
          AND s.exercise_name = a.exercise_name AND s.week_start > CAST(a.written_at AS DATE)) AS stale
FROM annotations a"""

EXERCISE_PROGRESSION_SQL = f"""WITH {_SET_LOG},{_COMPLETE},
current_upload AS (
  SELECT athlete_id, arg_max(upload_id, (exported_at, landed_at, upload_id)) AS upload_id
  FROM uploads GROUP BY athlete_id
)
SELECT c.athlete_id, c.exercise_name, CAST(date_trunc('month', c.workout_date) AS DATE) AS month_start, c.reps,
       max(c.weight) AS max_weight, CAST(count(*) AS BIGINT) AS n_sets
FROM complete c JOIN current_upload u USING (upload_id)
WHERE c.exercise_name IS NOT NULL AND c.workout_date IS NOT NULL AND c.reps > 0
GROUP BY ALL"""

WEEKLY_TRAINING_TIME_SQL = f"""WITH {_SET_LOG},
current_upload AS (
  SELECT athlete_id, arg_max(upload_id, (exported_at, landed_at, upload_id)) AS upload_id
  FROM uploads GROUP BY athlete_id
),
parsed AS (
  SELECT l.athlete_id, l.upload_id, l.workout_date,
    CASE WHEN regexp_matches(l.duration, '^\\s*(?:(\\d+)h)?\\s*(?:(\\d+)m)?\\s*$')
              AND (regexp_extract(l.duration, '(\\d+)h', 1) <> '' OR regexp_extract(l.duration, '(\\d+)m', 1) <> '')
         THEN coalesce(TRY_CAST(nullif(regexp_extract(l.duration, '(\\d+)h', 1), '') AS BIGINT), 0) * 60
            + coalesce(TRY_CAST(nullif(regexp_extract(l.duration, '(\\d+)m', 1), '') AS BIGINT), 0)
    END AS minutes
  FROM set_log l JOIN current_upload c USING (upload_id)
  WHERE l.workout_date IS NOT NULL
),
sessions AS (
  SELECT athlete_id, upload_id, workout_date, max(minutes) AS minutes FROM parsed GROUP BY ALL
)
SELECT athlete_id, CAST(date_trunc('week', workout_date) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(coalesce(sum(minutes), 0) AS BIGINT) AS total_minutes,
       CAST(count(*) FILTER (WHERE minutes IS NULL) AS BIGINT) AS n_sessions_without_duration
FROM sessions GROUP BY ALL"""

WEEKLY_CARDIO_SQL = f"""WITH {_SET_LOG},
current_upload AS (
  SELECT athlete_id, arg_max(upload_id, (exported_at, landed_at, upload_id)) AS upload_id
  FROM uploads GROUP BY athlete_id
)
SELECT l.athlete_id, CAST(date_trunc('week', l.workout_date) AS DATE) AS week_start, l.exercise_name,
       CAST(count(*) AS BIGINT) AS n_lines,
       coalesce(sum(l.distance), 0.0) AS total_distance,
       coalesce(sum(l.seconds), 0.0) AS total_seconds
FROM set_log l JOIN current_upload c USING (upload_id)
WHERE l.workout_date IS NOT NULL AND l.exercise_name IS NOT NULL
  AND (l.distance IS NOT NULL OR l.seconds IS NOT NULL)
GROUP BY ALL"""

# Each week of an exercise beside the latest earlier one, and all other exercises in both.
EXPLAIN_TREND_CHANGES_SQL = f"""WITH {_PIPELINE},{_CURRENT},{_CURRENT_TYPED},{_KEPT.format(src='current_typed')},
weekly AS (
  SELECT athlete_id, exercise_name, week_start, sum(total_volume) AS volume, sum(total_reps) AS reps,
         sum(sum_rpe) AS effort, sum(sets) AS sets
  FROM kept GROUP BY ALL
),
described AS (
  SELECT w.*, (SELECT sum(o.effort) / sum(o.sets) FROM weekly o
               WHERE o.athlete_id = w.athlete_id AND o.week_start = w.week_start
                 AND o.exercise_name <> w.exercise_name) AS other_rpe,
         (SELECT max(b.week_start) FROM weekly b
          WHERE b.athlete_id = w.athlete_id AND b.exercise_name = w.exercise_name
            AND b.week_start < w.week_start) AS previous_week
  FROM weekly w
),
compared AS (
  SELECT n.athlete_id, n.exercise_name, n.week_start, n.previous_week,
         n.volume - o.volume AS volume_change, CAST(n.reps - o.reps AS DOUBLE) AS reps_change,
         n.effort / n.sets - o.effort / o.sets AS rpe_change,
         n.other_rpe, n.other_rpe - o.other_rpe AS other_rpe_change
  FROM described n JOIN described o
    ON o.athlete_id = n.athlete_id AND o.exercise_name = n.exercise_name AND o.week_start = n.previous_week
)
SELECT * REPLACE (
  CASE WHEN abs(volume_change) < 1e-6 THEN 0 ELSE volume_change END AS volume_change,
  CASE WHEN abs(rpe_change) < 1e-6 THEN 0 ELSE rpe_change END AS rpe_change,
  CASE WHEN abs(other_rpe_change) < 1e-6 THEN 0 ELSE other_rpe_change END AS other_rpe_change
) FROM compared"""

EXERCISE_PLATEAUS_SQL = f"""WITH {_PIPELINE},{_CURRENT},
lines AS (
  SELECT * FROM complete WHERE upload_id IN (SELECT upload_id FROM current_summary)
  AND exercise_name IS NOT NULL AND workout_date IS NOT NULL AND reps > 0
),
last_record AS (
  SELECT athlete_id, exercise_name, CAST(date_trunc('week', max(workout_date)) AS DATE) AS week
  FROM lines l
  WHERE NOT EXISTS (
    SELECT 1 FROM lines e WHERE e.athlete_id = l.athlete_id AND e.exercise_name = l.exercise_name
    AND (e.workout_date, e.row_seq) < (l.workout_date, l.row_seq) AND e.reps >= l.reps AND e.weight >= l.weight)
  GROUP BY ALL
)
SELECT s.athlete_id, s.exercise_name, any_value(r.week) AS last_record_week,
  CAST(count(DISTINCT week_start) FILTER (r.week IS NULL OR week_start > r.week) AS BIGINT) AS weeks_since_record,
  sum(sum_rpe) FILTER (r.week IS NULL OR week_start > r.week)
    / sum(sets) FILTER (r.week IS NULL OR week_start > r.week) AS rpe_since_record,
  sum(sum_rpe) FILTER (week_start <= r.week) / sum(sets) FILTER (week_start <= r.week) AS rpe_until_record
FROM current_summary s LEFT JOIN last_record r USING (athlete_id, exercise_name)
GROUP BY s.athlete_id, s.exercise_name HAVING count(*) >= 25"""

PEER_PROGRESS_SQL = f"""WITH {_SET_LOG},{_COMPLETE},
current_upload AS (
  SELECT athlete_id, arg_max(upload_id, (exported_at, landed_at, upload_id)) AS upload_id
  FROM uploads GROUP BY athlete_id
),
months AS (
  SELECT c.athlete_id, exercise_name, CAST(date_trunc('month', workout_date) AS DATE) AS month_start,
         max(weight) AS top_weight
  FROM complete c JOIN current_upload u USING (upload_id)
  WHERE exercise_name IS NOT NULL AND workout_date IS NOT NULL AND weight > 0 AND reps > 0
  GROUP BY ALL
),
gains AS (
  SELECT m.*, date_diff('month', f.month_start, m.month_start) AS months_in, m.top_weight / f.top_weight AS progress
  FROM months m JOIN (
    SELECT athlete_id, exercise_name, min(month_start) AS month_start, arg_min(top_weight, month_start) AS top_weight
    FROM months GROUP BY ALL
  ) f ON f.athlete_id = m.athlete_id AND f.exercise_name = m.exercise_name AND f.month_start < m.month_start
)
SELECT g.athlete_id, g.exercise_name, g.month_start, g.months_in, g.top_weight, g.progress,
  CAST(count(p.athlete_id) AS BIGINT) AS peers,
  avg(CASE WHEN round(p.progress, 6) < round(g.progress, 6) THEN 1.0
           WHEN round(p.progress, 6) = round(g.progress, 6) THEN 0.5
           WHEN p.athlete_id IS NOT NULL THEN 0.0 END) AS ahead_of
FROM gains g LEFT JOIN gains p
  ON p.exercise_name = g.exercise_name AND p.months_in = g.months_in AND p.athlete_id <> g.athlete_id
GROUP BY ALL"""

SUGGEST_BODY_PARTS_SQL = f"""WITH unmapped AS (
{UNMAPPED_EXERCISES_SQL}
),
pairs AS (
  SELECT u.exercise_name, u.n_lines, b.exercise_name AS similar_exercise, b.body_part,
    list_distinct(regexp_extract_all(lower(u.exercise_name), '[\\p{{L}}\\p{{Nd}}\\p{{M}}]+')) AS a,
    list_distinct(regexp_extract_all(lower(b.exercise_name), '[\\p{{L}}\\p{{Nd}}\\p{{M}}]+')) AS b
  FROM unmapped u LEFT JOIN body_part_map b ON b.body_part IS NOT NULL
),
judged AS (
  SELECT *, coalesce(len(list_intersect(a, b)) / nullif(len(list_distinct(list_concat(a, b))), 0), 0.0) AS similarity
  FROM pairs
)
SELECT exercise_name, n_lines,
  CASE WHEN similarity > 0 THEN similar_exercise END AS similar_exercise,
  CASE WHEN similarity > 0 THEN body_part END AS body_part, similarity
FROM judged
QUALIFY row_number() OVER (PARTITION BY exercise_name ORDER BY similarity DESC, similar_exercise) = 1"""

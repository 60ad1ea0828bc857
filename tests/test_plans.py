"""Plan shape and invariants that matter at scale."""

from pyspark.sql import functions as F

from conftest import as_bag
from liftlog.operators.summary import build_summary
from liftlog.plans import dashboard, exports, inputs
from liftlog.sources.exports import type_export_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_runs_without_python_and_shuffles_lines_three_times(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(exports.summary_of_all_uploads(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Lines are shuffled less than three times: once by athlete and exercise, where copies
    # collapse and the history fill runs, and once for the session fill, whose
    # partitioning the summary aggregate reuses. The last exchange is the body-part
    # map's uniqueness check, on the small side of the broadcast join.
    assert plan.count("Exchange hashpartitioning(athlete_id") == 1
    assert plan.count("Exchange hashpartitioning(upload_id") == 1
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("partial_") >= 1 and "SortAggregate" not in plan
    assert "BroadcastHashJoin" in plan


def _before_first_shuffle(spark, df) -> str:
    """The part of the plan that reads the files, as it is without adaptive execution."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(df).rpartition("Exchange ")[2]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_task_holds_all_lines_of_the_files_it_reads(spark, sf0001):
    for job in (exports.complete_sets_job, exports.load_workout_exports):
        reading = _before_first_shuffle(spark, job(spark, sf0001))
        assert "FileScan" in reading and "Aggregate" not in reading


def test_each_text_is_parsed_once(spark, sf0001):
    typed = type_export_lines(inputs.raw_lines(spark, sf0001), columns=["weight", "workout_date"])
    assert _plan(typed).count("RLIKE") == 2


def test_records_shuffle_lines_once(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(exports.personal_records_job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(athlete_id") == 2  # the lines, and the newest uploads
    assert plan.count("Exchange hashpartitioning") == 2


def test_current_summary_filters_lines_before_shuffling(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = exports.current_summary_rows(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "LeftSemi" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    trend = dashboard.weekly_total_volume_by_exercise(spark, sf0001)
    plan = _plan(trend)
    assert "ReadSchema: struct<athlete_id:bigint,week_start:date,exercise_name:string,sets:bigint,total_volume:double>" in plan


def test_repartitioned_input_gives_same_summary(spark, sf0001):
    lines = inputs.sets(spark, sf0001)
    body_parts = inputs.body_parts(spark, sf0001)
    base = build_summary(lines, body_parts)
    shuffled = build_summary(lines.repartition(13, F.rand(seed=3)), body_parts)
    assert as_bag(base.collect()) == as_bag(shuffled.collect())


def test_all_athletes_at_once_equal_one_at_a_time(spark, sf0001):
    lines = inputs.sets(spark, sf0001)
    body_parts = inputs.body_parts(spark, sf0001)
    together = as_bag(build_summary(lines, body_parts).collect())
    athletes = [r.athlete_id for r in lines.select("athlete_id").distinct().collect()]
    alone = []
    for athlete in athletes:
        alone.extend(build_summary(lines.where(F.col("athlete_id") == athlete), body_parts).collect())
    assert together == as_bag(alone)


def test_filled_rpe_is_never_null(spark, sf0001):
    enriched = exports.enriched_sets_job(spark, sf0001)
    assert enriched.where(F.col("rpe").isNull()).count() == 0


def test_complete_and_incomplete_lines_partition_the_set_log(spark, sf0001):
    lines = inputs.set_log(spark, sf0001)
    complete = exports.complete_sets_job(spark, sf0001).select("upload_id", "row_seq")
    rejected = exports.incomplete_sets_job(spark, sf0001).select("upload_id", "row_seq")
    assert complete.join(rejected, ["upload_id", "row_seq"]).count() == 0
    assert complete.count() + rejected.count() == lines.count()


def test_rows_do_not_depend_on_broadcasting(spark, sf0001):
    expected = as_bag(exports.current_summary_rows(spark, sf0001).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        rows = exports.current_summary_rows(spark, sf0001)
        plan = _plan(rows)
        got = as_bag(rows.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert got == expected


def test_refresh_reads_the_lines_of_touched_uploads(spark, sf0001):
    from liftlog.streaming import refresh

    lines = inputs.sets(spark, sf0001)
    touched = lines.select("upload_id").distinct().where("upload_id % 3 = 0")
    expected = as_bag(lines.where("upload_id % 3 = 0").collect())
    assert expected and as_bag(refresh.lines_of_uploads(lines, touched).collect()) == expected

"""Checks on landed tables, made through the jobs that read them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftlog.functions.cleaning import parse_double_strict, whole_number_from_text
from liftlog.operators.insights import parse_insight
from liftlog.operators.snapshots import upload_flags
from liftlog.plans import dashboard, exports


def test_saved_summaries_without_reps_fail(spark, sf0001, scratch):
    saved = spark.read.parquet(f"{sf0001}/summary_files.parquet").drop("total_reps")
    saved.write.parquet(f"{scratch}/summary_files.parquet")
    with pytest.raises(ValueError, match="total_reps"):
        dashboard.load_summary_files_job(spark, scratch)


def test_a_repeated_exercise_fails_a_mere_count(spark, scratch):
    rows = [("Squat", "Legs"), ("Squat", "Back")]
    spark.createDataFrame(rows, "exercise_name string, body_part string").write.parquet(
        f"{scratch}/body_part_map.parquet"
    )
    with pytest.raises(Exception, match="repeated exercise name"):
        exports.load_body_part_map_job(spark, scratch).count()


@pytest.mark.parametrize("text", ["5d", "7f", "0x1p3"])
def test_suffixed_and_hexadecimal_text_is_no_number(spark, text):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(whole_number_from_text("x")).first()[0] == 0
    with pytest.raises(Exception, match="cannot parse"):
        df.select(parse_double_strict("x", "weight")).collect()


def test_replies_are_parsed_strictly(spark):
    good = '{"choices": [{"message": {"content": "ok"}}, {"message": 7}]}'
    bodies = [good, good + " trailing", good.replace('"', "'"), good.replace("7", "NaN"), good[:-3], None]
    df = spark.createDataFrame(list(enumerate(bodies)), "at int, body string")
    got = [r.text for r in df.orderBy("at").select(parse_insight("body").alias("text")).collect()]
    assert got == ["ok", None, None, None, None, None]


def test_an_upload_lands_late_after_a_newer_export(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, 7, day(1), day(9)), (2, 7, day(2), day(3)), (3, 7, day(2), day(4)), (4, 8, day(1), day(1))]
    uploads = spark.createDataFrame(
        rows, "upload_id long, athlete_id long, exported_at timestamp_ntz, landed_at timestamp_ntz"
    )
    flags = upload_flags(uploads).orderBy("upload_id").select("landed_late", "is_current").collect()
    assert [tuple(f) for f in flags] == [(True, False), (False, False), (False, True), (False, True)]


def test_a_removed_athlete_leaves_the_current_tables(spark, sf0001, scratch):
    for name in ("workout_sets", "uploads", "body_part_map"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = exports.current_summaries_job(spark, scratch)
    assert dict(before.dtypes)["athlete_id"] == "bigint"
    gone = before.groupBy("athlete_id").count().orderBy(F.desc("count")).first().athlete_id
    uploads = spark.read.parquet(f"{sf0001}/uploads.parquet").where(F.col("athlete_id") != gone)
    uploads.write.mode("overwrite").parquet(f"{scratch}/uploads.parquet")
    for job in (exports.current_summaries_job, exports.current_set_log_job):
        after = job(spark, scratch)
        assert after.where(F.col("athlete_id") == gone).isEmpty() and not after.isEmpty()

"""Hand-derived cases for contexts, prompts, training examples and insight text."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from fixture_data import BODY_PARTS, write_export
from liftlog.operators.contexts import insight_contexts, training_contexts
from liftlog.operators.insights import (
    batch_completions,
    chat_requests,
    extract_insights,
    latest_insight_per_group,
    parse_insight,
)
from liftlog.operators.prompts import (
    DEFAULT_TEMPLATE,
    clean_annotations,
    insight_prompts,
    render_prompt,
    training_dataset,
)
from liftlog.operators.summary import build_summary
from liftlog.sources.exports import read_export_csv, type_export_lines


@pytest.fixture()
def summary(spark, scratch):
    body_parts = spark.createDataFrame(list(BODY_PARTS.items()), "exercise_name string, body_part string")
    lines = type_export_lines(read_export_csv(spark, write_export(scratch)))
    return build_summary(lines, body_parts).drop("upload_id")


def test_training_examples_per_annotation(spark, summary):
    contexts = training_contexts(summary, min_rows=2)
    annotations = spark.createDataFrame(
        [(1, 1, "Bench", "  Add weight.\n"), (2, 1, "Bench", "  Add weight.\n"), (3, 1, "Squat", ""), (4, 1, "Dip", "Fine.")],
        "annotation_id long, athlete_id long, exercise_name string, ideal_response string",
    )
    examples = {r.annotation_id: r for r in training_dataset(contexts, annotations).collect()}
    assert set(examples) == {1, 2, 3}
    assert (examples[1].n_focus, examples[1].n_context, examples[1].answer) == (3, 5, "Add weight.")
    assert examples[1].messages == examples[2].messages
    assert (examples[3].n_focus, examples[3].n_context, examples[3].answer) == (2, 5, "")
    user, assistant = examples[1].messages
    assert (user.role, assistant.role, assistant.content) == ("user", "assistant", "Add weight.")


def test_prompt_embeds_both_arrays_in_order(spark, summary):
    contexts = training_contexts(summary, min_rows=2)
    row = contexts.where(F.col("exercise_name") == "Bench").collect()[0]
    prompt = spark.range(1).select(render_prompt(F.lit(row.focus_json), F.lit(row.context_json)).alias("p")).first().p
    decoder = json.JSONDecoder()
    focus_at = prompt.index("[")
    focus, end = decoder.raw_decode(prompt, focus_at)
    context, _ = decoder.raw_decode(prompt, prompt.index("[", end))
    assert focus == json.loads(row.focus_json) and context == json.loads(row.context_json)
    assert [r["week_start"] for r in focus] == ["2024-01-29", "2024-01-29", "2024-02-05"]
    assert all(r["exercise_name"] == "Bench" for r in focus)


def test_template_must_hold_both_placeholders():
    with pytest.raises(ValueError):
        render_prompt(None, None, "no placeholders")
    with pytest.raises(ValueError):
        render_prompt(None, None, "{context} then {focus}")


def test_insight_context_of_one_group(spark, summary):
    typed = summary.withColumn("total_reps", F.col("total_reps").cast("long"))
    contexts = insight_contexts(typed, min_rows=2)
    bench = contexts.where(
        (F.col("period") == "week") & (F.col("dimension") == "exercise_name")
        & (F.col("metric") == "average_rpe") & (F.col("group_label") == "Bench")
    ).collect()[0]
    assert (bench.n_focus, bench.n_context) == (2, 3)
    focus = json.loads(bench.focus_json)
    assert [r["date"] for r in focus] == ["2024-01-29", "2024-02-05"]
    assert set(focus[0]) == {"date", "group_label", "sum_rpe", "sets", "metric_value"}
    assert focus[0]["metric_value"] == pytest.approx(32 / 4)
    prompts = insight_prompts(contexts)
    assert prompts.count() == contexts.count()


def test_reply_text_is_first_choice_content(spark):
    # Model replies made up for the test: usable, empty, error, cut-off and null ones.
    bodies = [
        ('{"choices":[{"message":{"content":"ok"}}]}', "ok"),
        ('{"choices":[]}', None),
        ('{"error":{"message":"rate limited"}}', None),
        ('{"choices":[{"message":{"content":"cut', None),
        ('{"choices":[{"message":{"content":"a"}}], "usage": {', None),
        (None, None),
        ('{"choices":[{"message":{"content":null}},{"message":{"content":"b"}}]}', None),
        ('{"choices":[{"message":{"content":"x \\u00e9 \\ud83d\\ude05"}}]}', "x é 😅"),
    ]
    df = spark.createDataFrame([(b,) for b, _ in bodies], "body string")
    got = [r.insight for r in df.select(parse_insight("body").alias("insight")).collect()]
    assert got == [want for _, want in bodies]


def test_newest_usable_insight_wins(spark):
    import datetime as dt

    # Replies made up for the test.
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, 7, "week", "exercise_name", "total_volume", "Bench", t, '{"choices":[{"message":{"content":"old"}}]}'),
        (2, 7, "week", "exercise_name", "total_volume", "Bench", t + dt.timedelta(days=1), '{"choices":[]}'),
        (3, 7, "week", "exercise_name", "total_volume", "Bench", t, '{"choices":[{"message":{"content":"tie"}}]}'),
        (4, 7, "week", "exercise_name", "total_volume", "bench", t, '{"choices":[{"message":{"content":"lower"}}]}'),
    ]
    replies = spark.createDataFrame(
        rows,
        "reply_id long, athlete_id long, period string, dimension string, metric string, group_label string, "
        "received_at timestamp_ntz, body string",
    )
    latest = {r.group_label: (r.reply_id, r.insight) for r in latest_insight_per_group(extract_insights(replies)).collect()}
    assert latest == {"Bench": (3, "tie"), "bench": (4, "lower")}


def test_requests_are_sent_once_and_stored(spark, scratch):
    calls = spark.sparkContext.accumulator(0)

    def stub(request):
        calls.add(1)
        if "fail" in request["messages"][0]["content"]:
            raise RuntimeError("made-up model failure for the test")
        return json.dumps({"choices": [{"message": {"content": "ok"}}]})

    prompts = spark.createDataFrame([(1, "p1"), (2, "p1"), (3, "fail")], "athlete_id long, prompt string")
    requests = chat_requests(prompts)
    store = f"{scratch}/replies"
    first = {r.request_id: r.response for r in batch_completions(spark, requests, stub, store).collect()}
    assert len(first) == 2 and calls.value == 2
    assert sorted(v is None for v in first.values()) == [False, True]
    again = {r.request_id: r.response for r in batch_completions(spark, requests, stub, store).collect()}
    assert again == first and calls.value == 3  # only the failed request is sent again
    other = batch_completions(spark, chat_requests(prompts, model="other"), lambda r: "from other", store)
    assert {r.response for r in other.collect()} == {"from other"}


def test_request_id_is_sha256_of_prompt(spark):
    import hashlib

    prompt = "héllo"
    df = chat_requests(spark.createDataFrame([(1, prompt)], "athlete_id long, prompt string"))
    row = df.first()
    assert row.request_id == hashlib.sha256(prompt.encode("utf-8")).hexdigest()
    assert (row.model, row.temperature) == ("gpt-4", 0.7)
    assert [(m.role, m.content) for m in row.messages] == [("user", prompt)]


def test_answers_lose_only_outer_white_space(spark):
    texts = ["  Add weight.\n", " inner  two\tspaces ", " \n\t ", "", "keep\ncase", "\u00a0- Tight.\u2003", "\u3000x\u00a0y\u2028"]
    df = spark.createDataFrame([(i, 1, "Bench", t) for i, t in enumerate(texts)],
                               "annotation_id long, athlete_id long, exercise_name string, ideal_response string")
    got = [r.answer for r in clean_annotations(df).orderBy("annotation_id").collect()]
    assert got == ["Add weight.", "inner  two\tspaces", "", "", "keep\ncase", "- Tight.", "x\u00a0y"]


def test_default_template_has_both_placeholders():
    assert DEFAULT_TEMPLATE.index("{focus}") < DEFAULT_TEMPLATE.index("{context}")


def test_one_selection_with_a_capped_context(spark, summary, scratch):
    from liftlog.plans.coaching import trend_insights

    typed = summary.withColumn("total_reps", F.col("total_reps").cast("long"))

    def stub(request):
        return json.dumps({"choices": [{"message": {"content": "ok"}}]})

    rows = trend_insights(
        spark, typed, stub, f"{scratch}/replies", period="week", dimension="exercise_name",
        metric="average_rpe", value="Bench", min_rows=2, max_context_rows=2,
    ).collect()
    assert len(rows) == 1
    assert (rows[0].group_label, rows[0].n_focus, rows[0].n_context, rows[0].insight) == ("Bench", 2, 2, "ok")


def test_contexts_of_wanted_groups_only(spark, summary):
    typed = summary.withColumn("total_reps", F.col("total_reps").cast("long"))
    every = insight_contexts(typed, min_rows=2)
    wanted = every.where("metric = 'total_reps' and group_label = 'Bench'")
    found = insight_contexts(typed, min_rows=2, groups_wanted=wanted)
    assert as_bag(found.collect()) == as_bag(wanted.collect()) != []


def test_single_athlete_semantics_without_entity_columns(spark, summary):
    contexts = training_contexts(summary.drop("athlete_id"), min_rows=2, entity_cols=())
    got = {r.exercise_name: (r.n_focus, r.n_context) for r in contexts.collect()}
    assert got == {"Bench": (3, 5), "Squat": (2, 5)}


def test_order_key_sorts_like_the_key_tuple(spark):
    import datetime as dt

    from liftlog.functions.records import order_key

    # Names made up for the test, with prefixes, NUL characters and nulls.
    rows = [
        (dt.date(2024, 1, 1), "a"), (dt.date(2024, 1, 1), "ab"), (dt.date(2024, 1, 1), None),
        (dt.date(2024, 1, 1), "a\u0000"), (dt.date(2024, 1, 1), "a\u0000b"), (dt.date(2023, 12, 31), "z"),
        (None, "a"), (dt.date(2024, 1, 1), ""), (dt.date(2024, 1, 1), "B"), (dt.date(2024, 1, 1), "é"),
    ]
    df = spark.createDataFrame(rows, "d date, n string")
    got = [(r.d, r.n) for r in df.orderBy(order_key([F.col("d"), F.col("n")])).collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or dt.date.min, r[1] is None, r[1] or ""))
    assert got == expected


def test_date_columns_become_text(spark):
    import datetime as dt

    from liftlog.functions.records import stringify_dates

    df = spark.createDataFrame(
        [(dt.date(2024, 1, 29), dt.datetime(2024, 1, 29, 18, 0, 0), 3)],
        "week_start date, seen timestamp_ntz, sets int",
    )
    row = stringify_dates(df).first()
    assert (row.week_start, row.seen, row.sets) == ("2024-01-29", "2024-01-29 18:00:00", 3)

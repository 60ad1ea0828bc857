"""Training examples, prompts and insights on the landed tables, checked in plain Python."""

import hashlib
import json

import pandas as pd

from liftlog.operators.insights import offline_completion
from liftlog.operators.prompts import DEFAULT_TEMPLATE
from liftlog.plans import coaching, dashboard


def _arrays(prompt):
    """The two JSON arrays embedded in a prompt, in order."""
    decoder = json.JSONDecoder()
    head = DEFAULT_TEMPLATE.split("{focus}")[0]
    assert prompt.startswith(head)
    focus, end = decoder.raw_decode(prompt, len(head))
    middle = DEFAULT_TEMPLATE.split("{focus}")[1].split("{context}")[0]
    assert prompt[end:end + len(middle)] == middle
    context, end = decoder.raw_decode(prompt, end + len(middle))
    assert prompt[end:] == DEFAULT_TEMPLATE.split("{context}")[1]
    return focus, context


def test_training_dataset_pairs_every_supported_annotation(spark, odd):
    saved = pd.read_parquet(f"{odd}/summary_files.parquet")
    counts = saved[saved.exercise_name.notna()].groupby(["athlete_id", "exercise_name"]).size()
    supported = set(counts[counts >= 25].index)
    notes = pd.read_parquet(f"{odd}/annotations.parquet")
    wanted = {
        r.annotation_id: r.ideal_response.strip()
        for r in notes.itertuples()
        if (r.athlete_id, r.exercise_name) in supported
    }
    contexts = {(r.athlete_id, r.exercise_name): r for r in dashboard.training_contexts_job(spark, odd).collect()}
    examples = coaching.training_dataset_job(spark, odd).collect()
    assert sorted(e.annotation_id for e in examples) == sorted(wanted)
    for e in examples:
        assert e.answer == wanted[e.annotation_id]
        user, assistant = e.messages
        assert (user.role, assistant.role, assistant.content) == ("user", "assistant", e.answer)
        focus, context = _arrays(user.content)
        ctx = contexts[(e.athlete_id, e.exercise_name)]
        assert focus == json.loads(ctx.focus_json) and context == json.loads(ctx.context_json)
        assert (e.n_focus, e.n_context) == (len(focus), len(context))


def test_rejected_and_accepted_annotations_partition_the_table(spark, odd):
    accepted = {e.annotation_id for e in coaching.training_dataset_job(spark, odd).collect()}
    rejected = {r.annotation_id for r in coaching.rejected_annotations_job(spark, odd).collect()}
    everyone = set(pd.read_parquet(f"{odd}/annotations.parquet").annotation_id)
    assert accepted.isdisjoint(rejected) and accepted | rejected == everyone


def test_appended_lines_equal_the_examples(spark, sf0001):
    examples = {e.annotation_id: e.messages for e in coaching.training_dataset_job(spark, sf0001).collect()}
    written = coaching.append_training_jsonl_job(spark, sf0001).collect()
    assert sorted(w.annotation_id for w in written) == sorted(examples)
    for w in written:
        assert w.messages == examples[w.annotation_id]


def test_prompts_requests_and_insights_round_trip(spark, sf0001):
    contexts = {
        (r.athlete_id, r.period, r.dimension, r.metric, r.group_label): r
        for r in dashboard.insight_contexts_job(spark, sf0001).collect()
    }
    prompts = coaching.insight_prompts_job(spark, sf0001).collect()
    assert len(prompts) == len(contexts)
    for p in prompts:
        c = contexts[(p.athlete_id, p.period, p.dimension, p.metric, p.group_label)]
        focus, context = _arrays(p.prompt)
        assert focus == json.loads(c.focus_json) and context == json.loads(c.context_json)
    requests = coaching.chat_requests_job(spark, sf0001).collect()
    by_prompt = {p.prompt: p for p in prompts}
    for r in requests:
        prompt = r.messages[0].content
        assert r.request_id == hashlib.sha256(prompt.encode("utf-8")).hexdigest()
        assert prompt in by_prompt
    insights = coaching.trend_insights_job(spark, sf0001).collect()
    assert len(insights) == len(contexts)
    for i in insights:
        request = {"model": "gpt-4", "messages": [{"role": "user", "content": i.prompt}], "temperature": 0.7}
        expected = json.loads(offline_completion(request))["choices"][0]["message"]["content"]
        assert i.insight == expected
        c = contexts[(i.athlete_id, i.period, i.dimension, i.metric, i.group_label)]
        assert (i.n_focus, i.n_context) == (c.n_focus, c.n_context)

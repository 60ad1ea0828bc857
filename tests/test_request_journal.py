"""Requests are sent once, however often Spark runs the task that sends them."""

import json
import subprocess
import sys
import textwrap
from pathlib import Path

from liftlog.operators.insights import _unanswered
from liftlog.sinks.journal import RequestJournal, open_journal

# A made-up model that notes every request it gets and takes its worker down at one of them.
RUN = textwrap.dedent(
    """
    import json, os, sys
    from pyspark.sql import SparkSession
    from liftlog.operators.insights import batch_completions, chat_requests

    folder = sys.argv[1]
    spark = (
        SparkSession.builder.master("local[2,4]").config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", folder + "/checkpoint").getOrCreate()
    )

    def model(request):
        prompt = request["messages"][0]["content"]
        with open(folder + "/sent", "a") as sent:
            sent.write(prompt + "\\n")
        if prompt == "p7" and not os.path.exists(folder + "/killed"):
            open(folder + "/killed", "w").close()
            os._exit(1)
        return "reply to " + prompt

    prompts = spark.createDataFrame([(k, f"p{k}") for k in range(20)], "athlete_id long, prompt string")
    replies = batch_completions(spark, chat_requests(prompts.coalesce(1)), model, folder + "/replies", patience=1)
    print(json.dumps([r.response for r in replies.collect()]))
    print(json.dumps(os.listdir(folder + "/replies-journal")))
    """
)


def test_a_killed_worker_repeats_and_loses_no_other_request(scratch):
    root = str(Path(__file__).resolve().parents[1])
    code = f"import sys; sys.path.insert(0, {root!r})\n" + RUN
    run = subprocess.run([sys.executable, "-c", code, scratch], capture_output=True, text=True, cwd=root, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    replies, left = map(json.loads, run.stdout.strip().splitlines()[-2:])
    assert sorted(r for r in replies if r) == sorted(f"reply to p{k}" for k in range(20) if k != 7)
    assert replies.count(None) == 1 and left == []
    assert sorted(Path(scratch, "sent").read_text().split()) == sorted(f"p{k}" for k in range(20))


def test_a_second_attempt_takes_over_replies(scratch):
    first, second = RequestJournal(scratch), RequestJournal(f"file://{scratch}")
    assert first.claim("a") and first.claim("b") and first.claim("c")
    assert not second.claim("a") and not first.claim("a")
    first.enter("a", "x")
    first.enter("b", None)
    sent = []
    answers = dict(second.answers(["a", "b", "c", "d"], lambda place: sent.append(place) or "new", patience=0))
    assert answers == {0: "x", 1: None, 2: None, 3: "new"} and sent == [3]


def test_logs_on_a_disk_are_taken_over_and_stay_few(scratch):
    first, second = open_journal(scratch), open_journal(f"file://{scratch}")
    sent = []
    answers = dict(first.answers(range(50), lambda place: sent.append(place) or f"é\n{place}", patience=0))
    assert first.claim("lost") and not first.claim("lost")
    taken = dict(second.answers([*range(51), "lost"], lambda place: sent.append(place), patience=0))
    assert taken == answers | {50: None, 51: None} and sent == list(range(51))
    assert len(list(Path(scratch).iterdir())) == 2


def test_requests_are_picked_without_moving_their_text(spark, scratch):
    # Made-up requests: the first two are equal, the last one has its reply already.
    rows = [("a", "m", 0.7, "long text", 3), ("a", "m", 0.7, "long text", 9), ("a", "m", 0.1, "t", 4), ("b", "m", 0.7, "t", 5)]
    spark.createDataFrame(rows, "request_id string, model string, temperature double, messages string, place long").write.parquet(
        f"{scratch}/requests"
    )
    answered = spark.createDataFrame([("b", "m", 0.7)], "request_id string, model string, temperature double")
    picked = _unanswered(spark.read.parquet(f"{scratch}/requests"), answered, f"{scratch}/skipped")
    assert sorted((r.request_id, r.temperature, r.messages) for r in picked.collect()) == [("a", 0.1, "t"), ("a", 0.7, "long text")]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan

"""Chat-model requests, replies and the insight text taken from them.

The model is a caller-supplied function ``complete(request) -> str`` that takes a
request dict (``model``, ``messages``, ``temperature``) and returns the raw JSON
reply text. It runs on executors inside ``mapInPandas``, the only place this
library runs Python per row. Replies are written to a store keyed by request id
before anything reads them, so a reply is never recomputed by a later action.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.sinks.journal import open_folder, open_journal
from liftlog.workspace import materialize

GROUP_KEYS = ["athlete_id", "period", "dimension", "metric", "group_label"]

DEFAULT_MODEL = "gpt-4"
DEFAULT_TEMPERATURE = 0.7

Completion = Callable[[dict], "str | None"]


def chat_requests(
    prompts: DataFrame,
    model: str = DEFAULT_MODEL,
    temperature: float = DEFAULT_TEMPERATURE,
) -> DataFrame:
    """One chat-completion request per prompt, with a stable id.

    ``request_id`` is the lower-case hex SHA-256 of the prompt's UTF-8 bytes, so
    equal prompts share an id and reruns give the same ids.
    """
    keys = [c for c in prompts.columns if c != "prompt"]
    return prompts.select(
        F.sha2(F.col("prompt"), 256).alias("request_id"),
        *keys,
        F.lit(model).alias("model"),
        F.lit(float(temperature)).alias("temperature"),
        F.array(F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))).alias("messages"),
    )


def _call_all(
    complete: Completion, journal_uri: str, patience: float
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # All attempts at a task get the same requests, so each task has a journal of its own.
        journal = open_journal(f"{journal_uri}/{TaskContext.get().partitionId()}")
        for batch in batches:
            rows = list(batch.itertuples(index=False))

            def send(place: int, rows: list = rows) -> str | None:
                row = rows[place]
                request = {
                    "model": row.model,
                    "messages": [{"role": m["role"], "content": m["content"]} for m in row.messages],
                    "temperature": float(row.temperature),
                }
                try:
                    reply = complete(request)
                except Exception:
                    return None
                return None if reply is None else str(reply)

            keys = [(row.request_id, row.model, float(row.temperature)) for row in rows]
            replies = dict(journal.answers(keys, send, patience))
            yield batch[REQUEST_KEY].assign(response=[replies[place] for place in range(len(rows))])

    return run


#: Seconds that a second attempt waits for replies to requests the first one sent.
PATIENCE = 60.0


def batch_completions(
    spark: SparkSession,
    requests: DataFrame,
    complete: Completion,
    store_dir: str,
    patience: float = PATIENCE,
) -> DataFrame:
    """The raw reply for every distinct request id, stored under ``store_dir``.

    Replies are kept by request, model and temperature. What the store already
    answers is not sent again; the rest is sent once and stored before being read. A
    journal beside the store makes that hold when Spark runs a task again or twice: the
    new attempt takes over the replies that are there, sends what was not sent, and
    waits ``patience`` seconds for the rest. A call that fails, or is cut off with its
    worker, gives a null response, which a later run on the same store tries again.
    ``store_dir`` must be a folder that every worker reaches, on a disk or in a store
    that ``pyarrow.fs`` can open.
    """
    answered = _open_store(spark, store_dir).where("response is not null").select(*REQUEST_KEY).distinct()
    run = f"{store_dir.rstrip('/')}-journal/{uuid.uuid4().hex}"
    # Requests are long, so they are saved by the tasks that make them, without a shuffle.
    placed = requests.select(*REQUEST_KEY, "messages").withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(f"{run}/requests")
    placed = spark.read.schema(placed.schema).parquet(f"{run}/requests")
    asked = materialize(placed.select(*REQUEST_KEY))
    # Spark names its files in full, which tells workers the store that a plain path is in.
    if files := placed.inputFiles():
        home = files[0].rpartition("/requests/")[0]
        missing = _unanswered(placed, answered, f"{run}/skipped")
        calls = missing.mapInPandas(_call_all(complete, f"{home}/journal", patience), _STORE_SCHEMA)
        calls.write.mode("append").parquet(store_dir)
        store, path = open_folder(home)
        store.delete_dir(path)
    latest = _open_store(spark, store_dir).groupBy(*REQUEST_KEY).agg(F.max("response").alias("response"))
    return latest.join(asked, REQUEST_KEY, "left_semi").select("request_id", "response")


def _unanswered(placed: DataFrame, answered: DataFrame, skipped_dir: str) -> DataFrame:
    """One of each request in ``placed`` whose key is not in ``answered``.

    Only keys and places (a number for each row) are grouped. They give the rows to skip,
    as a rule a short list, which is saved so that Spark knows its size and can send it to
    the requests instead of moving them.
    """
    places = placed.select(*REQUEST_KEY, "place")
    due = places.groupBy(*REQUEST_KEY).agg(F.min("place").alias("place")).join(answered, REQUEST_KEY, "left_anti")
    places.join(due, "place", "left_anti").select("place").write.parquet(skipped_dir)
    skipped = placed.sparkSession.read.schema("place long").parquet(skipped_dir)
    return placed.join(skipped, "place", "left_anti").drop("place")


REQUEST_KEY = ["request_id", "model", "temperature"]
_STORE_SCHEMA = "request_id string, model string, temperature double, response string"


def _open_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored replies; empty when nothing has been stored yet."""
    try:
        return spark.read.schema(_STORE_SCHEMA).parquet(store_dir)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORE_SCHEMA)


def parse_insight(body: str | F.Column) -> F.Column:
    """The first choice's message content of a reply, decoded; null when unusable.

    Null when the body is null, not valid JSON (for example cut off), has no
    choices list, an empty one, or a null first content. Later choices are ignored.
    """
    body = F.col(body) if isinstance(body, str) else body
    # Inside an array, text after the object is an error or a second element.
    replies = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    content = F.try_variant_get(replies, "$[0].choices[0].message.content", "string")
    return F.when(F.try_variant_get(replies, "$[1]", "variant").isNull(), content)


def extract_insights(replies: DataFrame) -> DataFrame:
    """Model replies with their insight text (``body`` replaced by ``insight``)."""
    keys = [c for c in replies.columns if c != "body"]
    return replies.select(*keys, parse_insight("body").alias("insight"))


def latest_insight_per_group(insights: DataFrame, group_keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """The newest usable insight per group: greatest ``received_at``, then ``reply_id``.

    Replies without insight never win. A max over a struct is a partial
    aggregate, so a group asked about very often costs no more than any other.
    """
    newest = (
        insights.where(F.col("insight").isNotNull())
        .groupBy(*group_keys)
        .agg(F.max(F.struct("received_at", "reply_id", "insight")).alias("n"))
    )
    return newest.select(*group_keys, "n.reply_id", "n.received_at", "n.insight")


def trends_with_latest_insight(trends: DataFrame, latest: DataFrame) -> DataFrame:
    """Every trend row with its group's newest usable insight (nulls when none)."""
    right = latest.select(
        *GROUP_KEYS, "insight", F.col("received_at").alias("insight_received_at")
    )
    return trends.join(right, GROUP_KEYS, "left").select(
        "athlete_id", "period", "dimension", "metric", "date", "group_label",
        "sets", "metric_value", "insight", "insight_received_at",
    )


def offline_completion(request: dict) -> str:
    """A deterministic stand-in model for dry runs without network access.

    It answers every request with a chat-completion reply whose content names the
    request size, so a pipeline can be run end to end and checked offline.
    """
    prompt = request["messages"][-1]["content"]
    content = f"Offline review: {len(prompt)} characters of training data received."
    return json.dumps(
        {"object": "chat.completion", "model": request.get("model"), "choices": [
            {"index": 0, "message": {"role": "assistant", "content": content}, "finish_reason": "stop"}
        ]}
    )


def insights_for_prompts(
    spark: SparkSession,
    prompts: DataFrame,
    complete: Completion,
    store_dir: str,
    model: str = DEFAULT_MODEL,
    temperature: float = DEFAULT_TEMPERATURE,
) -> DataFrame:
    """Prompts with the insight text of their stored reply (``insight`` column)."""
    requests = chat_requests(prompts, model, temperature)
    replies = batch_completions(spark, requests, complete, store_dir)
    keyed = prompts.withColumn("request_id", F.sha2(F.col("prompt"), 256))
    return keyed.join(replies, "request_id", "left").withColumn(
        "insight", parse_insight("response")
    ).drop("request_id", "response")

"""Toxicity by a weighted grammar over clauses.

Small finite-state transducers read a clause word by word. The lexicon transducer
turns insults into weights, learned from labelled documents. The threat transducer
accepts an intent followed by harm and whom it is meant for ("I will hurt you"), and
its weight is learned likewise. Others mark whom a clause addresses, negations and
reported speech. Composed, they score the clause: an insult counts more when it has a target, less when it is denied ("you are
not stupid") or only reported ("he said ..."). A document adds up its clauses, and a
logistic curve fitted on the labelled documents turns the sum into a probability.

Words enter the lexicon by their spelling or their first letters, which is how
inflected insults of any language are met. Nothing but the text enters a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm.storage import saved
from liftlog.sources.tables import read_table

#: Labelled documents that the lexicon and the curve are fitted on, at most.
LEARNED_DOCS = 20_000
#: Entries of the lexicon, at most, and the toxic documents each must occur in.
LEXICON_SIZE, LEAST_DOCS = 5_000, 4
#: Lowest log-odds for toxicity of an entry.
LEAST_WEIGHT = 2.5
STEM = 4
TARGETED, DENIED, REPORTED = 1.25, 0.5, 0.6

#: A word keeps its ending n't, so that a denial shows.
WORD = re.compile(r"[^\W\d_]+(?:(?<=n)['’]t\b)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")
TARGETS = set("you your he she they him her them du ihr sie er tu vous il elle ils tú usted él ella".split())
NEGATIONS = set("not no never nobody nicht kein keine nie ne pas jamais nunca".split())
REPORTS = set("said says wrote claimed called quoted sagte schrieb dit écrit dijo escribió".split())
INTENTS = set("will ll shall going gonna werde werden vais allons voy vamos".split())
HARMS = set(
    """kill hurt beat hit stab shoot burn destroy töten schlagen umbringen verletzen
    tuer frapper blesser brûler matar golpear herir quemar""".split()
)
#: The lexicon's entry for a clause that threatens.
THREAT = "<threat>"


def _denies(word: str) -> bool:
    return word in NEGATIONS or word.endswith(("n't", "n’t"))


def threatens(words: list[str]) -> bool:
    """Whether an intent is followed by harm and a target, with no negation between."""
    intent = harm = target = False
    for word in words:
        if word in INTENTS:
            intent, harm, target = True, False, False
        elif _denies(word):
            intent = False
        elif intent:
            harm |= word in HARMS
            target |= word in TARGETS
            if harm and target:
                return True
    return False


def _keys(word: str) -> tuple[str, ...]:
    """An exact spelling ends in a space, a stem doesn't."""
    return (f"{word} ", word[:STEM]) if len(word) > STEM else (f"{word} ",)


def _count_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            text = (text or "").lower()
            words = set(WORD.findall(text))
            own = {k for w in words for k in _keys(w)}
            if words & HARMS and any(threatens(WORD.findall(c)) for c in CLAUSE_END.split(text)):
                own.add(THREAT)
            (toxic if label else clean).update(own)
        rows = [(k, toxic[k], clean[k]) for k in toxic.keys() | clean.keys()]
        yield pd.DataFrame(rows, columns=["key", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Spellings and stems that give toxic documents away, with their log-odds."""
    sizes = {bool(r.toxic): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    odds = F.log((F.col("toxic") + 0.1) / (sizes.get(True, 0) + 1)) - F.log(
        (F.col("clean") + 0.1) / (sizes.get(False, 0) + 1)
    )
    counts = labelled.select("text", "toxic").mapInPandas(_count_keys, "key string, toxic long, clean long")
    found = (
        counts.groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_DOCS)
        .select("key", odds.alias("weight"), "toxic")
        .where(F.col("weight") >= LEAST_WEIGHT)
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "key")
        .limit(LEXICON_SIZE)
    )
    return {r.key: r.weight for r in found.collect()}


class ClauseGrammar:
    """Scores texts clause by clause with the composed transducers."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon
        self.stems = ahocorasick.Automaton()
        for key in lexicon.keys() - {THREAT} | (HARMS if THREAT in lexicon else set()):
            self.stems.add_word(key.strip(), True)
        self.stems.make_automaton()

    def _clause(self, clause: str) -> float:
        words = WORD.findall(clause)
        weight, targeted, denied, reported = 0.0, False, False, False
        if THREAT in self.lexicon and threatens(words):
            weight = self.lexicon[THREAT]
        for word in words:
            targeted |= word in TARGETS
            reported |= word in REPORTS
            if _denies(word):
                denied = True
                continue
            if found := max((self.lexicon.get(k, 0.0) for k in _keys(word)), default=0.0):
                weight += found * (DENIED if denied else 1.0)
                denied = False
        return weight * (TARGETED if targeted else 1.0) * (REPORTED if reported else 1.0)

    def score(self, text: str) -> float:
        text, total, done = text.lower(), 0.0, 0
        if not self.lexicon:
            return total
        for at, _ in self.stems.iter(text):
            if at < done:
                continue
            # Looking back no further than the last clause keeps the time linear.
            start = max(done, *(text.rfind(mark, done, at) + 1 for mark in ".!?;:\n"))
            end = CLAUSE_END.search(text, at)
            done = end.start() if end else len(text)
            total += self._clause(text[start:done])
        return total


def _scored(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = ClauseGrammar(lexicon)
        for batch in batches:
            batch["weight"] = [grammar.score(t or "") for t in batch.pop("text")]
            yield batch

    schema = docs.drop("text").schema.simpleString()[7:-1]
    return docs.mapInPandas(score, schema + ", weight: double")


def fit_curve(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton steps with a small ridge."""
    x = np.stack([np.ones(len(weights)), np.log1p(weights)], 1)
    beta = np.array([-3.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * beta
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` for every row of ``docs``.

    ``labelled`` holds ``doc_id`` and ``toxic`` of the documents to learn from; at most
    ``LEARNED_DOCS`` are drawn by a hash of the id. Null text counts as empty, which
    scores like any text without a match. Without labelled documents every score is
    that of an even start, below one half. Repeated rows score equally, other columns
    are not read, and no rows give no rows.
    """
    drawn = (
        labelled.where("doc_id is not null and toxic is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LEARNED_DOCS)
    )
    texts = docs.select("doc_id", "text")
    learned = saved(
        texts.join(F.broadcast(drawn.select("doc_id", "toxic")), "doc_id").repartition("doc_id"),
        "toxicity-lessons",
    )
    lexicon = learn_lexicon(learned)
    lessons = _scored(learned.select("text", "toxic"), lexicon).toPandas()
    base, slope = fit_curve(lessons["weight"].to_numpy(), lessons["toxic"].to_numpy(float))
    score = 1 / (1 + F.exp(-(base + slope * F.log1p("weight"))))
    scored = _scored(texts, lexicon).select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out by document id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")

"""Ranked search for a set of items by scanning the documents themselves.

There is no index of the documents. All terms of the items go into one Aho-Corasick
automaton, each with a guard on both sides, so that it is found only as a whole term.
In a document every character that ends a term becomes a guard. One pass over the text
then counts all terms of all items at once, and the automaton's outputs lead from terms
to the items that hold them.

Items are taken in blocks of a bounded size, whose automaton goes to every worker. Each
block needs two scans: the first sums in how many documents each term occurs, the second
scores. A task keeps only its best documents for each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlog.sources.tables import read_table

TOP = 50
#: Mean text of the items that one automaton holds; an item is never split.
BLOCK_BYTES = 2_000_000
#: Text scanned in one go, and scores held in one go; both bound a worker's memory.
SLICE_BYTES = 1 << 20
MOST_SCORES = 2_000_000
#: Stands for a null id inside tasks, and so comes last among equal scores.
NO_ID = (1 << 63) - 1

GUARD = b" "
#: ASCII letters and digits and all bytes of other characters make up terms.
_spelling = bytes(
    b if b >= 128 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else GUARD[0]
    for b in range(256)
)

MATCH = np.dtype([("end", np.int64), ("term", np.int64)])


def guarded(text: str | None) -> bytes:
    """The terms of ``text`` with at least one guard around each."""
    return GUARD + (text or "").encode("utf-8", "surrogatepass").translate(_spelling) + GUARD


class ItemTerms:
    """The terms of some items, and which items hold each of them."""

    def __init__(self, texts: list[list[str]]) -> None:
        own = [sorted({t for text in of_item for t in guarded(text).split()}) for of_item in texts]
        self.terms = sorted({t for terms in own for t in terms})
        places = {t: k for k, t in enumerate(self.terms)}
        pairs = sorted((places[t], item) for item, terms in enumerate(own) for t in terms)
        self.n_items = len(texts)
        self.items = np.array([item for _, item in pairs], np.int64)
        self.starts = np.searchsorted([t for t, _ in pairs], np.arange(len(self.terms) + 1))

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for k, term in enumerate(self.terms):
            found.add_word((GUARD + term + GUARD).decode("latin-1"), k)
        found.make_automaton()
        return found


class TermCounter:
    """Counts the terms of an automaton in many texts at once."""

    def __init__(self, terms: ItemTerms) -> None:
        self.automaton, self.n_terms = terms.automaton() if terms.terms else None, len(terms.terms)

    def _matches(self, data: bytes) -> Iterator[np.ndarray]:
        """Matches in slices of ``data`` that meet in a guard."""
        at = 0
        while at < len(data) - 1 and self.automaton is not None:
            end = data.find(GUARD, min(at + SLICE_BYTES, len(data) - 1))
            found = np.fromiter(self.automaton.iter(data[at : end + 1].decode("latin-1")), MATCH)
            found["end"] += at
            yield found
            at = end

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms of each text, then text, term and occurrences of each match."""
        spelled = [guarded(t) for t in texts]
        data = b"".join(spelled)
        ends = np.cumsum([len(s) for s in spelled])
        guards = np.frombuffer(data, np.uint8) == GUARD[0]
        starts = np.flatnonzero(guards[:-1] & ~guards[1:])
        lengths = np.diff(np.searchsorted(starts, np.r_[0, ends]))
        keys = [
            np.searchsorted(ends, m["end"], side="right") * self.n_terms + m["term"]
            for m in self._matches(data)
        ]
        keys, counts = np.unique(np.concatenate([np.empty(0, np.int64), *keys]), return_counts=True)
        return lengths, *np.divmod(keys, max(1, self.n_terms)), counts


def _statistics(terms: ItemTerms):
    """Documents holding each term; in a row without a term all documents and all terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, holding = TermCounter(terms), np.zeros(len(terms.terms), np.int64)
        documents = occurrences = 0
        for batch in batches:
            lengths, _, found, _ = counter.count(batch["text"].tolist())
            holding += np.bincount(found, minlength=len(holding))
            documents += int((lengths > 0).sum())
            occurrences += int(lengths.sum())
        seen = np.flatnonzero(holding)
        yield pd.DataFrame({"term": seen, "documents": holding[seen], "occurrences": 0})
        yield pd.DataFrame({"term": [-1], "documents": [documents], "occurrences": [occurrences]})

    return count


class BestDocuments:
    """The highest-scoring documents of each item so far."""

    def __init__(self, n_items: int, top: int) -> None:
        self.top, self.floor = top, np.ones(n_items, np.int64)
        self.items = self.ids = self.scores = np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each of ``ids`` and a column for each item."""
        rows, items = np.nonzero(scores >= self.floor)
        items, ids = np.r_[self.items, items], np.r_[self.ids, ids[rows]]
        scores = np.r_[self.scores, scores[rows, items[len(self.items) :]]]
        order = np.lexsort((ids, -scores, items))
        items, ids, scores = items[order], ids[order], scores[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        full = rank == self.top - 1
        self.floor[items[full]] = scores[full]
        kept = rank < self.top
        self.items, self.ids, self.scores = items[kept], ids[kept], scores[kept]


def _best(terms: ItemTerms, weights: np.ndarray, documents: int, occurrences: int, top: int):
    """This task's best documents for each item."""
    n_items, holders = terms.n_items, np.diff(terms.starts)

    def summed(texts: np.ndarray, found: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
        """Each text's score for each item: the values of the terms they share."""
        scores, at = np.zeros(n_texts * n_items, np.int64), 0
        reached = np.cumsum(holders[found])
        while at < len(found):
            end = max(at + 1, int(np.searchsorted(reached, (reached[at - 1] if at else 0) + MOST_SCORES)))
            many = holders[found[at:end]]
            places = np.arange(many.sum()) + np.repeat(terms.starts[found[at:end]] - np.cumsum(many) + many, many)
            np.add.at(scores, np.repeat(texts[at:end], many) * n_items + terms.items[places], np.repeat(values[at:end], many))
            at = end
        return scores.reshape(n_texts, n_items)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, best = TermCounter(terms), BestDocuments(n_items, top)
        step = max(1, MOST_SCORES // n_items)
        for batch in batches:
            lengths, texts, found, counts = counter.count(batch["text"].tolist())
            length_part = np.array([50 + 50 * int(n) * documents // max(1, occurrences) for n in lengths], np.int64)
            values = weights[found] * (1_000_000_000 * counts // (1000 * counts + 20 * length_part[texts]))
            ids = batch["doc_id"].to_numpy()
            for at in range(0, len(ids), step):
                own = slice(*np.searchsorted(texts, [at, at + step]))
                n = min(step, len(ids) - at)
                best.add(ids[at : at + n], summed(texts[own] - at, found[own], values[own], n))
        yield pd.DataFrame({"item": best.items, "doc_id": best.ids, "score": best.scores})

    return score


def _weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``;
    other columns may have any name. A document's score sums, over the item's terms, the
    term's rarity times its damped frequency there, all in whole numbers. Documents
    without a score are left out, so an item without known terms has no rows. Equal scores
    go by ``doc_id``, null last. Rows of ``items`` with one ``item_id``, null included, are
    one item that holds the terms of all their texts. Each row of ``docs`` is a document
    of its own. Null and empty texts have no terms. No documents or no items give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = own.groupBy("item_id").agg(F.collect_list("text").alias("texts")).collect()
        terms = ItemTerms([r.texts for r in rows])
        if not terms.terms:
            continue
        counted = texts.select("text").mapInPandas(_statistics(terms), "term long, documents long, occurrences long")
        counted = counted.groupBy("term").agg(F.sum("documents"), F.sum("occurrences")).collect()
        holding = {term: n for term, n, _ in counted}
        documents = holding.pop(-1, 0)
        occurrences = sum(n for _, _, n in counted)
        weights = np.array([_weight(documents, holding.get(k, 0)) for k in range(len(terms.terms))], np.int64)
        best = texts.mapInPandas(
            _best(terms, weights, documents, occurrences, top), "item long, doc_id long, score long"
        )
        names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(rows)], "item long, item_id long")
        found = found.union(best.join(names, "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that rank highest for each item of the table ``benchmark``."""
    return ranked_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )

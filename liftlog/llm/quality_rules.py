"""Text quality: simple counts, then how much a text reads like trusted text.

The verdict compares two multinomials over hashed n-grams: one fitted on documents
that reviewers labelled good, one on the whole corpus. A document's score is the
mean log-likelihood ratio of its n-grams, so long and short texts compare; it is
kept when the score reaches a fixed threshold. The n-grams are the endings of two
neighbouring words, which stay comparable where most words are rare. Symbol runs,
shouting and table debris are common in the corpus but rare in trusted text, so
they pull a document down, whatever its words are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm.text_columns import neighbours, words_of
from liftlog.sources.tables import read_table

#: Hash buckets of the two multinomials; also bounds what a task holds of them.
BUCKETS = 10_000
#: Labelled good documents the trusted multinomial is fitted on, at most.
TRUSTED_DOCS = 20_000
#: Lowest mean log-likelihood ratio (natural log) of a kept document.
MIN_SCORE = -0.15
MIN_WORDS = 50
#: Highest share of words in repeated three-word windows, in percent.
MAX_REPEAT_PERCENT = 50
ENDING = 2
NOT_SYMBOLS = "[^#*$%&|<>]+"


def _ngrams(words: Column, buckets: int) -> Column:
    """Bucket numbers of the n-grams of ``words``: endings of each two neighbours."""
    end = lambda word: F.right(word, F.lit(ENDING))
    return neighbours(words, lambda a, b: F.pmod(F.xxhash64(end(a), end(b)), F.lit(buckets)))


def trusted_documents(labels: DataFrame, most: int = TRUSTED_DOCS) -> DataFrame:
    """Ids of up to ``most`` documents labelled good, drawn by a hash of the id."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log of trusted over raw n-gram probability by bucket, add-one smoothed.

    ``trusted`` is a small table of ``doc_id``. Counts cover every row of ``docs``;
    the result has ``buckets`` numbers however large ``docs`` is.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left"
    )
    words = marked.select("trusted", words_of(F.col("text")).alias("words"))
    counts = (
        words.select("trusted", F.explode(_ngrams(F.col("words"), buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted"))
        .collect()
    )
    raw = sum(r.raw for r in counts) + buckets
    good = sum(r.trusted for r in counts) + buckets
    ratios = [math.log(raw / good)] * buckets
    for r in counts:
        ratios[r.bucket] += math.log((r.trusted + 1) / (r.raw + 1))
    return ratios


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Adds the words covered by windows of three words whose key occurs again.

    Sorting the keys in ``windows`` with their places puts equal ones side by side;
    the places so found, sorted again, each add the words up to the next one, three
    at most. Most texts repeat no window and skip the sorting.
    """
    windows, placed, places = F.col("windows"), F.col("placed"), F.col("places")
    entry = lambda key, at: F.struct(key.alias("key"), at.alias("at"))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    twins = neighbours(
        placed, lambda a, b: F.when(a["key"] == b["key"], F.array(a["at"], b["at"]))
    )
    gaps = neighbours(places, lambda a, b: F.least(b - a, F.lit(3)))
    return (
        texts.withColumn("placed", F.when(repeats, F.sort_array(F.transform(windows, entry))))
        .withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins)))))
        .withColumn(
            "n_repeat_words",
            F.when(placed.isNull(), 0)
            .otherwise(F.aggregate(gaps, F.lit(3), lambda total, gap: total + gap))
            .cast("long"),
        )
    )


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    min_score: float = MIN_SCORE,
    buckets: int = BUCKETS,
    trusted_docs: int = TRUSTED_DOCS,
) -> DataFrame:
    """``docs`` with ``quality``: the counts, the score and whether the text is kept.

    ``quality`` is a struct, so columns of ``docs`` may have any other name. Null
    text counts as text without words. A text of fewer than two words has no
    n-gram and scores 0; it fails the base rules anyway. Without labelled good
    documents every score is about 0 and the base rules decide alone. Repeated
    rows get equal verdicts, and no rows give no rows.
    """
    ratios = log_ratios(docs, trusted_documents(labels, trusted_docs), buckets)
    ratio = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    text, words = F.col("text"), F.col("words")
    has_word = lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]"))
    read = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    read = read.withColumn("words", words_of(text))
    counted = read.select(
        "doc",
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        neighbours(words, lambda a, b: F.xxhash64(a, b)).alias("pairs"),
        F.aggregate(
            _ngrams(words, buckets),
            F.lit(0.0),
            lambda total, bucket: total + F.get(ratio, bucket.cast("int")),
        ).alias("log_ratio"),
    ).withColumn("windows", neighbours(F.col("pairs"), lambda a, b: F.xxhash64(a, b)))
    ruled = _with_repeated_words(counted).select(
        "doc",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        (F.col("log_ratio") / F.greatest(F.col("n_words") - 1, F.lit(1))).alias("score"),
    ).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    # The row number is never negative. It keeps the optimizer from moving a later filter
    # on ``kept`` below the counts, which would compute them many times over.
    once = F.monotonically_increasing_id() >= 0
    kept = (~F.col("base_failed") & (F.col("score") >= min_score) & once).alias("kept")
    return ruled.select("doc.*", F.struct(*ruled.columns[1:], kept).alias("quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    return quality_verdicts(docs, labels).select(
        "doc_id",
        *(
            f"quality.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
                "kept",
                "score",
            )
        ),
    )

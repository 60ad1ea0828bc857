"""Exact token counts of texts of any length, by resynchronising overlapping chunks.

A huge document is cut into chunks that each reach a little into the next one, and all
chunks are encoded in parallel. Two neighbours are spliced at a place where both have a
token boundary that no text around it can move: right after a letter, before a character
that is none. The tokenizer splits there before it merges anything, so the left chunk is
right up to that place and the right chunk from it on. Special strings are the exception,
since they span such places. Whichever chunk sees one whole has no boundary inside it,
and an overlap is longer than any of them, so one of the two always does.

A document in which some overlap has no common boundary is encoded again with wider
chunks and overlaps. Only counts travel between tasks, never ids.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm.storage import saved
from liftlog.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
#: Chunks and overlaps grow by this factor when an overlap has no common boundary.
WIDER = 4
#: Characters encoded in one go; bounds a worker's memory.
BATCH_CHARS = 4_000_000
MOST_TOKENS = 512


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _is_firm(text: str, at: int) -> bool:
    """Whether the tokenizer splits ``text`` at ``at`` whatever else it holds."""
    after = text[at]
    return text[at - 1].isalpha() and not after.isalpha() and unicodedata.category(after) != "Cn"


def firm_boundaries(text: str, offsets: list[tuple[int, int]], start: int, end: int) -> dict[int, int]:
    """Firm token boundaries from ``start`` to ``end``, each with the tokens before it."""
    found, reached = {}, 0
    for k, (begin, stop) in enumerate(offsets):
        if begin >= end:
            break
        if reached <= begin and max(start, 1) <= begin and _is_firm(text, begin):
            found[begin] = k
        reached = max(reached, stop)
    return found


def _short_counts(tokenizer_file: str):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            texts, counts, at = batch["text"].tolist(), [], 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and chars < BATCH_CHARS:
                    chars += len(texts[end])
                    end += 1
                encoded = tokenizer.encode_batch_fast(texts[at:end], add_special_tokens=False)
                counts += [len(e) for e in encoded]
                at = end
            yield batch[["doc_id", "n_bytes"]].assign(n_tokens=counts)

    return count


def _chunks(chunk_chars: int, overlap_chars: int):
    """Chunks of each text; all but the last reach into the next one."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"], strict=True):
                starts = range(0, len(text), chunk_chars)
                for k, at in enumerate(starts):
                    part = text[at : at + chunk_chars + overlap_chars]
                    yield pd.DataFrame(
                        {"row": [row], "chunk": [k], "last": [k == len(starts) - 1], "text": [part]}
                    )

    return cut


def _seams(tokenizer_file: str, chunk_chars: int, overlap_chars: int):
    """Firm boundaries in both overlaps of each chunk, with the tokens before them.

    Seam k lies between chunks k and k + 1. The last chunk closes its text with a seam
    of its own, at its end, so a text's tokens are those left of all seams less those
    right of them.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            found = []
            for row, k, last, text in batch[["row", "chunk", "last", "text"]].itertuples(index=False):
                offsets = tokenizer.encode(text, add_special_tokens=False).offsets
                if k:
                    head = firm_boundaries(text, offsets, 0, overlap_chars)
                    found += [(row, k - 1, place, None, n) for place, n in head.items()]
                if last:
                    found.append((row, k, 0, len(offsets), 0))
                else:
                    tail = firm_boundaries(text, offsets, chunk_chars, len(text))
                    found += [(row, k, place - chunk_chars, n, None) for place, n in tail.items()]
            marks = pd.DataFrame(found, columns=["row", "seam", "place", "before", "after"])
            yield marks.astype({"before": "Int64", "after": "Int64"})

    return mark


def _spliced(texts: DataFrame, tokenizer_file: str, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Tokens of each text by ``row``, and whether all its chunks could be spliced."""
    chunks = texts.select("row", "text").mapInPandas(
        _chunks(chunk_chars, overlap_chars), "row long, chunk int, last boolean, text string"
    )
    marks = chunks.repartition("row", "chunk").mapInPandas(
        _seams(tokenizer_file, chunk_chars, overlap_chars),
        "row long, seam int, place int, before long, after long",
    )
    places = marks.groupBy("row", "seam", "place").agg(
        (F.max("before") - F.max("after")).alias("tokens")
    )
    common = F.when(F.col("tokens").isNotNull(), F.col("place"))
    seams = places.groupBy("row", "seam").agg(F.min_by("tokens", common).alias("tokens"))
    spliced = F.count("tokens") == F.max("seam") + 1
    return seams.groupBy("row").agg(F.sum("tokens").alias("n_tokens"), spliced.alias("spliced"))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    most_tokens: int = MOST_TOKENS,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Bytes and tokens of each row of ``docs``, and whether they pass ``most_tokens``.

    Reads ``doc_id`` and ``text``; other columns may have any name. The counts are those
    of the tokenizer library for the whole text, special strings in it included. Null
    text counts as empty and has no tokens. Null ids and repeated rows are counted like
    any other row. No rows give no rows. ``overlap_chars`` must be longer than any
    special string of the tokenizer and shorter than ``chunk_chars``.
    """
    specials = [len(t.content) for t in _tokenizer(tokenizer_file).get_added_tokens_decoder().values()]
    if not max(specials, default=0) < overlap_chars < chunk_chars:
        raise ValueError("overlap_chars must lie between the longest special string and chunk_chars")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    huge = F.char_length("text") > chunk_chars
    short = texts.where(~huge).mapInPandas(
        _short_counts(tokenizer_file), "doc_id long, n_bytes long, n_tokens long"
    )
    left = saved(texts.where(huge).withColumn("row", F.monotonically_increasing_id()), "huge-texts")
    counted = short
    while not left.isEmpty():
        tokens = _spliced(left, tokenizer_file, chunk_chars, overlap_chars).where("spliced")
        tokens = saved(tokens.select("row", "n_tokens"), "spliced-tokens")
        counted = counted.union(left.join(tokens, "row").select("doc_id", "n_bytes", "n_tokens"))
        left = left.join(tokens, "row", "left_anti")
        chunk_chars, overlap_chars = chunk_chars * WIDER, overlap_chars * WIDER
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents; the tokenizer is read from the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer)

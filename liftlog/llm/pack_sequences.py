"""Packs tokenised documents into training sequences of a fixed length.

Each document becomes token ids with a closing id; only documents longer than a
sequence are cut. The pieces' lengths are then packed by online best-fit with a
bounded number of open sequences: a piece goes where the least space is left after
it, and when no open sequence has room and the bound is reached, the fullest one
closes. The open sequences sit in a bit set keyed by free space, so the best fit is
one shift and one bit trick, however many are open.

Only lengths travel between tasks, never text or ids. Pieces are dealt out to shards
of a fixed mean size, so the work of one packing task does not grow with the corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm.storage import saved
from liftlog.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
OPEN_SEQUENCES = 256
#: Mean number of pieces one packing task takes.
SHARD_PIECES = 50_000
TOKENIZER = "word_bpe_49k.json"
#: Spellings a worker remembers; it starts anew when they are this many.
CACHED_WORDS = 1_200_000

#: How special strings such as <|endoftext|> begin; they count only in this case.
SPECIAL = "<|"
#: Beyond printable Latin text the tokenizer's own normaliser decides alone.
USUAL = re.compile(r"[\t\n\r\x20-\x7e\xa1-\xac\xae-įĲ-ɏ]*+")


class WordEncoder:
    """Token ids of whole texts as packed little-endian integers.

    The tokenizer lower-cases, drops white space and never joins across it, so the
    ids of a text are those of its words in a row, and each spelling is encoded once
    per worker. Texts with unusual characters or special strings are encoded whole;
    special strings become their own ids, as the library does by default.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _learn(self, words: set[str]) -> None:
        """Adds ``words``; one that ends in a point or comma is its stem and that mark."""
        marked = {w for w in words if w[-1] in ".," and w[-2:-1].isalpha()}
        stems = {w[:-1] for w in marked} | words - marked | {".", ","}
        new = [w for w in stems if w not in self.known]
        self.known.update(zip(new, self._encode(new), strict=True))
        for w in marked:
            self.known[w] = self.known[w[:-1]] + self.known[w[-1]]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        known = self.known
        for text in texts:
            if SPECIAL in text or not USUAL.fullmatch(text):
                yield self._encode([text])[0]
                continue
            words = text.lower().split()
            if new := {w for w in words if w not in known}:
                if len(known) + len(new) > CACHED_WORDS:
                    known.clear()
                    new = set(words)
                self._learn(new)
            yield b"".join(map(known.__getitem__, words))


def token_pieces(
    docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """The pieces of every document: place, length and CRC-32 of its ids."""
    closing = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                ids += closing
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at : at + 4 * tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(
    lengths: list[int], tokens: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES
) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each length, in one pass over ``lengths``."""
    by_space: list[list[int]] = [[] for _ in range(tokens + 1)]
    spaces = open_now = made = 0
    sequences, offsets = [], []
    for length in lengths:
        roomy = spaces >> length << length
        if roomy:
            space = (roomy & -roomy).bit_length() - 1
            sequence = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            if open_now == most_open:
                fullest = (spaces & -spaces).bit_length() - 1
                by_space[fullest].pop()
                if not by_space[fullest]:
                    spaces ^= 1 << fullest
                open_now -= 1
            space, sequence = tokens, made
            made += 1
            open_now += 1
        sequences.append(sequence)
        offsets.append(tokens - space)
        left = space - length
        if left:
            by_space[left].append(sequence)
            spaces |= 1 << left
        else:
            open_now -= 1
    return sequences, offsets


def pack_pieces(
    pieces: DataFrame,
    tokens: int = SEQUENCE_TOKENS,
    most_open: int = OPEN_SEQUENCES,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """``pieces`` with the sequence each one goes to and its offset there."""
    shards = max(1, round(pieces.count() / shard_pieces))

    def pack(key: tuple[int], shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["order", "doc_id", "piece"], ignore_index=True)
        sequences, offsets = best_fit(shard["length"].tolist(), tokens, most_open)
        shard["sequence_id"] = [(key[0] << 40) + s for s in sequences]
        shard["offset"] = offsets
        return shard.drop(columns=["shard", "order"])

    schema = pieces.drop("shard", "order").schema.simpleString()[7:-1]
    dealt = pieces.withColumn("order", F.xxhash64("doc_id", "piece", "ids_crc32"))
    return (
        dealt.withColumn("shard", F.pmod("order", F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(pack, schema + ", sequence_id: long, offset: long")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Reads ``doc_id`` and ``text``; other columns may have any name. Null text counts
    as empty, and an empty text is one piece that holds the closing id alone. A null
    ``doc_id`` and repeated rows are packed like any other row. No rows give no rows.
    """
    return pack_pieces(saved(token_pieces(docs, tokenizer_file, tokens), "token-pieces"), tokens)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed; the tokenizer is read from the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)

"""Text to vocabulary pieces and back, with giant documents split over the cluster.

The vocabulary is made by byte-pair encoding: the score of a piece is its place in the
order of merges. A text starts as single characters. The two neighbours that form the
best-scoring piece are joined, the leftmost first among equals, until no two form one.

Two characters that are neighbours in no piece are never joined, nor is anything
across them. Between such characters a text falls apart into stretches that can be
encoded one by one. Words are such stretches, which are solved once and remembered, and
giant documents are cut there into chunks that are encoded in parallel. The ids are the
same as if the document had been encoded in one piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768
SPACE = "▁"
REMEMBERED_UNITS = 500_000
#: Longer units hardly ever come again.
REMEMBERED_CHARS = 100


class PieceCoder:
    """Byte-pair encoding with the pieces of a sentencepiece vocabulary."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.pieces = {names[i]: i for i in normal}
        places = {s: k for k, s in enumerate(sorted({model.get_score(i) for i in normal}, reverse=True))}
        #: Place of each piece in the order of merges.
        self.ranks = {names[i]: places[model.get_score(i)] for i in normal}
        self.neighbours = {name[k : k + 2] for name in self.pieces for k in range(len(name) - 1)}
        self.spelled = [name.encode() for name in names]
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        # A unit starts at a space run; that holds as long as no piece has a later space.
        if any(SPACE in name.lstrip(SPACE) for name in self.pieces):
            raise ValueError("the vocabulary has pieces that span words")
        self.units = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, list[int]] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` in the parts that are left when no two neighbours form a piece."""
        n, ranks = len(text), self.ranks
        parts, before, after = list(text), list(range(-1, n - 1)), list(range(1, n + 1))
        # A rank and the place of the left part in one number, which sorts by both.
        joins = [ranks[text[k : k + 2]] * n + k for k in range(n - 1) if text[k : k + 2] in ranks]
        heapify(joins)
        while joins:
            rank, at = divmod(heappop(joins), n)
            right = after[at]
            # Either part may have been joined with another one since.
            if not parts[at] or right == n or ranks.get(parts[at] + parts[right]) != rank:
                continue
            parts[at] += parts[right]
            parts[right] = ""
            after[at] = right = after[right]
            if right < n:
                before[right] = at
                if (found := ranks.get(parts[at] + parts[right])) is not None:
                    heappush(joins, found * n + at)
            if (left := before[at]) >= 0 and (found := ranks.get(parts[left] + parts[at])) is not None:
                heappush(joins, found * n + left)
        return [part for part in parts if part]

    def unit(self, text: str) -> list[int]:
        """Ids of one unit; characters outside the vocabulary as bytes."""
        found = self.known.get(text)
        if found is None:
            found = []
            for part in self.merged(text):
                if (piece := self.pieces.get(part)) is None:
                    found.extend(self.bytes[b] for b in part.encode("utf-8", "surrogatepass"))
                else:
                    found.append(piece)
            if len(text) <= REMEMBERED_CHARS:
                if len(self.known) >= REMEMBERED_UNITS:
                    self.known.clear()
                self.known[text] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, which has its spaces as in ``marked``."""
        ids: list[int] = []
        for unit in self.units.findall(text):
            ids += self.unit(unit)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` spell, with spaces as in ``marked``."""
        return b"".join([self.spelled[i] for i in ids]).decode("utf-8", "surrogatepass")

    def chunks(self, text: str, chars: int) -> Iterator[str]:
        """``text`` in chunks of at least ``chars`` characters, cut where no piece can span."""
        start = 0
        while start < len(text):
            end = start + chars
            while end < len(text) and text[end - 1 : end + 1] in self.neighbours:
                end += 1
            yield text[start:end]
            start = end


def marked(text: Column) -> Column:
    """``text`` as the vocabulary spells it: a leading space, and spaces visible."""
    spelled = F.concat(F.lit(SPACE), F.replace(text, F.lit(" "), F.lit(SPACE)))
    return F.when(F.char_length(text) > 0, spelled).otherwise("")


def encode_documents(docs: DataFrame, vocabulary_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` as rows of ``doc_id``, ``chunk``, ``ids`` and ``text``, the text decoded.

    The ids of a document are those of its chunks in a row, and so is its text, which
    is exact but for the visible space character, read back as a plain one. Null and
    empty texts have one chunk without ids. Documents up to ``chunk_chars`` characters
    have one chunk; in others a chunk is longer where its text has no place to cut.
    Repeated rows and null ids are encoded like any other row.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = PieceCoder(vocabulary_file)
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                parts = list(coder.chunks(text, chunk_chars))
                ids = pd.array([None if pd.isna(doc_id) else int(doc_id)] * len(parts), "Int64")
                yield pd.DataFrame({"row": row, "doc_id": ids, "chunk": range(len(parts)), "text": parts})

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = PieceCoder(vocabulary_file)
        for batch in batches:
            ids = [coder.encode(text) for text in batch["text"]]
            texts = [coder.decode(i).replace(SPACE, " ") for i in ids]
            first = batch["chunk"] == 0
            texts = [t[1:] if f else t for t, f in zip(texts, first, strict=True)]
            yield batch[["doc_id", "chunk"]].assign(ids=ids, text=texts)

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        marked(F.col("text")).alias("text"),
    )
    giant = F.char_length("text") > chunk_chars
    result = "doc_id long, chunk int, ids array<int>, text string"
    short = texts.where(~giant).select("doc_id", F.lit(0).alias("chunk"), "text")
    # One document's chunks go to many workers.
    chunks = texts.where(giant).mapInPandas(split, "row long, doc_id long, chunk int, text string")
    chunks = chunks.repartition("row", "chunk").select("doc_id", "chunk", "text")
    return short.mapInPandas(code, result).union(chunks.mapInPandas(code, result))


def coded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as piece ids and decoded again, with the folder TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(read_table(spark, tables_dir, "documents"), vocabulary)

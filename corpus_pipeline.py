"""From raw documents to packed training sequences, one stage after another.

``STAGES`` lists the stages by name. Each takes ``(spark, docs, tables_dir)`` and
works on all documents its predecessor kept. All but the last return the columns of
``documents``; the last returns the pieces of text with their places in sequences.
Nulls and empty tables are handled as each stage's operator says. Stages that drop
copies tell rows apart by their place in the files, so repeated rows count as copies
of each other, and different texts that share a ``doc_id`` are judged apart. Columns
beside those of ``documents`` may have any name.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm.exact_duplicates import duplicate_groups
from liftlog.llm.pack_sequences import TOKENIZER, pack_documents
from liftlog.llm.quality_rules import quality_verdicts
from liftlog.llm.secret_scan import redact_secrets
from liftlog.llm.similar_documents import similar_components
from liftlog.llm.storage import saved
from liftlog.sources.tables import read_table


#: Bits of a row key that hold the row's place in its file; the file's number is above.
PLACE_BITS = 40


def _beside(docs: DataFrame, name: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` in the columns of ``docs``, whose own column ``name`` it can't touch."""
    aside = max(docs.columns, key=len) + "_"
    done = work(docs.withColumnRenamed(name, aside)).drop(name)
    return done.withColumnRenamed(aside, name).select(docs.columns)


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that numbers its rows, and the column's name.

    The number comes from the row's file and its place there, so it is the same in
    every task that reads the row. Rows that don't come from files are saved first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = saved(docs, "rows")
    free = max(docs.columns, key=len)
    path, place, file, key = (f"{free}_{part}" for part in ("path", "place", "file", "key"))
    placed = docs.select(
        "*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(place)
    )
    files = sorted(r[0] for r in placed.select(path).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), f"`{file}` long, `{path}` string")
    # One short row for each file, as in Spark's own list of files.
    keyed = placed.join(F.broadcast(numbers), path)
    number = F.shiftleft(file, PLACE_BITS) + F.col(place)
    return keyed.select(*docs.columns, number.alias(key)), key


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = read_table(spark, tables_dir, "labels")
    return _beside(docs, "quality", lambda d: quality_verdicts(d, labels).where("quality.kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of equal texts, that with the largest id."""
    keyed, key = _with_row_keys(docs)
    rows = keyed.select(F.struct("doc_id", F.col(key).alias("key")).alias("doc_id"), "text")
    copies = duplicate_groups(rows).where("not kept").select(F.col("doc_id.key").alias(key))
    return keyed.join(copies, key, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group linked by similar texts, the first in the files."""
    keyed, key = _with_row_keys(docs)
    found = similar_components(keyed.select(F.col(key).alias("doc_id"), "text"))
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias(key))
    return keyed.join(copies, key, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return _beside(docs, "secrets", redact_secrets)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", keep_good_text),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""Exact duplicates by naming blocks of text with integers.

Every text is cut into blocks of a fixed size. The distinct blocks are sorted and
numbered, which turns a text into a short row of integers; then the distinct
adjacent pairs are sorted and numbered, again and again, until one integer is left
for each text. Equal texts get equal integers and different texts different ones,
whatever their length: no step rests on a hash being lucky.

Block text crosses the network once, after each task has dropped its own repeats.
What travels back to the texts is a 64-bit key per block, and the numbering job
proves that no two different blocks share a key; if two do, all keys are drawn
again with another seed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm.storage import saved
from liftlog.llm.text_columns import ascii_lower
from liftlog.sources.tables import read_table

BLOCK_BYTES = 8192
NO_NEIGHBOUR = -1


def _blocks(text: Column, block_bytes: int) -> Column:
    """The UTF-8 bytes of ``text`` in blocks; one empty block for an empty text."""
    data = text.cast("binary")
    last = F.greatest(F.lit(0), F.floor((F.octet_length(text) - 1) / block_bytes)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)),
    )


def _numbered(values: DataFrame) -> DataFrame:
    """Distinct rows of ``values``, sorted and numbered (column ``name``)."""
    distinct = values.distinct()
    return distinct.sortWithinPartitions(*values.columns).withColumn(
        "name", F.monotonically_increasing_id()
    )


def _name_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Each text's block keys, and the name of each key."""
    seed = 0
    while True:
        key = partial(F.xxhash64, F.lit(seed))
        blocks = texts.select(F.explode(_blocks(F.col("text"), block_bytes)).alias("block"))
        names = saved(
            _numbered(blocks)
            .select(key(F.col("block")).alias("key"), "name")
            .groupBy("key")
            .agg(F.min("name").alias("name"), F.count("*").alias("blocks")),
            "block-names",
        )
        if names.where("blocks > 1").isEmpty():
            break
        seed += 1
    keyed = texts.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_bytes), lambda block: key(block)).alias("keys"),
    )
    return saved(keyed, "block-keys"), names.select("key", "name")


def duplicate_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Reads ``doc_id`` and ``text``; other columns may have any name. Texts are equal
    when they are identical after lower-casing A-Z. Null text counts as empty, and
    empty texts are equal. Returns ``doc_id``, ``keep_id`` (the largest ``doc_id``
    of the group), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased
    text. Of repeated rows with the same largest ``doc_id`` one is kept; a null
    ``doc_id`` is kept only where its group has no other. No rows give no rows.
    """
    texts = docs.select(
        F.col("doc_id"), ascii_lower(F.coalesce(F.col("text"), F.lit(""))).alias("text")
    )
    keyed, names = _name_blocks(texts, block_bytes)
    blocks = keyed.select(
        "row", F.size("keys").alias("blocks"), F.posexplode("keys").alias("at", "key")
    )
    named = blocks.join(names, "key")
    identities = named.where("blocks = 1").select("row", F.lit(False).alias("long"), "name")
    most = keyed.agg(F.max(F.size("keys"))).first()[0] or 1
    if most > 1:
        long = named.where("blocks > 1").select("row", "at", "name")
        while most > 1:
            long, most = _name_pairs(long), (most + 1) // 2
        identities = identities.unionByName(long.select("row", F.lit(True).alias("long"), "name"))
    members = saved(keyed.drop("keys").join(identities, "row"), "text-identities")
    best = F.max(F.struct("doc_id", "row"))
    groups = saved(
        members.groupBy("long", "name").agg(best.alias("best"), F.count("*").alias("group_size")),
        "text-groups",
    )
    return members.join(groups, ["long", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def _name_pairs(names: DataFrame) -> DataFrame:
    """Neighbouring names of each text replaced by the name of their pair."""
    side = [F.max(F.when(F.col("at") % 2 == k, F.col("name"))) for k in (0, 1)]
    pairs = saved(
        names.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("pair")).agg(
            side[0].alias("left"), F.coalesce(side[1], F.lit(NO_NEIGHBOUR)).alias("right")
        ),
        "name-pairs",
    )
    numbered = saved(_numbered(pairs.select("left", "right")), "pair-names")
    return pairs.join(numbered, ["left", "right"]).select("row", F.col("pair").alias("at"), "name")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))

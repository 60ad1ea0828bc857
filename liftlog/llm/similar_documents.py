"""Documents linked by the Jaccard similarity of their word shingles.

The join is exact and works on a matrix of shingles by groups of documents:

1. Every shingle set gets an id, so equal sets are handled once, and a sketch of a
   fixed size counts roughly how common each shingle is.
2. Of each set only a first part is joined, its rarest shingles. Two sets that are
   similar enough must share a known number of shingles there, whatever the order,
   so a rough count costs no link.
3. Sets are compared with a few leaders of the shingles they share. Verified links
   partition similar documents into groups, however many near copies there are.
4. The matrix holds the union of shingles of each group. A set that shares too few
   shingles with a foreign group's union cannot have a partner there. Only groups that
   pass this bound are opened, and their members compared. Parity bits of each set tell
   how many shingles two sets don't share at least, which rules out most pairs. Only
   the sets of the pairs that are left are sent to another task with all their shingles.

Sets of one group are never paired again, so a large family of near copies costs
about as much as its number of members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlog.llm.components import connected_components
from liftlog.llm.hashed_words import WordHasher, shingle_sets
from liftlog.llm.storage import saved
from liftlog.sources.tables import read_table

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Counters of the sketch and the pieces in which it is summed.
SKETCH_BITS, SKETCH_PIECES = 18, 16
#: One more shared shingle is asked for by so many shingles of the smaller set.
SHARED_STEP = 16
LEADERS = 2
#: 64-bit words of the parity bits kept for each set.
PARITY = ["parity_0", "parity_1", "parity_2", "parity_3"]
#: Words of the finer parity bits kept with the shingles of a set.
FINE_PARITY = 32
#: Bits of the filter that drops rows before a join, in pieces that Spark can sum up.
FILTER_BITS, FILTER_PIECE = 1 << 25, 1 << 15
#: A slot this many times as full as the mean holds a shingle that is surely shared.
COMMON = 8


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def _set_id(shingles: np.ndarray) -> int:
    return int((shingles * (shingles | np.uint64(1))).sum().view(np.int64)) if len(shingles) else 0


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _parity(shingles: np.ndarray, words: int = len(PARITY)) -> list[int]:
    """For each of some classes of shingles, whether the set has an odd number of them.

    Two sets can't differ in more classes than there are shingles in only one of them.
    """
    counts = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words)
    return np.packbits(counts & 1).view(np.int64).tolist()


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each document, and this task's part of the sketch."""
    hasher, counts = WordHasher(), np.zeros(1 << SKETCH_BITS, np.int64)
    columns, empty = ["doc_id", "n", "set_id", "piece", "counts", *PARITY], [0] * len(PARITY)
    for batch in batches:
        rows, seen = [], set()
        for doc_id, shingles in zip(
            batch["doc_id"], shingle_sets(hasher, batch["text"].tolist(), SHINGLE_WORDS), strict=True
        ):
            rows.append((doc_id, len(shingles), _set_id(shingles), None, None, *_parity(shingles)))
            if rows[-1][2] not in seen:
                seen.add(rows[-1][2])
                counts += np.bincount(_slot(shingles), minlength=len(counts))
        yield pd.DataFrame(rows, columns=columns)
    pieces = [(None, None, None, k, x.tobytes(), *empty) for k, x in enumerate(np.split(counts, SKETCH_PIECES))]
    yield pd.DataFrame(pieces, columns=columns)


def _overlap(n: Column, other: Column) -> Column:
    """Shingles that sets of these sizes share at least if they are similar enough."""
    return F.ceil(PERCENT * (n + other) / (100 + PERCENT))


def _least_shared(overlap: Column) -> Column:
    """How many of them are in the first parts of both sets."""
    return 1 + F.floor(overlap / SHARED_STEP)


def _reach(n: int) -> np.ndarray:
    """For each place in the first part of a set of ``n``, up to which size of partner it counts.

    Two sets that overlap in m shingles share at least k of them when each is cut to its
    first n - m + k in one common order. The larger the partner, the larger m must be,
    and the shorter the part in which shared shingles show.
    """
    least = -(-n * PERCENT // 100)
    first = n - least + 1 + n // SHARED_STEP
    most = (n + 1 - np.arange(first)) * SHARED_STEP / (SHARED_STEP - 1)
    return np.floor(most * (100 + PERCENT) / PERCENT - n).astype(np.int64)


def _first_parts(fullness: np.ndarray):
    """Yields (shingle, reach, set, size, common) for the first part of each set, rarest first.

    What differs between the rows of a set comes first and the rest repeats, which
    makes these many rows small when they are shuffled.
    """

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, seen = WordHasher(), set()
        for batch in batches:
            found = []
            for shingles in shingle_sets(hasher, batch["text"].tolist(), SHINGLE_WORDS):
                n, set_id = len(shingles), _set_id(shingles)
                if not n or set_id in seen:
                    continue
                seen.add(set_id)
                reach = _reach(n)
                order = np.lexsort((shingles, fullness[_slot(shingles)]))[: len(reach)]
                found.append((shingles[order], set_id, n, reach[: len(order)]))
            if found:
                sizes = [len(x) for x, *_ in found]
                joined = np.concatenate([x for x, *_ in found])
                yield pd.DataFrame(
                    {
                        "shingle": joined.view(np.int64),
                        "reach": np.concatenate([r for *_, r in found]),
                        "set_id": np.repeat([s for _, s, _, _ in found], sizes),
                        "n": np.repeat([n for _, _, n, _ in found], sizes),
                        "common": fullness[_slot(joined)] >= _steps(COMMON),
                    }
                )

    return parts


def _sum_pieces(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
    return pd.DataFrame({"piece": [key[0]], "counts": [total.tobytes()]})


def _steps(times_mean: float | np.ndarray) -> np.ndarray:
    return np.log2(1 + 4 * np.asarray(times_mean)).astype(np.int8)


def _fullness(described: DataFrame) -> np.ndarray:
    """How full each slot of the sketch is, in powers of two; a fixed size."""
    pieces = (
        described.where("piece is not null")
        .select("piece", "counts")
        .groupBy("piece")
        .applyInPandas(_sum_pieces, "piece int, counts binary")
        .collect()
    )
    counts = np.zeros((SKETCH_PIECES, (1 << SKETCH_BITS) // SKETCH_PIECES), np.int64)
    for row in pieces:
        counts[row.piece] = np.frombuffer(row.counts, np.int64)
    counts = counts.ravel()
    return _steps(counts / max(1.0, counts.mean()))


def _shared_shingles(first: DataFrame) -> DataFrame:
    """Rows of ``first`` whose shingle is in the first part of another set, too.

    One shuffle by shingle finds them. Common shingles are shared anyway, so their
    rows are spread by set and never meet in one task.
    """
    spread = F.when(F.col("common"), F.col("set_id")).otherwise(0)
    same = Window.partitionBy("shingle", "spread")
    return (
        first.withColumn("spread", spread)
        .withColumn("shared", F.min("set_id").over(same) < F.max("set_id").over(same))
        .where("common or shared")
        .dropDuplicates(["shingle", "spread", "set_id"])
        .select("shingle", "reach", "set_id", "n")
    )


def _may_link(apart: Column, n: Column, other: Column) -> Column:
    """Whether sets that differ in ``apart`` parity bits can have enough shingles in common."""
    return apart <= n + other - 2 * _overlap(n, other)


def _parity_of(sets: DataFrame, name: str) -> DataFrame:
    """Size and parity bits of each set, under names that start with ``name``."""
    return sets.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("n", *PARITY)))


def _likely_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in the one column of ``wanted``, and by chance a few more.

    A filter of a fixed size finds them where they are, so a join that follows need not
    shuffle the rest.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    places = wanted.select(place(wanted.columns[0]).alias("place"))
    pieces = places.groupBy(F.floor(F.col("place") / FILTER_PIECE).alias("piece")).agg(
        F.bitmap_construct_agg(F.col("place") % FILTER_PIECE).alias("bits")
    )
    bits = np.zeros((FILTER_BITS // FILTER_PIECE, FILTER_PIECE // 8), np.uint8)
    for row in pieces.collect():
        bits[row.piece] = np.frombuffer(row.bits, np.uint8)
    bits = bits.ravel()

    @F.pandas_udf("boolean")
    def taken(places: pd.Series) -> pd.Series:
        return pd.Series((bits[places // 8] >> (places % 8).to_numpy() & 1).astype(bool))

    return rows.where(taken(place(key)))


def _verified(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of sets whose similarity reaches the threshold.

    Their parity bits are compared first, so few sets are needed with all their shingles.
    """

    def side(sets: DataFrame, name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))

    apart = F.aggregate(
        F.zip_with("a_parity", "b_parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y
    )
    bits = members.select("set_id", "n", "parity").dropDuplicates(["set_id"])
    likely = pairs.join(side(bits, "a", "n", "parity"), "a").join(side(bits, "b", "n", "parity"), "b")
    likely = saved(likely.where(_may_link(apart, F.col("a_n"), F.col("b_n"))).select("a", "b"), "likely-links")
    needed = _likely_among(members.select("set_id", "shingles"), "set_id", likely.select(F.explode(F.array("a", "b"))))
    needed = needed.dropDuplicates(["set_id"])
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - shared
    both = likely.join(side(needed, "a", "shingles"), "a").join(side(needed, "b", "shingles"), "b")
    return both.where(100 * shared >= PERCENT * union).select("a", "b")


def _shingle_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingle set of each text with its size and parity bits, equal sets of a task once."""
    hasher, seen = WordHasher(), set()
    for batch in batches:
        rows = []
        for shingles in shingle_sets(hasher, batch["text"].tolist(), SHINGLE_WORDS):
            if (set_id := _set_id(shingles)) not in seen:
                seen.add(set_id)
                rows.append((set_id, len(shingles), _parity(shingles, FINE_PARITY), shingles.view(np.int64)))
        yield pd.DataFrame(rows, columns=["set_id", "n", "parity", "shingles"])


def _sizes_fit(n: Column, other: Column) -> Column:
    return 100 * F.least(n, other) >= PERCENT * F.greatest(n, other)


def _leader_pairs(entries: DataFrame) -> DataFrame:
    """Each set with the leader it shares most shingles with, for several leaders.

    The first leader of a shingle is the set with the fewest shingles of its own, which in
    a family of near copies is the one closest to all others. The rest are random.
    """
    ranks = [F.col("own_part"), *(F.lit(0.0) for _ in range(LEADERS - 1))]
    ranked = [
        F.min(F.struct(rank.alias("rank"), F.xxhash64(F.lit(k), "set_id").alias("hash"), "set_id", "n")).alias(f"by_{k}")
        for k, rank in enumerate(ranks)
    ]
    leaders = entries.groupBy("shingle").agg(*ranked)
    leaders = leaders.select(
        "shingle", F.posexplode(F.array(*(f"by_{k}" for k in range(LEADERS)))).alias("k", "leader")
    )
    shared = (
        entries.join(leaders, "shingle")
        .where((F.col("set_id") != F.col("leader.set_id")) & _sizes_fit(F.col("n"), F.col("leader.n")))
        .groupBy(F.col("set_id").alias("a"), "k", F.col("leader.set_id").alias("b"))
        .count()
    )
    best = shared.groupBy("a", "k").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    return best.select("a", "b").distinct()


def _pairs_across_groups(entries: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets from different groups that pass the overlap bounds."""
    lone = F.col("grp").isNull()
    grouped = saved(
        entries.join(groups, "set_id", "left").select(
            "shingle", "reach", "set_id", "n", F.coalesce("grp", "set_id").alias("grp"), lone.alias("lone")
        ),
        "grouped-shingles",
    )
    matrix = grouped.groupBy("shingle", F.col("grp").alias("other"), F.col("lone").alias("one")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("reach").alias("farthest"),
    )
    smallest = F.greatest(F.min("least"), F.ceil(F.col("n") * PERCENT / 100))
    opened = saved(
        grouped.join(matrix, "shingle")
        .where("grp != other and least <= reach and n <= farthest")
        .where((F.col("n") * 100 >= F.col("least") * PERCENT) & (F.col("most") * 100 >= F.col("n") * PERCENT))
        .groupBy("set_id", "n", "other", "one")
        .agg(F.count("*").alias("shared"), smallest.alias("smallest"))
        .where(F.col("shared") >= _least_shared(_overlap(F.col("n"), F.col("smallest"))))
        .select("set_id", "other", "one"),
        "opened-groups",
    )
    # A group of one set is named after it and needs no opening.
    pair = F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")
    direct = opened.where("one").select(*pair).distinct()
    member = grouped.where("not lone").select(
        "shingle", F.col("reach").alias("reach_b"), F.col("grp").alias("other"), F.col("set_id").alias("b")
    )
    apart = sum((F.bit_count(F.col(f"a_{p}").bitwiseXOR(F.col(f"b_{p}"))) for p in PARITY), F.lit(0))
    inside = (
        grouped.select("shingle", "reach", F.col("set_id").alias("a"))
        .join(opened.where("not one").select(F.col("set_id").alias("a"), "other").join(_parity_of(sets, "a"), "a"), "a")
        .join(member.join(_parity_of(sets, "b"), "b"), ["shingle", "other"])
        .where(_sizes_fit(F.col("a_n"), F.col("b_n")) & (F.col("a_n") <= F.col("reach_b")) & (F.col("b_n") <= F.col("reach")))
        .where(_may_link(apart, F.col("a_n"), F.col("b_n")))
        .groupBy("a", "b", _overlap(F.col("a_n"), F.col("b_n")).alias("overlap"))
        .count()
        .where(F.col("count") >= _least_shared(F.col("overlap")))
        .select("a", "b")
    )
    return direct.union(inside)


def similar_components(docs: DataFrame) -> DataFrame:
    """The component each row of ``docs`` belongs to by links of similar texts.

    Reads ``doc_id`` and ``text``; other columns may have any name. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable.
    Null text and text without words have no shingles and link with nothing, not even
    each other. Repeated rows are equal sets and so linked. A row with a null
    ``doc_id`` takes part in links but names no component. No rows give no rows.
    """
    texts = _texts(docs)
    described = saved(
        texts.mapInPandas(
            _describe,
            "doc_id long, n long, set_id long, piece int, counts binary, " + ", ".join(f"{p} long" for p in PARITY),
        ),
        "shingle-sets",
    )
    rows = described.where("piece is null").drop("piece", "counts")
    first = texts.select("text").mapInPandas(
        _first_parts(_fullness(described)), "shingle long, reach long, set_id long, n long, common boolean"
    )
    entries = saved(_shared_shingles(first), "shared-shingles")
    able = entries.groupBy("set_id", "n").count()
    able = able.where(F.col("count") >= _least_shared(F.ceil(F.col("n") * PERCENT / 100)))
    sets = rows.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *(F.max(p).alias(p) for p in PARITY))
    own_part = (-F.col("count") / F.col("n")).alias("own_part")
    able = saved(able.join(sets, "set_id").select("set_id", "n", "doc_id", own_part, *PARITY), "joinable-sets")
    entries = entries.join(able.select("set_id", "own_part"), "set_id")
    entries = saved(entries.select("shingle", "reach", "set_id", "n", "own_part"), "joinable-shingles")

    members = saved(
        _likely_among(texts, "doc_id", able.select("doc_id")).select("text").mapInPandas(
            _shingle_arrays, "set_id long, n long, parity array<long>, shingles array<long>"
        ),
        "joinable-sets",
    )
    near = saved(_verified(saved(_leader_pairs(entries), "leader-pairs"), members), "near-links")
    groups = connected_components(near).select(F.col("node").alias("set_id"), F.col("component").alias("grp"))
    across = _verified(saved(_pairs_across_groups(entries, groups, able), "pairs-across"), members)
    across = saved(across, "links-across")
    linked = connected_components(near.union(across)).withColumnRenamed("node", "set_id")

    placed = rows.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = saved(placed, "set-components")
    first_ids = placed.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(saved(first_ids, "component-ids"), "component", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_similarity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similarity component of every document."""
    return similar_components(read_table(spark, tables_dir, "documents"))

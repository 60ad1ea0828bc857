"""Token counts, ranked search and clustering against plain versions on small tables."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from liftlog.llm import lexical_search, token_counts
from liftlog.llm.lexical_search import ranked_documents
from liftlog.llm.token_counts import TOKENIZER, count_tokens
from liftlog.llm.vector_clusters import cluster_vectors

DOCS = "doc_id long, text string, n_tokens string"


def test_tokens_are_those_of_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokenizer, rng = Tokenizer.from_file(path), random.Random(3)
    # Made-up texts with special strings, contractions, runs without a break and odd spaces.
    parts = ["the ", "it's", " we'll", "<|endoftext|>", "<|endof", "\n\n", "   ", "好的", "，", "é", "\U0001f600", "123", "\x1c", "　", "-=", "'", "x́"]
    texts = [None, "", " ", "a", "a" * 900, "好" * 700, " " * 800, "a b" * 400 + "c" * 999 + "<|endoftext|>" * 60]
    texts += ["".join(rng.choices(parts, k=rng.randrange(2, 900))) for _ in range(60)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "a b", "x"), (3, "a", "x")]
    found = count_tokens(spark.createDataFrame(rows, DOCS), path, most_tokens=9, chunk_chars=50, overlap_chars=14)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    wanted = []
    for doc_id, text, _ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        wanted.append((doc_id, len((text or "").encode()), n, n > 9))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    assert count_tokens(spark.createDataFrame([], DOCS), path).count() == 0


def test_overlaps_must_hold_a_special_string(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], DOCS), path, overlap_chars=13)


def test_firm_boundaries_follow_letters():
    offsets = [(0, 2), (2, 4), (4, 5), (4, 5), (5, 6)]
    assert token_counts.firm_boundaries("ab c好.", offsets, 0, 6) == {2: 1, 5: 4}


def _ranked(docs, items, top):
    """All scores, worked out one by one."""

    def terms(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counted = [(doc_id, Counter(terms(text))) for doc_id, text, _ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    wanted: dict = {}
    for item_id, text, _ in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    for item_id, own in wanted.items():
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in own
                if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:top], 1):
            yield item_id, rank, None if missing else doc_id, -score


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_those_of_scoring_every_pair(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 150)
        monkeypatch.setattr(lexical_search, "MOST_SCORES", 7)
        monkeypatch.setattr(lexical_search, "SLICE_BYTES", 5)
    rng = random.Random(4)
    words = ["The", "the", "tHe", "a", "b2", "Ünder", "ünder", "好的", "x_y", "it's", "K", "K", "a.b", "\x7f", "é　é"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(k, text(rng.randrange(1, 30)), "x") for k in range(60)]
    docs += [(100, None, "x"), (101, "", "x"), (102, "?!", "x"), (7, docs[7][1], "x"), (None, docs[7][1], "x"), (103, text(3000), "x")]
    items = [(k, text(rng.randrange(1, 8)), "x") for k in range(12)]
    items += [(20, None, "x"), (21, "unheard", "x"), (None, "the é", "x"), (3, "the", "x"), items[5]]
    found = ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string, score string"),
        top=5,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_ranked(docs, items, 5), key=str)


def test_search_without_documents_or_items_finds_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), "item_id long, text string"
    assert ranked_documents(docs, spark.createDataFrame([], items)).count() == 0
    assert ranked_documents(docs.limit(0), spark.createDataFrame([(1, "a")], items)).count() == 0


def _clustered(vectors, clusters, rounds, components):
    """k-means by comparing every vector with every centroid, in Python's whole numbers."""
    kept = [
        (vec_id, [max(-(2**27), min(2**27, math.floor(256 * x))) for x in e])
        for vec_id, e, _ in vectors
        if e is not None and len(e) == components and all(x is not None and math.isfinite(x) for x in e)
    ]
    first = sorted(kept, key=lambda v: (v[0] is None, hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [point for _, point in first[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, point in kept:
            own[nearest(point)[1]].append(point)
        centroids = [[sum(x) // len(o) for x in zip(*o, strict=True)] if o else c for o, c in zip(own, centroids, strict=True)]
    placed = [(vec_id, *nearest(point)[::-1]) for vec_id, point in kept]
    for vec_id, k, distance in placed:
        inertia = sum(d for _, c, d in placed if c == k), sum(d for _, _, d in placed)
        text = ",".join(map(str, centroids[k]))
        yield vec_id, k, distance, *(n if n < 2**63 else None for n in inertia), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("huge", [[], [1e30, -1e30]])
def test_clusters_equal_those_of_comparing_all(spark, huge):
    rng = random.Random(5)
    near = [[rng.uniform(-3, 3) for _ in range(4)] for _ in range(5)]
    vectors = [(k, [x + rng.gauss(0, 0.4) for x in rng.choice(near)], "x") for k in range(150)]
    vectors += [(200 + k, [rng.choice([0.0, 0.01]) for _ in range(4)], "x") for k in range(30)]
    vectors += [(300, None, "x"), (301, [1.0], "x"), (302, [1.0, None, 1.0, 1.0], "x"), (303, [1.0, math.nan, 1.0, 1.0], "x")]
    vectors += [(304, [math.inf, 1.0, 1.0, 1.0], "x"), vectors[3], (None, [1.0, 2.0, 3.0, 4.0], "x"), (5, [9.0, 9.0, 9.0, 9.0], "x")]
    vectors += [(400 + k, [x] * 4, "x") for k, x in enumerate(huge)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, cluster string").repartition(3)
    found = cluster_vectors(rows, clusters=9, rounds=3, components=4)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_clustered(vectors, 9, 3, 4), key=str)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64)], "vec_id long, embedding array<float>")
    assert {r.cluster for r in cluster_vectors(rows).collect()} == {0}
    assert cluster_vectors(rows.limit(0)).count() == 0

"""Exact k-means on whole-number vectors, with equal-average equal-variance search.

Centroids are sorted by the mean of their components. A vector's search starts at its
own mean and goes outward on both sides. By the Cauchy-Schwarz inequality a squared
distance is at least the squared difference of the means times the number of components,
plus the squared difference of the deviations from the mean. Once the means alone are too
far apart, all further centroids on that side are, too. Only centroids that pass both
bounds are compared in full, in whole numbers, so the result equals that of comparing all.

Tasks hold the centroids, a table of fixed size, and return one sum for each cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm.storage import saved
from liftlog.sources.tables import read_table

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5
#: Whole steps in 1.0.
STEPS = 256
#: Components are held within this many steps of 0, so distances fit 64 bits.
MOST_STEPS = 1 << 27
SEED = "2"
MOST_LONG = (1 << 63) - 1


class CentroidSearch:
    """Finds the nearest of some centroids; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.numbers = np.argsort(centroids.sum(axis=1), kind="stable")
        self.points = centroids[self.numbers]
        self.sums, self.deviations = self._shape(self.points)

    @staticmethod
    def _shape(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the components, and the distance from the vector of their mean."""
        sums = vectors.sum(axis=1)
        return sums, np.linalg.norm(vectors - sums[:, None] / vectors.shape[1], axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector."""
        sums, deviations = self._shape(vectors)
        start = np.searchsorted(self.sums, sums)
        numbers = np.full(len(vectors), len(self.points))
        distances = np.full(len(vectors), MOST_LONG)
        sides = [(start, 1, np.arange(len(vectors))), (start - 1, -1, np.arange(len(vectors)))]
        while sides:
            further = []
            for at, way, rows in sides:
                inside = (at >= 0) & (at < len(self.points))
                at, rows = at[inside], rows[inside]
                # A bound is only a hair below the true one, so rounding rejects nothing.
                apart = (sums[rows] - self.sums[at]).astype(float) ** 2 / vectors.shape[1]
                near = apart * (1 - 1e-6) - 1e-5 <= distances[rows]
                at, rows, apart = at[near], rows[near], apart[near]
                if not len(rows):
                    continue
                further.append((at + way, way, rows))
                bound = apart + (deviations[rows] - self.deviations[at]) ** 2
                near = bound * (1 - 1e-6) - 1e-5 <= distances[rows]
                at, rows = at[near], rows[near]
                gaps = vectors[rows] - self.points[at]
                exact, own = np.einsum("ij,ij->i", gaps, gaps), self.numbers[at]
                better = (exact < distances[rows]) | (exact == distances[rows]) & (own < numbers[rows])
                distances[rows[better]], numbers[rows[better]] = exact[better], own[better]
            sides = further
        return numbers, distances


def _vectors(batch: pa.RecordBatch, components: int) -> np.ndarray:
    values = batch.column("point").flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.int64).reshape(batch.num_rows, components)


def _sum_clusters(centroids: np.ndarray):
    """This task's vectors in each cluster: how many, and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            vectors = _vectors(batch, centroids.shape[1])
            numbers, _ = search.nearest(vectors)
            counts += np.bincount(numbers, minlength=len(counts))
            np.add.at(sums, numbers, vectors)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(range(len(counts)), pa.int32()), "vectors": counts, "sums": list(sums)}
        )

    return add


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            numbers, distances = search.nearest(_vectors(batch, centroids.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(numbers, pa.int32()), pa.array(distances)],
                ["vec_id", "cluster", "distance"],
            )

    return assign


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; without any it stays."""
    parts = points.mapInArrow(_sum_clusters(centroids), "cluster int, vectors long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("vectors").alias("vectors"),
        F.array(*(F.sum(F.col("sums")[k]) for k in range(centroids.shape[1]))).alias("sums"),
    )
    moved = centroids.copy()
    for cluster, vectors, sums in totals.where("vectors > 0").collect():
        moved[cluster] = np.array(sums) // vectors
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS
) -> DataFrame:
    """The cluster of each vector after some rounds of k-means, with its squared distance.

    Reads ``vec_id`` and ``embedding``; other columns may have any name. Vectors with
    another number of components, or with one that is null or not finite, are left out.
    Components become whole steps of 1/256, rounded down and held within 2^27 steps of 0.
    The first centroids are the vectors whose ids have the smallest hashes; equal ids go
    by their components, a null id last. With fewer vectors there are fewer clusters, and
    without vectors no rows. Repeated rows are vectors of their own. ``cluster_inertia`` and
    ``inertia`` sum the distances in a cluster and in all; a sum beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(
        "embedding",
        lambda x: F.floor(F.least(F.greatest(STEPS * x.cast("double"), F.lit(-MOST_STEPS)), F.lit(MOST_STEPS))).cast("int"),
    )
    points = vectors.where((F.size("embedding") == components) & usable)
    points = saved(points.select(F.col("vec_id").cast("long"), steps.alias("point")), "vector-steps")

    rank = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(rank.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(len(first), components)
    for _ in range(rounds if first else 0):
        centroids = _moved(points, centroids)
    placed = saved(points.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), "vector-clusters")

    sums = dict(placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    total = int(sum(sums.values()))
    named = [
        (
            cluster,
            int(own) if own <= MOST_LONG else None,
            total if total <= MOST_LONG else None,
            hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest(),
        )
        for cluster, own in sums.items()
    ]
    found = spark.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clusters of all vectors in the table ``embeddings``."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))

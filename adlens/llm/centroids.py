"""Exact k-means on whole numbers, with bounds that spare most comparisons.

Each vector remembers its centroid and the second nearest, an upper bound on its
distance to the first and a lower bound on that to all others.  When centroids
move, the bounds move with them; a vector whose bounds stay apart keeps its
centroid unseen.  For the rest the search starts from the closer of the two
remembered centroids and walks through that one's neighbours by distance.  It
ends once they lie outside a ball around it, which shrinks as nearer centroids
turn up.  Bounds are rounded so that they can only be too careful, and what is
left is compared as integers, so the result is that of a full search.

Components are scaled and rounded down to integers.  Vectors that are null, have
another length or hold a null or non-finite component are left out; components
may be up to 100,000 in size.  Equal vectors are vectors of their own, ties go to
the centroid with the smaller number, and a table without vectors gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.scratch import Scratch, checkpointed

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
_CARE = 1e-9  # relative rounding error that the bounds allow for

_STATE = "id long, vector array<int>, cluster int, second int, upper double, lower double"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` (integers) of the usable rows of vec_id and embedding."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    kept = vectors.filter((F.size("embedding") == dimensions) & F.forall("embedding", usable))
    return kept.select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int, dimensions: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes: a draw that no layout changes."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], dtype=np.int64).reshape(len(rows), dimensions)


class Search:
    """Nearest centroids, given what the vectors remember of the last round."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        apart = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(2).astype(float))
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        moved = np.zeros(len(centroids)) if before is None else np.sqrt(((centroids - before) ** 2).sum(1).astype(float))
        self.moved = moved * (1 + _CARE)
        self.others_moved = np.array([np.delete(self.moved, k).max(initial=0) for k in range(len(centroids))])

    def squares(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[numbers]) ** 2).sum(1)

    def update(self, vectors: np.ndarray, state: tuple[np.ndarray, ...]) -> tuple[tuple[np.ndarray, ...], int]:
        """The new state (cluster, second, upper, lower), and how many vectors were searched."""
        cluster, second, upper, lower = (x.copy() for x in state)
        upper += self.moved[cluster]
        lower -= self.others_moved[cluster]
        open_ = np.flatnonzero(upper * (1 + _CARE) >= lower * (1 - _CARE))
        if len(open_):
            cluster[open_], second[open_], upper[open_], lower[open_] = self.nearest(vectors[open_], cluster[open_], second[open_])
        return (cluster, second, upper, lower), len(open_)

    def nearest(self, vectors: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
        """The two nearest centroids of each vector, starting from two guesses."""
        best, best_square = one.copy(), self.squares(vectors, one)
        second, second_square = other.copy(), self.squares(vectors, other)
        second_square[one == other] = np.iinfo(np.int64).max  # a single centroid has no second

        def offer(rows: np.ndarray, number: np.ndarray, square: np.ndarray) -> None:
            first = (square < best_square[rows]) | (square == best_square[rows]) & (number < best[rows])
            ahead = first | (square < second_square[rows])
            pushed = rows[first]
            second[pushed], second_square[pushed] = best[pushed], best_square[pushed]
            best[pushed], best_square[pushed] = number[first], square[first]
            behind = rows[ahead & ~first]
            second[behind], second_square[behind] = number[ahead & ~first], square[ahead & ~first]

        swapped = (second_square < best_square) | (second_square == best_square) & (second < best)
        best[swapped], second[swapped] = second[swapped], best[swapped]
        best_square[swapped], second_square[swapped] = second_square[swapped], best_square[swapped]
        start, start_distance = best.copy(), np.sqrt(best_square.astype(float))
        rows = np.arange(len(vectors))
        for rank in range(len(self.centroids)):
            ball = (start_distance[rows] + np.sqrt(second_square[rows].astype(float))) * (1 + _CARE)
            rows = rows[self.apart[start[rows], rank] <= ball]
            number = self.order[start[rows], rank]
            new = (number != one[rows]) & (number != other[rows])
            if new.any():
                offer(rows[new], number[new], self.squares(vectors[rows[new]], number[new]))
        return best, second, np.sqrt(best_square.astype(float)), np.sqrt(second_square.astype(float))


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
    return vectors, tuple(batch[name].to_numpy(zero_copy_only=False) for name in ("cluster", "second", "upper", "lower"))


def reassigned(state: DataFrame, centroids: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """``state`` after the centroids moved from ``before``."""
    search = Search(centroids, before)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns, _ = search.update(*_arrays(batch))
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], *map(pa.array, columns)], schema=batch.schema)

    return state.mapInArrow(update, _STATE)


def next_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The means of the clusters, rounded down; an empty cluster keeps its centroid."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, (cluster, *_) = _arrays(batch)
                for k in np.unique(cluster):
                    total[k] += vectors[cluster == k].sum(0)
                    count[k] += (cluster == k).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count), dtype=np.int32)), pa.array(list(total), pa.list_(pa.int64())), pa.array(count)], names=["cluster", "total", "n"])

    parts = state.mapInArrow(sums, "cluster int, total array<long>, n long").select("cluster", "n", F.posexplode("total").alias("place", "part"))
    found = centroids.copy()
    for r in parts.groupBy("cluster", "place").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
        found[r.cluster, r.place] = r.total // r.n
    return found


def _measured(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Squared distance of each vector to its centroid."""
    search = Search(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, (cluster, *_) = _arrays(batch)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["cluster"], pa.array(search.squares(vectors, cluster))], names=["vec_id", "cluster", "distance"])

    return state.mapInArrow(measure, "vec_id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS, scale: int = SCALE,
) -> DataFrame:
    """Per usable vector of ``vectors`` (vec_id, embedding): vec_id, its ``cluster``
    after the centroids moved ``rounds`` times, the squared ``distance`` to the
    centroid, the sum of these over the cluster and over all, and a hash of the
    centroid's components."""
    spark = vectors.sparkSession
    with Scratch(spark, "centroids") as scratch:
        whole = scratch.store(whole_vectors(vectors, dimensions, scale))
        centroids, before = first_centroids(whole, clusters, seed, dimensions), None
        other = min(1, max(0, len(centroids) - 1))
        # Bounds that say nothing: the first round looks at every vector.
        state = whole.selectExpr("id", "vector", "0 AS cluster", f"{other} AS second", "0D AS upper", "0D AS lower")
        for _ in range(rounds):
            state = scratch.replace(reassigned(state, centroids, before))
            before, centroids = centroids, next_centroids(state, centroids)
        found = checkpointed(_measured(reassigned(state, centroids, before), centroids))
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    rows = [(k, total, sum(sums.values()), digest(centroids[k])) for k, total in sums.items()]
    return found.join(spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of all vectors of ``embeddings``."""
    return cluster_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))

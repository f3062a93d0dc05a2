"""Cluster vectors around centroids, with bounds that save most distances (k-means with norm-of-sum bounds).

Vectors have integer components, and all distances and means are exact, so that reruns and any layout of the
table give the same clusters. Each vector keeps its distance to every centroid as of the round in which it was
last measured. The centroids of all rounds are retained, so such a distance is later off by no more than how far the
centroid is now from where it was then. This is tighter than adding up its moves of each round. A vector
whose bounds show that its centroid is still the nearest is left alone. Otherwise the distances that the
bounds leave open are measured.

Vectors and bounds lie in a table that each round replaces by the next, so a lost executor costs only its
tasks. Rounds end early once the centroids stay where they are. The driver holds nothing but the centroids of
all rounds.

Components may be as large as a long; squared distances beyond a long are compared exactly, and returned as
the greatest long. Rows that repeat are clustered each time. With fewer vectors than clusters, each starts one. An empty table gives
an empty result, and further columns are ignored.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import Replaced

#: Squared distances between up to 256 components below this size fit 64 bits.
SMALL = 1 << 26
LONGEST = 2**63 - 1
#: Error that bounds may have gathered from rounding.
ROUNDING = 1e-9


def _same_kind(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as 64-bit integers if distances between them fit, else as Python's own."""
    fits = points.shape[1] <= 256 and all(-SMALL < x.min(initial=0) and x.max(initial=0) < SMALL for x in (points, centroids))
    kind = np.int64 if fits else object
    return points.astype(kind), centroids.astype(kind)


def squared(steps: np.ndarray) -> np.ndarray:
    return (steps * steps).sum(axis=1)


def moves(history: list[np.ndarray]) -> np.ndarray:
    """How far each centroid is from where it was in each round."""
    places = np.array(history).astype(np.float64)
    return np.sqrt(((places - places[-1]) ** 2).sum(axis=2))


@dataclass
class Bounds:
    """For some vectors: the nearest centroid, and the distance to each centroid with the round in which it was measured."""

    cluster: np.ndarray
    measured: np.ndarray
    round: np.ndarray


def unknown(vectors: int, clusters: int) -> Bounds:
    return Bounds(np.zeros(vectors, dtype=np.int64), np.full((vectors, clusters), np.inf), np.full((vectors, clusters), -1))


def reassigned(points: np.ndarray, centroids: np.ndarray, moved: np.ndarray, before: Bounds) -> Bounds:
    """The nearest centroid of every vector now, the first of equally near ones. ``moved``: as ``moves`` gives it."""
    points, centroids = _same_kind(points, centroids)
    clusters, rows = np.arange(len(centroids)), np.arange(len(points))
    measured, when, squares = before.measured.copy(), before.round.copy(), np.full(before.measured.shape, -1, dtype=points.dtype)
    drift = moved[before.round, clusters]
    new = before.round < 0
    at_least = np.where(new, 0, measured - drift) * (1 - ROUNDING) - ROUNDING
    at_most = (measured + drift)[rows, before.cluster]

    def left_open() -> np.ndarray:
        beside = at_least <= (at_most * (1 + ROUNDING) + ROUNDING)[:, None]
        beside[rows, before.cluster] = False
        return beside

    def measure(which: np.ndarray):
        for k in clusters:
            own = np.flatnonzero(which[:, k])
            squares[own, k] = squared(points[own] - centroids[k])
            measured[own, k], when[own, k] = np.sqrt(squares[own, k].astype(np.float64)), len(moved) - 1

    doubtful = left_open().any(axis=1)
    measure(doubtful[:, None] & (before.cluster[:, None] == clusters))
    at_most[doubtful] = measured[rows, before.cluster][doubtful]
    measure(left_open() & doubtful[:, None])
    nearest = np.where(squares < 0, squares.max(initial=0) + 1, squares).argmin(axis=1)
    return Bounds(np.where(doubtful, nearest, before.cluster), measured, when)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The componentwise mean of each cluster, rounded down; the old centroid where a cluster is empty."""

    def add(batches):
        totals, counts = np.zeros(centroids.shape, dtype=object), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            cluster, points = batch.column(0).to_numpy(), _same_kind(_matrix(batch.column(1), centroids.shape[1]), centroids)[0]
            for k in np.unique(cluster):
                own = points[cluster == k]
                totals[k] += own.sum(axis=0)
                counts[k] += len(own)
        for k in np.flatnonzero(counts):
            sums = pa.array([int(x) for x in totals[k]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array([k] * len(sums), pa.int32()), pa.array(np.arange(len(sums), dtype=np.int32)), sums, pa.array([counts[k]] * len(sums))], ["cluster", "at", "total", "n"])

    sums = assigned.select("cluster", "point").mapInArrow(add, "cluster int, at int, total decimal(38,0), n long")
    new = centroids.copy()
    for row in sums.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return new


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = 8, rounds: int = 10) -> tuple[DataFrame, DataFrame]:
    """Cluster rows of ``id`` and ``point`` (a list of whole numbers, of one length in all rows).

    The vectors with the least values of ``first`` are the first centroids, in this order. Each round assigns all vectors to
    their nearest centroid and moves the centroids to the means, and at the end vectors are assigned once more.
    Returns ``id``, ``cluster`` and ``distance`` (squared) for every vector, and ``cluster`` and ``centroid`` for every cluster.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["id"].dataType.simpleString()
    starts = [row[0] for row in vectors.select("point", first.alias("first")).orderBy(F.col("first").asc_nulls_last(), "point").limit(clusters).select("point").collect()]
    if not starts:
        return spark.createDataFrame([], f"id {id_type}, cluster int, distance long"), spark.createDataFrame([], "cluster int, centroid array<long>")
    history, table, width = [np.array(starts, dtype=object)], Replaced(spark, "clustered-vectors"), len(starts[0])

    def assign(rows: DataFrame) -> DataFrame:
        centroids, moved = history[-1], moves(history)

        def step(batches):
            for batch in batches:
                points = _matrix(batch.column(1), width)
                before = unknown(len(points), len(centroids))
                if batch.num_columns > 2:
                    before = Bounds(batch.column(2).to_numpy().astype(np.int64), *(_matrix(batch.column(k), len(centroids)) for k in (3, 4)))
                now = reassigned(points, centroids, moved, before)
                values = [pa.array(now.cluster.astype(np.int32)), _lists(now.measured), _lists(now.round.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *values], ["id", "point", "cluster", "measured", "round"])

        return table.by(rows.mapInArrow(step, f"id {id_type}, point array<long>, cluster int, measured array<double>, round array<int>"))

    assigned = assign(vectors.select("id", F.col("point").cast("array<long>").alias("point")))
    for _ in range(rounds):
        centroids = means(assigned, history[-1])
        if (centroids == history[-1]).all():
            break
        history.append(centroids)
        assigned = assign(assigned)

    final = history[-1]

    def measure(batches):
        for batch in batches:
            points, centroids = _same_kind(_matrix(batch.column(2), width), final)
            distance = np.minimum(squared(points - centroids[batch.column(1).to_numpy()]), LONGEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(distance)], ["id", "cluster", "distance"])

    found = assigned.select("id", "cluster", "point").mapInArrow(measure, f"id {id_type}, cluster int, distance long")
    places = [(k, [int(x) for x in place]) for k, place in enumerate(final)]
    return found, spark.createDataFrame(places, "cluster int, centroid array<long>")


def whole_vectors(column: str, size: int, scale: int) -> Column:
    """``column`` times ``scale``, rounded down to whole numbers; null unless it has exactly ``size`` finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform(column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return F.when((F.size(column) == size) & finite, scaled)


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all embeddings, with how far their vectors lie from the centroid."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = rows.select(F.col("vec_id").alias("id"), whole_vectors("embedding", 64, 1024).alias("point")).filter("point is not null")
    found, centroids = cluster_vectors(vectors, F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256))
    least = lambda total: F.least(F.sum(total), F.lit(LONGEST).cast("decimal(38,0)"))
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    whole = sums.agg(least("total").cast("long").alias("inertia"))
    digests = centroids.select("cluster", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    clusters = sums.groupBy("cluster").agg(least("total").cast("long").alias("cluster_inertia")).join(digests, "cluster").crossJoin(whole)
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

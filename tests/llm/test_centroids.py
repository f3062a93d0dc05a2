"""Clusters of made-up vectors against plain k-means with whole numbers."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import centroids

SIZE = 64


def plain_clusters(points, starts, rounds):
    places = [list(p) for p in starts]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(places))

    for _ in range(rounds):
        own = [nearest(p)[1] for p in points]
        for k in range(len(places)):
            mine = [p for p, c in zip(points, own) if c == k]
            if mine:
                places[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return [nearest(p)[::-1] for p in points], places


@pytest.mark.parametrize("largest", [3, 500, 2**40])
def test_clusters_equal_plain_ones(spark, largest):
    rng = np.random.default_rng(1)
    middles = rng.integers(-largest, largest, (6, 4))
    points = [[int(x) for x in middles[k % 6] + rng.integers(-largest // 3, largest // 3 + 1, 4)] for k in range(400)]
    points += points[:20]
    df = spark.createDataFrame(list(enumerate(points)), "id long, point array<long>").repartition(3)
    for clusters, rounds in ((5, 6), (9, 0), (1, 3)):
        found, places = centroids.cluster_vectors(df, F.lpad(F.col("id").cast("string"), 9, "0"), clusters, rounds)
        want, want_places = plain_clusters(points, points[:clusters], rounds)
        assert [(r["cluster"], r["distance"]) for r in found.orderBy("id").collect()] == [(k, min(d, centroids.LONGEST)) for k, d in want]
        assert [r["centroid"] for r in places.orderBy("cluster").collect()] == want_places


def test_bounds_save_distances():
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.integers(-40, 40, (200, 8)) + 1000 * k for k in range(4)])
    places = [points[[5, 205, 405, 605]].astype(object)]
    bounds = centroids.reassigned(points, places[-1], centroids.moves(places), centroids.unknown(800, 4))
    for _ in range(3):
        places.append(places[-1] + 7)
        bounds = centroids.reassigned(points, places[-1], centroids.moves(places), bounds)
    assert (bounds.round == 0).all() and (bounds.cluster == np.repeat(range(4), 200)).all()
    assert centroids.moves([places[0], places[0] + 9, places[0]])[0].max() == 0


def test_embeddings_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.normal(0, 0.1, SIZE)], k % 3) for k in range(90)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [float("nan")] + [0.1] * 63, [float("inf")] + [0.1] * 63, [None] + [0.1] * 63]
    rows += rows[:5] + [(100 + k, v, 0) for k, v in enumerate(odd)] + [(200, [3e38] + [0.0] * 63, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = centroids.clustered_embeddings(spark, str(tmp_path)).collect()
    kept = [(k, [min(int(np.floor(1024 * float(np.float32(x)))), centroids.LONGEST) for x in v]) for k, v, _ in rows if k < 100 or k == 200]
    starts = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:8]
    want, places = plain_clusters([p for _, p in kept], [p for _, p in starts], 10)
    most = centroids.LONGEST
    want = sorted((k, c, min(d, most)) for (k, _), (c, d) in zip(kept, want))
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == want
    for r in got:
        assert r["cluster_inertia"] == min(most, sum(d for _, c, d in want if c == r["cluster"])) and r["inertia"] == min(most, sum(d for *_, d in want))
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, places[r["cluster"]])).encode()).hexdigest()
    df.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert centroids.clustered_embeddings(spark, f"{tmp_path}/none").count() == 0

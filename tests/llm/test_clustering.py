"""Centroid clustering against a plain Python version, on vectors made up for the test."""

import hashlib
import math
import random

import pytest

from tidewater.llm import clustering

COLUMNS = "vec_id long, embedding array<float>, cluster string"


def made_up_vectors(n, dimensions=5):
    rng = random.Random(3)
    centers = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centers)], "old") for i in range(n)]
    rows += [(n + i, rows[0][1], "copy") for i in range(20)]  # many copies of one vector
    odd = [None, [], [1.0] * (dimensions + 1), [None] + [1.0] * (dimensions - 1), [math.nan] * dimensions, [math.inf] * dimensions]
    return rows + [(1000 + i, vector, None) for i, vector in enumerate(odd)] + [(None, [0.25] * dimensions, None)]


def plain_clusters(rows, dimensions, clusters, rounds, seed):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted(kept, key=lambda row: (hashlib.sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))
    centers = [vector for _, vector in named[:clusters]]
    apart = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min(range(len(centers)), key=lambda k: (apart(v, centers[k]), k))
    for _ in range(rounds):
        homes = [nearest(v) for _, v in kept]
        for k in range(len(centers)):
            own = [v for (_, v), home in zip(kept, homes) if home == k]
            if own:
                centers[k] = [sum(column) // len(own) for column in zip(*own)]
    return {(i, nearest(v), apart(v, centers[nearest(v)])) for i, v in kept}, centers


@pytest.mark.parametrize("clusters", [6, 500])
def test_clusters_equal_plain_version(spark, clusters):
    rows = spark.createDataFrame(made_up_vectors(150), COLUMNS).repartition(4).persist()
    read_back = [(row["vec_id"], row["embedding"]) for row in rows.collect()]
    members, centroids = clustering.cluster(rows, clusters=clusters, rounds=3, seed=7, dimensions=5)
    expected, centers = plain_clusters(read_back, 5, clusters, 3, 7)
    assert {tuple(row) for row in members.collect()} == expected
    assert centroids.tolist() == centers

    named = clustering.with_inertia(members, centroids).collect()
    assert {row["inertia"] for row in named} == {sum(row["distance"] for row in named)}
    for row in named:
        assert row["cluster_inertia"] == sum(other["distance"] for other in named if other["cluster"] == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centers[row["cluster"]])).encode()).hexdigest()


def test_no_vectors_give_no_clusters(spark):
    members, centroids = clustering.cluster(spark.createDataFrame([(1, None, "x")], COLUMNS))
    assert clustering.with_inertia(members, centroids).collect() == [] and len(centroids) == 0


def test_components_beyond_exact_distances_stop_the_job(spark):
    with pytest.raises(Exception, match="too large"):
        clustering.cluster(spark.createDataFrame([(1, [1e30, 0.0], "x")], COLUMNS), dimensions=2)

"""Centroid clustering of integer vectors with exact distances."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import staged

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
SCALE = 256
#: With components below this size, a distance stays inside 64 bits.
LARGEST = 2**27


def integer_vectors(rows: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)``: the ``embedding`` of each row in steps of 1 / ``scale``, rounded down.

    Rows whose embedding is null, has another length or holds a null or non-finite component are left out.
    A finite component of ``LARGEST`` steps or more stops the job, as its distances would not be exact.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = rows.where((F.size("embedding") == dimensions) & F.forall("embedding", sound))
    step = lambda x: F.floor(x.cast("double") * scale)
    held = lambda x: F.when(F.abs(x.cast("double") * scale) < LARGEST, step(x)).otherwise(F.raise_error(F.lit("an embedding component is too large")).cast("long"))
    return whole.select("vec_id", F.transform("embedding", held).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest seeded hashes, in the order of these."""
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row["vector"] for row in vectors.orderBy(chance, "vector").limit(clusters).collect()], np.int64)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centroids, from a table for each dimension.

    A table holds the squared difference of every integer that occurs in the dimension to every centroid; a
    distance is the sum of the entries that a vector's components point to.
    """
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centers in zip(vectors.T, centroids.T):
        values, places = np.unique(column, return_inverse=True)
        table = (values[:, None] - centers) ** 2
        total += table[places]
    return total


def _batches(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """For each batch its ids, vectors, nearest centroids and distances; of equally near ones the first counts."""
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            apart = distances(vectors, centroids)
            nearest = apart.argmin(axis=1)
            yield batch.column("vec_id"), vectors, nearest, apart[np.arange(len(apart)), nearest]


def _summed(centroids: np.ndarray) -> Callable:
    """One row for each centroid and task: how many vectors are nearest to it, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, vectors, nearest, _ in _batches(batches, centroids):
            counts += np.bincount(nearest, minlength=len(centroids))
            np.add.at(sums, nearest, vectors)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": pa.array(counts[used]), "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    return run


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    width = range(centroids.shape[1])
    parts = vectors.mapInArrow(_summed(centroids), "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in width)).alias("sums"))
    centroids = centroids.copy()
    for row in totals.collect():  # as many rows as centroids
        centroids[row["cluster"]] = np.array(row["sums"], np.int64) // row["n"]
    return centroids


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)`` for every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, apart in _batches(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(apart)], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Cluster the ``embedding`` of each row: ``(vec_id, cluster, distance)`` in a staged table, and the final centroids.

    Rounds that assign every vector to its nearest centroid and move the centroids to their means; then all are
    assigned once more.  Only centroids pass through the driver.  Vectors stay where they are: each task sends one
    sum for each centroid, so a vector with very many copies needs no care.

    Null and odd embeddings are left out (see :func:`integer_vectors`).  Repeated rows count each; a null id is kept and hashed
    as an empty one.  With fewer vectors than ``clusters`` each starts a cluster; without any the result is empty.
    Columns other than vec_id and embedding are not read.
    """
    vectors = staged(integer_vectors(rows, dimensions, scale), "vectors")
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    return staged(assigned(vectors, centroids), "clusters"), centroids


def with_inertia(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the sum of distances of each member's cluster and of all, and the digest of its centroid."""
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # as many rows as centroids
    inertia = sum(row["cluster_inertia"] for row in sums)
    named = [(row["cluster"], row["cluster_inertia"], inertia, digest(centroids[row["cluster"]])) for row in sums]
    clusters = members.sparkSession.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of the clusters."""
    return with_inertia(*cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet")))

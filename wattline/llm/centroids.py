"""Centroid clustering of integer vectors with subvector dictionaries.

Vectors are cut into portions of rows.  In a portion every block of dimensions is replaced,
without loss, by codes into the dictionary of its distinct subvectors; neighbouring blocks
are joined while that still repeats subvectors often.  Each round computes the distance of
every dictionary entry to every centroid once, and the distance of a vector is the sum of
its entries' distances.  New centroids come from counts of entries by cluster.  All numbers
are integers, so results are exact and do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import known_id, map_batches, original_id, stored
from wattline.session import table_path

N_CLUSTERS = 8
ROUNDS = 10
SEED = 3
DIMENSIONS = 64
#: Steps into which one unit of a component is divided.
SCALE = 1024
#: Vectors that share dictionaries.
PORTION = 8192
#: A joined block has at most one distinct subvector for so many vectors.
ROWS_PER_ENTRY = 4
PORTIONS = "ids array<long>, widths array<int>, sizes array<int>, entries binary, codes binary"


def read_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``embeddings`` table of a folder of tables."""
    return spark.read.parquet(table_path(base_dir, "embeddings"))


def whole_steps(vector: str, scale: int) -> Column:
    """The components as whole steps, rounded down; null if one is null or not finite."""
    usable = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.when(F.forall(vector, usable), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def dictionaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct subvectors and the code of every row, for each block of dimensions."""
    blocks = []
    for column in vectors.T:
        entries, codes = np.unique(column, return_inverse=True)
        blocks.append((entries[:, None], codes))
    before = None
    while before != len(blocks):
        before, joined = len(blocks), []
        while blocks:
            entries, codes = blocks.pop(0)
            if blocks:
                other, other_codes = blocks[0]
                pairs, pair_codes = np.unique(codes * len(other) + other_codes, return_inverse=True)
                if len(pairs) * ROWS_PER_ENTRY <= len(vectors):
                    blocks.pop(0)
                    entries, codes = np.hstack([entries[pairs // len(other)], other[pairs % len(other)]]), pair_codes
            joined.append((entries, codes))
        blocks = joined
    return blocks


def encoded_portions(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``steps`` of all rows as portions with their dictionaries."""

    def encode(ids, steps):
        blocks = dictionaries(steps)
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([ids], pa.list_(pa.int64())),
            "widths": pa.array([[e.shape[1] for e, _ in blocks]], pa.list_(pa.int32())),
            "sizes": pa.array([[len(e) for e, _ in blocks]], pa.list_(pa.int32())),
            "entries": pa.array([b"".join(e.astype("<i8").tobytes() for e, _ in blocks)], pa.binary()),
            "codes": pa.array([b"".join(c.astype("<u2").tobytes() for _, c in blocks)], pa.binary())})

    def run(batches):
        ids, steps = [], np.zeros((0, DIMENSIONS), np.int64)
        for batch in batches:
            ids += batch.column(0).to_pylist()
            steps = np.concatenate([steps, batch.column(1).flatten().to_numpy().reshape(-1, DIMENSIONS)])
            while len(ids) >= PORTION:
                yield encode(ids[:PORTION], steps[:PORTION])
                ids, steps = ids[PORTION:], steps[PORTION:]
        if ids:
            yield encode(ids, steps)

    return map_batches(vectors.select(known_id("vec_id"), "steps"), run, PORTIONS)


def assigned(batches, centroids: np.ndarray):
    """For every portion its ids, blocks with their first dimension, clusters and squared distances."""
    for batch in batches:
        for ids, widths, sizes, entries, codes in zip(*(c for c in batch.columns)):
            ids, entries, codes = ids.values.to_numpy(), np.frombuffer(entries.as_py(), "<i8"), np.frombuffer(codes.as_py(), "<u2").reshape(len(widths), -1)
            blocks, total, at, first = [], np.zeros((len(ids), len(centroids)), np.int64), 0, 0
            for width, size, code in zip(widths.as_py(), sizes.as_py(), codes):
                own = entries[at:at + width * size].reshape(size, width)
                apart = own[:, None, :] - centroids[None, :, first:first + width]
                total += (apart * apart).sum(axis=2)[code]
                blocks.append((first, own, code))
                at, first = at + width * size, first + width
            cluster = total.argmin(axis=1)
            yield ids, blocks, cluster, total[np.arange(len(ids)), cluster]


def moved(portions: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; those without any stay."""

    def run(batches):
        for ids, blocks, cluster, _ in assigned(batches, centroids):
            sums = np.zeros_like(centroids)
            for first, entries, code in blocks:
                counts = np.bincount(code * np.int64(len(centroids)) + cluster, minlength=len(entries) * len(centroids))
                sums[:, first:first + entries.shape[1]] = counts.reshape(len(entries), -1).T @ entries
            counts = np.bincount(cluster, minlength=len(centroids))
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(centroids)), pa.int32()), "n": pa.array(counts, pa.int64()),
                                              "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    parts = map_batches(portions, run, "cluster int, n long, sums array<long>")
    exact = lambda i: F.sum(F.col("sums")[i].cast("decimal(20,0)")).alias(f"sum{i}")
    out = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *(exact(i) for i in range(DIMENSIONS))).collect():
        if row.n:
            out[row.cluster] = [int(row[f"sum{i}"]) // row.n for i in range(DIMENSIONS)]
    return out


def clustered(vectors: DataFrame, n_clusters: int = N_CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Cluster of every usable row of ``vectors`` (``vec_id``, ``embedding``).

    Usable are vectors with exactly ``DIMENSIONS`` components, none of them null or not
    finite; other rows are left out.  Components count in steps of 1 / ``SCALE`` and may be
    up to 2^20 in size.  The first centroids are the vectors with the smallest hashes of
    seed and id, fewer if there are fewer vectors.  Ties go to the smaller number.  Returns
    ``vec_id``, ``cluster``, the squared ``distance`` in steps, its sums over the cluster
    (``cluster_inertia``) and over all rows (``inertia``), and ``centroid_sha256``, a digest of
    the centroid's components.  Repeated rows are all returned; other columns are ignored.
    """
    steps = F.when(F.size("embedding") == DIMENSIONS, whole_steps("embedding", SCALE))
    usable = vectors.select("vec_id", steps.alias("steps")).where("steps IS NOT NULL")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    start = usable.orderBy(by_hash, "steps").limit(n_clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not start:
        return vectors.sparkSession.createDataFrame([], result)
    centroids = np.array([r.steps for r in start], dtype=np.int64)
    portions = stored(encoded_portions(usable), "vector-portions")
    for _ in range(rounds):
        centroids = moved(portions, centroids)

    def assign(batches):
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    rows = stored(map_batches(portions, assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    table = [(i, total, sum(inertia.values()), digest(centroids[i])) for i, total in inertia.items()]
    facts = vectors.sparkSession.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(facts), "cluster").select(original_id("vec_id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding."""
    return clustered(read_embeddings(spark, base_dir))

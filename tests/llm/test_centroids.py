"""Clusters of integer vectors against a plain version."""

import hashlib
import math

import numpy as np

from wattline.llm import centroids as ct


def plain(rows, k, rounds, seed):
    vectors = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    start = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centres = [vectors[i] for i in start]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (apart(v, centres[c]), c))
    for _ in range(rounds):
        groups = {}
        for v in vectors.values():
            groups.setdefault(nearest(v), []).append(v)
        centres = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else centres[c] for c in range(len(centres))]
    found = {i: (nearest(v), apart(v, centres[nearest(v)])) for i, v in vectors.items()}
    return {i: (c, d, sum(e for b, e in found.values() if b == c), sum(e for _, e in found.values()),
                hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, (c, d) in found.items()}


def test_same_clusters_as_the_plain_version(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=64) / 8 + (i % 3) / 10).round(3 if i % 2 else 1).tolist()) for i in range(300)]
    rows += [(300 + i, [0.25] * 64) for i in range(20)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in ct.clustered(frame, rounds=4).collect()}
    assert got == plain(rows, 8, 4, ct.SEED)


def test_dictionaries_lose_nothing():
    rng = np.random.default_rng(3)
    vectors = np.hstack([rng.integers(0, 3, (500, 6)), rng.integers(0, 10 ** 6, (500, 3))])
    blocks = ct.dictionaries(vectors)
    assert (np.hstack([entries[codes] for entries, codes in blocks]) == vectors).all()
    assert max(entries.shape[1] for entries, _ in blocks) > 1


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [0.5] * 64
    rows = [(1, good), (1, good), (2, None), (3, [0.5] * 63), (4, [nan] + good[1:]), (5, [inf] + good[1:]), (6, [None] + good[1:]), (None, [-0.5] * 64), (7, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = ct.clustered(frame).collect()
    assert sorted((r.vec_id or -1, r.distance) for r in got) == [(-1, 0), (1, 0), (1, 0)]
    assert ct.clustered(frame.limit(0)).count() == 0

"""Hard negatives against a brute-force version."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import hard_negatives as hn


@pytest.mark.parametrize("size", [3, 300, 10 ** 6])
@pytest.mark.parametrize("width", [0, 1, 64, 500])
def test_products_are_exact(size, width):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size + 1, (n, width)) for n in (7, 9))
    a[:1], b[:1] = size, -size
    assert (hn.exact_products(a, b) == a @ b.T).all()


def brute(rows):
    usable = {i: (label, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, label, v in rows}
    out = set()
    for a, (label, v) in usable.items():
        if a % 5:
            continue
        order = sorted(((-int(v @ w), i, other == label) for i, (other, w) in usable.items() if i != a))
        for minus, p, _ in [o for o in order if o[2]][:5]:
            fits = [(-s, i) for s, i, same in order if not same and 50 * -minus <= 100 * -s <= 95 * -minus]
            out |= {(a, p, rank + 1, i, -minus, s) for rank, (s, i) in enumerate(fits[:3])}
    return out


def test_same_negatives_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "STRIPE_ROWS", 70)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 20)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(4)), (rng.normal(size=8) / 3).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, rows[i % 7][2]) for i in range(30)]  # ties
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("positives", F.lit("mine"))
    got = [tuple(r) for r in hn.mined(frame, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute(rows)


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.75, 0.0]), (3, None, [0.75, 0.0]), (4, 2, None),
            (5, 2, [0.8, nan]), (None, 2, [0.8, 0.0]), (6, 2, [0.8, None]), (7, 2, [0.7]), (8, 2, []), (9, 2, [float("inf"), 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = [tuple(r) for r in hn.mined(frame, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2, 65536, 192 * 256), (0, 1, 2, 7, 65536, 179 * 256)]
    assert hn.mined(frame.limit(0), F.col("vec_id") == 0).count() == 0
    assert hn.mined(frame.where("label = 2"), F.col("vec_id") == 2).count() == 0

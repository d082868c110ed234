"""The quality classifier on made-up good and bad texts, and on odd rows."""

import random
import zlib
from itertools import combinations

import numpy as np

from wattline.llm import quality_model as qm


def test_held_out_documents_are_told_apart(spark, texts):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(3, 9)))
    rows, labels = [], []
    for i in range(240):
        good = i % 3 > 0
        rows.append((i, (" " if good else " | ").join(word() for _ in range(rng.randrange(30, 90)))))
        labels.append((i, int(good)))
    rows += [(1000, ""), (1001, None), (None, "no id"), (1002, "long " * 50000), (5, rows[5][1])]
    docs = texts(rows).withColumnRenamed("lang", "score")
    marked = spark.createDataFrame(labels + [(3, None), (None, 1), (4, 1)], "doc_id long, quality int")
    machine = qm.train(docs, marked)
    got = qm.scored(docs, machine).select("doc_id", "score", qm.held_out("doc_id").alias("held_out")).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id < 240]
    assert {r.doc_id for r in unseen} == {i for i in range(240) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in unseen) >= 0.95 * len(unseen)
    nothing = qm.train(docs, marked.limit(0))
    assert {round(r.score, 6) for r in qm.scored(docs, nothing).collect()} == {0.5}
    assert qm.scored(docs.limit(0), machine).count() == 0


def test_scores_equal_the_sum_over_all_feature_pairs():
    rng = np.random.default_rng(3)
    machine = qm.FactorisationMachine(0.3, rng.normal(size=40), rng.normal(size=(40, 5)))
    rows = [(rng.choice(40, size=n, replace=False), rng.normal(size=n)) for n in (1, 2, 7, 30)]
    want = [0.3 + sum(machine.weights[i] * x for i, x in zip(*row))
            + sum((machine.factors[i] @ machine.factors[j]) * x * y for (i, x), (j, y) in combinations(list(zip(*row)), 2))
            for row in rows]
    assert np.allclose(machine.logits(*qm.joined(rows))[0], want)

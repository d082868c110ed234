"""Bottom-k sketches against exact sets of shingles."""

import random

import pytest

from wattline.llm import sketches as sk


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_are_close_to_the_exact_values():
    rng = random.Random(2)
    for size, shared in ((50, 25), (3000, 2400), (9000, 500), (4000, 4000)):
        common = [str(rng.random()) for _ in range(shared)]
        a, b = (" ".join(common + [str(rng.random()) for _ in range(size - shared)]) for _ in range(2))
        x, y = shingles(a), shingles(b)
        p, q = sk.sketch(a.encode()), sk.sketch(b.encode())
        assert sk.resemblance(p, q) == pytest.approx(len(x & y) / len(x | y), abs=0.15)
        assert sk.containment(p, q) == pytest.approx(len(x & y) / len(x), abs=0.25)
        assert sk.distinct_shingles(p) == pytest.approx(len(x), rel=0.3)


def test_repeats_leave_the_sketch_whole():
    rng = random.Random(5)
    once = " ".join(str(rng.random()) for _ in range(604)) + " "
    alone, twice = sk.sketch(once.encode()), sk.written(sk.sketch((once * 2).encode()))
    for times in (10, 100):
        many = sk.sketch((once * times).encode())
        assert len(many) == sk.SIZE and sk.written(many) == twice
        assert sk.resemblance(alone, many) > 0.9
        assert sk.distinct_shingles(many) == pytest.approx(604, rel=0.3)
    parts = [sk.np.sort(sk.np.array(rng.sample(range(300), 128), dtype=sk.np.uint64)) for _ in range(90)]
    assert sk.bottom(sk.np.concatenate(parts)).tolist() == sorted(set(sk.np.concatenate(parts).tolist()))[:sk.SIZE]


def test_fingerprints_of_odd_texts(texts):
    docs = texts(["", None, " ", "one", "one", "a b c d e f", "w " * 60000])
    got = [r.f for r in docs.orderBy("doc_id").select(sk.fingerprint("text").alias("f")).collect()]
    assert got[0] == got[1] == got[2] != got[3] == got[4]
    assert sk.resemblance(sk.read(got[0]), sk.read(got[1])) == 1
    assert sk.resemblance(sk.read(got[0]), sk.read(got[3])) == 0
    assert len(sk.read(got[6])) == 1


def test_likeness_column_equals_the_function(texts):
    rng = random.Random(7)
    rows = [" ".join(str(rng.randrange(400)) for _ in range(n)) for n in (0, 3, 300)] + ["same start " + "x y z " * 5]
    rows += [rows[2] + " and more " + rows[1], rows[2]]
    docs = texts(rows).select("doc_id", sk.fingerprint("text").alias("f"))
    pairs = docs.crossJoin(docs.select(docs.f.alias("g"))).select("f", "g", sk.likeness("f", "g").alias("near"))
    for r in pairs.collect():
        assert r.near == pytest.approx(sk.resemblance(sk.read(r.f), sk.read(r.g)))


def test_parts_merge_to_the_sketch_of_the_whole(texts):
    rng = random.Random(4)
    rows = [" ".join(str(rng.randrange(10 ** 6)) for _ in range(60)) for _ in range(90)] + [None]
    docs = texts(rows).withColumn("fingerprint", sk.fingerprint("text"))
    got = {r.part: r for r in sk.merged(docs.repartition(7), "source", 4).collect()}
    for part in ("s0", "s1", "s2"):
        whole = set().union(*(shingles(t or "") for i, t in enumerate(rows) if f"s{i % 3}" == part))
        assert got[part].n_shingles == pytest.approx(len(whole), rel=0.3)
        alone = [sk.sketch((t or "").encode()) for i, t in enumerate(rows) if f"s{i % 3}" == part]
        assert got[part].fingerprint == sk.written(sk.bottom(sk.np.concatenate(alone)))
    assert sk.merged(docs.limit(0), "source").count() == 0

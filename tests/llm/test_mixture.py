"""Mixture weights, budgets and repeated documents."""

import math

import pytest
from pyspark.sql import functions as F

from wattline.llm import mixture as mx


def test_exponents_meet_their_targets():
    shares = [0.7, 0.2, 0.1]
    flat = mx.weights(shares, mx.exponent_for(shares, max_repeats=2.0))
    ratios = [w / s for w, s in zip(flat, shares)]
    assert max(ratios) / min(ratios) == pytest.approx(2.0)
    middle = (mx.entropy(shares) + math.log(3)) / 2
    assert mx.entropy(mx.weights(shares, mx.exponent_for(shares, target_entropy=middle))) == pytest.approx(middle)
    assert mx.exponent_for(shares, max_repeats=100) == 0
    assert mx.exponent_for(shares, target_entropy=0.0) == pytest.approx(1.0)


@pytest.fixture(scope="module")
def sized(spark):
    source = F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "middle")
    return spark.range(6000).select(F.col("id").alias("doc_id"), source.alias("source"), (F.col("id") % 13 + 1).alias("n_words"))


@pytest.mark.parametrize("options", [{}, {"block_words": 500}, {"budget_words": 9000, "block_words": 700}, {"max_repeats": 3.7}])
def test_realised_words_follow_the_weights(sized, options):
    portions = mx.plan_mixture(sized, **options)
    got = mx.mixed(sized, portions)
    words = {r.source: r.n for r in got.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    whole = sum(words.values())
    assert abs(whole - options.get("budget_words", whole)) <= 3 * 13
    for p in portions:
        assert words[p.source] == pytest.approx(p.weight * whole, abs=3 * 13 + 1)
    if "budget_words" not in options:
        assert got.select("doc_id").distinct().count() == 6000
    assert got.groupBy("doc_id", "pass").count().where("count > 1").count() == 0


def test_odd_documents(texts):
    docs = texts([(1, "a b c"), (1, "a b c"), (None, "d"), (4, None), (5, "")]).withColumnRenamed("lang", "weight")
    got = mx.mixed_documents(docs)
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text) for r in got.collect()} == {(1, "a b c"), (None, "d"), (4, None), (5, "")}
    assert got.count() >= 5
    assert mx.mixed_documents(docs.limit(0)).count() == 0
    assert mx.mixed_documents(docs.where("doc_id > 3")).count() == 2


def test_mixture_equals_a_plain_walk_through_the_permutation(sized):
    budget, block_words = 50_000, 500
    groups = {}
    for r in sized.collect():
        groups.setdefault(r.source, {})[r.doc_id] = r.n_words
    totals = {source: sum(group.values()) for source, group in groups.items()}
    shares = [n / sum(totals.values()) for n in totals.values()]
    new = dict(zip(totals, mx.weights(shares, mx.exponent_for(shares, mx.MAX_REPEATS))))
    want = {}
    for source, group in groups.items():
        n_blocks = F.lit(math.ceil(totals[source] / block_words))
        order = sized.where(F.col("source").eqNullSafe(source)).withColumn("n_blocks", n_blocks) \
            .select("doc_id", mx.block_place("n_blocks").alias("block"), mx.place("doc_id").alias("at")).collect()
        passes, rest = divmod(new[source] * budget, totals[source])
        for r in sorted(order, key=lambda r: (r.block, r.at)):
            want[r.doc_id] = int(passes) + (rest > 0)
            rest -= group[r.doc_id]
    got = mx.mixed(sized, mx.plan_mixture(sized, budget_words=budget, block_words=block_words)).groupBy("doc_id").count()
    assert {r.doc_id: r["count"] for r in got.collect()} == {k: v for k, v in want.items() if v}

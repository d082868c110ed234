"""Mixing text sources to target weights.

Each source has a share of all words.  Raising the shares to an exponent between 0 and 1
and normalising them flattens the mixture; the exponent is found by bisection, as the
flattest mixture that repeats no source too often, or the one with a wanted entropy.  The
weights are then realised as permutations of blocks: every source is dealt into blocks of
about equal size, whole passes repeat all its documents, and the last pass takes the
permuted blocks in order until the source's word budget is used up.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.common import free_name, read_documents, stored

#: How often the rarest source may be repeated for one pass over the largest.
MAX_REPEATS = 2.0
#: Words in a block, about.
BLOCK_WORDS = 1 << 20
#: Sources a mixture may have; their totals are handled on the driver.
MAX_SOURCES = 100_000
SEED = 17


@dataclass
class Portion:
    """What a mixture takes of one source: ``passes`` over all of it, then part of another.

    The last pass takes the blocks whose place is below ``cut_block``, and of the block at
    ``cut_block`` the documents whose place is below ``cut_place``.
    """

    source: str | None
    weight: float
    passes: int
    n_blocks: int
    cut_block: int = -(2 ** 63)
    cut_place: int = -(2 ** 63)


PORTION = "source string, weight double, passes int, n_blocks long, cut_block long, cut_place long"


def weights(shares: list[float], exponent: float) -> list[float]:
    """The shares raised to ``exponent`` and normalised; a share of zero stays zero."""
    raised = [s ** exponent if s else 0.0 for s in shares]
    return [r / sum(raised) for r in raised]


def entropy(values: list[float]) -> float:
    """Shannon entropy in nats."""
    return -sum(v * math.log(v) for v in values if v)


def exponent_for(shares: list[float], max_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """The exponent in [0, 1] that meets the target: the smallest that keeps to
    ``max_repeats``, or the one whose weights have ``target_entropy``; the nearest end of
    the range where none does."""

    def too_flat(exponent: float) -> bool:
        new = weights(shares, exponent)
        if target_entropy is not None:
            return entropy(new) > target_entropy
        ratios = [w / s for w, s in zip(new, shares) if s]
        return max(ratios) > max_repeats * min(ratios)

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def place(*columns: str | Column) -> Column:
    """Position of a value in a keyed random permutation."""
    return F.xxhash64(F.lit(SEED), *columns)


def block_place(n_blocks: str) -> Column:
    """Position of the block that a document is dealt to."""
    return place(F.lit("block"), F.pmod(place(F.lit("deal"), "doc_id"), F.col(n_blocks)))


def word_count() -> Column:
    """Words in ``text``; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def plan_mixture(sized: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None,
                 budget_words: int | None = None, block_words: int = BLOCK_WORDS) -> list[Portion]:
    """What to take of each source of ``sized`` (``doc_id``, ``source``, ``n_words``).

    Without ``budget_words`` the budget is the smallest that holds every document once.
    Sources without words are taken once.
    """
    rows = sized.groupBy("source").agg(F.sum("n_words").alias("n")).orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mixture has at most {MAX_SOURCES} sources")
    whole = sum(r.n for r in rows)
    if not whole:
        return [Portion(r.source, 0.0, 1, 1) for r in rows]
    shares = [r.n / whole for r in rows]
    new = weights(shares, exponent_for(shares, max_repeats, target_entropy))
    budget = budget_words or max(r.n / w for r, w in zip(rows, new) if w)
    portions, open_budgets = [], []
    for row, weight in zip(rows, new):
        passes = weight * budget / row.n if row.n else 1.0
        if abs(passes - round(passes)) < 1e-9:
            passes = round(passes)
        portions.append(Portion(row.source, weight, int(passes), -(-row.n // block_words) or 1))
        open_budgets.append(float((passes - int(passes)) * row.n))
    return with_cuts(sized, portions, open_budgets)


def with_cuts(sized: DataFrame, portions: list[Portion], budgets: list[float]) -> list[Portion]:
    """Sets where the last pass over each source ends, from its word budget.

    Only block totals are accumulated over a whole source; single documents are looked at
    in one block of each.
    """
    spark = sized.sparkSession
    plan = spark.createDataFrame([(*astuple(p), b) for p, b in zip(portions, budgets)], PORTION + ", budget double").where("budget > 0")
    dealt = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).select(
        plan["source"], "budget", block_place("n_blocks").alias("block"), place("doc_id").alias("at"), "n_words")
    before = F.sum("n").over(Window.partitionBy("source").orderBy("block")) - F.col("n")
    blocks = dealt.groupBy("source", "budget", "block").agg(F.sum("n_words").alias("n")).withColumn("before", before)
    cut = blocks.where("before < budget").groupBy("source").agg(F.max_by(F.struct("block", "before"), "block").alias("cut"))
    cut = stored(cut.select("source", "cut.*"), "mixture-cuts")
    small = F.broadcast(cut.toDF("cut_source", "cut_block", "before"))
    inside = dealt.join(small, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")))
    docs = inside.groupBy("source", "cut_block", "budget", "before", "at").agg(F.sum("n_words").alias("n"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("source").orderBy("at")) - F.col("n")
    ends = docs.withColumn("reached", reached).where("reached < budget").groupBy("source", "cut_block").agg(F.max("at").alias("last"))
    found = {r.source: r for r in ends.collect()}
    for portion in portions:
        if end := found.get(portion.source):
            portion.cut_block, portion.cut_place = end.cut_block, end.last
    return portions


def mixed(docs: DataFrame, portions: list[Portion], number: str = "pass", weight: str = "weight") -> DataFrame:
    """The rows of ``docs`` as often as the mixture has them, with their pass and source weight.

    The pass counts from 0; it is called ``number``.  Rows keep all other columns; columns
    of these two names are replaced.  Rows with the same id share a place in the permutation, so they are taken
    or left together.  A null source is a source of its own.
    """
    kept = docs.drop(number, weight)
    portion = free_name(docs, "portion")
    plan = docs.sparkSession.createDataFrame([astuple(p) for p in portions], PORTION)
    plan = F.broadcast(plan.select(F.struct("*").alias(portion)))
    block = block_place(f"{portion}.n_blocks")
    again = (block < F.col(f"{portion}.cut_block")) | ((block == F.col(f"{portion}.cut_block")) & (place("doc_id") <= F.col(f"{portion}.cut_place")))
    times = F.col(f"{portion}.passes") + again.cast("int")
    joined = kept.join(plan, kept["source"].eqNullSafe(F.col(f"{portion}.source"))).where(times > 0)
    return joined.select(*kept.columns, F.explode(F.sequence(F.lit(0), times - 1)).alias(number), F.col(f"{portion}.weight").alias(weight))


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``n_words`` of every row, stored."""
    return stored(docs.select("doc_id", "source", word_count().alias("n_words")), "document-sizes")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixture of all documents: each with its source, word count, pass and source weight."""
    sized = sized_documents(read_documents(spark, base_dir))
    return mixed(sized, plan_mixture(sized))


def mixed_documents(docs: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` repeated as the mixture wants; every row is there once at least."""
    portions = plan_mixture(sized_documents(docs), max_repeats)
    return mixed(docs, portions, free_name(docs, "pass"), free_name(docs, "weight")).select(*docs.columns)

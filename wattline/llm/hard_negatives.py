"""Mining of hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of integer vectors and must be exact, yet the fast matrix product
works on 32-bit floats.  So both matrices are taken modulo several primes that are small
enough for each product to be exact in 32 bits, multiplied once for each prime, and the
signed scores are put together again by Chinese remaindering.

Anchors are compared with all rows in blocks.  A task gets one block of anchors and one
stripe of the rows, reads the rows as a stream, and keeps the best few for each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.centroids import whole_steps
from wattline.llm.common import map_batches, stored

#: Steps into which one unit of a component is divided.
SCALE = 256
N_POSITIVES = 5
N_NEGATIVES = 3
#: Score of a negative, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Anchors that a task holds, and rows of a stripe; there are never more than ``MAX_STRIPES``.
ANCHORS_AT_ONCE = 2048
STRIPE_ROWS = 8192
MAX_STRIPES = 1000
ROWS_AT_ONCE = 2048
NOTHING = -(2 ** 62)


def small_primes(below: int):
    """Primes under ``below``, the largest first."""
    for n in range(below - 1, 2, -1):
        if all(n % d for d in range(2, int(n ** 0.5) + 1)):
            yield n


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The integer matrix product of ``a`` and the transpose of ``b``, from 32-bit float products.

    With residues between -p/2 and p/2 a product over d dimensions stays below d * p * p / 4,
    which 32-bit floats hold exactly up to 2^24.
    """
    # No score is larger than the product of the two longest vectors' lengths.
    bound = int(np.sqrt((a.astype(float) ** 2).sum(1).max(initial=0)) * np.sqrt((b.astype(float) ** 2).sum(1).max(initial=0)) * 1.0001) + 2
    if bound >= 1 << 54:
        raise OverflowError("scores do not fit: components are too large")
    scores, modulus = np.zeros((len(a), len(b)), np.int64), 1
    primes = small_primes(int((4 * (1 << 24) / max(a.shape[1], 1)) ** 0.5) if a.shape[1] > 1 else 4096)
    while modulus <= 2 * bound:
        p = next(primes)
        left, right = (((m + p // 2) % p - p // 2).astype(np.float32) for m in (a, b))
        residues = (left @ right.T).astype(np.int64)
        # Adds the multiple of the earlier primes' product that gives this residue too.
        step = (residues - scores) % p * pow(modulus, -1, p) % p
        scores += step * modulus
        modulus *= p
    return np.where(scores > modulus // 2, scores - modulus, scores)


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores of each row with their ids; ``ids`` ascend, and the smaller wins a tie."""
    scores, rows = scores.copy(), np.arange(len(scores))
    found = np.full((len(scores), n), NOTHING), np.zeros((len(scores), n), np.int64)
    for i in range(min(n, scores.shape[1])):
        at = scores.argmax(axis=1)
        found[0][:, i], found[1][:, i] = scores[rows, at], ids[at]
        scores[rows, at] = NOTHING
    return found


def better(one, two, n: int):
    """The ``n`` best of two results of ``best``."""
    scores, ids = np.hstack([one[0], two[0]]), np.hstack([one[1], two[1]])
    order = np.lexsort((ids, -scores), axis=1)[:, :n]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A list column as a matrix; short rows are filled up with zeros, long ones cut."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    if width is None:
        return out
    return np.pad(out, ((0, 0), (0, max(0, width - out.shape[1]))))[:, :width]


def compared(anchors: DataFrame, rows: DataFrame, n_rows: int, n_anchors: int, search, schema: str) -> DataFrame:
    """What ``search`` yields for every block of anchors with every stripe of rows.

    ``search`` gets an Arrow table of anchors and an iterator over Arrow batches of rows.
    """
    n_stripes = min(-(-n_rows // STRIPE_ROWS) or 1, MAX_STRIPES)
    n_blocks = -(-n_anchors // ANCHORS_AT_ONCE) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    names = ["block", "stripe", "role", "id", "label", "steps", "positives"]
    left = anchors.withColumn("block", part(n_blocks)).withColumn("stripe", every(n_stripes)).withColumn("role", F.lit(0))
    right = rows.withColumn("stripe", part(n_stripes)).withColumn("block", every(n_blocks)).withColumn("role", F.lit(1))
    right = right.withColumn("positives", F.lit(None).cast(anchors.schema["positives"].dataType))
    dealt = left.select(names).union(right.select(names)).repartition(max(2, n_stripes * n_blocks), "block", "stripe")

    def run(batches):
        def runs():
            """Batches that belong to one task and have one role."""
            for batch in batches:
                keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
                cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
                for a, b in zip(cuts, np.r_[cuts[1:], batch.num_rows]):
                    yield tuple(keys[:2, a].tolist()), int(keys[2, a]), batch.slice(a, b - a)

        stream = runs()
        following = next(stream, None)
        while following:
            task, held = following[0], []
            while following and following[:2] == (task, 0):
                held.append(following[2])
                following = next(stream, None)

            def rest():
                nonlocal following
                while following and following[0] == task:
                    for at in range(0, following[2].num_rows, ROWS_AT_ONCE):
                        yield following[2].slice(at, ROWS_AT_ONCE)
                    following = next(stream, None)

            if held:
                yield from search(pa.Table.from_batches(held).combine_chunks(), rest())
            else:
                for _ in rest():
                    pass

    return map_batches(dealt.sortWithinPartitions("block", "stripe", "role", "id"), run, schema)


def nearest_positives(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], n: int) -> DataFrame:
    """The ``n`` best other rows of each anchor's label: ``id`` and the array ``positives`` of scores and ids."""

    def search(held, batches):
        ids, labels = (held[c].to_numpy() for c in ("id", "label"))
        steps, found = matrix(held["steps"].combine_chunks()), best(np.zeros((len(held), 0), np.int64), ids, n)
        for batch in batches:
            others, other_labels = (batch[c].to_numpy() for c in ("id", "label"))
            scores = exact_products(steps, matrix(batch["steps"], steps.shape[1]))
            scores[(labels[:, None] != other_labels) | (ids[:, None] == others)] = NOTHING
            found = better(found, best(scores, others, n), n)
        known = found[0] > NOTHING
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, known.sum(1))), pa.array(found[0][known]), pa.array(found[1][known])], ["id", "score", "other"])

    some = compared(anchors.withColumn("positives", F.lit(None).cast("array<long>")), rows, *sizes, search, "id long, score long, other long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))
    top = some.withColumn("place", place).where(F.col("place") <= n)
    return top.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "score", "other"))).alias("positives"))


def mined(vectors: DataFrame, is_anchor: Column, n_positives: int = N_POSITIVES, n_negatives: int = N_NEGATIVES) -> DataFrame:
    """Hard negatives for each pair of an anchor and one of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    these.  The positives of an anchor are the ``n_positives`` other rows of its label with
    the highest scores, its negatives for a positive the ``n_negatives`` best rows of other
    labels that score between ``LEAST_PERCENT`` and ``MOST_PERCENT`` of it.  Ties go to the
    smaller id.  Rows without an id, label or vector, or with a component that is null or
    not finite, take no part.  Of rows that share an id the smallest counts, by label, then
    vector.  Vectors of unequal length are compared over their common part.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; anchors and positives without negatives have no row.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"),
                            whole_steps("embedding", SCALE).alias("steps")).dropna(subset=["id", "label", "steps"])
    rows = stored(usable.groupBy("id").agg(F.min(F.struct("label", "steps", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")
    sizes = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    positives = stored(nearest_positives(anchors, rows, sizes, n_positives), "positives")

    def search(held, batches):
        ids, labels = (held[c].to_numpy() for c in ("id", "label"))
        steps, known = matrix(held["steps"].combine_chunks()), held["positives"].to_pylist()
        goal = np.full((len(held), n_positives), NOTHING)
        for i, row in enumerate(known):
            goal[i, :len(row)] = [p["score"] for p in row]
        found = [best(np.zeros((len(held), 0), np.int64), ids, n_negatives) for _ in range(n_positives)]
        for batch in batches:
            others, other_labels = (batch[c].to_numpy() for c in ("id", "label"))
            scores = exact_products(steps, matrix(batch["steps"], steps.shape[1]))
            scores[labels[:, None] == other_labels] = NOTHING
            for i in range(n_positives):
                top = goal[:, i:i + 1]
                # Whole percents, without products that could overflow for missing positives.
                fits = (scores > NOTHING) & (top > NOTHING)
                hundredfold = np.where(fits, scores, 0) * 100
                top = np.where(top > NOTHING, top, 0)
                fits &= (LEAST_PERCENT * top <= hundredfold) & (hundredfold <= MOST_PERCENT * top)
                found[i] = better(found[i], best(np.where(fits, scores, NOTHING), others, n_negatives), n_negatives)
        out = [(anchor, p["other"], p["score"], int(negative), int(score))
               for r, (anchor, row) in enumerate(zip(ids.tolist(), known)) for i, p in enumerate(row)
               for score, negative in zip(found[i][0][r], found[i][1][r]) if score > NOTHING]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    some = compared(anchors.join(positives, "id"), rows, *sizes, search, ", ".join(f"{n} long" for n in names))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return some.withColumn("rank", rank).where(F.col("rank") <= n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

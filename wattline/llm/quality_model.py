"""Text quality classifier: a factorisation machine over words, structure and length.

A text becomes a sparse vector: its hashed words, a few statistics of its structure and
its length.  The machine scores single features and the interaction of every feature pair
through low-rank factors; the sum-of-squares identity makes that linear in the number of
features.  It is trained on a bounded sample of labelled documents and then scores every
document where it lies.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import free_name, map_batches, read_documents, small_batches, utf8
from wattline.session import ship_package, table_path

#: Hash slots for words; the structure statistics follow them.
WORD_SLOTS = 1 << 15
#: Labelled documents that training may use.
TRAINING_LIMIT = 8000
FACTORS = 8
#: Steps of training, whatever the number of examples, and examples in each.
STEPS = 1500
STEP_ROWS = 64

LETTERS_UPPER = [*range(65, 91)]
#: Byte classes whose share in the text is a feature: capitals, digits, line ends, then single marks.
BYTE_CLASSES = [LETTERS_UPPER, [*range(48, 58)], [10], *([ord(c)] for c in "!?.,;:|#$%&*<>\"'()=_/\\-@[]{}")]
STATISTICS = len(BYTE_CLASSES) + 8


def structure(text: bytes, words: list[bytes], slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Statistics of one text, each scaled to about 0 to 1."""
    n, size = max(len(words), 1), max(len(text), 1)
    bytes_seen = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    shares = [min(1.0, 8 * bytes_seen[c].sum() / size) for c in BYTE_CLASSES]
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = sum(a == b for a, b in zip(words, words[1:])) / n
    return np.array([
        *shares, 1.0, len(counts) / n, counts.max(initial=0) / n, repeated,
        1 - len(set(lines)) / max(len(lines), 1), min(1.0, len(text) / n / 20),
        min(1.0, math.log1p(n) / 10), min(1.0, math.log1p(len(lines)) / 8)], dtype=np.float32)


def features(text: bytes, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; ``n_chars`` is its length as stored beside it."""
    words = text.split()
    slots, counts = np.unique(np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words)) % WORD_SLOTS, return_counts=True)
    weight = np.sqrt(counts, dtype=np.float32)
    weight /= max(float(np.sqrt(counts.sum())), 1.0)
    stats = structure(text, words, slots, counts)
    length = np.float32(min(1.0, math.log1p(max(n_chars or 0, 0)) / 14))
    numbers = np.concatenate([slots, np.arange(WORD_SLOTS, WORD_SLOTS + STATISTICS + 1)]).astype(np.int32)
    return numbers, np.concatenate([weight, stats, [length]]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, one weight and ``FACTORS`` factors for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the sigmoid, and the factor sums, of rows that start at ``starts``."""
        scaled = self.factors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled ** 2).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums

    def probabilities(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        if not rows:
            return np.zeros(0)
        logits, _ = self.logits(*joined(rows))
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))


def joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenated feature numbers and values, and where each row starts."""
    starts = np.cumsum([0] + [len(r[0]) for r in rows[:-1]])
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), starts


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Trains a machine by AdaGrad on the logistic loss with a small penalty.

    Without examples, or with one label only, the machine returns that label's smoothed
    share for every text.
    """
    size = WORD_SLOTS + STATISTICS + 1
    rng = np.random.default_rng(seed)
    positive = float(labels.sum())
    machine = FactorisationMachine(math.log((positive + 1) / (len(labels) - positive + 1)),
                                   np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32))
    if positive in (0.0, float(len(labels))):
        return machine
    machine.factors[:] = rng.normal(0, 0.02, (size, FACTORS))
    seen_w, seen_f = np.full(size, 1e-2, np.float32), np.full((size, FACTORS), 1e-2, np.float32)
    order = np.concatenate([rng.permutation(len(rows)) for _ in range(-(-STEPS * STEP_ROWS // len(rows)))])
    for picked in order[:STEPS * STEP_ROWS].reshape(STEPS, STEP_ROWS):
        numbers, values, starts = joined([rows[i] for i in picked])
        logits, sums = machine.logits(numbers, values, starts)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[picked]) / len(picked)
        row = np.repeat(np.arange(len(picked)), np.diff(np.r_[starts, len(numbers)]))
        pull = (error[row] * values).astype(np.float32)
        touched, slot = np.unique(numbers, return_inverse=True)
        grad_w = np.bincount(slot, pull, len(touched)).astype(np.float32) + 1e-5 * machine.weights[touched]
        each = pull[:, None] * (sums[row] - machine.factors[numbers] * values[:, None])
        grad_f = np.stack([np.bincount(slot, each[:, f], len(touched)) for f in range(FACTORS)], axis=1)
        grad_f = grad_f.astype(np.float32) + 1e-5 * machine.factors[touched]
        seen_w[touched] += grad_w ** 2
        seen_f[touched] += grad_f ** 2
        machine.weights[touched] -= 0.1 * grad_w / np.sqrt(seen_w[touched])
        machine.factors[touched] -= 0.05 * grad_f / np.sqrt(seen_f[touched])
        machine.bias -= 0.1 * float(error.sum())
    return machine


def held_out(doc_id: str | Column) -> Column:
    """True for a third of the ids, which training never sees; false without an id."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_LIMIT) -> FactorisationMachine:
    """Fits a machine on at most ``limit`` labelled documents outside the held-out third.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  The sample is the labelled ids
    with the smallest hashes, so it does not depend on partitions.  Several labels of one
    id count as 1 if any is.  The bound keeps both the join's small side and the features
    that reach the driver small at any corpus size.
    """
    picked = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    sample = docs.select(F.col("doc_id").cast("long"), "text", F.col("n_chars").cast("long")).join(F.broadcast(picked), "doc_id")

    def run(batches):
        for batch in small_batches(batches):
            rows = [features(t, n) for t, n in zip(utf8(batch.column(1)), batch.column(2).to_pylist())]
            packed = [r[0].tobytes() + r[1].tobytes() for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(packed, pa.binary())], ["doc_id", "quality", "row"])

    got = map_batches(sample, run, "doc_id long, quality double, row binary").toArrow().sort_by("doc_id").slice(0, limit)
    rows = [(np.frombuffer(x, np.int32, len(x) // 8), np.frombuffer(x, np.float32, offset=len(x) // 2)) for x in got["row"].to_pylist()]
    return fit(rows, got["quality"].to_numpy())


def scored(docs: DataFrame, machine: FactorisationMachine, name: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1, higher: better) after its columns.

    A null or empty text is scored by its statistics alone.  A column of ``docs`` that
    already has the ``name`` of the score is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(text: pa.Array, n_chars: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in small_batches([pa.RecordBatch.from_arrays([text, n_chars], ["text", "n_chars"])]):
            out.append(machine.probabilities([features(t, n) for t, n in zip(utf8(part.column(0)), part.column(1).to_pylist())]))
        return pa.array(np.concatenate(out))

    return docs.drop(name).withColumn(name, score("text", F.col("n_chars").cast("long")))


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``labels`` table of a folder of tables."""
    return spark.read.parquet(table_path(base_dir, "labels"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and predicted label of every document, by a model trained on the spot."""
    docs = read_documents(spark, base_dir)
    machine = train(docs, read_labels(spark, base_dir))
    return scored(docs.select("doc_id", "text", "n_chars"), machine).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model trained on ``labels`` takes for good text."""
    machine = train(docs, labels)
    name = free_name(docs, "score")
    return scored(docs, machine, name).where(F.col(name) >= 0.5).select(*docs.columns)

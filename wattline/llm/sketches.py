"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the smallest distinct hashes of a text's shingles.  Sketches of two texts
estimate how much they resemble each other and how much of one the other contains; the
largest hash kept tells the number of distinct shingles.  The sketch of several parts is
made from the sketches of the parts alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattline.llm.common import map_batches, small_batches, utf8

SHINGLE_WORDS = 5
#: Hashes that a sketch keeps, and their bits.
SIZE = 128
BITS = 48


def bottom(values: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct values, in order."""
    cut = 4 * size
    while cut < len(values):  # repeats can leave too few distinct values below a cut
        found = np.unique(values[values <= np.partition(values, cut - 1)[cut - 1]])
        if len(found) >= size:
            return found[:size]
        cut *= 8
    return np.unique(values)[:size]


def sketch(text: bytes) -> np.ndarray:
    """Sketch of a UTF-8 text; fewer words than a shingle count as one, no words as none."""
    words = text.split()
    shingles = zip(*(words[i:] for i in range(min(SHINGLE_WORDS, len(words)))))
    return bottom(np.fromiter(map(xxhash.xxh3_64_intdigest, map(b" ".join, shingles)), dtype=np.uint64) >> np.uint64(64 - BITS))


def written(values: np.ndarray) -> str:
    """A sketch as text: its hashes in hexadecimal, with spaces between them."""
    return " ".join([f"{v:012x}" for v in values.tolist()])


def read(text: str | None) -> np.ndarray:
    """The sketch that ``written`` was given; null is an empty one."""
    return np.array([int(v, 16) for v in (text or "").split()], dtype=np.uint64)


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below the sketch size."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) * 2.0 ** BITS / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among those of either text; 1 for two empty ones."""
    union = bottom(np.concatenate([a, b]))
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean()) if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    if not len(a):
        return 1.0
    common = resemblance(a, b) * distinct_shingles(bottom(np.concatenate([a, b])))
    return min(1.0, common / distinct_shingles(a))


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Sketch of each text; equal texts have equal ones, and null counts as empty."""
    parts = small_batches([pa.RecordBatch.from_arrays([text], ["text"])], 2 << 20)
    return pa.array([written(sketch(t)) for part in parts for t in utf8(part.column(0))], pa.string())


def likeness(a: str, b: str) -> Column:
    """``resemblance`` of two fingerprint columns, as a column."""
    one, two = (F.array_remove(F.split(c, " "), "") for c in (a, b))
    union = F.slice(F.array_sort(F.array_union(one, two)), 1, SIZE)
    both = F.size(F.array_intersect(F.array_intersect(one, two), union))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(both / F.size(union))


def merged(prints: DataFrame, part: str | Column, parts_at_once: int = 1024) -> DataFrame:
    """``part``, ``fingerprint`` and ``n_shingles`` of the documents of each part together.

    ``prints`` has a ``fingerprint`` column and what ``part`` needs; a null part is one of
    its own.  Every task first merges what it holds, then groups of tasks are merged, so a
    part with most of the documents is no task's burden.
    """

    def fold(batches):
        held: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[key] = bottom(np.concatenate([held[key], read(text)])) if key in held else read(text)
            if len(held) > 50_000:
                yield rows(held)
                held = {}
        yield rows(held)

    def rows(held):
        return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(map(written, held.values()), pa.string())], ["part", "fingerprint"])

    def join(group: pa.Table) -> pa.Table:
        values = bottom(np.concatenate([read(x) for x in group["fingerprint"].to_pylist()]))
        return pa.table({"part": group["part"][:1], "fingerprint": [written(values)], "n_shingles": [distinct_shingles(values)]})

    column = (F.col(part) if isinstance(part, str) else part).cast("string").alias("part")
    out = map_batches(prints.select(column, "fingerprint"), fold, "part string, fingerprint string")
    for salt in (F.pmod(F.xxhash64("fingerprint"), F.lit(parts_at_once)), F.lit(0)):
        out = out.groupBy("part", salt.alias("salt")).applyInArrow(join, "part string, fingerprint string, n_shingles double")
    return out

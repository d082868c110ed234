"""Near-duplicate detection by SimHash fingerprints.

Each text gets a 64-bit fingerprint; fingerprints that differ in a few bits link their
documents.  Links are found without comparing all pairs.  The 64 bits are cut into
``max_bits + 2`` blocks; two fingerprints within ``max_bits`` agree on at least two blocks,
so every pair of blocks makes one bucket key.  Buckets with too many fingerprints are cut
again by blocks of their other bits.  Inside the buckets a Gray-order hierarchical index
does the search: fingerprints sorted by their rank in the Gray code lie
next to those that share many bits, consecutive ones are folded into nodes that hold the
bits all members agree on, and a pair of nodes is dropped with everything below it as soon
as the differences accumulated on the way down exceed ``max_bits``.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import free_name, known_id, map_batches, original_id, read_documents, small_batches, stored, utf8
from wattline.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints a bucket may hold before it is cut.
BUCKET_LIMIT = 4096
#: A bucket with this few open bits holds at most ``BUCKET_LIMIT`` distinct fingerprints.
LAST_BITS = 12
#: Children of an index node.
FAN_OUT = 8
#: Node pairs examined at once.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, with A-Z in lower case.

    A text with fewer words than a shingle is hashed as one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), dtype=np.uint64)
    octets = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(octets), 1 << 16):
        bits = np.unpackbits(octets[at:at + (1 << 16)], axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *others: str) -> DataFrame:
    """``doc_id``, the signed 64-bit ``code`` and ``others``, whole numbers, of every row; a null text counts as empty."""

    def run(batches):
        for batch in small_batches(batches):
            codes = np.array([fingerprint(x, shingle_words) for x in utf8(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64)), *batch.columns[2:]], ["doc_id", "code", *others])

    schema = ", ".join(f"{name} long" for name in ("doc_id", "code", *others))
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", *others), run, schema)


def block_masks(max_bits: int) -> list[int]:
    """One mask for each pair of the ``max_bits + 2`` bit blocks."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """``mask`` with one of ``max_bits + 1`` blocks of its open bits added; none for ``LAST_BITS`` or fewer.

    Codes of one bucket that differ in at most ``max_bits`` bits agree on one of these blocks.
    """
    free = [bit for bit in range(64) if not mask >> bit & 1]
    if len(free) <= LAST_BITS:
        return []
    return [mask | sum(1 << bit for bit in block.tolist()) for block in np.array_split(free, max_bits + 1)]


def signed(value: int) -> int:
    """The signed 64-bit integer with the bits of ``value``."""
    return value - (1 << 64) if value >> 63 else value


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray-code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(codes: np.ndarray, buckets: np.ndarray) -> list[dict]:
    """The hierarchy over ``codes``, which are sorted by bucket and Gray rank.

    Level 0 holds the codes; a node above holds the bits (``mask``) on which its up to
    ``FAN_OUT`` children agree, their values there (``bits``) and the children's range.
    The last level has one node for each bucket.
    """
    levels = [{"bits": codes, "mask": np.full(len(codes), ~np.uint64(0)), "bucket": buckets}]
    while True:
        below = levels[-1]
        bucket = below["bucket"]
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        if len(first) == len(bucket):
            return levels
        place = np.arange(len(bucket)) - np.repeat(first, np.diff(np.r_[first, len(bucket)]))
        start = np.flatnonzero(place % FAN_OUT == 0)
        all_ones = np.bitwise_and.reduceat(below["bits"], start)
        any_ones = np.bitwise_or.reduceat(below["bits"], start)
        mask = np.bitwise_and.reduceat(below["mask"], start) & ~(all_ones ^ any_ones)
        levels.append({"bits": all_ones & mask, "mask": mask, "bucket": bucket[start],
                       "start": start, "size": np.diff(np.r_[start, len(bucket)])})


def close_pairs(levels: list[dict], max_bits: int):
    """Yields arrays of positions of code pairs that differ in at most ``max_bits`` bits."""
    roots = np.arange(len(levels[-1]["bits"]))
    todo = [(len(levels) - 1, roots, roots, np.zeros(len(roots), dtype=np.uint8), np.zeros(len(roots), dtype=np.uint64))]
    while todo:
        level, a, b, apart, seen = todo.pop()
        if len(a) > PAIRS_AT_ONCE // FAN_OUT ** 2 and level:
            half = len(a) // 2
            todo += [(level, *(x[s] for x in (a, b, apart, seen))) for s in (slice(half), slice(half, None))]
            continue
        if not level:
            yield a[a != b], b[a != b]
            continue
        size_a, size_b = levels[level]["size"][a], levels[level]["size"][b]
        parent = np.repeat(np.arange(len(a)), size_a * size_b)
        nth = np.arange(len(parent)) - np.repeat(np.cumsum(size_a * size_b) - size_a * size_b, size_a * size_b)
        left = levels[level]["start"][a][parent] + nth // size_b[parent]
        right = levels[level]["start"][b][parent] + nth % size_b[parent]
        below = levels[level - 1]
        known = below["mask"][left] & below["mask"][right]
        differ = (below["bits"][left] ^ below["bits"][right]) & known & ~seen[parent]
        total = apart[parent] + np.bitwise_count(differ)
        keep = (left <= right) & (total <= max_bits)
        if keep.any():
            todo.append((level - 1, left[keep], right[keep], total[keep], known[keep]))


def linked_to_first(count: int, pairs) -> np.ndarray:
    """For each of ``count`` items, the smallest item that the pairs connect it with."""
    label = np.arange(count)
    for a, b in pairs:
        while True:
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            open_ = low != high
            if not open_.any():
                break
            np.minimum.at(label, high[open_], low[open_])
            while (label[label] != label).any():
                label = label[label]
    return label


def links_in_buckets(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a``, ``b``) that connect the close codes of every bucket; at most one per row."""

    def run(batches):
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy().view(np.uint64) for i in range(3)])
            held.append(rows)
            if sum(x.shape[1] for x in held) < 1 << 18:
                continue
            rows = np.concatenate(held, axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))  # the last bucket may go on
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield search(rows[:, :cut])
            held = [rows[:, cut:]]
        if held:
            yield search(np.concatenate(held, axis=1))

    def search(rows):
        new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)] if rows.shape[1] else np.zeros(0, bool)
        bucket = np.cumsum(new)
        order = np.lexsort((gray_rank(rows[2]), bucket))
        codes, bucket = rows[2][order], bucket[order]
        first = linked_to_first(len(codes), close_pairs(index_levels(codes, bucket), max_bits)) if len(codes) else bucket
        far = np.flatnonzero(first != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays([pa.array(codes[first[far]].view(np.int64)), pa.array(codes[far].view(np.int64))], ["a", "b"])

    spread = keyed.repartition("part", "key").sortWithinPartitions("part", "key").select("part", "key", "code")
    return map_batches(spread, run, "a long, b long")


def close_links(codes: DataFrame, max_bits: int = MAX_BITS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct ``code`` values whose graph has the components of
    "differ in at most ``max_bits`` bits"; far fewer pairs than the relation itself has.

    A bucket is a mask (``part``) and the bits its codes have there (``key``).  One with more
    than ``bucket_limit`` codes is replaced by finer ones that keep its close pairs together.
    """
    spark, key = codes.sparkSession, F.col("code").bitwiseAND(F.col("part")).alias("key")
    masks = block_masks(max_bits)
    first = F.explode(F.array(*(F.lit(signed(m)).cast("long") for m in masks))).alias("part")
    keyed, links = codes.select("code", first).select("code", "part", key), []
    while True:
        finer = {m: finer_masks(m, max_bits) for m in masks}
        cuts = spark.createDataFrame([(signed(m), signed(f)) for m in masks for f in finer[m]], "part long, finer long")
        full = keyed.groupBy("part", "key").count().where(F.col("count") > bucket_limit)
        crowded = stored(full.join(F.broadcast(cuts), "part", "left_semi").select("part", "key"), "crowded-buckets")
        if crowded.isEmpty():
            return reduce(DataFrame.union, [*links, links_in_buckets(keyed, max_bits)]).distinct()
        links.append(links_in_buckets(keyed.join(crowded, ["part", "key"], "left_anti"), max_bits))
        cut = keyed.join(crowded, ["part", "key"], "left_semi").join(F.broadcast(cuts), "part")
        keyed = stored(cut.select("code", F.col("finer").alias("part")).select("code", "part", key).distinct(), "finer-buckets")
        masks = sorted({f for m in masks for f in finer[m]})


def rooted(codes: DataFrame, max_bits: int) -> DataFrame:
    """``codes``, one row for each ``code``, with the ``root`` that all codes of a component share."""
    codes = stored(codes, "codes")
    roots = connected_components(close_links(codes.select("code"), max_bits))
    return codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``max_bits`` bits; null where no document of the component has an id.  Texts that are
    null, empty or white space share the fingerprint zero.  Repeated rows are returned as
    often as they come; other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    grouped = rooted(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")), max_bits)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "root").select("code", "component_id")
    return prints.join(classes, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, base_dir))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest id.

    Of several texts with that id, or of a class without any id, the one with the smallest
    hash stays, once.
    """
    number, digest = free_name(docs, "number"), free_name(docs, "digest")
    marked = docs.withColumn(number, known_id("doc_id")).withColumn(digest, F.xxhash64("text"))
    prints = stored(fingerprints(marked, shingle_words, digest), "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), known_id("doc_id").alias(number), digest)).alias("first")
    kept = rooted(prints.groupBy("code").agg(first), max_bits).groupBy("root").agg(F.min("first").alias("first"))
    rows = marked.join(kept.select(f"first.{number}", f"first.{digest}"), [number, digest], "left_semi")
    return rows.dropDuplicates([number, digest]).select(*docs.columns)

"""Removal of passages that occur earlier in the corpus.

A passage is a window of ``WINDOW`` words.  Any window holds a whole block of half its
length, counted from the start of its document.  Those non-overlapping blocks are the
reference index; every rolling window of that length, in all documents, probes it.  Blocks
that are met somewhere else are anchors.  Around each anchor the hits are extended: all
passages that hold an anchor are compared over their full length, and those that start
earlier elsewhere are joined to maximal repeats, whose words are removed.

Word hashes are sent in sorted, packed arrays, one for each range of hash values, because a
row for each word of the corpus would be several times as large as the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import known_id, list_array, map_batches, original_id, read_documents, small_batches, utf8

WINDOW = 20
#: Words whose hashes a task works on at once.
WORDS_AT_ONCE = 1 << 21
#: Text bytes for each range of hash values; a range is searched in one task.
BYTES_PER_RANGE = 32 << 20
#: Bits of a hash that the search for anchors compares. A false hit costs one comparison.
ANCHOR_BITS = 48


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def rolling(hashes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive items."""
    out = np.zeros(max(0, len(hashes) - length + 1), dtype=np.uint64)
    for i in range(length if len(out) else 0):
        out = out * np.uint64(factor) + hashes[i:i + len(out)]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(29)


def packed(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers, compressed plane by plane so that small ones take little."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(4, "little") + pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """What ``packed`` was given."""
    n = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], decompressed_size=8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").reshape(n)


def in_portions(rows, size):
    """Lists of consecutive rows whose ``size`` adds up to about ``WORDS_AT_ONCE``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= WORDS_AT_ONCE:
            yield held
            held, total = [], 0
    if held:
        yield held


def range_cuts(hashes: np.ndarray, bits: int, n_ranges: int) -> np.ndarray:
    """Where each of ``n_ranges`` equal ranges of ``bits``-bit values begins and ends in sorted hashes."""
    edges = np.array([(i << bits) // n_ranges for i in range(1, n_ranges)], dtype=np.uint64)
    return np.r_[0, np.searchsorted(hashes, edges), len(hashes)]


def by_documents(ids: np.ndarray, keys: np.ndarray, numbers: np.ndarray, n_parts: int) -> pa.Table:
    """Packed (id, key, number) triples, one row for each part of the ids."""
    part = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(n_parts)
    order = np.lexsort((numbers, ids, part))
    part, columns = part[order], [c[order] for c in (ids, keys, numbers)]
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
    ends = np.r_[first[1:], len(part)]
    packs = [pa.array([packed(c[a:b]) for a, b in zip(first, ends)], pa.binary()) for c in columns]
    return pa.table([pa.array(part[first].astype(np.int32)), *packs], ["part", "ids", "keys", "numbers"])


def listed(triples: DataFrame) -> DataFrame:
    """``id``, ``text_key`` and the list of ``numbers`` from rows of ``by_documents``."""

    def unpack(group: pa.Table) -> pa.Table:
        ids, keys, numbers = (np.concatenate([unpacked(x) for x in group[n].to_pylist()]).view(np.int64) for n in ("ids", "keys", "numbers"))
        order = np.lexsort((keys, ids))
        ids, keys, numbers = ids[order], keys[order], numbers[order]
        first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])])
        lists = list_array(numbers.astype(np.int32), np.diff(np.r_[first, len(ids)]), pa.int32())
        return pa.table([pa.array(ids[first]), pa.array(keys[first]), lists], ["id", "text_key", "numbers"])

    return triples.groupBy("part").applyInArrow(unpack, "id long, text_key long, numbers array<int>")


TRIPLES = "part int, ids binary, keys binary, numbers binary"


def anchors(texts: DataFrame, block: int, n_ranges: int) -> DataFrame:
    """Reference blocks that occur a second time: the ``blocks`` of each document ``id``."""

    def hashed(batches):
        for batch in small_batches(batches):
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                hashes = rolling(word_hashes(text), block, 0x9E3779B97F4A7C15) >> np.uint64(64 - ANCHOR_BITS)
                if len(hashes) > block:
                    yield doc, hashes

    def send(batches):
        for rows in in_portions(hashed(batches), lambda r: len(r[1])):
            probes, times = np.unique(np.concatenate([h for _, h in rows]), return_counts=True)
            probes = np.repeat(probes, np.minimum(times, 2))
            refs = [h[::block] for _, h in rows]
            ref = np.concatenate(refs)
            owner = np.repeat(np.arange(len(rows)), [len(r) for r in refs])
            number = np.concatenate([np.arange(len(r)) for r in refs])
            ids = np.array([r[0] for r in rows])
            order = np.argsort(ref, kind="stable")
            ref, owner, number = ref[order], owner[order], number[order]
            cuts, ref_cuts = (range_cuts(x, ANCHOR_BITS, n_ranges) for x in (probes, ref))
            out = []
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                mine, r = probes[cuts[i]:cuts[i + 1]], slice(ref_cuts[i], ref_cuts[i + 1])
                out.append((i, packed(np.diff(mine, prepend=np.uint64(0))), packed(np.diff(ref[r], prepend=np.uint64(0))),
                            packed(ids[owner[r]]), packed(number[r])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int32()] + [pa.binary()] * 4)],
                                             ["range", "probes", "refs", "ids", "numbers"])

    def search(group: pa.Table) -> pa.Table:
        columns = {n: [unpacked(x) for x in group[n].to_pylist()] for n in group.column_names[1:]}
        probes = np.sort(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in columns["probes"]]))
        twice = np.unique(probes[1:][probes[1:] == probes[:-1]])
        refs = np.concatenate([np.cumsum(x, dtype=np.uint64) for x in columns["refs"]])
        at = np.minimum(np.searchsorted(twice, refs), max(len(twice) - 1, 0))
        hit = twice[at] == refs if len(twice) else np.zeros(len(refs), bool)
        ids, numbers = (np.concatenate(columns[n])[hit].view(np.int64) for n in ("ids", "numbers"))
        return by_documents(ids, np.zeros(len(ids), np.int64), numbers, n_ranges)

    sent = map_batches(texts.select("id", "text"), send, "range int, probes binary, refs binary, ids binary, numbers binary")
    return listed(sent.groupBy("range").applyInArrow(search, TRIPLES)).select("id", F.col("numbers").alias("blocks"))


def repeated_passages(anchored: DataFrame, window: int, n_ranges: int) -> DataFrame:
    """For each ``id`` the passages that start earlier elsewhere: their ``starts`` by ``text_key``.

    ``anchored`` has ``id``, ``text_key``, ``text`` and the numbers of its anchor
    ``blocks``.  Each task settles the repeats among its own documents and compares only
    the first of equal passages with other tasks', so a passage of many documents does not
    gather anywhere.
    """
    block = window // 2
    names = ["one", "two", "ids", "keys", "starts", "settled_ids", "settled_keys", "settled_starts"]

    def candidates(batches):
        for batch in small_batches(batches):
            for doc, key, text, blocks in zip(*(batch.column(i).to_pylist() for i in (0, 1)), utf8(batch.column(2)), batch.column(3).to_pylist()):
                words = word_hashes(text)
                starts = np.arange(max(0, len(words) - window + 1))
                starts = starts[np.isin(-(-starts // block), blocks)]
                one, two = (rolling(words, window, f)[starts] for f in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9))
                yield np.full(len(starts), doc), np.full(len(starts), key), starts, one, two >> np.uint64(32)

    def compared(ids, keys, starts, one, two):
        """The passages sorted by content and place, and which of them repeat an earlier one."""
        order = np.lexsort((starts, ids, two, one))
        ids, keys, starts, one, two = (c[order] for c in (ids, keys, starts, one, two))
        same = np.r_[False, (one[1:] == one[:-1]) & (two[1:] == two[:-1])][:len(one)]
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(one)))) if len(one) else same.astype(int)
        return ids, keys, starts, one, two, same & ((ids != ids[head]) | (starts != starts[head]))

    def send(batches):
        for rows in in_portions(candidates(batches), lambda r: len(r[2])):
            *columns, later = compared(*(np.concatenate(c) for c in zip(*rows)))
            ids, keys, starts, one, two = (c[~later] for c in columns)
            settled = [c[later][np.argsort(columns[0][later], kind="stable")] for c in columns[:3]]
            cuts, settled_cuts = range_cuts(one, 64, n_ranges), np.linspace(0, later.sum(), n_ranges + 1).astype(int)
            out = []
            for i in range(n_ranges):
                own, done = slice(cuts[i], cuts[i + 1]), slice(settled_cuts[i], settled_cuts[i + 1])
                if own.stop > own.start or done.stop > done.start:
                    out.append((i, packed(np.diff(one[own], prepend=np.uint64(0))),
                                *(packed(c[own]) for c in (two, ids, keys, starts)), *(packed(c[done]) for c in settled)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int32()] + [pa.binary()] * 8)], ["range", *names])

    def search(group: pa.Table) -> pa.Table:
        columns = {n: [unpacked(x) for x in group[n].to_pylist()] for n in names}
        columns["one"] = [np.cumsum(x, dtype=np.uint64) for x in columns["one"]]
        one, two, ids, keys, starts, *settled = (np.concatenate(columns[n]) for n in names)
        ids, keys, starts, _, _, later = compared(ids.view(np.int64), keys, starts, one, two)
        found = [np.concatenate([new[later], old.view(np.int64)]) for new, old in zip((ids, keys.view(np.int64), starts.view(np.int64)), settled)]
        return by_documents(*found, n_ranges)

    sent = map_batches(anchored, send, "range int, " + ", ".join(f"{n} binary" for n in names))
    starts = listed(sent.groupBy("range").applyInArrow(search, TRIPLES))
    return starts.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("text_key", "numbers"))).alias("starts"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``.

    A word is removed if it lies in a passage of ``window`` words (an even number) that
    also starts earlier: in a document with a smaller id, or farther up in the same one.
    ``kept`` has the other words, joined by single spaces.  All passages are judged on the
    input.  Null texts have no words; a document without an id comes before all others.
    Rows that repeat an id and its text are one document and lose the same words.  Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # The key tells texts apart that share an id.
    texts = docs.select(known_id("doc_id").alias("id"), F.pmod(F.xxhash64(text), F.lit(1 << 16)).alias("text_key"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = -(-size // BYTES_PER_RANGE) or 1
    hits = anchors(texts, window // 2, n_ranges)
    spread = texts.repartition("id")  # both joins read this one exchange
    found = repeated_passages(spread.join(hits, "id").select("id", "text_key", "text", "blocks"), window, n_ranges)

    def cut(batches):
        for batch in small_batches(batches):
            totals, removed, kept = [], [], []
            for text, starts in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                words = text.split()
                change = np.zeros(len(words) + 1, dtype=np.int32)
                if starts:
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.array(starts) + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                totals.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if starts else words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["id", "n_words", "n_removed", "kept"])

    joined = spread.join(found, "id", "left").select("id", "text", F.element_at("starts", F.col("text_key")).alias("starts"))
    return map_batches(joined, cut, "id long, n_words long, n_removed long, kept string").select(
        original_id("id").alias("doc_id"), "n_words", "n_removed", "kept")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document once repeats are removed."""
    return without_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

"""Removal of byte strings that occur earlier in the corpus, by a Burrows-Wheeler transform.

The transform of a collection of strings holds, sorted by what follows it, the byte before
every suffix.  All suffixes that begin with a string w form an interval; those of the
interval that have the byte c before them lead to the interval of cw.  Starting from
short strings, intervals are extended to the left breadth first, so common prefixes between
neighbouring suffixes come out by increasing length, and each interval is followed only
while it yields a new one.  The intervals of the shortest strings, up to ``SORTED`` bytes, are
read off the sorted suffixes instead.  The expansion stops at the wanted length: neighbours whose
common prefix is still open share at least that much, and every such run of suffixes is one
repeated string.

No transform of the whole corpus is needed.  A window of the wanted length is filed under
the short gram with the smallest hash inside it, which is the same for equal windows.
Consecutive windows with one gram make a piece of text.  Pieces whose gram occurs once are
left out; the others meet by gram in collections of bounded size.  Of equal pieces two enter
the collection, and the rest share the second one's result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import known_id, map_batches, original_id, read_documents, small_batches, stored

LENGTH = 100
#: Window starts that are hashed at once.
SLICE = 1 << 18
#: Bytes of a collection, about; smaller ones stay in the processor's cache.
COLLECTION = 1 << 17
#: Bytes of the pieces that one gram may bring into a collection.
LARGEST_GRAM = 3 << 19
#: Codes of a suffix that are sorted at once; longer strings come from the transform.
SORTED = 7
#: States of a piece: to be compared, known to repeat, or one of too many under its gram.
OPEN, REPEATS, CROWDED = 0, 1, 2
#: Stands for the number of windows of a piece that is one window, filed under its content.
BY_CONTENT = 0
PIECES = "gram long, content long, id long, place long, state byte"


def mixed(values: np.ndarray) -> np.ndarray:
    """The 64-bit values with their bits stirred."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


def signed(value: int) -> int:
    """The signed 64-bit integer with the bits of ``value``."""
    return value - (1 << 64) if value >> 63 else value


def packed_place(key, start, count):
    """A text's key, a start in the text and a number of consecutive starts in one integer that sorts in this order."""
    return (np.int64(key) << 46) | (np.asarray(start, np.int64) << 15) | count


def unpacked_place(place):
    """The three numbers that ``packed_place`` was given."""
    return place >> 46, place >> 15 & 0x7FFFFFFF, place & 0x7FFF


def smallest_grams(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the gram under which each window of ``length`` bytes is filed."""
    gram = 1 << (length.bit_length() - 2)
    hashes, factor, size = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while size < gram:
        hashes = mixed(hashes[:-size] * np.uint64(factor) + hashes[size:])
        factor, size = factor * factor % (1 << 64) | 1, 2 * size
    low = np.uint64((1 << 20) - 1)
    best, width, size = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), length - gram + 1, 1
    while 2 * size <= width:
        best, size = np.minimum(best[:-size], best[size:]), 2 * size
    if size < width:
        best = np.minimum(best[:len(best) - (width - size)], best[width - size:])
    at = (best & low).astype(np.int64)
    return hashes[at], at


def pieces_of(text: bytes, length: int):
    """Yields arrays of gram hash, start and number of windows for the pieces of a text."""
    data = np.frombuffer(text, np.uint8)
    for begin in range(0, len(data) - length + 1, SLICE):
        grams, at = smallest_grams(data[begin:begin + SLICE + length - 1], length)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        yield grams[first].view(np.int64), begin + first, np.diff(np.r_[first, len(at)])


def merged(rows: np.ndarray, crowded_from: int | None = None, open_gram: int | None = None) -> np.ndarray:
    """Sorted columns (gram, content, id, place, state) with the third and later equal pieces set to repeat.

    With ``crowded_from``, pieces that are alone under their gram are dropped, and grams
    with more open pieces than that are marked as crowded, like ``open_gram``.
    """
    order = np.lexsort(rows[3::-1])
    rows = rows[:, order]
    rows = rows[:, np.r_[True, (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)][:rows.shape[1]]]  # a row that came twice
    gram, content, _, _, state = rows
    new_gram = np.r_[True, gram[1:] != gram[:-1]]
    new = new_gram | np.r_[True, content[1:] != content[:-1]]
    first = np.flatnonzero(new)
    state[np.arange(len(new)) - np.repeat(first, np.diff(np.r_[first, len(new)])) >= 2] = REPEATS
    if crowded_from is None:
        return rows
    group = np.cumsum(new_gram) - 1
    n_open = np.bincount(group, state == OPEN)
    state[(state == OPEN) & ((n_open[group] > crowded_from) | (gram == open_gram))] = CROWDED
    return rows[:, (np.bincount(group)[group] > 1) | (gram == open_gram)]


def as_batch(rows: np.ndarray) -> pa.RecordBatch:
    """Columns of pieces as an Arrow batch."""
    return pa.RecordBatch.from_arrays([*(pa.array(c) for c in rows[:4]), pa.array(rows[4].astype(np.int8))], ["gram", "content", "id", "place", "state"])


def text_pieces(texts: DataFrame, length: int) -> DataFrame:
    """The pieces of all texts, with equal ones merged within each batch."""

    def run(batches):
        for batch in small_batches(batches, 4 << 20):
            found = []
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                for grams, starts, counts in pieces_of(text, length):
                    ends = (starts + counts + length - 1).tolist()
                    content = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends)), np.uint64, len(ends))
                    found.append(np.stack([grams, content.view(np.int64), np.full(len(grams), doc), packed_place(key, starts, counts), np.zeros_like(grams)]))
            if found:
                rows = merged(np.concatenate(found, axis=1))
                settled = rows[4] == REPEATS  # these need no meeting place, so they are spread
                rows[0, settled] = mixed((rows[2, settled] * 31 + rows[3, settled]).view(np.uint64)).view(np.int64)
                yield as_batch(rows)

    return map_batches(texts.select("id", "text_key", "text"), run, PIECES)


def met(pieces: DataFrame, length: int) -> DataFrame:
    """Pieces that share their gram with another one, and whether they are open, repeat or crowded."""
    limit = LARGEST_GRAM // (2 * length)

    def run(batches):
        held, size, open_gram = [], 0, None
        for batch in batches:
            held.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns]))
            size += batch.num_rows
            if size < max(1 << 17, 2 * limit):
                continue
            rows = np.concatenate(held, axis=1)
            cut = np.flatnonzero(rows[0] != rows[0, -1])
            if len(cut):
                yield settle(rows[:, :cut[-1] + 1], open_gram)
                held, open_gram = [rows[:, cut[-1] + 1:]], None if rows[0, 0] != rows[0, -1] else open_gram
            else:
                open_gram = int(rows[0, 0])
                yield settle(rows, open_gram)
                held = []
            size = sum(r.shape[1] for r in held)
        if size:
            yield settle(np.concatenate(held, axis=1), open_gram)

    def settle(rows, open_gram):
        known = rows[4] == REPEATS
        fresh = rows[:, ~known]
        return as_batch(np.concatenate([rows[:, known], merged(fresh, limit, open_gram) if fresh.size else fresh], axis=1))

    return map_batches(pieces.repartition("gram").sortWithinPartitions("gram", "content"), run, PIECES)


def with_data(found: DataFrame, spread: DataFrame, length: int) -> DataFrame:
    """``gram``, ``id``, ``place`` and the bytes (``data``) of pieces, cut from their texts.

    Each window of a crowded piece becomes a piece of its own, filed under its whole content.
    """

    def run(batches):
        for batch in small_batches(batches):
            out = []
            for doc, key, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                for piece in wanted:
                    own, start, count = unpacked_place(piece["place"])
                    if own == key and piece["state"] == CROWDED:
                        windows = [text[i:i + length] for i in range(start, start + count)]
                        out += [(signed(xxhash.xxh3_64_intdigest(w)), doc, int(packed_place(key, start + i, BY_CONTENT)), w) for i, w in enumerate(windows)]
                    elif own == key:
                        out.append((piece["gram"], doc, piece["place"], text[start:start + count + length - 1]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                 ["gram", "id", "place", "data"])

    lists = found.groupBy("id").agg(F.collect_list(F.struct("gram", "place", "state")).alias("wanted"))
    return map_batches(spread.join(lists, "id").select("id", "text_key", "text", "wanted"), run, "gram long, id long, place long, data binary")


def suffix_order(codes: np.ndarray, left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every suffix, sorted by more than ``length`` codes; a string ends at code 0.

    ``left`` is how many codes each suffix has before its end.  Sorted prefixes double in
    length, and only suffixes that are still tied are sorted again.  Also returns where a new
    prefix of ``SORTED`` codes begins in this order, and these prefixes with 9 bits a code.
    """
    n = len(codes)
    one = np.concatenate([codes, np.zeros(SORTED, codes.dtype)]).astype(np.uint64)
    two = one[:-1] << np.uint64(9) | one[1:]
    keys = (two[:n] << np.uint64(18) | two[2:n + 2]) << np.uint64(27) | two[4:n + 4] << np.uint64(9) | one[6:n + 6]
    short = np.flatnonzero(left < SORTED - 1)
    beyond = (9 * (SORTED - 1 - left[short])).astype(np.uint64)  # bits of the next string
    keys[short] = keys[short] >> beyond << beyond
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    first = starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    prefixes = keys[starts]
    size = np.diff(np.r_[first, n])
    rank = np.empty(n, np.int32)
    rank[order] = np.repeat(first, size)
    known, bits = SORTED, np.uint64(21)
    tied = np.flatnonzero(np.repeat((size > 1) & (left[order[first]] >= known), size))
    while len(tied) and known <= length:
        suffix = order[tied]
        keys = rank[suffix].astype(np.uint64)
        keys <<= bits
        keys |= rank[suffix + known].astype(np.uint64)
        keys <<= bits
        keys |= suffix.astype(np.uint64)
        keys.sort()
        suffix = (keys & np.uint64((1 << 21) - 1)).astype(np.int32)
        keys >>= bits
        order[tied] = suffix
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        size = np.diff(np.r_[first, len(tied)])
        rank[suffix] = np.repeat(tied[first], size)
        known *= 2
        tied = tied[np.repeat((size > 1) & (left[suffix[first]] >= known), size)]
    return order, starts, prefixes


def repeated_suffixes(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the joined strings whose next ``length`` bytes occur more than once, and their class.

    Positions count one place between strings.
    """
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    codes = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int16) + 1
    codes[ends] = 0
    n = len(codes)
    if n >= 1 << 21:
        raise ValueError("a collection holds two million bytes at most")
    left = (np.repeat(ends, np.diff(np.r_[-1, ends])) - np.arange(n)).astype(np.int32)
    order, starts, prefixes = suffix_order(codes, left, length)
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    transform, to_left = codes[order - 1], place[order - 1]
    by_left = np.empty(n, np.int32)
    by_left[to_left] = np.arange(n, dtype=np.int32)
    same = transform[by_left[1:]] == transform[by_left[:-1]]
    # The nearest places with the same byte before their suffix.
    following, preceding = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    following[by_left[:-1][same]], preceding[by_left[1:][same]] = by_left[1:][same], by_left[:-1][same]
    following[transform == 0], preceding[transform == 0] = -1, n  # a string's start has no byte before it
    together = np.ones(n + 1, bool)  # with the suffix before, as far as they were compared
    together[starts] = together[n] = False
    # Of the sorted prefixes, those that part from the next one at their last code are new.
    new = (left[order[starts]] >= SORTED) & np.r_[prefixes[1:] >> np.uint64(9) == prefixes[:-1] >> np.uint64(9), False]
    low, high = starts[new].astype(np.int32), (np.r_[starts[1:], n][new] - 1).astype(np.int32)
    for _ in range(SORTED, length):
        width = high - low + 1
        inside = np.arange(width.sum(), dtype=np.int32) + np.repeat((low - np.cumsum(width) + width).astype(np.int32), width)
        lows = np.sort(to_left[inside[preceding[inside] < np.repeat(low, width)]])
        highs = np.sort(to_left[inside[following[inside] > np.repeat(high, width)]])
        new = together[highs + 1]
        together[highs[new] + 1] = False
        low, high = lows[new], highs[new]
    whole = left[order] >= length
    joined = together[:n] & whole & np.r_[False, whole[:-1]]
    member = joined | np.r_[joined[1:], False]
    return order[member], np.cumsum(~joined)[member]


def repeats_in(strings: DataFrame, length: int) -> DataFrame:
    """``id`` and ``place`` of the runs of windows that start earlier elsewhere."""

    def compare(rows):
        docs, places, data = (np.concatenate([r[i] for r in rows]) for i in range(3))
        if not len(docs):
            return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(places)], ["id", "place"])
        at, group = repeated_suffixes(data.tolist(), length)
        begin = np.cumsum([0] + [len(d) + 1 for d in data])
        owner = np.searchsorted(begin, at, side="right") - 1
        key, start, _ = unpacked_place(places[owner])
        doc, place = docs[owner], packed_place(0, start + at - begin[owner], 1) | key << 46
        order = np.lexsort((place, doc, group))
        group, doc, place = group[order], doc[order], place[order]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
        head = np.repeat(first, np.diff(np.r_[first, len(group)]))
        later = (doc != doc[head]) | (place != place[head])
        order = np.lexsort((place[later], doc[later]))
        doc, place = doc[later][order], place[later][order]
        first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] - place[:-1] != 1 << 15)][:len(doc)])
        return pa.RecordBatch.from_arrays([pa.array(doc[first]), pa.array(place[first] - 1 + np.diff(np.r_[first, len(doc)]))], ["id", "place"])

    def run(batches):
        held, size, last, rank = [], 0, None, 0
        for batch in small_batches(batches, COLLECTION // 4):
            gram, doc, place = (batch.column(i).to_numpy() for i in range(3))
            data = np.array(batch.column(3).to_pylist() + [None], dtype=object)[:-1]
            new = np.r_[gram[0] != last, gram[1:] != gram[:-1]]
            first = np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))
            ranks = np.arange(len(gram)) - first + np.where(np.cumsum(new) > 0, 0, rank)
            last, rank = gram[-1], ranks[-1] + 1
            # Windows filed under their content are equal: the third and later repeat like the second, a lone one doesn't.
            by_content = unpacked_place(place)[2] == BY_CONTENT
            known = by_content & (ranks >= 2)
            if known.any():
                yield pa.RecordBatch.from_arrays([pa.array(doc[known]), pa.array(place[known] + 1)], ["id", "place"])
            known |= by_content & new & np.r_[new[1:], False]
            cuts = np.flatnonzero(new)
            if size + batch.nbytes > COLLECTION and len(cuts):
                early = np.arange(len(gram)) < cuts[-1]
                yield compare(held + [tuple(c[early & ~known] for c in (doc, place, data))])
                held, size = [], 0
                doc, place, data, known = (c[cuts[-1]:] for c in (doc, place, data, known))
            held.append((doc[~known], place[~known], data[~known]))
            size += sum(map(len, held[-1][2]))
        if held:
            yield compare(held)

    return map_batches(strings.repartition("gram").sortWithinPartitions("gram", "id", "place"), run, "id long, place long")


def without_byte_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    A byte of the UTF-8 text is removed if it lies in a string of ``length`` bytes (8 to
    10,000) that also starts earlier: in a document with a smaller id, or farther up in the
    same one.  ``n_spans`` counts the maximal runs of removed bytes; ``kept`` joins the
    other bytes, which may cut characters.  All strings are judged on the input.  Null texts
    are empty; a document without an id comes before all others.  Rows that repeat an id and
    its text are one document and lose the same bytes.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    # The key tells texts apart that share an id.
    texts = docs.select(known_id("doc_id").alias("id"), F.pmod(F.xxhash64(text), F.lit(1 << 16)).alias("text_key"), text.alias("text"))
    spread = texts.repartition("id")  # all joins with texts read this exchange
    found = stored(met(text_pieces(texts, length), length).drop("content"), "pieces")
    compared = repeats_in(with_data(found.where(F.col("state") != REPEATS), spread, length), length)
    repeats = compared.union(found.where(F.col("state") == REPEATS).select("id", "place"))

    def cut(batches):
        for batch in small_batches(batches):
            out = []
            for key, text, places in zip(*(c.to_pylist() for c in batch.columns[1:])):
                own, start, count = unpacked_place(np.sort(np.array(places or [], np.int64)))
                start, count = start[own == key], count[own == key]
                end = np.maximum.accumulate(start + count + length - 1)
                first = np.flatnonzero(np.r_[True, start[1:] > end[:-1]][:len(start)])
                spans = list(zip(start[first].tolist(), end[np.r_[first[1:], len(end)] - 1].tolist())) if len(start) else []
                kept = b"".join(text[a:b] for a, b in zip([0] + [b for _, b in spans], [a for a, _ in spans] + [len(text)]))
                out.append((len(text), len(text) - len(kept), len(spans), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    places = repeats.groupBy("id").agg(F.collect_list("place").alias("places"))
    joined = spread.join(places, "id", "left").select("id", "text_key", "text", "places")
    return map_batches(joined, cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").select(
        original_id("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def unrepeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte counts and a digest of what is left of every document once repeats are removed."""
    return without_byte_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

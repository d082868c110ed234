"""Token ids of a corpus in compressed files.

The ids of consecutive documents form segments, and a segment is cut into blocks.  Three
predictions of the next id are mixed: how frequent each id is in the segment (order 0), the
id that last followed the previous one (order 1) and the one that last followed the previous
two (order 2), weighted by how well each has done in the block so far.  The mixture drives a
range coder.  A block needs only the segment's frequencies to be read: it starts with fresh
contexts and weights and has its own checksum.  All blocks of a segment are coded side by
side, one id of each at a time.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.common import known_id, map_batches, original_id, read_documents, small_batches, utf8
from wattline.session import work_dir

END_ID = 1
#: Ids in a block, and blocks in a segment, about.
BLOCK_IDS = 1024
SEGMENT_BLOCKS = 2048
#: Bits of the hash that picks a place for a context, where an order remembers an id.
SLOT_BITS = 8
#: Shares of a mixture and frequencies of ids are whole numbers that add up to these powers of two.
SHARE_BITS, FREQUENCY_BITS = 10, 18
#: Weight of an id that its context never saw, saw last, and saw last twice or more in a row.
FIRST_WEIGHTS = (0, 200, 500, 800)
#: The range coder writes 32 bits when its interval is shorter than this.
LEAST, WORD = np.uint64(1 << 32), np.uint64(32)
#: Pieces of text whose ids are remembered.
REMEMBERED = 250_000
#: True for the bytes that separate words.
IS_GAP = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: 1 for ASCII letters, 2 for signs that the tokenizer always parts from them, 0 for other bytes.
KIND = np.array([1 if chr(i).isalpha() and i < 128 else 2 * (i in b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~") for i in range(256)], np.uint8)
#: Stands for the end of a document among its pieces; no UTF-8 text holds this byte.
END = b"\xff"
#: Letters that have one code point each, in both cases.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įĲ-ž]+").fullmatch
#: The character that stands for each byte in a byte-level vocabulary, where it is not that of Latin-1.
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class Frequencies:
    """How often each id comes in a segment, scaled; ids that do not come have no share."""

    def __init__(self, own: np.ndarray):
        self.own = own.astype(np.int32)
        self.below = np.cumsum(self.own, dtype=np.int32) - self.own
        self.owner = np.repeat(np.arange(len(own), dtype=np.uint16), own)

    @staticmethod
    def of(ids: np.ndarray) -> Frequencies:
        """The frequencies of ``ids``; each id that comes has a share of at least one."""
        counts = np.bincount(ids)
        free = (1 << FREQUENCY_BITS) - np.count_nonzero(counts)
        own = (counts > 0) + counts * free // len(ids)
        own[np.argmax(counts)] += (1 << FREQUENCY_BITS) - own.sum()
        return Frequencies(own)

    def packed(self) -> bytes:
        """The frequencies as bytes, in a multiple of four."""
        found = zlib.compress(self.own.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())
        return found + bytes(-len(found) % 4)

    @staticmethod
    def unpacked(data: bytes) -> Frequencies:
        """The frequencies that ``packed`` wrote."""
        planes = np.frombuffer(zlib.decompressobj().decompress(data), np.uint8).reshape(4, -1)
        return Frequencies(np.ascontiguousarray(planes.T).view("<u4").reshape(-1))


class Predictor:
    """Mixed predictions of the next id for several blocks at once."""

    def __init__(self, n: int, frequencies: Frequencies):
        self.frequencies = frequencies
        self.first = np.arange(2 * n).reshape(2, n) << SLOT_BITS
        self.first_weight = np.arange(2 * n).reshape(2, n) * len(FIRST_WEIGHTS)
        #: The id that each context expects, and above its 16 bits how often it came in a row, up to 3.
        self.expected = np.zeros(2 * n << SLOT_BITS, dtype=np.int32)
        self.weights = np.tile(np.array(FIRST_WEIGHTS, dtype=np.int32) << 5, 2 * n)
        self.hashed = np.zeros((2, n), dtype=np.uint32)
        self.before = np.zeros(n, dtype=np.uint32)

    def predict(self) -> None:
        """Sets the ids that orders 1 and 2 expect and the shares of all orders."""
        self.at = self.first + (self.hashed >> np.uint32(32 - SLOT_BITS))
        found = self.expected.take(self.at)
        self.guess, self.run = found & 0xFFFF, found >> 16
        self.weight_at = self.first_weight + self.run
        self.weight = self.weights.take(self.weight_at)
        share = self.weight >> 5
        rest = (1 << SHARE_BITS) - share[1]
        share[0] = share[0] * rest >> SHARE_BITS
        self.rest = rest - share[0]
        self.share = share << FREQUENCY_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of each of ``ids`` starts in the mixture, and how long it is."""
        self.hit = self.guess == ids
        below, own = self.share * (self.guess < ids), self.share * self.hit
        return (self.frequencies.below.take(ids) * self.rest + below[0] + below[1],
                self.frequencies.own.take(ids) * self.rest + own[0] + own[1])

    def id_at(self, place: np.ndarray) -> np.ndarray:
        """The ids whose shares hold ``place``."""
        # Without what orders 1 and 2 add at the start of an id's share, frequencies alone tell the id.
        start = self.frequencies.below.take(self.guess, mode="clip") * self.rest
        second = start[1] + self.share[0] * (self.guess[0] < self.guess[1])
        place = np.maximum(np.minimum(place, second), place - self.share[1])
        place = np.maximum(np.minimum(place, start[0]), place - self.share[0])
        return self.frequencies.owner.take((place / self.rest).astype(np.int64), mode="clip").astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        """Shifts weight to the orders that expected ``ids``, remembers them and moves on."""
        self.weights[self.weight_at] = self.weight + ((self.hit * np.int32(32700) - self.weight) >> 4)
        self.expected[self.at] = ids + ((np.minimum(self.run * self.hit, 2) + 1) << 16)
        last = ids.astype(np.uint32) + np.uint32(1)
        np.multiply(last, np.uint32(0x9E3779B1), out=self.hashed[0])
        np.multiply(self.hashed[0] + self.before, np.uint32(0x85EBCA6B), out=self.hashed[1])
        self.before = last


def narrowed(size: np.ndarray, below: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the coder's interval moves up for an id, and its new size."""
    unit = size >> np.uint64(SHARE_BITS + FREQUENCY_BITS)
    return unit * below.astype(np.uint64), unit * own.astype(np.uint64)


def shifted(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Blocks whose interval is short: it is cut where its upper 32 bits would change, and they leave it."""
    open_ = np.flatnonzero(size < LEAST)
    start = low[open_]
    size[open_] = np.minimum(size[open_], (~start & (LEAST - np.uint64(1))) + np.uint64(1)) << WORD
    low[open_] = start << WORD
    return open_


def compressed(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """A segment's frequencies and all its blocks, one after the other, and the number of bytes of each.

    Ids have 16 bits; a larger one is refused.
    """
    if len(ids) and ids.max() >= 1 << 16:
        raise ValueError(f"token id {ids.max()} is too large for a token file")
    n = -(-len(ids) // BLOCK_IDS)
    table = np.full(n * BLOCK_IDS, ids[-1], dtype=np.int32)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(n, BLOCK_IDS).T)
    frequencies = Frequencies.of(ids)
    model = Predictor(n, frequencies)
    low, size = np.zeros(n, np.uint64), np.full(n, ~np.uint64(0))
    owners, words = [], []
    for now in table[:len(ids)]:
        model.predict()
        up, size = narrowed(size, *model.interval(now))
        low += up
        before = low.copy()
        open_ = shifted(low, size)
        owners.append(open_)
        words.append((before[open_] >> WORD).astype("<u4"))
        model.learn(now)
    owners += [np.arange(n)] * 2
    words += [(low >> WORD).astype("<u4"), low.astype("<u4")]
    owner, word, head = np.concatenate(owners).astype(np.uint32), np.concatenate(words), frequencies.packed()
    return head + word[np.argsort(owner, kind="stable")].tobytes(), [len(head), *(4 * np.bincount(owner, minlength=n)).tolist()]


def expanded(payload: bytes, sizes: list[int], n_ids: int) -> np.ndarray:
    """The ids that ``compressed`` was given."""
    n = len(sizes) - 1
    words = np.frombuffer(payload, "<u4").astype(np.uint64)
    at = np.cumsum(sizes[:-1]) // 4
    code = words[at] << WORD | words[at + 1]
    at += 2
    table = np.empty((BLOCK_IDS, n), dtype=np.uint32)
    model = Predictor(n, Frequencies.unpacked(payload[:sizes[0]]))
    low, size = np.zeros(n, np.uint64), np.full(n, ~np.uint64(0))
    for step in range(min(BLOCK_IDS, n_ids)):
        model.predict()
        now = model.id_at(((code - low) // (size >> np.uint64(SHARE_BITS + FREQUENCY_BITS))).astype(np.int32))
        up, size = narrowed(size, *model.interval(now))
        low += up
        open_ = shifted(low, size)
        code[open_] = code[open_] << WORD | words.take(at[open_], mode="clip")
        at[open_] += 1
        model.learn(now)
        table[step] = now
    return table.T.reshape(-1)[:n_ids]


def checksums(ids: np.ndarray) -> list[int]:
    """CRC-32 of each block of a segment."""
    return [zlib.crc32(ids[i:i + BLOCK_IDS].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK_IDS)]


class WordTokens(dict):
    """Packed ids of pieces of text, from the ``tokenizers`` library; emptied when it is full.

    The tokenizer drops white space, and it never looks across it or from a letter to most
    other signs.  So texts are cut there, and each piece is encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__({END: np.uint32(END_ID).tobytes()})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        if LETTERS(text):
            # The tokenizer would only lower-case them, so the model can take them at once.
            signs = text.lower()
            signs = signs if signs.isascii() else signs.encode().decode("latin-1").translate(BYTE_SIGNS)
            ids = [token.id for token in self.model.tokenize(signs)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(piece) <= 32:
            if len(self) >= REMEMBERED:
                self.clear()
                self[END] = np.uint32(END_ID).tobytes()
            self[piece] = packed
        return packed

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, each with the end id, and how many each has."""
        whole = b"".join(text + b" " + END + b" " for text in texts)
        if b"<|" not in whole:  # special tokens such as <|endoftext|> are found before letters are lower-cased
            whole = whole.lower()
        signs = np.frombuffer(whole, np.uint8)
        gap = IS_GAP.take(signs)
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        signs = signs[~gap]
        kind = KIND.take(signs)
        ends = np.ones(len(signs) + 1, dtype=bool)
        np.equal(kind[1:] * kind[:-1], 2, out=ends[1:-1])
        ends[np.cumsum(edges[1::2] - edges[::2])] = True
        ends = np.flatnonzero(ends)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(signs)])
        found = pieces.dictionary_encode()
        packed = list(map(self.__getitem__, found.dictionary.to_pylist()))
        size = np.fromiter(map(len, packed), np.int32, len(packed)) // 4
        which = found.indices.to_numpy()
        sizes = size.take(which)
        upto = np.cumsum(sizes, dtype=np.int32)
        from_ = np.repeat((np.cumsum(size, dtype=np.int32) - size).take(which) - upto + sizes, sizes)
        from_ += np.arange(len(from_), dtype=np.int32)
        last = upto[which == found.dictionary.index(pa.scalar(END, pa.large_binary())).as_py()]
        return np.frombuffer(b"".join(packed), np.uint32).take(from_), np.diff(last, prepend=0)


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The tokenizer of a file's content; workers keep it between tasks."""
    return WordTokens(tokenizer_json)


SEGMENT = ("part int, start long, doc_ids array<long>, n_tokens array<int>, n_ids long, "
           "sizes array<int>, checksums array<long>, payload binary")


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Writes the ids of all texts, in ascending order of ``doc_id``, as files under ``path``.

    Each document ends with ``END_ID``; a null text has no other id.  Documents without an
    id come first, rows that share one in the order of their texts.  The files are Parquet
    with one row for each segment.
    """

    def segments(batches):
        part, start, limit = TaskContext.get().partitionId(), 0, BLOCK_IDS * SEGMENT_BLOCKS
        tokens = word_tokens(tokenizer_json)
        names, sizes, ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        for batch in small_batches(batches, 6 << 20):
            new_ids, new_sizes = tokens.encode(utf8(batch.column(1)))
            names, sizes, ids = np.r_[names, batch.column(0).to_numpy()], np.r_[sizes, new_sizes], np.r_[ids, new_ids]
            while len(ids) >= limit:
                upto = np.cumsum(sizes)
                n = int(np.searchsorted(upto, limit)) + 1
                yield segment(part, start, names[:n], sizes[:n], ids[:upto[n - 1]])
                start, names, sizes, ids = start + int(upto[n - 1]), names[n:], sizes[n:], ids[upto[n - 1]:]
        if len(ids):
            yield segment(part, start, names, sizes, ids)

    def segment(part, start, names, n_tokens, ids):
        payload, sizes = compressed(ids)
        row = {"part": part, "start": start, "doc_ids": names, "n_tokens": n_tokens,
               "n_ids": len(ids), "sizes": sizes, "checksums": checksums(ids), "payload": payload}
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], list(row))

    ordered = docs.select(known_id("doc_id").alias("id"), "text").repartitionByRange("id").sortWithinPartitions("id", "text")
    map_batches(ordered, segments, SEGMENT).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` from written files.

    A block that does not match its checksum ends the read with an error.
    """
    files = spark.read.schema(SEGMENT).parquet(path)

    def unpack(batches):
        for whole in batches:
            for row in whole.to_pylist():
                ids = expanded(row["payload"], row["sizes"], row["n_ids"])
                if checksums(ids) != row["checksums"]:
                    raise ValueError(f"damaged block in part {row['part']}, ids from {row['start']}")
                lengths = np.array(row["n_tokens"])
                starts = row["start"] + np.cumsum(lengths) - lengths
                for a in range(0, len(lengths), 2000):
                    some = slice(a, a + 2000)
                    first = starts[some][0] - row["start"]
                    flat = ids[first:first + lengths[some].sum()].astype(np.int32)
                    offsets = pa.array(np.r_[0, np.cumsum(lengths[some])].astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(lengths[some]), row["part"], np.int32)), pa.array(row["doc_ids"][some], pa.int64()),
                         pa.array(starts[some]), pa.ListArray.from_arrays(offsets, pa.array(flat))], ["part", "id", "start", "ids"])

    # One row for each written partition, so this running total is short at any size.
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    docs = map_batches(files, unpack, "part int, id long, start long, ids array<int>")
    return docs.join(F.broadcast(offsets), "part").select(
        original_id("id").alias("doc_id"), (F.col("start") + F.col("offset")).alias("start"), "ids")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the token ids of all documents, reads them back and reports on each document."""
    path = work_dir(spark, "token-files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        write_tokens(read_documents(spark, base_dir), file.read(), path)

    @F.arrow_udf("long")
    def crc(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in ids], pa.int64())

    return read_tokens(spark, path).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), crc("ids").alias("ids_crc32"))

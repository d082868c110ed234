"""Byte-pair encoding and decoding as streams.

The encoder is a transducer with a bounded lookahead: from the merge list alone it follows
how far to the left text that is still to come can change the merges, and a token that ends
farther than that before the end of what has been read is final and is emitted.  So it
holds a window of fixed size, however long a word or a text is.  The decoder carries at
most the bytes of one unfinished character from token to token.

Vocabularies are the JSON files of byte-level BPE tokenizers; results are those of the
``tokenizers`` library without added special tokens.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import list_array, map_batches, read_documents, small_batches
from wattline.session import ship_package

#: How byte-level tokenizers cut text into pieces; merges never cross a cut.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Characters of a text that are cut into pieces at once.
SEGMENT = 1 << 16
#: Short pieces whose tokens are remembered.
REMEMBERED = 150_000
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """One vocabulary with its merges."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        spelled = lambda token: bytes(letters[c] for c in token)
        ids = {spelled(token): number for token, number in spec["model"]["vocab"].items()}
        merges = [tuple(map(spelled, m if isinstance(m, list) else m.split(" "))) for m in spec["model"]["merges"]]
        if len({a + b for a, b in merges}) < len(merges):
            raise ValueError("a token is made by more than one merge")
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.ranks = {(ids[a], ids[b]): i for i, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {number: token for token, number in ids.items()} | {n: t.encode() for t, n in self.added.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.pieces = regex.compile(PIECES)
        self.known = Remembered(self)

    def merge(self, data: bytes) -> list[int]:
        """Tokens of ``data``, taken as a whole."""
        tokens = [self.byte_ids[b] for b in data]
        rank_of = self.ranks.get
        ranks = list(map(rank_of, pairwise(tokens), repeat(NEVER)))
        while ranks and (rank := min(ranks)) != NEVER:
            at = ranks.index(rank)
            tokens[at:at + 2] = [self.merged[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], tokens[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((tokens[at], tokens[at + 1]), NEVER)
        return tokens

    def stream(self, chunks):
        """Tokens of one piece that arrives in chunks of bytes, each as soon as it is final."""
        window = b""
        for chunk in chunks:
            window += chunk
            final = 0
            for token in self.merge(window) if len(window) > self.lookahead else ():
                end = final + len(self.token_bytes[token])
                if end > len(window) - self.lookahead:
                    break
                final = end
                yield token
            window = window[final:]
        yield from self.merge(window)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        out = []
        for i, part in enumerate(self.added_pattern.split(text) if self.added_pattern else [text]):
            if i % 2:
                out.append(np.int32(self.added[part]).tobytes())
            else:
                for segment in segments(part):
                    out.append(b"".join(map(self.known.__getitem__, self.pieces.findall(segment))))
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; unknown ids are skipped, bytes that are no UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        out = []
        for at in range(0, len(ids), SEGMENT):
            out.append(machine.decode(b"".join(map(self.token_bytes.get, ids[at:at + SEGMENT].tolist(), repeat(b"")))))
        return "".join(out) + machine.decode(b"", final=True)


class Remembered(dict):
    """Tokens of pieces seen before, as packed 32-bit ids; emptied when it is full."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        if len(data) > self.pairs.lookahead:
            chunks = (data[at:at + 256] for at in range(0, len(data), 256))
            return np.fromiter(self.pairs.stream(chunks), dtype=np.int32).tobytes()
        packed = np.array(self.pairs.merge(data), dtype=np.int32).tobytes()
        if len(data) <= 32:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of known text its continuation can change tokens.

    Let two continuations be merged side by side, and look at the leftmost place where
    their tokens differ.  A merge (a, b) moves that place only if b starts there in one of
    the two, and then to the left end of a.  Later merges can start from a or from ab.
    ``reach`` holds the farthest such place for each token that can start there.
    """
    reach = {bytes([b]): 0 for b in range(256)}
    for a, b in merges:
        moved = len(a) + reach[b]
        reach[a + b] = max(reach[a], moved)
        reach[a] = max(reach[a], moved)
    return max(reach.values())


def segments(text: str):
    """Cuts a long text before spaces that follow a word, where no piece goes across."""
    start = 0
    while len(text) - start > SEGMENT:
        cut = text.find(" ", start + SEGMENT)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


@lru_cache(maxsize=2)
def byte_pairs(tokenizer_json: str) -> BytePairs:
    """The vocabulary of a tokenizer file's content; workers keep it between tasks."""
    return BytePairs(tokenizer_json)


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``ids``, which replaces a column of that name.

    A null text has no ids, like an empty one.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        pairs = byte_pairs(tokenizer_json)
        out = []
        for part in small_batches([pa.RecordBatch.from_arrays([text], ["text"])], 2 << 20):
            rows = [pairs.encode(t or "") for t in part.column(0).to_pylist()]
            out.append(list_array(np.concatenate(rows), [len(r) for r in rows], pa.int32()))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    # Otherwise the encoder would run once for every column made from its result.
    return docs.drop("ids").withColumn("ids", encode.asNondeterministic()("text"))


def decoded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` with the text of ``ids`` in ``decoded``, which replaces a column of that name.

    Null ids give an empty text.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pairs = byte_pairs(tokenizer_json)
        out = []
        for part in small_batches([pa.RecordBatch.from_arrays([ids], ["ids"])], 4 << 20):
            some = part.column(0)
            flat, ends = some.flatten().to_numpy(), np.cumsum(some.value_lengths().fill_null(0).to_numpy())
            out.append(pa.array([pairs.decode(flat[a:b]) for a, b in zip(np.r_[0, ends[:-1]], ends)], pa.string()))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return docs.drop("decoded").withColumn("decoded", decode("ids"))


def ids_digest(ids: np.ndarray) -> str:
    """SHA-256 of the ids as decimal numbers joined by commas."""
    digest = sha256()
    for at in range(0, len(ids), SEGMENT):
        part = pa.array(ids[at:at + SEGMENT]).cast(pa.string())
        digest.update(b"," * (at > 0) + pc.binary_join(pa.ListArray.from_arrays([0, len(part)], part), ",")[0].as_py().encode())
    return digest.hexdigest()


def token_round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them, by document.

    Texts are encoded and decoded in one pass, so a task holds the vocabulary once and the
    ids of a few texts at a time.
    """

    def run(batches):
        pairs = byte_pairs(tokenizer_json)
        for batch in small_batches(batches, 1 << 20):
            counts, digests, texts = [], [], []
            for text in batch.column(1):
                ids = pairs.encode(text.as_py() or "")
                counts.append(len(ids))
                digests.append(ids_digest(ids))
                texts.append(sha256(pairs.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes and decodes every document and reports digests of both results."""
    return token_round_trip(read_documents(spark, base_dir), read_tokenizer())

"""Compressed token files: exact round trips and damaged blocks."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import token_files as tf


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_segments_round_trip():
    rng = np.random.default_rng(6)
    cases = [np.array([0]), np.array([65535] * 5000), rng.integers(0, 49408, 9000), np.minimum(rng.zipf(1.2, 13000), 49000),
             np.tile(rng.integers(0, 49408, 40), 300), np.zeros(4097, int)]
    for ids in cases:
        payload, sizes = tf.compressed(ids)
        assert len(payload) == sum(sizes)
        assert (tf.expanded(payload, sizes, len(ids)) == ids).all()
    assert len(tf.compressed(cases[4])[0]) < len(cases[4])  # a repeating text takes under a byte an id


def test_larger_ids_are_refused_before_writing():
    with pytest.raises(ValueError, match="too large"):
        tf.compressed(np.array([3, 65536]))


def test_files_hold_every_document_in_order(spark, texts, tokenizer_json, tmp_path):
    odd = ["", None, "It's  a TEST\x85here\x1c. é é ΑΣ ΑΣ.", "a<|endoftext|>b", "x" * 3000, "漢字 🙂 12345", "word " * 9000]
    docs = texts([(i * 5 % 7, t) for i, t in enumerate(odd)] + [(None, "no id")]).repartition(4)
    path = str(tmp_path / "tokens")
    tf.write_tokens(docs, tokenizer_json, path)
    got = sorted(tf.read_tokens(spark, path).collect(), key=lambda r: r.start)
    library = Tokenizer.from_str(tokenizer_json)
    want = sorted([(r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect()])
    start = 0
    for row, (doc, text) in zip(got, want, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [tf.END_ID]
        assert (row.doc_id if row.doc_id is not None else -1, row.start, row.ids) == (doc, start, ids)
        start += len(ids)
    tf.write_tokens(docs.limit(0), tokenizer_json, path + "-none")
    assert tf.read_tokens(spark, path + "-none").count() == 0


def test_a_damaged_block_is_noticed(spark, texts, tokenizer_json, tmp_path):
    tf.write_tokens(texts(["some words of text"]), tokenizer_json, str(tmp_path / "a"))
    files = spark.read.schema(tf.SEGMENT).parquet(str(tmp_path / "a"))
    # The checksum is changed on purpose.
    files.withColumn("checksums", F.transform("checksums", lambda c: c + 1)).write.parquet(str(tmp_path / "b"))
    with pytest.raises(Exception, match="damaged block"):
        tf.read_tokens(spark, str(tmp_path / "b")).collect()


def test_pieces_have_the_ids_of_whole_texts(tokenizer_json):
    """Mixed at random from parts at which the tokenizer cuts, joins or changes a text."""
    library, tokens, rng = Tokenizer.from_str(tokenizer_json), tf.WordTokens(tokenizer_json), np.random.default_rng(3)
    parts = ["the", "S", "'s", "'LL", "'", "9", "<|", "|>", "<|endoftext|>", "<|ENDOFTEXT|>", ",", "...", "_", " ", "\n", "\x1c", "\x85", "É", "ß", "İ", "×", "½", "é", "漢"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)]
    for some in (texts, [text for text in texts if "<|" not in text]):
        ids, sizes = tokens.encode([text.encode() for text in some])
        for text, own in zip(some, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
            assert own.tolist() == library.encode(text, add_special_tokens=False).ids + [tf.END_ID]


def test_common_ids_take_few_steps():
    """One step for each id of a block, however large the ids are."""
    steps = []

    class Counting(tf.Predictor):
        def predict(self):
            steps.append(1)
            super().predict()

    ids = np.random.default_rng(4).integers(0, 49408, 3 * tf.BLOCK_IDS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tf, "Predictor", Counting)
        payload, sizes = tf.compressed(ids)
        assert len(steps) == tf.BLOCK_IDS
        assert (tf.expanded(payload, sizes, len(ids)) == ids).all()
    assert len(steps) == 2 * tf.BLOCK_IDS

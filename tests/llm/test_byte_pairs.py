"""The streaming encoder and decoder against the tokenizers library."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattline.llm import byte_pairs as bp

ODD = ["", " ", "a", "  two  spaces\n\n\ttabs \r\n", "it's we'll they'd IT'S", "é̀ñ 漢字 🙂👩‍👩‍👧  x　y", "a<|endoftext|>b <|endoftext|>",
       "x" * 5000, "ab" * 3000, "!?" * 3000 + " end", "0123456789" * 400, "\x00\x1c\x85 z", "word " * 30000, " " * 70000 + "x",
       "the" * 50000, "\n" * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(bp.read_tokenizer())


@pytest.fixture(scope="module")
def pairs():
    return bp.byte_pairs(bp.read_tokenizer())


def test_ids_and_text_equal_the_librarys(library, pairs):
    rng = random.Random(3)
    made = ["".join(rng.choices("etaoin shrdlu'TH.,\né1 ", k=rng.randrange(300))) for _ in range(400)]
    made += ["".join(rng.choices("abehnrst", k=rng.randrange(200, 900))) for _ in range(60)]
    for text in ODD + made:
        want = library.encode(text, add_special_tokens=False).ids
        assert pairs.encode(text).tolist() == want, text[:60]
        assert pairs.decode(np.array(want, np.int32)) == library.decode(want, skip_special_tokens=False)


def test_cut_characters_decode_like_the_librarys(library, pairs):
    ids = library.encode("🙂 漢字é", add_special_tokens=False).ids
    for kept in (ids[1:], ids[:-1], ids[::2], [60000] + ids):
        assert pairs.decode(np.array(kept, np.int32)) == library.decode(kept, skip_special_tokens=False)


def test_tokens_are_final_once_the_lookahead_has_passed(pairs):
    rng = random.Random(5)
    longest = max(map(len, pairs.token_bytes.values()))
    for _ in range(30):
        text = "".join(rng.choices("aehinrst", k=1500)).encode()
        fed = 0

        def chunks():
            nonlocal fed
            for at in range(0, len(text), 10):
                fed = at + 10
                yield text[at:at + 10]

        done, out = 0, []
        for token in pairs.stream(chunks()):
            assert fed - done <= pairs.lookahead + 10 + longest or fed >= len(text)
            done += len(pairs.token_bytes[token])
            out.append(token)
        assert out == pairs.merge(text)


def test_documents_of_every_kind(texts, library):
    docs = texts(ODD + [None]).withColumnRenamed("lang", "ids")
    got = bp.token_round_trip(docs, bp.read_tokenizer()).orderBy("doc_id").collect()
    for row, text in zip(got, ODD + [""], strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bp.token_round_trip(docs.limit(0), bp.read_tokenizer()).count() == 0

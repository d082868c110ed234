"""SimHash fingerprints, the search for close ones, and their classes."""

import numpy as np
import pandas as pd
import pytest
import xxhash

from wattline.llm import simhash
from wattline.llm.components import connected_components


def brute_components(codes, max_bits):
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= max_bits and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def clustered_codes(seed, centres=6, around=25):
    """Codes in tight groups, so that many differ in very few bits."""
    rng = np.random.default_rng(seed)
    codes = set()
    for _ in range(centres):
        code = int(rng.integers(0, 1 << 63)) * 2 + 1
        for _ in range(around):
            codes.add(code)
            for bit in rng.integers(0, 64, size=rng.integers(1, 4)):
                code ^= 1 << int(bit)
    return sorted(codes)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("bucket_limit", [1, simhash.BUCKET_LIMIT])
def test_links_connect_what_all_pairs_connect(spark, max_bits, bucket_limit):
    codes = clustered_codes(max_bits)
    signed = [simhash.signed(c) for c in codes]
    frame = spark.createDataFrame(pd.DataFrame({"code": signed}))
    roots = connected_components(simhash.close_links(frame, max_bits, bucket_limit)).toPandas()
    root_of = dict(zip(roots.node, roots.root))
    want = brute_components(codes, max_bits)
    groups = {}
    for code, label in zip(signed, want):
        groups.setdefault(label, []).append(code)
    for members in groups.values():
        assert {root_of.get(c, c) for c in members} == {min(members)}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_finer_buckets_keep_close_codes_together(max_bits):
    rng = np.random.default_rng(max_bits)
    masks = set(simhash.block_masks(max_bits))
    while masks:
        mask = masks.pop()
        finer = simhash.finer_masks(mask, max_bits)
        free = [b for b in range(64) if not mask >> b & 1]
        assert bool(finer) == (len(free) > simhash.LAST_BITS) and all(f & mask == mask and f > mask for f in finer)
        for _ in range(20):
            apart = sum(1 << int(b) for b in rng.choice(free, size=max_bits, replace=False))
            assert not finer or any(apart & f == 0 for f in finer)
        masks.update(finer[:1])


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ["", " ", "One", "ONE two", "a b c", "É a B c D e f a b c", "x " * 70000]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_classes_of_odd_rows(spark, texts):
    same = "several words that make a text of some length"
    docs = texts([(5, same), (3, same), (3, same), (None, same), (7, None), (6, ""), (8, "other words stand here"), (None, "lonely text")])
    got = simhash.near_duplicate_classes(docs).collect()
    assert len(got) == 8
    by_id = {r.doc_id: r.component_id for r in got}
    assert (by_id[5], by_id[3], by_id[7], by_id[6], by_id[8]) == (3, 3, 6, 6, 8)
    assert sorted((r.component_id or -1) for r in got if r.doc_id is None) == [-1, 3]
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 6, 8]


def test_every_class_keeps_a_row_whatever_its_ids(texts):
    one, two, three = "the first text has words of its own", "quite another sentence stands here now", "numbers and letters fill a third row"
    docs = texts([(None, one), (None, two), (None, two), (4, three), (None, three), (9, one + " twice over"), (9, "short and different from all others")])
    got = simhash.without_near_duplicates(docs, max_bits=0).collect()
    assert sorted((r.doc_id or -1, r.text) for r in got) == sorted(
        [(-1, one), (-1, two), (4, three), (9, one + " twice over"), (9, "short and different from all others")])


def test_no_documents(texts, spark):
    docs = texts([(1, "a")]).limit(0)
    assert simhash.near_duplicate_classes(docs).count() == 0
    assert simhash.without_near_duplicates(docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "x long, y long")).toPandas()
    assert dict(zip(got.node, got.root)) == {**{i: 0 for i in range(1, 61)}, **{100 + i: 100 for i in range(1, 50)}}

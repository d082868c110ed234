"""Removal of repeated byte strings against a brute-force version."""

import random

import numpy as np
import pytest

from wattline.llm import byte_repeats as br


def brute(rows, length):
    """Removed bytes, spans and kept bytes by document, from a table of all windows."""
    first = {}
    for doc, text in sorted(rows):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i:i + length], (doc, i))
    out = {}
    for doc, text in rows:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] != (doc, i):
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


def corpus(seed, n=60):
    rng = random.Random(seed)
    word = lambda: rng.choice(["data", "été", "the", "of", "漢字", "a", "stream", "\n", "\x00", "window"])
    passage = " ".join(word() for _ in range(60))
    rows = []
    for i in range(n):
        text = " ".join(word() for _ in range(rng.randrange(80)))
        if rng.random() < 0.5:
            cut = rng.randrange(len(passage))
            text = text[:30] + passage[cut:] + text[30:] + passage[:cut] * rng.randrange(3)
        rows.append((i, text))
    return rows + [(n, rows[3][1]), (n + 1, rows[3][1]), (n + 2, "ab" * 300), (n + 3, ""), (n + 4, "x" * 500)]


@pytest.mark.parametrize("length", [16, 100])
@pytest.mark.parametrize("largest_gram", [br.LARGEST_GRAM, 1000])
def test_same_bytes_as_a_table_of_all_windows(texts, monkeypatch, length, largest_gram):
    monkeypatch.setattr(br, "LARGEST_GRAM", largest_gram)  # a small one crowds the common grams
    rows = corpus(length)
    got = {r.doc_id: tuple(r)[1:4] + (bytes(r.kept),) for r in br.without_byte_repeats(texts(rows), length).collect()}
    assert got == brute([(i, t.encode()) for i, t in rows], length)


def test_expansion_finds_equal_windows_only():
    rng = random.Random(4)
    strings = [bytes(rng.choices(b"ab\x00", k=rng.randrange(60))) for _ in range(40)] + [b"", b"ab" * 40]
    at, group = br.repeated_suffixes(strings, 12)
    joined = b"\x01".join(strings)
    windows = {}
    begin = 0
    for s in strings:
        for i in range(len(s) - 11):
            windows.setdefault(s[i:i + 12], []).append(begin + i)
        begin += len(s) + 1
    found = {}
    for a, g in zip(at.tolist(), group.tolist()):
        found.setdefault(g, []).append(a)
        assert len(joined[a:a + 12]) == 12
    assert sorted(map(sorted, found.values())) == sorted(w for w in windows.values() if len(w) > 1)


@pytest.mark.parametrize("length", [8, 9, 14, 15, 28, 29])
def test_lengths_around_the_sorted_prefixes(length):
    rng = random.Random(length)
    base = bytes(rng.choices(b"ab\x00\xff", k=80))
    strings = [base[i:i + rng.randrange(50)] + bytes(rng.choices(b"ab", k=rng.randrange(9))) for i in rng.choices(range(40), k=30)]
    codes = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    codes[ends] = 0
    left = (np.repeat(ends, np.diff(np.r_[-1, ends])) - np.arange(len(codes))).astype(np.int32)
    suffixes = [codes[i:i + n + 1].tolist() for i, n in enumerate(left)]
    order, starts, _ = br.suffix_order(codes, left, length)
    assert [suffixes[i][:length + 1] for i in order] == sorted(s[:length + 1] for s in suffixes)
    assert len(starts) == len({tuple(s[:br.SORTED]) for s in suffixes})
    windows = [bytes(c - 1 for c in s[:length]) for s in suffixes if len(s) > length]
    at, group = br.repeated_suffixes(strings, length)
    assert len(at) == sum(windows.count(w) > 1 for w in windows)
    assert len(set(group.tolist())) == len({w for w in windows if windows.count(w) > 1})


def test_long_texts_are_cut_into_slices(monkeypatch):
    monkeypatch.setattr(br, "SLICE", 1000)
    text = np.random.default_rng(1).bytes(5000)
    parts = list(br.pieces_of(text, 100))
    starts = np.concatenate([s + i for _, first, n in parts for s, k in zip(first, n) for i in [np.arange(k)]])
    assert starts.tolist() == list(range(4901))


def test_odd_rows(texts, spark):
    long = "a sentence that is long enough to hold a string of one hundred bytes, since it goes on and on and on until the end"
    docs = texts([(5, long), (5, long), (3, "x" + long), (None, None), (None, long[:50]), (7, None), (5, "short")]).withColumnRenamed("lang", "place")
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_removed) for r in br.without_byte_repeats(docs).collect())
    n = len(long)
    assert got == [(-1, 0, 0), (-1, 50, 0), (3, n + 1, 0), (5, 5, 0), (5, n, n), (5, n, n), (7, 0, 0)]
    assert br.without_byte_repeats(docs.limit(0)).count() == 0

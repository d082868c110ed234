"""Removal of repeated passages against a comparison of all windows."""

import random

import numpy as np

from wattline.llm import repeats


def brute(rows, window):
    """Word counts and kept words of (id, text) rows, from a table of all windows."""
    split = [(i, (t or "").split()) for i, t in rows]
    first = {}
    for i, words in split:
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            first[key] = min(first.get(key, (i, s)), (i, s))
    out = []
    for i, words in split:
        gone = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s:s + window])] < (i, s):
                gone.update(range(s, s + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def test_equals_the_comparison_of_all_windows(texts, monkeypatch):
    rng = random.Random(1)
    shared = [[rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(n)] for n in (19, 20, 21, 45, 130)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(6)):
            words += [str(rng.randrange(10 ** 6)) for _ in range(rng.randrange(25))]
            part = rng.choice(shared)
            cut = rng.randrange(6)
            words += part[cut:] if rng.random() < 0.5 else part
        rows.append((i * 7 % 120, " \n".join(words)))
    rows += [(200, "x " * 300), (201, "x " * 19), (202, "x " * 20), (203, None), (204, ""), (205, rows[3][1]), (206, "p q " * 40000)]
    got = repeats.without_repeats(texts(rows).repartition(5))
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 20)
    monkeypatch.setattr(repeats, "BYTES_PER_RANGE", 3000)
    got = repeats.without_repeats(texts(rows[:60]).repartition(3), window=8)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows[:60], 8)


def test_repeated_and_missing_ids(texts):
    text = " ".join(map(str, range(30)))
    got = repeats.without_repeats(texts([(2, text), (2, text), (None, text), (3, "other")])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (2, 30), (2, 30), (3, 0)]
    assert repeats.without_repeats(texts([(1, "a")]).limit(0)).count() == 0


def test_packing_round_trip():
    for values in (np.zeros(0, np.uint64), np.array([0, 5, 2 ** 64 - 1], np.uint64), np.arange(9000, dtype=np.uint64) ** 3):
        assert (repeats.unpacked(repeats.packed(values)) == values).all()

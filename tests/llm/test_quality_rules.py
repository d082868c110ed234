"""Measures against plain Python, and verdicts of the voting rules."""

import random
from collections import Counter

from wattline.llm import quality_rules as qr


def plain(text):
    """Word count, letters in words, symbols, repeated lines and repeated words."""
    for gap in "\t\n\x0b\f\r":
        spaced = text = text or ""
    for gap in "\t\n\x0b\f\r":
        spaced = spaced.replace(gap, " ")
    words = [w for w in spaced.split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_measures_and_verdicts(texts):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(3, 9)))
    clean = [" ".join(word() for _ in range(rng.randrange(60, 300))) for _ in range(60)]
    junk = [" | ".join(word() for _ in range(80)) for _ in range(6)] + [" ".join(word().upper() + "!!" for _ in range(80)) for _ in range(6)]
    again = " ".join(word() for _ in range(9))
    odd = ["", None, "one", "a b c d e f g h", "x " * 3000, f"{again}\n{again}\n\n \t\n{again}", "   \x1c z", f"{again} {again[3:]} end",
           "q w e r t y u i " * 9000, "v" * 100000, "\n" * 5000]
    docs = texts(clean + junk + odd)
    rows = {r.doc_id: r for r in qr.judged(docs.repartition(3)).collect()}
    for i, text in enumerate(clean + junk + odd):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), (i, text and text[:40])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert all(rows[i].kept for i in range(len(clean)))
    assert not any(rows[i].kept for i in range(len(clean), len(clean) + len(junk)))
    assert qr.judged(docs.limit(0)).count() == 0


def test_a_rule_that_contradicts_the_others_loses_weight():
    patterns = {"1111": 700, "0001": 80, "0000": 20, "1110": 200}
    found = qr.posteriors(patterns, 4)
    assert found["1111"] > 0.9 and found["1110"] > 0.9 and found["0001"] < 0.1

"""Licence search: exact, changed and repeated notices, and texts without one."""

import random

from wattline.llm import licenses as li


def test_longest_rising_run():
    rng = random.Random(1)
    for _ in range(200):
        order = rng.sample(range(8), 8)
        best = max((bin(m).count("1") for m in range(256) if (p := [order[i] for i in range(8) if m >> i & 1]) == sorted(p)))
        got = li.rising(list(enumerate(order)))
        assert len(got) == best and [b for _, b in got] == sorted(b for _, b in got)


def test_notices_are_found_where_they_stand(texts):
    mit = li.TEMPLATES[1][1]
    changed = " ".join(w for i, w in enumerate(mit.replace("person", "human").split()) if i % 11)
    rows = [f"some words\n{li.TEMPLATES[2][1]}.\nmore words", changed, "Licensed under CC BY-NC 4.0.", f"{li.TEMPLATES[0][1]}. " * 3,
            "the software under the license of a person " * 3000, None, "", "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!", "license " * 50000]
    got = [r.licenses for r in li.with_licenses(texts(rows)).orderBy("doc_id").collect()]
    assert [[m.license for m in g] for g in got] == [["Apache-2.0"], ["MIT"], ["CC-BY-NC-4.0"], ["MIT"] * 3, [], [], [], ["MIT"], []]
    assert (got[0][0].first_word, got[0][0].n_words, got[0][0].coverage) == (2, 7, 1.0)
    assert 0.8 <= got[1][0].coverage < 1
    assert li.with_licenses(texts(rows).limit(0)).count() == 0


def test_related_licences_are_told_apart(texts):
    gnu = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU\n# {} as published by\n"
           "# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.")
    only = "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."
    bsd = f"Copyright the author of the software. All rights reserved.\n{li.BSD}:\n1. {li.BSD_CLAUSES}"
    isc = next(t[1] for t in li.TEMPLATES if t[0] == "ISC")
    cases = [
        (gnu.format("General Public License", "2"), "GPL-2.0-or-later"),
        (gnu.format("General Public License", "3"), "GPL-3.0-or-later"),
        (gnu.format("General Public License", "3").replace("# ", "// ").replace("General Public", "General\n// Public"), "GPL-3.0-or-later"),
        (gnu.format("Affero General Public License", "3"), "AGPL-3.0-or-later"),
        (gnu.format("Lesser General Public License", "2.1").replace("program", "library"), "LGPL-2.1-or-later"),
        (gnu.format("Lesser General Public License", "3"), "LGPL-3.0-or-later"),
        ("This program is free software; " + only, "GPL-2.0"),
        ("It is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("It is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
        (f"{bsd}\nTHIS SOFTWARE IS PROVIDED AS IS", "BSD-2-Clause"),
        (f"{bsd}\n3. {li.BSD_NAMES}.\nTHIS SOFTWARE IS PROVIDED AS IS", "BSD-3-Clause"),
        (f"{li.BSD}.", "BSD-2-Clause OR BSD-3-Clause"),
        (f"{isc}, provided that the above copyright notice appears in all copies. The software is provided as is", "ISC"),
        (f"{isc}. The software is provided as is", "0BSD"),
    ]
    got = [r.licenses for r in li.with_licenses(texts([text for text, _ in cases])).orderBy("doc_id").collect()]
    assert [[m.license for m in g] for g in got] == [[name] for _, name in cases]
    assert got[9][0].coverage > 0.95 and got[10][0].coverage > 0.95


def test_alignment_of_words_that_occur_once_is_the_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([b"%d" % w for w in rng.sample(range(14), rng.randint(0, 12))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        got = li.aligned(a, b)
        assert len(got) == longest[-1][-1] and all(a[i] == b[j] for i, j in got)
        assert all(i < k and j < m for (i, j), (k, m) in zip(got, got[1:]))


def test_marks_and_whole_licences(texts):
    cases = [
        ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", ["(GPL-2.0-only WITH Linux-syscall-note) OR MIT"]),
        ("<!--SPDX-License-Identifier:MIT--> text", ["MIT"]),
        ("# spdx-license-identifier: BSD-3-Clause\n# SPDX-License-Identifier: ISC", ["BSD-3-Clause", "ISC"]),
        ("The line SPDX-License-Identifier: <name> is a pattern. SPDX-License-Identifier:", []),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation", ["GPL-3.0"]),
        ("GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007", ["AGPL-3.0"]),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["LGPL-3.0"]),
        ("Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/", ["Apache-2.0"]),
    ]
    got = [r.licenses for r in li.with_licenses(texts([text for text, _ in cases])).orderBy("doc_id").collect()]
    assert [[m.license for m in g] for g in got] == [names for _, names in cases]
    assert (got[1][0].first_word, got[1][0].n_words) == (1, 6)

"""Finds licence texts in documents by patience alignment.

Where the words of a licence template stand close together, text and template are aligned:
words that occur once in both are anchors, the longest run of anchors in rising order is
kept, and the gaps between them are aligned in the same way.  The share of template words
that find a partner is the coverage, so changed names, years and line breaks do no harm.
Related licences share most of their words; the phrases that tell them apart must be complete,
and of matches that overlap the one with the most words stays.  Whole licence texts are found
by their titles, and ``SPDX-License-Identifier`` marks are read as they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import read_documents, small_batches, utf8
from wattline.session import ship_package

#: Template words that a long notice may lack; short ones must be complete.
MAY_LACK, LONG = 0.2, 20

BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CLAUSES = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
               "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
               "disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission")


def gnu_notices(name: str, title: str, version: str, date: str) -> list[tuple[str, ...]]:
    """The usual notices of a GNU licence, for one version alone and for later ones too, and its title."""
    title, version = f"GNU {title}", f"version {version}"
    heading = f"{title} {version}, {date}"
    short = f"licensed under the {title}, {version}"
    free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {title}"
    by = "as published by the Free Software Foundation"
    later = f"{name}-or-later"
    return [(name, heading, heading), (name, short, title, version), (later, f"{short} or later", title, f"{version} or later"),
            (later, f"{short} or any later version", title, version, "any later version"),
            (name, f"{free} {version} {by}", f"{title} {version}"), (name, f"{free} {by}, {version}", title, version),
            (later, f"{free} {by}, either {version} of the License, or (at your option) any later version", title, version, "any later version")]


#: Public licence notices: SPDX identifier, text, and phrases of it that must be complete.
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause OR BSD-3-Clause", BSD),
    ("BSD-2-Clause", f"{BSD} {BSD_CLAUSES}", "materials provided with the distribution"),
    ("BSD-3-Clause", f"{BSD} {BSD_CLAUSES} {BSD_NAMES}", "endorse or promote products"),
    ("BSD-4-Clause", f"{BSD} {BSD_CLAUSES} All advertising materials mentioning features or use of this software must display the following "
                     f"acknowledgement: This product includes software developed by the organization. {BSD_NAMES}",
     "advertising materials mentioning features", "endorse or promote products"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             "The software is provided \"as is\"", "granted the software is provided"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    *gnu_notices("GPL-2.0", "General Public License", "2", "June 1991"),
    *gnu_notices("GPL-3.0", "General Public License", "3", "29 June 2007"),
    *gnu_notices("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    *gnu_notices("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    *gnu_notices("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    *gnu_notices("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]
#: Signs that begin comment lines, besides the marks.
COMMENT = b"/-="
MARKS = b".,;:!?\"'()[]{}<>#*$%&|"

#: A mark that names the licence of a file, and an expression of licence names after it.
SPDX_MARK = b"spdx-license-identifier:"
SPDX_EXPRESSION = re.compile(rb"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*(?: (?:AND|OR|WITH) \(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*)*")


def spdx_marks(text: bytes) -> list[dict]:
    """The licence expressions after ``SPDX-License-Identifier:`` in a text, as matches."""
    if SPDX_MARK not in text.lower():
        return []
    words, found = text.split(), []
    for first, word in enumerate(words):
        at = word.lower().find(SPDX_MARK)
        if at < 0:
            continue
        rest = word[at + len(SPDX_MARK):]
        parts, end = ([rest], first + 1) if rest else (words[first + 1:first + 2], first + 2)
        while words[end:end + 1] and words[end] in (b"AND", b"OR", b"WITH"):
            parts, end = parts + words[end:end + 2], end + 2
        named = SPDX_EXPRESSION.match(b" ".join(parts))
        if named:
            name = named[0].decode().rstrip(".-:")
            found.append({"license": name, "coverage": 1.0, "first_word": first, "n_words": min(end, len(words)) - first})
    return found


def bare_words(text: bytes) -> list[bytes]:
    """Lower-case words without the marks around them."""
    return [w.strip(MARKS) for w in text.lower().split()]


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first number, whose second numbers rise."""
    tops, piles, back = [], [], []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        back.append(piles[at - 1] if at else None)
        tops[at:at + 1], piles[at:at + 1] = [b], [i]
    out, i = [], piles[-1] if piles else None
    while i is not None:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def aligned(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Pairs of places with equal words in ``a`` and ``b``, both rising."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:  # equal ends need no anchor
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = rising([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        found += anchors
        for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)]) if anchors else ():
            if k - i > 1 and m - j > 1:
                todo.append((i + 1, k, j + 1, m))
    return sorted(found)


class Template:
    """A licence notice prepared for the search."""

    def __init__(self, name: str, text: str, *phrases: str):
        self.name, self.words = name, bare_words(text.encode())
        self.need = len(self.words) - (int(MAY_LACK * len(self.words)) if len(self.words) >= LONG else 0)
        self.width = len(self.words) + len(self.words) // 4
        self.known = frozenset(self.words)
        #: First and last place of each phrase that must be complete.
        self.phrases = []
        for phrase in (bare_words(p.encode()) for p in phrases):
            first = next(i for i in range(len(self.words)) if self.words[i:i + len(phrase)] == phrase)
            self.phrases.append((first, first + len(phrase)))
        self.musts = frozenset(w for a, b in self.phrases for w in self.words[a:b])

    def may_be_in(self, present: set[bytes]) -> bool:
        """Whether a text with these words can hold the notice."""
        return self.musts <= present and len(self.known - present) <= len(self.words) - self.need

    def fits(self, words: list[bytes], pairs: list[tuple[int, int]]) -> bool:
        """Whether enough words are aligned, and each phrase with no other word inside."""
        if len(pairs) < self.need:
            return False
        at = {b: a for a, b in pairs}
        inside = lambda a, b: sum(bool(w.strip(COMMENT)) for w in words[at[a]:at[b - 1] + 1])
        return all(all(i in at for i in range(a, b)) and inside(a, b) == b - a for a, b in self.phrases)


class Scanner:
    """Searches texts for the notices of a list."""

    def __init__(self, templates: list[tuple[str, ...]]):
        self.templates = [Template(*t) for t in templates]

    def scan(self, text: bytes) -> list[dict]:
        """Every licence in a text with its coverage and the words it spans."""
        words = bare_words(text)
        present = set(words)
        found = [(match["n_words"], match) for match in spdx_marks(text)]
        for t in self.templates:
            if not t.may_be_in(present):
                continue
            hits = np.flatnonzero(np.fromiter((w in t.known for w in words), dtype=bool, count=len(words)))
            if len(hits) < t.need:
                continue
            # From each hit to the one that completes the words needed: dense places only.
            dense = hits[:len(hits) - t.need + 1][hits[t.need - 1:] - hits[:len(hits) - t.need + 1] < t.width]
            after = 0
            for start in dense.tolist():
                if start < after:
                    continue
                part = words[start:start + t.width]
                pairs = aligned(part, t.words)
                if t.fits(part, pairs):
                    if pairs[0][0]:  # the words before the notice took room from its end
                        start += pairs[0][0]
                        part = words[start:start + t.width]
                        pairs = max([(a - pairs[0][0], b) for a, b in pairs], aligned(part, t.words), key=len)
                    first, after = start + pairs[0][0], start + pairs[-1][0] + 1
                    found.append((len(pairs), {"license": t.name, "coverage": len(pairs) / len(t.words), "first_word": first, "n_words": after - first}))
        taken, out = np.zeros(len(words), dtype=bool), []
        for _, match in sorted(found, key=lambda m: (-m[0], -m[1]["coverage"], m[1]["first_word"])):
            span = slice(match["first_word"], match["first_word"] + match["n_words"])
            if not taken[span].any():
                taken[span] = True
                out.append(match)
        return sorted(out, key=lambda m: m["first_word"])


FOUND = "array<struct<license:string,coverage:double,first_word:int,n_words:int>>"
FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]))


def with_licenses(docs: DataFrame, templates: list[tuple[str, ...]] | None = None) -> DataFrame:
    """``docs`` with the licences found in ``text`` in ``licenses``, which replaces a column of that name.

    The list is in order of appearance and empty where there is none, as for null texts.
    """
    ship_package(docs.sparkSession)
    chosen = templates or TEMPLATES

    @F.arrow_udf(FOUND)
    def scan(text: pa.Array) -> pa.Array:
        scanner = Scanner(chosen)
        parts = small_batches([pa.RecordBatch.from_arrays([text], ["text"])])
        return pa.array([scanner.scan(t) for part in parts for t in utf8(part.column(0))], FOUND_ARROW)

    return docs.drop("licenses").withColumn("licenses", scan("text"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences in every document."""
    return with_licenses(read_documents(spark, base_dir).select("doc_id", "text")).select("doc_id", "licenses")

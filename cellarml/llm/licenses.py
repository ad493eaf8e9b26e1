"""License scan by patience alignment with license templates.

A stretch of text is aligned with a template on the words that are unique in both: their longest run in common
order are anchors, and the gaps between anchors are aligned the same way.  The share of the template's words
that find a partner is its coverage.  Names and versions tell licenses apart whose notices are otherwise alike: all
of a template's must find a partner, and a stretch ends where the text has one that the template lacks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.common import per_text, read

# Notices and license texts as their publishers word them.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.", """Licensed under the Apache License, Version 2.0 (the
"License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""],
    "ISC": ["Released under the ISC License.", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""],
    "BSD": ["Released under the BSD License.", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer."""],
}
for _name, _title, _version in (("GPL-3.0", "", "3"), ("GPL-2.0", "", "2"), ("LGPL-3.0", "Lesser ", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                ("LGPL-2.0", "Library ", "2"), ("AGPL-3.0", "Affero ", "3")):
    TEMPLATES[_name] = [text for _version in dict.fromkeys([_version, _name[-3:]]) for text in (
        f"This work is licensed under the GNU {_title}General Public License version {_version}.", f"""This program
is free software: you can redistribute it and/or modify it under the terms of the GNU {_title}General Public License as
published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.""")]
for _kind, _title in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"), ("BY-NC", "-NonCommercial"),
                      ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
    for _version, _region in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
        TEMPLATES[f"CC-{_kind}-{_version}"] = [
            f"Licensed under CC {_kind} {_version}.",
            f"This work is licensed under a Creative Commons Attribution{_title} {_version} {_region} License."]
NAMES = frozenset(b"""mit apache isc bsd mozilla gnu lesser library affero cc nc sa nd attribution noncommercial sharealike
noderivatives noderivs""".split())
BEFORE_VERSION = NAMES | {b"version", b"v", b"license", b"by"}
COVERAGE = 0.8
FOUND = "array<struct<license:string,coverage:double,passage:string>>"
FOUND_TYPE = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("passage", pa.string())]))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation, hyphens and slashes apart."""
    return (text or "").lower().encode().translate(bytes.maketrans(b"-/", b"  "), b"\"'()*,.:;<>[]`{}!#$%&|").split()


def telling(words: list[bytes]) -> list[int]:
    """Places of the words that tell licenses apart: names, and versions after them."""
    return [i for i, word in enumerate(words)
            if word in NAMES or word[:1].isdigit() and i and words[i - 1] in BEFORE_VERSION]


def aligned(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, in order, by patience alignment."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        low, high, first, last = todo.pop()
        while low < high and first < last and text[low] == template[first]:
            pairs.append((low, first))
            low, first = low + 1, first + 1
        while low < high and first < last and text[high - 1] == template[last - 1]:
            high, last = high - 1, last - 1
            pairs.append((high, last))
        here, there = Counter(text[low:high]), Counter(template[first:last])
        places = {text[i]: i for i in range(low, high) if here[text[i]] == 1}
        unique = [(places[template[j]], j) for j in range(first, last) if there[template[j]] == 1 and template[j] in places]
        anchors = increasing(unique)
        if anchors:
            pairs += anchors
            edges = [(low - 1, first - 1), *anchors, (high, last)]
            todo += [(a + 1, c, b + 1, d) for (a, b), (c, d) in zip(edges, edges[1:]) if a + 1 < c and b + 1 < d]
    return sorted(pairs)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first members increase."""
    tops: list[int] = []
    ends: list[int] = []
    before = []
    for i, (place, _) in enumerate(pairs):
        at = bisect_left(tops, place)
        before.append(ends[at - 1] if at else -1)
        tops[at:at + 1], ends[at:at + 1] = [place], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


class Scanner:
    """Finds licenses in texts; one per task."""

    def __init__(self, templates: dict[str, list[str]], coverage: float = COVERAGE):
        self.coverage = coverage
        self.templates = [(name, words_of(text)) for name, texts in templates.items() for text in texts]
        uses = Counter(word for _, words in self.templates for word in set(words))
        self.told_by = [{words[i] for i in telling(words)} for _, words in self.templates]
        # A covered template has at least one of any set of words that is larger than what may be missing.
        self.keys: dict[bytes, list[int]] = {}
        for number, (_, words) in enumerate(self.templates):
            if self.told_by[number]:  # none of these may be missing
                key = min(self.told_by[number], key=lambda w: (w[:1].isdigit(), uses[w], w))
                self.keys.setdefault(key, []).append(number)
                continue
            counts = Counter(words)
            missing, allowed = 0, len(words) * (1 - coverage)
            for word in sorted(counts, key=lambda w: (len(w) < 4, uses[w] > 2, -len(w), w)):
                self.keys.setdefault(word, []).append(number)
                missing += counts[word]
                if missing > allowed + 1e-9:
                    break

    def find(self, text: str | None) -> list[dict]:
        """The licenses that the whole text holds, each at its best coverage, with the passage."""
        words = words_of(text)
        if self.keys.keys().isdisjoint(words):
            return []
        best: dict[str, tuple[float, int, int, int]] = {}
        done: dict[int, int] = {}
        tells = telling(words)
        for place, word in enumerate(words):
            for number in self.keys.get(word, ()):
                name, template = self.templates[number]
                if place < done.get(number, 0):
                    continue
                start = max(0, place - len(template) * 5 // 4)
                stop = place + len(template) * 5 // 4 + 1
                told_by = self.told_by[number]
                if told_by:
                    for i in tells[bisect_left(tells, start):bisect_left(tells, stop)]:
                        if words[i] not in told_by:
                            if i > place:
                                stop = i
                                break
                            start = i + 1
                near = words[start:stop]
                if sum((Counter(near) & Counter(template)).values()) < self.coverage * len(template):
                    continue
                pairs = aligned(near, template)
                share = len(pairs) / len(template)
                if share >= self.coverage and told_by <= {template[j] for _, j in pairs}:
                    done[number] = start + pairs[-1][0] + 1
                    found = share, start + pairs[0][0], start + pairs[-1][0] + 1, len(pairs)
                    best[name] = max(best.get(name, (0.0, 0, 0, 0)), found, key=lambda f: (f[0], f[3]))
        kept: list[tuple[str, float, int, int]] = []
        for name, (share, a, b, _) in sorted(best.items(), key=lambda item: (-item[1][3], item[0])):
            if all(b <= c or d <= a for *_, c, d in kept):  # a notice inside a longer one is that longer one
                kept.append((name, share, a, b))
        return [{"license": name, "coverage": share, "passage": b" ".join(words[a:b]).decode()}
                for name, share, a, b in sorted(kept)]


def licenses(text: Column | str, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> Column:
    """The licenses in a text, each with its coverage and the passage in plain words."""
    def start():
        scanner = Scanner(templates or TEMPLATES, coverage)
        return lambda texts: pa.array([scanner.find(t) for t in texts], FOUND_TYPE)

    return per_text(start, FOUND)(text)


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, license, coverage, passage) for every license of which a document covers at least ``coverage``.

    Null and empty texts hold none, and repeated rows give repeated results."""
    return (docs.select(F.col(key), F.explode(licenses(F.col(text), templates, coverage)).alias("found"))
            .select(key, "found.license", "found.coverage", "found.passage"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document and license found in it: coverage of the license's template and the passage."""
    return scan_licenses(read(spark, sf_dir, "documents"))

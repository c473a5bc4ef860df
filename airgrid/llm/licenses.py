"""Find licence notices and texts by their similarity to templates.

Words are lower-cased and stripped of punctuation; line breaks do not matter.
A passage begins and ends with a pair of neighbouring words from a template, and
is compared with it by the Dice coefficient of their sets of word pairs.

A coefficient of t or more means that twice the common pairs exceed t times the
sum of both set sizes.  Of overlapping passages the one with the largest excess
counts: a whole notice wins over a part of it and over a notice like it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import map_texts, read_table

LEAST_DICE = 0.8

#: Creative Commons licences by the words that tell them apart.
_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: The GNU licences: name, how a notice calls the work, the licence and its version.
_GNU = (
    ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
    ("LGPL-2.0", "library", "Library General", "2"), ("LGPL-2.1", "library", "Lesser General", "2.1"),
    ("LGPL-3.0", "library", "Lesser General", "3"), ("LGPL-3.0", "program", "Lesser General", "3"),
    ("AGPL-3.0", "program", "Affero General", "3"))

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

#: Common notices and short licence texts, in plain wording.  Licences without a template are not found.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under
the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.")
      for name, _, kind, version in _GNU),
    *((name, f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.""") for name, work, kind, version in _GNU),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_2 + """ 3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
any purpose, commercial or non-commercial, and by any means."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions:"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.")
      for kind in _COMMONS for version in ("2.0", "3.0", "4.0")),
    *((f"CC-{kind}-4.0", f"This work is licensed under a Creative Commons {words} 4.0 International License.")
      for kind, words in _COMMONS.items()),
    *((f"CC-{kind}-3.0", f"This work is licensed under a Creative Commons {words} 3.0 Unported License.")
      for kind, words in _COMMONS.items()),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
)

WORDS = re.compile(r"[^\W_]+")


def word_pairs(text: str) -> set[tuple[str, str]]:
    return set(pairwise(WORDS.findall(text.lower())))


class Matcher:
    """Finds the passages of a text that are similar to one of ``templates``."""

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE):
        self.least = least
        self.templates = [(name, word_pairs(text), len(WORDS.findall(text))) for name, text in templates]
        self.having = defaultdict(list)
        for k, (_, pairs, _) in enumerate(self.templates):
            for pair in pairs:
                self.having[pair].append(k)

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """(name, first line, line after the last, coefficient) of each passage, in order."""
        lower = text.lower()
        pairs = list(pairwise(WORDS.findall(lower)))
        common = Counter(k for pair in self.having.keys() & pairs for k in self.having[pair])
        part = self.least / (2 - self.least)
        likely = [k for k, n in common.items() if n >= part * len(self.templates[k][1])]
        if not likely:
            return []
        found = sorted((-excess, start, end, self.templates[k][0], dice)
                       for k in likely for excess, start, end, dice in self._passages(pairs, k))
        chosen = []
        for _, start, end, name, dice in found:
            at = bisect_left(chosen, (start,))
            if (at == len(chosen) or end < chosen[at][0]) and (at == 0 or chosen[at - 1][1] < start):
                chosen.insert(at, (start, end, name, dice))
        if not chosen:
            return []
        breaks = [m.start() for m in re.finditer("\n", lower)]
        places = [m.start() for m in WORDS.finditer(lower)]
        line = lambda word: bisect_left(breaks, places[word])
        return [(name, line(start), line(end) + 1, dice) for start, end, name, dice in chosen]

    def _passages(self, pairs: list[tuple[str, str]], k: int) -> Iterator[tuple[float, int, int, float]]:
        """(excess, first word, last word, coefficient) of the best passage from each start.

        More pairs of the template never make a passage worse, so it consists of whole runs
        of them and the gaps between.
        """
        _, wanted, length = self.templates[k]
        runs: list[list[int]] = []
        for at, pair in enumerate(pairs):
            if pair in wanted:
                if runs and runs[-1][1] == at:
                    runs[-1][1] = at + 1
                else:
                    runs.append([at, at + 1])
        longest = length * (2 - self.least) / self.least
        for first, (start, _) in enumerate(runs):
            own: set[tuple[str, str]] = set()
            upto, best = start, None
            for at in range(first, len(runs)):
                end = runs[at][1]
                if own and end - start > longest:
                    break
                own.update(pairs[upto:end])
                upto = end
                shared, sizes = len(own & wanted), len(own) + len(wanted)
                excess = 2 * shared - self.least * sizes
                if 2 * shared / sizes >= self.least and (best is None or excess > best[0]):
                    best = excess, start, end, 2 * shared / sizes
            if best:
                yield best


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``docs`` with ``licenses`` in place of ``text``: (name, first_line, end_line, dice), by line.

    ``templates`` are pairs of a licence's name and a notice or text of it.  Lines count from 0, ends are exclusive.  Null and empty texts have none; of equally good
    templates the first by name counts.  Repeated rows give equal results, an empty table an
    empty one.  Every other column stays as it is; a column named ``licenses`` is replaced.
    """
    kind = pa.struct([("name", pa.string()), ("first_line", pa.int32()), ("end_line", pa.int32()),
                      ("dice", pa.float64())])
    names = [f.name for f in kind]

    def found(texts: pa.Array) -> list[pa.Array]:
        matcher = Matcher(templates)
        return [pa.array([[dict(zip(names, m, strict=True)) for m in matcher.find(text)]
                          for text in texts.to_pylist()], pa.list_(kind))]

    return map_texts(docs, "text", {
        "licenses": "array<struct<name:string,first_line:int,end_line:int,dice:double>>"}, found)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, n_licenses, license`` (the most similar), ``dice`` and ``licenses`` of each document."""
    found = scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    best = F.array_max(F.transform("licenses", lambda m: F.struct(m["dice"], m["name"])))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"),
                        best["name"].alias("license"), best["dice"].alias("dice"), "licenses")

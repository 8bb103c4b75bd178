"""Licence notices in texts, by similarity to known notices.

A passage (a line, lines up to one without words, or as many words in a row as
a template has, wherever they stand) is compared with templates by the Dice
coefficient over distinct word bigrams: twice the shared bigrams, divided by
the bigrams of both.  Only templates that share enough bigrams with the whole
text are compared with its passages.  All of it runs as Spark expressions.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. ")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_GNU_HEADER = (
    "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_OPENING = (
    "GNU {} Version {} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of "
    "this license document, but changing it is not allowed.")

#: Usual notices of common licences, by SPDX identifier: full texts of the short licences, and headers and
#: opening words of the long ones.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
            "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
            "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
            "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
            "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies. THE "
            'SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
            "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
            "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
            "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
            "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("BSD-2-Clause", "This project is licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "This project is licensed under the BSD 3-Clause License."),
    ("ISC", "This project is licensed under the ISC License."),
    ("Apache-2.0", "This project is licensed under the Apache License 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-2.0", _GNU_HEADER.format("This program", "General Public License", "2")),
    ("LGPL-2.1", _GNU_HEADER.format("This library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("This library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("This program", "Affero General Public License", "3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", _GNU_OPENING.format("GENERAL PUBLIC LICENSE", "2, June 1991 Copyright (C) 1989, 1991")),
    ("GPL-3.0", _GNU_OPENING.format("GENERAL PUBLIC LICENSE", "3, 29 June 2007 Copyright (C) 2007")),
    ("LGPL-2.1", _GNU_OPENING.format("LESSER GENERAL PUBLIC LICENSE", "2.1, February 1999 Copyright (C) 1991, 1999")),
    ("LGPL-3.0", _GNU_OPENING.format("LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007 Copyright (C) 2007")),
    ("AGPL-3.0", _GNU_OPENING.format("AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007 Copyright (C) 2007")),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
                "http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC "
                'LICENSE ("AGREEMENT").'),
    ("EPL-1.0", "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC "
                'LICENSE ("AGREEMENT").'),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity "
                "that creates, contributes to the creation of, or owns Covered Software."),
)


def template_bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a notice, normalised like the passages."""
    words = re.findall("[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _template(licence: str, text: str, min_dice: float) -> Column:
    """A template with the least bigrams to share and the least and most bigrams of a line that can match."""
    bigrams, size = template_bigrams(text), len(re.findall("[a-z0-9]+", text.lower())) - 1
    ratio = min_dice / (2 - min_dice)
    least = -int(-len(bigrams) * ratio // 1)
    return F.struct(F.lit(licence).alias("licence"), F.array(*map(F.lit, bigrams)).alias("bigrams"),
                    F.lit(size).alias("size"), F.lit(least).alias("least"), F.lit(int(size / ratio)).alias("most"))


def telling_words(bigrams: list[str], min_dice: float) -> set[str]:
    """Words of which every passage that reaches ``min_dice`` has at least one.

    Such a passage shares at least ``min_dice / (2 - min_dice)`` of the
    bigrams, so it cannot miss all bigrams of a large enough part.  Long words
    are taken first, as few other passages have them.
    """
    words: set[str] = set()
    missing = len(bigrams) * (1 - min_dice / (2 - min_dice))
    for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (-len(w), w)):
        if sum(bool(words & set(b.split())) for b in bigrams) > missing:
            break
        words.add(word)
    return words


def _pattern(words: set[str]) -> str:
    """Pattern of words that start with one of ``words``, which are tried by their first letter."""
    letters = ("{}(?:{})".format(letter, "|".join(word[1:] for word in same))
               for letter, same in groupby(sorted(words), key=lambda word: word[0]))
    return f"(?<![a-z0-9])(?:{'|'.join(letters)})"


def _between(marks: Column, end: Column) -> Column:
    """First word and word after the last of each part of a text that is divided at ``marks``."""
    return F.zip_with(F.concat(F.array(F.lit(0)), marks), F.concat(marks, F.array(end)),
                      lambda a, b: F.struct(a.alias("first"), (b - a - 1).alias("size")))


def _read(rows: DataFrame) -> DataFrame:
    """Columns id, bigrams in order, and parts: first bigram and size of each line and paragraph."""
    text = F.regexp_replace("text", r"[^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, r" ?\n(?: ?\n)+ ?", " \f "), r" ?\n ?", " \n ")
    rows = rows.select("id", F.filter(F.split(text, " "), lambda w: w != "").alias("tokens"))
    is_mark = lambda token: token.isin("\n", "\f")
    marks = F.filter(F.transform("tokens", lambda t, i: F.struct(t.alias("mark"), i.alias("at"))), lambda m: is_mark(m["mark"]))
    rows = rows.select("id", F.filter("tokens", lambda t: ~is_mark(t)).alias("words"), F.transform(
        marks, lambda m, k: F.struct(m["mark"].alias("mark"), (m["at"] - k).alias("at"))).alias("marks"))
    bigrams = F.zip_with("words", F.slice("words", 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    paragraphs = F.filter("marks", lambda m: m["mark"] == "\f")
    return rows.select("id", F.filter(bigrams, lambda b: b.isNotNull()).alias("bigrams"), F.array_union(
        _between(F.col("marks.at"), F.size("words")),
        _between(F.transform(paragraphs, lambda m: m["at"]), F.size("words"))).alias("parts"))


def _matches(template: Column, min_dice: float) -> Column:
    """Passages similar to a template, the best first in sort order."""
    own = F.filter("hits", lambda h: F.array_contains(template["bigrams"], h["bigram"]))
    at = F.transform(own, lambda h: h["at"])
    last = F.size("bigrams") - template["size"]  # where the last run of the template's size begins

    def runs(at: Column) -> Column:
        dense = F.filter(at, lambda p, i: F.get(at, i + template["least"] - 1) < p + template["size"])
        return F.transform(dense, lambda p: F.struct(F.least(p, last).alias("first"), template["size"].alias("size")))

    def score(part: Column) -> Column:
        bigrams = F.array_distinct(F.slice("bigrams", part["first"] + 1, part["size"]))
        shared = F.size(F.array_intersect(bigrams, template["bigrams"]))
        dice = 2.0 * shared / (F.size(bigrams) + F.size(template["bigrams"]))
        return F.struct((-dice).alias("rank"), (-part["size"]).alias("shorter"), template["licence"].alias("licence"),
                        part["first"].alias("first"))

    lines = F.filter("parts", lambda p: p["size"].between(template["least"], template["most"]))
    # a list of one, so that positions are worked out once and not for each of them
    found = F.flatten(F.transform(F.array(at), runs))
    passages = F.array_union(lines, F.filter(found, lambda p: p["first"] >= 0))
    return F.filter(F.transform(passages, score), lambda s: s["rank"] <= -min_dice)


_MATCH = "struct<rank: double, shorter: int, licence: string, first: int>"


def _best(matches: Column) -> Column:
    """Matches without those that overlap a better one."""
    overlap = lambda a, b: (a["first"] <= b["first"] - b["shorter"]) & (b["first"] <= a["first"] - a["shorter"])
    return F.aggregate(F.array_sort(matches), F.array().cast(f"array<{_MATCH}>"), lambda kept, match: F.when(
        F.exists(kept, lambda k: overlap(k, match)), kept).otherwise(F.concat(kept, F.array(match.cast(_MATCH)))))


def _apart(matches: Column) -> Column:
    """The same for a whole text: a sweep in text order compares only matches that touch, directly or through others."""
    none = F.array().cast(f"array<{_MATCH}>")
    placed = F.array_sort(F.transform(matches, lambda m: F.struct(m["first"].alias("at"), m.cast(_MATCH).alias("match"))))

    def sweep(acc: Column, entry: Column) -> Column:
        match, apart = F.array(entry["match"]), entry["at"] > acc["end"]
        return F.struct(
            F.greatest(acc["end"], entry["at"] - entry["match"]["shorter"]).alias("end"),
            F.when(apart, match).otherwise(F.concat(acc["open"], match)).alias("open"),
            F.when(apart, F.concat(acc["kept"], _best(acc["open"]))).otherwise(acc["kept"]).alias("kept"))

    start = F.struct(F.lit(-1).alias("end"), none.alias("open"), none.alias("kept"))
    return F.aggregate(placed, start, sweep, lambda acc: F.concat(acc["kept"], _best(acc["open"])))


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  templates: tuple = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """Licences whose notices appear in each row.

    Returns id, n_notices (distinct passages that match), licences (sorted,
    distinct) and best_dice (null without a match).  Of passages that overlap,
    the most similar to its template counts, then the longest, then the first
    licence by name.  Null and empty texts have no passages; repeated rows get
    equal answers.
    """
    bigrams = [template_bigrams(notice) for _, notice in templates]
    telling = _pattern(set().union(*(telling_words(b, min_dice) for b in bigrams)))
    lowered = F.lower(F.col(text))
    rows = _read(docs.select(F.col(doc_id).alias("id"), F.when(lowered.rlike(telling), lowered).otherwise("").alias("text")))
    hits = F.filter(F.transform("bigrams", lambda b, i: F.struct(b.alias("bigram"), i.alias("at"))),
                    lambda h: h["bigram"].isin(sorted(set().union(*bigrams))))
    rows = rows.select("id", "bigrams", "parts", hits.alias("hits"))
    known = F.array(*(_template(licence, notice, min_dice) for licence, notice in templates))
    near = F.filter(known, lambda t: F.size(F.array_intersect(F.col("hits.bigram"), t["bigrams"])) >= t["least"])
    rows = rows.select("id", "bigrams", F.flatten(F.transform(near, lambda t: _matches(t, min_dice))).alias("found"))
    rows = rows.select("id", "bigrams", _apart(F.col("found")).alias("found"))
    passages = F.transform("found", lambda s: F.slice("bigrams", s["first"] + 1, -s["shorter"]))
    return rows.select("id", F.size(F.array_distinct(passages)).cast("long").alias("n_notices"),
                       F.array_sort(F.array_distinct(F.col("found.licence"))).alias("licences"),
                       (-F.array_min(F.col("found.rank"))).alias("best_dice"))

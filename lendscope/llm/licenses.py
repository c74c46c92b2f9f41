"""Find licence notices in texts by their likeness to templates.

Texts and templates are compared as sets of word pairs by the Dice coefficient,
2 x shared / (pairs here + pairs there). At a threshold t, a passage can match a template of m
pairs only if it has between m t / (2 - t) and m (2 - t) / t pairs, and at least m t / (2 - t)
of them in common. These bounds leave few templates and passages to compare. Notices of different
versions and variants differ in few pairs, so the words that tell them apart must also be there.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table

#: Licences with versions: the versions, then the names that notices use.
_VERSIONED = {
    "Apache": ("1.0 1.1 2.0", "Apache License", "Apache Software License"),
    "GPL": ("1.0 2.0 3.0", "GNU General Public License", "GNU GPL", "GPL"),
    "LGPL": ("2.0 2.1 3.0", "GNU Lesser General Public License", "GNU Library General Public License",
             "GNU LGPL", "LGPL"),
    "AGPL": ("1.0 3.0", "GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"),
    "GFDL": ("1.1 1.2 1.3", "GNU Free Documentation License", "GNU FDL", "GFDL"),
    "MPL": ("1.0 1.1 2.0", "Mozilla Public License", "MPL"),
    "EPL": ("1.0 2.0", "Eclipse Public License"),
    "EUPL": ("1.0 1.1 1.2", "European Union Public License", "EUPL"),
    "CDDL": ("1.0 1.1", "Common Development and Distribution License", "CDDL"),
    "Artistic": ("1.0 2.0", "Artistic License"),
    "OFL": ("1.0 1.1", "SIL Open Font License", "Open Font License"),
    "BSL": ("1.0", "Boost Software License"),
    "ODbL": ("1.0", "Open Database License", "Open Data Commons Open Database License"),
}
_NAMED = {
    "MIT": ("MIT License", "Expat License"),
    "MIT-0": ("MIT No Attribution License", "MIT-0 License"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense",),
    "0BSD": ("Zero-Clause BSD", "BSD Zero Clause License", "0BSD License"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD License", "Modified BSD License",
                     "Revised BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause", "4-Clause BSD", "four-clause BSD", "Original BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0", "Creative Commons CC0 1.0", "Creative Commons Zero"),
}
#: Parts of Creative Commons licences with their spellings, and the parts that go together.
_PARTS = {"BY": ("Attribution",), "NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share-Alike"),
          "ND": ("NoDerivatives", "NoDerivs", "No-Derivatives", "No-Derivs", "No Derivative Works")}
_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the \"Software\"), to deal in the Software without "
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to ")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby ")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the ")
_BSD_NAMES = (
    "Neither the name] of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission.")
_TEXTS = {
    "Apache-2.0": [
        "Licensed under [the Apache License], [Version 2.0] (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": [
        "Released under [the MIT License].", "Licensed under [the MIT License].",
        _MIT + "[do so, subject to] the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the "
        "Software."],
    "MIT-0": [_MIT + "[do so. THE SOFTWARE IS PROVIDED] \"AS IS\""],
    "ISC": [_ISC + "[granted, provided that] the above copyright notice and this permission notice appear "
            "in all copies."],
    "0BSD": [_ISC + "[granted. THE SOFTWARE IS PROVIDED] \"AS IS\""],
    "BSD": ["governed by [a BSD-style license]"],
    "BSD-2-Clause": [_BSD + "[distribution. THIS SOFTWARE IS PROVIDED]"],
    "BSD-3-Clause": [_BSD + "[distribution. " + _BSD_NAMES, _BSD + "[distribution. 3. " + _BSD_NAMES],
    "BSD-4-Clause": [
        _BSD + "distribution. 3. [All advertising materials mentioning] features or use of this software must "
        "display the following acknowledgement: This product includes software developed by the "
        "organization. 4. [" + _BSD_NAMES],
    "MPL-1.1": [
        "The contents of this file are subject to [the Mozilla Public License] [Version 1.1] (the \"License\"); "
        "you may not use this file except in compliance with the License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of [the Mozilla Public License, v. 2.0]. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}


def _templates() -> dict[str, str]:
    """Notices by SPDX identifier; further forms of one licence end in a slash and a number.

    Brackets hold the words that tell a licence, version or variant from others. A notice that
    states no version, or an unknown one, has the identifier without it, such as GPL.
    """
    forms: dict[str, list[str]] = defaultdict(list, {name: list(texts) for name, texts in _TEXTS.items()})

    def add(licence: str, name: str) -> None:
        forms[licence] += [f"{lead}{name}]." for lead in (
            "Licensed under [the ", "Released under [the ", "under the terms of [the ", "Licensed [under ", "[under ")]

    for family, (versions, *names) in _VERSIONED.items():
        for version in versions.split():
            licence = f"{family}-{version}"
            for name in names:
                add(licence, f"{name}], [version {version}")
                add(licence, f"{name} {version}")
                add(licence, f"{name}, v. {version}")
                add(licence, f"version {version} of the {name}")
            add(licence, f"{family} {version}")
            add(licence, f"{family}v{version.removesuffix('.0')}")
            if family.endswith("GPL"):
                forms[licence] += [
                    f"This work is licensed under [the {names[0]}], [version {version}].",
                    *("This program is free software: you can redistribute it and/or modify it under the terms of "
                      f"[the {name}] as published by the Free Software Foundation, either [version {version}] of "
                      "the License, or (at your option) any later version." for name in names[:2])]
        for name in names:
            add(family, name)
    for licence, names in _NAMED.items():
        for name in names:
            add(licence, name)
    for parts in _COMMONS:
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            licence = f"CC-{parts}-{version}".rstrip("-")
            add(licence, f"CC {parts} {version}".rstrip())
            add(licence, f"Creative Commons {parts} {version}".rstrip())
            for spelled in product(*(_PARTS[part] for part in parts.split("-"))):
                name = "-".join(spelled)
                for article in ("a", "the"):
                    lead = f"licensed under {article} Creative Commons [{name}"
                    forms[licence] += [f"{lead} License {version}]."]
                    if version:
                        forms[licence] += [f"{lead} {version}].", f"{lead} License, version {version}].",
                                           f"This work is {lead} {version}] International License."]
    for licence, texts in forms.items():
        texts.append(f"[SPDX-License-Identifier: {licence}]")
    return {f"{licence}/{i}" if i > 1 else licence: text
            for licence, texts in forms.items() for i, text in enumerate(texts, 1)}


TEMPLATES = _templates()
_WORD = re.compile(r"v?\d+(?:\.\d+)+|[^\W_]+")


def _plain(word: str) -> str:
    """Versions alike: v3, 3 and 3.0 are one word."""
    number = word.removeprefix("v")
    return number.removesuffix(".0") if number[:1].isdigit() else word


def _lower(text: str) -> str:
    return text.lower().replace("licence", "license")


def _words(text: str) -> list[str]:
    return [w if w.isalpha() else _plain(w) for w in _WORD.findall(text)]


class NoticeFinder:
    """Templates prepared for comparison at one threshold."""

    def __init__(self, templates: Mapping[str, str], threshold: float):
        self.threshold = threshold
        self.pairs: dict[str, set[tuple[str, str]]] = {}
        self.marks: dict[str, list[list[str]]] = {}
        #: Templates by the first pair of their first mark; those without a mark by each pair.
        self.having: dict[tuple[str, str], list[str]] = defaultdict(list)
        for name, text in templates.items():
            words = _words(_lower(text))
            self.pairs[name] = set(zip(words, words[1:]))
            marks = [_words(_lower(mark)) for mark in re.findall(r"\[([^]]*)\]", text)]
            self.marks[name] = [mark for mark in marks if len(mark) > 1]
            for pair in [tuple(self.marks[name][0][:2])] if self.marks[name] else self.pairs[name]:
                self.having[pair].append(name)
        self.known = set().union(*self.pairs.values())
        licences = {name.partition("/")[0] for name in templates}
        #: Identifiers that others make more exact, as GPL-3.0 does GPL.
        self.vague = {a for a in licences if any(b.startswith(a + "-") for b in licences)}

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, coefficient, first character, end) of each notice, apart, in text order."""
        text = _lower(text or "")
        names = _words(text)
        places: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, pair in enumerate(zip(names, names[1:])):
            if pair in self.known:
                places[pair].append(i)
        t, found = self.threshold, []
        for name in {name for pair in places for name in self.having.get(pair, ())}:
            marks = [[i for i in places.get((mark[0], mark[1]), ()) if names[i:i + len(mark)] == mark]
                     for mark in self.marks[name]]
            if not all(marks):
                continue
            licence, size = name.partition("/")[0], len(self.pairs[name])
            at = sorted(i for pair in self.pairs[name] for i in places.get(pair, ()))
            # Rounding must not cut off passages exactly at the threshold.
            least, most = size * t / (2 - t) - 1e-9, size * (2 - t) / t + 1e-9
            needed = max(1, -int(-least // 1))
            for i in range(len(at) - needed + 1):
                if at[i + needed - 1] - at[i] + 1 > most:
                    continue
                shared: set[tuple[str, str]] = set()
                here: set[tuple[str, str]] = set()
                read = at[i]
                for j in range(i, len(at)):
                    end = at[j] + 1
                    if end - at[i] > most:
                        break
                    shared.add((names[at[j]], names[end]))
                    here.update(zip(names[read:end], names[read + 1:end + 1]))
                    read = end
                    dice = 2 * len(shared) / (len(here) + size)
                    if dice >= t and all(  # each mark begins in the passage or right after it
                            (k := bisect_left(mark, at[i])) < len(mark) and mark[k] <= end + 1 for mark in marks):
                        found.append((licence in self.vague, -dice, -size, at[i], end, licence))
        chosen: list[tuple[int, int, str, float]] = []
        for _, dice, _, first, last, licence in sorted(found):
            at = bisect(chosen, first, key=lambda c: c[0])
            if (at == 0 or chosen[at - 1][1] < first) and (at == len(chosen) or last < chosen[at][0]):
                chosen.insert(at, (first, last, licence, -dice))
        spans = [w.span() for w in _WORD.finditer(text)] if chosen else []
        return [(name, dice, spans[a][0], spans[b][1]) for a, b, name, dice in chosen]


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, threshold: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``notices`` (license, dice, start, end in lower-cased characters) of every row.

    Notices do not overlap; a licence with its version or variant wins over one without, then the
    closest match, then the longer template. Words in a template's brackets must stand in the
    text in the same order, in the passage or right after it. Null, empty and
    other texts without a notice have an empty list, repeated rows are read each, null ids
    are kept, and other columns play no part.
    """
    finder = NoticeFinder(templates, threshold)
    kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()),
                               ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            notices = [[dict(zip(("license", "dice", "start", "end"), n)) for n in finder.find(t.as_py())]
                       for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(notices, kind)],
                                             names=["doc_id", "notices"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    notices = F.array().cast("array<struct<license:string,dice:double,start:int,end:int>>")
    schema = rows.select("doc_id", notices.alias("notices")).schema
    return rows.mapInArrow(run, schema).withColumnRenamed("doc_id", doc_id)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, and its closest match."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.size("notices").cast("bigint").alias("n_notices"),
        F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
        F.array_max("notices.dice").alias("dice"))

"""Licence texts and notices in documents.

Every sentence of a known licence has an identifier.  A document's sentences are
normalised and looked up, which turns it into a short sequence of identifiers, and ordered
rules say which sequences state which licence.  A full licence text and a one-line notice
are both found, however lines are wrapped, and so are SPDX-License-Identifier lines.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.session import ship_package

#: Sentences of public licences and of the notices that refer to them; ``{}`` stands for any name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of {} nor the names of {} contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "apache-use": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-text": "Apache License Version 2.0, January 2004 {} Terms and conditions for use, reproduction, and distribution",
    "gpl-free": "This program is free software",
    "lgpl-free": "This library is free software",
    "gpl-example": "one line to give the {} name and a brief idea of what it does",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc0-text": "Creative Commons Legal Code CC0 1.0 Universal Creative Commons Corporation is not a law firm and does not "
    "provide legal services",
    "cc0-waiver": "To the extent possible under law, {} has waived all copyright and related or neighboring rights to {}",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Licences by the sentences that state them, in order.  Of rules that fit at one place, the longest holds.
#: A rule without a licence is for sentences that state none there.
RULES: tuple[tuple[str | None, tuple[str, ...]], ...] = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-use", "apache-comply")),
    ("Apache-2.0", ("apache-use",)),
    ("Apache-2.0", ("apache-text",)),
    ("MPL-2.0", ("mpl2-terms",)),
    ("CC0-1.0", ("cc0-text",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense",)),
)

#: GNU licences: identifier, name, version and date.
_GNU = (
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)
_CREATIVE_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike",),
    "BY-NC": ("Attribution-NonCommercial",),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike",),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
}
_REGIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
_OPENINGS = [
    *("Licensed under", "Released under", "Distributed under"),
    *(f"This {thing} is licensed under" for thing in ("work", "project", "software", "program", "library", "file")),
]
#: Names that follow an opening such as "Licensed under".
_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-1.0", "the Eclipse Public License 1.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
]


def _families() -> tuple[dict[str, str], list[tuple[str | None, tuple[str, ...]]]]:
    """Sentences and rules of licences whose texts differ only in name and version."""
    sentences: dict[str, str] = {}
    stated: list[tuple[str, str]] = []
    rules: list[tuple[str | None, tuple[str, ...]]] = []
    names = list(_NAMES)
    for license_id, name, version, date in _GNU:
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
        issued = "as published by the Free Software Foundation"
        stated.append((f"{license_id}-only", f"GNU {name} Public License Version {version}, {date} Copyright {{}} Everyone is "
                       "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed"))
        names += [(f"{license_id}-only", f"the GNU {name} Public License, version {v}") for v in sorted({version, license_id[-3:]})]
        notices = (
            ("or-later", f"{terms} {issued}, either version {version} of the License, or (at your option) any later version"),
            ("only", f"{terms} {issued}, version {version} of the License"),
            ("only", f"{terms} version {version} {issued}"),
        )
        for number, (kind, notice) in enumerate(notices):
            known = f"{license_id}-terms-{number}"
            sentences[known] = notice
            rules.append((f"{license_id}-{kind}", (known,)))
            for free in ("gpl-free", "lgpl-free"):
                rules.append((f"{license_id}-{kind}", (free, known)))
                # The licence's own text ends with this notice as an example.
                rules.append((None, ("gpl-example", free, known)))
    for kind, titles in _CREATIVE_COMMONS.items():
        for version, region in _REGIONS.items():
            license_id = f"CC-{kind}-{version}"
            names.append((license_id, f"CC {kind} {version}"))
            for title in titles:
                full = f"Creative Commons {title} {version} {region}"
                names += [(license_id, f"{article} {full} License") for article in ("a", "the")]
                stated.append((license_id, "By exercising the Licensed Rights (defined below), You accept and agree to be bound by "
                               f'the terms and conditions of this {full} Public License ("Public License")'))
    for version in ("1.0", "2.0"):
        stated.append((f"EPL-{version}", f"Eclipse Public License - v {version} The accompanying program is provided under the "
                       'terms of this Eclipse Public License ("Agreement")'))
        stated += [
            (f"EPL-{version}", "This program and the accompanying materials are made available under the terms of the Eclipse "
             f"Public License {mark} {version} {{}}")
            for mark in ("", "v", "version")
        ]
    stated += [(license_id, f"{opening} {name}") for opening in _OPENINGS for license_id, name in names]
    for number, (license_id, sentence) in enumerate(stated):
        sentences[f"{license_id}-{number}"] = sentence
        rules.append((license_id, (f"{license_id}-{number}",)))
    return sentences, rules


_sentences, _rules = _families()
SENTENCES |= _sentences
RULES += tuple(_rules)

#: Most words that ``{}`` in a sentence stands for.
_LONGEST_NAME = 30

_SPDX_ID = r"\(*[A-Za-z0-9.+:-]*[A-Za-z0-9+]\)*"
_SPDX = re.compile(rf"\b(?i:SPDX-License-Identifier):[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)")
_TOKEN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+|[.;:!?\n]")
_STOPS = frozenset(".;:!?\n")


def _normalised(text: str) -> tuple[list[str], list[int]]:
    """Lower-case words and numbers, and the places among them where a sentence or line may begin."""
    words: list[str] = []
    starts = [0]
    for token in _TOKEN.findall(text.lower()):
        if token not in _STOPS:
            words.append(token)
        elif starts[-1] != len(words):
            starts.append(len(words))
    return words, starts


def _identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Licence expressions of SPDX-License-Identifier lines: (expression, first word, word after the last)."""
    at = words = 0
    for line in _SPDX.finditer(text):
        first = words + len(_normalised(text[at : line.start()])[0])
        at, words = line.end(), first + len(_normalised(line[0])[0])
        expression = " ".join(line[1].split())
        while expression.count(")") > expression.count("("):
            expression = expression[: expression.rindex(")")]
        yield expression, first, words


class SentenceRules:
    """Known sentences by their first words, and the rules over their identifiers."""

    def __init__(self, sentences: dict[str, str], rules: tuple[tuple[str | None, tuple[str, ...]], ...], max_gap: int):
        self.by_opening: dict[tuple[str, ...], list[tuple[str, list[list[str]]]]] = defaultdict(list)
        for name, sentence in sentences.items():
            parts = [_normalised(part)[0] for part in sentence.split("{}")]
            self.by_opening[tuple(parts[0][:2])].append((name, parts))
        for known in self.by_opening.values():
            known.sort(key=lambda entry: -sum(map(len, entry[1])))
        self.rules: dict[str, list[tuple[str | None, tuple[str, ...]]]] = defaultdict(list)
        for rule in sorted(rules, key=lambda rule: -len(rule[1])):
            self.rules[rule[1][0]].append(rule)
        self.max_gap = max_gap

    def sentences(self, text: str) -> list[tuple[str, int, int]]:
        """Known sentences in a text: (identifier, first word, word after the last)."""
        words, starts = _normalised(text)
        ends = {*starts, len(words)}
        found = []
        for at in starts:
            for name, known in self.by_opening.get(tuple(words[at : at + 2]), ()):
                places = [at + len(known[0])] if words[at : at + len(known[0])] == known[0] else []
                for part in known[1:]:
                    starts_here = {place + skip for place in places for skip in range(_LONGEST_NAME + 1)}
                    places = sorted(i + len(part) for i in starts_here if words[i : i + len(part)] == part)
                end = next((place for place in places if place in ends), None)
                if end is not None:
                    found.append((name, at, end))
                    break
        return found

    def licenses(self, text: str) -> list[tuple[str, int, int]]:
        """Licences that a text states: (licence, first word, word after the last)."""
        known, stated, at = self.sentences(text), list(_identifiers(text)), 0
        while at < len(known):
            for license_id, names in self.rules.get(known[at][0], ()):
                run = known[at : at + len(names)]
                near = all(b[1] - a[2] <= self.max_gap for a, b in zip(run, run[1:], strict=False))
                if near and tuple(entry[0] for entry in run) == names:
                    if license_id:
                        stated.append((license_id, run[0][1], run[-1][2]))
                    at += len(names) - 1
                    break
            at += 1
        return sorted(stated, key=lambda entry: entry[1:])


def scan_licenses(
    docs: DataFrame,
    sentences: dict[str, str] = SENTENCES,
    rules: tuple[tuple[str | None, tuple[str, ...]], ...] = RULES,
    max_gap: int = 12,
) -> DataFrame:
    """Licences stated in each document: (doc_id, license, first_word, last_word).

    One row per statement, in words counted from 0.  ``docs`` has doc_id and text; other
    columns are ignored.  A sentence is known when its words and numbers, whatever their
    case, punctuation and line breaks, equal one of ``sentences`` and it stands between
    sentence or line boundaries; ``{}`` in it stands for up to 30 words.  Sentences of one
    rule may have up to ``max_gap`` other words between them.  An SPDX-License-Identifier
    line states its whole expression, such as ``MIT OR Apache-2.0``.  Null and blank texts state nothing; repeated rows are scanned one
    by one.
    """
    ship_package(docs.sparkSession)
    scanner = SentenceRules(sentences, rules, max_gap)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, license_id, first, end - 1)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                for license_id, first, end in scanner.licenses(text or "")
            ]
            ids, names, firsts, lasts = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(firsts, pa.int64()),
                 pa.array(lasts, pa.int64())],
                ["doc_id", "license", "first_word", "last_word"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scanned, "doc_id bigint, license string, first_word bigint, last_word bigint"
    )

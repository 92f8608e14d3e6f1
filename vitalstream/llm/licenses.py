"""Finding licence notices in documents, also where words were changed.

Text and template are aligned like two versions of a file: words that occur
once in both are anchors, the longest rising sequence of them is kept, and the
gaps between are aligned in the same way.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitalstream.llm.common import read_table, ship_package

_CC = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial",
       "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
_GNU = {"gpl-2.0": ("program", "General", "2"), "gpl-3.0": ("program", "General", "3"), "agpl-3.0": ("program", "Affero General", "3"),
        "lgpl-2.1": ("library", "Lesser General", "2.1"), "lgpl-3.0": ("library", "Lesser General", "3")}
#: Notices to look for, by name.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "mit": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "bsd-terms": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-style": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "boost-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
            "for any damages arising from the use of this software.",
    **{f"cc-{key}-4.0": f"Licensed under CC {key.upper()} 4.0." for key in _CC},
    **{f"cc-{key}-4.0-deed": f"This work is licensed under a Creative Commons {name} 4.0 International License." for key, name in _CC.items()},
    **{key: f"This work is licensed under the GNU {kind} Public License, version {version}." for key, (_, kind, version) in _GNU.items()},
    **{f"{key}-or-later": f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
                          f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
                          "any later version." for key, (what, kind, version) in _GNU.items()},
}
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Words in lower case, without punctuation."""
    return _WORD.findall((text or "").lower())


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions where the two agree, rising in both."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if in_template[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:b], a) if in_text[w] == 1 and w in place]
        # longest rising sequence: the smallest end of a sequence of each length, and where each came from
        ends, tops, back = [], [], []
        for n, (_, j) in enumerate(anchors):
            k = bisect_left(ends, j)
            back.append(tops[k - 1] if k else -1)
            ends[k:k + 1], tops[k:k + 1] = [j], [n]
        chain, n = [], tops[-1] if tops else -1
        while n >= 0:
            chain.append(anchors[n])
            n = back[n]
        if chain:
            pairs += chain
            edges = [(a - 1, c - 1), *reversed(chain), (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


def closest(text: list[str], template: list[str], enough: int) -> tuple[int, int, int] | None:
    """``words that agree, first word, word after the last`` of the stretch of ``text`` that fits best.

    For every part of the template from its front, ``row`` holds the most words
    that agree so far, times ``unit``, plus the latest start of a stretch with so many.
    """
    letters, size, unit = np.array(template, dtype=object), len(template), len(text) + 1
    agree = {w: letters == w for w in set(template)}
    row, best, best_fit = np.zeros(size + 1, dtype=np.int64), None, 0.0
    for i, w in enumerate(text):
        if w in agree:
            row = np.maximum(row, i)
            row[1:] = np.maximum(row[1:], np.where(agree[w], row[:-1] + unit, 0))
            row = np.maximum.accumulate(row)
            n, start = divmod(int(row[-1]), unit)
            if n >= enough and (fit := n / (size + i + 1 - start)) > best_fit:
                best, best_fit = (n, start, i + 1), fit
    return best


def may_miss(size: int, least: float) -> int:
    """How many of ``size`` words a copy may lack that keeps ``least`` of them."""
    return size - math.ceil(least * size - 1e-9)


def find_notice(text: list[str], template: list[str], least: float) -> set[tuple[float, int, int]]:
    """``coverage, first word, word after the last`` of every place where ``text`` has ``least`` of ``template``.

    A copy that keeps ``least`` of the words has at least one of any set of
    words that make up more than the rest, so it is enough to align the
    surroundings of the template's rarest words.  Where words repeat, anchors can
    be missing or lead astray, so an incomplete or loose alignment gives way to the closest one.
    """
    wanted, size = Counter(template), len(template)
    spare = may_miss(size, least)
    enough = size - spare
    where: dict[str, list[int]] = {w: [] for w in wanted}
    for i, w in enumerate(text):
        if w in where:
            where[w].append(i)
    if sum(min(n, len(where[w])) for w, n in wanted.items()) < enough:
        return set()
    found, starts = set(), set()
    for w in sorted(wanted, key=lambda w: len(where[w])):
        starts.update(i // size for i in where[w])
        spare -= wanted[w]
        if spare < 0:
            break
    for block in sorted(starts):
        stretches = [(max(0, (block - 1) * size), min(len(text), (block + 2) * size))]
        while stretches:
            a, b = stretches.pop()
            pairs = align(text[a:b], template)
            place = (size, pairs[0][0], pairs[-1][0] + 1) if len(pairs) == size else None
            if not place or place[2] - place[1] > size:
                place = closest(text[a:b], template, enough)
            if place:
                first, end = a + place[1], a + place[2]
                found.add((place[0] / size, first, end))
                stretches += [(i, j) for i, j in ((a, first), (end, b)) if j - i >= enough]
    return found


def notices_in(words: list[str], templates: dict[str, list[str]], least: float) -> list[tuple[str, float, int, int]]:
    """``name, coverage, first word, word after the last`` of each notice, at its most complete place.

    Related licences share most of their words, so a place inside that of a
    notice that fits better is not a notice of its own.
    """
    some, fits = set(words), defaultdict(list)
    for name, template in templates.items():
        if len(some.intersection(template)) >= len(set(template)) - may_miss(len(template), least):
            for coverage, first, end in find_notice(words, template, least):
                fits[round(coverage * len(template) / (len(template) + end - first), 9)].append((name, coverage, first, end))
    best: dict[str, tuple[str, float, int, int]] = {}
    taken = [0] * len(words) if fits else []  # how far the better places reach that have this word
    for fit in sorted(fits, reverse=True):
        own = [place for place in fits[fit] if taken[place[2]] < place[3]]
        for name, coverage, first, end in own:
            taken[first:end] = [max(end, t) for t in taken[first:end]]
            best[name] = min(best.get(name, (name, coverage, first, end)), (name, coverage, first, end), key=lambda p: (-p[1], p[2]))
    return [best[name] for name in templates if name in best]


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """``doc_id, license, coverage, first_word, end_word`` for every notice found in ``docs`` (``doc_id, text``).

    Coverage is the share of the template's words that the text has in order.
    A notice that occurs several times is reported where it is most complete,
    and first of equals.  Where notices of related licences agree with the same
    words, the one that fits best is reported.  Null and empty texts have none; rows that repeat a document are each reported.
    """
    ship_package(docs.sparkSession)
    wanted = {name: words_of(text) for name, text in templates.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                found += [(row, *notice) for notice in notices_in(words_of(text), wanted, least)]
            rows, *columns = zip(*found, strict=True) if found else [[]] * 5
            types = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
                                             ["doc_id", "license", "coverage", "first_word", "end_word"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, license string, coverage double, "
                                 "first_word long, end_word long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))

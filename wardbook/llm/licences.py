"""Licences of source files, from their headers and the licence files above them.

An SPDX identifier names the licence of its file. Else every line that speaks of a licence,
and every passage around such a word as long as a template, is compared with the templates
by the cosine of their TF-IDF word vectors; passages run on over line ends and comment
signs. A word weighs the less, the more of the scanned files have it.
A licence file (LICENSE, COPYING and the like) is compared whole, also with the full texts
of licences, and covers its directory: a file without a notice of its own takes the licence
of the nearest directory above it that has one.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from wardbook.llm import work

# Notices by which projects put their files under a licence, with the names of the SPDX list.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction. The software is provided as is, without warranty of any kind."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met. "
                     "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software "
                "Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the "
                 "terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation; either version 2.1 of the License, or (at your option) any later "
                 "version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                 "terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later "
                 "version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                 "terms of the GNU Affero General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later "
                 "version."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0. Creative Commons Attribution 4.0 International."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
# Licences whose full text is in the folder licence_texts.
TEXTS = ("Apache-2.0 Artistic-1.0-Perl BSD-2-Clause BSD-3-Clause CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 "
         "GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MPL-1.1 MPL-2.0").split()
# Licences that are also put into the head of a file with their full text.
SHORT_TEXTS = ("MIT", "BSD-2-Clause", "BSD-3-Clause")
# Words that a passage must share with a template that has them, with its version number.
NAMES = set("affero apache bsd cc gnu lesser mit mozilla nc".split())
VERSIONS = set("2 2.0 2.1 3 4.0".split())
ANCHORS = set("copyright licence license licensed permission redistribution".split())
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*"
                  r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.I)
SPEAKS = ("license", "licence", "copyright", "spdx", "permission is hereby",
          "redistribution and use")
FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
MIN_COSINE = 0.6


WORD = re.compile(r"[a-z0-9.]*[a-z0-9]")


def full_texts() -> list[tuple[str, str]]:
    """Name and full text of each licence of TEXTS."""
    return [(name, pkgutil.get_data("wardbook.llm", f"licence_texts/{name}.txt").decode())
            for name in TEXTS]


class Templates:
    """TF-IDF vectors of texts, as a list of (template, weight) for each word.

    ``seen`` has the number of files with each word of the texts, out of ``files``. Words
    that no template has weigh as much as a word that no file has.
    """

    def __init__(self, texts: list[tuple[str, str]], seen: dict[str, int], files: int) -> None:
        self.names = [name for name, _ in texts]
        bags = [Counter(WORD.findall(text.lower())) for _, text in texts]
        self.rare = math.log(1 + files) + 1
        self.idf = {word: self.rare - math.log(1 + seen.get(word, 0)) for bag in bags for word in bag}
        self.holders: dict[str, list[tuple[int, float]]] = {}
        self.vectors: list[dict[str, float]] = []
        for number, bag in enumerate(bags):
            length = math.sqrt(sum((n * self.idf[word]) ** 2 for word, n in bag.items()))
            self.vectors.append({word: n * self.idf[word] / length for word, n in bag.items()})
            for word, weight in self.vectors[-1].items():
                self.holders.setdefault(word, []).append((number, weight))
        # For the first anchor word of each template: template, words before it, words in all, names.
        self.anchors: dict[str, list[tuple[int, int, int, set[str]]]] = {}
        for number, (_, text) in enumerate(texts):
            words = WORD.findall(text.lower())
            first = next((n for n, word in enumerate(words) if word in ANCHORS), None)
            if first is not None:
                names = (NAMES | VERSIONS) & set(words) if NAMES & set(words) else set()
                self.anchors.setdefault(words[first], []).append((number, first, len(words), names))

    def nearest(self, passage: str) -> tuple[float, str]:
        """The largest cosine of a lower-case passage with a template, and its licence."""
        dots = [0.0] * len(self.names)
        square = 0.0
        for word, n in Counter(WORD.findall(passage)).items():
            weight = n * self.idf.get(word, self.rare)
            square += weight * weight
            for number, own in self.holders.get(word, ()):
                dots[number] += weight * own
        length = math.sqrt(square) or 1.0
        return max((dot / length, name) for dot, name in zip(dots, self.names, strict=True))


    def within(self, text: str) -> tuple[float, str]:
        """The largest cosine of a template with a passage of its length in a lower-case text."""
        words = WORD.findall(text)
        best = 0.0, ""
        for at, anchor in enumerate(words):
            for number, before, length, names in self.anchors.get(anchor, ()):
                bag = Counter(words[max(0, at - before):at - before + length])
                if names <= bag.keys():
                    own = self.vectors[number]
                    weights = {word: n * self.idf.get(word, self.rare) for word, n in bag.items()}
                    dot = sum(weight * own.get(word, 0.0) for word, weight in weights.items())
                    square = sum(weight * weight for weight in weights.values())
                    best = max(best, (dot / math.sqrt(square), self.names[number]))
        return best


def spdx_licence(text: str) -> str | None:
    """The licence of the first SPDX identifier; "only" and "or later" are left out."""
    found = SPDX.search(text)
    return found and re.sub(r"(-only|-or-later|\+)(?=[\s)]|$)", "", found[1])


def _notices(text: str, whole: bool) -> set[str]:
    """The distinct passages to compare: a licence file whole, else the lines that speak of one."""
    if whole:
        return {text}
    if not any(word in text for word in SPEAKS):
        return set()
    return {line for line in text.split("\n") if any(word in line for word in SPEAKS)}


def files_with(texts: DataFrame, words: set[str]) -> tuple[dict[str, int], int]:
    """How many of ``texts`` (text) have each of the words, and how many there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str | None] = Counter({None: batch.num_rows})
            for text in batch.column("text"):
                found.update(words.intersection(WORD.findall((text.as_py() or "").lower())))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                              pa.array(list(found.values()), pa.int64())],
                                             names=["word", "files"])

    counts = texts.select("text").mapInArrow(count, "word string, files long")
    seen = {r.word: r.files for r in counts.groupBy("word").agg(F.sum("files").alias("files")).collect()}
    return seen, seen.pop(None, 0)


def own_licence(files: DataFrame) -> Callable[..., Column]:
    """A function of text and whether it is a licence file: the licence that it gives itself.

    Null if no notice is near enough to a template. Words weigh by how many of ``files`` have them.
    """
    texts = TEMPLATES + full_texts()
    seen, total = files_with(files, {w for _, text in texts for w in WORD.findall(text.lower())})
    headers = TEMPLATES + [(name, text) for name, text in full_texts() if name in SHORT_TEXTS]
    notices, all_texts = Templates(headers, seen, total), Templates(texts, seen, total)

    def nearest(text: str, whole: bool) -> tuple[float, str]:
        if named := spdx_licence(text):
            return 1.0, named
        text = text.lower()
        passages = _notices(text, whole)
        near = max(map((all_texts if whole else notices).nearest, passages), default=(0.0, ""))
        return max(near, notices.within(text)) if passages and not whole else near

    @F.arrow_udf(StructType().add("score", DoubleType()).add("licence", StringType()))
    def own(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, whole in columns:
            found = []
            for text, file in zip(texts, whole.to_pylist(), strict=True):
                near = nearest(text.as_py() or "", file)
                found.append({"score": near[0], "licence": near[1]} if near[0] >= MIN_COSINE else None)
            yield pa.array(found, pa.struct([("score", pa.float64()), ("licence", pa.string())]))

    return own


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licences(files: DataFrame) -> DataFrame:
    """``path``, ``licence``, ``score`` and ``origin`` of each distinct path.

    ``origin`` is ``header`` for a notice in the file, ``file`` for a licence file, and
    ``inherited`` for the nearest licensed directory above; a file without any has three
    nulls. The whole text of a file is read. Null texts have no notice; rows
    without ``path`` are left out; of texts with the same path the nearest to a template
    counts. ``files`` needs ``path`` and ``text``; other columns are ignored. An empty table
    gives an empty result.
    """
    licence_file = F.regexp_extract("path", "([^/]*)$", 1).rlike(FILES)
    files = files.where("path is not null")
    own = work.written(
        files.select("path", own_licence(files)("text", licence_file).alias("own"))
        .groupBy("path").agg(F.max("own").alias("own"))
        .withColumn("folder", _folder(F.col("path"))), "notices")
    return own.join(_inherited(own, licence_file), "folder", "left").select(
        "path", F.coalesce("own.licence", "above.licence").alias("licence"),
        F.coalesce("own.score", "above.score").alias("score"),
        F.when(F.col("own").isNotNull(), F.when(licence_file, "file").otherwise("header"))
        .when(F.col("above").isNotNull(), "inherited").alias("origin"))


def _inherited(own: DataFrame, licence_file: Column) -> DataFrame:
    """``folder`` and ``above``, the licence of the nearest licensed folder, itself included."""
    licensed = (own.where(F.col("own").isNotNull() & licence_file).groupBy("folder")
                .agg(F.max("own").alias("own")).select(F.col("folder").alias("up"), "own"))
    parts = F.split("folder", "/")
    folders = own.where("own is null").select("folder").distinct()
    upwards = F.transform(F.sequence(F.lit(0), F.size(parts)),
                          lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    return (folders.select("folder", F.posexplode(upwards).alias("depth", "up"))
            .join(licensed, "up").groupBy("folder").agg(F.max_by("own", "depth").alias("above")))

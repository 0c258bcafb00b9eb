"""Licence notices in documents, by family.

Every line of a text is a paragraph, classified by a logistic regression over
its words and word pairs. So is every stretch of a line that is as long as a known
notice and shares most of its words, so that a notice counts the same in a line of any
length. The unknown class is trained on ordinary paragraphs and on notices of other
licences, and a family is reported only above a probability calibrated on held-out
paragraphs and if the notice's own words, its name among them, confirm it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedframe.llm.features import SIZE, AdaGrad, Features, bucket
from feedframe.llm.storage import corpus_table, packed
from feedframe.llm.words import ALPHANUMERIC, TextBlock, Words, find_words, text_blocks, window_ids

#: Notices by which each licence family is known.
NOTICES: dict[str, tuple[str, ...]] = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "epl": (
        "This program is made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "cc-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved. No part of this publication may be reproduced without permission.",
    ),
}
UNKNOWN = "unknown"
#: Notices of licences without a family, which train the unknown class.
OTHER_NOTICES = (
    "Distributed under the Boost Software License, Version 1.0.",
    "SPDX-License-Identifier: BSL-1.0",
    "Licensed under the European Union Public Licence, version 1.2.",
    "SPDX-License-Identifier: EUPL-1.2",
    "Released under the zlib License.",
    "SPDX-License-Identifier: Zlib",
    "This program is licensed under the terms of the Artistic License 2.0.",
    "SPDX-License-Identifier: Artistic-2.0",
    "This work is licensed under the Open Software License, version 3.0.",
    "This is free and unencumbered software released into the public domain.",
    "SPDX-License-Identifier: Unlicense",
    "This file is subject to the terms of the Common Development and Distribution License, version 1.0.",
)
#: Ordinary documents whose paragraphs train the unknown class.
BACKGROUND_TEXTS = 500
VARIANTS = 40
STEPS = 60
#: Share of held-out notices that the calibrated probability must let through.
RECALL = 0.98
#: Share of a paragraph's words, or of a notice's, that must be the same and in order.
CONFIRMED = 0.75


def paragraph_features(ids: np.ndarray, paragraph: np.ndarray, n: int) -> Features:
    """Words and pairs of neighbouring words of each paragraph."""
    pairs = window_ids(ids, 2)
    same = np.flatnonzero(paragraph[1:] == paragraph[:-1])
    return Features(
        np.concatenate((paragraph, paragraph[same])), np.concatenate((bucket(ids, 1), bucket(pairs[same], 2))), n)


def paragraphs(block: TextBlock) -> TextBlock:
    """The lines of all texts of a block; a line ends where the next begins or its text ends."""
    cuts = np.flatnonzero(block.data == 0x0A) + 1
    return TextBlock(block.data, np.unique(np.concatenate((block.offsets, cuts))))


def _probabilities(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def agreement(words: list[bytes], notice: list[bytes]) -> float:
    """The longest common subsequence of two word lists, as a share of the shorter one."""
    row = [0] * (len(notice) + 1)
    for word in words:
        corner = 0
        for j, other in enumerate(notice, 1):
            corner, row[j] = row[j], corner + 1 if word == other else max(row[j], row[j - 1])
    return row[-1] / max(1, min(len(words), len(notice)))


@dataclass
class LicenseModel:
    families: list[str]
    weights: np.ndarray
    threshold: float
    notices: dict[str, list[list[bytes]]]
    #: For each family, the words that no other licence's notices have.
    names: dict[str, set[bytes]]

    def named(self, family: str, words: list[bytes], notice: list[bytes]) -> bool:
        """Whether the words have one that is the family's alone, if the notice has any."""
        own = self.names[family].intersection(notice)
        return not own or not own.isdisjoint(words)

    def confirms(self, family: str, words: list[bytes]) -> bool:
        """Whether a notice of the family is in the paragraph, or the paragraph in a notice."""
        return any(
            len(words) >= min(3, len(notice)) and self.named(family, words, notice) and agreement(words, notice) >= CONFIRMED
            for notice in self.notices[family])


def fit(background: list[str], seed: int = 0) -> LicenseModel:
    """Learn the families from altered notices, and the unknown class from ``background`` texts."""
    random = np.random.default_rng(seed)
    families = [UNKNOWN, *NOTICES]
    ordinary = [line for text in background for line in text.split("\n") if line.strip()]
    filler = " ".join(ordinary).split() or ["text"]
    lines, truth = [], []
    for family, notices in [*NOTICES.items(), (UNKNOWN, OTHER_NOTICES)]:
        for notice in notices:
            for variant in range(VARIANTS):
                words = notice.split()
                if variant:
                    words = [w for w in words if random.random() > 0.08] or words
                    for _ in range(int(random.integers(0, 4))):
                        words.insert(len(words) * int(random.integers(2)), filler[int(random.integers(len(filler)))])
                lines.append(" ".join(words))
                truth.append(families.index(family))
    known = {line.strip() for line in lines}
    ordinary = [line for line in ordinary if line.strip() not in known]
    truth += [0] * len(ordinary)
    block = next(text_blocks(pa.array(lines + ordinary, pa.string()), 1 << 40))
    words, truth = find_words(block, ALPHANUMERIC), np.array(truth)
    seen, features = paragraph_features(words.ids, words.text, len(truth)).numbered()
    apart = random.random(len(truth)) < 0.2
    share = np.where(apart, 0.0, 1 / np.bincount(truth, minlength=len(families))[truth])[:, None]
    weights = np.zeros((len(families), features.size))
    steps = AdaGrad(weights.shape, 0.2)
    for _ in range(STEPS):
        steps.step(weights, features.gradient((np.eye(len(families))[truth] - _probabilities(features.scores(weights))) * share))
    found = _probabilities(features.scores(weights))
    own = found[np.arange(len(truth)), truth][apart & (truth > 0)]
    threshold = float(np.quantile(own, 1 - RECALL)) if len(own) else 0.5
    split = {f: [_words_of(n) for n in notices] for f, notices in NOTICES.items()}
    used = {f: {w for notice in notices for w in notice} for f, notices in split.items()}
    used[UNKNOWN] = {w for notice in OTHER_NOTICES for w in _words_of(notice)}
    names = {f: used[f] - set().union(*[words for other, words in used.items() if other != f]) for f in split}
    learned = np.zeros((len(families), SIZE))
    learned[:, seen] = weights
    return LicenseModel(families, learned, threshold, split, names)


def _words_of(text: str) -> list[bytes]:
    words = find_words(next(text_blocks(pa.array([text]))), ALPHANUMERIC)
    return words.string(0, len(words.start)).split(b" ")


@dataclass
class Hit:
    """A notice of ``family`` in ``size`` words of a line from ``first`` on."""

    line: int
    first: int
    size: int
    family: int
    score: float
    same: float = 0.0


def notices_within(words: Words, model: LicenseModel) -> list[Hit]:
    """Notices in stretches of their own length, the best of those that overlap.

    Only a stretch with enough of a notice's words, in any order, can be confirmed; no other is classified.
    """
    line, hits = words.text, []
    for family, notices in model.notices.items():
        number = model.families.index(family)
        for notice in notices:
            size = len(notice)
            own = find_words(next(text_blocks(pa.array([b" ".join(notice).decode()]))), ALPHANUMERIC).ids
            shared = np.concatenate(([0], np.cumsum(np.isin(words.ids, own))))
            first = np.flatnonzero(shared[size:] - shared[:-size] >= CONFIRMED * size)
            first = first[line[first] == line[first + size - 1]]
            for some in np.array_split(first, len(first) // 4096 + 1):
                ids = words.ids[some[:, None] + np.arange(size)].ravel()
                found = _probabilities(
                    paragraph_features(ids, np.repeat(np.arange(len(some)), size), len(some)).scores(model.weights))
                sure = (found[:, 1:].argmax(axis=1) + 1 == number) & (found[:, number] >= model.threshold)
                for i in np.flatnonzero(sure):
                    stretch = words.string(some[i], size).split(b" ")
                    same = agreement(stretch, notice) if model.named(family, stretch, notice) else 0.0
                    if same >= CONFIRMED:
                        hits.append(Hit(int(line[some[i]]), int(some[i]), size, number, float(found[i, number]), same))
    best: dict[int, list[Hit]] = {}
    for hit in sorted(hits, key=lambda h: (-h.same * h.size, h.size, -h.score, h.first)):
        others = best.setdefault(hit.line, [])
        if all(hit.first + hit.size <= o.first or o.first + o.size <= hit.first for o in others):
            others.append(hit)
    return [hit for others in best.values() for hit in others]


FOUND = pa.struct([("family", pa.string()), ("score", pa.float64()), ("first_char", pa.int32()), ("end_char", pa.int32())])


def _finder(held):
    def find(texts: pa.Array) -> pa.Array:
        model = held.value
        rows: list[list[dict]] = []
        for block in text_blocks(texts):
            base, lines = len(rows), paragraphs(block)
            rows += [[] for _ in range(len(block))]
            words = find_words(lines, ALPHANUMERIC)
            if not len(words.start):
                continue
            hits = notices_within(words, model)
            known = {(hit.line, hit.family) for hit in hits}
            found = _probabilities(paragraph_features(words.ids, words.text, len(lines)).scores(model.weights))
            found[words.counts == 0] = 0
            for line in np.flatnonzero(found[:, 1:].max(axis=1) >= model.threshold).tolist():
                best = int(found[line, 1:].argmax()) + 1
                first, size = int(words.bounds[line]), int(words.counts[line])
                if (line, best) not in known and model.confirms(model.families[best], words.string(first, size).split(b" ")):
                    hits.append(Hit(line, first, size, best, float(found[line, best])))
            for hit in sorted(hits, key=lambda h: (h.first, h.size)):
                whole = hit.size == words.counts[hit.line]
                start = lines.offsets[hit.line] if whole else words.start[hit.first]
                end = lines.offsets[hit.line + 1] if whole else words.end[hit.first + hit.size - 1]
                text = int(np.searchsorted(block.offsets, start, side="right")) - 1
                first = int(((block.data[block.offsets[text] : start] & 0xC0) != 0x80).sum())
                rows[base + text].append({
                    "family": model.families[hit.family], "score": hit.score, "first_char": first,
                    "end_char": first + int(((block.data[start:end] & 0xC0) != 0x80).sum())})
        return pa.array(rows, pa.list_(FOUND))

    return arrow_udf(find, "array<struct<family:string,score:double,first_char:int,end_char:int>>").asNondeterministic()


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add ``licenses``, the licence notices of every whole text with family, probability and place.

    A notice that makes up its line has the place of the line.
    A text without a notice, and a null or empty one, has an empty list.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(packed(docs, "licenses"), "text").withColumn("licenses", _finder(held)("text"))
    return rows.select("doc.*", "licenses")


def background_texts(docs: DataFrame, n: int = BACKGROUND_TEXTS) -> list[str]:
    """About ``n`` ordinary texts, spread evenly over the documents."""
    total = max(1, docs.count())
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    some = docs.where(F.octet_length("text").between(1, 20_000) & (place < n / total)).select("text")
    return some.toArrow()["text"].to_pylist()


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence families named in every document of the corpus."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    found = find_licenses(docs, fit(background_texts(docs)))
    return found.select(
        "doc_id", F.array_sort(F.array_distinct("licenses.family")).alias("families"),
        F.size("licenses").cast("long").alias("n_notices"), "licenses")

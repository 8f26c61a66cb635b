"""License scan: which lines of a corpus state a licence, and of which family.

A paragraph classifier (multinomial logistic regression over sparse word n-grams) proposes a family. It
is trained here, from variations of the families' usual notices and from paragraphs of the corpus, which
make up the unknown class. How sure it must be is calibrated on corpus paragraphs that it was not trained
on. A proposal counts only if a notice of that family is found in the paragraph nearly word for word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.sampling import hashed_sample
from millrace.session import ship_package
from millrace.sources.tables import read_table

#: Corpus texts whose paragraphs stand for the unknown class, at most, and paragraphs taken of these.
FIT_TEXTS = 2_000
FIT_PARAGRAPHS = 10_000
#: Variations of each notice that the classifier learns from.
VARIATIONS = 40
#: Share of a notice's word pairs that a paragraph must hold.
MIN_MATCH = 0.75
MIN_PROBABILITY = 0.5
UNKNOWN = "unknown"

#: Usual notices by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "This project is released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "This software is licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "licensed under the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "agpl": [
        "licensed under the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain under CC0 1.0",
    ],
}
#: Sentences that use the same words and state no licence.
NOT_NOTICES = [
    "He was licensed to drive in this version of the story",
    "The general public may use the work free of charge",
    "Permission to enter the building is granted by the owner",
    "The license of the restaurant was released to the public",
    "Commons and lords met under the new terms",
]

_WORD = re.compile(r"\w+")


def grams(paragraph: str) -> set:
    """The paragraph's distinct words and pairs of neighbouring words, in lower case."""
    words = _WORD.findall(paragraph.lower())
    return {*words, *zip(words, words[1:])}


def _pairs(text: str) -> frozenset:
    return frozenset(g for g in grams(text) if isinstance(g, tuple))


@dataclass(frozen=True)
class LicenseModel:
    """Weights of each known n-gram per class (the last one is unknown), and the calibrated threshold."""

    families: tuple[str, ...]
    weights: dict
    bias: np.ndarray
    threshold: float
    notices: dict[str, tuple[frozenset, ...]]

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family, its probability and the best match with one of its notices; or unknown."""
        found = grams(paragraph)
        known = self.weights.keys() & found
        if not known:
            return UNKNOWN, 0.0, 0.0
        scores = self.bias + sum(self.weights[g] for g in sorted(known, key=str))
        odds = np.exp(scores - scores.max())
        best = int(odds[:-1].argmax())
        probability = float(odds[best] / odds.sum())
        family = self.families[best]
        match = max(len(pairs & found) / len(pairs) for pairs in self.notices[family])
        sure = probability >= self.threshold and match >= MIN_MATCH
        return (family if sure else UNKNOWN), probability, match


def _fit(rows: list[set], labels: np.ndarray, n_classes: int, vocabulary: list, rounds: int = 300, rate: float = 0.1,
         decay: float = 1e-4) -> tuple[dict, np.ndarray]:
    """Multinomial logistic regression over the n-grams of ``vocabulary``, by full-batch Adam steps."""
    number = {g: i for i, g in enumerate(vocabulary)}
    x = np.zeros((len(rows), len(vocabulary) + 1), np.float32)
    x[:, -1] = 1
    for i, row in enumerate(rows):
        x[i, [number[g] for g in row if g in number]] = 1
    wanted = np.eye(n_classes, dtype=np.float32)[labels]
    balance = (1 / np.bincount(labels, minlength=n_classes).clip(1))[labels, None].astype(np.float32) / n_classes
    theta, mean, square = (np.zeros((x.shape[1], n_classes), np.float32) for _ in range(3))
    for step in range(1, rounds + 1):
        z = x @ theta
        p = np.exp(z - z.max(axis=1, keepdims=True))
        slope = x.T @ ((p / p.sum(axis=1, keepdims=True) - wanted) * balance) + decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta = theta - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return {g: theta[i] for g, i in number.items()}, theta[-1]


def fit_licenses(paragraphs: list[str], notices: dict[str, list[str]] = NOTICES, seed: int = 0) -> LicenseModel:
    """Train on variations of ``notices`` and on two thirds of ``paragraphs``; calibrate on the rest.

    Variations lose some words and stand between words of the corpus. Paragraphs that hold a whole notice
    are left out. The threshold is the highest family probability among the calibration paragraphs, and
    ``MIN_PROBABILITY`` at least.
    """
    random = np.random.default_rng(seed)
    families = tuple(notices)
    known = {f: tuple(_pairs(n) for n in texts) for f, texts in notices.items()}
    every = [pairs for texts in known.values() for pairs in texts]
    plain = [p for p in paragraphs if not any(pairs <= grams(p) for pairs in every)]
    filler = [w for p in plain[:500] for w in p.split()[:20]] or ["and"]
    rows, labels = [], []
    for label, family in enumerate(families):
        for notice in notices[family]:
            for i in range(VARIATIONS):
                words = [w for w in notice.split() if i == 0 or random.random() > 0.08]
                around = random.choice(filler, int(random.integers(0, 12))).tolist() if i else []
                cut = int(random.integers(0, len(around) + 1))
                rows.append(grams(" ".join(around[:cut] + words + around[cut:])))
                labels.append(label)
    learned = [*(p for i, p in enumerate(plain) if i % 3), *NOT_NOTICES * VARIATIONS]
    rows += [grams(p) for p in learned]
    labels += [len(families)] * len(learned)
    vocabulary = sorted(set().union(*(grams(n) for texts in notices.values() for n in texts)), key=str)
    weights, bias = _fit(rows, np.array(labels), len(families) + 1, vocabulary)
    model = LicenseModel(families, weights, bias, 0.0, known)
    highest = max((model.classify(p)[1] for p in plain[::3]), default=0.0)
    return LicenseModel(families, weights, bias, min(max(MIN_PROBABILITY, highest), 0.95), known)


def find_notices(text: str | None, model: LicenseModel) -> Iterator[tuple[int, int, str, float, float, str]]:
    """First and last line, family, probability, match and text of each notice in ``text``.

    A line is judged alone first. One that states nothing is joined with the lines after it, up to a blank
    line, a line that states a licence itself, or as many words as the longest notice has, beyond the first line.
    """
    lines = (text or "").split("\n")
    alone = [model.classify(line) for line in lines]
    longest = max(len(pairs) + 1 for notices in model.notices.values() for pairs in notices)
    first = 0
    while first < len(lines):
        last, found, n_words = first, alone[first], 0
        # A notice's first line holds some of its words.
        while found[0] == UNKNOWN and alone[first][1] > 0 and n_words < longest and last + 1 < len(lines):
            if not lines[last + 1].strip() or alone[last + 1][0] != UNKNOWN:
                break
            last += 1
            n_words += len(_WORD.findall(lines[last]))
            found = model.classify("\n".join(lines[first : last + 1]))
        if found[0] == UNKNOWN:
            first += 1
            continue
        while last > first and model.classify("\n".join(lines[first + 1 : last + 1]))[0] == found[0]:
            first += 1  # the notice begins further down
            found = model.classify("\n".join(lines[first : last + 1]))
        yield first, last, *found, "\n".join(lines[first : last + 1])
        first = last + 1


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row for each notice of a known licence in ``docs`` (``doc_id``, ``text``), also if it is wrapped.

    The result has ``doc_id``, ``paragraph`` and ``last_line`` (the notice's first and last line, from 0),
    ``family``, ``probability``, ``notice_match`` and the lines' ``text``. NULL and empty texts have none.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (doc_id, *notice) for doc_id, text in zip(batch["doc_id"], batch["text"]) for notice in find_notices(text, model)
            ]
            if found:
                yield pd.DataFrame(found, columns=columns)

    columns = ["doc_id", "paragraph", "last_line", "family", "probability", "notice_match", "text"]
    schema = "doc_id long, paragraph int, last_line int, family string, probability double, notice_match double, text string"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def license_paragraphs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every licence notice among the documents, with its family."""
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    chosen = F.broadcast(hashed_sample(docs.select("doc_id"), "doc_id", FIT_TEXTS).distinct())
    lines = docs.join(chosen, "doc_id").select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''")
    sample = lines.distinct().orderBy(F.xxhash64("line")).limit(FIT_PARAGRAPHS)
    return scan_licenses(docs, fit_licenses([r["line"] for r in sample.collect()]))

"""Licence statements in documents, found by a trained paragraph classifier.

A paragraph (a line of text) is described by its word runs of one to three
words.  A multinomial logistic regression, sparse in these, gives it a licence
family or none.  A family counts above a confidence that hardly any paragraph
without a licence reaches, if the paragraph also has the word pairs that set a known
statement of that family apart from all others: ``Apache License`` does,
``licensed under the`` and ``version 2`` don't.  Any other paragraph that the model takes for a
licence statement, such as one of a licence not listed here, is ``unknown``.

The model learns from the statements below, shortened and set into other
text, from sentences that only mention licences, and from a bounded sample of
paragraphs.  Null and empty texts have no paragraphs and no licence.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.shingles import BASE, SPACE, mixed, word_hashes
from fretewise.llm.tables import read_corpus_table

UNKNOWN = "unknown"
#: Usual statements of each licence family, and of licences outside them.
STATEMENTS = (
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT license. See LICENSE for details."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache", "This file is licensed to you under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "You should have received a copy of the GNU General Public License along with this program."),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "You should have received a copy of the GNU Lesser General Public License along with this library."),
    ("agpl", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("agpl", "You should have received a copy of the GNU Affero General Public License along with this program."),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "Licensed under the Mozilla Public License, version 2.0."),
    ("creative_commons", "Licensed under CC BY-NC 4.0."),
    ("creative_commons", "This work is licensed under CC BY-SA 4.0."),
    ("creative_commons", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("proprietary", "All rights reserved."),
    ("proprietary", "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher."),
    (UNKNOWN, "This software is provided under the Example License."),
    (UNKNOWN, "Distributed under the terms of the Example Public Licence, version 1.2."),
    (UNKNOWN, "Licensed under the Example License, Version 2.0."),
    (UNKNOWN, "This work is licensed under the Example Public License 2.0."),
    (UNKNOWN, "This program is released under the Example Community License, version 3."),
    (UNKNOWN, "SPDX-License-Identifier: Example"),
    (UNKNOWN, "Released into the public domain."),
)
#: Sentences with words of licence statements that state none.
MENTIONS = (
    "A driving license is needed to rent a car.",
    "The restaurant lost its liquor licence last year.",
    "The fee for a fishing license rose again.",
    "She asked for permission to leave the room.",
    "The general rules apply to the public and to this work.",
    "They reserved a table and paid for it free of charge.",
    "We respect all rights of our readers.",
    "Under the terms of the contract he was free to leave.",
    "The court spoke about copyright and the rights of authors.",
    "You may not use this road in winter.",
)
#: Sampled paragraphs with such words may state a licence, so nothing is learned from them.
DOUBTFUL = re.compile(r"(?i)licen[sc]|copyright|copyleft|rights reserved|public domain|creative commons|\bcc[ -]by|redistribut|permission")
FEATURES = 1 << 14
#: Paragraphs are dealt over so many places by their hash; a sample takes the first ones.
PLACES = 1 << 48
#: Share of a statement's own word pairs that a paragraph of its family has at least, and their least number.
CONFIRMED, LEAST_PAIRS = 0.5, 2
FOUND = pa.list_(pa.struct([("family", pa.string()), ("paragraph", pa.int32()), ("probability", pa.float64()), ("match", pa.float64())]))


def plain(text: str) -> bytes:
    """Punctuation off, so that ``License,`` and ``License`` are one word; line breaks stay."""
    return text.encode().translate(PLAIN)


PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() or b == 0x0A else 0x20 for b in range(256))


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total = total * np.uint64(BASE) + words[k:k + count]
        return mixed(total)


def features_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places in the feature vector that each paragraph sets: paragraph numbers and places."""
    data = plain(text)
    codes, words = np.frombuffer(data, np.uint8), word_hashes(data)
    inside = np.concatenate([[False], ~SPACE[codes]])
    line = np.searchsorted(np.flatnonzero(codes == 0x0A), np.flatnonzero(inside[1:] & ~inside[:-1]))
    found = []
    for n in (1, 2, 3):
        first, last = line[:max(0, len(line) - n + 1)], line[n - 1:]
        places = (runs_of(words, n) % np.uint64(FEATURES)).astype(np.int64)
        found.append((first * FEATURES + places)[first == last])
    every = np.sort(np.concatenate(found))
    return np.divmod(every[np.diff(every, prepend=-1) != 0], FEATURES)


@dataclass
class LicenceModel:
    """Weights by family (the first is ``none``), and the probabilities from which a family, and any licence at all, count."""

    families: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    least: float = 0.5
    least_any: float = 0.5

    def probabilities(self, text: str) -> np.ndarray:
        """One row for each paragraph, one column for each family."""
        line, place = features_of(text)
        count = text.count("\n") + 1
        scores = np.stack([np.bincount(line, own[place], count) for own in self.weights.T], 1) + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def find(self, text: str | None) -> list[dict]:
        """Licence statements of a text, by paragraph."""
        if not text:
            return []
        chances = self.probabilities(text)
        stated = np.flatnonzero((chances[:, 1:].max(1) >= self.least) | (1 - chances[:, 0] >= self.least_any))
        lines, found = text.split("\n") if len(stated) else [], []
        for number in stated.tolist():
            own = chances[number]
            best = int(own[1:].argmax()) + 1
            match = matched(runs_of(word_hashes(plain(lines[number])), 2), self.families[best])
            if own[best] >= self.least and match >= CONFIRMED:
                found.append({"family": self.families[best], "paragraph": number, "probability": float(own[best]), "match": match})
            elif 1 - own[0] >= self.least_any:
                found.append({"family": UNKNOWN, "paragraph": number, "probability": float(1 - own[0]), "match": match})
        return found


def own_pairs(statements: Sequence[tuple[str, str]]) -> list[tuple[str, np.ndarray]]:
    """For each statement, its word pairs that no statement of another family has."""
    pairs = [(family, np.unique(runs_of(word_hashes(plain(text)), 2))) for family, text in statements]
    return [(family, own[~np.isin(own, np.concatenate([x for other, x in pairs if other != family]))]) for family, own in pairs]


STATEMENT_PAIRS = own_pairs(STATEMENTS)


def matched(pairs: np.ndarray, family: str) -> float:
    """The largest share of a statement's own word pairs found among ``pairs``.

    One pair alone, like ``all rights``, is a match only of a statement that has no other.
    """
    shared = [np.isin(own, pairs) for name, own in STATEMENT_PAIRS if name == family]
    return max((float(x.mean()) for x in shared if x.sum() >= max(1, min(LEAST_PAIRS, len(x)))), default=0.0)


def examples(others: Sequence[str], copies: int, seed: int) -> list[tuple[str, str]]:
    """Statements and mentions with words left out and other text around them, and the other paragraphs as they are.

    As many empty paragraphs keep text without any known word from counting as a licence.
    """
    rnd, made = random.Random(seed), [("none", text) for text in others]
    made += [("none", "")] * (copies * len(STATEMENTS))
    for family, text in (*STATEMENTS, *(("none", text) for text in MENTIONS)):
        for _ in range(copies):
            words = [w for w in text.split() if rnd.random() > 0.08]
            around = rnd.choice(others or [""]).split()[:rnd.randrange(8)]
            made.append((family, " ".join([*around, *words] if rnd.random() < 0.5 else [*words, *around])))
    return made


def learn_licences(docs: DataFrame, text: str = "text", max_paragraphs: int = 3_000, copies: int = 12) -> LicenceModel:
    """Fit and calibrate the classifier with at most about ``max_paragraphs`` different paragraphs of ``docs`` that state no licence.

    They are drawn by their hash from all paragraphs of all texts.
    """
    spark = docs.sparkSession
    lines = docs.select(F.explode(F.split(text, "\n")).alias("line")).where(F.octet_length("line") > 0)
    total = lines.agg(F.approx_count_distinct(F.xxhash64("line"))).first()[0]
    bound = int(PLACES * min(1.0, max_paragraphs / max(1, total)))
    drawn = [r.line for r in lines.where(F.pmod(F.xxhash64("line"), F.lit(PLACES)) < bound).distinct().collect()]
    others = sorted(x for x in drawn if not DOUBTFUL.search(x))
    learned, kept = examples(others[::2], copies, 1), examples(others[1::2], copies, 2)
    families = ("none", *dict.fromkeys(family for family, _ in STATEMENTS))
    rows = [(float(families.index(f)), SparseVector(FEATURES, [(int(i), 1.0) for i in features_of(t)[1]])) for f, t in learned]
    fitted = LogisticRegression(family="multinomial", regParam=0.001, maxIter=40, standardization=False).fit(
        spark.createDataFrame(rows, ["label", "features"]).repartition(4))
    weights, bias = fitted.coefficientMatrix.toArray().T, fitted.interceptVector.toArray()
    model = LicenceModel(families, np.ascontiguousarray(weights), bias)
    unstated = np.array([model.probabilities(t)[0] for f, t in kept if f == "none"])
    model.least = min(0.9, max(0.5, float(np.quantile(unstated[:, 1:].max(1), 0.999))))
    model.least_any = min(0.9, max(0.5, float(np.quantile(1 - unstated[:, 0], 0.999))))
    return model


def with_licences(docs: DataFrame, model: LicenceModel, text: str = "text", out: str = "licences") -> DataFrame:
    """``docs`` with ``out``: an array of (``family``, ``paragraph``, ``probability``, ``match``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<family: string, paragraph: int, probability: double, match: double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.find(t.as_py()) for t in texts], FOUND)

    return docs.withColumn(out, find(F.col(text)))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families stated in every document, with the place and probability of the surest statement.

    A statement of a known family comes before any ``unknown`` one.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    surest = F.element_at(F.array_sort(F.transform("licences", lambda x: F.struct(
        (x["family"] == UNKNOWN).alias("unlisted"), (-x["probability"]).alias("order"), x["paragraph"].alias("paragraph"), x["family"].alias("family")))), 1)
    found = with_licences(docs, learn_licences(docs)).withColumn("surest", F.when(F.size("licences") > 0, surest))
    return found.select(
        "doc_id",
        F.coalesce("surest.family", F.lit("none")).alias("family"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("licences", lambda x: x["family"]))), ",").alias("families"),
        F.size("licences").cast("long").alias("n_statements"),
        F.col("surest.paragraph").alias("paragraph"),
        (-F.col("surest.order")).alias("probability"),
    )

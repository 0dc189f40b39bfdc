"""Licence notices in documents, by a trained paragraph classifier.

Every paragraph is described by which word n-grams of known licence notices it contains. A
multinomial logistic regression with a sparsity penalty names the licence family or
"none". It is trained on the notices below, whole and in part, on ordinary sentences that
use the same phrases, and on half of all different paragraphs of the corpus. The probability
a notice must reach is calibrated on the other half; below it a paragraph is ``unknown``. A
confident prediction is also compared with the family's templates, which must share enough of
their n-grams with the paragraph. The corpus is read once, and described, counted and scored
with DataFrame functions. Only the counts of different descriptions reach the regression.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import computed_once, durable, prepare_workers, table, written

# Sentences by which licences are stated, by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
        "This software is licensed under the MIT license.",
        "Distributed under the terms of the MIT License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
        "Licensed under the GPL version 2 or later.",
        "Released under the GPL version 3.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "agpl": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Content is available under CC BY-SA 4.0.",
        "Available under CC-BY-SA 4.0",
        "Licensed under CC-BY-4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0 for non-commercial use only.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "All rights are reserved by the author.",
        "Copyright the authors. All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher.",
    ],
}
# Sentences that share phrases with notices and are none.
ORDINARY = [
    "To the extent possible, we answer every letter within a day.",
    "You may not use the lift except in an emergency.",
    "You may obtain a copy of the timetable at the station.",
    "The terms of the contract were published by the city.",
    "You can change the date and/or the place of the meeting.",
    "The following conditions are met by most of the houses.",
    "The use of this road is free of charge to any person.",
    "The museum shows a copy of this letter and a source of light.",
    "Under the terms of the agreement the work is paid by the hour.",
    "The content is available in the library and the work is nearly done.",
    "He asked for the prior written permission of the owner in any form.",
    "The file is subject to the terms of the court.",
    "The author has waived all the fees for the course.",
    "All rights and duties of the members are listed in the rules.",
    "Two tables are reserved for the guests.",
]
FAMILIES = ["none", *NOTICES]
PARAGRAPH_WEIGHT, CORPUS_WEIGHT = 0.1, 200.0  # in training: of a paragraph of the corpus, and of all of them at most
FALSE_ALARMS = 0.001  # share of held-back paragraphs that may reach the calibrated probability
LEAST_PROBABILITY = 0.5
STEPS, SPARSITY = 400, 0.0003  # of the training
KINDS = 5000  # different descriptions that one task trains on; where there are more, the mean of several regressions is taken
BINS = 10_000  # of probabilities, for their calibration
LEAST_SHARED = 0.6  # of a template's, or the paragraph's, n-grams


def with_ngrams(rows: DataFrame) -> DataFrame:
    """``rows`` and ``grams``: the runs of two and three words of ``body``. Single words
    would match ordinary prose."""
    words = F.filter(F.split(F.lower("body"), r"[^\p{L}\p{N}.+-]+|[.+-]+(?![\p{L}\p{N}])"), lambda w: w != "")
    runs = F.flatten(
        F.transform("words", lambda w, i: F.array(F.concat_ws(" ", F.slice("words", i + 1, 2)), F.concat_ws(" ", F.slice("words", i + 1, 3))))
    )
    return computed_once(computed_once(rows, words=words), grams=F.filter(runs, lambda g: g.contains(" "))).drop("words")


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph`` (its number from 0) ``, body``: the lines of each text."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "body")).where(F.trim("body") != "")


def _examples(spark: SparkSession) -> DataFrame:
    """``label, body``: the notices, whole and as runs of at least four of their words."""
    rows = [(float(FAMILIES.index(family)), notice) for family, notices in NOTICES.items() for notice in notices]
    whole = spark.createDataFrame(rows, "label double, body string")
    words = F.split("body", " ")
    part = whole.select("label", words.alias("w"), F.explode(F.sequence(F.lit(1), F.greatest(F.size(words) - 3, F.lit(1)))).alias("start"))
    part = part.select("label", "w", "start", F.explode(F.array(F.lit(4), F.lit(7), F.lit(12))).alias("n"))
    part = part.select("label", F.concat_ws(" ", F.slice("w", F.col("start"), F.col("n"))).alias("body"))
    # a part that two families have in common teaches neither
    own = part.groupBy("body").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
    return whole.union(own.select("label", "body"))


def fit(signs: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights (sign, family) of a multinomial logistic regression, the last row being the
    families' constants. Proximal gradient steps keep most weights at zero."""
    x = np.hstack((signs, np.ones((len(signs), 1))))
    y = np.eye(len(FAMILIES))[labels]
    share = weights[:, None] / weights.sum()
    step = 4.0 / (share[:, 0] @ (x**2).sum(axis=1))
    w = before = np.zeros((x.shape[1], len(FAMILIES)))
    for k in range(STEPS):
        ahead = w + k / (k + 3) * (w - before)
        p = np.exp(x @ ahead - (x @ ahead).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        new = ahead - step * (x.T @ (share * (p - y)))
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * SPARSITY, 0)
        before, w = w, new
    return w


class LicenceModel:
    """The vocabulary and the templates; once trained, also the regression's weights and the
    calibrated probability."""

    def __init__(self, spark: SparkSession):
        examples = [(int(r[0]), tuple(r[1])) for r in with_ngrams(_examples(spark)).select("label", "grams").collect()]
        whole = spark.createDataFrame([(f, n) for f, notices in NOTICES.items() for n in notices], "family string, body string")
        self.templates: dict[str, list] = {}
        for family, grams in with_ngrams(whole).select("family", F.array_distinct("grams")).collect():
            self.templates.setdefault(family, []).append(grams)
        self.vocabulary = sorted({g for _, grams in examples for g in grams})
        ordinary = spark.createDataFrame([(s,) for s in ORDINARY], "body string")
        ordinary = [tuple(r[0]) for r in with_ngrams(ordinary).select(self.signs(F.col("grams"))).collect()]
        # a part that ordinary sentences have too is no sign of a notice
        examples = [(label, grams) for label, grams in examples if not any(set(grams) <= set(o) for o in ordinary)]
        # most paragraphs have no sign at all, also where the corpus is too small to show it
        known = [(0, (), 500.0), *((label, grams, 1.0) for label, grams in examples), *((0, o, 5.0) for o in ordinary)]
        self.known = [(label, tuple(sorted(set(grams))), weight) for label, grams, weight in known]

    def described(self, docs: DataFrame) -> DataFrame:
        """``doc_id, paragraph, key, body, signs, n_grams`` of every paragraph, ``key`` being a
        hash of its body. The body itself is kept only where there are signs."""
        rows = computed_once(with_ngrams(paragraphs(docs)), signs=F.sort_array(self.signs(F.col("grams"))))
        signed = F.size("signs") > 0
        return written(rows.select(
            "doc_id", "paragraph", F.xxhash64("body").alias("key"), F.when(signed, F.col("body")).alias("body"), "signs",
            F.when(signed, F.size(F.array_distinct("grams"))).otherwise(0).alias("n_grams"),
        ))

    def train(self, described: DataFrame) -> None:
        """Learn from the known notices and sentences and from every different paragraph that
        is not much like a notice: even keys are examples of "none", odd ones calibrate."""
        spark = described.sparkSession
        templates = F.array(*[F.array(*map(F.lit, t)) for own in self.templates.values() for t in own])
        like = F.exists(templates, lambda t: F.size(F.array_intersect("signs", t)) >= 0.5 * F.least(F.size(t), F.col("n_grams")))
        prose = described.select("key", "signs", "n_grams").distinct().where((F.size("signs") == 0) | ~like)
        kinds = durable(prose.groupBy((F.col("key") % 2 == 0).alias("taught"), "signs").agg(F.count("*").alias("n")))
        sizes = {r[0]: r[1] for r in kinds.groupBy("taught").agg(F.sum("n")).collect()}

        each = min(PARAGRAPH_WEIGHT, CORPUS_WEIGHT / sizes.get(True, 1))
        taught = kinds.where("taught")
        parts = taught.count() // KINDS + 1
        empty = spark.range(parts).select(F.col("id").alias("part"), F.array().cast("array<string>").alias("signs"), F.lit(0.0).alias("weight"))
        taught = taught.select(F.pmod(F.xxhash64("signs"), F.lit(parts)).alias("part"), "signs", (F.col("n") * each * parts).alias("weight"))
        known, place = self.known, {g: i for i, g in enumerate(self.vocabulary)}

        def regression(prose: pd.DataFrame) -> pd.DataFrame:
            examples = known + sorted((0, tuple(signs), weight) for signs, weight in zip(prose["signs"], prose["weight"]))
            x = np.zeros((len(examples), len(place)))
            for i, (_, signs, _) in enumerate(examples):
                x[i, [place[g] for g in signs]] = 1
            w = fit(x, np.array([label for label, *_ in examples]), np.array([weight for *_, weight in examples]))
            return pd.DataFrame({"i": np.arange(w.size), "w": w.ravel()})

        prepare_workers(spark)
        fitted = taught.union(empty).groupBy("part").applyInPandas(regression, "i long, w double")
        means = fitted.groupBy("i").agg(F.avg("w")).orderBy("i").collect()
        self.weights = np.array([w for _, w in means]).reshape(-1, len(FAMILIES))

        p = F.array_max(F.slice(self.probabilities(F.col("signs")), 2, len(FAMILIES)))
        held_back = computed_once(kinds.where("not taught"), p=p)
        bins = held_back.groupBy(F.floor(F.col("p") * BINS).alias("bin")).agg(F.max("p"), F.sum("n")).orderBy(F.desc("bin")).collect()
        alarms, self.least = int(FALSE_ALARMS * sizes.get(False, 0)), LEAST_PROBABILITY
        for _, highest, n in bins:
            alarms -= n
            if alarms < 0:
                self.least = float(np.clip(highest, LEAST_PROBABILITY, 0.9))
                break

    def signs(self, grams: Column) -> Column:
        """The n-grams that the model knows, each once."""
        return F.array_distinct(F.filter(grams, lambda g: g.isin(self.vocabulary)))

    def probabilities(self, signs: Column) -> Column:
        """The probability of each family, as an array in the order of ``FAMILIES``."""

        def numbers(values) -> Column:
            return F.expr(f"array({', '.join(f'{v:.17g}D' for v in values)})")

        useful = [(g, w) for g, w in zip(self.vocabulary, self.weights) if w.any()]
        weight = F.create_map(*[x for g, w in useful for x in (F.lit(g), numbers(w))])
        nothing = numbers(np.zeros(len(FAMILIES)))
        return F.aggregate(
            signs,
            numbers(self.weights[-1]),
            lambda total, g: F.zip_with(total, F.coalesce(weight[g], nothing), lambda a, b: a + b),
            lambda total: F.transform(total, lambda v: F.exp(v) / F.aggregate(total, F.lit(0.0), lambda a, b: a + F.exp(b))),
        )


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row per licence notice: ``doc_id, paragraph, family, probability, similarity,
    notice``.

    ``family`` is ``unknown`` where a paragraph speaks of a licence, but the model is not
    sure of the family or no template of it is close enough. Other paragraphs, and null or
    empty texts, have no row. Repeated rows give repeated notices.
    """
    model = LicenceModel(docs.sparkSession)
    described = model.described(docs)
    model.train(described)
    # a paragraph without any sign is none
    scored = computed_once(described.where(F.size("signs") > 0), p=model.probabilities(F.col("signs")))
    best = F.array_max(F.slice("p", 2, len(FAMILIES)))
    name = F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("p", best).cast("int"))
    likely = scored.select("doc_id", "paragraph", "body", "signs", "n_grams", best.alias("probability"), name.alias("likely"), F.col("p")[0].alias("none")).where("none < 0.5")
    templates = F.create_map(*[
        x for family, own in model.templates.items() for x in (F.lit(family), F.array(*[F.array(*map(F.lit, t)) for t in own]))
    ])
    shared = F.transform(
        templates[F.col("likely")],
        lambda t: F.size(F.array_intersect("signs", t)) / F.least(F.size(t), F.col("n_grams")),
    )
    confirmed = (F.col("probability") >= model.least) & (F.col("similarity") >= LEAST_SHARED)
    return likely.withColumn("similarity", F.array_max(shared)).select(
        "doc_id", "paragraph", F.when(confirmed, F.col("likely")).otherwise("unknown").alias("family"), "probability", "similarity",
        F.col("body").alias("notice"),
    )


def licence_notices_job(spark, data_dir) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(table(spark, data_dir, "documents"))

"""Licence notices in documents, paragraph by paragraph, by family.

A logistic regression over the notices' word pairs tells which family a paragraph speaks of, or none.
It learns from excerpts of each family's own notices and from all ordinary paragraphs of the corpus.
Of a longer paragraph that states a licence in passing, only the words that do so are looked at.
A family counts only if it is likelier than ordinary text all but ever makes it seem, and if
the paragraph's word pairs are mostly those of the family's notices.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices of each licence family: how projects refer to it, and telling parts of its text.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache License 2.0. SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License. SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL v3. SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation. SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation. SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License. Licensed under the BSD 2-Clause License. Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, version 2.0. SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ],
    "ISC": [
        "Released under the ISC License. SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "Public domain": [
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    ],
    "Proprietary": [
        "All rights reserved. Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ],
}
FAMILIES = [None, *NOTICES]
WORD = "[a-z0-9]+"
#: What a notice within a longer paragraph must mention.
STATED = "licen[cs]|copyright notice|rights reserved|public domain|gpl|cc by"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def pairs(tokens: Column) -> Column:
    """Neighbouring words, joined by a space; the text's only word if there is just one."""
    both = F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(F.size(tokens) < 2, tokens).otherwise(both)


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with the column ``name``. A filter on the column reads it, where one on a plain
    expression would compute the expression anew for each time that it is mentioned."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its number from 1) and ``text`` of every non-empty line that has a word in ASCII."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    lines = lines.select("doc_id", (F.col("paragraph") + 1).alias("paragraph"), "text")
    return computed_once(lines, "words", words(F.col("text"))).where(F.size("words") > 0)


def _features(rows: DataFrame) -> DataFrame:
    """``features``: which word pairs of any family's notices stand in ``words``. Adds these words' ``pairs`` too."""
    known = notice_pairs(rows.sparkSession).select(F.array_sort(F.array_distinct(F.flatten(F.collect_list("known"))))).first()[0]
    rows = computed_once(rows, "pairs", pairs(F.col("words")))
    return CountVectorizerModel.from_vocabulary(known, "pairs", "features", binary=True).transform(rows)


def _likeliest(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """``family`` (its number) and ``probability`` of the likeliest licence family of each row with ``features``."""
    scored = computed_once(model.transform(rows), "of", vector_to_array("probability")).drop("features", "rawPrediction", "probability", "prediction")
    likeliest = F.array_max(F.slice("of", 2, len(FAMILIES)))
    return scored.withColumn("probability", likeliest).withColumn("family", F.array_position("of", F.col("probability")).cast("int") - 1)


def notice_excerpts(spark) -> DataFrame:
    """Sentences and runs of words from the notices of every family, with the family's number as ``label``."""
    texts = spark.createDataFrame([(FAMILIES.index(f), t) for f, all_ in NOTICES.items() for t in all_], "label int, text string")
    tokens = texts.select("label", words(F.col("text")).alias("all"))
    sizes = tokens.select("label", "all", F.explode(F.array(*map(F.lit, (5, 7, 10, 16, 30, 80)))).alias("length"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - F.col("length") + 1, F.lit(1)))).alias("start")
    cut = sizes.select("label", "all", "length", starts)
    sentences = texts.select("label", F.explode(F.split("text", r"\.\s")).alias("text")).select("label", words(F.col("text")).alias("words"))
    return cut.select("label", F.expr("slice(all, start, length)").alias("words")).union(sentences.where(F.size("words") > 2)).distinct()


def notice_pairs(spark) -> DataFrame:
    """``notices_of``, a family's number, and ``known``, the word pairs of its notices: one row for each family."""
    known = spark.createDataFrame([(FAMILIES.index(f), " \n ".join(t)) for f, t in NOTICES.items()], "notices_of int, notices string")
    return known.select("notices_of", pairs(words(F.col("notices"))).alias("known"))


def _similarity(both: Column, known: Column) -> Column:
    """The share of the word pairs ``both`` that stand in ``known``."""
    return F.size(F.array_intersect(both, known)) / F.size(F.array_distinct(both))


def _best_run(known: Column) -> Column:
    """Where the run of ``known`` pairs is that stands out most: ``weight``, ``first`` and ``last``, positions from 0.

    A known pair counts 1 and any other -1.5, so at least three fifths of a run's pairs are known.
    """
    start = F.struct(*[F.lit(v).alias(k) for k, v in {"weight": 0.0, "first": 0, "last": 0, "here": 0.0, "since": 0, "at": 0}.items()])

    def go_on(run, is_known):
        here = F.greatest(run["here"], F.lit(0.0)) + F.when(is_known, 1.0).otherwise(-1.5)
        since = F.when(run["here"] > 0, run["since"]).otherwise(run["at"])
        better = here > run["weight"]
        return F.struct(
            F.when(better, here).otherwise(run["weight"]).alias("weight"),
            F.when(better, since).otherwise(run["first"]).alias("first"),
            F.when(better, run["at"]).otherwise(run["last"]).alias("last"),
            here.alias("here"), since.alias("since"), (run["at"] + 1).alias("at"),
        )

    return F.aggregate(known, start, go_on)


def stated_in_passing(rows: DataFrame, least_similarity: float) -> DataFrame:
    """``rows`` with ``words`` cut to those that state a licence, in paragraphs that are mostly about other things.

    Such words hold three more known pairs than others outweigh, or are a whole sentence of a notice. All other
    paragraphs keep their words.
    """
    spark = rows.sparkSession
    sentences = [(s,) for texts in NOTICES.values() for t in texts for s in t.split(". ")]
    sentences = spark.createDataFrame(sentences, "text string").agg(F.collect_set(F.array_join(words(F.col("text")), " ")).alias("_sentences"))
    notices = notice_pairs(spark).agg(F.array_distinct(F.flatten(F.collect_list("known"))).alias("_notices")).crossJoin(sentences)
    both = pairs(F.col("words"))
    in_passing = F.lower("text").rlike(STATED) & (_similarity(both, F.col("_notices")) < least_similarity)
    run = F.when(in_passing, _best_run(F.transform(both, lambda pair: F.array_contains("_notices", pair))))
    rows = computed_once(rows.crossJoin(F.broadcast(notices)), "_run", run)  # one row of notices
    rows = rows.withColumn("_said", F.slice("words", F.col("_run.first") + 1, F.col("_run.last") - F.col("_run.first") + 2))
    said = F.array_join("_said", " ")
    states = said.rlike(STATED) & ((F.col("_run.weight") >= 3) | F.array_contains("_sentences", said))
    return rows.withColumn("words", F.when(states, F.col("_said")).otherwise(F.col("words"))).drop("_run", "_said", "_notices", "_sentences")


def ordinary_features(docs: DataFrame, least_similarity: float) -> DataFrame:
    """``features`` of all ordinary paragraphs, and ``n``, how many of them have the same.

    Ordinary are those not even half as similar to any family's notices as ``least_similarity``,
    unless they state a licence in passing.
    """
    most_similarity = least_similarity / 2
    notices = notice_pairs(docs.sparkSession).agg(F.collect_list("known").alias("notices"))
    rows = _features(stated_in_passing(paragraphs(docs), least_similarity)).crossJoin(F.broadcast(notices))  # one row of notices
    of_any = F.size(F.unwrap_udt("features")["indices"]) / F.size(F.array_distinct("pairs"))
    of_one = F.exists("notices", lambda known: _similarity(F.col("pairs"), known) >= most_similarity)
    return rows.where((of_any < most_similarity) | ~of_one).groupBy("features").agg(F.count("*").alias("n"))


def find_licences(docs: DataFrame, least_similarity: float = 0.6) -> DataFrame:
    """Licence notices: ``doc_id``, ``paragraph``, ``family``, ``probability``, ``similarity`` and ``text``.

    One row per paragraph (line) of ``docs`` that is found to be a notice; repeated rows give
    repeated notices; null and empty texts give none. The ordinary text of all ``docs``
    is learned from and calibrates the least probability.
    ``similarity`` is the share of word pairs that stand in the family's notices, of the whole
    paragraph or of the words in it that state the licence.
    """
    spark = docs.sparkSession
    excerpts = _features(notice_excerpts(spark)).select("label", "features", F.lit(1.0).alias("weight"))
    ordinary = ordinary_features(docs, least_similarity).persist()  # read anew in each of the fit's iterations
    # ordinary text weighs no more than all excerpts, however much of it there is
    weight = min(1.0, excerpts.count() / (ordinary.agg(F.sum("n")).first()[0] or 1))
    learn = excerpts.unionByName(ordinary.select(F.lit(0).alias("label"), "features", (F.col("n") * weight).alias("weight")))
    model = LogisticRegression(maxIter=40, regParam=1e-4, family="multinomial", standardization=False, weightCol="weight").fit(learn)
    # rounded, so that few values are counted
    seen = _likeliest(model, ordinary).agg(F.percentile(F.round("probability", 4), F.lit(0.999), F.col("n"))).first()[0]
    ordinary.unpersist()
    least = min(max(seen or 0.0, 0.3), 0.7)  # the comparison with notices below confirms

    likely = _likeliest(model, _features(stated_in_passing(paragraphs(docs), least_similarity))).where(F.col("probability") >= least)
    similarity = _similarity(F.col("pairs"), F.col("known"))
    family = F.element_at(F.array(*map(F.lit, FAMILIES[1:])), F.col("family"))
    return (
        likely.join(F.broadcast(notice_pairs(spark)), F.col("family") == F.col("notices_of"))
        .withColumn("similarity", similarity)
        .where(F.col("similarity") >= least_similarity)
        .select("doc_id", "paragraph", family.alias("family"), "probability", "similarity", "text")
    )

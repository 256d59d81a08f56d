"""Find license notices in documents, also when one of their words was changed.

Texts are compared by runs of words, without case and punctuation: notices of
TOLERANT or more words by runs of two, so one changed word costs two runs at most,
shorter ones by runs of five.  A text is looked at in overlapping windows twice as
long as a template, one template length apart, so every notice lies whole in some
window.  MinHash bands of the windows retrieve templates; then the share of the
template's runs that the window really contains decides.

A window with 80% of a template has a similarity of at least 0.8 / 2.2 to it.
With BANDS bands of one hash each, it is missed with a probability of at most
(1 - 0.8 / 2.2) ** BANDS, about 2 in 100,000.  Bands are computed for windows in
which five words in a row stand as in a template; of TOLERANT words with one
changed, five in a row are always left.

A notice of fewer than five words has its whole word sequence as its only run,
and windows of just as many words are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendwise.llm.columns import let, text_of

WORDS = 5
TOLERANT = 11
BANDS = 24
WINDOWS = "array<struct<run_words: int, length: int, start: int, words: array<bigint>>>"

# Common notices and opening passages of public licenses.
NOTICES = {
    "All rights reserved": ["All rights reserved"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "under the MIT License",
        "The MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
        "SPDX-License-Identifier: MIT",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2",
                "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3",
                "SPDX-License-Identifier: GPL-3.0"],
    "GPL": ["under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: LGPL"],
    "AGPL": ["GNU Affero General Public License",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: AGPL"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES",
            "under the BSD License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
}


def notices(spark: SparkSession) -> DataFrame:
    """The known notices as templates: license, text."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
            for name, texts in NOTICES.items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def word_hashes(text: str) -> Column:
    """Hashes of the words in order; text without a word has none."""
    words = F.split(F.btrim(F.regexp_replace(F.lower(text_of(text)), r"[^\p{L}\p{N}]++", " ")), " ", -1)
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def word_runs(hashes: Column, size: int = WORDS) -> Column:
    """Hashes of all runs of ``size`` words; null for fewer words."""
    return F.when(F.size(hashes) >= size, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size)))))


def signature(runs: Column) -> Column:
    """The smallest hash of the runs in each band."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda band: F.array_min(F.transform(runs, lambda run: F.xxhash64(run, band))))


def runs_of(words: Column, run_words: Column) -> Column:
    """The runs of as many words as the column ``run_words`` says."""
    return F.coalesce(*(F.when(run_words == n, word_runs(words, n)) for n in range(1, WORDS + 1)))


def scan_licenses(documents: DataFrame, templates: DataFrame, least: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and license found: doc_id, license, containment, first_word.

    ``templates`` (license, text) is a small table of notices.
    ``containment`` is the best share of a template's runs found in one window,
    ``first_word`` the number of the word where the notice's first undisturbed words
    begin.  Where notices of several licenses begin at the same word, those that fit
    best count.  Null text has no license; rows that repeat an id count as one document.
    """
    n = F.size("words")
    wanted = (templates.select("license", word_hashes("text").alias("words")).where(n > 0)
              .withColumn("run_words", F.when(n >= TOLERANT, 2).otherwise(F.least(n, F.lit(WORDS))))
              .withColumn("length", n - F.col("run_words") + 1)
              .withColumn("template", F.array_distinct(runs_of(F.col("words"), F.col("run_words"))))
              .withColumn("starts", F.coalesce(word_runs(F.col("words")), "template")))
    # Templates are configuration: their runs become a set inside the scan.
    rows = wanted.collect()
    known = sorted({run for r in rows if len(r["words"]) >= WORDS for run in r["starts"]})
    short = {size: sorted({r["template"][0] for r in rows if len(r["words"]) == size}) for size in range(1, WORDS)}
    shapes = sorted({(r["run_words"], r["length"]) for r in rows if len(r["words"]) >= WORDS})
    bands = (wanted.withColumn("signature", signature(F.col("template"))).drop("words")
             .select("*", F.posexplode("signature").alias("band", "low")).drop("signature"))

    def window(hashes: Column, run_words: int, length: int, start: Column, runs: int) -> Column:
        """``runs`` runs from a start."""
        return F.struct(F.lit(run_words).alias("run_words"), F.lit(length).alias("length"), start.alias("start"),
                        F.slice(hashes, start + 1, runs + run_words - 1).alias("words"))

    def windows_of(hashes: Column, hits: Column, run_words: int, length: int) -> Column:
        """The windows for templates of this shape that hold a hit; each hit lies in two."""
        last = F.transform(hits, lambda i: F.floor(i / length).cast("int"))
        numbers = F.array_union(last, F.transform(last, lambda k: F.greatest(k - 1, F.lit(0))))
        return F.transform(numbers, lambda k: window(hashes, run_words, length, k * length, 2 * length))

    def positions(runs: Column, wanted_runs: list[int]) -> Column:
        """Where one of the wanted runs begins."""
        return F.filter(F.transform(runs, lambda run, i: F.when(run.isin(wanted_runs), i)), lambda i: i.isNotNull())

    def short_windows(hashes: Column, size: int) -> Column:
        """The windows that equal a notice of ``size`` words."""
        return F.transform(positions(word_runs(hashes, size), short[size]), lambda i: window(hashes, size, 1, i, 1))

    def all_windows(hashes: Column) -> Column:
        parts = [let(positions(word_runs(hashes), known), lambda hits: F.flatten(
            F.array(*(windows_of(hashes, hits, *shape) for shape in shapes))))] if shapes else []
        parts += [short_windows(hashes, size) for size in short if short[size]]
        none = F.array().cast(WINDOWS)
        return F.flatten(F.array(none, *(F.coalesce(part, none) for part in parts)))

    windows = documents.select(F.col(doc_id).alias("doc_id"), F.inline(let(word_hashes(text), all_windows)))
    inside = windows.withColumn("inside", runs_of(F.col("words"), F.col("run_words")))
    found = (inside.select("*", F.posexplode(signature(F.col("inside"))).alias("band", "low"))
             .join(F.broadcast(bands), ["run_words", "length", "band", "low"])
             .withColumn("containment", F.size(F.array_intersect("template", "inside")) / F.size("template"))
             .where(F.col("containment") >= least))
    begins = F.coalesce(word_runs(F.col("words")), "inside")
    first = F.array_min(F.transform(F.array_intersect("starts", begins), lambda run: F.array_position(begins, run)))
    found = found.select("doc_id", "license", "containment", (F.col("start") + first - 1).alias("first_word"))
    best = F.max("containment").over(Window.partitionBy("doc_id", "first_word"))
    return (found.distinct().withColumn("best", best).where("containment = best")
            .groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"),
                 F.min_by("first_word", F.struct(-F.col("containment"), "first_word")).alias("first_word")))

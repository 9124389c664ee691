"""Licence notices in texts, found by their words.

Texts and templates are read as windows of words, each half over the next.
Every window has a MinHash signature over its pairs of adjacent words, and each
hash is a band: a template is retrieved where one of them agrees. A notice of
three words, the shortest, shares 2 of a window's 11 pairs and is then missed
with a chance of (9/11)^64, less than 3 in a million; longer ones still less. A
retrieved template counts as found if the words around the window contain at
least four fifths of its pairs.

A signature can agree only in a pair that some template has, and a notice always
leaves two such pairs in a row. Windows without them are left out before any
signature is computed, and those whose signature no template shares right after, so
that only places that look like a notice are stored and shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.session import checkpoint_dir

WINDOW, STEP, BANDS = 12, 6, 64
CONTAINED = 0.8
#: Distinct word pairs of all templates together, at most.
MOST_PAIRS = 200_000

#: Notices by SPDX identifier: the usual wordings and headers, and the passage by
#: which a full text is known. Texts of whole licences can be given as well.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
                   "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted", "SPDX-License-Identifier: ISC"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
                "GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2",
                "GNU General Public License Version 2, June 1991"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights",
                "SPDX-License-Identifier: CC0-1.0"],
    "proprietary": ["All rights reserved"],
}


def notice_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts],
                                 "license string, template string")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _pairs(words: Column) -> Column:
    return F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _signature(pairs: Column) -> Column:
    """One key per band."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.struct(
        b.alias("band"), F.array_min(F.transform(pairs, lambda p: F.xxhash64(p, b))).alias("low")))


def find_licenses(documents: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, licenses)`` of every row; ``licenses`` lists ``license`` and
    ``contained``, the share of the template's word pairs found in one place.

    ``templates`` has the columns ``license`` and ``template``; templates of fewer
    than two words are ignored. A null or empty text has no licence. Rows that
    repeat an id stay apart. Letter case and punctuation do not matter. Of
    notices that share most words, only the best contained are listed.
    """
    checkpoint_dir(documents.sparkSession)
    templates = (templates.select("license", "template").distinct().withColumn("template_id", F.xxhash64("license", "template"))
                 .withColumn("words", _words(F.col("template"))).filter(F.size("words") > 1)
                 .withColumn("all_pairs", F.array_distinct(_pairs(F.col("words"))))
                 .select("template_id", "license", "words", "all_pairs"))
    known = [r[0] for r in templates.select(F.explode("all_pairs")).distinct().limit(MOST_PAIRS + 1).collect()]
    if len(known) > MOST_PAIRS:
        raise ValueError(f"the templates have more than {MOST_PAIRS} word pairs")
    longest = templates.agg(F.max(F.size("words"))).first()[0] or 0
    starts = F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(STEP)))
    # a run of 7 words always lies whole in one window of a text
    pieces = (templates.withColumn("at", starts).filter("at = 1 or at < size(words)")
              .withColumn("piece", _pairs(F.slice("words", F.col("at"), STEP + 1))).filter(F.size("piece") > 0)
              .select("template_id", F.explode(_signature(F.col("piece"))).alias("key"))
              .select("template_id", "key.band", "key.low").distinct())
    lows = [r[0] for r in pieces.select("low").distinct().collect()]  # bounded by the number of word pairs

    index = F.filter(F.transform("known", lambda k, i: F.when(
        k & (F.coalesce(F.get("known", i + 1), F.lit(False)) | (F.size("known") == 1)), F.floor(i / STEP).cast("int"))),
        lambda i: i.isNotNull())
    windows = F.array_distinct(F.concat("near", F.transform("near", lambda i: F.greatest(i - 1, F.lit(0)))))
    around = lambda i: F.slice(F.col("pairs"), F.greatest(i * STEP + 1 - longest, F.lit(1)), F.lit(WINDOW + 2 * longest))
    window = lambda i: F.slice("pairs", i * STEP + 1, F.lit(WINDOW - 1))
    shared = lambda i: F.exists(_signature(window(i)), lambda key: key["low"].isin(lows))
    scanned = (documents.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                                _words(F.coalesce(text_col, F.lit(""))).alias("words"))
               .withColumn("pairs", _pairs(F.col("words")))
               .withColumn("known", F.transform("pairs", lambda p: p.isin(known)))
               .withColumn("near", index).withColumn("near", windows)
               .withColumn("near", F.filter("near", shared))
               .select("_row", "_id", F.transform("near", lambda i: F.struct(
                   window(i).alias("pairs"), around(i).alias("around"))).alias("windows"))
               .checkpoint())
    keyed = (scanned.select("_row", F.posexplode("windows").alias("window", "w"))
             .withColumn("key", F.explode(_signature(F.col("w.pairs")))))
    # the check of the number of word pairs bounds what is broadcast
    retrieved = (keyed.select("_row", "window", "key.band", "key.low").join(F.broadcast(pieces), ["band", "low"])
                 .select("_row", "window", "template_id").distinct())
    contained = F.size(F.array_intersect("all_pairs", "around")) / F.size("all_pairs")
    checked = (retrieved.join(scanned.select("_row", F.posexplode("windows").alias("window", "w"))
                              .select("_row", "window", "w.around"), ["_row", "window"])
               .join(templates.drop("words"), "template_id").withColumn("contained", contained)
               .filter(F.col("contained") >= CONTAINED))
    best = F.max("contained").over(Window.partitionBy("_row", "window"))
    listed = (checked.withColumn("best", best).filter("contained = best")
              .groupBy("_row", "license").agg(F.max("contained").alias("contained"))
              .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("license", "contained"))).alias("licenses")))
    none = F.array().cast("array<struct<license:string,contained:double>>")
    return scanned.select("_row", "_id").join(listed, "_row", "left").select(
        F.col("_id").alias(id_col), F.coalesce("licenses", none).alias("licenses"))


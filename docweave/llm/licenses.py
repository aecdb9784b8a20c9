"""Find license notices in documents with MinHash bands over text windows.

Only DataFrame expressions are used. Runs of five words that stand in no
template cannot add to a match, so they are dropped first. Templates of like
length share windows of their own, sketched over the runs of these templates
alone: a short notice is found beside a whole license text, too. A window is
compared with a template if they agree in any band. Exact containment of the
template's runs then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.llm.common import row_keys, staged, words_of

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WIDTH = 5
#: Bands of one minimum each. A window holds at most four times the runs of its
#: shortest template, so that a match shares at least 0.8 / 4.2 of all runs with it:
#: they meet with a probability of 1 - 1e-6, and mostly of far more.
BANDS = 64
CONTAINED = 0.8

#: Notices by which documents and source files state their license, and texts of short licenses.
NOTICES = [
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
            "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
            "Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                  "binary, for any purpose, commercial or non-commercial, and by any means."),
]
KEY = ["id_key", "text_key"]


def notice_templates(spark: SparkSession) -> DataFrame:
    """``NOTICES`` as a table (license, notice)."""
    return spark.createDataFrame(NOTICES, "license string, notice string")


def runs(text: Column) -> Column:
    """Hashes of all runs of ``WIDTH`` words; a shorter text has none."""
    return F.transform(F.array(words_of(text, SEPARATORS)), lambda words: F.when(
        F.size(words) >= WIDTH, F.transform(F.sequence(F.lit(1), F.size(words) - WIDTH + 1),
                                            lambda k: F.xxhash64(F.slice(words, k, WIDTH)))))[0]


def minima(column: str) -> Column:
    """The least value of ``column`` under each of ``BANDS`` hash functions."""
    return F.array(*[F.min(F.xxhash64(F.lit(k), F.col(column))) for k in range(BANDS)])


def find_notices(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices in whole texts: id, ``license``, ``first_word``,
    ``last_word`` and ``contained``, the share of the notice that was found.

    ``templates`` has license and notice. Null, empty and short texts hold no
    notice, and templates under five words find none. A whole license text is
    reported beside the shorter notices that it holds. Rows equal in id and text
    are one document.
    """
    notices = (templates.select("license", F.xxhash64("notice").alias("template"), F.explode(runs(F.col("notice"))).alias("run"))
               .distinct())
    sizes = notices.groupBy("license", "template").agg(F.count("*").alias("size"), minima("run").alias("bands"))
    # templates of more than half of ``step`` runs and at most ``step``
    sizes = staged(sizes.withColumn("step", F.pow(F.lit(2), F.ceil(F.log2("size"))).cast("long")), "license_sizes")
    notices = staged(notices.join(sizes.select("template", "license", "step"), ["template", "license"]), "license_runs")
    places = (docs.select(F.col(id_col).alias("id"), *row_keys(docs, id_col, text_col), runs(docs[text_col]).alias("runs"))
              .select("id", *KEY, F.posexplode_outer("runs").alias("at", "run")))
    hits = staged(places.join(notices.select("run", "step").distinct(), "run").distinct(), "license_hits")
    # windows of two steps, one step apart, so that a notice lies whole in one of them
    number = F.floor(F.col("at") / F.col("step"))
    windows = hits.withColumn("window", F.explode(F.array(number, number - 1)))
    sketches = windows.groupBy(*KEY, "step", "window").agg(minima("run").alias("bands"))
    met = (sketches.select(*KEY, "step", "window", F.posexplode("bands").alias("band", "low"))
           .join(sizes.select("license", "template", "size", "step", F.posexplode("bands").alias("band", "low")), ["step", "band", "low"])
           .select(*KEY, "step", "window", "license", "template", "size").distinct())
    found = (met.join(windows, [*KEY, "step", "window"]).join(notices.select("license", "template", "run"), ["license", "template", "run"])
             .groupBy("id", *KEY, "license", "template", "size", "window")
             .agg(F.countDistinct("run").alias("found"), F.min("at").alias("first_word"),
                  (F.max("at") + WIDTH - 1).alias("last_word"))
             .filter(F.col("found") >= CONTAINED * F.col("size"))
             .groupBy("id", *KEY, "license", "template", "first_word")
             .agg(F.max("last_word").alias("last_word"), F.max(F.col("found") / F.col("size")).alias("contained")))
    # a window's edge can show the end of a notice that the window before holds whole
    before = Window.partitionBy(*KEY, "template").orderBy("first_word").rowsBetween(Window.unboundedPreceding, -1)
    return (found.withColumn("seen_to", F.coalesce(F.max("last_word").over(before), F.lit(-1)))
            .filter("last_word > seen_to").select("id", "license", "first_word", "last_word", "contained"))

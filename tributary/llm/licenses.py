"""License notices in documents, retrieved by MinHash over overlapping windows and confirmed by exact shingles.

A notice of ``s`` shingles is looked for in windows of ``2 * s`` shingles that start every ``s``.  Wherever it stands, one
window holds all of it, so at least half of that window's shingles are its own.  With a band for each of 20 permutations
such a window misses the notice with a probability below one in a million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import computed_once, read_table, saved

#: The parts of a Creative Commons license, as initials and in full.
_COMMONS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: The GNU licenses by name and version.
_GNU = {"GPL": ("General", ("2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
#: The usual wordings of each license's notice: lines that name it, and sentences of its text.  None has fewer than four words.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "under the Apache License 2.0", "under the Apache 2.0 License",
                   "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("Released under the MIT License.", "under the MIT License", "the terms of the MIT License", "The MIT License (MIT)",
            "MIT License Copyright (c)", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "BSD-2-Clause": ("under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": ("under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
                     "may be used to endorse or promote products derived from this software without specific prior written permission"),
    "ISC": ("under the ISC License", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"),
    "CC0-1.0": ("under CC0 1.0", "Creative Commons Zero v1.0", "SPDX-License-Identifier: CC0-1.0"),
    **{f"CC-{short}-4.0": (f"Licensed under CC {short} 4.0.", f"under CC {short} 4.0", f"Creative Commons {name} 4.0",
                           f"SPDX-License-Identifier: CC-{short}-4.0") for short, name in _COMMONS.items()},
    **{f"{short}-{version if '.' in version else version + '.0'}": (
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"the GNU {name} Public License, version {version}", f"GNU {name} Public License v{version}", f"under the GNU {short} v{version}",
        f"the GNU {name} Public License as published by the Free Software Foundation, either version {version}",
        f"the GNU {name} Public License as published by the Free Software Foundation, version {version}",
        f"SPDX-License-Identifier: {short}-{version}") for short, (name, versions) in _GNU.items() for version in versions},
}
SHINGLE_WORDS = 4
BANDS = 20
#: The share of a notice's shingles that a window must have.
CONTAINMENT = 0.8
#: What stands between words.
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def word_shingles(text: Column) -> Column:
    """Hashes of each run of four lower-cased words, in order; the whole text if it has fewer, none for a null."""
    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))).otherwise(
            F.array().cast("array<bigint>"))

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda w: w != "")
    # As the element of an array, the words are split once and not for each shingle.
    return F.transform(F.array(words), shingles)[0]


def _band_keys(shingles: Column) -> Column:
    """The smallest value under each permutation."""
    seeds = F.array(*(F.lit(i) for i in range(BANDS)))
    return F.transform(seeds, lambda seed: F.array_min(F.transform(shingles, lambda x: F.xxhash64(seed, x))))


def license_notices(spark: SparkSession, docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, license, first_word, share`` for each notice found in a document.

    ``notices`` gives the wordings of each license.  ``share`` is the part of a wording's distinct four-word shingles that
    stand together, 0.8 at least, and ``first_word`` the number of the word at which the first of them starts, from 0.
    Of a wording that ends in a version, both ends must be there, as they tell the name and the version.  A license that is found several times gives the best place, then the
    first.  Case, white space and punctuation don't matter.  Null texts have no notices, rows
    without an id are left out, and rows that repeat an id count as one document.
    """
    notices = notices or NOTICES
    listed = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice"))
                       for name, texts in notices.items() for text in texts))
    names = spark.range(1).select(F.inline(listed))
    versioned = F.col("notice").rlike(r"[0-9]\W*$")
    templates = saved(spark, names.select("license", versioned.alias("versioned"), F.array_distinct(
        word_shingles(F.col("notice"))).alias("own")).select(
        "license", "own", F.when(F.col("versioned"), F.array(F.get("own", F.lit(0)), F.element_at("own", -1))).alias("ends"),
        F.size("own").alias("length"), _band_keys(F.col("own")).alias("keys")), "notices")
    # As many rows as there are notices.
    known = templates.select("own", "length").collect()
    every = F.array(*(F.lit(x) for x in sorted({x for row in known for x in row["own"]})))
    lengths = F.array(*(F.lit(n) for n in sorted({row["length"] for row in known})))

    texts = docs.select(F.col(id_col).alias("id"), computed_once(word_shingles(F.col(text_col))).alias("shingles")).where("id IS NOT NULL")
    # A window can share a minimum with a notice only if it has a shingle of one.
    marked = saved(spark, texts.where(F.arrays_overlap("shingles", every)), "marked-texts")
    windows = marked.select("id", "shingles", F.explode(lengths).alias("length")).select(
        "id", "length", "shingles", F.explode(F.expr("sequence(0, size(shingles) - 1, length)")).alias("at")).select(
        "id", "length", "at", computed_once(F.expr("slice(shingles, at + 1, 2 * length)")).alias("part")).where(F.arrays_overlap("part", every))
    keyed = windows.select("id", "length", "at", "part", F.posexplode(_band_keys(F.col("part"))).alias("band", "key"))
    bands = templates.select("license", "own", "ends", "length", F.posexplode("keys").alias("band", "key"))
    found = keyed.join(F.broadcast(bands), ["length", "band", "key"]).where(
        "ends IS NULL OR size(array_except(ends, part)) = 0").select(
        "id", "license", (F.size(F.array_intersect("own", "part")) / F.col("length")).alias("share"),
        (F.col("at") + F.expr("array_position(transform(part, x -> array_contains(own, x)), true)") - 1).alias("first_word"))
    best = found.where(F.col("share") >= CONTAINMENT).groupBy("id", "license").agg(
        F.max(F.struct("share", (-F.col("first_word")).alias("before"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "license", (-F.col("best.before")).cast("long").alias("first_word"),
                       F.col("best.share").alias("share"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license notices of every document that has one."""
    return license_notices(spark, read_table(spark, base_dir, "documents"))


#: Documents that hold a known notice word for word, by plain search.
DOCUMENTS_WITH_NOTICE_SQL = " UNION ".join(
    f"SELECT doc_id, '{name}' AS license FROM documents WHERE contains("
    f"' ' || regexp_replace(lower(text), '{BETWEEN_WORDS}', ' ', 'g') || ' ', ' ' || trim(regexp_replace("
    f"lower('{notice}'), '{BETWEEN_WORDS}', ' ', 'g')) || ' ')"
    for name, notices in NOTICES.items() for notice in notices)

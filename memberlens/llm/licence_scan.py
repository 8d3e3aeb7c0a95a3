"""Find the licence of every file: from its own notice, else from the nearest directory above.

Known notices are short statements, file headers and the openings of the licence
texts.  Around each word that announces a licence, a text is laid under every notice
that has the same word, and as many words as the notice has are compared with it as
TF-IDF vectors over the notices' vocabulary; the notice with the largest cosine is the
licence.  A licence file speaks for its directory, and files without a notice take the
licence of the nearest directory that has one.

Only built-in SQL functions run.  A null or empty text has no notice; a file with a
null path inherits nothing.  Ties go to the longer notice, then to the licence that
sorts first.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} License as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_STREET = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_GNU_OPENING = (
    "GNU {0} LICENSE Version {1} Free Software Foundation, Inc. {2} Everyone is permitted to copy and distribute verbatim "
    "copies of this license document, but changing it is not allowed."
)
_CC_TERMS = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
    "Creative Commons {} 4.0 International Public License"
)

# Licences by their usual statements, file headers and the openings of their texts.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction',
    ),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    ("GPL-1.0", _GNU_HEADER.format("This program", "General Public", "1")),
    ("GPL-1.0", _GNU_OPENING.format("GENERAL PUBLIC", "1, February 1989 Copyright (C) 1989", _STREET)),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _GNU_HEADER.format("This program", "General Public", "2")),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "version 2 as published by the Free Software Foundation.",
    ),
    ("GPL-2.0", _GNU_OPENING.format("GENERAL PUBLIC", "2, June 1991 Copyright (C) 1989, 1991", _STREET)),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU_HEADER.format("This program", "General Public", "3")),
    ("GPL-3.0", _GNU_OPENING.format("GENERAL PUBLIC", "3, 29 June 2007 Copyright (C) 2007", "https://fsf.org/")),
    ("LGPL-2.0", _GNU_HEADER.format("This library", "Library General Public", "2")),
    ("LGPL-2.0", _GNU_OPENING.format("LIBRARY GENERAL PUBLIC", "2, June 1991 Copyright (C) 1991", _STREET)),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", _GNU_HEADER.format("This library", "Lesser General Public", "2.1")),
    ("LGPL-2.1", _GNU_OPENING.format("LESSER GENERAL PUBLIC", "2.1, February 1999 Copyright (C) 1991, 1999", _STREET)),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", _GNU_HEADER.format("This library", "Lesser General Public", "3")),
    ("LGPL-3.0", _GNU_OPENING.format("LESSER GENERAL PUBLIC", "3, 29 June 2007 Copyright (C) 2007", "https://fsf.org/")),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", _GNU_HEADER.format("This program", "Affero General Public", "3")),
    ("AGPL-3.0", _GNU_OPENING.format("AFFERO GENERAL PUBLIC", "3, 19 November 2007 Copyright (C) 2007", "https://fsf.org/")),
    ("MPL-2.0", "This source code is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", _CC_TERMS.format("Attribution")),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", _CC_TERMS.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", _CC_TERMS.format("Attribution-NonCommercial")),
)
NOTICES += tuple((licence, f"SPDX-License-Identifier: {licence}") for licence in sorted({licence for licence, _ in NOTICES}))
THRESHOLD = 0.8
_ANNOUNCES = r"^(licensed?|permission)$"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+"), "")


def _vectors(notices: tuple) -> tuple[list[tuple], dict[str, float]]:
    """Each notice once per announcing word in it: that word, its offset, the notice's length, licence and weights; and all words' rarity."""
    texts = [re.findall(r"[^\W_]+", text.lower().replace("licence", "license")) for _, text in notices]
    used = Counter(term for terms in texts for term in set(terms))
    rarity = {term: math.log((1 + len(notices)) / (1 + n)) + 1 for term, n in used.items()}
    rows = []
    for (licence, _), terms in zip(notices, texts, strict=True):
        weights = {term: n * rarity[term] for term, n in Counter(terms).items()}
        length = math.hypot(*weights.values())
        weights = {term: weight / length for term, weight in weights.items()}
        rows += [(term, at, len(terms), licence, list(weights), weights) for at, term in enumerate(terms) if re.match(_ANNOUNCES, term)]
    return rows, rarity


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def own_licences(documents: DataFrame, notices: tuple = NOTICES) -> DataFrame:
    """``doc_id``, ``licence`` and ``score`` of the files (``doc_id``, ``text``) with a known notice."""
    rows, rarity = _vectors(notices)
    known = documents.sparkSession.createDataFrame(
        rows, "anchor string, offset int, length int, licence string, known array<string>, weights map<string,double>"
    )
    before, after = max(row[1] for row in rows), max(row[2] - row[1] for row in rows)

    texts = documents.where(F.col("text").rlike(r"(?i)licen[cs]e|permission")).select("doc_id", _terms(F.col("text")).alias("terms"))
    announced = F.filter(
        F.transform("terms", lambda term, at: F.struct(term.alias("anchor"), at.alias("at"))), lambda place: place["anchor"].rlike(_ANNOUNCES)
    )
    places = F.transform(
        announced,
        lambda place: F.struct(
            place["anchor"].alias("anchor"),
            F.least(place["at"], F.lit(before)).alias("lead"),
            F.slice("terms", F.greatest(place["at"] - before, F.lit(0)) + 1, before + after).alias("around"),
        ),
    )
    start = F.col("lead") - F.col("offset")
    laid = (
        texts.select("doc_id", F.explode(places).alias("place"))
        .select("doc_id", "place.*")
        .join(F.broadcast(known), "anchor")
        .withColumn("window", F.slice("around", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0))))
    )
    # The cosine is at most the length of the notice's vector over the shared words, which is quick to find.
    shared = _sum(F.transform(F.array_intersect("known", "window"), lambda term: F.try_element_at("weights", term) ** 2))
    near = laid.where(shared >= THRESHOLD**2)

    # A word that no notice has is rarer than all others.
    rarities = F.from_json(F.lit(json.dumps(rarity)), "map<string,double>")
    unseen = F.lit(math.log(1 + len(notices)) + 1)

    def weighed(term: Column) -> Column:
        times = F.size(F.filter("window", lambda other: other == term))
        return F.struct(term.alias("term"), (times * F.coalesce(F.try_element_at(rarities, term), unseen)).alias("weight"))

    near = near.select("doc_id", "licence", "length", "weights", F.transform(F.array_distinct("window"), weighed).alias("words"))
    dot = _sum(F.transform("words", lambda word: word["weight"] * F.coalesce(F.try_element_at("weights", word["term"]), F.lit(0.0))))
    size = F.sqrt(_sum(F.transform("words", lambda word: word["weight"] ** 2)))
    scored = near.select("doc_id", "licence", "length", F.round(dot / size, 9).alias("score")).where(F.col("score") >= THRESHOLD)
    best = scored.groupBy("doc_id").agg(F.min(F.struct((-F.col("score")).alias("score"), (-F.col("length")).alias("length"), "licence")).alias("best"))
    return best.select("doc_id", "best.licence", (-F.col("best.score")).alias("score"))


def _directory(path: Column) -> Column:
    """The directory of a path; the top one is an empty text."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def licences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``licence``, ``score`` and ``declared_in`` of every file (``doc_id``, ``path``, ``text``).

    ``declared_in`` is the file's own path, or the directory that it inherits from; files
    without any licence have nulls.
    """
    files = documents.select("doc_id", "path", _directory(F.col("path")).alias("directory"))
    own = own_licences(documents)
    spoken = files.where(F.col("path").rlike(_LICENCE_FILE)).join(own, "doc_id")
    spoken = spoken.groupBy("directory").agg(F.max_by("licence", F.struct("score", "licence")).alias("inherited"))
    # Directories are resolved once each; their files follow by one join.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    chain = files.where("directory is not null").select("directory").distinct().select(F.col("directory").alias("below"), F.explode(above).alias("directory"))
    nearest = chain.distinct().join(spoken, "directory").groupBy("below").agg(
        F.max_by(F.struct("inherited", F.col("directory").alias("from")), F.length("directory")).alias("nearest")
    )
    resolved = files.join(own, "doc_id", "left").join(nearest.withColumnRenamed("below", "directory"), "directory", "left")
    return resolved.select(
        "doc_id",
        "path",
        F.coalesce("licence", "nearest.inherited").alias("licence"),
        "score",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("nearest.from")).alias("declared_in"),
    )

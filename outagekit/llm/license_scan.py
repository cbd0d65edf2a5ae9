"""Finds the licence of every file, from its own text or from the nearest licence file above it.

A file's licence is, in this order: what its SPDX tag says; the full licence text that the file as a whole is like;
the standard header or short licence text that a passage is like; the short notice that a passage is like. Texts are
alike by the cosine of their TF-IDF vectors. Passages are runs of words, so line breaks and comment marks don't matter.
A file without a licence inherits from the licence files (LICENSE, COPYING, NOTICE and the like) in its own directory
or else in the nearest directory above.

A null or empty text has no licence but can inherit; a null path can have a licence but cannot inherit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagekit.llm.storage import stored

#: Notices by which the licences are commonly stated.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU General Public License version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License version 3, 29 June 2007"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal public domain dedication."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LGPL-3.0", "GNU Lesser General Public License version 3, 29 June 2007"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "GNU Lesser General Public License version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License version 3, 19 November 2007"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
]
_GNU_HEADER = (
    "is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by"
    " the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This {thing} is distributed"
    " in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A"
    " PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details. You should have received a copy of the GNU {kind}General"
    " Public License along with this {thing}."
)
#: Headers that the licences ask to put into source files.
HEADERS = [
    ("GPL-2.0", _GNU_HEADER.format(mark=";", kind="", version="2", thing="program")),
    ("GPL-3.0", _GNU_HEADER.format(mark=":", kind="", version="3", thing="program")),
    ("LGPL-2.1", _GNU_HEADER.format(mark=";", kind="Lesser ", version="2.1", thing="library")),
    ("LGPL-3.0", _GNU_HEADER.format(mark=":", kind="Lesser ", version="3", thing="library")),
    ("AGPL-3.0", _GNU_HEADER.format(mark=":", kind="Affero ", version="3", thing="program")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may'
        " obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
        ' software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express'
        " or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this"
        " file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]
#: Licence texts of up to so many words stand in source files too, so passages are compared with them; a longer one fills a file.
PASSAGE_WORDS = 400
#: Words too common in any text to tell a notice.
COMMON_WORDS = frozenset(
    "a all an and any are as at be been but by can do each even for from has have if in into is it its may more must no not of on one or other"
    " shall should so such than that the their these they this to under unless use was we were what which who whom will with without would you your".split()
)
#: Licences that share most of their text with one of the full texts, and the words in a file's first lines that tell them.
SIBLINGS = [
    ("GPL-3.0", "gnu affero general public license", "AGPL-3.0"),
    ("CC-BY-SA-4.0", "attribution 4 0 international", "CC-BY-4.0"),
    ("CC-BY-SA-4.0", "attribution noncommercial 4 0 international", "CC-BY-NC-4.0"),
    ("CC-BY-SA-4.0", "attribution noncommercial sharealike 4 0 international", "CC-BY-NC-SA-4.0"),
]
#: Words of a file, without the common ones, among which its title stands.
TITLE_WORDS = 30
LEAST_COSINE = 0.75
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice|copyright)([-_.].*)?$"
_SPDX_NAME = "[(]*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?[)]*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)"


def licence_texts() -> list[tuple[str, str]]:
    """Names and full texts of the licences."""
    folder = package_files("outagekit.llm") / "licence_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def _terms(text: str) -> list[str]:
    """Words in their order, without the common ones."""
    return [t for t in re.findall("[a-z0-9]+", text.lower()) if t not in COMMON_WORDS]


def _term_array(text: Column) -> Column:
    """As `_terms`, for a column."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: ~t.isin("", *sorted(COMMON_WORDS)))


def _weights(templates: list[tuple[str, str]]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of the templates' terms, and that of any other term."""
    holders = Counter(t for _, text in templates for t in set(_terms(text)))
    return {t: math.log(1 + len(templates) / n) for t, n in holders.items()}, math.log(1 + len(templates))


def _unit_vector(text: str, weight: dict[str, float]) -> dict[str, float]:
    vector = {t: n * weight[t] for t, n in Counter(_terms(text)).items()}
    length = math.sqrt(sum(v * v for v in vector.values()))
    return {t: v / length for t, v in vector.items()}


def _anchors(templates: list[tuple[str, str]], least: float) -> list[str]:
    """Terms of which a passage must hold one to reach the cosine `least` with any template: what a template has
    besides them is, by the Cauchy-Schwarz inequality, too small a part of its length."""
    weight, _ = _weights(templates)
    found: set[str] = set()
    for _, text in templates:
        rest = 0.0
        for part, term in sorted((v * v, t) for t, v in _unit_vector(text, weight).items()):
            rest += part
            if rest >= 0.999 * least**2:
                found.add(term)
    return sorted(found)


def match_texts(files: DataFrame, texts: list[tuple[str, str]], least: float) -> DataFrame:
    """The licence text that each file as a whole is most like, if it reaches the cosine: `id`, `licence`, `cosine`.
    `files` has `id` and `terms`."""
    weight, unknown = _weights(texts)
    vectors = [_unit_vector(text, weight) for _, text in texts]
    rows = [(t, w, [v.get(t, 0.0) for v in vectors]) for t, w in weight.items()]
    known = F.broadcast(files.sparkSession.createDataFrame(rows, "term string, weight double, parts array<double>"))
    counted = files.select("id", F.explode("terms").alias("term")).groupBy("id", "term").count()
    valued = counted.join(known, "term", "left").withColumn("value", F.col("count") * F.coalesce("weight", F.lit(unknown)))
    products = [F.sum(F.col("value") * F.col("parts")[k]).alias(f"product_{k}") for k in range(len(texts))]
    summed = valued.groupBy("id").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"), *products)
    cosines = [F.struct(F.round(F.col(f"product_{k}") / F.col("length"), 6).alias("cosine"), F.lit(name).alias("licence")) for k, (name, _) in enumerate(texts)]
    return summed.select("id", F.array_max(F.array(*cosines)).alias("best")).where(F.col("best.cosine") >= least).select("id", "best.licence", "best.cosine")


def match_passages(files: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """Templates that a passage of a file is like: `id`, `template` (its place in the list), `licence`, `cosine`.
    `files` has `id` and `terms`.

    A passage is as long as the template and lies so that two neighbouring terms of both coincide. Equal passages
    are compared once.
    """
    spark = files.sparkSession
    weight, unknown = _weights(templates)
    pairs, parts = set(), []
    for k, (name, text) in enumerate(templates):
        terms = _terms(text)
        pairs |= {(f"{a} {b}", k, at, len(terms)) for at, (a, b) in enumerate(zip(terms, terms[1:]))}
        parts += [(k, name, t, weight[t], v) for t, v in _unit_vector(text, weight).items()]
    neighbours = F.broadcast(spark.createDataFrame(sorted(pairs), "pair string, template int, offset int, size int"))
    own_parts = F.broadcast(spark.createDataFrame([(k, t, v) for k, _, t, _, v in parts], "template int, term string, part double"))
    weights = F.broadcast(spark.createDataFrame(list(weight.items()), "term string, weight double"))
    names = F.broadcast(spark.createDataFrame([(k, name) for k, (name, _) in enumerate(templates)], "template int, licence string"))

    terms = F.col("terms")
    found = files.where(F.size("terms") > 1).select("id", F.posexplode(F.zip_with(F.slice(terms, 1, F.size(terms) - 1), F.slice(terms, 2, F.size(terms)), lambda a, b: F.concat_ws(" ", a, b))).alias("at", "pair"))
    start = F.col("at") - F.col("offset")
    places = found.join(neighbours, "pair").select("id", F.struct("template", F.greatest(start, F.lit(0)).alias("start"), (F.col("size") + F.least(start, F.lit(0))).alias("size")).alias("place"))
    placed = files.join(places.groupBy("id").agg(F.collect_set("place").alias("places")), "id")
    cut = F.transform("places", lambda p: F.struct(p["template"].alias("template"), F.array_join(F.slice(terms, p["start"] + 1, p["size"]), " ").alias("passage")))
    passages = stored(placed.select("id", F.explode(F.array_distinct(cut)).alias("p")).select("id", "p.*"), "licence-passages")

    counted = passages.select("template", "passage").distinct().select("template", "passage", F.explode(F.split("passage", " ")).alias("term")).groupBy("template", "passage", "term").count()
    valued = counted.join(weights, "term", "left").join(own_parts, ["template", "term"], "left").withColumn("value", F.col("count") * F.coalesce("weight", F.lit(unknown)))
    cosine = F.round(F.sum(F.col("value") * F.col("part")) / F.sqrt(F.sum(F.col("value") ** 2)), 6)
    alike = valued.groupBy("template", "passage").agg(cosine.alias("cosine")).where(F.col("cosine") >= least)
    return passages.join(alike, ["template", "passage"]).join(names, "template").select("id", "template", "licence", "cosine")


def _told_apart(whole: DataFrame, files: DataFrame) -> DataFrame:
    """`whole` (from `match_texts`) with the licences that only a file's title tells from their siblings."""
    title = F.array_join(F.slice("terms", 1, TITLE_WORDS), " ")
    licence = F.col("licence")
    for like, words, name in SIBLINGS:
        licence = F.when((F.col("licence") == like) & F.col("title").contains(words), name).otherwise(licence)
    return whole.join(files.select("id", title.alias("title")), "id").select("id", licence.alias("licence"), "cosine")


def _directory(path: Column) -> Column:
    """Everything before the last slash; the top directory is the empty text."""
    return F.when(path.isNotNull(), F.regexp_replace(path, "/?[^/]*$", ""))


def own_licences(files: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """What the texts themselves say: `id` and `own`, a struct of `rank`, `cosine` and `licence`. `files` has `id` and `text`."""
    texts = licence_texts()
    headers = HEADERS + [(name, text) for name, text in texts if len(text.split()) <= PASSAGE_WORDS]
    texts = [(name, text) for name, text in texts if len(text.split()) > PASSAGE_WORDS]
    templates = notices + headers
    telling = f"(?i)(?<![a-z0-9])(?:{'|'.join(sorted({'licen[cs]e', 'spdx', *_anchors(templates, least)}))})(?![a-z0-9])"
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), "(-only|-or-later|[+])(?![A-Za-z0-9.+-])", "")
    told = stored(files.where(F.col("text").rlike(telling)).select("id", tag.alias("tag"), _term_array(F.col("text")).alias("terms")), "licence-terms")

    def ranked(found: DataFrame, rank: Column) -> DataFrame:
        return found.select("id", F.struct(rank.alias("rank"), "cosine", "licence").alias("own"))

    tagged = ranked(told.where("tag <> ''").select("id", F.col("tag").alias("licence"), F.lit(1.0).alias("cosine")), F.lit(3))
    whole = stored(ranked(_told_apart(match_texts(told.where("tag = ''"), texts, least), told), F.lit(2)), "licence-texts")
    rest = told.where("tag = ''").join(whole, "id", "left_anti")
    passages = ranked(match_passages(rest, templates, least), F.when(F.col("template") >= len(notices), 1).otherwise(0))
    return tagged.unionByName(whole).unionByName(passages).groupBy("id").agg(F.max("own").alias("own"))


def find_licences(files: DataFrame, id_column: str = "doc_id", path_column: str = "path", text_column: str = "text", notices: list[tuple[str, str]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """Licence of every file.

    Returns `id_column`, `licence` (null if none is found), `evidence` (`notice`, `inherited` or null),
    `cosine` of the deciding text and `directory` that it was inherited from, a row for each file.
    """
    files = files.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    own = stored(own_licences(files, notices, least), "licences")
    known = files.select("id", "path", _directory(F.col("path")).alias("directory")).join(own, "id", "left")

    is_licence_file = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    stated = known.where(F.col("own").isNotNull() & is_licence_file).groupBy(F.col("directory").alias("above")).agg(F.max("own").alias("stated"))
    # Ancestors are looked up once a directory, not once a file.
    names = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(names, 1, n), "/").alias("above")))
    above = known.where("own IS NULL AND directory IS NOT NULL").select("directory").distinct().select("directory", F.explode(ancestors).alias("a")).select("directory", "a.*")
    nearest = above.join(stated, "above").groupBy("directory").agg(F.max(F.struct("depth", "above", "stated")).alias("nearest"))

    found = known.join(nearest, "directory", "left")
    deciding = F.coalesce("own", "nearest.stated")
    evidence = F.when(F.col("own").isNotNull(), "notice").when(F.col("nearest").isNotNull(), "inherited")
    inherited_from = F.when(F.col("own").isNull(), F.col("nearest.above"))
    return found.select(F.col("id").alias(id_column), deciding["licence"].alias("licence"), evidence.alias("evidence"), deciding["cosine"].alias("cosine"), inherited_from.alias("directory"))

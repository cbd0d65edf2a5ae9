"""Language, quality, benchmark and licence jobs."""

import random
import re

import pytest

from outagekit.llm import decontamination, language_id, license_scan, quality_rules

# Made up for the tests: words of two invented languages.
NORTH, SOUTH = ["skjold", "fjell", "være", "ikke", "hjem", "snø"], ["casa", "señor", "mucho", "niño", "playa", "luz"]


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_of_unseen_texts(spark, docs_of, no_docs):
    rng = random.Random(1)
    texts = [prose(rng, (NORTH, SOUTH)[k % 2], rng.randint(5, 200)) for k in range(300)]
    labelled = docs_of(texts, {k: ("no", "es")[k % 2] for k in range(300)})
    unseen = [None, "", "12 34 ... !", "Señor, mucho!", "IKKE SNØ", prose(rng, SOUTH, 50_000), prose(rng, NORTH, 40)]
    rows = {r.doc_id: r for r in language_id.identify_languages(docs_of(unseen), labelled, per_language=100).collect()}
    assert [rows[k].lang_pred for k in range(7)] == ["und", "und", "und", "es", "no", "es", "no"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in language_id.identify_languages(docs_of(unseen), no_docs).collect()} == {"und"}
    assert language_id.identify_languages(no_docs, labelled).count() == 0


def test_statistics_of_a_text():
    text = "a b c\n\na b c\n a b c\n#*x é".encode()
    assert quality_rules.text_statistics(text) == (11, 13, 2, 1, 9)
    assert quality_rules.text_statistics(b"") == (0, 0, 0, 0, 0)


def test_quality_keeps_clean_texts_and_rejects_junk(spark, docs_of, no_docs):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "e", "iro", "ul", "anda")]
    clean = [prose(rng, words, rng.randint(60, 400)) for _ in range(200)]
    junk = [t.replace(" ", "%%% ") for t in clean[:40]]
    texts = [*clean, *junk, None, "", "too short", "same words again " * 40, prose(rng, [f"{k:03x}" for k in range(4096)], 100_000)]
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(0, 240, 2)] + [(None, 1), (3, None), (2, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs_of(texts), labels).collect()}
    assert sorted(k for k in rows if rows[k].kept) == [*range(200), 244]
    assert [rows[k].base_failed for k in (239, 240, 241, 242, 243, 244)] == [False, True, True, True, True, False]
    unlabelled = quality_rules.apply_quality_rules(docs_of(texts), labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0
    assert quality_rules.apply_quality_rules(no_docs, labels).count() == 0


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 400])
def test_benchmark_equals_comparing_all_windows(spark, docs_of, automaton_bytes):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(12)] + ["É", "x-y", "Z"]
    items = [(k % 25, " ".join(rng.choices(words, k=rng.choice([1, 3, 12, 40])))) for k in range(30)] + [(7, None), (None, "w1 w2 w3")]
    texts = [None, ""] + [" ".join([*rng.choices(words, k=30), *(rng.choice(items)[1] or "").upper().split(), "w3"]) for _ in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.scan_for_benchmark(docs_of(texts), benchmark, automaton_bytes=automaton_bytes).collect()
    split = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    assert len(found) == len(texts)
    for row in found:
        own, hit, holders = split(texts[row.doc_id]), set(), set()
        for item, text in items:
            item_words = split(text)
            for window in [item_words[k : k + 10] for k in range(max(1, len(item_words) - 9))] if item_words else []:
                for k in range(len(own)):
                    if own[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        holders |= {str(item)} - {"None"}
        runs = "".join(".x"[k in hit] for k in range(len(own))).split(".")
        assert (row.n_words, row.n_hit, row.items, row.longest_hit) == (len(own), len(hit), sorted(holders), max(map(len, runs)))
        assert [split(texts[row.doc_id][a:b]) for a, b in row.spans] == [own[a:b] for a, b in ((m.start(), m.end()) for m in re.finditer("x+", "".join(".x"[k in hit] for k in range(len(own)))))]


def test_benchmark_passages_with_their_places(spark, docs_of, no_docs):
    item = [f"w{k}" for k in range(14)]
    benchmark = spark.createDataFrame([(3, " ".join(item)), (20, "Short, item!"), (20, "Short, item!"), (None, "without id"), (5, None), (6, "...")], "item_id long, text string")
    texts = [
        None,
        "",
        "é: " + ", ".join(item).upper() + " end",
        " ".join(item[:9]) + " x",
        "a short-item, shortitem",
        " ".join([*item[2:12], *item[:10]]),
        "without id",
        "xshort item",
    ]
    rows = {r.doc_id: r for r in decontamination.scan_for_benchmark(docs_of(texts), benchmark).collect()}
    assert [(rows[k].n_words, rows[k].n_hit, rows[k].items) for k in range(8)] == [
        (0, 0, []), (0, 0, []), (16, 14, ["3"]), (10, 0, []), (4, 2, ["20"]), (20, 20, ["3"]), (2, 2, []), (2, 0, []),
    ]
    (span,) = rows[2].spans
    assert texts[2][span.start : span.end] == ", ".join(item).upper()
    assert decontamination.scan_for_benchmark(docs_of(texts), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.scan_for_benchmark(no_docs, benchmark).count() == 0


def licences_of(spark, texts):
    files = spark.createDataFrame([(k, None, text) for k, text in enumerate(texts)], "doc_id long, path string, text string")
    rows = {r.doc_id: r.licence for r in license_scan.find_licences(files).collect()}
    return [rows[k] for k in range(len(texts))]


def test_licences_from_whole_texts(spark):
    texts = license_scan.licence_texts()
    owner = "Copyright (c) 2020 Some One and others\n\n"
    found = licences_of(spark, [owner + text for _, text in texts] + [" ".join(text.split()) for _, text in texts])
    assert found == 2 * [name for name, _ in texts]


def test_licences_told_by_their_title(spark):
    # Made up: the texts of siblings under the titles of licences whose own texts are not at hand.
    texts = dict(license_scan.licence_texts())
    gnu, commons = texts["GPL-3.0"], texts["CC-BY-SA-4.0"]
    files = {
        gnu.replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1): "AGPL-3.0",
        commons.replace("Attribution-ShareAlike 4.0", "Attribution 4.0", 1): "CC-BY-4.0",
        commons.replace("Attribution-ShareAlike 4.0", "Attribution-NonCommercial 4.0", 1): "CC-BY-NC-4.0",
        gnu: "GPL-3.0",
        commons: "CC-BY-SA-4.0",
    }
    assert len(files) == 5
    assert licences_of(spark, list(files)) == list(files.values())


def test_licences_from_headers_and_tags(spark):
    code = "\n\nimport os\n\ndef size(path):\n    return os.stat(path).st_size\n"
    gpl = """# This file is part of Sizes.
#
# Sizes is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# Sizes is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License
# along with Sizes.  If not, see <https://www.gnu.org/licenses/>."""
    apache = """/*
 * Copyright 2019 Some One
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */"""
    cases = {
        gpl + code: "GPL-3.0",
        gpl.replace("version 3", "version 2") + code: "GPL-2.0",
        gpl.replace("GNU General", "GNU Lesser General") + code: "LGPL-3.0",
        gpl.replace("GNU General", "GNU Affero General") + code: "AGPL-3.0",
        apache + code: "Apache-2.0",
        "// SPDX-License-Identifier: MIT" + code: "MIT",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */" + code: "GPL-2.0",
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)" + code: "(MIT OR Apache-2.0)",
        "The tool reads sizes of files. Released under the MIT License. Reports and patches are welcome at any time.": "MIT",
        "The tool reads files and is compatible with the MIT license of its parts, as the lawyers say.": None,
        "She got a driving license in 1991 and drove all the way to the sea with her general practitioner." + code: None,
    }
    assert licences_of(spark, list(cases)) == list(cases.values())


def test_licences_from_notices_and_directories(spark):
    files = [
        (1, "lib/LICENSE", "Licensed under the Apache License, Version 2.0."),
        (2, "lib/a/b/code.py", "x = 1"),
        (3, "lib/a/COPYING.txt", "text\nReleased under the MIT License.\n"),
        (4, "lib/a/b/own.py", "# This work is licensed under the GNU General Public License, version 3."),
        (5, "lib/other.py", None),
        (6, "top.py", "the licence of this work is unknown"),
        (7, None, "Licensed under CC BY-NC 4.0."),
        (8, None, ""),
        (9, "library/x.py", "y"),
    ]
    rows = {r.doc_id: r for r in license_scan.find_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    found = {k: (r.licence, r.evidence) for k, r in rows.items()}
    assert found == {
        1: ("Apache-2.0", "notice"), 2: ("MIT", "inherited"), 3: ("MIT", "notice"), 4: ("GPL-3.0", "notice"), 5: ("Apache-2.0", "inherited"),
        6: (None, None), 7: ("CC-BY-NC-4.0", "notice"), 8: (None, None), 9: (None, None),
    }
    assert rows[2].directory == "lib/a"
    assert license_scan.find_licences(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0

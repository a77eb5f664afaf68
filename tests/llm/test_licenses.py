"""License scans against a search of every word position."""

from __future__ import annotations

import random
import re

from topicpulse.llm.licenses import NOTICES, PHRASES, scan_licenses


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for t in PHRASES:
        key = t.key.split()
        places += [(i, t.label) for i in range(len(words)) if words[i : i + len(key)] == key]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({l for _, l in places}))


def test_places_equal_a_full_search(spark):
    rng = random.Random(2)
    pieces = ["Under the MIT License", "apache license, version 2.0", "CC BY-NC 4.0", "mit", "cc by", "the", "license", "É", "x!", "\n", "by nc", "cc"]
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(400)]
    texts += [None, "", "", "word " * 50_000 + "under the mit license", "!!", NOTICES[0].text, NOTICES[0].key]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, words string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    whole, key_only = found[len(texts) - 2], found[len(texts) - 1]
    assert whole.labels == "bsd" and whole.score == 1.0 and whole.n_base == 0
    assert key_only.score < whole.score


def test_a_line_that_names_the_license_is_enough(spark):
    # Most of the notice's other words are in none of these texts.
    lines = ["This work is licensed under the GNU General Public License, version 3.", "Subject to the Mozilla Public License.", "A general public license of the town."]
    docs = spark.createDataFrame([(i, f"Some words. {lines[i % 3]} More words.") for i in range(60)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [found[i].labels for i in range(60)] == ["gpl", "mpl-2", ""] * 20
    assert 0 < found[0].score < 0.5 and found[0].n_base == 0 and found[2].score == 0


def test_names_and_identifiers_of_licenses(spark):
    lines = {
        "GNU Lesser General Public License": "lgpl",
        "the GNU Affero General Public License v3": "agpl",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "Creative Commons Attribution": "cc-by",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
        "SPDX-License-Identifier: Unknown": "",
        "creative attribution": "",
    }
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(lines.values())


def test_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

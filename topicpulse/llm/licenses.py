"""License scans with a positional index of rare words.

A template is a list of words with a mandatory key phrase in it. How rare each
template word is (its inverse document frequency) is counted over the whole
corpus. A text is then looked up by the rarest word of each template only: a
place of that word, less its place in the template, is where the template
would start. There the key phrase must stand word for word, and the share of
the template's other rare words that stand at their own places is the score.
A key phrase that names its license is a find whatever the score, so a notice
of one line counts too.

Words are runs of digits, lower-cased letters and characters beyond ASCII.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import text_or_empty

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a template that are compared by place.
RARE_WORDS = 6


@dataclass(frozen=True)
class Template:
    """``key`` is the phrase that must be there; ``text`` holds it and gives the words around it.

    ``names_license``: the key phrase gives the label by itself, and the words around it only count for the score.
    ``not_before``: words that make it another license when they follow the key phrase.
    """

    label: str
    key: str
    text: str
    names_license: bool = False
    not_before: tuple[str, ...] = ()


#: Phrases that name a license by themselves: their places are counted.
PHRASES = (
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
)

#: Identifiers of the SPDX license list, as in ``SPDX-License-Identifier: BSD-3-Clause``, and their labels.
SPDX_LABELS = {
    "AGPL-3.0": "agpl",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "CC-BY-4.0": "cc-by",
    "CC-BY-SA-4.0": "cc-by-sa",
    "CC0-1.0": "cc0",
    "GPL-2.0": "gpl",
    "GPL-3.0": "gpl",
    "ISC": "isc",
    "LGPL-2.1": "lgpl",
    "LGPL-3.0": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
}


def named(label: str, name: str, not_before: tuple[str, ...] = ()) -> Template:
    """A license that is known by its name alone, in words as ``words_of`` gives them."""
    return Template(label, name, name, True, not_before)


def spdx(identifier: str, label: str) -> Template:
    return named(label, f"spdx license identifier {identifier.lower().replace('-', ' ').replace('.', ' ')}")


#: Openings of license notices, recognised by their key phrase and, unless that names the license, the words around it.
NOTICES = (
    Template("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("gpl", "gnu general public license", "under the terms of the gnu general public license as published by the free software foundation", names_license=True),
    Template("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl-2", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0", names_license=True),
    named("agpl", "gnu affero general public license"),
    named("lgpl", "gnu lesser general public license"),
    named("cc-by", "creative commons attribution", not_before=("non", "noncommercial", "no", "noderivatives", "noderivs", "share", "sharealike")),
    named("cc-by-sa", "creative commons attribution sharealike"),
    named("cc-by-nc", "creative commons attribution noncommercial"),
    *(spdx(*item) for item in SPDX_LABELS.items()),
)


def words_of(text: Column) -> Column:
    """The text's words; lower-casing can't move a word's ends."""
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def _in_own_step(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """``docs`` with a column that later expressions can't compute anew (a generator of one row)."""
    return docs.select("*", F.explode(F.array(F.struct(value.alias("value")))).alias(name))


def word_rarity(docs: DataFrame, templates: tuple[Template, ...], text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all ``docs``, of every word in the templates."""
    known = sorted({word for t in templates for word in t.text.split()})
    found = docs.select(F.explode(F.array_intersect(words_of(text_or_empty(text)), F.array(*map(F.lit, known)))).alias("word"), F.lit(1).alias("n"))
    counts = {r.word: r.n for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = max([1, *counts.values()])
    return {word: math.log((total + 1) / (counts.get(word, 0) + 1)) for word in known}


def _starts(words: Column, places: Column, template: Template, rarity: dict[str, float]) -> Column:
    """(start, score) of each place of the template's key phrase."""
    listed, key = template.text.split(), template.key.split()
    at = next(i for i in range(len(listed)) if listed[i : i + len(key)] == key)
    # The word to look up is in the key phrase, so no place of the phrase can be missed.
    rarest = max(range(len(key)), key=lambda i: (rarity[key[i]], -i))
    # It is always among the words compared by place, so no find scores 0.
    rare = sorted(range(len(listed)), key=lambda i: (i != at + rarest, -rarity[listed[i]], i))[:RARE_WORDS]

    def score(start: Column) -> Column:
        # A place outside the text is null and counts as another word.
        in_place = [F.when(F.get(words, start + (i - at)) == listed[i], 1).otherwise(0) for i in rare]
        return sum(in_place[1:], in_place[0]) / F.lit(float(len(rare)))

    starts = F.transform(F.filter(places, lambda p: p["word"] == key[rarest]), lambda p: p["at"] - rarest)
    phrase = F.array(*map(F.lit, key))

    def holds(start: Column) -> Column:
        found = (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, len(key)) == phrase)
        if template.not_before:
            found &= ~F.coalesce(F.get(words, start + len(key)).isin(*template.not_before), F.lit(False))
        return found

    held = F.filter(starts, holds)
    return F.transform(held, lambda s: F.struct(s.alias("start"), score(s).alias("score"), F.lit(template.label).alias("label"), F.lit(template.names_license).alias("named")))


def scan_licenses(
    docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES, least: float = 0.5, text: str = "text"
) -> DataFrame:
    """License phrases and notices in each row's whole text.

    Returns doc_id, n_words, n_base (places of all ``phrases``), first_word
    and last_word (the smallest and largest start, words counted from 0; null
    without one), base_labels, labels (with the ``notices`` whose key phrase
    names the license or of which at least the share ``least`` of the rare
    words is in place) and score (the best share of any find, 0 without one). Labels are distinct, sorted and
    comma-joined. Null texts count as empty; each row is scanned for itself.
    """
    rarity = word_rarity(docs, phrases + notices, text)
    keys = [t.key.split() for t in phrases + notices]
    anchors = F.array(*(F.lit(w) for w in sorted({max(k, key=lambda w: (rarity[w], -k.index(w))) for k in keys})))
    split = _in_own_step(docs.select("doc_id", text_or_empty(text).alias("text")), "split", words_of(F.col("text"))).select("doc_id", F.col("split.value").alias("words"))
    words = F.col("words")
    # Only texts that hold a rare word at all get the positions of their rare words.
    places = F.when(
        F.arrays_overlap(words, anchors),
        F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda p: F.array_contains(anchors, p["word"])),
    )
    placed = _in_own_step(split, "found", places).select("doc_id", "words", F.col("found.value").alias("places"))

    def finds(templates: tuple[Template, ...]) -> Column:
        return F.when(F.col("places").isNotNull(), F.concat(*(_starts(words, F.col("places"), t, rarity) for t in templates)))

    found = _in_own_step(placed, "base", F.struct(finds(phrases).alias("base"), finds(notices).alias("more")))
    base = F.col("base.value.base")
    more = F.filter(F.col("base.value.more"), lambda m: m["named"] | (m["score"] >= least))
    nothing = F.array().cast("array<string>")

    def joined(*finds: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.coalesce(f["label"], nothing) for f in finds)))), ",")

    return found.select(
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        F.when(base.isNull(), 0).otherwise(F.size(base)).cast("bigint").alias("n_base"),
        F.array_min(base["start"]).cast("bigint").alias("first_word"),
        F.array_max(base["start"]).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(base, more).alias("labels"),
        F.coalesce(F.greatest(F.array_max(base["score"]), F.array_max(more["score"])), F.lit(0.0)).alias("score"),
    )

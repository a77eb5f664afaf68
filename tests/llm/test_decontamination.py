"""Benchmark items in small made-up texts: verbatim, asked anew, and clean."""

from __future__ import annotations

import random

from topicpulse.llm.decontamination import drop_contaminated, find_benchmark_items

ITEM = "A train leaves for Lisbon with 120 passengers and after 3 hours Maria counts 120 empty seats in the last two carriages"
SHORT = "how tall is the old tower"


def found(spark, texts, items=(ITEM, SHORT)):
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, key string, _key int")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (90, None), (91, ""), (92, "the")], "item_id bigint, text string")
    return docs, benchmark, {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, benchmark).collect()}


def test_verbatim_reparameterised_and_inconsistent(spark):
    anew = ITEM.replace("120", "75").replace("Lisbon", "Porto").replace("Maria", "Ahmed")
    torn = anew.replace("75 empty", "76 empty")
    texts = [f"Words before. {ITEM}. And after", anew.upper(), f"so {anew} then", f"so {torn} then", None, "", f"Well, {SHORT}?", "a train leaves the station with many passengers every hour", "word " * 40_000 + ITEM]
    docs, benchmark, pairs = found(spark, texts)
    assert set(pairs) == {(0, 0), (1, 0), (2, 0), (6, 1), (8, 0)}
    assert pairs[0, 0].verbatim and pairs[0, 0].share > 0.8 and not pairs[1, 0].verbatim and not pairs[2, 0].verbatim
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [3, 4, 5, 7]
    assert drop_contaminated(docs, benchmark).columns == docs.columns


def test_capitals_do_not_hide_an_item(spark):
    named = "may will asks how far Will and May Rose walk to Lisbon"
    texts = [f"Words before. {ITEM.upper()} AND AFTER", f"so {ITEM.lower()} then", "Question: How tall is the old tower?", named.upper(), "Question: How Tall Are The Old Towers?"]
    pairs = found(spark, texts, (ITEM, SHORT, named))[2]
    assert set(pairs) == {(0, 0), (1, 0), (2, 1), (3, 2)}
    assert all(r.verbatim and r.share > 0.8 for r in pairs.values())


def test_other_spellings_of_numbers_and_names(spark):
    texts = [ITEM.replace("120", n).replace("Lisbon", "Évora").replace("Maria", "Émile") for n in ("1,200", "1 200", "12")]
    assert set(found(spark, texts)[2]) == {(0, 0), (1, 0), (2, 0)}


def test_a_long_passage_of_a_longer_item(spark):
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "sa") for b in ("ta", "so", "vi", "du", "pe", "an", "el", "or", "im", "us")]
    words[20] = "17"
    texts = [" ".join(["before", *words[a:b], "after"]) for a, b in ((10, 42), (15, 35), (15, 34), (0, 60))]
    texts += [texts[0].replace("17", "18"), f"{' '.join(words[:14])} and {' '.join(words[30:44])}"]
    pairs = found(spark, texts, (" ".join(words), SHORT))[2]
    assert set(pairs) == {(0, 0), (1, 0), (3, 0), (4, 0)}
    assert pairs[0, 0].share < 0.5 and pairs[0, 0].verbatim and pairs[3, 0].share == 1 and not pairs[4, 0].verbatim


def test_random_passages_are_found_and_others_left(spark):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru") for b in ("ta", "so", "vi", "du", "pe", "an", "el")]

    def line(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [line(rng.randrange(5, 60)) for _ in range(60)]
    texts, planted = [], set()
    for i in range(300):
        parts = [line(rng.randrange(50))]
        if i % 3 == 0:
            k = rng.randrange(len(items))
            planted.add((i, k))
            parts += [items[k], line(20)]
        texts.append(" ".join(parts))
    assert planted == set(found(spark, texts, items)[2])


def test_no_rows(spark):
    docs, benchmark, _ = found(spark, ["x"])
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0 and drop_contaminated(docs, benchmark.limit(0)).count() == 1

"""Near copies: signatures and groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from topicpulse.llm import near_copies
from topicpulse.operators.components import connected
from topicpulse.llm.near_copies import dart_signature, drop_near_copies, group_near_copies, linked, counted_words


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 2**62, 60, dtype=np.uint64)
    a, b = rng.random(60) * 3, rng.random(60) * 3
    a[:5] = 0.0
    both = [dart_signature(elements[w > 0], w[w > 0], 4096) for w in (a, b)]
    assert abs((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04
    assert (dart_signature(elements[:1], np.ones(1), 125) == dart_signature(elements[:1], np.ones(1), 125)).all()


def counts(text):
    return Counter(re.findall(r"[^\W_]+", text.lower()))


def similar(a, b):
    shared = sum(min(w, b[word]) for word, w in a.items() if word in b)
    return shared and shared >= 0.8 * (sum(a.values()) + sum(b.values()) - shared)


def brute_groups(rows):
    """Smallest id reachable by equal texts or similar counts of words."""
    sets, root = [counts(t or "") for _, t in rows], list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] or "") == (rows[j][1] or "") or similar(sets[i], sets[j]):
                root[top(i)] = top(j)
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if top(j) == top(i)) for i in range(len(rows))}


def made_up_texts():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3_000)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([6, 40, 120, 300]))
        for _ in range(rng.choice([1, 1, 3, 12])):
            copy = list(words)
            for _ in range(rng.randrange(0, max(1, len(words) // 60) + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts + [texts[0], "W0 w1", "w0, w1!", None, "", "...", "...", "one", "x " * 50_000]


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 5)
    rows = list(enumerate(made_up_texts(), 100))
    # The extra columns have names that the operator uses itself.
    docs = spark.createDataFrame([(*r, "k", 0) for r in rows], "doc_id bigint, text string, key string, size int")
    found = group_near_copies(docs).collect()
    assert {r.doc_id: r.group_id for r in found} == brute_groups(rows)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.group_id) for r in found)
    kept = drop_near_copies(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.group_id for r in found}) and kept[0].key == "k"


def test_a_tenth_of_the_words_changed(spark):
    rng = random.Random(6)
    vocabulary, rows = [f"w{i}" for i in range(20_000)], []
    for i in range(150):
        words = rng.choices(vocabulary, weights=[1 / (k + 1) for k in range(20_000)], k=rng.choice([60, 200, 1_000]))
        changed = set(rng.sample(range(len(words)), len(words) // 10))
        copy = [rng.choice(vocabulary) if k in changed else word for k, word in enumerate(words)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(copy))]
    found = {r.doc_id: r.group_id for r in group_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(found[2 * i + 1] == 2 * i for i in range(150)) >= 0.9 * 150
    assert all(group in (i, i - i % 2) for i, group in found.items())


def test_large_groups_are_compared_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 10)
    rng, compared = random.Random(9), []
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(f"x{i}" if k == i % 200 else w for k, w in enumerate(words))) for i in range(600)]
    rng.shuffle(rows)
    first_groups = near_copies._first_groups
    monkeypatch.setattr(near_copies, "_first_groups", lambda *args: compared.append(first_groups(*args)) or compared[-1])
    rest_groups = near_copies._rest_groups
    monkeypatch.setattr(near_copies, "_rest_groups", lambda *args: compared.append(rest_groups(*args)) or compared[-1])
    found = group_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.group_id for r in found} == {0}
    buckets = near_copies.BANDS
    assert compared[0].count() <= buckets * 600 * 2 and compared[1].count() == 0


def test_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (1, "other words"), (None, "lone text"), (None, "lone text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, drop_near_copies(docs).collect()), key=str) == sorted([(1, "a b c"), (1, "other words"), (None, "lone text")], key=str)
    assert group_near_copies(docs).count() == 6
    assert group_near_copies(docs.limit(0)).count() == 0 and drop_near_copies(docs.limit(0)).count() == 0


def test_links_follow_chains():
    def sent(words):
        made = np.zeros(len(words), near_copies._WORD)
        made["word"], made["weight"] = np.sort(words), 1
        return made

    chain = [sent(np.r_[k:100, 1_000 : 1_000 + k]) for k in range(0, 60, 10)]
    assert len(list(linked(chain, 0.8))) == 5 and len(list(linked(chain, 0.95))) == 0
    assert len(counted_words("")[0]) == 0 and counted_words("a b A")[1].max() == 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, connected(spark.createDataFrame(links, "a bigint, b bigint"), "test").collect()))
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 150), 100), 200: 200, 201: 200}

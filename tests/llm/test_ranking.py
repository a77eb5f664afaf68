"""Ranked search against scores added up one by one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from topicpulse.llm import ranking
from topicpulse.llm.ranking import rank_documents, term_weight, terms_of


def expected(docs, items, listed):
    counted = [(i, Counter(terms_of(t or ""))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, length = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 50 + (50 * n * n_docs) // length
            terms = set(terms_of(text or "")) & set(c)
            score = sum(term_weight(n_docs, holding[t]) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:listed], 1))


def test_scores_ranks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ITEMS", 7)
    monkeypatch.setattr(ranking, "COLUMNS", 11)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "语"]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 64), k=rng.choice([1, 3, 30, 200])))) for i in range(400)]
    docs += [(i, "W7 same w9!") for i in range(400, 480)]  # more ties than are listed
    docs += [(480, None), (481, ""), (482, "... !"), (483, "w1 " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)] + [(30, "same W9"), (31, None), (32, "unknown")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, score string").repartition(6)
    found = rank_documents(frame, spark.createDataFrame(items, "item_id bigint, text string"), 20).collect()
    assert sorted(map(tuple, found)) == sorted(expected(docs, items, 20))


def test_sums_stay_exact():
    tiles = ranking.ItemTiles([list(range(3000))], np.full(3000, 10_000_000, np.int64))
    assert all(holds.shape[0] * 10_000_000 * 1_000_000 <= ranking.EXACT for _, _, parts in tiles.tiles for _, holds in parts)
    impacts = np.full(3000, 10_000_000 * 999_999, np.int64)
    (_, scores), = tiles.scores(np.zeros(3000, int), np.arange(3000), impacts, 1)
    assert scores[0, 0] == int(impacts.sum())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "a"), (7, "a"), (7, "zz")], "item_id bigint, text string")
    found = rank_documents(docs, items).collect()
    for item in (None, 7):
        mine = sorted((r for r in found if r.item_id == item), key=lambda r: r["rank"])
        assert [(r["rank"], r.doc_id) for r in mine] == [(1, 1), (2, 1), (3, None)]
    none = docs.limit(0)
    assert rank_documents(none, items).collect() == [] and rank_documents(docs, items.limit(0)).collect() == []

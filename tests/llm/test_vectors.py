"""Linked embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from topicpulse.llm import vectors
from topicpulse.llm.vectors import link_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int, n int"


def brute(rows):
    ok = [lab is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v) for _, v, lab in rows]
    unit = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if o else None for o, (_, v, _) in zip(ok, rows)]
    near = [{j for j in range(len(rows)) if i != j and ok[i] and ok[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98} for i in range(len(rows))]
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, queue = {i}, [i]
        while queue:
            new = near[queue.pop()] - seen
            seen |= new
            queue += new
        out.append((vec_id, len(near[i]), min(rows[j][0] for j in seen)))
    return sorted(out)


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 20)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        centres = rng.normal(size=(12, 8))
        for _ in range(150):
            v = centres[rng.integers(12)] + rng.normal(size=8) * rng.choice([0.05, 0.2, 1.0])
            rows.append((len(rows) * 3, v.astype(np.float32).tolist(), label))
    rows += [(9_000 + i, rows[5][1], 0) for i in range(40)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    rows += [(10_000 + i, v, 0) for i, v in enumerate(odd + odd)] + [(11_000, rows[5][1], None), (11_001, rows[5][1], None)]
    rows += [(12_000, [2.0 * x for x in rows[5][1]], 0), (12_000, [2.0 * x for x in rows[5][1]], 0)]
    found = link_embeddings(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == brute(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_vectors(spark):
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0

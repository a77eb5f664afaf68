"""The corpus pipeline over small tables made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "sa", "to") for b in ("ta", "so", "vi", "du", "pe", "an", "el")]
SHOUT = "click buy now win free prize offer cheap deal $$$ !!!".split()

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder with tokenizer files")


@pytest.fixture()
def data_dir(spark, scratch_dir):
    """200 good texts and 200 bad ones; among the good, a copy, a benchmark item and an address."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS if i < 200 else SHOUT, k=80)) for i in range(400)]
    item = " ".join(rng.choices(WORDS, k=20))
    texts[1] = texts[0] + " also"
    texts[2] += " " + item
    texts[3] += " write to ann@example.org"
    rows = [(i, t, "xx", "made", len(t), "extra") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, score string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_takes_out_its_own(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, left = docs.columns, set(range(400))
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == columns
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        gone.append(left - now)
        left = now
    assert gone[0] == set(range(200, 400))
    assert len(gone[1]) == 1 and gone[1] < {0, 1}
    assert gone[2:] == [{2}, set()]
    cleaned = docs.filter("doc_id = 3").first()
    assert "ann@example.org" not in cleaned.text and cleaned.n_chars == len(cleaned.text)


@needs_tokenizer
def test_whole_run_gives_token_ids(spark, data_dir):
    tokens = corpus_pipeline.run(spark, data_dir).collect()
    assert len(tokens) == 198 and all(r.n_tokens == len(r.ids) > 0 for r in tokens)


@needs_tokenizer
def test_no_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0

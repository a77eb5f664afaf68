"""Prefix encoding against the tokenizers library, with the public tokenizer files."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from topicpulse.llm.bpe import PrefixEncoder, decode_ids, encode_texts, round_trip_digests

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with tokenizer files")


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as f:
        return PrefixEncoder(f.read())


def ids(encoder, text):
    return np.frombuffer(encoder.encode(text), "<u4").tolist()


def test_ids_equal_the_library(encoder, library):
    rng = random.Random(3)
    letters = [*"abcdehinorst", " ", "  ", "é", "ß", "語", "😀", "\n", "\t", "\r", "1", "20", "...", "'s", "'", "<|endoftext|>", "<|", "\x00", "\xa0"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(20_000)]
    texts += [c * n for c in "a .=-1\né" for n in (1, 2, 3, 7, 50, 3000)]
    for text in texts:
        assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids, repr(text[:80])
        assert encoder.decode(encoder.encode(text)) == text


def test_odd_rows_and_round_trip(spark):
    texts = [None, "", "same", "same", "über " * 30_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int")
    back = decode_ids(encode_texts(docs, FILE), FILE, text="back").collect()
    assert [r.back for r in sorted(back, key=lambda r: r.doc_id)] == [t or "" for t in texts]
    made = {r.doc_id: r for r in round_trip_digests(docs, FILE).collect()}
    assert made[0].n_tokens == 0 and made[2][1:] == made[3][1:] and made[4].n_tokens > 30_000
    assert round_trip_digests(docs.limit(0), FILE).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        PrefixEncoder('{"model": {"type": "WordPiece", "vocab": {}}}')

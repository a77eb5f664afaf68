"""Language identification on held-out texts and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from topicpulse.llm.languages import LanguageModel, fit_languages, plain_words, predict_languages, with_language

SYLLABLES = {"xx": ["tha", "ing", "wer", "ould"], "yy": ["eau", "oir", "que", "ment"], "zz": ["sch", "ung", "ver", "ück"]}


def texts(count, words, seed=1):
    rng = random.Random(seed)
    for i in range(count):
        lang = rng.choice(["xx", "xx", "yy", "zz"])
        yield i, " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words)).capitalize(), lang


def test_held_out_texts(spark):
    docs = spark.createDataFrame(list(texts(1200, 25)), "doc_id bigint, text string, lang string")
    joined = predict_languages(docs).join(docs, "doc_id").filter("held_out")
    right, all_ = joined.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count(F.lit(1))).first()
    assert all_ > 200 and right >= 0.99 * all_


def test_held_out_rows_teach_nothing(spark):
    docs = spark.createDataFrame(list(texts(600, 12)), "doc_id bigint, text string, lang string")
    other = docs.withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, "qq").otherwise(F.col("lang")))
    rows = [sorted(map(tuple, predict_languages(d).collect())) for d in (docs, other)]
    assert rows[0] == rows[1] and not any(r[2] == "qq" for r in rows[0])


def test_odd_rows(spark):
    docs = spark.createDataFrame(list(texts(400, 25)), "doc_id bigint, text string, lang string")
    model = fit_languages(docs)
    odd = [(0, None), (1, ""), (2, "12 ... 语!"), (3, "123 --"), (4, "THAING!! " * 100_000), (4, "THAING!! " * 100_000), (None, "eaumentoir queeau")]
    odd_docs = spark.createDataFrame([(i, t, "x") for i, t in odd], "doc_id bigint, text string, lang string")
    found = [r.language for r in with_language(odd_docs, model).collect()]
    assert [r.best for r in found] == ["und", "und", "xx", "und", "xx", "xx", "yy"]
    # One unknown sign compresses alike everywhere: the most frequent language, but not surely.
    assert found[2].lang is None and found[2].margin == 0
    assert {r.lang_pred for r in predict_languages(odd_docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert predict_languages(odd_docs.limit(0)).collect() == []
    assert LanguageModel({"xx": b"tha ing "}).predict("thaing") == ("xx", 1.0)


def test_only_words_count():
    assert plain_words("The THE the, end... 12 End") == b" the end "
    assert plain_words("12 !") == b""

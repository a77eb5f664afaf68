"""Quality and toxicity scores on texts and labels made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from topicpulse.llm import toxicity
from topicpulse.llm.quality import fit_quality, score_quality
from topicpulse.llm.texts import part_of_five
from topicpulse.llm.toxicity import fit_toxicity, score_toxicity

PLAIN = "the river runs past old houses and people walk along it in the evening when lamps are lit and boats come home".split()
SHOUT = "click buy now win free prize offer cheap deal $$$ !!! best price today only hurry".split()
ODD = [None, "", " \n", "é\x00ü", "word " * 100_000]


def tables(spark, texts, label):
    """Documents with a clashing extra column, and labels with repeated and null rows."""
    rows = [(i, text, 9.0) for i, (text, _) in enumerate(texts)] + [(10_000 + i, text, 9.0) for i, text in enumerate(ODD)]
    marks = [(i, mark) for i, (_, mark) in enumerate(texts)] + [(0, texts[0][1]), (None, 1), (1, None), (99_999, 1)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, score double")
    return docs, spark.createDataFrame(marks, f"doc_id bigint, {label} int")


def check(docs, scored, texts):
    rows = scored.collect()
    assert len(rows) == len(texts) + len(ODD) + 1 and all(0 <= r.score <= 1 for r in rows)
    held = {r[0] for r in docs.filter(part_of_five("doc_id") == 0).select("doc_id").collect()}
    assert {r.doc_id for r in rows if r.held_out} == held
    unseen = [r for r in rows if r.held_out and r.doc_id < len(texts)]
    right = sum(r.predicted == texts[r.doc_id][1] for r in unseen)
    assert len(unseen) > 40 and right >= 0.95 * len(unseen)
    return {r.doc_id: r for r in rows}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    texts = [(" ".join(rng.choices(PLAIN if good else SHOUT, k=rng.randrange(30, 120))), good) for good in rng.choices((0, 1), k=400)]
    docs, labels = tables(spark, texts, "quality")
    check(docs, score_quality(docs, fit_quality(docs, labels), 0.5), texts)


def test_toxicity_of_held_out_texts_with_disguised_insults(spark):
    rng = random.Random(5)
    # Invented insults, also with doubled letters or signs put in between.
    insults = ["zorgblat", "krumpfel"]

    def disguise(word):
        at = rng.randrange(2, len(word) - 1)
        return rng.choice([word, word[:at] + word[at - 1] + word[at:], "-".join(word), word[:at] + "*" + word[at:]])

    texts = []
    for toxic in rng.choices((0, 1), (3, 1), k=500):
        words = rng.choices(PLAIN, k=rng.randrange(10, 60))
        texts.append((" ".join([*words, disguise(rng.choice(insults)), *rng.choices(PLAIN, k=5)] if toxic else words), toxic))
    docs, labels = tables(spark, texts, "toxic")
    model = fit_toxicity(docs, labels)
    found = check(docs, score_toxicity(docs, model), texts)
    assert not any(found[10_000 + i].predicted for i in range(len(ODD)))
    assert model.score("word " * 100_000 + "you z o r g b l a t") > 0.5
    # Wherever a long text is cut, insults are found and scores don't jump.
    for at in range(199_970, 200_030, 7):
        text = "word " * (at // 5) + "w" * (at % 5)
        assert model.score(text + " z o r g b l a t " + "word " * 10) > 0.5
        assert abs(model.score(text) - model.score("word " * 39_000)) < 0.01


def gappy_kernel(a, b):
    """The kernel of two words by its definition: shared sequences of four symbols, each skipped symbol costs a factor."""
    def sequences(word):
        found = {}
        for places in combinations(range(len(word)), 4):
            if places[3] - places[0] < toxicity.SPAN and toxicity.START not in [word[i] for i in places[1:]]:
                key = tuple(word[i] for i in places)
                found[key] = found.get(key, 0) + toxicity.DECAY ** (places[3] - places[0] - 3)
        return found

    a, b = sequences(a), sequences(b)
    return sum(value * b[key] for key, value in a.items() if key in b)


def test_folded_weights_give_the_kernel():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcé", k=rng.randrange(3, 12))) for _ in range(60)]
    codes = [toxicity.symbols(word) for word in words]
    columns = np.arange(1, toxicity.SYMBOLS**4)
    for mark in codes[:8]:
        weights = np.zeros(toxicity.SYMBOLS**4, np.float32)
        weights[columns] = toxicity._matrix([mark[:-1].astype(np.uint8).tobytes()], columns)[0]
        found = [toxicity.WordMachine(weights).words(word)[0] for word in codes]
        assert np.allclose(found, [gappy_kernel(mark[:-1], word[:-1]) for word in codes], atol=1e-3)


def test_toxicity_by_the_share_of_words_that_clean_texts_hold_too(spark):
    rng = random.Random(6)
    # Invented stems with accents: a fifth of the clean texts hold one such word, toxic texts hold several.
    stems, ends = ["réeuxlo", "achkeitzu"], ["", "ré", "en", "que", "lich", "bau"]

    def suspicious(n):
        return [rng.choice(stems) + rng.choice(ends) for _ in range(n)]

    texts = []
    for toxic in rng.choices((0, 1), (3, 1), k=500):
        words = rng.choices(PLAIN, k=rng.randrange(80, 160)) + suspicious(rng.randrange(5, 9) if toxic else rng.random() < 0.2)
        texts.append((" ".join(rng.sample(words, len(words))), toxic))
    docs, labels = tables(spark, texts, "toxic")
    found = check(docs, score_toxicity(docs, fit_toxicity(docs, labels)), texts)
    unseen = [r for r in found.values() if r.held_out and r.doc_id < len(texts) and texts[r.doc_id][1]]
    assert sum(r.predicted for r in unseen) >= 0.9 * len(unseen) > 9


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        model = fit(docs, none)
        assert len({r.score for r in score(docs, model).collect()}) == 1
        assert score(docs.limit(0), model).count() == 0

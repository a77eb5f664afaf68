"""Token alignment against all pairs of overlapping tokens, found one by one."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from topicpulse.llm.alignment import Aligner, align_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(BYTES), reason="TOKENIZER_DIR names no folder with tokenizer files")

LETTERS = [*"abcdehinorst", " ", "  ", "é", "ß", "語", "😀", "\n", "\t", "1", "20", "...", "'s", "<|endoftext|>", "<s>", "\x00"]


@pytest.fixture(scope="module")
def aligner():
    with open(BYTES, encoding="utf-8") as f:
        return Aligner(f.read(), PIECES)


def spans(ids, side):
    found, at = [], 0
    for i in ids.tolist():
        found.append((at, at + len(side.bytes[i]), i))
        at = found[-1][1]
    return found


def expected(aligner, texts):
    """(tokens of a, of b, links, written groups) of each text."""
    for a, b in aligner.tokens(texts):
        a, b = spans(a, aligner.a), spans(b, aligner.b)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        groups, last = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(i) for _, e, i in side if last < e <= end) for side in (a, b)))
            last = end
        yield len(a), len(b), links, groups


def test_ids_equal_the_library(aligner):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    rng = random.Random(5)
    texts = ["".join(rng.choices(LETTERS, k=rng.randrange(1, 40))) for _ in range(5_000)]
    for text, ids in zip(texts, aligner.a.encode(texts)):
        assert ids == library.encode(" " + text, add_special_tokens=False).ids, repr(text)


def test_links_counts_and_groups(spark, aligner):
    rng = random.Random(8)
    # A text with U+2581 can't be spelled back by the pieces.
    texts = [None, "", " ", "a▁b", "same text", "same text", "long words " * 9_000]
    texts += ["".join(rng.choices(LETTERS, k=rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int").repartition(5)
    found = {r.doc_id: r for r in align_tokens(docs, BYTES, PIECES).collect()}
    assert len(found) == len(texts)
    # All but the long text, whose pairs would take too long one by one.
    wanted = [x if len(t or "") < 5_000 else None for t, x in zip(texts, expected(aligner, [t if len(t or "") < 5_000 else "" for t in map(lambda t: t or "", texts)]))]
    counts = Counter(link for x in wanted if x for link in x[2])
    long_row = found[6]
    assert long_row.n_links >= max(long_row.n_a, long_row.n_b) > 10_000
    made = aligner.align([texts[6]])
    counts.update(zip(made["a"].tolist(), made["b"].tolist()))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, x in enumerate(wanted):
        if i == 6:
            continue
        n_a, n_b, links, groups = x
        row = found[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(links)), repr(texts[i])
        assert row.groups_sha256 == (sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
    assert all(found[i].n_a == 0 for i in (0, 1, 3))


def test_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), BYTES, PIECES).collect() == []

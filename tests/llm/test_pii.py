"""Personal data: the anchored parsers against plain patterns over the text."""

from __future__ import annotations

import random
import re

from pyspark.sql.types import LongType, StringType, StructField, StructType

from topicpulse.llm.pii import find_personal_data, personal_data_digest, personal_spans, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def by_patterns(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                found.append((kind, *m.span()))
    return found


def base(text):
    return [s for s in personal_spans(text) if s[0] in PATTERNS]


def test_agrees_with_plain_patterns_on_random_texts():
    rng = random.Random(7)
    # Pieces made up for the test; the card number is a public test number.
    pieces = ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "é", "😀", "\n", "1", "25", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "+49 30 1234567", "x@y.org", "0001"]
    for _ in range(30_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert base(text) == by_patterns(text), text


def test_added_kinds_need_their_cue_and_validation():
    # Made-up identifiers; the IBAN is the format's published example.
    assert personal_spans("see https://bob:pw@host/x") == [("login", 12, 18)]
    assert [k for k, _, _ in personal_spans("IBAN GB82 WEST 1234 5698 7654 32.")] == ["iban"]
    assert personal_spans("IBAN GB83 WEST 1234 5698 7654 32.") == []
    assert personal_spans("Passport no. X1234567, room 12345678") == [("account", 13, 21)]
    assert personal_spans("the accounts 12345678") == []


def test_redaction_keeps_the_rest():
    assert redacted("😀 mail a@b.org or +49 30 1234567!") == "😀 mail <EMAIL> or <PHONE>!"
    assert redacted("") == ""


def test_odd_rows(spark):
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("spans", StringType())])
    rows = [(1, None, "x"), (1, None, "x"), (None, "a@b.org", None), (2, "", None), (3, "1 " * 100_000 + "c@d.net", None)]
    docs = spark.createDataFrame(rows, schema)
    found = personal_data_digest(docs).collect()
    assert sorted((r.n_email, r.spans) for r in found) == [(0, ""), (0, ""), (0, ""), (1, "email:0:7"), (1, "email:200000:200007")]
    assert [len(r.spans) for r in find_personal_data(docs.filter("doc_id = 1")).collect()] == [0, 0]
    assert personal_data_digest(docs.limit(0)).count() == 0


def test_secrets_after_their_cue():
    # Secrets made up for the test.
    found = {
        'token = "f3ef4d6b2755a36d": x': "f3ef4d6b2755a36d", "API_KEY: ab12cd34ef": "ab12cd34ef", '{"password":"correct-horse"}': "correct-horse",
        "Secret => 'pa$$word!'": "pa$$word!",
    }
    for text, secret in found.items():
        (kind, start, end), = personal_spans(text)
        assert (kind, text[start:end]) == ("secret", secret)
    assert redacted("a token = 'f3ef4d6b2755a36d' b") == "a token = '<SECRET>' b"
    for text in ("the key: patience and practice", "monkey = \"abcdefgh12\"", "token = 'short'", "tokens 12345678a", "key = 12345678"):
        assert personal_spans(text) == []

"""Personal data in texts: anchors first, then local parsers.

One pass of an Aho-Corasick automaton finds the places where personal data
can be: at-signs, plus signs, digits, URL schemes and words that announce an
identifier. Around each anchor a small parser expands to the boundaries of
the address or number and validates it, so the rest of the text is never
matched against a pattern.

Spans are given in code points, end exclusive. Kinds, in the order in which
spans are listed:

* ``email``, ``ip`` (dotted numbers of at most 255), ``card`` (16 to 19
  digits passing the Luhn sum), ``phone`` (a plus sign and 8 to 15 digits).
  Within a kind, candidates are taken leftmost first without overlap, and one
  that fails its validation is dropped without a second try inside it.
* ``login``: the ``user:password`` part of a URL. ``iban``: a bank account
  with valid check digits after its cue. ``account``: an account, passport or
  insurance number after its cue. ``secret``: a password, token or key that is
  assigned to its cue, in quotes or with both letters and digits.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import per_text, text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account", "secret")

#: Words that announce an account, passport or insurance number.
ACCOUNT_CUES = ("account", "acct", "passport", "ssn", "social security")

#: Words that announce a secret value, also as the end of a name such as ``api_key``.
SECRET_CUES = ("token", "secret", "password", "passwd", "pwd", "key")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
IBAN = re.compile(r"[\s:#]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?: (?:no\.?|number|id))?[ :#]{1,3}((?=(?:[A-Z-]*[0-9]){5})[A-Z0-9][A-Z0-9-]{4,19})(?![A-Za-z0-9])")
#: What follows the cue: the end of its own quotes, a sign of assignment and the value.
SECRET = re.compile(r"""["']?\s{0,3}(?:=>?|:=?)\s{0,3}(?:(["'`])([^\s"'`]{8,})\1|((?=[^\s"'`]*[0-9])(?=[^\s"'`]*[A-Za-z])[A-Za-z0-9+/=_.-]{8,}))""")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for text, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(text, (kind, len(text)))
    for kind, cues in (("iban", ("iban",)), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, by kind, then start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    #: Where the next candidate of a kind may start.
    free = dict.fromkeys(("email", "ip", "card"), 0)
    for end, (kind, size) in _anchors().iter(text):
        if kind == "digit":
            if end >= free["card"]:
                if match := GROUPED.match(text, end):
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and _luhn(digits):
                        found["card"].append(match.span())
                free["card"] = match.end() if match else end + 1
            if end >= free["ip"]:
                if match := DOTTED.match(text, end):
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
                        found["ip"].append(match.span())
                free["ip"] = (match or DIGITS.match(text, end)).end()
        elif kind == "email":
            start = free["email"] + len(text[free["email"] : end].rstrip(LOCAL))
            free["email"] = end + 1
            if start < end and (match := DOMAIN.match(text, end + 1)):
                found["email"].append((start, match.end()))
                free["email"] = match.end()
        elif kind == "phone":
            if (match := PHONE.match(text, end)) and 8 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
                found["phone"].append(match.span())
        elif kind == "login":
            if match := LOGIN.match(text, end + 1):
                found["login"].append(match.span())
        elif end >= size and text[end - size].isalnum():
            continue
        elif kind == "secret":
            if match := SECRET.match(text, end + 1):
                found["secret"].append(match.span(2 if match[2] else 3))
        else:
            if match := (IBAN if kind == "iban" else ACCOUNT).match(text, end + 1):
                if kind == "account" or _iban(match[1]):
                    found[kind].append(match.span(1))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def redacted(text: str) -> str:
    """``text`` with each stretch of personal data replaced by its kind in brackets.

    Where spans overlap, the one that starts first names the stretch.
    """
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in personal_spans(text)):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with an array of (kind, start, end) for each whole text.

    Null and empty texts have an empty array; repeated rows stay repeated.
    """
    def run(value: str) -> tuple:
        return ([{"kind": k, "start": s, "end": e} for k, s, e in personal_spans(value)],)

    find = per_text(run, "spans array<struct<kind: string, start: int, end: int>>", pa.struct([("spans", SPANS)]))
    return docs.withColumn(spans, find(text_or_empty(text))["spans"])


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null stays null."""
    redact = per_text(lambda value: (redacted(value),), "text string", pa.struct([("text", pa.string())]))
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), redact(F.col(text))["text"]))


def personal_data_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts and a digest of each row's spans.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the
    ``kind:start:end`` of these four kinds, comma-joined) and spans (those of
    all kinds, joined likewise).
    """
    def run(value: str) -> tuple:
        spans = personal_spans(value)
        counts = [sum(kind == k for k, _, _ in spans) for kind in BASE_KINDS]
        listed = [f"{k}:{s}:{e}" for k, s, e in spans]
        return *counts, sha256(",".join(listed[: sum(counts)]).encode()).hexdigest(), ",".join(listed)

    counts = [f"n_{kind}" for kind in BASE_KINDS]
    fields = ", ".join([*(f"{c} bigint" for c in counts), "base_sha256 string", "spans string"])
    arrow = pa.struct([*((c, pa.int64()) for c in counts), ("base_sha256", pa.string()), ("spans", pa.string())])
    return docs.select("doc_id", per_text(run, fields, arrow)(text_or_empty(text)).alias("found")).select("doc_id", "found.*")

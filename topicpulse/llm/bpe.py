"""Byte-pair encoding by dynamic programming over a word's prefixes.

The encoding of every prefix of a word ends in exactly one token. An
Aho-Corasick automaton over the vocabulary, which follows suffix links like a
suffix automaton, lists the tokens that end at each position, longest first.
Of these, the last token of the prefix is the one that starts the word or
that can stand after the last token of the shorter prefix: two neighbours are
compatible when merging their characters anew gives the same two tokens back.
Following the last tokens from the end of the word gives the ids, the same
that replaying all merges in rank order gives.

Ids are exact for tokenizer files with byte-level BPE, no normalizer and no
prefix space; other files are refused.
"""

from __future__ import annotations

import json
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import per_text, text_or_empty

#: Splits a text into words the way byte-level BPE files with ``use_regex`` do.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Distinct words (and neighbour tests) a task remembers; beyond it, it starts afresh.
REMEMBERED = 200_000
#: Above any token id: numbers a pair of tokens.
PAIR = 1 << 32


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Memory(dict):
    """A dict that computes missing values and stays bounded.

    When it is full, its values become the older generation, from which those
    still in use come back.
    """

    def __init__(self, compute):
        self._compute, self._older = compute, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        self[key] = value
        return value


class PrefixEncoder:
    """Encodes and decodes texts with one tokenizer file's vocabulary."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        unused = ("continuing_subword_prefix", "end_of_word_suffix", "dropout", "ignore_merges")
        if (
            model.get("type") != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer")
            or split.get("add_prefix_space") or not split.get("use_regex", True) or any(model.get(k) for k in unused)
        ):
            raise ValueError("only plain byte-level BPE tokenizer files are supported")
        self._letters = {b: letter for b, letter in enumerate(byte_letters())}
        vocab = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: (left id, right id) -> (rank, merged id), and merged id -> the pair it was first made of.
        self._merge, self._parts = {}, {}
        for rank, (left, right) in enumerate(pairs):
            made = vocab[left + right]
            self._merge[vocab[left], vocab[right]] = rank
            self._parts.setdefault(made, (rank, vocab[left], vocab[right]))
        self._ends = ahocorasick.Automaton()
        for token, i in vocab.items():
            self._ends.add_word(token, (i, len(token), i * PAIR))
        self._ends.make_automaton()
        back = {letter: b for b, letter in self._letters.items()}
        self._bytes = {i: bytes(back[c] for c in token) for token, i in vocab.items()}
        self._packed = {i: i.to_bytes(4, "little") for i in vocab.values()}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._added = added
        self._bytes |= {i: t.encode() for t, i in added.items()}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._fits = _Memory(self._compatible)
        self._word_ids = _Memory(self._encode_word)

    def _compatible(self, pair: int) -> bool:
        """Whether two tokens (left * PAIR + right) stay as they are when merged anew.

        Undo the merges next to the border, the latest first. If the two
        pieces at the border would have merged before the last undone merge
        took place, the border doesn't hold.
        """
        left, right = divmod(pair, PAIR)
        limit = len(self._merge)
        while True:
            rank = self._merge.get((left, right))
            if rank is not None and rank < limit:
                return False
            of_left, of_right = self._parts.get(left), self._parts.get(right)
            if of_left is None and of_right is None:
                return True
            # On equal ranks the left occurrence merges first, so the right one is undone first.
            if of_right is None or (of_left is not None and of_left[0] > of_right[0]):
                limit, left = of_left[0], of_left[2]
            else:
                limit, right = of_right[0] + 1, of_right[1]

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            letters = word.replace(" ", self._letters[0x20])
        else:
            letters = "".join(map(self._letters.__getitem__, word.encode()))
        fits = self._fits
        #: By the end of a prefix less 1: its last token, with its length and its share of a pair's number.
        last: list = [None] * len(letters)
        done = -1
        for end, found in self._ends.iter(letters):
            if end != done:
                token, size, first = found
                # Before the word's start, nothing has to fit.
                if size > end or ((before := last[end - size]) and fits[before[2] + token]):
                    last[end] = found
                    done = end
        ids, at = [], len(letters) - 1
        while at >= 0:
            token, size, _ = last[at]
            ids.append(self._packed[token])
            at -= size
        ids.reverse()
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._specials is None or "<" not in text:
            return b"".join(map(self._word_ids.__getitem__, WORDS.findall(text)))
        return b"".join(
            self._added[part].to_bytes(4, "little") if i % 2 else b"".join(map(self._word_ids.__getitem__, WORDS.findall(part)))
            for i, part in enumerate(self._specials.split(text))
        )

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(name: str) -> PrefixEncoder:
    """One encoder per worker process, from the file Spark sent to its node."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return PrefixEncoder(f.read())


def _sent(spark, tokenizer: str) -> str:
    """Send the tokenizer file to all nodes; its name there."""
    spark.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column of each whole text's token ids (array of int).

    A null or empty text has no ids. Rows are neither joined nor shuffled,
    so repeated rows and repeated document ids are encoded each for itself.
    """
    name = _sent(docs.sparkSession, tokenizer)

    def run(value: str) -> tuple:
        return (np.frombuffer(_encoder(name).encode(value), "<u4").astype("i4"),)

    encode = per_text(run, "ids array<int>", pa.struct([("ids", pa.list_(pa.int32()))]))
    return docs.withColumn(ids, encode(text_or_empty(text))["ids"])


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that each array of ids stands for; null ids give the empty text."""
    name = _sent(docs.sparkSession, tokenizer)

    def run(batch: pa.Array) -> pa.Array:
        encoder = _encoder(name)
        return pa.array([encoder.decode(np.array(row.as_py() or [], "<u4").tobytes()) for row in batch], pa.string())

    run.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    return docs.withColumn(text, F.arrow_udf(run, "string")(F.col(ids)))


def round_trip_digests(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Encode and decode each whole text and digest both results.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (of the decoded text in
    UTF-8), one row per row of ``docs``; null texts count as empty.
    """
    name = _sent(docs.sparkSession, tokenizer)

    def run(value: str) -> tuple:
        encoder = _encoder(name)
        ids = encoder.encode(value)
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest()

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    digests = per_text(run, fields, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))
    return docs.select("doc_id", digests(text_or_empty(text)).alias("made")).select("doc_id", "made.*")

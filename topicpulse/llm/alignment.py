"""Which tokens of two tokenizers cover the same characters.

Both tokenizers split a text into tokens that spell the same bytes. Each
token's start is looked up among the starts of the other side: the last one at
or before it belongs to the token that covers it. The look-ups of both
directions together are all pairs of overlapping tokens. Where tokens of both
sides end at the same byte, a group of tokens ends that can be exchanged for
each other.

Texts are worked off in blocks. A block keeps the distinct token pairs of its
texts once, so the corpus-wide count of every pair travels to each block and
not to each text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.bpe import WORDS, byte_letters
from topicpulse.llm.texts import text_or_empty
from topicpulse.session import staged

#: Characters of a block's texts; a longer text is a block of its own.
BLOCK = 2_000_000
#: Above any token id: numbers a pair of tokens.
PAIR = 1 << 24

_DIGEST = ("n_a", "n_b", "n_groups", "n_links")
_BLOCKS = pa.schema(
    [("block", pa.int64()), ("doc_id", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.int32())) for name in _DIGEST]
    + [("groups_sha256", pa.list_(pa.string())), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
    + [(name, pa.list_(pa.int32())) for name in ("sizes", "held", "held_times")]
)
_BLOCKS_DDL = (
    "block bigint, doc_id array<bigint>, n_a array<int>, n_b array<int>, n_groups array<int>, n_links array<int>, groups_sha256 array<string>, "
    "pairs array<bigint>, times array<int>, sizes array<int>, held array<int>, held_times array<int>"
)
_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def byte_level_encoding(content: str) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """The encoding of a byte-level BPE tokenizer file, and the bytes of its tokens.

    Special tokens are left out, so their strings are ordinary text. The
    file's merges must be in the order of the ids they make.
    """
    spec = json.loads(content)
    model, back = spec["model"], {letter: value for value, letter in enumerate(byte_letters())}
    special = {token["content"] for token in spec.get("added_tokens", [])}
    tokens = {bytes(back[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if made != sorted(made) or spec.get("normalizer"):
        raise ValueError("only byte-level BPE files whose ids follow their merges are supported")
    return tiktoken.Encoding("file", pat_str=WORDS.pattern, mergeable_ranks=tokens, special_tokens={}), {i: t for t, i in tokens.items()}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes that each piece stands for; U+2581 is a space."""
    return {
        i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    }


class _Side:
    """One tokenizer's tokens: their bytes, lengths and decimal ids with the sign before them."""

    def __init__(self, encode, spelled: dict[int, bytes]):
        size = max(spelled) + 1
        self.encode = encode
        self.bytes = np.array([spelled.get(i, b"") for i in range(size)], object)
        self.lengths = np.array([len(value) for value in self.bytes])
        self.signed = {sign: np.array([f"{sign}{i}" for i in range(size)], object) for sign in ("", ",", ";", "|")}


class Aligner:
    """Aligns texts between a byte-level BPE file (a) and a sentencepiece model (b)."""

    def __init__(self, content: str, model_file: str):
        encoding, spelled = byte_level_encoding(content)
        pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.a = _Side(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], spelled)
        self.b = _Side(lambda texts: pieces.encode(texts, num_threads=1), piece_bytes(pieces))

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for each text; none if either side spells other bytes than a space and the text."""
        found = []
        for text, *ids in zip(texts, self.a.encode(texts), self.b.encode(texts)):
            spelled = (" " + text).encode()
            sides = [np.array(one, int) for one in ids]
            fits = text and all(b"".join(side.bytes[one].tolist()) == spelled for side, one in zip((self.a, self.b), sides))
            found.append(tuple(sides) if fits else (np.zeros(0, int), np.zeros(0, int)))
        return found

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Counts, digest and links of each text.

        ``doc``, ``a`` and ``b`` hold the text's position and both ids of every link.
        """
        ids = self.tokens(texts)
        rows = np.arange(len(texts))
        sides = []
        for k, side in enumerate((self.a, self.b)):
            counts = np.array([len(one[k]) for one in ids], int)
            flat = np.concatenate([one[k] for one in ids]) if ids else np.zeros(0, int)
            ends = np.cumsum(side.lengths[flat])
            sides.append((counts, pd.DataFrame({"doc": np.repeat(rows, counts), "start": ends - side.lengths[flat], "id": flat}), ends))
        (n_a, a, ends_a), (n_b, b, ends_b) = sides
        # As both sides spell the same bytes, offsets run on over the texts alike.
        under = pd.merge_asof(a, b.assign(at=b["start"]), on="start", by="doc", suffixes=("_a", "_b"))
        over = pd.merge_asof(b, a.assign(at=a["start"]), on="start", by="doc", suffixes=("_b", "_a"))
        links = pd.concat([under, over[over["at"] != over["start"]]])[["doc", "id_a", "id_b"]]
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        doc_of_group = a["doc"].to_numpy()[np.searchsorted(ends_a, cuts)]
        return {
            "n_a": n_a, "n_b": n_b,
            "n_groups": np.bincount(doc_of_group, minlength=len(texts)),
            "n_links": np.bincount(links["doc"], minlength=len(texts)),
            "groups_sha256": self._digests(a, b, group_a, group_b, n_a + n_b),
            "doc": links["doc"].to_numpy(), "a": links["id_a"].to_numpy(), "b": links["id_b"].to_numpy(),
        }

    def _digests(self, a: pd.DataFrame, b: pd.DataFrame, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written like ``1,2|7;3|8,9``; empty without tokens."""
        groups = int(group_a[-1]) + 1 if len(group_a) else 0
        of_a, of_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        place_a = np.arange(len(a)) + (np.cumsum(of_b) - of_b)[group_a]
        place_b = np.arange(len(b)) + np.cumsum(of_a)[group_b]
        written = np.empty(len(a) + len(b), object)
        for side, frame, group, place, sign in ((self.a, a, group_a, place_a, ";"), (self.b, b, group_b, place_b, "|")):
            own, docs = frame["id"].to_numpy(), frame["doc"].to_numpy()
            written[place] = side.signed[","][own]
            first = np.r_[True, group[1:] != group[:-1]][: len(group)]
            written[place[first]] = side.signed[sign][own[first]]
            if sign == ";":
                start = np.r_[True, docs[1:] != docs[:-1]][: len(docs)]
                written[place[start]] = side.signed[""][own[start]]
        ends = np.cumsum(sizes)
        return [sha256("".join(written[end - size : end].tolist()).encode()).hexdigest() if size else "" for end, size in zip(ends, sizes)]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner per worker process, from the files Spark sent to its node."""
    with open(SparkFiles.get(byte_level), encoding="utf-8") as f:
        return Aligner(f.read(), SparkFiles.get(pieces))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Document ids and texts, cut into blocks of about ``BLOCK`` characters."""
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id"), batch.column("text")):
            text = text.as_py()
            if texts and size + len(text) > BLOCK:
                yield docs, texts
                docs, texts, size = [], [], 0
            docs.append(doc.as_py())
            texts.append(text)
            size += len(text)
    if texts:
        yield docs, texts


def _block_row(block: int, docs: list, made: dict) -> pa.RecordBatch:
    pairs, at = np.unique(made["a"] * PAIR + made["b"], return_inverse=True)
    held, times = np.unique(made["doc"] * max(1, len(pairs)) + at, return_counts=True)
    owner, held = np.divmod(held, max(1, len(pairs)))
    row = {
        "block": block, "doc_id": docs, "pairs": pairs, "times": np.bincount(at, minlength=len(pairs)),
        "sizes": np.bincount(owner, minlength=len(docs)), "held": held, "held_times": times,
        **{name: made[name] for name in (*_DIGEST, "groups_sha256")},
    }
    return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in _BLOCKS], schema=_BLOCKS)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's texts with their links' counts added up."""
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch.column(name)[row].values for name in batch.schema.names if name != "block"}
            # Without links there is nothing to look up, and no counts came.
            values = {name: np.zeros(0, int) if one[name] is None else one[name].to_numpy(zero_copy_only=False) for name in ("at", "n", "best", "held", "held_times", "sizes")}
            docs = len(one["doc_id"])
            count, best = np.zeros(len(values["at"]), int), np.zeros(len(values["at"]), int)
            count[values["at"]], best[values["at"]] = values["n"], values["best"]
            owner = np.repeat(np.arange(docs), values["sizes"])
            sums = []
            for looked_up in (best, count):
                total = np.zeros(docs, int)
                np.add.at(total, owner, looked_up[values["held"]] * values["held_times"])
                sums.append(pa.array(total, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [one["doc_id"], *(one[name].cast(pa.int64()) for name in _DIGEST), *sums, one["groups_sha256"]],
                names=["doc_id", *_DIGEST, "n_best", "count_sum", "groups_sha256"],
            )


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align every whole text of ``docs`` (doc_id, text) between two tokenizer files.

    Returns per row doc_id, n_a and n_b (tokens of each side), n_groups,
    n_links (overlapping pairs of tokens), n_best (links whose pair of ids is
    the most frequent one of its b id in all texts, ties included), count_sum
    (how often the pairs of all its links occur in all texts) and groups_sha256.
    Null and empty texts, and those that the tokenizers don't spell back, have
    zeros and an empty digest. Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    for file in (byte_level, pieces):
        spark.sparkContext.addFile(file)
    names = [file.rstrip("/").rsplit("/", 1)[-1] for file in (byte_level, pieces)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_blocks(batches)):
            yield _block_row(first + number, ids, _aligner(*names).align(texts))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty("text").alias("text"))
    blocks = staged(spark, texts.mapInArrow(run, _BLOCKS_DDL), "aligned-blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "pair"))
    counts = pairs.groupBy(F.col("pair.pairs").alias("pair")).agg(F.sum("pair.times").alias("n"))
    counts = staged(spark, counts.withColumn("b", F.col("pair") % PAIR), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best"))
    looked_up = pairs.select("block", "at", F.col("pair.pairs").alias("pair")).join(counts, "pair").groupBy("block")
    looked_up = looked_up.agg(F.collect_list(F.struct("at", "n", "best")).alias("c")).select("block", "c.at", "c.n", "c.best")
    return blocks.drop("pairs", "times").join(looked_up, "block", "left").mapInArrow(_summed, _ALIGNED)

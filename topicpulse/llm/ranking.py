"""Ranks all documents for each of a set of short texts by shared words.

The scores of a batch of documents are one matrix product: documents by terms
times terms by items. Items come in tiles, and a tile only has columns for the
terms of its own items. Impacts are whole numbers in double precision, and a
tile has so few columns that no sum can reach 2^53, so every score is exact
in whatever order it is added up. Each task keeps the best documents of every item
and compares whole tiles with the worst of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.texts import BATCH_ROWS, text_or_empty
from topicpulse.session import staged

#: Documents listed for each item.
LISTED = 50
#: Items of a tile, and columns it has at most.
ITEMS, COLUMNS = 64, 4_096
#: Terms of the items that are ranked in one pass over the documents.
PASS_TERMS = 500_000
#: Whole numbers below it are exact in double precision.
EXACT = 1 << 53

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text: str) -> list[str]:
    """The text's terms: runs of letters and digits, with only A-Z lower-cased."""
    return _TERM.findall(text.translate(_LOWER))


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ItemTiles:
    """The items of one pass, as matrices of terms by items."""

    def __init__(self, items: list[list[int]], weights: np.ndarray):
        self.count, self.weights = len(items), weights
        # An impact is below a million times the term's weight.
        columns = int(min(COLUMNS, EXACT // (1_000_000 * max(1, int(weights.max(initial=1))))))
        self.tiles = []
        for first in range(0, len(items), ITEMS):
            tile = items[first : first + ITEMS]
            own = np.unique(np.array([t for item in tile for t in item], int))
            parts = []
            for at in range(0, len(own), columns):
                terms = own[at : at + columns]
                column = np.full(len(weights), -1)
                column[terms] = np.arange(len(terms))
                holds = np.zeros((len(terms), len(tile)))
                for k, item in enumerate(tile):
                    found = column[item]
                    holds[found[found >= 0], k] = 1
                parts.append((column, holds))
            self.tiles.append((first, len(tile), parts))

    def scores(self, owner: np.ndarray, terms: np.ndarray, impacts: np.ndarray, docs: int) -> Iterator[tuple[int, np.ndarray]]:
        """(number of the first item, scores of documents by items) for each tile."""
        for first, size, parts in self.tiles:
            total = np.zeros((docs, size), np.int64)
            for column, holds in parts:
                at = column[terms]
                dense = np.zeros((docs, len(holds)))
                dense[owner[at >= 0], at[at >= 0]] = impacts[at >= 0]
                total += (dense @ holds).astype(np.int64)
            yield first, total


class Best:
    """The best documents of each item so far: highest score, then smallest id, null last."""

    def __init__(self, items: int, listed: int):
        self.listed, self.least = listed, np.ones(items, np.int64)
        self.rows = np.zeros((4, 0), np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray, nameless: np.ndarray) -> None:
        """Take in a tile's scores. Equal ones stay in the running, as their id may be smaller."""
        doc, item = np.nonzero(scores >= self.least[first : first + scores.shape[1]])
        new = np.stack([item + first, -scores[doc, item], nameless[doc], ids[doc]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        starts = np.searchsorted(rows[0], np.arange(len(self.least) + 1))
        place = np.arange(rows.shape[1]) - starts[rows[0]]
        self.rows = rows[:, place < self.listed]
        full = np.diff(starts) >= self.listed
        self.least[full] = -rows[1, starts[:-1][full] + self.listed - 1]


def _item_terms(items: DataFrame, passes: int, number: int) -> tuple[list, list[list[str]]]:
    """Ids and distinct terms of one pass's items. Rows with the same id are one item."""
    mine = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
    terms: dict = {}
    for row in mine.select("item_id", "text").toLocalIterator():
        terms.setdefault(row["item_id"], set()).update(terms_of(row["text"] or ""))
    ids = sorted(terms, key=lambda i: (i is None, i if i is not None else 0))
    return ids, [sorted(terms[i]) for i in ids]


def _counted(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                held = [(numbers[word], times) for word, times in Counter(words).items() if word in numbers]
                rows.append((len(words), [t for t, _ in held], [times for _, times in held]))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(list(values), f.type) for values, f in zip(columns, list(schema)[1:]))], schema=schema
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty("text").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, times array<int>").filter("n > 0")


def _ranked(counted: DataFrame, tiles: ItemTiles, documents: int, length: int, listed: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each item in every task."""
    sent = counted.sparkSession.sparkContext.broadcast(tiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        best = Best(items.count, listed)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                terms, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
                owner = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
                # n * documents may pass 64 bits only beyond 10^17 terms.
                longer = 50 + (50 * documents * batch.column("n").to_numpy()) // length
                impacts = items.weights[terms] * ((1_000_000_000 * times) // (1000 * times + 20 * longer[owner]))
                ids = batch.column("doc_id").fill_null(0).to_numpy()
                nameless = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                for first, scores in items.scores(owner, terms, impacts, batch.num_rows):
                    best.add(first, scores, ids, nameless)
        item, score, nameless, ids = best.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(ids, mask=nameless.astype(bool)), pa.array(-score)], names=["item", "doc_id", "score"]
        )

    return counted.select("doc_id", "n", "terms", "times").mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def _first(table: DataFrame, keys: list, listed: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return table.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= listed)


def rank_documents(docs: DataFrame, items: DataFrame, listed: int = LISTED) -> DataFrame:
    """item_id, rank, doc_id and score: the ``listed`` best documents of each item.

    ``docs`` (doc_id, text) are all compared with every item (item_id, text).
    A document scores for each different term it shares with the item, more
    for rare terms and repeated ones, less if it is long. Equal scores are
    ranked by doc_id, null last; documents without a shared term aren't listed.
    Repeated document rows are documents of their own, repeated item ids are one
    item with the terms of all its rows. Null texts have no terms.

    The driver holds the terms of the items (not of documents) of one pass, about
    ``PASS_TERMS``; more items take further passes over the documents.
    """
    spark = docs.sparkSession
    words = items.select(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    passes, found = 1 + words // (4 * PASS_TERMS), None
    for number in range(passes):
        ids, terms = _item_terms(items, passes, number)
        vocabulary = {term: i for i, term in enumerate(sorted({t for item in terms for t in item}))}
        counted = staged(spark, _counted(docs, vocabulary), "term-counts")
        documents, length = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for row in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # terms of the items only
            holding[row["t"]] = row["count"]
        weights = np.array([term_weight(documents, int(df)) for df in holding], np.int64)
        tiles = ItemTiles([[vocabulary[t] for t in item] for item in terms], weights)
        names = spark.createDataFrame(list(enumerate(ids)), f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = _ranked(counted, tiles, documents, length or 1, listed)
        # Many tasks hand in their best: first cut them down in parts.
        best = _first(_first(best, ["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], listed), ["item"], listed)
        best = best.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
        found = best if found is None else found.union(best)
    return found

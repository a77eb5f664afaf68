"""Near-duplicate texts with DartMinHash signatures.

A text is the set of its words, and each weighs as much as it occurs. The
similarity of two texts is their weighted Jaccard similarity: a copy in which
every tenth word was changed still has 0.82, while runs of words would lose half of theirs.

Darts are thrown at each word by hashing: they land with a rank, at a rate in
proportion to the word's weight, and each belongs to one coordinate of the
signature. A coordinate keeps its earliest dart, so two texts agree on it with
the probability of their similarity. As a dart costs the same however long the
text is, a signature takes about k log k darts and one look at each word.
Signatures take 1 plus the logarithm of a word's count as its weight: copies
stay as similar, but long unrelated texts don't meet through their common words.

Texts that agree on all coordinates of a band meet in a bucket. There their
full counts are compared, and links are followed from text to text: one
that is linked already isn't compared again, so a group of copies costs about
its size and yields a tree of links rather than all pairs. Buckets that hold
the same texts are compared once. In a large bucket all texts are first compared
with a few of them; then only those that this left apart meet the rest, block by block.

Equal texts form one class from the start; only its representative is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import per_group, per_text, small_or_shuffled, text_or_empty
from topicpulse.operators.components import connected
from topicpulse.session import staged

SIMILARITY = 0.8
#: At a similarity of 0.8, one pair in 2,000 meets in no band of six coordinates; at 0.1, one in 40,000 does in any.
BANDS, ROWS = 25, 6
#: Texts of a bucket that are compared in one task, and those that a large bucket's texts are first compared with.
BLOCK, FIRST = 1_000, 8

_U = np.uint64
_RNG = np.random.default_rng(20_240_501)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_PLACE = _RNG.integers(1, 2**63, ROWS, dtype=np.uint64) * _U(2) + _U(1)
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def counted_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct lower-cased words, in order, and how often each occurs.

    Words are runs of letters and digits; a text may have none.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = _IN_WORD[data]
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]]) if len(data) else np.zeros(0, int)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0)
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    letters = np.where(inside, _BYTE[data], _U(0)) * _POWERS[place & 4095]
    words, times = np.unique(_mixed(np.add.reduceat(letters, starts)), return_counts=True)
    return words, times


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates, equal in two weighted sets with the probability of their weighted Jaccard similarity.

    An element of weight w covers the stretch from 0 to w. Each unit of it has
    its own stream of darts, which arrive at rank distances of mean 1. Where
    the weight ends within a unit, darts beyond it miss.
    """
    units = np.ceil(weights).astype(int)
    owner = np.repeat(np.arange(len(elements)), units)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(units) - units, units)
    streams = _mixed(elements[owner] + _mixed(level.astype(np.uint64)))
    covered = np.minimum(1.0, weights[owner] - level)
    limit = (size * np.log(size) + 2 * size) / weights.sum()
    while True:
        signature, empty = np.zeros(size, np.uint64), np.ones(size, bool)
        left, reached, round_, hits = np.arange(len(streams)), np.zeros(len(streams)), 0, []
        chunk = int(limit) + 2
        while len(left):
            darts = _mixed(streams[left][:, None] + _mixed(np.arange(round_, round_ + chunk, dtype=np.uint64) + _U(1))[None, :])
            ranks = reached[left][:, None] + np.cumsum(-np.log(((darts >> _U(11)).astype(float) + 0.5) / 2.0**53), 1)
            where = _mixed(darts)
            hit = (ranks < limit) & (((where >> _U(32)).astype(float) / 2.0**32) < covered[left][:, None])
            hits.append((ranks[hit], where[hit]))
            reached[left] = ranks[:, -1]
            left = left[ranks[:, -1] < limit]
            round_ += chunk
        ranks, where = (np.concatenate(h) for h in zip(*hits))
        latest_first = np.argsort(-ranks, kind="stable")
        at = (where[latest_first] & _U(0xFFFFFFFF)).astype(np.int64) % size
        signature[at] = where[latest_first]
        empty[at] = False
        if not empty.any():
            return signature
        limit *= 2


def _bands(words: np.ndarray, times: np.ndarray) -> list[int]:
    """The text's bucket in each band; none for a text without words."""
    if not len(words):
        return []
    rows = dart_signature(words, 1 + np.log(times), BANDS * ROWS).reshape(BANDS, ROWS)
    return _mixed((rows * _PLACE).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64).tolist()


#: A word's hash and count where texts are compared.
_WORD = np.dtype([("word", "<u4"), ("weight", "<f4")])


def _packed(words: np.ndarray, times: np.ndarray) -> bytes:
    """All hashes, then all counts, which are mostly 1 and so take next to no space once compressed."""
    return (words >> _U(32)).astype("<u4").tobytes() + times.astype("<u4").tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    halves = np.frombuffer(packed, "<u4").reshape(2, -1)
    words = np.zeros(halves.shape[1], _WORD)
    words["word"], words["weight"] = halves
    return words


def linked(sets: list[np.ndarray], similarity: float = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which a chain of similar sets connects; a tree, not all pairs.

    A set holds its elements in order, as ``word`` and ``weight``.
    """
    left = np.arange(len(sets))
    totals = np.array([s["weight"].sum(dtype=float) for s in sets])
    sizes = np.array([len(s) for s in sets])
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = left[(totals[left] >= similarity * totals[x] - 1e-4) & (totals[x] >= similarity * totals[left] - 1e-4)]
            if not len(near):
                continue
            values = np.concatenate([sets[i] for i in near])
            at = np.minimum(np.searchsorted(sets[x]["word"], values["word"]), sizes[x] - 1)
            common = np.where(sets[x]["word"][at] == values["word"], np.minimum(sets[x]["weight"][at], values["weight"]), 0)
            shared = np.add.reduceat(common.astype(float), np.r_[0, np.cumsum(sizes[near])[:-1]])
            found = near[shared >= similarity * (totals[near] + totals[x] - shared) - 1e-4]
            queue += found.tolist()
            left = np.setdiff1d(left, found, assume_unique=True)
            yield from ((int(i), x) for i in found)


def _links(rows: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b) between the keys of similar texts; ``members`` (key, group) says where each text is compared."""
    chosen = members.groupBy("key").agg(F.collect_list("group").alias("groups")).join(classes.select("key", "first"), "key")
    chosen = staged(rows.sparkSession, chosen.select("key", "groups", F.col("first.doc_id").alias("own_id")), "compared")
    # A text's list of groups grows with its bucket, so it isn't broadcast.
    texts = rows.join(chosen.hint("merge"), "key").filter(F.col("doc_id").eqNullSafe(F.col("own_id")))

    def compare(group: pa.Table) -> Iterator[tuple]:
        # Repeated rows of one text count once.
        own = dict(zip(group.column("key").to_pylist(), group.column("words").to_pylist()))
        keys = sorted(own)
        return ((keys[i], keys[j]) for i, j in linked([_unpacked(own[k]) for k in keys]))

    return per_group(texts.select("key", "words", F.explode("groups").alias("group")), "group", compare, "a binary, b binary")


def _block(blocks) -> Column:
    return F.pmod(F.xxhash64("key"), blocks)


def _shared_buckets(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, bucket) of texts that meet others, and (bucket, blocks, first): its size in blocks and a few of its keys."""
    spark = classes.sparkSession
    banded = classes.select("key", F.explode("bands").alias("bucket"))
    sums = F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("members")
    first = F.array(*[F.min(F.struct(F.xxhash64("key", F.lit(i)), "key"))["key"] for i in range(FIRST)])
    sizes = banded.groupBy("bucket").agg(*sums).filter("n > 1")
    # Buckets with the same texts: the smallest stands for all.
    shared = staged(spark, sizes.groupBy("n", "members").agg(F.min("bucket").alias("bucket")), "buckets")
    shared = shared.select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = staged(spark, banded.join(shared.hint("merge"), "bucket"), "bucket-members")
    large = members.filter("blocks > 1").groupBy("bucket", "blocks").agg(first.alias("first"))
    return members, staged(spark, large, "large-buckets")


def _first_groups(members: DataFrame, large: DataFrame) -> DataFrame:
    """(key, group): small buckets whole, large ones in blocks that each hold the bucket's first keys, too."""
    own = F.array(_block(F.col("blocks")))
    blocks = F.when(F.array_contains("first", F.col("key")), F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).otherwise(own)
    split = members.join(large, ["bucket", "blocks"]).select("key", "bucket", F.explode(blocks).alias("block"))
    return members.filter("blocks = 1").select("key", F.col("bucket").alias("group")).union(split.select("key", F.xxhash64("bucket", "block")))


def _rest_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, group) for the texts of large buckets that aren't linked to most others yet: each meets the whole bucket.

    Blocks of linked texts, which come first, needn't meet each other.
    """
    spark = members.sparkSession
    rooted = members.filter("blocks > 1").join(roots, "key", "left").select("bucket", "key", F.coalesce("root", "key").alias("root"))
    rooted = staged(spark, rooted, "linked-members")
    parts = rooted.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    homes = parts.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("home"), F.sum("n").alias("n")).filter("n > home.n")
    linked_blocks, apart_blocks = F.ceil(F.col("home.n") / BLOCK), F.ceil((F.col("n") - F.col("home.n")) / BLOCK)
    homes = homes.select("bucket", F.col("home.root").alias("home"), linked_blocks.alias("linked"), apart_blocks.alias("apart"))
    placed = rooted.join(homes, "bucket").withColumn("is_linked", F.col("root") == F.col("home"))
    own = F.when(F.col("is_linked"), _block(F.col("linked"))).otherwise(F.col("linked") + _block(F.col("apart")))
    others = F.sequence(F.when(F.col("is_linked"), F.col("linked")).otherwise(F.lit(0).cast("bigint")), F.col("linked") + F.col("apart") - 1)
    met = placed.select("key", "bucket", own.alias("own"), F.explode(others).alias("other"))
    return met.select("key", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"), F.lit("rest")).alias("group"))


def _connected_texts(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, root) of the keys that chains of similar texts connect."""
    spark = rows.sparkSession
    members, large = _shared_buckets(classes)
    found = connected(_links(rows, classes, _first_groups(members, large)), "near-copies")
    if large.isEmpty():
        return found
    found = staged(spark, found, "first-links")
    apart = staged(spark, _rest_groups(members, found.select(F.col("node").alias("key"), "root")), "unlinked-members")
    if apart.isEmpty():
        return found
    return connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(_links(rows, classes, apart)), "near-copies")


def _keyed(docs: DataFrame) -> DataFrame:
    text = text_or_empty("text")
    return docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("key"))


def near_copy_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, key) of every row, and for each key with copies: group_id, size, and which row to keep.

    ``first`` and ``twins`` say how many rows have the kept text and id.
    """
    spark = docs.sparkSession
    keyed = _keyed(docs)
    schema = pa.struct([("bands", pa.list_(pa.int64())), ("words", pa.binary())])

    def sign(text: str) -> tuple:
        counted = counted_words(text)
        return _bands(*counted), _packed(*counted)

    signed = keyed.select("doc_id", "key", per_text(sign, "bands array<bigint>, words binary", schema)(F.col("text")).alias("made"))
    rows = staged(spark, signed.select("doc_id", "key", "made.*"), "signatures")
    classes = rows.groupBy("key", "doc_id").agg(F.count(F.lit(1)).alias("twins"), F.any_value("bands").alias("bands"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "twins"))
    classes = classes.groupBy("key").agg(first.alias("first"), F.sum("twins").alias("n"), F.any_value("bands").alias("bands"))
    classes = staged(spark, classes.select("key", "first", "n", "bands"), "text-classes")
    roots = _connected_texts(rows, classes).select(F.col("node").alias("key"), "root")
    joined = classes.drop("bands").join(roots, "key", "left").filter("n > 1 or root is not null").withColumn("root", F.coalesce("root", "key"))
    joined = staged(spark, joined, "copy-classes")
    groups = joined.groupBy("root").agg(F.min(F.struct("first", "key")).alias("kept"), F.sum("n").alias("size"))
    found = joined.select("key", "root").join(groups, "root").select(
        "key", F.col("kept.first.doc_id").alias("group_id"), "size", F.col("kept.key").alias("kept_key"), F.col("kept.first.twins").alias("twins")
    )
    return rows.select("doc_id", "key"), staged(spark, found, "copy-groups")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, group_id, group_size and kept for each row of ``docs`` (doc_id, text).

    ``group_id`` is the smallest id that a chain of texts with a similarity
    of at least 0.8 reaches, and ``kept`` marks the row with that id. Equal
    texts always belong together, also empty ones (null counts as empty);
    texts without words have no other links. Repeated rows are listed each.
    """
    rows, groups = near_copy_groups(docs)
    joined = rows.join(small_or_shuffled(groups), "key", "left")
    alone = F.col("size").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (alone | ((F.col("key") == F.col("kept_key")) & F.col("doc_id").eqNullSafe(F.col("group_id")))).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns kept."""
    _, groups = near_copy_groups(docs)
    # The whole row travels in one column, so its names can't clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(text_or_empty("text").cast("binary"))).alias("key"))
    joined = rows.join(small_or_shuffled(groups), "key", "left")
    alone = F.col("size").isNull()
    one = joined.filter(alone | ((F.col("key") == F.col("kept_key")) & F.col("row.doc_id").eqNullSafe(F.col("group_id"))))
    # Rows that repeat both text and id are told apart by nothing: only these are grouped.
    single = one.filter(alone | (F.col("twins") == 1)).select("row.*")
    return single.union(one.filter(F.col("twins") > 1).dropDuplicates(["key"]).select("row.*"))

"""Near-duplicate embeddings by an exact range join in metric space.

Within a label, every vector belongs to the cell of its nearest pivot. Two
vectors can only be close if both lie in one cell or near the border between
their cells: by the triangle inequality, a vector within the range of some
member of another cell is at most the range away from the plane halfway between
the two pivots. It is copied to exactly those cells. Each cell is then joined by
itself, and every link is found in the cell of either end.

Equal vectors are one class that is compared once and counted with its size.
Cells count their links and return a tree of them instead of all pairs. Large
cells are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import per_group, small_or_shuffled
from topicpulse.operators.components import connected
from topicpulse.session import staged

COSINE = 0.98
#: Vectors aimed at per cell, most pivots over all labels, and vectors of a block.
CELL, PIVOTS, BLOCK = 4_000, 4_000, 4_000


def _unit(vectors: list | pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _linkable(embedding: Column) -> Column:
    """Not null, all components finite, and one of them not 0."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embedding.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(embedding, lambda x: x != 0)


def _key(label: Column, embedding: Column) -> Column:
    """128 bits that equal vectors of a label share."""
    return F.struct(F.xxhash64(label, embedding).alias("x"), F.xxhash64(F.lit(1), embedding, label).alias("y"))


def _pivots(classes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """By label and length of the vectors: an even draw of about one in ``CELL``, at most about ``PIVOTS``."""
    every = max(CELL, classes.count() // PIVOTS)
    drawn = classes.filter(F.pmod(F.xxhash64("key.x", F.lit(7)), F.lit(every)) == 0)
    found: dict = {}
    for row in drawn.select("label", "embedding").orderBy("label", "key").collect():
        found.setdefault((row.label, len(row.embedding)), []).append(np.array(row.embedding, float))
    return {k: np.unique(v / np.linalg.norm(v, axis=1, keepdims=True), axis=0) for k, v in ((k, np.array(v)) for k, v in found.items())}


def _in_cells(classes: DataFrame, pivots: dict, cosine: float) -> DataFrame:
    """(cell, own, node, n, embedding): each class in its own cell and in those it may reach into."""
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = np.asarray(batch.column("label")), np.asarray(batch.column("size"))
            for label, size in {*zip(labels.tolist(), sizes.tolist())}:
                rows = np.flatnonzero((labels == label) & (sizes == size))
                part = batch.take(pa.array(rows))
                points = pivots.get((label, size), np.zeros((1, size)))
                near = _unit(part.column("embedding")) @ points.T
                own = near.argmax(1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))
                into = near[np.arange(len(rows)), own][:, None] - near <= reach * apart[own] + 1e-9
                into[np.arange(len(rows)), own] = True
                row, cell = np.nonzero(into)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [taken.column("label"), taken.column("size"), pa.array(cell), pa.array(cell == own[row]), taken.column("node"), taken.column("n"), taken.column("embedding")],
                    ["label", "size", "cell", "own", "node", "n", "embedding"],
                )

    schema = "label int, size int, cell bigint, own boolean, node bigint, n bigint, embedding array<float>"
    return classes.select("label", F.size("embedding").alias("size"), "node", "n", "embedding").mapInArrow(run, schema)


def _compare(cosine: float):
    """Links in one group of own and other vectors: a row (node, links, root) per linked node."""

    def run(group: pa.Table) -> Iterator[tuple]:
        left = np.asarray(group.column("left"))
        node, n = np.asarray(group.column("node")), np.asarray(group.column("n"))
        unit = _unit(group.column("embedding").combine_chunks())
        lefts, rights = np.flatnonzero(left), np.flatnonzero(np.asarray(group.column("right")))
        root = np.arange(len(node))
        links = np.zeros(len(node), np.int64)
        pairs = []
        for at in range(0, len(lefts), 512):
            rows = lefts[at : at + 512]
            near = (unit[rows] @ unit[rights].T >= cosine) & (node[rows][:, None] != node[rights][None])
            links[rows] += near @ n[rights]
            pairs.append((rows, np.packbits(near, axis=1)))
        # Spread the smallest position over links until nothing changes.
        while True:
            before = root.copy()
            for rows, packed in pairs:
                near = np.unpackbits(packed, axis=1, count=len(rights)).astype(bool)
                for row, linked in zip(rows[near.any(1)], near[near.any(1)]):
                    ends = rights[linked]
                    root[ends] = root[row] = min(root[row], root[ends].min())
            if (before == root).all():
                break
        grouped = (root != np.arange(len(node))) | (links > 0)
        return ((int(node[i]), int(links[i]), int(node[root[i]])) for i in np.flatnonzero(grouped))

    return run


def link_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Direct links and components of all rows of ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels are equal and not null and their cosine,
    in double precision, is at least ``cosine``. Vectors that are null or
    zero, hold null, NaN or infinity, or differ in length link with nothing.
    Returns a row per row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id that links reach, itself included) and
    kept (whether that is its own). Repeated rows count as rows of their own.
    """
    spark = vectors.sparkSession
    able = F.col("label").isNotNull() & _linkable(F.col("embedding"))
    keyed = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding"))
    key = F.when(able, _key(F.col("label"), F.col("embedding"))).alias("key")
    classes = keyed.select("*", key).filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("label").cast("int").alias("label"), F.any_value("embedding").alias("embedding")
    )
    classes = staged(spark, classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    cells = staged(spark, _in_cells(classes, _pivots(classes), cosine), "vector-cells")
    sizes = cells.groupBy("label", "size", "cell").agg(
        F.ceil(F.sum(F.col("own").cast("int")) / BLOCK).alias("lefts"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("rights")
    ).filter("lefts > 0")
    # There are at most about as many cells as pivots.
    placed = cells.join(F.broadcast(sizes), ["label", "size", "cell"])
    left, right = F.pmod(F.xxhash64("node"), F.col("lefts")), F.pmod(F.xxhash64("node", F.lit(1)), F.col("rights"))

    def block(i: Column, j: Column, is_left: Column, is_right: Column) -> Column:
        return F.struct(F.xxhash64("label", "size", "cell", i, j).alias("group"), is_left.alias("left"), is_right.alias("right"))

    def upto(n: str) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)

    as_left = F.when(F.col("own"), F.transform(upto("rights"), lambda j: block(left, j, F.lit(True), j == right)))
    as_right = F.filter(F.transform(upto("lefts"), lambda i: block(i, right, F.col("own") & (i == left), F.lit(True))), lambda b: ~b["left"])
    groups = F.concat(F.coalesce(as_left, F.array().cast("array<struct<group: bigint, left: boolean, right: boolean>>")), as_right)
    compared = placed.select("node", "n", "embedding", F.explode(groups).alias("block")).select("block.*", "node", "n", "embedding")
    found = staged(spark, per_group(compared, "group", _compare(cosine), "node bigint, links bigint, root bigint"), "vector-links")
    roots = connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")), "vectors")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = classes.select("key", "node", "first", "n").join(links, "node", "left").join(roots, "node", "left")
    joined = staged(spark, joined.withColumn("root", F.coalesce("root", "node")).filter("n > 1 or links is not null"), "linked-classes")
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = staged(spark, joined.join(smallest, "root").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")), "linked-vectors")
    rows = keyed.select("vec_id", key).join(small_or_shuffled(linked), "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))

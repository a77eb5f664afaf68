"""Helpers shared by the operators: texts into tasks, tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicpulse.session import table_path

#: Rows that Spark hands to Python at once: texts can be long.
BATCH_ROWS = 1_000
#: Rows of a written table up to which it is sent to every executor whole.
BROADCAST_ROWS = 1_000_000


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def per_text(function: Callable[[str], tuple], schema: str, arrow: pa.StructType):
    """A column function that runs ``function`` on each text of an Arrow batch.

    One text is a Python string at a time, so memory is bounded by the batch
    Spark sends and not by its texts' Python copies; the session's batches
    are set to ``BATCH_ROWS`` for that. ``function`` returns the values of
    ``arrow``'s fields in order.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)

    def run(batch: pa.Array) -> pa.Array:
        rows = [function(text.as_py() or "") for text in batch]
        columns = zip(*rows) if rows else [[] for _ in arrow]
        return pa.StructArray.from_arrays(
            [pa.array(list(values), field.type) for values, field in zip(columns, arrow)],
            fields=list(arrow),
        )

    run.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, schema)


def small_or_shuffled(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``rows`` narrow rows.

    Above the bound the mark is left out and Spark joins by a shuffle, which
    splits skewed partitions. ``table`` should already be written, as it is
    counted here.
    """
    return F.broadcast(table) if table.count() <= rows else table.hint("merge")


def part_of_five(column: str | Column) -> Column:
    """crc32 of the id as text, modulo 5: 0 marks the held-out rows."""
    column = F.col(column) if isinstance(column, str) else column
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % 5


def per_group(table: DataFrame, key: str, function: Callable[[pa.Table], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``function`` on the rows of each key, one group in memory at a time.

    Groups come out of one sorted stream per task, so many small ones cost
    little more than their rows. Callers bound the size of a group.
    """
    types = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in _fields(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[pa.Table]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                if not batch.num_rows:
                    continue
                keys = np.asarray(batch.column(key))
                cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
                if held and held[-1].column(key)[-1].as_py() != keys[0]:
                    yield pa.Table.from_batches(held)
                    held = []
                for start, end in zip(cuts, cuts[1:]):
                    held.append(batch.slice(start, end - start))
                    if end < len(keys):
                        yield pa.Table.from_batches(held)
                        held = []
            if held:
                yield pa.Table.from_batches(held)

        rows: list[tuple] = []
        for group in groups():
            rows += function(group)
            if len(rows) >= 10_000:
                yield _batch(rows, types)
                rows = []
        if rows:
            yield _batch(rows, types)

    return table.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


_ARROW = {"bigint": pa.int64(), "binary": pa.binary(), "double": pa.float64()}


def _fields(schema: str):
    return StructType.fromDDL(schema).fields


def _batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(v), f.type) for v, f in zip(zip(*rows), types)], schema=types)

"""The trailing-hour changelog as a stateful stream.

Each name occurrence at event time t is a +1 at t and a -1 at t + window. Time
is cut into stretches and names are dealt into groups. A group's stretch is one
key with its own state and timer: many rare names share the cost of a key, and
a name that fills half of the feed is spread over many tasks. An occurrence goes
to the stretches its two changes fall in: what a stretch still has to take back
from before is also the count it starts with. When the watermark passes a
change, it is emitted with the running count, -1 before +1 at equal times, even
if the name never appears again.

A message that comes after its time has been published is kept beside the
changelog. ``read_changelog`` counts the stretches it changes anew, so the rows
equal the batch backfill (``operators.trailing.trailing_count_log``) in
whatever order and however late the messages come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from topicpulse.operators.trailing import corrected_log, log_corrections, name_occurrences
from topicpulse.schema import TOPIC_SCHEMA
from topicpulse.sources.topics import count_messages, decode_records, stream_topic
from topicpulse.streaming.sources import use_rocksdb_state, write_end_marker

#: Output rows of the changelog; ``late`` marks occurrences that came too late for it.
CHANGELOG_SCHEMA = "name string, ts timestamp, delta int, count long, late boolean"
#: Windows in a stretch: more make fewer keys, fewer spread a busy name more.
STRETCH_WINDOWS = 4
#: Groups of names in a stretch: the number of keys follows from it and the time covered, not from the number of names.
NAME_GROUPS = 64


class TrailingCountProcessor(StatefulProcessor):
    """Trailing-window counters of a group of names over one stretch of time.

    State, as Arrow tables: ``changes`` (name, ts, delta) are pending, one table
    for each batch; ``count`` has the names' counts after all emitted changes. One
    timer stands at the earliest pending change, or at the end of the stretch,
    when its state goes. Many keys hold few rows, so the work is done on plain
    arrays: their fixed cost is a fraction of that of data frames.
    """

    def __init__(self, window_seconds: int, stretch_micros: int):
        self.window_micros, self.stretch_micros = int(window_seconds) * 1_000_000, stretch_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "counts binary")
        self.changes = handle.getListState("changes", "changes binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        start = int(key[1]) * self.stretch_micros
        frames = list(rows)
        names = np.concatenate([frame["name"].to_numpy(object) for frame in frames])
        times = np.concatenate([frame["ts"].to_numpy("int64") for frame in frames])
        late = times <= timerValues.getCurrentWatermarkInMs() * 1000
        begun = times >= start
        if not late.all():
            arrive, expire = ~late & begun, ~late & (times + self.window_micros < start + self.stretch_micros)
            due = np.concatenate([times[arrive], times[expire] + self.window_micros])
            deltas = np.repeat([1, -1], [arrive.sum(), expire.sum()])
            before = names[~late & ~begun]
            if len(before):
                self._add_counts(*self._counts(), before, np.ones(len(before), "int64"))
            self.changes.appendValue((_packed(name=np.concatenate([names[arrive], names[expire]]), ts=due, delta=deltas),))
            self._arm(int(due.min()))
        missed = late & begun
        return iter([_changelog(names[missed], times[missed], 1, 0, True)] if missed.any() else [])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        limit = timerValues.getCurrentWatermarkInMs() * 1000
        end = (int(key[1]) + 1) * self.stretch_micros
        names, times, deltas = _unpacked([table for (table,) in self.changes.get()], "name", "ts", "delta")
        due = times <= limit
        rest = ~due
        counted, counts = self._counts()
        self.changes.clear()
        if limit >= end:
            self.count.clear()
        else:
            if due.any():
                self._add_counts(counted, counts, names[due], deltas[due])
            if rest.any():
                self.changes.appendValue((_packed(name=names[rest], ts=times[rest], delta=deltas[rest]),))
            self._arm(int(times[rest].min()) if rest.any() else end, fired=True)
        return iter([_counted(counted, counts, names[due], times[due], deltas[due])] if due.any() else [])

    def _counts(self) -> list[np.ndarray]:
        """The names that have a count, and their counts."""
        return _unpacked(list(self.count.get() or ()), "name", "count")

    def _add_counts(self, counted: np.ndarray, counts: np.ndarray, names: np.ndarray, deltas: np.ndarray) -> None:
        codes, found = pd.factorize(np.concatenate([counted, names]))
        sums = np.zeros(len(found), "int64")
        np.add.at(sums, codes, np.concatenate([counts, deltas]))
        self.count.update((_packed(name=found[sums != 0], count=sums[sums != 0]),))

    def _arm(self, micros: int, fired: bool = False) -> None:
        """Keep a timer at ``micros`` or earlier (milliseconds, rounded up); one that has just ``fired`` doesn't count."""
        due_ms = -(-micros // 1000)
        timers = list(self.handle.listTimers())
        if due_ms not in timers and (fired or not timers or min(timers) > due_ms):
            self.handle.registerTimer(due_ms)

    def close(self) -> None:
        pass


def _packed(**columns: np.ndarray) -> bytes:
    batch = pa.record_batch([pa.array(c, pa.string() if c.dtype == object else pa.int64()) for c in columns.values()], names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(tables: list[bytes], *columns: str) -> list[np.ndarray]:
    read = [pa.ipc.open_stream(table).read_all() for table in tables]
    return [np.concatenate([np.empty(0, object if c == "name" else "int64"), *(table[c].to_numpy() for table in read)]) for c in columns]


def _counted(counted: np.ndarray, counts: np.ndarray, names: np.ndarray, times: np.ndarray, deltas: np.ndarray) -> pd.DataFrame:
    """Changelog rows of the changes, each with its name's count after it; ``counts`` are those before all of them."""
    codes, found = pd.factorize(np.concatenate([counted, names]))
    start = np.zeros(len(found), "int64")
    start[codes[: len(counted)]] = counts
    codes = codes[len(counted) :]
    order = np.lexsort((deltas, times, codes))
    codes, deltas = codes[order], deltas[order]
    sums = np.cumsum(deltas)
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    others = np.repeat(sums[first] - deltas[first], np.diff(first, append=len(codes)))
    return _changelog(names[order], times[order], deltas, start[codes] + sums - others, False)


def _changelog(names: np.ndarray, times: np.ndarray, deltas: np.ndarray | int, counts: np.ndarray | int, late: bool) -> pd.DataFrame:
    n = len(names)
    return pd.DataFrame(
        {
            "name": names,
            "ts": times.astype("datetime64[us]"),
            "delta": np.broadcast_to(deltas, n).astype("int32"),
            "count": np.broadcast_to(counts, n).astype("int64"),
            "late": np.full(n, late),
        }
    )


def trailing_counts(messages: DataFrame, window_seconds: int = 3600, delay_seconds: int = 21_600) -> DataFrame:
    """``(name, ts, delta, count, late)`` stream from a stream of decoded record messages."""
    stretch = STRETCH_WINDOWS * int(window_seconds) * 1_000_000
    names = name_occurrences(messages.withWatermark("ts", f"{int(delay_seconds)} seconds"))
    # The time goes on as a plain number: Spark would drop late rows of an event-time column.
    at = F.unix_micros("ts")
    stretches = F.array_distinct(F.array(F.floor(at / stretch), F.floor((at + int(window_seconds) * 1_000_000) / stretch)))
    group = F.pmod(F.xxhash64("name"), F.lit(NAME_GROUPS))
    keyed = names.select(group.alias("group"), F.explode(stretches).alias("stretch"), "name", at.alias("ts"))
    return keyed.groupBy("group", "stretch").transformWithStateInPandas(
        statefulProcessor=TrailingCountProcessor(window_seconds, stretch),
        outputStructType=CHANGELOG_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
    )


def run_trailing_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    names_dir: str | None = None,
    final: bool = False,
    window_seconds: int = 3600,
    delay_seconds: int = 21_600,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the trailing-count stream over what ``source`` holds now, then stop.

    ``out_dir`` receives ``changelog/`` (Parquet file sink, see
    ``read_changelog``), ``control/`` (the end marker) and the checkpoints;
    ``names_dir`` the name side output. Calling again with the same ``out_dir``
    resumes from the checkpoints: only new files are read and no row is
    written twice. Rows less than ``delay_seconds`` before the newest message
    wait for more messages. ``final`` emits them too: it moves event time past
    the last expiry of the messages held now, and a later run goes on from there.
    """
    use_rocksdb_state(spark)
    control, end = f"{out_dir}/control", None
    if final:
        newest = spark.read.schema(TOPIC_SCHEMA).parquet(source).agg(F.unix_seconds(F.max("timestamp"))).first()[0]
        end = None if newest is None else newest + window_seconds + 2 + delay_seconds
    write_end_marker(spark, control, end)
    messages = stream_topic(spark, source, max_files_per_trigger).unionByName(stream_topic(spark, control))
    decoded = decode_records(messages)
    query = (
        trailing_counts(decoded, window_seconds, delay_seconds)
        .writeStream.format("parquet")
        .partitionBy("late")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/changelog")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{out_dir}/changelog")
    )
    if names_dir:
        side = (
            name_occurrences(decoded)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/names")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(names_dir)
        )
        side.awaitTermination()
    query.awaitTermination()


def read_changelog(spark: SparkSession, out_dir: str, window_seconds: int = 3600) -> DataFrame:
    """``(name, ts, delta, count)``: the published changelog with late messages counted in.

    The expiries of late messages are listed at once, also those still to come.
    """
    written = spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{out_dir}/changelog")
    log, late = written.where("not late").drop("late"), written.where("late").select("name", "ts")
    return log if late.isEmpty() else corrected_log(log, log_corrections(log, late, window_seconds))


def publish_counts(spark: SparkSession, out_dir: str) -> None:
    """Publish a trailing-count run's new changelog rows as messages, then stop.

    ``counts/`` receives them with a topic's columns and 8-byte values, each
    row once over all runs; the leaderboard feed reads that folder. What was
    published stays: late messages only change what ``read_changelog`` gives.
    """
    changelog = spark.readStream.schema(CHANGELOG_SCHEMA).parquet(f"{out_dir}/changelog").where("not late")
    query = (
        count_messages(changelog)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/counts")
        .trigger(availableNow=True)
        .start(f"{out_dir}/counts")
    )
    query.awaitTermination()

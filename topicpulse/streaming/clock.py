"""Trailing counts by the clock, for feeds whose messages carry no usable time.

A name counts from the moment its message is processed until a window later.
The expiries hang on processing-time timers, so they come without any further
message, and the stream has to stay up until the last of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from topicpulse.operators.trailing import name_occurrences
from topicpulse.sources.topics import decode_records, stream_topic
from topicpulse.streaming.sources import use_rocksdb_state

CLOCK_SCHEMA = "name string, seq long, delta int, ts timestamp, count long"


class ClockCountProcessor(StatefulProcessor):
    """Numbers a name's changes: +1 when a message is processed, -1 a window later.

    State: ``last`` (the last change's number, count and time) and ``due``
    (``(time_ms, n)`` of the expiries to come). ``last`` stays with a name
    that has fallen to 0, as its changes are numbered on.
    """

    def __init__(self, window_seconds: float):
        self.window_ms = int(window_seconds * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "seq long, count long, ms long")
        self.due = handle.getListState("due", "ms long, n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n = sum(len(frame) for frame in rows)
        changes, now = self._changes(key, timerValues, 1, n)
        self.due.appendValue((now + self.window_ms, n))
        self.handle.registerTimer(now + self.window_ms)
        return iter([changes])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = expiredTimerInfo.getExpiryTimeInMs()
        pending = list(self.due.get())
        n = sum(count for ms, count in pending if ms <= at)
        rest = [(ms, count) for ms, count in pending if ms > at]
        if rest:
            self.due.put(rest)
        else:
            self.due.clear()
        return iter([self._changes(key, timerValues, -1, n)[0]] if n else [])

    def _changes(self, key, timerValues, delta: int, n: int) -> tuple[pd.DataFrame, int]:
        """``n`` equal changes now. If the clock was set back, time stands still until it has caught up."""
        seq, count, ms = self.last.get() or (0, 0, 0)
        now = max(ms, timerValues.getCurrentProcessingTimeInMs())
        steps = np.arange(1, n + 1)
        self.last.update((seq + n, count + delta * n, now))
        made = {
            "name": np.full(n, key[0], dtype=object),
            "seq": seq + steps,
            "delta": np.full(n, delta, "int32"),
            "ts": np.full(n, now * 1000).astype("datetime64[us]"),
            "count": count + delta * steps,
        }
        return pd.DataFrame(made), now


def clock_counts(messages: DataFrame, window_seconds: float = 3600) -> DataFrame:
    """``(name, seq, delta, ts, count)`` stream from a stream of decoded record messages; their times are not used."""
    return name_occurrences(messages).select("name").groupBy("name").transformWithStateInPandas(
        statefulProcessor=ClockCountProcessor(window_seconds),
        outputStructType=CLOCK_SCHEMA,
        outputMode="Append",
        timeMode="ProcessingTime",
    )


def run_clock_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    window_seconds: float = 3600,
    until_expired: bool = True,
    trigger_seconds: float = 10,
    max_files_per_trigger: int | None = None,
) -> None:
    """Count the names of ``source`` by the clock, and write every change to ``changelog/``.

    The stream stays up until no message has come for a whole window, when
    every count is back at 0; without ``until_expired`` it stops once it has
    read what is there. Calling again with the same ``out_dir`` goes on with
    the counts and expiries that were pending; those that fell due in the
    meantime come at once.
    """
    use_rocksdb_state(spark)
    query = (
        clock_counts(decode_records(stream_topic(spark, source, max_files_per_trigger)), window_seconds)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/clock")
        .outputMode("append")
        .trigger(processingTime=f"{int(trigger_seconds * 1000)} milliseconds")
        .start(f"{out_dir}/changelog")
    )
    try:
        _await_quiet(query, window_seconds if until_expired else 0)
    finally:
        query.stop()


def _await_quiet(query: StreamingQuery, seconds: float) -> None:
    """Wait for a batch without input that began ``seconds`` after the last one with input had ended."""
    quiet_from = dt.datetime.now(dt.UTC) + dt.timedelta(seconds=seconds)
    while not query.awaitTermination(0.5):
        for progress in query.recentProgress:
            began = dt.datetime.fromisoformat(progress["timestamp"])
            if progress["numInputRows"]:
                ended = began + dt.timedelta(milliseconds=progress["durationMs"]["triggerExecution"])
                quiet_from = max(quiet_from, ended + dt.timedelta(seconds=seconds))
        last = query.lastProgress
        if last and not last["numInputRows"] and dt.datetime.fromisoformat(last["timestamp"]) >= quiet_from:
            return

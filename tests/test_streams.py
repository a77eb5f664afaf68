"""The streams over small made-up record messages, updates and segment files."""

from __future__ import annotations

import cProfile
import datetime as dt
import pstats
import random
from unittest import mock

import pandas as pd

from lines import record_line
from topicpulse.schema import TOPIC_SCHEMA
from topicpulse.streaming.clock import run_clock_counts
from topicpulse.streaming.corrections import read_corrections, run_late_corrections
from topicpulse.streaming.trailing import NAME_GROUPS, TrailingCountProcessor, read_changelog, run_trailing_counts
from topicpulse.streaming.viewers import run_viewer_session

START = dt.datetime(2015, 2, 19, 12, tzinfo=dt.UTC)


def send(spark, folder, *messages):
    """Append messages of (hours after the start, name) to the topic."""
    rows = [(b"id", record_line("id", "20150219120000", f"{name},1"), "records", 0, i, START + dt.timedelta(hours=h)) for i, (h, name) in enumerate(messages)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def in_order(log):
    found = log.selectExpr("name", "unix_seconds(ts) AS at", "delta", "count").collect()
    return sorted((r.name, (r.at - START.timestamp()) / 3600, r.delta, r["count"]) for r in found)


def rows(spark, out):
    return in_order(read_changelog(spark, out))


def log_of(*messages):
    """The changelog of (hours, name) messages, counted one by one."""
    found = []
    for name in {n for _, n in messages}:
        count = 0
        for at, delta in sorted((h + later, 1 - 2 * later) for h, n in messages if n == name for later in (0, 1)):
            count += delta
            found.append((name, at, delta, count))
    return sorted(found)


def test_messages_after_a_finished_run_still_count(spark, scratch_dir):
    source, out = f"{scratch_dir}/topic", f"{scratch_dir}/out"
    send(spark, source, (0, "ann"), (0.5, "ann"))
    run_trailing_counts(spark, source, out, final=True)
    first = [("ann", 0, 1, 1), ("ann", 0.5, 1, 2), ("ann", 1, -1, 1), ("ann", 1.5, -1, 0)]
    assert rows(spark, out) == first
    send(spark, source, (30, "ann"), (30.5, "bob"))
    run_trailing_counts(spark, source, out, final=True)
    assert rows(spark, out) == sorted([*first, ("ann", 30, 1, 1), ("ann", 31, -1, 0), ("bob", 30.5, 1, 1), ("bob", 31.5, -1, 0)])


def test_late_messages_count_over_batches_and_runs(spark, scratch_dir):
    source, out = f"{scratch_dir}/topic", f"{scratch_dir}/out"
    first = [(0, "ann"), (20, "ann"), (20.25, "ann"), (40, "bob")]
    for message in first:
        send(spark, source, message)
    run_trailing_counts(spark, source, out, max_files_per_trigger=1)
    # "ann" at 19.5 changes rows that are published, "bob" comes seven hours late.
    later = [(19.5, "ann"), (33, "bob"), (41, "ann"), (20.25, "ann"), (0.5, "cid")]
    for message in later:
        send(spark, source, message)
    run_trailing_counts(spark, source, out, max_files_per_trigger=1)
    run_trailing_counts(spark, source, out, final=True)
    assert rows(spark, out) == log_of(*first, *later)
    # After the end of the input, too.
    send(spark, source, (41.5, "ann"), (60, "bob"))
    run_trailing_counts(spark, source, out, final=True)
    assert rows(spark, out) == log_of(*first, *later, (41.5, "ann"), (60, "bob"))


def test_a_busy_name_has_state_for_each_stretch(spark, scratch_dir):
    source, out = f"{scratch_dir}/topic", f"{scratch_dir}/out"
    messages = [(h / 8, "ann") for h in range(200)]
    send(spark, source, *messages)
    run_trailing_counts(spark, source, out)
    state = spark.read.format("statestore").option("stateVarName", "count").load(f"{out}/_checkpoints/changelog")
    assert state.select("key").distinct().count() >= 2
    run_trailing_counts(spark, source, out, final=True)
    assert rows(spark, out) == log_of(*messages)


def test_many_names_share_the_keys_of_a_stretch(spark, scratch_dir):
    source, out = f"{scratch_dir}/topic", f"{scratch_dir}/out"
    messages = [(i % 5 / 8, f"name {i % 400}") for i in range(1000)]
    send(spark, source, *messages)
    run_trailing_counts(spark, source, out)
    state = spark.read.format("statestore").option("stateVarName", "changes").load(f"{out}/_checkpoints/changelog")
    assert state.select("key").distinct().count() <= NAME_GROUPS
    run_trailing_counts(spark, source, out, final=True)
    assert rows(spark, out) == log_of(*messages)


def test_a_key_with_few_rows_takes_little_work():
    processor, clock = TrailingCountProcessor(3600, 4 * 3600 * 10**6), mock.Mock()
    processor.init(mock.MagicMock())
    processor.count.get.return_value = None
    rows = pd.DataFrame({"name": ["ann", "bob", "ann"], "ts": [0, 60 * 10**6, 1800 * 10**6]})
    profile = cProfile.Profile()
    clock.getCurrentWatermarkInMs.return_value = -1
    profile.runcall(processor.handleInputRows, (0, 0), iter([rows]), clock)
    processor.changes.get.return_value = [processor.changes.appendValue.call_args.args[0]]
    clock.getCurrentWatermarkInMs.return_value = 3600 * 1000
    (log,) = profile.runcall(processor.handleExpiredTimer, (0, 0), clock, None)
    found = sorted(zip(log["name"], log["ts"].astype("int64") // 10**6, log["delta"], log["count"]))
    assert found == [("ann", 0, 1, 1), ("ann", 1800, 1, 2), ("ann", 3600, -1, 1), ("bob", 60, 1, 1)]
    # Thousands of keys hold a few rows each, so what counts is the fixed cost of a key.
    assert pstats.Stats(profile).total_calls < 12_000


def test_corrections_of_a_published_changelog(spark, scratch_dir):
    source, later, out = (f"{scratch_dir}/{part}" for part in ("topic", "later", "out"))
    first = [(0, "ann"), (0.5, "ann"), (9, "bob")]
    send(spark, source, *first)
    run_trailing_counts(spark, source, out, final=True)
    published = read_changelog(spark, out)
    parts = [[(0.25, "ann"), (30, "cid")], [(1.25, "ann"), (9, "bob"), (0.25, "ann")], [(-0.5, "ann")]]
    for part in parts:
        send(spark, later, *part)
        for _ in range(2):  # the second run finds nothing new
            run_late_corrections(spark, published, later, out, max_files_per_trigger=1)
    corrections = read_corrections(spark, out)
    old, new = log_of(*first), log_of(*first, *sum(parts, []))
    assert in_order(corrections.where("action = 'remove'")) == sorted(set(old) - set(new))
    assert in_order(corrections.where("action = 'add'")) == sorted(set(new) - set(old))


def test_counts_by_the_clock_expire_without_input_and_after_a_stop(spark, scratch_dir):
    source, out = f"{scratch_dir}/topic", f"{scratch_dir}/out"
    send(spark, source, (0, "ann"), (500, "ann"), (3, "bob"))
    run_clock_counts(spark, source, out, window_seconds=20, until_expired=False, trigger_seconds=1)
    begun = spark.read.parquet(f"{out}/changelog")
    assert sorted((r.name, r.seq, r["count"]) for r in begun.collect()) == [("ann", 1, 1), ("ann", 2, 2), ("bob", 1, 1)]
    send(spark, source, (0, "ann"))
    run_clock_counts(spark, source, out, window_seconds=20, trigger_seconds=1)
    changes = sorted(spark.read.parquet(f"{out}/changelog").collect())
    ann = [r for r in changes if r.name == "ann"]
    assert [r.seq for r in ann] == list(range(1, 7)) and [r.delta for r in ann] == [1, 1, 1, -1, -1, -1]
    assert [r["count"] for r in ann] == [1, 2, 3, 2, 1, 0]
    assert [r.ts for r in ann] == sorted(r.ts for r in ann)
    assert all(b.ts - a.ts >= dt.timedelta(seconds=20) for a, b in zip(ann[:3], ann[3:]))
    assert [(r.seq, r["count"]) for r in changes if r.name == "bob"] == [(1, 1), (2, 0)]


def send_counts(spark, folder, *updates):
    """Append updates of (offset, seconds after the start, name, count) to the changelog."""
    rows = [(n.encode(), c.to_bytes(8, "big"), "counts", 0, o, START + dt.timedelta(seconds=s)) for o, s, n, c in updates]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def published(spark, out):
    changes = sorted(tuple(r) for r in spark.read.parquet(f"{out}/changes").select("tick", "name", "count").collect())
    return changes, sorted(tuple(r) for r in spark.read.parquet(f"{out}/json").select("tick", "value").collect())


def test_a_viewer_gets_the_histogram_once_and_then_every_change(spark, scratch_dir):
    source, out = f"{scratch_dir}/counts", f"{scratch_dir}/out"
    joined = (START + dt.timedelta(seconds=100)).replace(tzinfo=None)
    parts = [
        [(1, 0, "a", 3), (2, 10, "b", 2), (3, 20, "a", 4)],
        [(4, 99.9, "b", 0), (5, 100, "a", 5), (6, 100.5, "a", 6), (7, 160, "c", 1)],
        [(8, 50, "d", 7), (9, 161, "a", 7)],
        [(10, 300, "b", 8)],
        [(11, 120, "c", 9), (12, 110, "e", 5)],  # both late, and "c" is outdated
    ]
    for i, part in enumerate(parts):
        send_counts(spark, source, *part)
        run_viewer_session(spark, source, out, joined, final=i == len(parts) - 1)
    found = spark.read.parquet(f"{out}/messages").collect()
    sent = sorted((r.kind, int(r.tick.timestamp() - START.timestamp()), r.name, r["count"]) for r in found)
    assert sent == [
        ("change", 100, "a", 6), ("change", 160, "c", 1), ("change", 161, "a", 7), ("change", 240, "e", 5), ("change", 300, "b", 8),
        ("snapshot", 100, "a", 4), ("snapshot", 100, "b", 0), ("snapshot", 100, "d", 7),
    ]
    arrays = {(r.kind, int(r.tick.timestamp() - START.timestamp())): r.value for r in spark.read.parquet(f"{out}/json").collect()}
    assert arrays["snapshot", 100] == '[{"name":"a","count":4},{"name":"b","count":0},{"name":"d","count":7}]' and len(arrays) == 6

"""Trailing counts, histogram views and leaderboard diffs against brute force.

All names, counts and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from topicpulse.operators import  trailing

T0 = dt.datetime(2015, 2, 19, 0, 0, 0)


def brute_trailing_log(occurrences, window):
    events = []
    for name, ts in occurrences:
        events.append((name, ts, 1))
        events.append((name, ts + window, -1))
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    out, totals = [], {}
    for name, ts, delta in events:
        totals[name] = totals.get(name, 0) + delta
        out.append((name, ts, delta, totals[name]))
    return out


def test_trailing_log_matches_brute_force(spark):
    rng = random.Random(7)
    occ = [(rng.choice(["a", "b", "c"]), T0 + dt.timedelta(minutes=rng.randrange(0, 300))) for _ in range(300)]
    occ += [("a", T0), ("a", T0 + dt.timedelta(hours=1))]
    df = spark.createDataFrame([("k", n, t) for n, t in occ], "key string, name string, ts timestamp")
    log = trailing.trailing_count_log(df, 3600, bucket_seconds=1800)
    got = sorted((r["name"], r["ts"], r["delta"], r["count"]) for r in log.collect())
    want = sorted(brute_trailing_log(occ, dt.timedelta(hours=1)))
    assert got == want
    assert all(c >= 0 for *_, c in got)
    assert len(got) == 2 * len(occ)


def test_hourly_top_names(spark):
    occ = [("a", T0 + dt.timedelta(minutes=10)), ("a", T0 + dt.timedelta(minutes=60)), ("b", T0 + dt.timedelta(minutes=61))]
    df = spark.createDataFrame([("k", n, t) for n, t in occ], "key string, name string, ts timestamp")
    got = sorted((r["hour"], r["name"], r["count"], r["position"]) for r in trailing.hourly_top_names(df, 10).collect())
    assert got == [
        (T0 + dt.timedelta(hours=1), "a", 2, 1),
        (T0 + dt.timedelta(hours=2), "b", 1, 1),
    ]


def updates_frame(spark, rows):
    df = spark.createDataFrame(rows, "name string, count bigint, ts timestamp, partition int, seq bigint")
    return df.select("name", "count", "ts", F.struct("ts", "partition", "seq").alias("order"))


def brute_leaderboard(ticks, n):
    counts, previous, out = {}, {}, []
    for tick in sorted({t for t, _, _ in ticks}):
        for t, name, count in ticks:
            if t == tick:
                counts[name] = count
        ranked = sorted(((-c, k) for k, c in counts.items() if c > 0))[:n]
        current = {k: -c for c, k in ranked}
        for k, c in current.items():
            if previous.get(k) != c:
                out.append((tick, k, c))
        for k in previous.keys() - current.keys():
            out.append((tick, k, 0))
        previous = current
    return sorted(out)


def brute_stays(ticks, n):
    counts, staying, out = {}, {}, []
    for tick in sorted({t for t, *_ in ticks}):
        counts.update({name: count for t, name, count in ticks if t == tick})
        top = sorted((-count, name) for name, count in counts.items() if count)[:n]
        for name in set(staying) - {name for _, name in top}:
            entered, best, highest = staying.pop(name)
            out.append((name, entered, tick, best, highest))
        for place, (neg, name) in enumerate(top, 1):
            entered, best, highest = staying.get(name, (tick, place, -neg))
            staying[name] = (entered, min(best, place), max(highest, -neg))
    out += [(name, entered, None, best, highest) for name, (entered, best, highest) in staying.items()]
    return sorted(out, key=repr)

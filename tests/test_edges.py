"""Edge cases of the daily reports, saved texts and slot ranges."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from lines import lines_frame, record_line
from topicpulse.operators.audits import repeated_lines, replayed_messages
from topicpulse.operators.daily import approx_daily_distinct_topics, daily_distinct_topics, daily_mention_bag
from topicpulse.operators.sketches import daily_heavy_topics, daily_summaries, heavy_topics, period_summaries
from topicpulse.plans.saved import daily_report_parse_job, update_batch_parse_job
from topicpulse.plans.scans import typed_segment_scan_job
from topicpulse.schema import TOPIC_SCHEMA
from topicpulse.sources.reports import parse_daily_reports, parse_update_messages
from topicpulse.sources.segments import segment_range

DAY = dt.date(2015, 2, 19)


def test_days_whose_records_name_nothing(spark):
    records = spark.createDataFrame([(DAY, []), (DAY + dt.timedelta(1), ["a", "b"]), (DAY + dt.timedelta(1), ["a"])], "day date, topics array<string>")
    assert {r.day: r.topics for r in daily_mention_bag(records).collect()} == {DAY: [], DAY + dt.timedelta(1): ["a", "a", "b"]}
    assert {r[1:] for r in daily_distinct_topics(records).collect()} == {(1, 0, 0), (2, 3, 2)}
    assert {r.day: r.distinct_topics_estimate for r in approx_daily_distinct_topics(records).collect()}[DAY] == 0


def test_one_scan_for_distinct_topics(spark, scratch_dir):
    spark.createDataFrame([(DAY, ["a"])], "day date, topics array<string>").write.parquet(f"{scratch_dir}/records")
    plan = daily_distinct_topics(spark.read.parquet(f"{scratch_dir}/records"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_one_scan_for_repeats(spark, scratch_dir):
    lines_frame(spark, [("f", 0, b"x\ty"), ("f", 1, b" "), ("f", 2, b"x\ty"), ("f", 3, b" ")]).write.parquet(f"{scratch_dir}/lines")
    spark.createDataFrame([(None, b"v", "t", p, p, None) for p in (1, 2)] + [(b"", b"v", "t", 0, 0, None)], TOPIC_SCHEMA).write.parquet(f"{scratch_dir}/topic")
    repeats = repeated_lines(spark.read.parquet(f"{scratch_dir}/lines"))
    replays = replayed_messages(spark.read.parquet(f"{scratch_dir}/topic"))
    assert [tuple(r) for r in repeats.collect()] == [("f", "x", 2, 0)]
    assert [tuple(r) for r in replays.collect()] == [(None, None, 2, 1, [1, 2])]
    for found in (repeats, replays):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_unusable_rows_are_written_apart(spark, scratch_dir):
    rows = [("f", 0, record_line("a", "20150219000000", "x,1")), ("f", 1, b"short"), ("f", 2, record_line("b", "2015", "x,1"))]
    lines_frame(spark, rows).write.parquet(f"{scratch_dir}/gkg_lines.parquet")
    spark.createDataFrame([('{"data":"2015-02-19","result":[]}',), ("{",)], "line string").write.parquet(f"{scratch_dir}/daily_reports.parquet")
    spark.createDataFrame([(None, "[]"), (None, "[{")], "tick timestamp, payload string").write.parquet(f"{scratch_dir}/update_messages.parquet")
    jobs = {"lines": (typed_segment_scan_job, 3, 2), "reports": (daily_report_parse_job, 1, 1), "updates": (update_batch_parse_job, 0, 1)}
    for name, (job, usable, unusable) in jobs.items():
        apart = f"{scratch_dir}/{name}"
        assert (job(spark, scratch_dir, apart).count(), spark.read.parquet(apart).count()) == (usable, unusable), name


def test_days_of_any_shape_report_every_heavy_topic(spark):
    def day(number, *topics):
        return [(DAY + dt.timedelta(number), [str(t)]) for t in topics]

    flat, wide = day(0, *range(5_000)), day(1, *range(9_000))
    skewed = day(2, *(i % 24 if i % 2 == 0 else i for i in range(20_000)))
    few = [*day(3, "a", "a", "b", "c"), (DAY + dt.timedelta(4), [])]
    records = spark.createDataFrame(flat + wide + skewed + few, "day date, topics array<string>")
    found = {r.day.day - DAY.day: r["count"] for r in daily_heavy_topics(records).groupBy("day").count().collect()}
    assert found == {0: 5_000, 1: 9_000, 2: 12, 3: 3}


def test_periods_are_answered_from_daily_summaries(spark):
    rng, days = random.Random(4), (0, 1, 2, 6, 9)
    rows = [(DAY + dt.timedelta(d), [f"t{int(rng.paretovariate(0.7))}" for _ in range(3)]) for d in days for _ in range(20_000)]
    rows = [(d, sorted(set(t))) for d, t in rows] + [(DAY + dt.timedelta(30), [])]
    summaries = daily_summaries(spark.createDataFrame(rows, "day date, topics array<string>"))
    assert summaries.count() == 6
    found = {}
    for r in heavy_topics(period_summaries(summaries), "last_day").collect():
        found.setdefault((r.last_day - DAY).days, {})[r.topic] = r.count_estimate
    assert sorted(found) == list(days)
    for last in days:
        counts = Counter(t for d, topics in rows for t in topics if last - 7 < (d - DAY).days <= last)
        mentions, tenth = sum(counts.values()), counts.most_common(10)[-1][1]
        assert {t for t, c in counts.items() if c >= tenth} <= set(found[last])
        assert all(counts[t] >= tenth - 0.001 * mentions and abs(counts[t] - e) <= 0.001 * mentions for t, e in found[last].items())


def test_numbers_are_no_topics_or_names(spark):
    good = '{"data":"2015-02-19","result":[{"topic":"5","count":1}]}'
    lines = [good, good.replace('"5"', "5"), good.replace('"2015-02-19"', "20150219"), "{"]
    results, quarantine = parse_daily_reports(spark.createDataFrame([(v,) for v in lines], "line string"))
    assert [r.result[0].topic for r in results.collect()] == ["5"] and quarantine.count() == 3
    payloads = ['[{"name":"7","count":1}]', '{"name":"x","count":2}', '[{"name":7,"count":1}]', "[{"]
    rows, quarantine = parse_update_messages(spark.createDataFrame([(None, v) for v in payloads], "tick timestamp, payload string"))
    assert sorted(r.name for r in rows.collect()) == ["7", "x"] and quarantine.count() == 2


def test_a_range_may_have_no_end(spark):
    files = spark.createDataFrame([("20150219000000.gkg.csv",), ("20150301000000.gkg.csv",)], "file_name string")
    assert segment_range(files, first="2015-03-01 00:00", preset=None).count() == 1
    assert segment_range(files, preset="all").count() == 2

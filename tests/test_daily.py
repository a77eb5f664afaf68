"""Daily counts, ranks and top-k on small hand-built feeds.

All records and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from topicpulse.operators import daily
from topicpulse.operators.mentions import raw_record_topics, record_mentions, typed_record_topics
from topicpulse.plans.daily_top import daily_top_results, daily_top_topics
from topicpulse.sinks.reports import daily_json_lines, daily_text_lines, read_daily_json, write_lines

from lines import lines_frame, record_line

FILE = "20150218230000.gkg.csv"


def feed(spark, named):
    rows = [(FILE, i, record_line(f"20150218230000-{i}", date, names)) for i, (date, names) in enumerate(named)]
    return lines_frame(spark, rows)


def test_records_need_time_names_and_24_fields(spark):
    rows = [
        (FILE, 0, record_line("a-1", "20150218230000", "A,1")),
        (FILE, 1, record_line("a-2", "bad", "A,1")),
        (FILE, 2, record_line("a-3", "20150218230000", "")),
        (FILE, 3, record_line("a-4", "20150218230000", "A,1", fields=23)),
        (FILE, 4, record_line("a-5", "20150218230000", "A,1;B,2", fields=28)),
        (FILE, 5, b""),
        (FILE, 6, record_line("a-7", "20150218000000", "A,1")),
    ]
    got = sorted((r["line_no"], str(r["day"]), r["topic"]) for r in record_mentions(lines_frame(spark, rows)).collect())
    assert got == [(0, "2015-02-18", "A"), (4, "2015-02-18", "A"), (4, "2015-02-18", "B"), (6, "2015-02-18", "A")]


def test_ranks_share_and_leave_gaps(spark):
    counts = spark.createDataFrame(
        [(dt.date(2015, 2, 19), t, c) for t, c in [("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 1)]],
        "day date, topic string, count bigint",
    )
    got = {r["topic"]: r["rank"] for r in daily.rank_topics(counts).collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "d": 3, "e": 5}


def test_top_with_ties_keeps_ties_and_exact_cuts_by_name(spark):
    named = [("20150219010000", "A,1;B,2;C,3")] * 2 + [("20150219010000", "D,1")] * 2 + [("20150219010000", "E,1")]
    counts = daily.daily_topic_counts(typed_record_topics(feed(spark, named)))
    ties = sorted((r["topic"], r["count"], r["rank"]) for r in daily.top_topics_with_ties(counts, 2).collect())
    assert ties == [("A", 2, 1), ("B", 2, 1), ("C", 2, 1), ("D", 2, 1)]
    exact = sorted((r["topic"], r["position"]) for r in daily.top_topics_exact(counts, 2).collect())
    assert exact == [("A", 1), ("B", 2)]
    assert {t for t, _ in exact} <= {t for t, _, _ in ties}


def test_repeated_names_count_once_per_record_and_repeated_lines_again(spark):
    named = [("20150219010000", "A,1;A,2;a,3")] * 3
    got = sorted((r["topic"], r["count"]) for r in daily.daily_topic_counts(typed_record_topics(feed(spark, named))).collect())
    assert got == [("A", 3), ("a", 3)]


def test_empty_topic_is_counted_and_dropped_only_when_asked(spark):
    named = [("20150219010000", ";A,1"), ("20150219010000", ",,;B,1"), ("20150219010000", "A,1;")]
    counts = daily.daily_topic_counts(typed_record_topics(feed(spark, named)))
    assert sorted((r["topic"], r["count"]) for r in counts.collect()) == [("", 2), ("A", 2), ("B", 1)]
    kept = daily.top_topics_exact(counts, 10, drop_empty=True)
    assert sorted(r["topic"] for r in kept.collect()) == ["A", "B"]


def test_raw_reading_uses_digits_unvalidated(spark):
    rows = [
        (FILE, 0, record_line("a-1", "20150219xxxxxx", "A,1")),
        (FILE, 1, record_line("a-2", "2015021", "A,1")),
        (FILE, 2, record_line("a-3", "20150219230000", "A,1")),
    ]
    got = sorted((r["line_no"], r["day"]) for r in raw_record_topics(lines_frame(spark, rows)).collect())
    assert got == [(0, "2015-02-19"), (2, "2015-02-19")]


def test_json_and_text_reports(spark, scratch_dir):
    named = [("20150218120000", 'A "q",1;B\\x,2'), ("20150218130000", "A \"q\",1"), ("20150219010000", "C,1")]
    top = daily_top_topics(feed(spark, named), 10)
    results = daily_top_results(top)
    lines = sorted(r["value"] for r in daily_json_lines(results).collect())
    assert json.loads(lines[0]) == {"data": "2015-02-18", "result": [{"topic": 'A "q"', "count": 2}, {"topic": "B\\x", "count": 1}]}
    assert lines[1] == '{"data":"2015-02-19","result":[{"topic":"C","count":1}]}'
    text = sorted(r["report"] for r in daily_text_lines(results).collect())
    assert text[1] == "(2015-02-19,(C,1))"
    path = os.path.join(scratch_dir, "json")
    write_lines(daily_json_lines(results), path)
    back = sorted((str(r["day"]), [tuple(i) for i in r["result"]]) for r in read_daily_json(spark, path).collect())
    assert back == [("2015-02-18", [('A "q"', 2), ("B\\x", 1)]), ("2015-02-19", [("C", 1)])]


def test_flagship_plan_shape(spark, sf_small):
    from topicpulse.sources.segments import read_lines

    top = daily_top_topics(read_lines(spark, sf_small), 10)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan
    # Two shuffles by key (count by day and topic, rank by day); a small
    # sample may add one round-robin spread of its lines.
    assert plan.count("Exchange hashpartitioning") <= 2
    assert plan.count("Exchange") - plan.count("Exchange RoundRobinPartitioning") <= 2


def test_round_trip_reads_lines_and_arrays_alike(spark, sf_small, scratch_dir):
    from topicpulse.plans.daily_top import daily_results_round_trip_job, read_daily_results_arrays

    out = os.path.join(scratch_dir, "round_trip")
    lines = sorted((str(r["day"]), [tuple(i) for i in r["result"]]) for r in daily_results_round_trip_job(spark, sf_small, out_dir=out).collect())
    arrays = sorted((str(r["day"]), [tuple(i) for i in r["result"]]) for r in read_daily_results_arrays(spark, out).collect())
    assert lines and lines == arrays

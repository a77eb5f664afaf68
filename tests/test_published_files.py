"""Name network, incremental results, backlog order and JSON checks over small made-up input."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from lines import lines_frame, record_line
from topicpulse.operators.mentions import typed_record_topics
from topicpulse.operators.network import name_links, network_scores
from topicpulse.plans.day_index import read_day_index, top_topics_of_day, update_day_index
from topicpulse.plans.incremental import reissued_results, update_daily_results
from topicpulse.session import staged
from topicpulse.sources.reports import parse_update_messages
from topicpulse.sources.segments import read_segment_files
from topicpulse.streaming.ingest import ingested_rows, run_rate_limited_ingest, run_segment_file_ingest


def lines_of(spark, *records):
    """Lines of (slot digits, names), one file per slot."""
    return lines_frame(spark, [(f"{slot}.gkg.csv", i, record_line("id", slot, names)) for i, (slot, names) in enumerate(records)])


def test_network_scores_match_a_direct_solution(spark):
    records = ["a,1;b,2;c,3", "a,1;b,2", "a,1;b,2", ";;a,1;d,4", "x,1;y,2", "alone,1", ";"]
    links = staged(spark, name_links(typed_record_topics(lines_of(spark, *[("20150219120000", r) for r in records]))), "links")
    got = {r["name"]: (r.partners, r.score) for r in network_scores(spark, links).collect()}
    names = sorted(got)
    assert names == ["a", "b", "c", "d", "x", "y"]
    weight = np.zeros((6, 6))
    for one, other, n in [("a", "b", 3), ("a", "c", 1), ("b", "c", 1), ("a", "d", 1), ("x", "y", 1)]:
        i, j = names.index(one), names.index(other)
        weight[i, j] = weight[j, i] = n
    want = np.linalg.solve(np.eye(6) - 0.85 * weight / weight.sum(axis=0), np.full(6, 0.15 / 6))
    assert [got[n][0] for n in names] == list((weight > 0).sum(axis=0))
    assert [got[n][1] for n in names] == pytest.approx(list(want), rel=0.001)
    assert network_scores(spark, links.limit(0)).collect() == []


def test_each_run_adds_its_files_and_reissues_changed_days(spark, scratch_dir):
    lines = lines_of(spark, ("20150219120000", "a,1"), ("20150219121500", "a,1;b,2"), ("20150220000000", "c,1"))
    day = dt.datetime(2015, 2, 20, tzinfo=dt.UTC)
    index = spark.createDataFrame(
        [(0, "x/20150219120000.gkg.csv", day), (1, "x/20150220000000.gkg.csv", day), (2, "x/20150219121500.gkg.csv", day + dt.timedelta(days=1)),
         (3, "y/20150219120000.gkg.csv", day + dt.timedelta(days=1))],
        "position bigint, path string, published_at timestamp",
    )
    for run in (20, 21, 20, 21):
        update_daily_results(spark, lines, index, scratch_dir, dt.date(2015, 2, run))
    rows = sorted((r.run_date.day, r.day.day, r.topic, r["count"], r["rank"]) for r in reissued_results(spark, scratch_dir).collect())
    assert rows == [(20, 19, "a", 1, 1), (20, 20, "c", 1, 1), (21, 19, "a", 2, 1), (21, 19, "b", 1, 2)]


def test_a_backlog_is_read_by_slot_and_goes_on_after_a_stop(spark, scratch_dir):
    slots = [f"201502191{h}0000" for h in (4, 0, 3, 1, 2)]
    lines = lines_of(spark, *[(slot, "a,1") for slot in slots])
    files = lines.select("file_name")
    run_rate_limited_ingest(spark, lines, files.where("file_name < '20150219135'"), scratch_dir, max_files_per_trigger=2)
    run_rate_limited_ingest(spark, lines, files, scratch_dir, max_files_per_trigger=2)
    rows = ingested_rows(spark, scratch_dir).collect()
    batches = [sorted(r.file_name[8:10] for r in rows if r.batch_id == b) for b in sorted({r.batch_id for r in rows})]
    assert batches == [["10", "11"], ["12", "13"], ["14"]]


def test_segment_files_are_read_as_they_land(spark, scratch_dir):
    folder, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    os.makedirs(folder)
    portions = [["20150219120000", "20150219121500"], ["20150219130000"], ["20150219114500"]]  # the last comes late
    for portion in portions:
        for slot in portion:
            # Made-up lines, one with bytes that are no UTF-8.
            lines = [record_line(f"{slot}-{i}", slot, "a,1") for i in range(5)] + [b"", b"\xff\xfe half"]
            with open(f"{folder}/{slot}.gkg.csv", "wb") as f:
                f.write(b"\n".join(lines) + b"\n")
        run_segment_file_ingest(spark, folder, out, max_files_per_trigger=1)

    def in_order(rows):
        return [(r.file_name, bytes(r.line)) for r in sorted(rows.collect(), key=lambda r: (r.file_name, r.line_no))]

    assert in_order(ingested_rows(spark, out)) == in_order(read_segment_files(spark, folder))
    assert ingested_rows(spark, out).count() == 4 * 7


def test_the_day_index_grows_and_finds_late_records(spark, scratch_dir):
    lines = lines_frame(spark, [
        ("20150224000000.gkg.csv", 0, record_line("a", "20150224000000", "x,1")),
        ("20150224000000.gkg.csv", 1, record_line("b", "20150223234500", "x,1;y,1")),
        ("20150225060000.gkg.csv", 0, record_line("c", "20150224050000", "x,1")),
        ("20150226000000.gkg.csv", 0, b"no record"),
        ("20150227000000.gkg.csv", 0, record_line("d", "20150224050000", "z,1")),
    ])
    files = lines.select("file_name").distinct().orderBy("file_name")
    index = f"{scratch_dir}/index"
    update_day_index(spark, lines, files.limit(3), index)
    held = {(r.day.day, r.file_name[6:8], r.records) for r in read_day_index(spark, index).collect()}
    assert held == {(23, "24", 1), (24, "24", 1), (24, "25", 1)}
    # Files that were read are not read again: their lines may be gone.
    update_day_index(spark, lines.where("file_name > '20150227'"), files, index)
    update_day_index(spark, lines.limit(0), files, index)
    top = top_topics_of_day(lines, read_day_index(spark, index), dt.date(2015, 2, 24))
    assert sorted((r.topic, r["count"]) for r in top.collect()) == [("x", 2), ("z", 1)]


def test_text_after_a_json_value_is_refused(spark):
    good, tails = '{"name":"a","count":1}', ["", " \n", " x", "]", "}", ',"b":2', ', {"name":"b","count":1}', "] x", "} x"]
    messages = spark.createDataFrame([(None, good + tail) for tail in tails], "tick timestamp, payload string")
    rows, refused = parse_update_messages(messages)
    assert rows.count() == 2
    assert sorted(r.payload for r in refused.collect()) == sorted(good + tail for tail in tails[2:])

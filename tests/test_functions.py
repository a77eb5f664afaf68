"""Golden cases for the column functions: names, times, ids, decoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from topicpulse.functions import (
    entry_names,
    next_slot,
    raw_day,
    record_id_parts,
    slot_file_name,
    slot_start,
    stream_names,
    utf8_dropping,
    utf8_replacing,
    parse_feed_time,
)


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def evaluate(spark, values, expr, type_name="string"):
    return [r[0] for r in one_column(spark, values, type_name).select(expr(F.col("v"))).collect()]


def test_entry_names_follow_split_and_comma_rules(spark):
    got = evaluate(
        spark,
        [
            "A,1;B,2;A,3",
            "A,1;;B,2;",
            ";A,1",
            ",,,;A,1",
            ",5",
            "Smith, John,4;Smith, John,9",
            "USA,1;Usa,2; USA,3",
            ";;;",
            "",
        ],
        entry_names,
    )
    assert got == [
        ["A", "B"],
        ["A", "", "B"],
        ["", "A"],
        ["", "A"],
        [""],
        ["Smith"],
        ["USA", "Usa", " USA"],
        [],
        [],
    ]


def test_stream_names_dedupe_before_lowercasing(spark):
    got = evaluate(spark, ["USA,1;Usa,2", "A,1;,2", ",5", "Élan,1;ÉLAN,2"], stream_names)
    # Distinct is case-sensitive, so USA and Usa both survive as usa; a final
    # empty name is dropped, and a record left empty yields one empty name.
    assert got == [["usa", "usa"], ["a"], [""], ["élan", "élan"]]


def test_record_id_parts_examples(spark):
    got = evaluate(
        spark,
        ["20150218230000-12", "1-2-", "20150218230000-T12", "1-2-3", "+7-+8", "99999999999999999999-1", "x"],
        lambda c: record_id_parts(c),
    )
    assert [(r["stamp"], r["seq"]) for r in got] == [
        (20150218230000, 12),
        (1, 2),
        (0, 0),
        (0, 0),
        (7, 8),
        (0, 0),
        (0, 0),
    ]


def test_feed_time_is_24_hour_utc(spark):
    got = evaluate(spark, ["20150218230000", "20150219000000", "20150219120000", "bad", "20150219xxxxxx", "2015021"], parse_feed_time)
    assert got[:3] == [dt.datetime(2015, 2, 18, 23), dt.datetime(2015, 2, 19, 0), dt.datetime(2015, 2, 19, 12)]
    assert got[3:] == [None, None, None]


def test_raw_day_is_unvalidated_text(spark):
    got = evaluate(spark, ["20150219xxxxxx", "2015021", "abcdefgh"], raw_day)
    assert got == ["2015-02-19", None, "abcd-ef-gh"]


def test_slot_arithmetic(spark):
    stamps = [dt.datetime(2015, 2, 18, 23, 0, 0), dt.datetime(2015, 2, 18, 23, 14, 59), dt.datetime(2015, 2, 18, 23, 45)]
    df = spark.createDataFrame([(s,) for s in stamps], "v timestamp")
    rows = df.select(slot_start(F.col("v")).alias("s"), next_slot(F.col("v")).alias("n")).select(
        "s", "n", slot_file_name(F.col("s")).alias("f")
    ).collect()
    assert [r["n"] for r in rows] == [dt.datetime(2015, 2, 18, 23, 15), dt.datetime(2015, 2, 18, 23, 15), dt.datetime(2015, 2, 19, 0, 0)]
    assert [r["f"] for r in rows] == ["20150218230000.gkg.csv", "20150218230000.gkg.csv", "20150218234500.gkg.csv"]


def test_decoders_match_python(spark):
    samples = [
        b"plain ascii",
        b"ab\xffc",
        "café".encode(),
        b"\xe2\x82",
        b"x\xed\xa0\x80y",
        b"\xf0\x9f\x98",
        "genuine � kept".encode(),
        b"\xc0\xaf mixed \xef\xbf\xbd",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    rows = df.select(utf8_replacing(F.col("v")).alias("r"), utf8_dropping(F.col("v")).alias("d")).collect()
    for raw, row in zip(samples, rows):
        assert row["r"] == raw.decode("utf-8", "replace")
        assert row["d"] == raw.decode("utf-8", "ignore")

"""The clean record table over files published bit by bit. All records are made up."""

from __future__ import annotations

import datetime as dt

from lines import lines_frame
from reference import duckdb_over, duckdb_rows, spark_rows

from topicpulse.plans.record_table import LATEST_RECORD_TABLE_SQL, latest_record_table_job
from topicpulse.streaming.ingest import INDEX_SCHEMA
from topicpulse.streaming.record_table import read_record_table, run_record_table

T0 = dt.datetime(2015, 2, 19, tzinfo=dt.UTC)


def _line(record_id: str, time: str, source: str = "", themes: str = "", names: str = "", fields: int = 27) -> bytes:
    parts = [""] * 27
    parts[0], parts[1], parts[3], parts[7], parts[23] = record_id, time, source, themes, names
    return "\t".join(parts[:fields]).encode()


def test_job_matches_reference_sql(spark, sf_small):
    got = spark_rows(latest_record_table_job(spark, sf_small))
    assert got and got == duckdb_rows(duckdb_over(sf_small), LATEST_RECORD_TABLE_SQL)


def test_newer_versions_replace_older_ones_whatever_the_order(spark, scratch_dir):
    lines = lines_frame(
        spark,
        [
            ("b", 0, _line("r1", "20150219000000", "old.com", "TAX;;NEWS;TAX", "Ann,1;,4;Bob,9;Ann,12;")),
            ("b", 1, _line("r2", "20150219000000", "only.com")),
            ("b", 2, _line("r3", "20150220000000", "first line")),
            ("b", 3, _line("r3", "20150220000000", "last line")),
            ("b", 4, _line("r4", "2015022", "no time")),
            ("b", 5, _line("", "20150219000000", "no id")),
            ("b", 6, _line("r5", "20150219000000", "short", fields=23)),
            ("c", 0, _line("r1", "20150221000000", "new.com")),  # a newer version, of another day
            ("a", 0, _line("r1", "20150219000000", "late.com")),  # an old slot that is listed last, but came out first
            ("a", 1, _line("r6", "20150221000000", "late.com")),
            ("d", 0, _line("r7", "20150221000000", "never listed")),
        ],
    )
    index, out = f"{scratch_dir}/index", f"{scratch_dir}/table"

    def publish(*files):
        rows = [(i, f"archive/{name}", T0 + dt.timedelta(hours=hour)) for i, (name, hour) in enumerate(files)]
        spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(index)
        run_record_table(spark, index, lines, out)
        return {r.record_id: (r.source, r.event_time.day) for r in read_record_table(spark, out).collect()}

    table = publish(("b", 1), ("b", 9))
    assert table == {"r1": ("old.com", 19), "r2": ("only.com", 19), "r3": ("last line", 20)}
    first = read_record_table(spark, out).where("record_id = 'r1'").first()
    assert (first.themes, first.names, first.url) == (["TAX", "NEWS"], ["Ann", "Bob"], None)
    table = publish(("c", 2))
    assert table == {"r1": ("new.com", 21), "r2": ("only.com", 19), "r3": ("last line", 20)}
    table = publish(("a", 0), ("c", 99))  # c is listed again, which changes nothing
    assert table == {"r1": ("new.com", 21), "r2": ("only.com", 19), "r3": ("last line", 20), "r6": ("late.com", 21)}
    assert publish() == table
    run_record_table(spark, index, lines, out)
    assert spark_rows(read_record_table(spark, out)) == spark_rows(read_record_table(spark, out).distinct())
    assert read_record_table(spark, out).count() == 4


def test_a_day_left_without_records_is_empty(spark, scratch_dir):
    lines = lines_frame(spark, [("a", 0, _line("r", "20150219000000")), ("b", 0, _line("r", "20150220000000"))])
    for batch, name in enumerate("ab"):
        rows = [(batch, name, T0 + dt.timedelta(hours=batch))]
        spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/index")
        run_record_table(spark, f"{scratch_dir}/index", lines, f"{scratch_dir}/table")
    assert [r.event_time.day for r in read_record_table(spark, f"{scratch_dir}/table").collect()] == [20]

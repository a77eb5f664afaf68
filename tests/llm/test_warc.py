"""WARC round trip: what is read back equals what was written."""

from __future__ import annotations

from base64 import b32encode
from hashlib import sha1

from pyspark.sql import functions as F

from topicpulse.llm.warc import _ranges, read_records, write_archives


def test_round_trip_and_revisits(spark):
    pages = [(5, "http://a/\r\nx: y", "same"), (3, "http://b/ü", "same"), (3, "http://b/ü", "same"), (9, None, None), (8, "u", ""), (None, "u", "same"), (None, "v", "alone\r\n\r\n"), (7, "u", "é" * 300_000)]
    index = write_archives(spark.createDataFrame([(*p, 1) for p in pages], "page_id bigint, url string, html string, length int"))
    assert index.count() == len(pages)
    found = read_records(index).collect()
    payloads = sorted((r.payload.decode() for r in found if r.payload is not None), key=len)
    assert payloads == sorted(["same", "same", "", "alone\r\n\r\n", "é" * 300_000], key=len)
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = min((p for p, _, h in pages if (h or "") == (html or "") and p is not None), default=None)
        refers_to = None if first == page_id else first
        expected.append((page_id or -1, len(data), b32encode(sha1(data).digest()).decode(), "response" if refers_to is None else "revisit", refers_to or -1))
    assert sorted((r.page_id or -1, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or -1) for r in found) == sorted(expected)
    some = read_records(index.filter(F.col("page_id").isin(7, 9))).collect()
    assert sorted(r.payload_bytes for r in some) == [0, 600_000]


def test_no_pages(spark):
    index = write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"))
    assert read_records(index).count() == 0


def test_neighbours_are_read_at_once():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 10_000_000, 5), ("b", 0, 3)]
    assert [(f, s, len(p)) for f, s, p in _ranges(rows)] == [("a", 0, 2), ("a", 10_000_000, 1), ("b", 0, 1)]

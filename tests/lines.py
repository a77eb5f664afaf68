"""Builders for small segment-line tables used across tests.

All records, names and files built here are made up for the tests.
"""

from __future__ import annotations


def record_line(record_id: str, date: str, names: str | None, fields: int = 27) -> bytes:
    """A tab-separated line with ``fields`` fields: id, time and names set."""
    parts = [""] * fields
    parts[0] = record_id
    if fields > 1:
        parts[1] = date
    if names is not None and fields > 23:
        parts[23] = names
    return "\t".join(parts).encode()


def lines_frame(spark, rows):
    """``(file_name, line_no, line)`` from ``(file_name, line_no, bytes)`` tuples."""
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")

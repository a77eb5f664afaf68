"""WARC archives with an index of byte ranges.

Pages are written as gzipped WARC records, each record a member of its own,
one archive per task. The writing task returns an index row per record: file,
offset, length, URL and payload digest. The index is stored first; readers
select records in it, sort them by place and fetch neighbours with one read.

Where several pages have the same payload, the one with the smallest id is
stored whole (``response``) and the others refer to it (``revisit``).

Archives and index lie in a folder that all executors reach. A task that is
run again writes a file of its own, and only files of finished tasks are in the
index.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import small_or_shuffled
from topicpulse.session import run_dir, staged

#: Most bytes fetched at once, and unselected bytes read along to save a read.
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10
#: Archive bytes that one task reads.
TASK_BYTES = 64 << 20
#: Rows handed back to Spark at once.
ROWS = 256

INDEX = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("record_type", pa.string()),
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
])
INDEX_SQL = "page_id bigint, url string, digest string, record_type string, file string, offset bigint, length bigint"
RECORDS = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])
RECORDS_SQL = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _id(name: str | None) -> int | None:
    value = (name or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(value) if value else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": _name(refers_to)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """(WARC headers, bytes of the full payload, the payload or None for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(_headers(http)["Content-Length"])
    if headers["WARC-Type"] == "revisit":
        return headers, size, None
    if len(payload) != size or f"sha1:{digest_of(payload)}" != headers["WARC-Payload-Digest"]:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return headers, size, payload


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded rows and bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if len(held) >= ROWS or size >= READ_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(list(v), f.type) for v, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(list(v), f.type) for v, f in zip(zip(*held), schema)], schema=schema)


def _with_response(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id, url, html and refers_to: the smallest id with the same payload, or null for that page itself.

    Only digests and ids are grouped. Repeated rows of the smallest id are
    all responses, and so are pages without an id when no page with one has
    the same payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest: Column = F.unhex(F.sha1(payload))
    sizes = pages.select("page_id", digest.alias("same"), F.length(payload).alias("bytes"))
    repeated = sizes.filter(F.col("bytes") >= least_bytes).groupBy("same").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = staged(pages.sparkSession, repeated.filter("n > 1 and first is not null").select("same", "first"), "payloads")
    joined = pages.select("page_id", "url", "html", digest.alias("same")).join(small_or_shuffled(repeated), "same", "left")
    return joined.select("page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the stored index.

    The payload is the html in UTF-8, empty for null. Payloads under
    ``least_bytes`` are always stored whole. ``folder`` defaults to a new one
    under the session's shared folder.
    """
    spark = pages.sparkSession
    folder = folder or run_dir(spark, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"

        def rows(out) -> Iterator[tuple]:
            at = 0
            for batch in (b for part in ([first], batches) for b in part):
                for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4))):
                    page_id, url, refers_to = page_id.as_py(), url.as_py(), refers_to.as_py()
                    payload = (html.as_py() or "").encode()
                    digest = digest_of(payload)
                    member = gzip.compress(record(page_id, url, payload, digest, refers_to, date), 4, mtime=0)
                    out.write(member)
                    yield page_id, url, digest, "response" if refers_to is None else "revisit", f"{folder}/{name}", at, len(member)
                    at += len(member)

        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            yield from _batches(rows(out), INDEX)

    return staged(spark, _with_response(pages, least_bytes).mapInArrow(write, INDEX_SQL), "warc-index")


def _ranges(rows: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Neighbouring records, given in order, as (file, start, their places) to read at once."""
    file, end, places = None, 0, []
    for name, offset, length in rows:
        if places and (name != file or offset - end > GAP_BYTES or offset + length - places[0][0] > READ_BYTES):
            yield file, places[0][0], places
            places = []
        file, end = name, offset + length
        places.append((offset, length))
    if places:
        yield file, places[0][0], places


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` selects: page_id, payload_bytes, payload_digest, record_type, refers_to, payload.

    Size and digest are those of the full payload; ``payload`` is null for
    revisits. Records are dealt out by stretches of their files, so that a task
    reads neighbours and a large archive is read by many.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3))))

        def rows() -> Iterator[tuple]:
            for file, start, places in _ranges(selected):
                store, path = fs.FileSystem.from_uri(file) if "://" in file or file.startswith("file:") else (fs.LocalFileSystem(), file)
                with store.open_input_file(path) as archive:
                    data = archive.read_at(max(o + n for o, n in places) - start, start)
                for offset, length in places:
                    headers, size, payload = parse_record(gzip.decompress(data[offset - start : offset - start + length]))
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    yield _id(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], _id(headers.get("WARC-Refers-To")), payload

        yield from _batches(rows(), RECORDS)

    places = index.select("file", "offset", "length")
    stretch = F.floor(F.col("offset") / READ_BYTES)
    # By the bytes to read: the index rows themselves are so small that Spark would put them into one task.
    total = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(places.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    return places.repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS_SQL)

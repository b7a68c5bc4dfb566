"""Write pages as WARC archives and read records back by their index.

Every archive is written together with index rows that name each record's file,
offset, length, URL and payload digest.  Reading starts from index rows: those of
one stretch of an archive are sorted by offset, records that lie close together are
fetched in one ranged read, and each is unpacked on its own.

Archives go through Arrow's file systems, so a folder may be a local path or a URI
of a shared store (`hdfs://`, `s3://`, `gs://`, `file://`).
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import stage

#: Payloads shorter than this are always stored in full.
LEAST_SHARED = 100
#: Bytes of an archive that one read task covers, bytes fetched at once, and gap read over rather than skipped.
STRETCH, RANGE, GAP = 64 << 20, 4 << 20, 64 << 10

INDEX = (
    "archive string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
)
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def find_revisits(pages: DataFrame) -> DataFrame:
    """`page_id`, `payload_digest`, `refers_to` of the pages whose payload an earlier page has.

    Takes `page_id`, `payload_digest` and `payload_bytes`.  A page is told by both its id and its
    digest, since rows that share an id may differ in their payloads.
    """
    shared = pages.where(F.col("payload_bytes") >= LEAST_SHARED).select("page_id", "payload_digest")
    first = shared.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return (
        shared.join(first.where("n > 1").drop("n"), "payload_digest")
        .where("page_id != refers_to")
        .select("page_id", "payload_digest", "refers_to")
        .dropDuplicates(["page_id", "payload_digest"])
    )


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member that holds a `response`, or a `revisit` with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        header.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if refers_to is not None:
        header.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        header.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


_URL_SAFE = "%/:?#[]@!$&'()*+,;=~"
_FIELD = re.compile(rb"^([A-Za-z-]+): (.*?)\r$", re.M)


def _parse(member: bytes) -> tuple:
    """The `RECORD` columns of one stored record but its page and URL."""
    raw = gzip.decompress(member)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(_FIELD.findall(head + b"\r"))
    http, _, body = rest[: int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(_FIELD.findall(http + b"\r"))[b"Content-Length"])
    revisit = fields[b"WARC-Type"] == b"revisit"
    refers_to = int(fields[b"WARC-Refers-To"][10:-1]) if revisit else None
    digest = fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
    return fields[b"WARC-Type"].decode(), size, digest, refers_to, None if revisit else body


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) below `folder`, one archive per partition; return the index.

    A null html is an empty payload.  Of pages with equal payloads of at least 100
    bytes, the one with the smallest `page_id` is stored and the others refer to it.
    `page_id` must not be null; rows that repeat one are stored each.  The index is
    written before it is returned, and names only the archives of finished tasks: a
    task that is run again writes a new file.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    revisits = find_revisits(rows.select("page_id", "payload_digest", F.octet_length("payload").alias("payload_bytes")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        out, name, at = None, f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(name, compression=None)
            entries = []
            for page_id, url, content, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                member = _record(page_id, url, content, digest, refers_to)
                out.write(member)
                entries.append((name, at, len(member), page_id, url, digest, "response" if refers_to is None else "revisit"))
                at += len(member)
            if entries:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], names=[f.split()[0] for f in INDEX.split(", ")])
        if out is not None:
            out.close()

    written = rows.join(revisits, ["page_id", "payload_digest"], "left").select("page_id", "url", "payload", "payload_digest", "refers_to")
    return stage(spark, written.mapInArrow(write, INDEX), "warc_index")


def ranges(entries: Iterable[tuple[str, int, int]]) -> Iterator[list[int]]:
    """Numbers of the consecutive `entries` (archive, offset, length) to fetch together, in order."""
    group: list[int] = []
    archive, start, end = None, 0, 0
    for n, (name, offset, length) in enumerate(entries):
        if group and (name != archive or offset - end > GAP or offset + length - start > RANGE):
            yield group
            group = []
        if not group:
            archive, start = name, offset
        group.append(n)
        end = offset + length
    if group:
        yield group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that `index` rows name, from the archives below `folder`.

    `payload` is null for a revisit; its size and digest are those of the payload it
    refers to.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            archives, offsets, lengths, ids, urls = (c.to_pylist() for c in batch.columns)
            for group in ranges(zip(archives, offsets, lengths)):
                first, last = group[0], group[-1]
                with store.open_input_file(archives[first]) as file:
                    data = file.read_at(offsets[last] + lengths[last] - offsets[first], offsets[first])
                found = []
                for n in group:
                    at = offsets[n] - offsets[first]
                    found.append((ids[n], urls[n], *_parse(data[at : at + lengths[n]])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), _RECORD_TYPES)], names=[f.split()[0] for f in RECORD.split(", ")]
                )

    stretch = F.floor(F.col("offset") / STRETCH)
    return (
        index.repartition("archive", stretch)
        .sortWithinPartitions("archive", "offset")
        .select("archive", "offset", "length", "page_id", "url")
        .mapInArrow(read, RECORD)
    )


_RECORD_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

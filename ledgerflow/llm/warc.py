"""Web archives: records with an index, and reading selected records back by byte ranges.

Each task writes archives of its own, one compressed member for each record, and
returns an index row for each: file, offset, length, URL and digest. Only
records in the index count, so files of a repeated task attempt do no harm. A
reader sorts the wanted index rows by file and offset, joins neighbouring ranges
into one read each, and parses the members.

Files are opened through Arrow's file systems, so archives may lie on local,
HDFS or object storage, whatever the folder's URI says.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

ARCHIVE_BYTES = 2**28
#: Ranges this close are read together, up to so many bytes at once.
GAP_BYTES, READ_BYTES = 2**16, 2**23
#: Bytes of records that one task reads.
TASK_BYTES = 2**24

INDEX = "page_id long, url string, record_type string, digest string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary"
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the page whose record holds an equal payload.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the largest
    id holds it; its own ``refers_to`` is null, and so is that of all others. Pages
    without an id refer to it as well.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("content"))
    large = pages.filter(F.octet_length("html") >= min_bytes)
    groups = large.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    groups = stored(groups.filter("n > 1").select("content", "refers_to"), "warc-groups")
    other = ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    return pages.join(groups, "content", "left").select(
        "page_id", "url", "html", F.when(other, F.col("refers_to")).alias("refers_to")
    )


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> tuple[bytes, str]:
    payload = html.encode()
    digest = payload_digest(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", digest


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a record for each row (page_id, url, html, refers_to) under ``folder``; returns the index.

    ``date`` is the time of capture, as in 2024-05-01T12:00:00Z. The index is
    stored, so that archives are written once.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                record, digest = _record(**page, date=date)
                member = gzip.compress(record, compresslevel=5, mtime=0)
                out.write(member)
                kind = "response" if page["refers_to"] is None else "revisit"
                rows.append((page["page_id"], page["url"], kind, digest, name, offset, len(member)))
                offset += len(member)
            if rows:
                yield _batch(rows, (pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()), INDEX)
        if out:
            out.close()

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX), "warc-index")


def _batch(rows: list[tuple], kinds: tuple[pa.DataType, ...], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(",")]
    return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def _parse(member: bytes) -> tuple:
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(field: str) -> int | None:
        number = fields.get(field, "").strip("<>").removeprefix(_ID)
        return int(number) if number else None

    return (
        page("WARC-Record-ID"),
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        page("WARC-Refers-To"),
        digest,
        size,
        None if revisit else payload,
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects: page_id, url, record_type, refers_to, digest, payload_bytes, payload.

    A revisit has no payload of its own, but its length and digest.
    """
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, int, int]]]:
        """Neighbouring records of a file that one read covers."""
        together: list[tuple[str, int, int]] = []
        for batch in batches:
            for file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if together:
                    name, last, size = together[-1]
                    far = offset - last - size > GAP_BYTES or offset + length - together[0][1] > READ_BYTES
                    if name != file or far:
                        yield together
                        together = []
                together.append((file, offset, length))
        if together:
            yield together

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        name, source = None, None
        for together in ranges(batches):
            if together[0][0] != name:
                if source:
                    source.close()
                name = together[0][0]
                source = system.open_input_file(f"{root}/{name}")
            start = together[0][1]
            data = source.read_at(together[-1][1] + together[-1][2] - start, start)
            rows = [_parse(data[offset - start : offset - start + length]) for _, offset, length in together]
            yield _batch(rows, kinds, RECORD)
        if source:
            source.close()

    # The index is small whatever it points to, so the number of tasks follows the bytes to read.
    wanted = index.select("file", "offset", "length")
    size = wanted.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    wanted = wanted.repartitionByRange(-(-size // TASK_BYTES) or 1, "file", "offset")
    return wanted.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)

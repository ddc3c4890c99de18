"""Web archives: writing pages as WARC records and reading archives back in parallel.

Every record is a gzip member of its own. A reading task takes a range of bytes,
looks for the gzip magic, accepts a place if a WARC header can be decoded there,
and reads all records that start inside its range, the last one beyond the end.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import stored
from feedmart.session import fresh_path, ship_package

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
#: Tasks that read archives share out the ranges beyond this number.
MOST_TASKS = 50_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which holds headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = "".join("%%%02X" % ord(c) if c < "!" else c for c in url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: for a repeated payload the largest page_id that has it, null on that page itself.

    Payloads under ``least_bytes`` are never repeats.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    firsts = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("keeper")))
    return (pages.join(firsts, "digest", "left").select("page_id", "url", "payload", F.when(
        ~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("refers_to")))


def write_archive(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write ``page_id, url, payload, refers_to`` rows as ``*.warc.gz`` files; gives their ``path`` and ``size``.

    Each try of a task writes a file of its own, and only finished tries are
    listed, so repeated tasks leave no record twice.
    """
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in zip(*(x.to_pylist() for x in batch.columns)):
                if out is None:
                    store, inner = fs.FileSystem.from_uri(path)
                    store.create_dir(inner.rpartition("/")[0])
                    out = store.open_output_stream(inner, compression=None)
                out.write(record(*row, date))
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    ship_package(pages.sparkSession)
    return stored(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string, size bigint"), "archive-files")


def records_from(source, start: int, end: int) -> Iterator[bytes]:
    """The whole content of every record that starts in ``start`` to ``end`` of an open file."""
    source.seek(start)
    at, held = start, b""
    while at < end:
        if len(held) < CHUNK:
            held += source.read(CHUNK)
        skip = held.find(MAGIC)
        if skip < 0:
            if len(held) <= 2:
                return
            at, held = at + len(held) - 2, held[-2:]
            if not (more := source.read(CHUNK)):
                return
            held += more
            continue
        at, held = at + skip, held[skip:]
        if at >= end:
            return
        reader = zlib.decompressobj(31)
        try:
            parts = [reader.decompress(held)]
            used = len(held)
            # The first bytes may be cut off so early that they decode to nothing yet.
            while len(parts[0]) < 5 and not reader.eof and (more := source.read(CHUNK)):
                parts[0] += reader.decompress(more)
                used += len(more)
            good = parts[0].startswith(b"WARC/")
            while good and not reader.eof and (more := source.read(CHUNK)):
                parts.append(reader.decompress(more))
                used += len(more)
            good = good and reader.eof
        except zlib.error:
            good = False
        if good:
            yield b"".join(parts)
            at, held = at + used - len(reader.unused_data), reader.unused_data
        else:
            at += 1
            source.seek(at)
            held = b""


def parse_record(content: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, length of the full payload and the stored payload of a record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b"Content-Length: ")[2]), payload


def read_archive(files: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """Records of the archives listed by ``path`` and ``size``, each range of bytes read by itself.

    A response whose payload does not match its digest fails the job.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    kinds = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
             "refers_to bigint, payload binary")

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, inner = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(inner) as source:
                    for content in records_from(source, start, start + range_bytes):
                        fields, size, payload = parse_record(content)
                        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                        if kind == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"a record in {path} does not match its digest")
                        rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest,
                                     kind, number(fields.get("WARC-Refers-To")), payload if kind == "response" else None))
                        held += len(payload)
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    ship_package(files.sparkSession)
    # With a stated number of partitions Spark doesn't merge these short rows, each of which stands for much reading.
    return ranges.repartition(min(max(1, ranges.count()), MOST_TASKS)).mapInArrow(read, kinds)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives below the shared folder and read them back.

    A null html is an empty payload. Pages with equal payloads are revisits of
    the one with the largest page_id; repeated rows of that page are all responses.
    """
    folder = fresh_path(pages.sparkSession, "archive")
    folder = folder if ":" in folder else f"file://{folder}"
    return read_archive(write_archive(with_first_copies(pages), folder))

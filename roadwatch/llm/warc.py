"""WARC archives of crawled pages, with random access to every record.

``write_archives`` stores each page as one WARC record.  Like many crawlers it
compresses a file as a single gzip stream, which can only be read from its start.
``normalise_archives`` inflates every such stream once and writes each record as a
gzip member of its own, together with an index of (file, offset, length) per record.
``read_records`` then reads records by their place in the index.

Every task writes files under new names, and a reader opens only those named in the
table that Spark committed, so that repeated or lost tasks leave no trace.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.config import new_run_dir
from roadwatch.llm.common import stored

#: Payloads of fewer bytes are stored again instead of referring to an equal one.
MIN_REVISIT_BYTES = 1_000
GZIP_LEVEL = 3
READ_BYTES = 1 << 20
_GZIP = 31  # zlib's window size for gzip streams
END = b"\r\n\r\n"


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    """A response record, or the revisit of another page with the same payload.

    A revisit keeps the HTTP header, whose Content-Length is that of the payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    address = " ".join((url or "about:blank").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {address}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(lines).encode() + END + block + END


def header_fields(head: bytes) -> dict[str, str]:
    """Fields of a WARC or HTTP header by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an inflated stream, of which one is held at a time."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (end := held.find(END)) >= 0:
            size = end + 2 * len(END) + int(header_fields(bytes(held[:end]))["content-length"])
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError(f"{len(held)} bytes at the end of the archive are no whole record")


def _inflated(stream) -> Iterator[bytes]:
    """A gzip file of one or more members, inflated piece by piece."""
    member = zlib.decompressobj(_GZIP)
    while data := stream.read(READ_BYTES):
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(_GZIP)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def write_archives(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Write a WARC record per page; a row (file) per archive written.

    Null payloads are empty.  Of pages with equal payloads of at least
    ``MIN_REVISIT_BYTES`` the one with the largest id is stored whole and the others
    refer to it; rows with that same id are all stored whole.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    own = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    own = own.withColumn("sha1", F.sha1("payload"))
    large = own.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    copied = large.groupBy("sha1").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copied = stored(copied.select("sha1", "first"), "warc-copies")
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    records = own.join(copied, "sha1", "left").select("id", "url", "payload", "sha1", refers)
    folder = new_run_dir(pages.sparkSession, "warc-streams")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        rows = _rows(batches)
        if (row := next(rows, None)) is None:
            return
        store.create_dir(path)
        name, packer = f"{uuid.uuid4().hex}.warc.gz", zlib.compressobj(GZIP_LEVEL, wbits=_GZIP)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            while row is not None:
                data = record(row["id"], row["url"], row["payload"], row["sha1"], row["refers_to"])
                out.write(packer.compress(data))
                row = next(rows, None)
            out.write(packer.flush())
        yield pa.record_batch({"file": [f"{folder}/{name}"]})

    return stored(records.mapInArrow(write, "file string"), "warc-files")


def _per_file(files: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` on each file name, one file per task as far as names spread."""
    return files.repartition(max(1, files.count()), "file").mapInArrow(work, schema)


def normalise_archives(files: DataFrame) -> DataFrame:
    """Rewrite gzipped archives record by record.

    ``files`` has the address of an archive in ``file``.  Returns, and keeps as a
    table beside the new archives, a row (file, offset, length) per record.
    """
    folder = new_run_dir(files.sparkSession, "warc-records")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            source, old = _open_folder(row["file"])
            store, path = _open_folder(folder)
            store.create_dir(path)
            new, offsets, at = f"{uuid.uuid4().hex}.warc.gz", [0], 0
            with (
                source.open_input_stream(old, compression=None) as stream,
                store.open_output_stream(f"{path}/{new}", compression=None) as out,
            ):
                for data in split_records(_inflated(stream)):
                    member = zlib.compress(data, GZIP_LEVEL, wbits=_GZIP)
                    out.write(member)
                    at += len(member)
                    offsets.append(at)
            lengths = [b - a for a, b in zip(offsets, offsets[1:], strict=False)]
            name = [f"{folder}/{new}"] * len(lengths)
            yield pa.record_batch({"file": name, "offset": offsets[:-1], "length": lengths})

    return stored(_per_file(files, rewrite, "file string, offset long, length long"), "warc-index")


def parse_record(data: bytes) -> dict:
    """What a record says of its page; checks a response's payload against it."""
    head, _, rest = data.partition(END)
    fields = header_fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(END)
    sha1 = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    whole = fields["warc-type"] == "response"
    if whole and hashlib.sha1(payload).hexdigest() != sha1:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    return {
        "record_id": fields["warc-record-id"],
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": len(payload) if whole else int(header_fields(http)["content-length"]),
        "payload_digest": sha1,
        "payload": payload if whole else None,
    }


RECORD_SCHEMA = (
    "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
)


def read_records(index: DataFrame, payloads: bool = False) -> DataFrame:
    """The records that ``index`` (file, offset, length) names, each read from its
    own place; with their payloads if asked for (null for revisits)."""
    schema = RECORD_SCHEMA + ", payload binary" * payloads
    names = [part.split()[0] for part in schema.split(", ")]
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    arrow = pa.schema([(name, types.get(name, pa.string())) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                found = []
                for row in _rows(iter([batch.slice(start, 64)])):
                    if row["file"] != opened:
                        store, path = _open_folder(row["file"])
                        opened, file = row["file"], store.open_input_file(path)
                    data = file.read_at(row["length"], row["offset"])
                    values = parse_record(zlib.decompress(data, wbits=_GZIP))
                    found.append({name: values[name] for name in names})
                yield pa.RecordBatch.from_pylist(found, arrow)

    return index.mapInArrow(read, schema)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, make the archives seekable and read every record back."""
    return read_records(normalise_archives(write_archives(pages)))

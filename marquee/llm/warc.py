"""WARC archives of web pages: a writer and a sequential reader.

Each record is a gzip member of its own.  A payload that several pages share is
stored once, with the smallest page id; the others are revisit records that
refer to it and keep the HTTP headers alone.  The reader decompresses step by
step, takes each block by its content length and checks the digest of every
payload, so a damaged archive raises an error.

A null page counts as an empty payload.  Rows that repeat a page id and payload
are stored alike.  Without pages there is no archive.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import run_folder
from marquee.llm.shared_files import create, open_input
from marquee.llm.texts import map_batches, read_table
from marquee.sources.store import materialize

GZIP = 31  # zlib's window size for gzip members
PAGE = "<urn:page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": PAGE.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": PAGE.format(refers_to), "WARC-Profile": SAME_PAYLOAD}
    block = http + (payload if refers_to is None else b"")
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, GZIP)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream, step: int = 1 << 16) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one after another."""
    data = stream.read(step)
    while data:
        unpacker, parts = zlib.decompressobj(GZIP), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(step)
        yield b"".join(parts)
        data = data or stream.read(step)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(member: bytes) -> dict:
    """The page, type and payload of a record, its framing and digest checked."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["Content-Length"])
    if not head.startswith(b"WARC/") or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its header")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    digest, first = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
    if first is None and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    page = lambda text: int(text.removeprefix("<urn:page:").rstrip(">"))
    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if first is None else page(first),
        "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if first is None else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all rows; the list of archives,
    stored in ``folder`` too.  Payloads shorter than ``least_bytes`` are stored
    each time."""
    pages = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("sha", F.unhex(F.sha1("html")))
    shared = pages.where(F.octet_length("html") >= least_bytes).groupBy("sha")
    shared = shared.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Stored, so that few repeated payloads are sent to the pages and not the pages to them.
    rows = pages.join(materialize(shared, "payloads"), "sha", "left")
    rows = rows.withColumn("refers_to", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, out, n = None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    address, out = create(folder, ".warc.gz")
                out.write(record(row["page_id"], row["url"], date, row["html"].encode(), row["refers_to"]))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"archive": address, "n_records": n}])

    files = map_batches(rows.select("page_id", "url", "html", "refers_to"), write, "archive string, n_records long")
    files.write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame, with_payload: bool = True, step: int = 500) -> DataFrame:
    """Every record of ``archives``; revisit records have no payload of their own."""
    kinds = {"page_id": "long", "url": "string", "record_type": "string", "refers_to": "long", "payload_bytes": "long"}
    kinds |= {"payload_digest": "string"} | ({"payload": "binary"} if with_payload else {})
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in kinds.items()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address in (a for batch in batches for a in batch.column(0).to_pylist()):
            with open_input(address) as stream:
                rows = []
                for member in members(stream):
                    rows.append({name: value for name, value in parse(member).items() if name in kinds})
                    if len(rows) == step:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = archives.select("archive").repartition(max(1, archives.count()))
    return map_batches(files, read, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def archive_pages(spark: SparkSession, root: str, date: str = "2021-03-01T00:00:00Z") -> DataFrame:
    """Write all pages as WARC archives and describe each page as read back."""
    archives = write_archives(read_table(spark, root, "pages"), run_folder(spark, "archives"), date)
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

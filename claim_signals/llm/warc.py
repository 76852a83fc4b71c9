"""Web archives: writing pages to WARC files and reading WARC files record by record.

Each record is a gzip member of its own. A page whose payload equals that of an
earlier page is a ``revisit`` record, which names the page that holds the payload.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claim_signals.llm.files import locate, new_file

CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _lines(fields: dict[str, str | int | None]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n"


def record(record_id: str, url: str | None, payload: bytes, digest: str, date: str, refers_to: str | None = None) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` names an earlier record."""
    block = b"HTTP/1.1 200 OK\r\n" + _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if refers_to is None:
        block += payload
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else None
    head = b"WARC/1.1\r\n" + _lines({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": address,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def members(source: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, read and unpacked piece by piece."""
    data = source.read(CHUNK)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else source.read(CHUNK)
        yield b"".join(parts)
        data = data or source.read(CHUNK)


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, rest


def records(source: BinaryIO) -> Iterator[dict]:
    """The records of an archive, their lengths and, where they hold a payload, digests checked."""
    for member in members(source):
        head, rest = _headers(member)
        length = int(head["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{head['warc-record-id']}: the content is not {length} bytes long")
        http, payload = _headers(rest[:length])
        digest = head["warc-payload-digest"].removeprefix("sha256:")
        held = head["warc-type"] == "response"
        if held and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != int(http["content-length"])):
            raise ValueError(f"{head['warc-record-id']}: the payload does not match its digest")
        yield {
            "record_id": head["warc-record-id"].strip("<>"),
            "record_type": head["warc-type"],
            "url": head.get("warc-target-uri"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload_bytes": int(http["content-length"]),
            "payload_digest": digest,
            "payload": payload if held else None,
        }


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 100, key: str = "page_id",
                   url: str = "url", html: str = "html") -> None:
    """Write a record per page to archives in the new folder ``path``; ``path/index`` lists them.

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest key is the response and the others revisit it. Records are named
    ``urn:page:<key>``. A null page is an empty payload, a page without a key
    is named ``urn:page:``, and rows that repeat a page's key and payload are
    stored alike. Other columns are ignored; an empty table gives an empty index.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    named = named.withColumn("digest", F.sha2("payload", 256)).withColumn("large", F.octet_length("payload") >= least_bytes)
    first = named.where("large").groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = named.join(first, "digest", "left")
    refers_to = F.when(F.col("large") & ~F.col("first").eqNullSafe(F.col("key")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        rows = (row for batch in batches for i in range(0, batch.num_rows, 200) for row in batch.slice(i, 200).to_pylist())
        row = next(rows, None)
        if row is None:
            return
        with new_file(f"{path}/{name}") as out:
            while row is not None:
                refers = None if row["refers_to"] is None else f"urn:page:{row['refers_to']}"
                out.write(record(f"urn:page:{'' if row['key'] is None else row['key']}", row["url"], row["payload"], row["digest"], date, refers))
                count, row = count + 1, next(rows, None)
        yield pa.record_batch({"file": [name], "records": pa.array([count], pa.int64())})

    joined.select("key", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(
        write, "file string, records long").write.parquet(f"{path}/index")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a folder of archives; without ``payloads`` those are checked but not returned.

    A revisit record has the length and digest of the payload it refers to, and no payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            store, place = locate(f"{path}/{name}")
            with store.open_input_stream(place, compression=None) as source:
                held, size = [], 0
                for found in records(source):
                    size += found["payload_bytes"]
                    held.append(found if payloads else found | {"payload": None})
                    if len(held) == 2000 or size > 32_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in READ_SCHEMA.split(", "))])
    index = spark.read.schema("file string, records long").parquet(f"{path}/index")
    return index.select("file").repartition(max(1, index.count())).mapInArrow(read, READ_SCHEMA)

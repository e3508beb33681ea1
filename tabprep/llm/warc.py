"""Write records to sharded WARC files and read them back.

Records are range-sorted by id, and each task writes its range to files that
roll at a compressed size. A file is written under a temporary name and renamed
when complete; the manifest, stored when all tasks are done, names the files
that count. A repeated task writes the same bytes under the same names, so a
lost executor leaves at worst an unlisted temporary file.

Of records with equal payloads of at least ``MIN_SHARED`` bytes the one with the
largest id holds the payload; the others are revisit records that refer to it.
A null payload is empty; rows that repeat an id and its payload are written as
often as they occur; an empty table gives an empty manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import new_location
from tabprep.sources.sinks import materialize
from tabprep.sources.tables import read_table

MIN_SHARED = 1000
ROLL_BYTES = 1 << 30
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long"
RECORD = "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(key: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {digest}')}>"


def warc_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One record as a gzip member, with all headers and digests made anew."""
    digest = _sha1(payload)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(key, digest)),
               ("WARC-Date", date)]
    if url:
        plain = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
        headers.append(("WARC-Target-URI", plain))
    if key is not None:
        headers.append(("WARC-Source-Row", str(key)))
    if refers_to is None:
        block += payload
    else:
        headers += [("WARC-Refers-To", _record_id(refers_to, digest)), ("WARC-Refers-To-Source-Row", str(refers_to)),
                    ("WARC-Profile", _PROFILE)]
    headers += [("WARC-Payload-Digest", digest), ("WARC-Block-Digest", _sha1(block)),
                ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_records(stream) -> Iterator[dict]:
    """Records of one WARC file; raises where a digest doesn't match its data."""
    with gzip.GzipFile(fileobj=stream) as data:
        while line := data.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"no WARC record at {line[:40]!r}")
            headers = {}
            while (line := data.readline()) != b"\r\n":
                name, _, value = line.decode().partition(": ")
                headers[name] = value.rstrip("\r\n")
            block = data.read(int(headers["Content-Length"]))
            data.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            whole = headers["WARC-Type"] == "response"
            if _sha1(block) != headers["WARC-Block-Digest"] or whole and _sha1(payload) != headers["WARC-Payload-Digest"]:
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            row, refers = headers.get("WARC-Source-Row"), headers.get("WARC-Refers-To-Source-Row")
            yield {
                "id": None if row is None else int(row), "url": headers.get("WARC-Target-URI"),
                "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex(),
                "record_type": headers["WARC-Type"], "refers_to": None if refers is None else int(refers),
                "payload": payload if whole else None}


class _Shard:
    """The files of one task, rolled at a compressed size."""

    def __init__(self, folder: str, part: int, roll_bytes: int):
        self.fs, self.path = fs.FileSystem.from_uri(folder)
        self.part, self.roll_bytes, self.count, self.out = part, roll_bytes, 0, None

    def write(self, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.name = f"part-{self.part:06d}-{self.count:04d}.warc.gz"
            self.temporary = f"{self.path}/_{self.name}.{uuid.uuid4().hex}"
            self.out, self.records, self.bytes = self.fs.open_output_stream(self.temporary, compression=None), 0, 0
        self.out.write(record)
        self.records, self.bytes = self.records + 1, self.bytes + len(record)
        if self.bytes >= self.roll_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.fs.move(self.temporary, f"{self.path}/{self.name}")
            self.out, self.count = None, self.count + 1
            yield self.name, self.records, self.bytes


def revisits(records: DataFrame) -> DataFrame:
    """``id``, ``digest`` and ``refers_to`` of records whose payload another record holds."""
    sizes = records.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")).where(
        F.col("bytes") >= MIN_SHARED).select("id", "digest")
    holders = sizes.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return sizes.join(holders.drop("n"), "digest").where(~F.col("id").eqNullSafe(F.col("refers_to"))).where(
        F.col("refers_to").isNotNull()).distinct()


def write_warc(records: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, date: str = DATE) -> DataFrame:
    """Write ``id``, ``url`` and ``payload`` rows below ``folder``; return the manifest as stored.

    References travel with the records through the one shuffle that sorts them.
    """
    from pyspark import TaskContext

    refs = materialize(revisits(records), "warc_revisits")
    rows = records.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"),
                          F.lit(None).cast("long").alias("refers_to"), F.lit(None).cast("string").alias("digest"))
    rows = rows.unionByName(refs.select("id", F.lit(None).cast("string").alias("url"),
                                        F.lit(None).cast("binary").alias("payload"), "refers_to", "digest"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.col("payload").isNotNull(), "url", F.sha1("payload"))
    target, made = fs.FileSystem.from_uri(folder)
    target.create_dir(made, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(folder, TaskContext.get().partitionId(), roll_bytes)
        closed, current, refers = [], object(), {}
        for batch in batches:
            for key, url, payload, refers_to, digest in zip(*(c for c in batch.columns)):
                key, payload = key.as_py(), payload.as_py()
                if key != current:
                    current, refers = key, {}
                if payload is None:
                    refers[digest.as_py()] = refers_to.as_py()
                    continue
                to = refers.get(hashlib.sha1(payload).hexdigest()) if refers else None
                closed += shard.write(warc_record(key, url.as_py(), payload, to, date))
        closed += shard.close()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes"), c)) for c in closed], schema=pa.schema(
            [("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return materialize(ordered.mapInArrow(write, MANIFEST), "warc_manifest", f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the files that the manifest under ``folder`` names, digests checked."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for r in read_records(stream):
                        r = r if payloads else r | {"payload": None}
                        held.append(r)
                        size += 200 + len(r["payload"] or b"")
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD)


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and list every record."""
    pages = read_table(spark, base_dir, "pages")
    folder = new_location(spark, "warc")
    write_warc(pages.select(F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")), folder)
    return read_warc(spark, folder, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

"""Write pages as WARC archives and read them back.

Pages are sorted by id over range partitions. Each task compresses its records
one by one, begins a new file when the compressed size of the last one reaches
the limit, and writes under a temporary name. A finished file gets its final
name, which depends on its place only, so a task that runs again replaces its
files by equal ones. Files count once the manifest, written last, lists them.

Of pages with equal payloads one is stored in full; the others are ``revisit``
records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork.session import materialize

LEAST_BYTES = 1000
FILE_BYTES = 1 << 28
CHUNK_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, date: str, content_type: str, block: bytes, fields: dict[str, object]) -> bytes:
    """One compressed record; fields without a value are left out."""
    every = {"WARC-Type": kind, "WARC-Date": date, **fields, "WARC-Block-Digest": _sha1(block),
             "Content-Type": content_type, "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in every.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _address(url: str | None, page_id: int | None) -> str:
    """The page's address with everything that would end a header line or a word in it escaped."""
    if not url:
        return f"urn:page:{'' if page_id is None else page_id}"
    return re.sub(r"[^\x21-\x7E]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode("utf-8", "replace")), url)


def _open(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", root))


class _Files:
    """The files of one task: ``add`` returns a manifest row whenever one is finished."""

    def __init__(self, root: str, place: int, limit: int, date: str):
        self.store, self.path = _open(root)
        self.place, self.limit, self.date = place, limit, date
        self.number, self.out = 0, None

    def add(self, record: bytes) -> tuple | None:
        done = self.close() if self.out and self.size >= self.limit else None
        if not self.out:
            self.name = f"part-{self.place:06d}-{self.number:06d}.warc.gz"
            self.number += 1
            self.temporary = f"{self.path}/_temporary/{self.name}-{uuid.uuid4().hex}"
            self.store.create_dir(f"{self.path}/_temporary", recursive=True)
            self.out, self.size, self.records, self.digest = self.store.open_output_stream(
                self.temporary, compression=None), 0, 0, hashlib.sha1()
            self._write(_record("warcinfo", self.date, "application/warc-fields", b"format: WARC File Format 1.1\r\n",
                                {"WARC-Record-ID": _record_id(self.name), "WARC-Filename": self.name}))
        self._write(record)
        self.records += 1
        return done

    def _write(self, record: bytes) -> None:
        self.out.write(record)
        self.digest.update(record)
        self.size += len(record)

    def close(self) -> tuple | None:
        if not self.out:
            return None
        self.out.close()
        self.out = None
        self.store.move(self.temporary, f"{self.path}/{self.name}")
        return self.name, self.records, self.size, self.digest.hexdigest()


def _copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, response) of pages whose payload another row has too."""
    digests = materialize(pages.where(F.length("payload") >= least_bytes).select("page_id", "digest"), "page-digests")
    shared = materialize(digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("rows"))
                         .where("rows > 1").drop("rows"), "shared-payloads")
    return digests.join(shared, "digest").select("page_id", "digest", "response").distinct()


def write_archives(pages: DataFrame, root: str, least_bytes: int = LEAST_BYTES, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) and return the manifest.

    ``root`` is a new folder that all executors reach. The manifest has file,
    records, size and digest (SHA-1 of the file) and is stored beside the files.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the
    largest page_id is a response and the others are revisits of it; of
    repeated rows one is a response. Smaller payloads are always stored. A
    null html is an empty payload. Rows with a null page_id, or without an
    address, are written too. The same rows and settings give the same files,
    each with the given ``date``. Other columns are ignored. An empty table
    gives an empty manifest.
    """
    known = (pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
             .withColumn("digest", F.sha1("payload")))
    # What a page's payload refers to comes right before the page itself, so the payloads move only once.
    rows = known.withColumn("kind", F.lit(1)).unionByName(
        _copies(known, least_bytes).withColumn("kind", F.lit(0)), allowMissingColumns=True)
    order = ["page_id", "digest", "kind", "url"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(root, TaskContext.get().partitionId(), file_bytes, date)
        key, shared, response, number = None, False, None, 0
        done = []
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            for i in range(batch.num_rows):
                page_id, digest, kind, url, target = (columns[c][i].as_py() for c in (*order, "response"))
                if key != (page_id, digest):
                    key, shared, number = (page_id, digest), False, 0
                if not kind:
                    shared, response = True, target
                    continue
                payload = columns["payload"][i].as_py()
                again = shared and (number > 0 or page_id != response)
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                done.append(files.add(_record(
                    "revisit" if again else "response", date, "application/http;msgtype=response",
                    head.encode() + (b"" if again else payload),
                    {"WARC-Record-ID": _record_id(f"{page_id}:{digest}:{number}"),
                     "WARC-Target-URI": _address(url, page_id),
                     "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
                     "WARC-Profile": PROFILE if again else None,
                     "WARC-Refers-To": _record_id(f"{response}:{digest}:0") if again else None,
                     "Page-ID": page_id, "Refers-To-Page-ID": response if again else None})))
                number += 1
        done = [d for d in (*done, files.close()) if d]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["file", "records", "size", "digest"])

    manifest = (rows.repartitionByRange("page_id", "digest").sortWithinPartitions(*order)
                .mapInArrow(run, "file string, records bigint, size bigint, digest string"))
    manifest.write.mode("errorifexists").parquet(f"{root}/manifest")
    return pages.sparkSession.read.parquet(f"{root}/manifest")


def _records(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Place and content of each compressed record, read piece by piece."""
    at, place, parts, unpack = 0, 0, [], zlib.decompressobj(GZIP)
    data = stream.read(CHUNK_BYTES)
    while data:
        parts.append(unpack.decompress(data))
        if unpack.eof:
            at += len(data) - len(unpack.unused_data)
            yield place, b"".join(parts)
            data, place, parts, unpack = unpack.unused_data, at, [], zlib.decompressobj(GZIP)
        else:
            at += len(data)
            data = b""
        data = data or stream.read(CHUNK_BYTES)
    if at != place:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _parse(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's fields, those of the HTTP message in it, and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["Content-Length"])]
    if rest[len(block):] != b"\r\n\r\n" or _sha1(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    if fields["WARC-Type"] == "warcinfo":
        return fields, {}, b""
    message, _, payload = block.partition(b"\r\n\r\n")
    return fields, _fields(message), payload


def read_archives(spark: SparkSession, root: str, payloads: bool = True) -> DataFrame:
    """One row per page record of the files that the manifest under ``root`` lists.

    Returns file, place (where in the file the record begins), page_id, url,
    record_type, refers_to, payload_bytes, payload_digest (hexadecimal SHA-1)
    and payload, null for revisits and without ``payloads``. Digests are
    checked; damaged records raise an error.
    """
    files = spark.read.parquet(f"{root}/manifest").select("file")
    schema = ("file string, place bigint, page_id bigint, url string, record_type string, refers_to bigint, "
              "payload_bytes bigint, payload_digest string, payload binary")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(root)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for place, record in _records(stream):
                    fields, message, payload = _parse(record)
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    full = fields["WARC-Type"] == "response"
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    if full and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
                    page_id, refers_to = (fields.get(k) for k in ("Page-ID", "Refers-To-Page-ID"))
                    rows.append((name, place, page_id and int(page_id), fields["WARC-Target-URI"], fields["WARC-Type"],
                                 refers_to and int(refers_to), int(message["Content-Length"]), digest,
                                 payload if full and payloads else None))
                    held += len(payload) if payloads else 0
                    if len(rows) >= 10_000 or held >= CHUNK_BYTES * 16:
                        yield _batch(rows)
                        rows, held = [], 0
            if rows:
                yield _batch(rows)

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return files.repartition(max(1, files.count())).mapInArrow(run, schema)

"""Web archives (WARC 1.1) written from and read into a chunked record table.

A payload travels as rows of a record's id and a chunk's number, so that writer and reader hold one
chunk at a time; the digest grows from chunk to chunk. Pages with the same payload are stored once:
the one with the smallest id as a response, the others as records that revisit it.

Each task writes one archive of records compressed one by one. An archive counts only when its task
has ended well and reported it, so repeated tasks leave no records twice.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit.llm.tables import read, shared_folder, stored

CHUNK_BYTES = 1 << 20
#: Payloads from this size on are stored once.
REVISIT_BYTES = 0
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunks(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """The payloads (``html`` in UTF-8) of ``pages`` as rows of one chunk each, in order.

    Columns: ``page_id``, ``url``, ``bytes`` and ``sha1`` of the whole payload, ``refers_to`` (the
    page that a revisit stands for, which leaves it without data), ``chunk`` from 0 and ``data``.
    A null payload is empty. Repeated rows are records of their own, and with one ``page_id`` all
    are responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("data"), F.octet_length(payload).cast("long").alias("bytes"),
                        F.sha1(payload).alias("sha1"))
    first = stored(rows.where(F.col("bytes") >= revisit_bytes).groupBy("sha1")
                   .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    last = F.when(F.col("refers_to").isNull(), F.floor((F.greatest("bytes", F.lit(1)) - 1) / CHUNK_BYTES)).otherwise(0)
    part = F.substring("data", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))
    other = ~F.col("refers_to").eqNullSafe(F.col("page_id"))
    return (rows.join(first, "sha1", "left").withColumn("refers_to", F.when(other, F.col("refers_to")))
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), last.cast("int"))))
            .select("page_id", "url", "bytes", "sha1", "refers_to", "chunk",
                    F.when(F.col("refers_to").isNull(), part).otherwise(F.lit(b"")).alias("data")))


def _heads(row: dict, date: str) -> bytes:
    """WARC and HTTP headers of a record."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
             *([f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"] if revisit else []),
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['bytes'])}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write(records: DataFrame, folder: str) -> DataFrame:
    """Write chunk rows as archives in ``folder``, a URI that all executors reach; returns their paths."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        system, path = fs.FileSystem.from_uri(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        packer, records = None, 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                heads = batch.drop_columns(["data"]).to_pylist()
                for row, data in zip(heads, batch.column("data")):
                    if row["chunk"] == 0:
                        if packer:
                            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        packer, records = zlib.compressobj(1, wbits=31), records + 1
                        out.write(packer.compress(_heads(row, date)))
                    out.write(packer.compress(data.as_buffer()))
            if packer:
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if records:
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [records]})

    return stored(records.mapInArrow(archive, "path string, records long"), "archives")


def _records(stream, with_data: bool, most: int) -> Iterator[dict]:
    """Chunk rows of an open archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head, http = ({k.lower(): v.strip() for k, _, v in (
            h.decode().partition(":") for h in iter(stream.readline, b"\r\n"))} for _ in range(2))
        number = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] else None
        size, digest, chunk = int(http["content-length"]), hashlib.sha1(), 0
        row = {"page_id": number(head["warc-record-id"]), "record_type": head["warc-type"],
               "refers_to": number(head.get("warc-refers-to")), "payload_bytes": size}
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "last": True, "data": b"", "payload_digest": head["warc-payload-digest"][5:]}
            continue
        while chunk == 0 or size:
            data = stream.read(min(size, most))
            if size and not data:
                raise EOFError(f"an archive ends {size} bytes before the end of its last record")
            digest.update(data)
            size -= len(data)
            yield row | {"chunk": chunk, "last": not size, "data": data if with_data else b"",
                         "payload_digest": base64.b32encode(digest.digest()).decode()}
            chunk += 1


def read_archives(archives: DataFrame, with_data: bool = True, most: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows, of ``most`` bytes, of all records of archives (``path``).

    ``payload_digest`` covers the payload up to this chunk, and all of it in the ``last`` one; a
    revisit has one row without data and the digest of the payload it stands for.
    """
    schema = ("page_id long, record_type string, refers_to long, payload_bytes long, chunk int, last boolean, "
              "data binary, payload_digest string")
    types = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_bytes", pa.int64()), ("chunk", pa.int32()), ("last", pa.bool_()),
                       ("data", pa.binary()), ("payload_digest", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                system, path = fs.FileSystem.from_uri(name)
                with gzip.GzipFile(fileobj=system.open_input_stream(path, compression=None)) as stream:
                    held, size = [], 0
                    for row in _records(stream, with_data, most):
                        held.append(row)
                        size += len(row["data"]) + 200
                        if size > 4 * most:
                            yield pa.RecordBatch.from_pylist(held, types)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, types)

    files = archives.count()
    return archives.select("path").repartition(max(1, files), "path").mapInArrow(rows, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each page's record says."""
    archives = write(chunks(read(spark, folder, "pages")), shared_folder(spark, "warc"))
    return read_archives(archives, with_data=False).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

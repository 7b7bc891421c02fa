"""WARC archives with a gzip member and an index entry for each record.

Crawl output often comes as one gzip stream over a whole file, which can only
be read from its start.  ``normalise`` inflates such a stream once, record by
record, writes each record as a gzip member of its own, and puts a sidecar
index of offsets beside the archive, so that any record can be read alone.
Payloads that occur again, if they are not tiny, are kept once: the record of
the smallest page id is the response and the others become revisits of it.

A task handles one archive as a stream; memory holds one record.  Archives
get fresh names for each attempt at a task, and only those of attempts that
succeeded are listed, so a lost executor leaves no half archive in use.

A NULL page is an empty payload, a NULL URL gives no target, repeated page
ids each keep their record, and pages without an id rank last.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfline.session import work_root

#: Smaller payloads always stay responses.
LEAST_SHARED_BYTES = 100
CHUNK = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LISTED = "archive string, position long, page_id long, payload_bytes long, payload_digest string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long"


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if line)


def _head(fields: dict[str, object]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode()


def _http(length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()


def response(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str) -> bytes:
    """A whole response record."""
    http = _http(len(payload))
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
              "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
              "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id, "Payload-Length": len(payload),
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload)}
    return _head(fields) + http + payload + b"\r\n\r\n"


def revisit(fields: dict[str, str], refers_to: int | None) -> bytes:
    """The record that stands for a response whose payload another record holds."""
    http = _http(int(fields["Payload-Length"]))
    changed = {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL, "Refers-To-Page": refers_to, "Content-Length": len(http)}
    return _head(fields | changed) + http + b"\r\n\r\n"


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, path


def write_streams(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Each task's pages as one archive that is a single gzip stream; a row for each record."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        name, position = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        with system.open_output_stream(name, compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
                    payload = (html or "").encode()
                    digest = hashlib.sha256(payload).hexdigest()
                    out.write(packer.compress(response(page_id, url, payload, digest, date)))
                    rows.append((name, position, page_id, len(payload), digest))
                    position += 1
                yield _batch(rows, LISTED)
            out.write(packer.flush())
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(write, LISTED)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def shared_payloads(listed: DataFrame) -> DataFrame:
    """Per archive, the positions whose payload an earlier page has, and that page's id."""
    rank = F.struct(F.col("page_id").isNull().alias("none"), "page_id", "archive", "position")
    first = (listed.filter(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
             .agg(F.min(rank).alias("first"), F.count("*").alias("n")).filter("n > 1"))
    again = listed.join(first, "payload_digest").filter("archive != first.archive or position != first.position")
    marks = again.groupBy("archive").agg(F.collect_list(F.struct("position", F.col("first.page_id").alias("refers_to"))).alias("again"))
    return listed.select("archive").distinct().join(marks, "archive", "left")


def _inflated(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole bytes of each record in a gzip stream, which may have several members."""
    unpack, held = zlib.decompressobj(31), bytearray()
    wanted, fields, ended = 0, None, False
    while not ended or held:
        while fields is None and (end := held.find(b"\r\n\r\n")) >= 0:
            fields = _fields(bytes(held[:end]))
            wanted = end + 4 + int(fields["Content-Length"]) + 4
            break
        if fields is not None and len(held) >= wanted:
            yield fields, bytes(held[:wanted])
            del held[:wanted]
            fields = None
            continue
        if ended:
            raise EOFError("the archive ends within a record")
        chunk = stream.read(CHUNK)
        ended = not chunk
        while chunk:
            held += unpack.decompress(chunk)
            chunk = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(31)


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` with a member for each record and a sidecar index; the new archives' names.

    ``again`` lists records to be written as revisits.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        for batch in batches:
            for archive, again in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                revisits = {x["position"]: x["refers_to"] for x in again or ()}
                name, offset = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
                with (system.open_input_stream(archive, compression=None) as source,
                      system.open_output_stream(name, compression=None) as out,
                      system.open_output_stream(f"{name}.index", compression=None) as index):
                    for position, (fields, record) in enumerate(_inflated(source)):
                        if position in revisits:
                            record = revisit(fields, revisits[position])
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        index.write((json.dumps({"offset": offset, "length": len(member), "uri": fields.get("WARC-Target-URI")}) + "\n").encode())
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])
    return archives.select("archive", "again").mapInArrow(rewrite, "archive string")


def read_records(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, each read alone at its offset; a response's payload must match its digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                system, _ = fs.FileSystem.from_uri(archive)
                rows = []
                with system.open_input_stream(f"{archive}.index", compression=None) as index, system.open_input_file(archive) as source:
                    for entry in map(json.loads, index.read().decode().splitlines()):
                        source.seek(entry["offset"])
                        record = zlib.decompress(source.read(entry["length"]), 31)
                        head, _, rest = record.partition(b"\r\n\r\n")
                        fields = _fields(head)
                        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        length = int(fields["Payload-Length"])
                        if kind == "response":
                            payload = rest.partition(b"\r\n\r\n")[2][:-4]
                            if len(payload) != length or hashlib.sha256(payload).hexdigest() != digest:
                                raise ValueError(f"damaged record at {entry['offset']} of {archive}")
                        page_id, refers_to = fields.get("Page-ID"), fields.get("Refers-To-Page")
                        rows.append((page_id and int(page_id), length, digest, kind, refers_to and int(refers_to), archive, entry["offset"]))
                        if len(rows) == 10_000:
                            yield _batch(rows, RECORDS)
                            rows = []
                yield _batch(rows, RECORDS)
    return archives.select("archive").mapInArrow(read, RECORDS)


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.parquet(path)


def archive_pages(pages: DataFrame, date: dt.datetime | None = None) -> DataFrame:
    """Write a record for every page, normalise the archives, and return the records read back from them."""
    spark, folder = pages.sparkSession, work_root(pages.sparkSession, "warc")
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    listed = _stored(spark, write_streams(pages, f"{folder}/streams", stamp), f"{folder}/listed")
    crawled = shared_payloads(listed)
    tasks = max(1, listed.select("archive").distinct().count())
    done = _stored(spark, normalise(crawled.repartition(tasks), f"{folder}/archives"), f"{folder}/normalised")
    return read_records(done.repartition(tasks))

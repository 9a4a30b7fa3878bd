"""Web archives in WARC format, with a two-level capture index.

Records are separate gzip members, so each can be read on its own; a zero byte,
which gzip readers skip, stands between them.  Repeated payloads become revisit
records.  The capture index sorts captures by reversed host into compressed
blocks, and a sparse directory holds the first key of each block.  A lookup
searches the directory, opens one or few blocks and reads only the byte ranges
of the records it wants.  Spark writes and lists all files, so archives can lie
in any store that Spark can reach.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_table, stored
from keelson.workspace import fresh_dir

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_NULL_KEY = -2**63
#: Captures to an index block.
_BLOCK_CAPTURES = 2_000
_CAPTURE = "surt string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, at long, size long"
_CAPTURES = pa.schema([("surt", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64())])


def reversed_host(url: str | None) -> str:
    """Sort key of ``url``: host labels from the top down, then path and query; broken URLs sort by their text."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _escaped(url: str | None) -> str:
    """``url`` as records hold it, on one line and without spaces."""
    return "".join(f"%{ord(c):02X}" if c <= " " else c for c in url or "")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date, "WARC-Target-URI": _escaped(url),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}", "Payload-Length": len(payload), "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, date: str, least_bytes: int = 0, file_bytes: int = 64_000_000) -> str:
    """Write one record per row of ``pages`` (page_id, url, html) and return the new folder.

    A file is closed once it holds ``file_bytes``, however large its records are,
    because files are written and read back in one piece.

    Null html is an empty payload.  Of equal payloads of at least ``least_bytes``
    the one with the smallest page_id is kept whole and the others refer to it;
    rows that repeat that page_id are kept whole too.  Rows without page_id refer
    to another row if there is one.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumns({
        "key": F.coalesce("page_id", F.lit(_NULL_KEY)), "sha": F.sha1("payload")})
    narrow = stored(rows.where(F.length("payload") >= least_bytes).select("page_id", "key", "sha"), "payloads")
    first = narrow.groupBy("sha").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written before it is joined, so that Spark can split a payload that very many pages share.
    first = stored(first, "payloads")
    revisits = narrow.join(first, "sha").where("refers_to is not null and key <> refers_to").select("key", "sha", "refers_to").distinct()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                held.append(_record(*(v.as_py() for v in row), date))
                size += len(held[-1])
                if size >= file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"\0".join(held)], pa.binary())], ["file"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"\0".join(held)], pa.binary())], ["file"])

    joined = rows.join(revisits, ["key", "sha"], "left").select("page_id", "url", "payload", "refers_to")
    folder = fresh_dir(pages.sparkSession, "archives")
    (joined.mapInArrow(files, "file binary").select(F.col("file").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder))
    return folder


def _parse(data: bytes) -> dict:
    """Header fields of one unpacked record, with its payload under ``payload``."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    return fields | {"payload": block[len(_HTTP):]}


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, read whole and checked against its digest, with its byte range."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                view, at, rows = memoryview(content.as_buffer()), 0, []
                while at < len(view):
                    unpack, parts, start = zlib.decompressobj(31), [], at
                    while not unpack.eof:
                        parts.append(unpack.decompress(view[at:at + 65_536]))
                        at = min(at + 65_536, len(view)) - len(unpack.unused_data)
                    record = _parse(b"".join(parts))
                    digest, kind = record["WARC-Payload-Digest"].removeprefix("sha1:"), record["WARC-Type"]
                    if kind == "response" and _digest(record["payload"]) != digest:
                        raise ValueError(f"damaged record in {file.as_py()} at byte {start}")
                    length = len(record["payload"]) if kind == "response" else int(record["Payload-Length"])
                    rows.append((reversed_host(record["WARC-Target-URI"]), _number(record["WARC-Record-ID"]), length, digest, kind,
                                 _number(record.get("WARC-Refers-To")), file.as_py(), start, at - start))
                    at += 1
                yield pa.RecordBatch.from_pylist([dict(zip(_CAPTURES.names, r)) for r in rows], _CAPTURES)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.where("length > 0").select("path", "content").mapInArrow(parse, _CAPTURE)


def build_index(captures: DataFrame) -> DataFrame:
    """Written index blocks in key order: ``first`` and ``last`` key, and the captures as compressed JSON lines.

    A host with many captures fills many blocks; blocks may share their border keys.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_CAPTURES):
                rows = batch.slice(at, _BLOCK_CAPTURES).to_pylist()
                lines = zlib.compress("\n".join(json.dumps(list(r.values())) for r in rows).encode(), 3)
                yield pa.RecordBatch.from_pydict({"first": [rows[0]["surt"]], "last": [rows[-1]["surt"]], "lines": [lines]})

    ordered = captures.repartitionByRange("surt", "page_id", "at").sortWithinPartitions("surt", "page_id", "at")
    return stored(ordered.mapInArrow(pack, "first string, last string, lines binary"), "captures")


def indexed_captures(index: DataFrame) -> DataFrame:
    """All captures of an index, from its blocks."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                rows = [dict(zip(_CAPTURES.names, json.loads(x))) for x in zlib.decompress(block.as_py()).decode().split("\n")]
                yield pa.RecordBatch.from_pylist(rows, _CAPTURES)

    return index.select("lines").mapInArrow(unpack, _CAPTURE)


def look_up(index: DataFrame, url: str) -> list[tuple[dict, bytes]]:
    """Captures of ``url`` with their payloads, read by byte range; revisits have an empty payload.

    The directory has one row for every {n} captures.
    """
    spark, key = index.sparkSession, reversed_host(_escaped(url))
    directory = sorted((r.first, r.last) for r in index.select("first", "last").collect())
    low, high = bisect_left([b for _, b in directory], key), bisect_right([a for a, _ in directory], key)
    if low >= high:
        return []
    blocks = index.where(F.col("first").between(directory[low][0], directory[high - 1][0]))
    found = []
    for capture in indexed_captures(blocks).where(F.col("surt") == key).orderBy("page_id", "at").toLocalIterator():
        path = spark._jvm.org.apache.hadoop.fs.Path(capture.file)
        stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(capture.at)
            found.append((capture.asDict(), _parse(zlib.decompress(bytes(stream.readNBytes(capture.size)), 31))["payload"]))
        finally:
            stream.close()
    return found


look_up.__doc__ = look_up.__doc__.format(n=_BLOCK_CAPTURES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, index the archives, and list what the index and the records say of each page."""
    folder = write_archives(read_table(spark, data_dir, "pages"), date="2026-01-01T00:00:00Z")
    return indexed_captures(build_index(read_captures(spark, folder))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

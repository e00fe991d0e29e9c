"""Web archives: gzip-compressed WARC files written and read by many tasks.

Every record is a gzip member of its own, so a reader may start at any member. Tasks
open the archives through ``pyarrow.fs``; the folder must be reachable from all of them.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.arrow_text import text_slices

MAGIC = b"\x1f\x8b\x08"
_END = b"\r\n"
_BLOCK = 1 << 18
_ID_PREFIX = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_key string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_length bigint, payload binary, file string, position bigint"
)


def mark_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the key of the record that holds the same payload, or null.

    ``records`` has ``key`` (bigint) and ``payload`` (binary). Among equal payloads of at
    least ``min_bytes`` bytes the largest key keeps the payload and the others refer to it.
    Only digests are grouped; payloads move once, by key, so a popular page does not crowd
    one task. Repeated rows of one key are answered alike; a null payload counts as empty.
    """
    digests = records.select("key", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")).where(F.col("size") >= min_bytes)
    repeated = digests.groupBy("digest", "size").agg(F.max("key").alias("refers_to"), F.min("key").alias("least")).where("least < refers_to")
    revisits = digests.join(repeated, ["digest", "size"]).where("key < refers_to").select("key", "refers_to").distinct()
    return records.join(revisits, "key", "left")


def record_bytes(key: int, url: str | None, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that holds the headers alone."""
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = headers + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_ID_PREFIX}{key}>"),
        ("WARC-Date", captured_at),
        ("WARC-Payload-Digest", f"sha1:{hashlib.sha1(payload).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        fields.insert(2, ("WARC-Target-URI", safe))
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{_ID_PREFIX}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields)
    return head.encode() + _END + block + _END + _END


def write_archives(records: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``key``, ``url``, ``payload`` and ``refers_to`` rows as archives; return (file, size).

    Each attempt of a task writes a file with a name of its own, and the returned list,
    itself stored under ``folder``, names only the files of attempts that succeeded.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, sink = f"{folder}/records/{uuid.uuid4().hex}.warc.gz", None
        store, path = pa.fs.FileSystem.from_uri(file)
        for batch in text_slices(batches, "payload"):
            if sink is None:
                store.create_dir(path.rpartition("/")[0])
                sink = store.open_output_stream(path, compression=None)
            for row in batch.to_pylist():
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                record = record_bytes(row["key"], row["url"], row["payload"] or b"", row["refers_to"], captured_at)
                sink.write(packer.compress(record) + packer.flush())
        if sink:
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [file], "size": [store.get_file_info(path).size]})

    chosen = records.select("key", F.col("url").cast("string").alias("url"), "payload", "refers_to")
    chosen.mapInArrow(write, "file string, size bigint").write.parquet(f"{folder}/files")
    return records.sparkSession.read.parquet(f"{folder}/files")


def _parse(data: bytes, file: str, position: int) -> dict | None:
    head, found, block = data.partition(_END + _END)
    if not found or not head.startswith(b"WARC/"):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields.get("content-length") or 0)]
    http, _, payload = block.partition(_END + _END) if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    name = lambda field: fields[field].strip("<>").removeprefix(_ID_PREFIX) if field in fields else None
    return {
        "record_key": name("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
        "refers_to": name("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest"),
        "payload_length": int(stated[1]) if stated else len(payload), "payload": payload, "file": file, "position": position,
    }


def range_records(source, file: str, size: int, start: int, end: int) -> Iterator[dict]:
    """Records of the members that begin in ``[start, end)``; the last may run past ``end``.

    A gzip magic number may occur inside compressed data, so a candidate counts only if
    it unpacks and its text begins like a WARC record. After a good member the next one
    is looked for right behind it.
    """
    position, base, window = start, start, b""
    while position < min(end, size):
        if position < base or position - base + len(MAGIC) > len(window):
            source.seek(position)
            base, window = position, source.read(_BLOCK)
            if len(window) < len(MAGIC):
                return
        at = window.find(MAGIC, position - base)
        if at < 0:
            position = base + len(window) - len(MAGIC) + 1
            continue
        position = base + at
        if position >= end:
            return
        data, after = _member(source, window[at:], base + len(window))
        record = _parse(data, file, position) if data else None
        position = after if record else position + 1
        if record:
            yield record


def _member(source, held: bytes, next_read: int) -> tuple[bytes | None, int]:
    """Unpack the member at the start of ``held``, reading on from ``next_read``; its data and where it ends."""
    unpacker, start = zlib.decompressobj(31), b"WARC/"
    data = bytearray()
    try:
        while True:
            data += unpacker.decompress(held, len(start) - len(data) if len(data) < len(start) else 0)
            if not start.startswith(data[: len(start)]):
                return None, 0
            if unpacker.eof:
                return bytes(data), next_read - len(unpacker.unused_data)
            held = unpacker.unconsumed_tail
            if not held:
                source.seek(next_read)
                held = source.read(_BLOCK)
                next_read += len(held)
                if not held:
                    return None, 0
    except zlib.error:
        return None, 0


def read_archives(spark: SparkSession, files: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """Every record of the listed archives (``file``, ``size``), read in ranges of ``range_bytes``.

    Ranges are dealt out to tasks, so one large archive is read by many. A range owns the
    records that begin inside it. Damaged members are passed over; an empty list has no records.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                store, path = pa.fs.FileSystem.from_uri(task["file"])
                held, size = [], 0
                with store.open_input_file(path) as source:
                    for record in range_records(source, task["file"], task["size"], task["start"], task["start"] + range_bytes):
                        held.append(record)
                        size += len(record["payload"])
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, _ARROW_SCHEMA)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, _ARROW_SCHEMA)

    ranges = files.where("size > 0").select("file", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))).alias("start"))
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(tasks, "file", "start").mapInArrow(read, RECORD_SCHEMA)


_ARROW_SCHEMA = pa.schema(
    [
        ("record_key", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
        ("payload_digest", pa.string()), ("payload_length", pa.int64()), ("payload", pa.binary()), ("file", pa.string()), ("position", pa.int64()),
    ]
)

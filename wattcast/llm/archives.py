"""Converting legacy ARC web archives to WARC, and reading WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.staging import new_folder, staged

# Fields after the url in a record's header line, by version.
ARC_FIELDS = {
    "1": ("ip", "date", "mime", "length"),
    "2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD = {
    "record_id": "string",
    "type": "string",
    "uri": "string",
    "date": "string",
    "ip": "string",
    "mime": "string",
    "http_header": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "refers_to": "string",
    "problem": "string",
}
ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
HTTP_END = re.compile(rb"\r?\n\r?\n")
BATCH_BYTES = 8 << 20
# Keeps archives, which are read whole, well below the 2 GB of a binary value.
RECORDS_A_FILE = 10_000


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Header with its blank line, and payload; no header outside of HTTP."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = HTTP_END.search(block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def _described(block: bytes, **known) -> dict:
    header, payload = http_parts(block)
    return dict.fromkeys(RECORD) | known | {
        "block": block,
        "http_header": header.decode("utf-8", "replace"),
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
    }


def _problem(name: str, reason: str) -> dict:
    return dict.fromkeys(RECORD) | {"block": b"", "problem": f"{name}: {reason}"}


def _block(stream: io.BufferedIOBase, length: int) -> bytes:
    block = stream.read(length)
    if len(block) < length:
        raise EOFError(f"{length} bytes were declared, {len(block)} are there")
    return block


def arc_records(stream: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """Records of one ARC file with the fields that WARC wants.

    The version block at the start says which fields header lines have; they
    are split from the right, as old urls may hold spaces. Lines that aren't
    header lines are skipped until one is. Dates become UTC instants, and
    identifiers follow from file, position and digest, so that a repeated
    conversion gives the same.
    """
    fields, position = ARC_FIELDS["1"], 0
    while line := stream.readline():
        at, position = position, position + len(line)
        first = line.startswith(b"filedesc://")
        parts = line.rstrip(b"\r\n").rsplit(b" ", 4 if first else len(fields))
        if len(parts) < 2 or not parts[-1].isdigit() or not first and len(parts) <= len(fields):
            continue
        block = _block(stream, int(parts[-1]))
        position += len(block)
        if first:
            fields = ARC_FIELDS.get(block[:1].decode("latin-1"), ARC_FIELDS["1"])
            parts = [parts[0].split(b" ")[0], *parts[-4:]]
        url, ip, date, mime = (x.decode("utf-8", "replace") for x in parts[:4])
        date = date.ljust(14, "0")
        known = _described(
            block,
            type="warcinfo" if first else "response" if block.startswith(b"HTTP/") else "resource",
            uri=url,
            ip=ip,
            mime=mime,
            date=f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        )
        key = f"{name} {at} {known['payload_digest']}"
        yield known | {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>"}


def warc_records(stream: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """Records of one WARC file; digests and lengths are those of the payload
    found, for revisits those that the record names."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.partition(b":")
            fields[key.decode("latin-1").lower()] = value.strip().decode("utf-8", "replace")
        if not fields.get("content-length", "").isdecimal():
            yield _problem(name, f"no length for record {fields.get('warc-record-id')}")
            continue
        block = _block(stream, int(fields["content-length"]))
        record = _described(
            block,
            record_id=fields.get("warc-record-id"),
            type=fields.get("warc-type"),
            uri=fields.get("warc-target-uri"),
            date=fields.get("warc-date"),
            ip=fields.get("warc-ip-address"),
            mime=fields.get("content-type"),
            refers_to=fields.get("warc-refers-to"),
        )
        if record["type"] == "revisit":
            record |= {"payload_bytes": None, "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
        yield record


def _readable(parse: Callable[[io.BufferedIOBase, str], Iterator[dict]], stream: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """The records of a file up to where it is damaged, then one with the reason."""
    try:
        yield from parse(stream, name)
    except (EOFError, OSError, zlib.error) as e:
        yield _problem(name, str(e))


def read_archives(
    spark: SparkSession, path: str, parse: Callable[[io.BufferedIOBase, str], Iterator[dict]], blocks: bool = False
) -> DataFrame:
    """The records of all files in a folder, plain or gzipped, with their
    content only if ``blocks``.

    Each file is held in memory as it is stored, and unpacked record by record.
    Where a file is cut off or damaged, or a record has no length, a row with
    nothing but ``problem`` says so; what comes before it is kept, and so are
    later records where the next one can be found. Empty files and folders have
    no records; a missing folder is an error.
    """
    columns = RECORD | ({"block": "binary"} if blocks else {})
    schema = pa.schema([(k, ARROW[v]) for k, v in columns.items()])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"], strict=True):
                stream = io.BytesIO(content.as_py())
                if stream.getbuffer()[:2] == b"\x1f\x8b":
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
                rows, size = [], 0
                for record in _readable(parse, stream, name):
                    rows.append({k: record[k] for k in columns})
                    size += len(record["block"]) if blocks else 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path)
    name = F.substring_index("path", "/", -1).alias("name")
    return files.select(name, "content").mapInArrow(records, ", ".join(f"{k} {v}" for k, v in columns.items()))


def _warc_text(record: Column) -> Column:
    """A whole WARC record but for the blank lines that end it."""
    revisit = record.original.isNotNull()
    block = F.when(revisit, F.encode(record.http_header, "UTF-8")).otherwise(record.block)
    http = F.startswith(record.http_header, F.lit("HTTP/"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise(record.type)),
        line("WARC-Record-ID", record.record_id),
        line("WARC-Target-URI", F.when(record.type != "warcinfo", record.uri)),
        line("WARC-Date", record.date),
        line("WARC-IP-Address", F.when(record.type != "warcinfo", record.ip)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), record.payload_digest)),
        line("WARC-Refers-To", record.original),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(record.mime)),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(F.encode(head, "UTF-8"), block).cast("string")


def convert(spark: SparkSession, arc_path: str, first: Column | None = None) -> str:
    """Writes the ARC files of a folder as gzipped WARC files; returns their
    folder.

    Of captures with equal payloads the one with the smallest ``first`` stays
    a response (by default the earliest), the others become revisits of it.
    The archives are read twice: once for the digests, once for the content,
    which is shuffled by its record's identifier, so evenly. Damaged records
    are left out; :func:`read_archives` lists them.
    """
    first = F.struct("date", "record_id") if first is None else first
    found = read_archives(spark, arc_path, arc_records).filter("type = 'response'")
    found = staged(found.select("record_id", "payload_digest", first.alias("first")), "captures")
    originals = found.groupBy("payload_digest").agg(F.min_by("record_id", F.struct("first", "record_id")).alias("original"))
    revisits = found.join(originals, "payload_digest").filter("record_id <> original").select("record_id", "original")
    full = read_archives(spark, arc_path, arc_records, blocks=True).filter("problem is null").join(revisits, "record_id", "left")
    path = new_folder(found, "warc")
    record = full.select(F.struct("*").alias("r"))
    text = record.select(_warc_text(F.col("r")).alias("value"))
    text.write.option("maxRecordsPerFile", RECORDS_A_FILE).option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
    return path


def captures(spark: SparkSession, warc_path: str, name: Column | None = None) -> DataFrame:
    """(name, payload_bytes, payload_digest, record_type, refers_to) for each
    capture in a folder of WARC files.

    ``name`` is what records are called here, by default their identifiers. A
    revisit refers to the capture that it repeats and has the length of its
    payload; both are null where that capture isn't in the folder.
    """
    name = F.col("record_id") if name is None else name
    found = read_archives(spark, warc_path, warc_records).filter("type <> 'warcinfo'").withColumn("name", name)
    found = staged(found.select("record_id", "type", "name", "payload_bytes", "payload_digest", "refers_to"), "warc-index")
    original = found.filter("type = 'response'").select(
        F.col("record_id").alias("original"), F.col("name").alias("original_name"), F.col("payload_bytes").alias("bytes")
    )
    return found.join(original, F.col("refers_to") == F.col("original"), "left").select(
        "name",
        F.coalesce("payload_bytes", "bytes").alias("payload_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        F.col("original_name").alias("refers_to"),
    )

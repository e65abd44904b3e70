"""Web archives: convert legacy ARC files to WARC, and read WARC files.

An ARC file is a chain of records, each led by one line that ends in the length of what
follows. The fields of that line depend on the version that the file's first record states.
A record becomes a WARC record with the same content, and with the identifier, date, type
and digest that the old format lacks. All of these depend on the archive alone, so a task
that runs again writes the same record.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterator
from datetime import datetime
from hashlib import sha1
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.sources.catalog import materialize

#: The line that leads a record, by version: URL, address, date and type; version 2 has result
#: code, checksum, location, offset and file name besides; then the length. URLs and types with
#: blanks in them occur in practice.
_START = rb"(.*) ([0-9.]+|[0-9A-Fa-f:]+|-) (\d{4,17}) (.*) "
ARC_LINES = {
    1: re.compile(_START + rb"(\d+)\s*"),
    2: re.compile(_START + rb"\S+ \S+ \S+ \S+ \S+ (\d+)\s*"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_COLUMNS = (
    "record_id string, type string, date string, uri string, ip string, content_type string, "
    "http_head string, payload_bytes long, payload_digest string, truncated boolean, block binary"
)
WARC_COLUMNS = (
    "record_id string, type string, date string, uri string, refers_to string, http_head string, "
    "payload_bytes long, payload_digest string, intact boolean"
)

#: Records go back to Spark in batches of about so many bytes.
BATCH_BYTES = 8_000_000


def warc_date(digits: bytes, otherwise: str = "1970-01-01T00:00:00Z") -> str:
    """An ARC date (yyyymmddhhmmss, or the first parts of it) in the form of WARC."""
    text = digits.decode("ascii")[:14]
    try:
        return datetime.strptime(text + "00000101000000"[len(text) :], "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return otherwise


def as_text(data: bytes) -> str:
    """UTF-8 if it is that, else Latin-1."""
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")


def head_length(block: bytes) -> int:
    """Length of the HTTP header that a block begins with, its empty line included."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return end.end() if end else 0


def arc_records(name: str, stream) -> Iterator[dict]:
    """The records of one ARC file as rows of ``ARC_COLUMNS``.

    The first record describes the file and becomes a ``warcinfo`` record. HTTP answers
    become ``response``, all else ``resource``. A record that ends before its declared length
    is marked as truncated. Bytes where a record should begin, but no line can be read as
    its header, are kept as a resource of their own up to the next such line. A date that
    cannot be read is replaced by the file's own.
    """
    version, created, line = 1, "1970-01-01T00:00:00Z", b""

    def row(kind, at, date, uri, ip, mime, block, length):
        head = head_length(block) if kind == "response" else 0
        return {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}#{date}#{uri}')}",
            "type": kind, "date": date, "uri": uri, "ip": ip, "content_type": mime,
            "http_head": block[:head].decode("latin-1"), "payload_bytes": len(block) - head,
            "payload_digest": "sha1:" + b32encode(sha1(memoryview(block)[head:]).digest()).decode(),
            "truncated": len(block) < length, "block": block,
        }

    while True:
        at = stream.tell()
        line = stream.readline()
        lost = []
        while line and not line.startswith(b"filedesc:") and not ARC_LINES[version].fullmatch(line):
            lost.append(line)
            line = stream.readline()
        if b"".join(lost).strip():
            lost = b"".join(lost)
            yield row("resource", at, created, f"urn:unreadable:{name}:{at}", None, "application/octet-stream", lost, 0)
        if not line:
            return
        at = stream.tell()
        if line.startswith(b"filedesc:"):
            length = int(line.split()[-1])
            block = stream.read(length)
            version = 2 if block.startswith(b"2") else 1
            created = warc_date((re.findall(rb" (\d{4,17}) ", line) or [b"x"])[0])
            yield row("warcinfo", at, created, None, None, "text/plain", block, length)
            continue
        uri, ip, date, mime, length = ARC_LINES[version].fullmatch(line).groups()
        block = stream.read(int(length))
        kind = "response" if head_length(block) else "resource"
        mime = "application/http; msgtype=response" if kind == "response" else as_text(mime)
        ip = None if ip in (b"-", b"0.0.0.0") else ip.decode("latin-1")
        yield row(kind, at, warc_date(date, created), as_text(uri), ip, mime, block, int(length))


def warc_records(name: str, stream) -> Iterator[dict]:
    """The records of one WARC file as rows of ``WARC_COLUMNS``.

    Size and digest (SHA-1 in hexadecimal) are those of the payload as it is stored. A revisit
    has the digest that its header states and no size. ``intact`` tells whether the payload
    has the digest that was written with it.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record before byte {stream.tell()}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        kind, stated = fields["warc-type"], fields.get("warc-payload-digest", "").partition(":")[2]
        head = head_length(block) if kind in ("response", "revisit") else 0
        digest = b32decode(stated).hex() if kind == "revisit" else sha1(memoryview(block)[head:]).hexdigest()
        yield {
            "record_id": fields["warc-record-id"].strip("<>"), "type": kind, "date": fields["warc-date"],
            "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "http_head": block[:head].decode("latin-1"), "payload_digest": digest,
            "payload_bytes": None if kind == "revisit" else len(block) - head,
            "intact": not stated or b32decode(stated).hex() == digest,
        }


def _read(spark: SparkSession, folder: str, parse: Callable, columns: str) -> DataFrame:
    """Rows of all archives in a folder; each file is read by one task, compressed or not."""
    schema = spark.createDataFrame([], columns).schema
    kinds = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    arrow = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                data = BytesIO(content.as_buffer())
                stream = gzip.open(data) if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b" else data
                part, size = [], 0
                for record in parse(path.as_py().rsplit("/", 1)[-1], stream):
                    part.append({k: v for k, v in record.items() if k in arrow.names})
                    size += 500 + len(part[-1].get("block") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(part, arrow)
                        part, size = [], 0
                yield pa.RecordBatch.from_pylist(part, arrow)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(rows, schema)


def read_arc(spark: SparkSession, folder: str, blocks: bool = True) -> DataFrame:
    """The records of all ARC files in a folder, converted to the terms of WARC.

    Without ``blocks`` the contents are measured but not returned.
    """
    return _read(spark, folder, arc_records, ARC_COLUMNS if blocks else ARC_COLUMNS.replace(", block binary", ""))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """What is known about the records of all WARC files in a folder, without their contents.

    A revisit takes the size of its payload from the record that it refers to, and
    ``original_head`` is the HTTP header of that record.
    """
    records = materialize(_read(spark, folder, warc_records, WARC_COLUMNS))
    original = records.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"),
        F.col("payload_bytes").alias("original_bytes"),
        F.col("http_head").alias("original_head"),
    )
    joined = records.join(original, "refers_to", "left")
    size = F.coalesce("payload_bytes", "original_bytes")
    return joined.withColumn("payload_bytes", size).drop("original_bytes")


def find_revisits(records: DataFrame, least_bytes: int, rank: Column) -> DataFrame:
    """Responses whose payload another one has as well, with that one's id, URI and date.

    Of equal payloads of at least ``least_bytes`` the response with the greatest ``rank`` is
    the one to keep; of equal ranks, that with the greatest id. The kept ones are found by an
    aggregate and stored, so that Spark can split a payload with very many copies in the join.
    """
    narrow = records.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes))
    best = F.struct(rank.alias("rank"), "record_id", "uri", "date")
    groups = narrow.groupBy("payload_digest").agg(F.max(best).alias("best"), F.count("*").alias("copies"))
    groups = materialize(groups.where("copies > 1").select("payload_digest", "best"))
    return (
        narrow.select("record_id", "payload_digest")
        .join(groups, "payload_digest")
        .where("record_id != best.record_id")
        .select(
            "record_id",
            F.col("best.record_id").alias("refers_to"),
            F.col("best.uri").alias("original_uri"),
            F.col("best.date").alias("original_date"),
        )
    )


def write_warc(records: DataFrame, revisits: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files to a new folder, one file for each task.

    A record found in ``revisits`` is written without its payload, as a reference to the one
    that has it. Each file is compressed as a whole.
    """
    joined = records.join(revisits, "record_id", "left")
    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.encode("http_head", "iso-8859-1")).otherwise(F.col("block"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def marked(column: str) -> Column:
        return F.concat(F.lit("<"), column, F.lit(">"))

    head = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", marked("record_id")),
        line("WARC-Date", "date"),
        line("WARC-Target-URI", "uri"),
        line("WARC-IP-Address", "ip"),
        line("WARC-Payload-Digest", "payload_digest"),
        F.when(F.col("truncated"), line("WARC-Truncated", F.lit("unspecified"))),
        F.when(again, line("WARC-Profile", F.lit(REVISIT_PROFILE))),
        line("WARC-Refers-To", marked("refers_to")),
        line("WARC-Refers-To-Target-URI", "original_uri"),
        line("WARC-Refers-To-Date", "original_date"),
        line("Content-Type", "content_type"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    text = F.concat(F.encode(head, "utf-8"), block).cast("string")
    joined.select(text).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def convert_arc(
    spark: SparkSession, source: str, target: str, least_bytes: int = 1000, rank: Column | None = None
) -> None:
    """Convert the ARC files of one folder to WARC files in a new one.

    Payloads of at least ``least_bytes`` are stored once, in the record with the greatest
    ``rank`` (a column of ``read_arc``; the latest date unless given). An archive is read whole
    by one task. Both formats keep their files at about a gigabyte or less.
    """
    revisits = find_revisits(read_arc(spark, source, blocks=False), least_bytes, F.col("date") if rank is None else rank)
    write_warc(read_arc(spark, source), revisits, target)

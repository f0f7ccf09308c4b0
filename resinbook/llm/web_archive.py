"""Converts legacy ARC web archives to WARC.

An ARC file starts with a version block, whose second line names the version:
version 1 gives every record five header fields, version 2 ten.  A record is
one header line, then as many bytes as its last field declares.  WARC wants
more than that, so identifiers, timestamps, record types and digests are
derived from the record itself; converting again gives the same archive.

Of records with equal payloads the one that ranks last becomes a ``response``
and the others ``revisit`` it.  Archives are written as text files whose rows
end with the two line breaks that end a WARC record, so Spark's own writer
makes valid files on any storage.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Header fields by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Records written to one file; files are read back whole.
FILE_RECORDS = 1_000
RECORD_END = "\r\n\r\n"
_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for URLs


def read_arc(content: bytes) -> Iterator[dict]:
    """The records of an ARC file, gzip members or plain, after its version block.

    Declared lengths are trusted over content, so payloads may hold anything.
    A header with too few fields, or a payload cut short, raises ValueError.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        if end == at:  # the line feed after a payload
            at += 1
            continue
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        parts = line.rsplit(" ", (len(fields) if fields else 5) - 1)
        if end < 0 or len(parts) < (len(fields) if fields else 5) or not parts[-1].isdigit():
            raise ValueError(f"no record header at byte {at}: {line[:80]!r}")
        start, at = end + 1, end + 1 + int(parts[-1])
        if at > len(content):
            raise ValueError(f"record at byte {start} is shorter than declared")
        if fields is None:
            fields = ARC_FIELDS[int(content[start:at].split(b" ", 1)[0])]
        else:
            yield dict(zip(fields, parts)) | {"payload": content[start:at]}


def warc_date(date: str) -> str:
    """``20240131235959`` as ``2024-01-31T23:59:59Z``; missing digits count as the earliest time."""
    digits = re.sub(r"[^0-9]", "", date)[:14]
    full = digits + "00000101000000"[len(digits):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


RECORD = "url string, ip string, date string, type string, digest string, record_id string, payload binary"


def parse_arcs(archives: DataFrame) -> DataFrame:
    """One row per ARC record, from whole files in the binary column ``content``."""
    names = [f.split()[0] for f in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 6 + [pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for r in read_arc(content.as_py() or b""):
                    date, digest = warc_date(r["date"]), payload_digest(r["payload"])
                    rows.append((r["url"], r["ip"], date, r["type"], digest,
                                 f"urn:uuid:{uuid.uuid5(_SPACE, ' '.join((r['url'], date, digest)))}", r["payload"]))
                    size += len(r["payload"])
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.select("content").mapInArrow(run, RECORD)


def warc_records(records: DataFrame, rank: Column) -> DataFrame:
    """The column ``value``: one WARC record per row of ``records``, without its
    ending.  Of records with one digest, that with the largest (``rank``,
    record id) holds the payload."""
    records = records.withColumn("_rank", F.struct(rank.alias("rank"), "record_id"))
    originals = (records.groupBy("digest").agg(F.max("_rank").alias("_original"), F.count(F.lit(1)).alias("_n"))
                 .filter("_n > 1").select("digest", "_original"))
    linked = records.join(originals, "digest", "left")
    original = F.col("_original").isNull() | (F.col("_rank") == F.col("_original"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(original, "response").otherwise("revisit")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.nullif("ip", F.lit("0.0.0.0"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(~original, F.concat(F.lit("<"), "_original.record_id", F.lit(">")))),
        line("WARC-Profile", F.when(~original, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("Content-Type", F.col("type")),
        line("Content-Length", F.when(original, F.length("payload")).otherwise(F.lit(0)).cast("string")), F.lit("\r\n"))
    body = F.when(original, F.col("payload")).otherwise(F.lit(b""))
    return linked.select(F.concat(header.cast("binary"), body).cast("string").alias("value"))


def write_warcs(records: DataFrame, path: str) -> None:
    """Writes the rows of ``warc_records`` as gzip-compressed archives into a new folder."""
    (records.write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, content block) of each record of a WARC file."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, content[start:at]
        if content[at:at + 4] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} has no ending at byte {at}")
        at += 4


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """url, record_id, record_type, digest, refers_to and payload_bytes of every
    record; the payload is checked against its digest.  For a revisit,
    payload_bytes is the length of the payload it refers to."""
    names = ["url", "record_id", "record_type", "digest", "refers_to", "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in read_warc(content.as_py()):
                    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                    if kind == "response" and payload_digest(block) != digest:
                        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
                    rows.append((fields.get("warc-target-uri"), fields["warc-record-id"][1:-1], kind, digest,
                                 fields.get("warc-refers-to", "")[1:-1] or None, len(block)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.string() if i < 5 else pa.int64()) for i, c in enumerate(zip(*rows))], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    found = files.select("content").mapInArrow(
        run, "url string, record_id string, record_type string, digest string, refers_to string, bytes long")
    return found


def with_originals(records: DataFrame) -> DataFrame:
    """Adds ``payload_bytes`` and ``original_url``, for revisits those of the record they refer to."""
    # A record that was archived twice is one original.
    original = (records.filter("record_type = 'response'").groupBy(F.col("digest").alias("_digest"))
                .agg(F.max("bytes").alias("_bytes"), F.max("url").alias("_url")))
    revisits = records.filter("record_type = 'revisit'")
    linked = revisits.join(original, F.col("digest") == F.col("_digest"))
    own = records.filter("record_type = 'response'")
    return (own.withColumns({"payload_bytes": F.col("bytes"), "original_url": F.lit(None).cast("string")})
            .union(linked.select(*records.columns, "_bytes", "_url")).drop("bytes"))


def convert(archives: DataFrame, path: str, rank: Column) -> DataFrame:
    """Converts ARC files to WARC files in the new folder ``path`` and returns what those hold."""
    write_warcs(warc_records(parse_arcs(archives), rank), path)
    return with_originals(read_warcs(archives.sparkSession, path))

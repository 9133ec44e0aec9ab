"""Web archives (WARC): write records, read them back, and put captures together.

Spark's text sink and source do the file work, so archives can lie in any store
that Spark reaches.  A record is found by its length, never by its content, so
payloads may hold anything, other archives included.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm.workers import prepare_workers

_VERSION = "WARC/1."
_END = "\r\n\r\n"
_BATCH_BYTES = 8 << 20
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "date": "WARC-Date", "concurrent_to": "WARC-Concurrent-To", "refers_to": "WARC-Refers-To",
            "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type"}


def sha1_base32(content: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write payload digests."""
    digest = F.sha1(content)
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(captures: DataFrame, id_column: str, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to`` to captures with a binary ``payload``.

    Of captures with equal payloads of at least ``least_bytes``, the one with the
    largest id keeps its payload and the others refer to it.  All others have a
    null ``refers_to``.  A null payload is empty.
    """
    digested = captures.withColumn("payload_digest", sha1_base32(F.coalesce("payload", F.lit(b""))))
    size = F.octet_length(F.coalesce("payload", F.lit(b"")))
    last = (digested.where(size >= least_bytes).groupBy("payload_digest")
            .agg(F.max(id_column).alias("_last"), F.count("*").alias("_copies")).where("_copies > 1").drop("_copies"))
    other = F.when((F.col("_last") != F.col(id_column)) & (size >= least_bytes), F.col("_last"))
    return digested.join(last, "payload_digest", "left").withColumn("refers_to", other).drop("_last")


def write_archive(records: DataFrame, path: str) -> None:
    """Write gzip archives with one WARC record per row to the new folder ``path``.

    ``records`` has the columns of ``_HEADERS`` (null: no such header) and the
    binary ``block`` (null: empty).
    """
    block = F.coalesce("block", F.lit(b""))
    headers = [F.concat(F.lit(f"{name}: "), F.regexp_replace(F.col(column), r"[\r\n]+", " "), F.lit("\r\n"))
               for column, name in _HEADERS.items()]
    record = F.concat(F.lit(f"{_VERSION}1\r\n"), *(F.coalesce(h, F.lit("")) for h in headers),
                      F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block.cast("string"))
    records.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from file contents cut at every ``WARC/1.``."""
    held = bytearray()
    end = needed = 0
    for part in parts:
        if held:
            held += _VERSION.encode()
        held += part
        if not held:
            continue
        if not needed:
            end = held.find(_END.encode())
            if end < 0:
                continue
            headers = _headers(bytes(held[:end]))
            needed = end + len(_END) + int(headers["content-length"])
        if len(held) >= needed:
            yield headers, bytes(held[end + len(_END):needed])
            held, needed = bytearray(), 0
    if held:
        raise ValueError("an archive ends inside a record")


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of gzip archives: the columns of ``_HEADERS``, ``block`` without the payload, and the payload.

    ``payload`` is what follows the HTTP headers in HTTP records, else null; with
    ``payloads=False`` it is left out, and only ``payload_bytes`` and ``read_digest``
    tell of it.  ``read_digest`` is computed from the payload as it was read, while
    ``payload_digest`` is what the record's header says.
    Each file is read by one task, record by record.  A broken file is an error.
    """
    prepare_workers(spark)
    names = [*_HEADERS, "block", "payload", "payload_bytes", "read_digest"]
    schema = pa.schema([*((n, pa.string()) for n in _HEADERS), ("block", pa.binary()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("read_digest", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        held = 0
        for headers, block in _records(part.as_py() for batch in batches for part in batch.column("value")):
            row = {column: headers.get(name.lower()) for column, name in _HEADERS.items()}
            if (row["content_type"] or "").startswith("application/http"):
                head, found, payload = block.partition(_END.encode())
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                row |= {"block": head + found, "payload_bytes": len(payload), "read_digest": f"sha1:{digest}"}
                if payloads:
                    row["payload"] = payload
            else:
                row["block"] = block
            rows.append(row)
            held += len(row["block"]) + len(row.get("payload") or b"")
            if held > _BATCH_BYTES or len(rows) >= 5000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    types = ", ".join(f"{n} {'bigint' if n == 'payload_bytes' else 'binary' if n in ('block', 'payload') else 'string'}"
                      for n in names)
    lines = spark.read.option("lineSep", _VERSION).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(run, types)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``request`` and ``metadata``.

    Requests and metadata belong to the record that their ``concurrent_to`` names.
    A response or revisit without them has nulls there, and they have a null
    response if it is missing.  Of several of a kind the one with the smallest
    record id is taken.  ``metadata`` also has its fields as a map.
    """
    records = records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id"))

    def first(*types: str) -> Column:
        fields = F.struct("record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest",
                          "payload_bytes", "read_digest", "block", "payload")
        return F.min(F.when(F.col("record_type").isin(*types), fields))

    lines = F.filter(F.split(F.col("metadata.block").cast("string"), "\r\n"), lambda line: line != "")
    fields = F.transform(lines, lambda line: F.struct(
        F.lower(F.substring_index(line, ": ", 1)).alias("key"),
        F.when(F.instr(line, ": ") > 0, F.substring(line, F.instr(line, ": ") + 2, F.length(line))).alias("value")))
    return (records.where(F.col("record_type").isin("response", "revisit", "request", "metadata"))
            .groupBy("capture_id")
            .agg(first("response", "revisit").alias("response"), first("request").alias("request"),
                 first("metadata").alias("metadata"))
            .withColumn("metadata", F.col("metadata").withField("fields", fields)))


def follow_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the response record that a revisit refers to; null for others and if it is missing."""
    originals = captures.where("response.record_type = 'response'").select(
        F.col("response.record_id").alias("_original"), F.col("response").alias("original"))
    return captures.join(originals, F.col("response.refers_to") == F.col("_original"), "left").drop("_original")

"""Read and write deduplicated web archives (WARC 1.1), in which duplicate payloads become revisit records.

A captures table has `capture_id`, `url`, `captured_at` (UTC, e.g. `2024-01-31T08:00:00Z`), `http_head` (the status
line, headers and terminating blank line) and `payload`. `resolve_revisits(read_records(...))` reconstructs this table,
so archives can be merged and deduplicated again. Duplicate detection shuffles only the headers by digest.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    count,
    isnull,
    lit,
    lpad,
    make_valid_utf8,
    regexp_extract_all,
    sha1,
    struct,
    transform,
    translate,
    unhex,
)

from takthouse.errors import DataQualityError
from takthouse.llm.workers import prepare_workers
from takthouse.operators.skew import join_aggregate
from takthouse.session import materialize

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Defaults for null capture fields.
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
PLAIN_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Used to translate the base-32 digits from `conv` to the RFC 4648 Base32 alphabet.
BASE32_HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_COLUMNS = {
    "archive": "string",
    "record_id": "string",
    "record_type": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "capture_id": "string",
    "url": "string",
    "captured_at": "string",
    "http_head": "binary",
    "payload": "binary",
}
BYTES_PER_BATCH = 8 << 20


def write_deduplicated(
    captures: DataFrame, folder: str, *, min_payload_bytes: int = 0, gzip_level: int = 3
) -> None:
    """Write one record per capture to `.warc.gz` files in a new `folder`, recomputing IDs, digests and lengths.

    Among captures sharing a payload of at least `min_payload_bytes`, the one with the smallest `capture_id` (nulls
    last) becomes the response and the rest become revisits. Null payloads are written as empty, and other nulls use
    the defaults above. Exact duplicate rows produce identical records. Other columns are ignored.
    """
    spark = captures.sparkSession
    prepare_workers(spark)
    records = _with_identity(captures)
    revisits = _find_revisits(
        records.filter(F.length("payload") >= min_payload_bytes).select("identity")
    )
    members = records.join(revisits, "identity", "left").mapInArrow(
        partial(_serialize_batches, level=gzip_level), "bytes binary"
    )
    # Spark's built-in writer supports every file system and never commits output from a failed attempt.
    members.select(col("bytes").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    _rename_part_files(spark, folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the `.warc.gz` files in `folder`. Files of any size are streamed; corrupt files raise.

    Returns the capture columns plus `archive`, `record_id`, `record_type`, `refers_to` (a record ID) and the
    `payload_digest` declared in the header. A non-HTTP block is returned in full as the payload.
    """
    prepare_workers(spark)
    chunks = spark.read.text(
        folder, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    chunks = chunks.select("_metadata.file_path", col("value").cast("binary"))
    records = chunks.mapInArrow(
        _parse_archives,
        ", ".join(f"{name} {dtype}" for name, dtype in RECORD_COLUMNS.items()),
    )
    return records.withColumn("capture_id", col("capture_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return the response and revisit records, filling each revisit's `inherited` columns from its original.

    The original is the response with the same payload digest and the smallest `capture_id` across all archives.
    Its ID is added as `original_id`. Unmatched revisits are kept, with nulls in these columns.
    """
    responses = records.filter(col("record_type") == "response")
    originals = responses.groupBy("payload_digest").agg(
        F.min(
            struct(
                isnull("capture_id"), col("capture_id").alias("original_id"), *inherited
            )
        ).alias("first")
    )
    originals = originals.select(
        "payload_digest", *(f"first.{name}" for name in ("original_id", *inherited))
    )
    revisits = records.filter(col("record_type") == "revisit").drop(
        "original_id", *inherited
    )
    resolved = join_aggregate(revisits, originals, ["payload_digest"], "left")
    return responses.withColumn("original_id", lit(None).cast("long")).unionByName(
        resolved
    )


def sha1_base32(data: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest of a binary column, as used in WARC but without the `sha1:` prefix."""
    forty_bit_chunks = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    digits = transform(
        forty_bit_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(array_join(digits, ""), BASE32_HEX_ALPHABET, BASE32_ALPHABET)


def _with_identity(captures: DataFrame) -> DataFrame:
    payload = coalesce("payload", lit(b""))
    identity = struct(
        unhex(sha1(payload)).alias("digest"),
        isnull("capture_id").alias("unnumbered"),
        "capture_id",
        make_valid_utf8(coalesce("captured_at", lit(UNKNOWN_TIME))).alias(
            "captured_at"
        ),
        make_valid_utf8(coalesce("url", lit(UNKNOWN_URL))).alias("url"),
    )
    http_head = coalesce("http_head", lit(PLAIN_HTTP_HEAD))
    return captures.select(
        identity.alias("identity"),
        http_head.alias("http_head"),
        payload.alias("payload"),
    )


def _find_revisits(identities: DataFrame) -> DataFrame:
    """Map the `identity` of each capture with a duplicate payload to the identity of its `original`."""
    headers = materialize(identities, "capture-headers").withColumn(
        "digest", col("identity.digest")
    )
    originals = headers.groupBy("digest").agg(
        F.min("identity").alias("original"), count("*").alias("captures")
    )
    duplicates = join_aggregate(
        headers, originals.filter("captures > 1"), ["digest"], "inner"
    )
    revisits = duplicates.filter(col("identity") != col("original")).select(
        "identity", "original"
    )
    return materialize(revisits.distinct(), "revisits")


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [
            _gzip_member(_serialize_record(**capture), level)
            for capture in batch.to_pylist()
        ]
        yield pa.record_batch({"bytes": pa.array(members, pa.binary())})


def _serialize_record(
    identity: dict, http_head: bytes, payload: bytes, original: dict | None
) -> bytes:
    block = http_head if original else http_head + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(identity),
        "WARC-Date": _escape_header_value(identity["captured_at"]),
        "WARC-Target-URI": _escape_header_value(identity["url"]),
        "WARC-Payload-Digest": _format_digest(identity["digest"]),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Capture-ID": identity["capture_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _escape_header_value(original["url"]),
            "WARC-Refers-To-Date": _escape_header_value(original["captured_at"]),
            "WARC-Truncated": "length",
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _record_id(identity: dict) -> str:
    name = f"{identity['url']} {identity['captured_at']} {identity['capture_id']} {identity['digest'].hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _escape_header_value(value: str) -> str:
    return quote(value, safe="%:/?#[]@!$&'()*+,;=")


def _gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member, omitting the trailing zero byte that the text writer adds as a separator.

    A member ends with the most significant byte of its uncompressed size. That byte is nonzero for records of 16 MiB
    or more, so an empty member is appended to supply the zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    fs = path_cls(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for part_file in (status.getPath() for status in fs.listStatus(path_cls(folder))):
        name = part_file.getName()
        if name.endswith(".txt") and not fs.rename(
            part_file, path_cls(folder, name.removesuffix(".txt") + ".warc.gz")
        ):
            raise OSError(f"{name} in {folder} could not be named as an archive.")


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse blank-line-delimited chunks into batches of WARC records.

    Spark never splits a gzip file, so each file's chunks arrive contiguously and in order.
    """
    schema = pa.schema(RECORD_COLUMNS)
    records = []
    batch_bytes = 0
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for archive, archive_rows in groupby(rows, key=itemgetter(0)):
        for fields, block in _split_records(archive, map(itemgetter(1), archive_rows)):
            records.append(_record_to_row(archive, fields, block))
            batch_bytes += len(block) + sum(map(len, fields.values()))
            if batch_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _split_records(
    archive: str, chunks: Iterator[bytes]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record.

    Blocks are read by Content-Length, so they may contain blank lines or even entire records.
    """
    remainder = b""
    while (header := remainder or next(chunks, None)) is not None:
        if not header.strip():
            continue
        version, *lines = header.strip().decode(errors="replace").split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise DataQualityError(
                f"{archive} has {version[:40]!r} where a record with its length should begin."
            )
        length = int(fields["content-length"])
        buffer = bytearray()
        while len(buffer) <= length:
            if (chunk := next(chunks, None)) is None:
                raise DataQualityError(
                    f"{archive} ends within record {fields.get('warc-record-id')}."
                )
            buffer += chunk + BLANK_LINE
        yield fields, bytes(buffer[:length])
        remainder = bytes(buffer[length:]).strip()


def _record_to_row(archive: str, fields: dict[str, str], block: bytes) -> dict:
    head, blank_line, payload = block.partition(BLANK_LINE)
    is_http = blank_line and fields.get("content-type", "").startswith(
        "application/http"
    )
    return {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "capture_id": fields.get("capture-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "http_head": head + blank_line if is_http else None,
        "payload": payload if is_http else block,
    }

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from takthouse.definitions import get_definition
from takthouse.llm import warc
from takthouse.llm.jobs import archive_pages
from tests.comparison import assert_same_rows, values
from tests.llm.corpora import run_sql

CAPTURE_SCHEMA = (
    "capture_id long, url string, captured_at string, http_head binary, payload binary"
)


def read_warc_records(folder) -> dict[int, tuple[dict, bytes]]:
    """Parse each capture's header and block without the warc module, expecting one record per gzip member."""
    records = {}
    for data in (path.read_bytes() for path in folder.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(data)
            data = decompressor.unused_data
            assert decompressor.eof
            if record:
                header, _, rest = record.partition(b"\r\n\r\n")
                version, *lines = header.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                assert (
                    version == "WARC/1.1"
                    and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
                )
                records[int(fields["Capture-ID"])] = fields, rest[:-4]
    return records


def make_captures_df(spark, payloads: dict[int | None, bytes | None]):
    rows = [
        (capture_id, f"https://site.example/{capture_id}", None, None, body)
        for capture_id, body in payloads.items()
    ]
    return spark.createDataFrame(rows, CAPTURE_SCHEMA)


def test_archived_pages_match_reference_sql(large, corpus):
    assert_same_rows(
        archive_pages(large, corpus), run_sql(get_definition("page_revisits"), corpus)
    )


def test_revisit_omits_payload_and_references_original(spark, tmp_path):
    captures_df = make_captures_df(
        spark,
        {9: b"repeated", 4: b"repeated", 1: b"ab", 2: b"ab", 3: b"z" * (17 << 20)},
    )
    warc.write_deduplicated(captures_df, str(tmp_path / "out"), min_payload_bytes=3)
    records = read_warc_records(tmp_path / "out")
    assert [
        capture_id
        for capture_id, (fields, _) in records.items()
        if fields["WARC-Type"] == "revisit"
    ] == [9]
    assert len({fields["WARC-Record-ID"] for fields, _ in records.values()}) == 5
    (revisit, block), (original, _) = records[9], records[4]
    assert block == warc.PLAIN_HTTP_HEAD
    assert revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "https://site.example/4"
    assert revisit["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]
    for fields, block in records.values():
        assert (
            fields["WARC-Block-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        )


def test_binary_payloads_round_trip_through_archive_merge(
    spark, tmp_path, tiny_batches
):
    binary = bytes(range(256)) * 3 + b"\r\n\r\n\xff\r\n"
    crawls = {
        "one": {5: binary, 6: binary, 7: None},
        "two": {2: binary, 8: b"", None: binary},
    }
    for name, payloads in crawls.items():
        warc.write_deduplicated(
            make_captures_df(spark, payloads), str(tmp_path / "crawls" / name)
        )
    merged_df = warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path / "crawls" / "*"))
    )
    warc.write_deduplicated(merged_df, str(tmp_path / "merged"))
    reloaded_df = warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path / "merged"))
    )
    assert values(reloaded_df, "capture_id", "original_id", "payload") == [
        (None, 2, binary),
        (2, None, binary),
        (5, 2, binary),
        (6, 2, binary),
        (7, None, b""),
        (8, 7, b""),
    ]


def test_reads_third_party_records_and_keeps_unresolved_revisits(spark, tmp_path):
    # Simulate an archive written by another crawler.
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 8\r\n\r\nsome: 1\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:GONE\r\nContent-Length: 0\r\n\r\n",
    ]
    (tmp_path / "other.warc.gz").write_bytes(
        gzip.compress(b"".join(record + b"\r\n\r\n" for record in records))
    )
    records_df = warc.read_records(spark, str(tmp_path))
    assert values(records_df, "record_type", "payload") == [
        ("revisit", b""),
        ("warcinfo", b"some: 1\n"),
    ]
    assert values(
        warc.resolve_revisits(records_df), "record_type", "original_id", "payload"
    ) == [("revisit", None, None)]


@pytest.mark.parametrize(
    "content", [b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort", b"no archive"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    # The content is intentionally malformed.
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match="broken.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_digest_uses_standard_base32(spark):
    digest = spark.range(1).select(warc.sha1_base32(lit(b"abc"))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()

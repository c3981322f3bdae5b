import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from postsieve.llm.warc_reader import read_archives
from postsieve.llm.warc_writer import write_archives
from tests.llm.support import generate_prose


def member(payload: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n x:y\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def payloads(spark, archive_dir, **options) -> list[bytes]:
    return [
        row.payload
        for row in sorted(read_archives(spark, str(archive_dir), **options).collect())
    ]


def test_pages_round_trip_regardless_of_split_size(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    html = {n: generate_prose(n, 10 * n) for n in range(60)}
    html |= {
        70: large_html,
        71: large_html,
        72: large_html,
        73: small_html,
        74: small_html,
        75: None,
        76: "",
        -1: generate_prose(1, 100_000),
    }
    html[77] = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    urls = {70: None, 71: "http://a.example/ü b\r\nWARC-Type: x"}
    rows = [
        (n, urls.get(n, f"http://a.example/{n}"), text, "x", "y")
        for n, text in html.items()
    ]
    rows += [rows[3], (None, None, large_html, "x", "y")]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, text string, digest string"
    )
    archive_dir = str(tmp_path / "50% of a crawl")
    archives = write_archives(pages_df, archive_dir).collect()
    assert sum(archive.records for archive in archives) == len(html)
    for split_bytes in (2**26, 7001):
        records = read_archives(spark, archive_dir, split_bytes).collect()
        records_by_id = {
            int(record.record_id.rpartition(":")[2]): record for record in records
        }
        assert len(records) == len(records_by_id) == len(html)
        for n, record in records_by_id.items():
            payload = (html[n] or "").encode()
            assert (record.payload_bytes, record.payload_digest) == (
                len(payload),
                hashlib.sha1(payload).hexdigest(),
            )
            expected = (
                ("revisit", records_by_id[72].record_id, None)
                if n in (70, 71)
                else ("response", None, payload)
            )
            assert (record.record_type, record.refers_to, record.payload) == expected
    assert (records_by_id[70].url, records_by_id[71].url) == (
        "about:blank",
        "http://a.example/%C3%BC%20b%0D%0AWARC-Type:%20x",
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_record_is_assigned_to_split_containing_its_first_byte(spark, tmp_path):
    gzip_member = member(b"payload")
    (tmp_path / "a.warc.gz").write_bytes(gzip_member * 6)
    (tmp_path / "empty.warc.gz").touch()
    for split_bytes in (len(gzip_member) - 1, len(gzip_member), len(gzip_member) + 1):
        assert payloads(spark, tmp_path, split_bytes=split_bytes) == [b"payload"] * 6


def test_magic_bytes_and_nested_archives_in_payloads_are_not_parsed_as_records(
    spark, tmp_path
):
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(500)) for _ in range(300))
    contents = [
        b"first",
        b"\x1f\x8b\x08" * 3000,
        nested_archive,
        gzip.compress(b"no record") * 200,
        nested_archive[:5000],
        b"last",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(content, level=0) for content in contents)
    )
    assert payloads(spark, tmp_path, split_bytes=5000) == contents


def test_corrupt_record_fails_job_unless_skipping_is_enabled(spark, tmp_path):
    rng = random.Random(0)
    contents = [rng.randbytes(2000) for _ in range(100)]
    gzip_members = [member(content) for content in contents]
    # Truncate one record to simulate corruption.
    gzip_members[50] = gzip_members[50][:-20]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip_members))
    with pytest.raises(PythonException, match="no whole gzipped WARC record"):
        payloads(spark, tmp_path, split_bytes=20_000)
    assert payloads(spark, tmp_path, skip_damage=True) == contents[:50] + contents[51:]

"""Read gzipped WARC archives in parallel byte-range splits, without an index.

Each task scans its split for the gzip magic number, and accepts a candidate only if it decompresses to a WARC header
and a block of the declared length, with a valid checksum. A task owns the records that start in its split, and reads
past the split boundary to finish the last one.

A payload that is itself an archive may be stored uncompressed and be mistaken for records. A DEFLATE stored block
ends within 64 KiB, so a task accepts a sync point only if valid records continue from it for longer than that,
or to the end of the file. Empty files and folders produce no rows.
"""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from postsieve.llm.batches import Batches, rows_to_columns, map_batches, iter_rows
from postsieve.llm.corpus import stored
from postsieve.storage.folders import Folder, to_arrow_uri

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, url string, date string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_STORED_BLOCK_BYTES = 2**16
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13
_BATCH_BYTES = 2**22


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    skip_damage: bool = False,
) -> DataFrame:
    """Read a folder's ``*.warc.gz`` files into ``RECORD_SCHEMA`` rows. Each record must be its own gzip member.

    ``payload`` is the block without any HTTP header; ``payload_digest`` is its SHA-1 in hex. A revisit has no payload
    and takes its size and digest from its headers. Corrupt data fails the job unless ``skip_damage`` is set, in which
    case it is skipped and records in the preceding 64 KiB may also be lost. The default split size is between
    1 and 64 MiB, chosen so that every core gets several splits.
    """
    folder = Folder.for_job(spark, "archives", path)
    if split_bytes is None:
        split_bytes = min(
            max(folder.size() // (4 * spark.sparkContext.defaultParallelism), 2**20),
            2**26,
        )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder.uri())
    )
    file_expr = f"substring(path, {len(folder.uri()) + 2}) AS file"
    start_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = stored(
        files.where("length > 0").selectExpr(file_expr, start_expr), "archive_ranges"
    )
    task_splits = splits.repartitionByRange(max(splits.count(), 1), "file", "start")
    return map_batches(
        task_splits,
        partial(_read, to_arrow_uri(folder.uri()), split_bytes, skip_damage),
        RECORD_SCHEMA,
    )


class _Record(NamedTuple):
    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class _ArchiveReader:
    def __init__(self, path: str, file: pa.NativeFile):
        self._path = path
        self._file = file
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int, skip_damage: bool) -> Iterator[_Record]:
        """Yield the records that start in a byte range.

        Reading continues past the range as far as the next task needs to verify its sync point, so that this task
        reports any corruption that would make the next one skip records.
        """
        offset, lookahead = 0, deque()
        if start:
            lookahead = self._synchronise(start, end)
            offset = lookahead[0].start if lookahead else self._size
        read_limit = self._size
        while offset < read_limit:
            record = lookahead.popleft() if lookahead else self._record_at(offset)
            if record is None:
                if not skip_damage:
                    raise ValueError(
                        f"{self._path} has no whole gzipped WARC record at byte {offset}."
                    )
                lookahead = self._synchronise(offset + 1, end)
                offset = lookahead[0].start if lookahead else self._size
                continue
            if offset < end:
                yield record
            else:
                read_limit = min(read_limit, offset + _STORED_BLOCK_BYTES)
            offset = record.end

    def _synchronise(self, start: int, end: int) -> deque[_Record]:
        """Return the first verified record that starts in a byte range, followed by the records read to verify it."""
        for candidate in self._magic_numbers(start, min(end, self._size)):
            records, offset = deque(), candidate
            while record := self._record_at(offset):
                records.append(record)
                offset = record.end
                if offset >= min(candidate + _STORED_BLOCK_BYTES, self._size):
                    return records
        return deque()

    def _magic_numbers(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _READ_BYTES // 2):
            data = self._read(
                offset, min(_READ_BYTES // 2, end - offset) + len(GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, data)
            )

    def _record_at(self, start: int) -> _Record | None:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            data = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
            offset += len(data) - len(decompressor.unused_data)
        header, _, body = bytes(content).partition(_BLANK_LINE)
        fields = _fields(header)
        length = _parse_int(fields.get("content-length"))
        if length is None or "warc-type" not in fields or body[length:] != _BLANK_LINE:
            return None
        return _Record(start, offset, fields, body[:length])

    def _read(self, offset: int, size: int) -> bytes:
        if offset < self._buffer_start or min(
            offset + size, self._size
        ) > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + size
        ]


def _read(folder: str, split_bytes: int, skip_damage: bool, batches: Batches):
    for path, start in (row for batch in batches for row in iter_rows(batch)):
        filesystem, file_path = FileSystem.from_uri(f"{folder}/{quote(path)}")
        rows, buffered_bytes = [], 0
        with filesystem.open_input_file(file_path) as file:
            for record in _ArchiveReader(path, file).records(
                start, start + split_bytes, skip_damage
            ):
                rows.append(
                    (
                        path,
                        record.start,
                        *_parse_record_fields(record.fields, record.block),
                    )
                )
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
        yield rows_to_columns(rows)


def _parse_record_fields(fields: dict[str, str], block: bytes) -> tuple:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    if fields["warc-type"] == "revisit":
        size = _parse_int(_fields(http_header).get("content-length"))
        content = size, _sha1_hex(fields.get("warc-payload-digest", "")), None
    else:
        content = len(payload), hashlib.sha1(payload).hexdigest(), payload
    record_id, refers_to = (
        fields.get(name, "").strip("<>") or None
        for name in ("warc-record-id", "warc-refers-to")
    )
    return (
        fields["warc-type"],
        record_id,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        refers_to,
        *content,
    )


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, keyed by lower-case name. Continuation lines are unfolded."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def _sha1_hex(digest: str) -> str | None:
    """Normalise a ``sha1:`` digest to hex. Base32 is the convention, but some tools write hex."""
    if match := re.fullmatch("sha1:([a-z2-7]{32})", digest, re.IGNORECASE):
        return base64.b32decode(match[1], casefold=True).hex()
    match = re.fullmatch("sha1:([0-9a-f]{40})", digest.lower())
    return match and match[1]

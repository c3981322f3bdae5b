"""Write web pages as WARC 1.1 archives (ISO 28500), one gzip member per record, with revisit records for duplicates.

Null html becomes an empty payload, and a null URL becomes ``about:blank``. Whitespace, control and non-ASCII
characters in a URL are percent-encoded. Input rows follow the ``corpus`` conventions, with ``page_id`` as the id and
``html`` as the text. An empty table produces no archive.
"""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.batches import Batches, split_batches, map_batches, iter_rows
from postsieve.llm.corpus import deduplicate_by_id, stored
from postsieve.scale.joins import lookup
from postsieve.storage.folders import Folder, to_arrow_uri

RECORD_ID_PREFIX = "urn:postsieve:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_BYTES = 2**22


def write_archives(
    pages: DataFrame,
    out_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    id_prefix: str = RECORD_ID_PREFIX,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new folder; return each file's ``path`` and ``records``.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the largest id is written as
    a response. The others become revisit records, which reference it and keep only the HTTP header. A record's id is
    ``id_prefix`` followed by the page id. Each task writes one archive to a temporary file and renames it on
    completion, so retries are idempotent. Executors access the folder through ``pyarrow.fs``.
    """
    folder = Folder.for_job(pages.sparkSession, "archives", out_dir)
    if folder.find("*"):
        raise FileExistsError(f"{out_dir} is not empty.")
    columns = (
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(coalesce(html, '')) AS text",
    )
    pages = deduplicate_by_id(pages.selectExpr(*columns), "page_id")
    records = lookup(pages, _find_revisits(pages, min_revisit_bytes), "page_id")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_partition,
        to_arrow_uri(folder.uri()),
        partial(_serialise_record, id_prefix, date),
    )
    archives = stored(
        map_batches(records, write_fn, "path string, records bigint"), "archive_list"
    )
    folder.mark("_SUCCESS")
    return archives


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate page with the id and URL of its original. Shuffles digests rather than payloads."""
    large_pages = pages.where(f"length(text) >= {min_bytes}")
    digests = stored(
        large_pages.selectExpr("page_id", "url", "unhex(sha2(text, 256)) AS digest"),
        "payload_digests",
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.expr("max(struct(page_id, url)) AS original"),
            F.expr("count(*) AS copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "digest", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    duplicates = lookup(digests.drop("url"), originals, "digest", "inner").where(
        "page_id != original_id"
    )
    return duplicates.select("page_id", "original_id", "original_url")


def _write_partition(folder: str, record, batches: Batches):
    rows = (
        row
        for block in split_batches(batches, _BLOCK_BYTES)
        for row in iter_rows(block)
    )
    first_row = next(rows, None)
    if first_row is None:
        return
    task_context = TaskContext.get()
    filesystem, path = FileSystem.from_uri(folder)
    file_name = f"part-{task_context.partitionId():06d}.warc.gz"
    temp_path = f"{path}/.{file_name}.attempt-{task_context.taskAttemptId()}"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BLOCK_BYTES
    ) as archive:
        for record_count, row in enumerate(chain([first_row], rows), 1):
            archive.write(gzip.compress(record(*row), compresslevel=6, mtime=0))
    filesystem.move(temp_path, f"{path}/{file_name}")
    yield [f"{folder}/{file_name}"], [record_count]


def _serialise_record(
    id_prefix, date, page_id, url, payload, original_id, original_url
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{id_prefix}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    }
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{id_prefix}{original_id}>",
            "WARC-Refers-To-Target-URI": _encode_uri(original_url),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _encode_uri(url: bytes | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"

"""Load user-supplied host, allowlist and greylist files as payloads.

Tasks open the files directly through ``pyarrow.fs``. Large files are split into byte ranges, and each task reads the
lines that start in its range, so it holds at most one range and one line in memory.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from postsieve.functions.encodings import decode_in_jvm
from postsieve.functions.sql import literal
from postsieve.scale.joins import union_all
from postsieve.scale.stages import pin_measured
from postsieve.sources.feeds import Feed, Feeds
from postsieve.sources.fetches import Fetches
from postsieve.storage.folders import Folder, to_arrow_uri

FILE_TYPES = ("file", "whitelist_file", "greylist_file")
FILE_NAME_EXPR = "concat(payload_id, '.txt')"
PART_BYTES = 2**23
# A local allowlist or greylist file replaces the corresponding remote list.
_REPLACED_TYPES = {"whitelist_file": "whitelist", "greylist_file": "greylist"}
_LINE_END = rb"\n|\r(?=[^\n])"
_READ_CHUNK_BYTES = 2**16

# Pickle this module by value so that executors do not need to import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_local_file(fetches: Fetches, feed_type: str, file: Folder) -> Fetches:
    """Add a required UTF-8 file of one of the ``FILE_TYPES`` as a feed that runs before all others.

    The feed and its single payload are assigned a negative ID.
    """
    if file.exists() and not file.is_file():
        raise ValueError(f"{file.path} must be a single file.")
    feed = Feed(
        min([0, *(feed.feed_id for feed in fetches.feeds)]) - 1, file.path, feed_type
    )
    other_fetches = fetches.without(
        fetches.feeds.of_type(_REPLACED_TYPES.get(feed_type))
    )
    id_exprs = ", ".join(
        f"{feed.feed_id}L AS {name}" for name in ("payload_id", "poll_id", "feed_id")
    )
    expected = file.spark.sql(
        f"SELECT {id_exprs}, 1 AS round_no, now() AS fetched_at, {literal(file.name)} AS file"
    )
    feeds = replace(other_fetches.feeds, members=(feed, *other_fetches.feeds))
    return _with_files(replace(other_fetches, feeds=feeds), expected, file.parent)


def with_file_folder(fetches: Fetches, folder: Folder) -> Fetches:
    """Read the bodies of all file feeds from a folder, and exclude the remote allowlists and greylists.

    File names are derived from the payloads with ``FILE_NAME_EXPR``, so the folder is never listed.
    A missing file produces a null body, which decoding reports as missing unless the feed is optional.
    """
    fetches = fetches.without(fetches.feeds.of_type(*_REPLACED_TYPES.values()))
    is_file_feed = fetches.feeds.of_type(*FILE_TYPES).condition
    expected = (
        fetches.payloads.where(is_file_feed)
        .selectExpr("* EXCEPT (body)", f"{FILE_NAME_EXPR} AS file")
        .distinct()
    )
    return _with_files(
        replace(fetches, payloads=fetches.payloads.where(f"NOT {is_file_feed}")),
        expected,
        folder,
    )


def _with_files(fetches: Fetches, expected: DataFrame, folder: Folder) -> Fetches:
    """Add each expected ``file`` in the folder: small files as whole payloads, and large ones as ``parts``."""
    uri = to_arrow_uri(folder.uri())
    with_sizes = expected.mapInArrow(
        partial(_add_sizes, uri), f"{expected.schema.toDDL()}, size bigint"
    )
    split = f"coalesce(size > {PART_BYTES}, false) AND {_filter_splittable_feeds(fetches.feeds).condition} AS split"
    part_no = (
        f"explode(sequence(0L, if(split, (size - 1) div {PART_BYTES}, 0L))) AS part_no"
    )
    bounds = (
        f"part_no * {PART_BYTES} AS start",
        f"if(split, least((part_no + 1) * {PART_BYTES}, size), size) AS end",
    )
    ranges = (
        with_sizes.selectExpr("*", split)
        .selectExpr("*", part_no)
        .selectExpr("*", *bounds)
    )
    ranges, metrics = pin_measured(
        ranges, parts="count_if(split)", whole="coalesce(sum(if(split, 0, size)), 0)"
    )

    def read_ranges(df: DataFrame, num_partitions: int) -> DataFrame:
        bodies = df.repartition(num_partitions).mapInArrow(
            partial(_add_bodies, uri), f"{df.schema.toDDL()}, body binary"
        )
        return bodies.drop("file", "size", "split", "start", "end")

    num_partitions = max(
        metrics["whole"] // PART_BYTES, folder.spark.sparkContext.defaultParallelism
    )
    payloads = union_all(
        fetches.payloads,
        read_ranges(ranges.where("NOT split").drop("part_no"), num_partitions),
    )
    parts = fetches.parts
    if metrics["parts"]:
        new_parts = read_ranges(ranges.where("split"), metrics["parts"])
        parts = new_parts if parts is None else union_all(parts, new_parts)
    return Fetches(fetches.feeds, payloads, parts)


def _filter_splittable_feeds(feeds: Feeds) -> Feeds:
    """Return the file feeds that are not scraped in rounds and whose charset allows finding line endings in raw bytes."""
    file_feeds = feeds.of_type(*FILE_TYPES)
    return file_feeds.where(
        lambda feed: not feed.scrape and decode_in_jvm("body", feeds.charset_of(feed))
    )


def _add_sizes(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        file_infos = fs.get_file_info(
            [f"{root}/{name}" for name in batch["file"].to_pylist()]
        )
        yield batch.append_column(
            "size", pa.array([info.size for info in file_infos], pa.int64())
        )


def _add_bodies(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for i, row in enumerate(
            batch.select(["file", "size", "start", "end"]).to_pylist()
        ):
            body = None
            if row["size"] is not None:
                with fs.open_input_file(f"{root}/{row['file']}") as file:
                    read_start = _find_line_start(file, row["start"], row["end"])
                    read_end = (
                        _find_line_start(file, row["end"], row["size"])
                        if read_start < row["end"]
                        else read_start
                    )
                    body = file.read_at(read_end - read_start, read_start)
            yield batch[i : i + 1].append_column("body", pa.array([body], pa.binary()))


def _find_line_start(file: pa.NativeFile, start: int, limit: int) -> int:
    """Return the offset of the first line that begins at or after ``start``, capped at ``limit``."""
    if start == 0:
        return 0
    for offset in range(start - 1, limit, _READ_CHUNK_BYTES):
        if match := re.search(_LINE_END, file.read_at(_READ_CHUNK_BYTES + 1, offset)):
            return min(offset + match.end(), limit)
    return limit

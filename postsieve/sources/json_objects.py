"""Read the members of a large JSON object in parallel, regardless of its formatting.

A task cannot tell whether its byte range starts inside a string, or at what nesting depth. The first pass therefore
summarises each range for both cases (inside and outside a string), recording the net depth change and the offset of
the first outermost comma. Combining the summaries in order identifies the top-level commas at which the file can be
split. The second pass parses each slice strictly. An error in any slice invalidates the whole document.

Each task opens the file directly through ``pyarrow.fs`` and holds at most two ranges and one member in memory.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from postsieve.functions.sql import exprs
from postsieve.scale.stages import pin_measured
from postsieve.storage.folders import Folder, to_arrow_uri
from postsieve.storage.text_files import list_part_files

RANGE_BYTES = 2**22
MEMBER_SCHEMA = "place bigint, name string, key string, value string, fits boolean"
_RANGE_SUMMARY_SCHEMA = "start bigint, in_string boolean, flips boolean, rise bigint, comma bigint, comma_depth bigint"
_READ_CHUNK_BYTES = 2**12
_WHITE_SPACE = b" \t\r\n"

# Pickle this module by value so that executors do not need to import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NoJsonObject(ValueError):
    """Raised for malformed JSON (``flaw`` is ``bad_json``) or a non-object JSON value (``not_object``)."""

    def __init__(self, path: str, flaw: str):
        super().__init__(f"{path} is no JSON object ({flaw}).")
        self.flaw = flaw


class RawNumber(str):
    """A JSON number preserved as its original text."""


def load(text: str) -> object:
    return json.loads(
        text, parse_float=RawNumber, parse_int=RawNumber, parse_constant=int
    )


def dump_json(value: object, indent: str = "\n  ") -> str:
    """Serialise a value as it would appear inside a JSON object with two-space indentation."""
    child_indent = indent + "  "
    if value and isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{child_indent}{dump_json(key)}: {dump_json(item, child_indent)}"
                for key, item in value.items()
            )
            + indent
            + "}"
        )
    if value and isinstance(value, list):
        return (
            "["
            + ",".join(child_indent + dump_json(item, child_indent) for item in value)
            + indent
            + "]"
        )
    return (
        str(value)
        if isinstance(value, RawNumber)
        else _escape_surrogates(json.dumps(value, ensure_ascii=False))
    )


def read_members(file: Folder, fits: Callable[[object], bool] = bool) -> DataFrame:
    """Return one row per member of the JSON object in a file or a folder of part files.

    ``key`` and ``value`` are JSON text, ``place`` gives the member order, and ``fits`` is the result of the caller's
    predicate on the parsed value. A duplicate ``name`` keeps its first position and its last value.

    Raises ``NoJsonObject`` if the content is not a valid JSON object.
    """
    content = _ConcatenatedFiles(
        [(to_arrow_uri(part.uri()), part.size()) for part in list_part_files(file)]
    )
    cuts = [-1, *_cuts(file, content), content.size]
    parse = partial(_parse_slice, content, cuts, fits)
    members = _run_indexed_tasks(
        file.spark, len(cuts) - 1, parse, f"{MEMBER_SCHEMA}, flaw string"
    )
    if len(cuts) > 2:
        last_value_exprs = (
            f"max_by({column}, place) AS {column}" for column in ("value", "fits")
        )
        deduplicated = members.groupBy("name", "key", "flaw").agg(
            *exprs("min(place) AS place", *last_value_exprs)
        )
        members = deduplicated.select(members.columns)
    members, metrics = pin_measured(members, flaw="min(flaw)")
    if metrics["flaw"]:
        raise NoJsonObject(file.path, metrics["flaw"])
    return members.drop("flaw")


@dataclass(frozen=True)
class _ConcatenatedFiles:
    """A contiguous byte view over a list of files, each given as a (URI, size) pair."""

    pieces: list[tuple[str, int]]

    @property
    def size(self) -> int:
        return sum(size for _, size in self.pieces)

    def read(self, start: int, end: int) -> bytes:
        chunks = []
        for uri, size in self.pieces:
            if (length := min(end, size) - max(start, 0)) > 0:
                fs, path = FileSystem.from_uri(uri)
                with fs.open_input_file(path) as file:
                    chunks.append(file.read_at(length, max(start, 0)))
            start, end = start - size, end - size
        return b"".join(chunks)

    def first_mark(self) -> bytes:
        chunks = (
            self.read(start, start + _READ_CHUNK_BYTES).lstrip(_WHITE_SPACE)
            for start in range(0, self.size, _READ_CHUNK_BYTES)
        )
        return next(filter(None, chunks), b"")[:1]

    def is_escaped(self, offset: int) -> bool:
        backslashes = 0
        for end in range(offset, 0, -_READ_CHUNK_BYTES):
            chunk = self.read(end - _READ_CHUNK_BYTES, end)
            stripped = chunk.rstrip(b"\\")
            backslashes += len(chunk) - len(stripped)
            if stripped:
                break
        return backslashes % 2 == 1


def _cuts(file: Folder, content: _ConcatenatedFiles) -> list[int]:
    """Return the split offsets: the first top-level comma, if any, in each range after the first.

    Only two small rows per range are collected to the driver.
    """
    starts = range(0, content.size, RANGE_BYTES)
    if len(starts) < 2:
        return []
    rows = _run_indexed_tasks(
        file.spark,
        len(starts),
        partial(_summarise_range, content, starts),
        _RANGE_SUMMARY_SCHEMA,
    ).collect()
    summaries = {(summary.start, summary.in_string): summary for summary in rows}
    cuts, in_string, depth = [], False, 0
    for start in starts:
        summary = summaries[start, in_string]
        if start and summary.comma >= 0 and depth + summary.comma_depth == 1:
            cuts.append(summary.comma)
        in_string = in_string != summary.flips
        depth = depth + summary.rise
    if in_string or depth:
        raise NoJsonObject(file.path, "bad_json")
    return cuts


def _run_indexed_tasks(
    spark: SparkSession, count: int, work: Callable[[int], Iterable[tuple]], schema: str
) -> DataFrame:
    def process_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task_index in (index for batch in batches for index in batch["id"]):
            if rows := list(work(task_index)):
                yield pd.DataFrame(rows)

    return spark.range(count, numPartitions=count).mapInPandas(
        process_partition, schema
    )


def _summarise_range(
    content: _ConcatenatedFiles, starts: range, number: int
) -> Iterator[tuple]:
    start = starts[number]
    data = content.read(start, start + starts.step)
    data = b" " + data[1:] if content.is_escaped(start) else data
    byte_values = np.frombuffer(
        data.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )
    offsets = np.flatnonzero(np.isin(byte_values, list(b'"{}[],')))
    tokens = byte_values[offsets]
    is_quote = tokens == ord('"')
    depth_deltas = np.isin(tokens, list(b"{[")).astype(int) - np.isin(
        tokens, list(b"]}")
    )
    for in_string in (False, True):
        outside_string = np.cumsum(is_quote) % 2 == in_string
        depths = np.cumsum(depth_deltas * outside_string)
        commas = np.flatnonzero(outside_string & (tokens == ord(",")))
        outermost = commas[depths[commas].argmin()] if len(commas) else None
        comma = (
            (-1, 0)
            if outermost is None
            else (start + offsets[outermost], depths[outermost])
        )
        yield start, in_string, bool(is_quote.sum() % 2), depth_deltas[
            outside_string
        ].sum(), *comma


def _parse_slice(
    content: _ConcatenatedFiles,
    cuts: list[int],
    fits: Callable[[object], bool],
    number: int,
) -> Iterator[tuple]:
    start = cuts[number] + 1
    is_first = number == 0
    is_last = number == len(cuts) - 2
    opening, closing = "[]" if content.first_mark() == b"[" else "{}"
    try:
        text = content.read(start, cuts[number + 1]).decode()
        members = load(
            ("" if is_first else opening) + text + ("" if is_last else closing)
        )
        # The file is split at commas, so an empty slice means a stray comma.
        flaw = (
            "bad_json"
            if not members and len(cuts) > 2
            else None if isinstance(members, dict) else "not_object"
        )
    except (ValueError, RecursionError):
        flaw = "bad_json"
    if flaw:
        yield start, None, None, None, None, flaw
        return
    for position, (name, value) in enumerate(members.items(), start):
        yield position, _escape_surrogates(name), dump_json(name), dump_json(
            value
        ), fits(value), None


def _escape_surrogates(text: str) -> str:
    """Escape lone surrogates, which cannot be encoded as UTF-8."""
    return text.encode(errors="backslashreplace").decode()

"""Read the files of a published release from the archive table or a build's output folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs, literal, is_in
from postsieve.functions.text import strip
from postsieve.functions.times import timestamp_literal
from postsieve.scale.joins import JoinSide, union_all
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder
from postsieve.storage.text_files import read_lines

LIST_FILE = "domains.txt"
STRICT_FILE = "domains_strict.txt"
MX_FILE = "domains_mx.txt"
HASH_FILE = "domains_sha1.txt"
SOURCE_MAP_FILE = "domains_source_map.txt"
RELEASE_FILES = (LIST_FILE, STRICT_FILE, MX_FILE, HASH_FILE, SOURCE_MAP_FILE)

# Split source-map lines at the last colon, because source URLs contain colons too.
_MAPPED_HOST = "substring_index(line, ':', -1)"
_MAPPED_SRC = f"left(line, length(line) - length({_MAPPED_HOST}) - 1)"


@dataclass(frozen=True)
class Release:
    """The raw ``file_name`` and ``line`` rows of one release. Missing files are treated as empty."""

    raw_lines: DataFrame
    released_micros: int | None = None

    @classmethod
    def current(cls, published_lines: DataFrame) -> "Release":
        """Return the latest archived release, filtering on a timestamp literal so that scans skip the others."""
        (latest_micros,) = published_lines.agg(
            F.expr("unix_micros(max(released_at))")
        ).first()
        return cls(
            published_lines.where(
                f"released_at = {timestamp_literal(latest_micros)}"
            ).drop("released_at"),
            latest_micros,
        )

    @classmethod
    def read(cls, tables: TableReader) -> "Release":
        return cls.current(tables["published_lines"])

    @classmethod
    def from_folder(cls, folder: Folder) -> "Release":
        file_dfs = (
            read_lines(folder / name).selectExpr(f"'{name}' AS file_name", "line")
            for name in RELEASE_FILES
        )
        return cls(union_all(*file_dfs))

    def previous(self, published_lines: DataFrame) -> "Release":
        """Return the previous release in the archive, or an empty release if there is none."""
        return Release.current(
            published_lines.where(f"released_at < {self.released_at}")
        )

    @property
    def released_at(self) -> str:
        """The release timestamp as a SQL literal."""
        return timestamp_literal(self.released_micros)

    def lines(self, *file_names: str) -> DataFrame:
        """Return the stripped, non-empty lines of the given files (default: all), preserving duplicates and case."""
        return strip_lines(
            self.raw_lines.where(is_in("file_name", file_names))
            if file_names
            else self.raw_lines
        )

    def entries(self, *file_names: str) -> DataFrame:
        """Return the lines with their parsed ``entry`` and, for the source map, their ``src``.

        Both columns are null for source-map lines without a colon.
        """
        is_source_map = f"file_name = {literal(SOURCE_MAP_FILE)}"
        return self.lines(*file_names).selectExpr(
            "*",
            f"if({is_source_map} AND contains(line, ':'), {_MAPPED_SRC}, NULL) AS src",
            f"CASE WHEN NOT {is_source_map} THEN line WHEN contains(line, ':') THEN {_MAPPED_HOST} END AS entry",
        )

    def listed(self) -> DataFrame:
        """Return the distinct hosts in the normal list, with a ``listed`` flag for use after outer joins."""
        return (
            self.lines(LIST_FILE)
            .selectExpr("line AS host", "true AS listed")
            .distinct()
        )

    def hashes(self) -> DataFrame:
        return self.lines(HASH_FILE).selectExpr("line AS sha1").distinct()

    def verdicts(self) -> DataFrame:
        """Return one row per ``host``: ``throwaway`` if in the normal list, ``grey`` if only in the strict list."""
        verdict = (
            f"if(max(file_name = {literal(LIST_FILE)}), 'throwaway', 'grey') AS verdict"
        )
        return (
            self.lines(LIST_FILE, STRICT_FILE)
            .groupBy(F.expr("line AS host"))
            .agg(F.expr(verdict))
        )

    @cached_property
    def listed_side(self) -> JoinSide:
        """``listed`` as a ``JoinSide``, cached for reuse across joins and batches."""
        return JoinSide.of(self.listed())

    @cached_property
    def verdict_side(self) -> JoinSide:
        return JoinSide.of(self.verdicts())

    def claims(self) -> DataFrame:
        """Return the distinct ``src`` and ``host`` pairs in the source map, with their line count as ``copies``."""
        return (
            self.lines(SOURCE_MAP_FILE)
            .where("contains(line, ':')")
            .groupBy(*exprs(f"{_MAPPED_SRC} AS src", f"{_MAPPED_HOST} AS host"))
            .agg(F.expr("count(*) AS copies"))
        )


class ReleaseWatcher:
    """A callable that returns the current release, reloading the archive only when its files have changed."""

    def __init__(self, tables: TableReader):
        self._tables = tables
        self._archive = Folder(tables.spark, tables.path("published_lines"))
        self._seen: tuple[int, int] | None = None
        self._release: Release | None = None

    def __call__(self) -> Release:
        fingerprint = self._archive.size(), self._archive.modified_at()
        if fingerprint != self._seen:
            self._seen, self._release = fingerprint, Release.read(self._tables)
        return self._release


def strip_lines(raw_lines: DataFrame) -> DataFrame:
    """Strip whitespace from each ``line`` and drop blank lines."""
    return raw_lines.where(r"line RLIKE r'\P{IsWhite_Space}'").withColumn(
        "line", F.expr(strip("line"))
    )

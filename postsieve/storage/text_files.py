"""Ordered text files, written in parallel as part files and optionally concatenated into a single file.

Part files are stored in a directory named after the file and read in name order (``cat domains.txt/part-*``). The
writers expect input whose partitions are already ordered, such as the output of ``number_rows``, so they never shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame

from postsieve.storage.folders import Folder
from postsieve.storage.tables import create_empty_df


class TextFileLayout(NamedTuple):
    """A file's header, line separator and footer, plus the content to write when it has no lines."""

    opening: str = ""
    separator: str = "\n"
    closing: str = ""
    empty: str = ""


def write_part_files(
    lines_df: DataFrame, folder: Folder, separator: str = "\n"
) -> None:
    """Write (``file``, ``position``, ``line``) rows as part files under ``folder`` in a single pass."""
    with folder.scratch() as staging_dir:
        sorted_df = lines_df.sortWithinPartitions("file", "position").select(
            "file", "line"
        )
        sorted_df.write.partitionBy("file").text(staging_dir.path, "none", separator)
        for name in staging_dir.find("file=*"):
            (staging_dir / name).move_to(folder / unquote(name.removeprefix("file=")))


def list_part_files(file: Folder) -> list[Folder]:
    """List a file's part files in order. For a regular file, the list contains just that file."""
    if file.is_file():
        return [file]
    return [
        file / name
        for name in sorted(
            file.find("part-*"), key=lambda name: (len(name.split("-")[1]), name)
        )
    ]


def join_pieces(pieces: Folder, file: Folder, layout: TextFileLayout) -> None:
    """Concatenate part files into a new file. Every input line must end with the layout's separator.

    This step is serial because a file can have only one writer. It copies bytes through a small buffer without parsing.
    """
    parts_with_sizes = [
        (part_file, size)
        for part_file in list_part_files(pieces)
        if (size := part_file.size())
    ]
    with file.creating() as out:
        out.write((layout.opening if parts_with_sizes else layout.empty).encode())
        for part_file, size in parts_with_sizes[:-1]:
            part_file.copy_start(size, out)
        for part_file, size in parts_with_sizes[-1:]:
            part_file.copy_start(size - len(layout.separator.encode()), out)
            out.write(layout.closing.encode())


@contextmanager
def replacing(folder: Folder) -> Iterator[Folder]:
    """Yield a staging directory. On success, each staged file replaces the file of the same name in ``folder``.

    Nothing is replaced until all staged files are fully written, and readers see either the old file or the new one.
    """
    with folder.scratch() as staging_dir:
        yield staging_dir
        for name in staging_dir.find("*"):
            (staging_dir / name).replace(folder / name)


def write_single_file(
    lines_df: DataFrame, file: Folder, layout: TextFileLayout
) -> None:
    """Write an ordered, single-column DataFrame to one file, overwriting any existing file."""
    with Folder.shared(file.spark).scratch() as parts_dir, replacing(
        file.parent
    ) as staging_dir:
        lines_df.write.text(parts_dir.path, "none", layout.separator)
        join_pieces(parts_dir, staging_dir / file.name, layout)


def read_lines(file: Folder) -> DataFrame:
    """Read a text file or a directory of part files into a ``line`` column. A missing file yields no rows."""
    if not file.exists():
        return create_empty_df(file.spark, "line string")
    return file.spark.read.text(file.path).toDF("line")

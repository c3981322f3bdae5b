"""Output files of a release. Any number of lists are sorted in a single shuffle and written in a single pass."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from postsieve.functions.json_values import quote_json_string
from postsieve.functions.sql import string_array
from postsieve.scale.joins import union_all
from postsieve.scale.ordering import number_rows
from postsieve.scale.stages import run_concurrently
from postsieve.storage.folders import Folder
from postsieve.storage.tables import create_empty_df
from postsieve.storage.text_files import (
    TextFileLayout,
    join_pieces,
    replacing,
    write_part_files,
)

SOURCE_MAP = "_source_map"
_TEXT_LIST_LAYOUT = TextFileLayout()
_TEXT_MAP_LAYOUT = TextFileLayout(closing="\n")
_JSON_LIST_LAYOUT = TextFileLayout("[", ", ", "]", "[]")


@dataclass(frozen=True)
class FileSet:
    """Sorted lists keyed by name. Each is written as a text file and, unless it is a ``SOURCE_MAP``, a JSON array."""

    rows: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def sort(cls, lists: Mapping[str, DataFrame]) -> "FileSet":
        """Sort lists by ``value`` and source maps by ``src``, ``value`` and ``copy``, preserving other columns."""
        tagged_dfs = [
            df.selectExpr(f"{n} AS list_no", "*") for n, df in enumerate(lists.values())
        ]
        combined = union_all(
            *tagged_dfs,
            create_empty_df(tagged_dfs[0].sparkSession, "src string, copy bigint"),
        )
        count_exprs = {
            f"size_{n}": f"count_if(list_no = {n})" for n in range(len(lists))
        }
        numbered = number_rows(
            combined, "list_no", "src", "value", "copy", **count_exprs
        )
        sizes = list(numbered.measured.values())
        rows = numbered.rows.selectExpr(
            "* EXCEPT (position)",
            f"position - {_bigint_array_literal(accumulate(sizes, initial=0))}[list_no] AS position",
            f"{_bigint_array_literal(sizes)}[list_no] AS size",
            f"{string_array(lists)}[list_no] AS name",
            "concat_ws(':', src, value) AS line",
        )
        return cls(rows, dict(zip(lists, sizes)))

    def __getitem__(self, name: str) -> DataFrame:
        """Return the rows of the named list, each with its 1-based ``position`` and its ``line``."""
        return self.rows.where(f"list_no = {list(self.sizes).index(name)}")

    def write(self, folder: Folder) -> None:
        """Write each file as a directory of part files, with one value per line."""
        json_expr = f"concat(if(position = 1, '[', ''), {quote_json_string('value')}, if(position = size, ']', ','))"
        stack_expr = f"stack(2, name || '.txt', line, name || '.json', if(src IS NULL, {json_expr}, NULL)) AS (file, line)"
        write_part_files(
            self.rows.selectExpr("position", stack_expr).where("line IS NOT NULL"),
            folder,
        )
        for file, size, layout in self._files():
            if not size:
                (folder / file).mark("part-00000", layout.empty)

    def export(self, folder: Folder) -> None:
        """Export each output to ``folder`` as a single file, overwriting any previous export of it.

        Text lists have no trailing newline, and JSON arrays are written on one line.
        """
        text_rows = self.rows.selectExpr("name || '.txt' AS file", "position", "line")
        json_expr = f"{quote_json_string('value')} AS line"
        json_rows = self.rows.where("src IS NULL").selectExpr(
            "name || '.json' AS file", "position", json_expr
        )
        with Folder.shared(folder.spark).scratch() as parts_dir, replacing(
            folder
        ) as staging_dir:
            run_concurrently(
                lambda: write_part_files(text_rows, parts_dir),
                lambda: write_part_files(
                    json_rows, parts_dir, _JSON_LIST_LAYOUT.separator
                ),
            )
            run_concurrently(
                *(
                    partial(join_pieces, parts_dir / file, staging_dir / file, layout)
                    for file, _, layout in self._files()
                )
            )

    def describe(self, folder: Folder) -> DataFrame:
        """Return the ``file_name``, ``entries``, ``bytes`` and ``sha256`` of each file exported to ``folder``."""

        def describe_file(file: str, size: int) -> dict:
            path = folder / file
            return {
                "file_name": file,
                "entries": size,
                "bytes": path.size(),
                "sha256": path.sha256(),
            }

        rows = run_concurrently(
            *(partial(describe_file, file, size) for file, size, _ in self._files())
        )
        return folder.spark.createDataFrame(pa.Table.from_pylist(rows))

    def _files(self) -> Iterator[tuple[str, int, TextFileLayout]]:
        for name, size in self.sizes.items():
            if name.endswith(SOURCE_MAP):
                yield f"{name}.txt", size, _TEXT_MAP_LAYOUT
            else:
                yield f"{name}.txt", size, _TEXT_LIST_LAYOUT
                yield f"{name}.json", size, _JSON_LIST_LAYOUT


def _bigint_array_literal(values) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"

"""Versioned Parquet tables supporting overwrite, append and upsert. Each write commits one version."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.functions.sql import is_in
from postsieve.scale.joins import JoinSide, get_key_range, lookup, prune_history
from postsieve.scale.stages import pin, run_concurrently
from postsieve.storage.folders import Folder, VersionedDirectory

_LAYOUT = "_LAYOUT.json"
# By default, Spark's JSON writer truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) WHERE false"
    )


def save_table(
    df: DataFrame, folder: Folder, file_format: Literal["parquet", "json"] = "parquet"
) -> DataFrame:
    """Write the DataFrame as the folder's latest version and return it, read back from storage."""
    options = _LOSSLESS_JSON_OPTIONS if file_format == "json" else {}
    with VersionedDirectory(folder).writing() as version_dir:
        df.write.save(version_dir.path, file_format, **options)
    return folder.spark.read.load(version_dir.path, file_format, df.schema)


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path to the latest committed version of an output: a table, a set of list files or a model."""
    latest = VersionedDirectory(Folder(spark, str(path))).latest()
    if latest is None:
        raise FileNotFoundError(f"No finished output in {path}")
    return latest.path


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a Parquet table written by ``save_table``."""
    return spark.read.parquet(get_current_version_path(spark, path))


def hash_bucket_expr(
    spark: SparkSession, column: str, buckets: int | None = None
) -> str:
    """Return a SQL expression for hash bucketing. The bucket count defaults to the cluster's default parallelism."""
    return f"pmod(xxhash64(string({column})), {buckets or spark.sparkContext.defaultParallelism})"


@dataclass
class _PartitionLayout:
    partition: str
    pieces: dict[str, list[str]]

    def of(self, partitions: Iterable[str]) -> list[str]:
        return [segment for name in partitions for segment in self.pieces.get(name, ())]

    def touched_by(self, df: DataFrame | None) -> list[str]:
        """Return the existing partitions that the rows of ``df`` map to, or all partitions if ``df`` is None."""
        if df is None or not self.pieces:
            return list(self.pieces)
        partition_rows = df.selectExpr(f"string({self.partition})").distinct().collect()
        return [name for (name,) in partition_rows if name in self.pieces]


class _PartitionedTable:
    """A table partitioned by a SQL expression over its columns.

    A write adds one *segment* (a directory) to each affected partition and records the live segments in its version's
    layout. A partition that already has ``max_pieces`` segments has its newest ones compacted first, skipping old
    segments that are larger than all newer ones combined. This bounds the number of directories read per partition
    and keeps a small write from rewriting a large table.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_expr: str,
        max_pieces: int = 8,
        hidden: str = "",
    ):
        self.folder = folder
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.versions = VersionedDirectory(folder)
        self.max_pieces = max_pieces
        self._stored_schema = f"{schema}, {hidden}" if hidden else schema
        self._first_partition = partition_expr

    def _layout(self, before: int | None) -> _PartitionLayout:
        """Load the partition layout. An existing table keeps the partition expression it was first written with."""
        latest = self.versions.latest(before)
        return (
            _PartitionLayout(self._first_partition, {})
            if latest is None
            else _PartitionLayout(**json.loads(latest.note(_LAYOUT)))
        )

    def _scan(self, segments: Iterable[str]) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / segment).path for segment in segments]
        return (
            spark.read.schema(self._stored_schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self._stored_schema)
        )

    def _add(self, df: DataFrame, version: int, layout: _PartitionLayout) -> list[str]:
        """Commit a version that adds ``df`` to the segments in ``layout``, and return the new segments."""
        with self.versions.writing(version) as version_dir:
            new_segments = self._store(df, layout, version_dir / "added")
            partitions_to_compact = [
                name
                for name in new_segments
                if len(layout.of([name])) >= self.max_pieces
            ]
            if partitions_to_compact:
                self._merge_newest(
                    partitions_to_compact, layout, version_dir / "merged"
                )
            layout.pieces |= {
                name: layout.of([name]) + segments
                for name, segments in new_segments.items()
            }
            version_dir.mark(_LAYOUT, json.dumps(asdict(layout)))
        return [segment for segments in new_segments.values() for segment in segments]

    def _merge_newest(
        self, partitions: list[str], layout: _PartitionLayout, folder: Folder
    ) -> None:
        retained = {name: self._settled(layout.pieces[name]) for name in partitions}
        df = self._scan(
            segment
            for name, segments in retained.items()
            for segment in layout.pieces[name][len(segments) :]
        )
        full_compaction_expr = is_in(
            f"string({layout.partition})",
            (name for name, segments in retained.items() if not segments),
        )
        compacted = self._store(self._merged(df, full_compaction_expr), layout, folder)
        layout.pieces |= {
            name: segments + compacted.get(name, [])
            for name, segments in retained.items()
        }

    def _settled(self, segments: list[str]) -> list[str]:
        """Return the leading segments that each exceed the total size of all newer ones. The last two are always compacted."""
        sizes = [(self.folder / segment).size() for segment in segments]
        return segments[
            : next(
                (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
                -2,
            )
        ]

    def _store(
        self, df: DataFrame, layout: _PartitionLayout, folder: Folder
    ) -> dict[str, list[str]]:
        with_partition_df = df.selectExpr("*", f"string({layout.partition}) AS part")
        self._arranged(with_partition_df).write.partitionBy("part").parquet(folder.path)
        relative_path = folder.path.removeprefix(f"{self.folder.path}/")
        return {
            name.removeprefix("part="): [f"{relative_path}/{name}"]
            for name in folder.find("part=*")
        }

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files while splitting large partitions across tasks."""
        return df.hint("rebalance", "part")

    def _merged(self, df: DataFrame, full_compaction_expr: str = "true") -> DataFrame:
        """Merge rows from several segments. ``full_compaction_expr`` is true for partitions with no older segment."""
        return df


class AppendOnlyTable(_PartitionedTable):
    """An append-only table. Appending with the same version again overwrites that version's rows."""

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append the rows and return them, read back from the table."""
        return self._scan(
            self._add(df.select(self.columns), version, self._layout(version))
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read versions earlier than ``before``, optionally pruned to the partitions that the rows of ``near`` map to."""
        layout = self._layout(before)
        return self._scan(layout.of(layout.touched_by(near)))

    def earlier_rows(self, batch_df: DataFrame, key: str, before: int) -> DataFrame:
        """Return a superset of the earlier rows matching the batch on partition and numeric key; see ``prune_history``."""
        if self.versions.latest(before) is None:
            return self._scan(())
        history_df, key_range = run_concurrently(
            lambda: self.read(before, near=batch_df),
            lambda: get_key_range(batch_df, key),
        )
        return prune_history(history_df, batch_df, key, key_range)


class DailyTable(_PartitionedTable):
    """A table partitioned by ``day``, where each write overwrites only the partitions it covers."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema, "day")

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the day partitions present in ``df``, and clear any of ``days`` that have no rows in it."""
        layout = self._layout(None)
        with self.versions.writing() as version_dir:
            layout.pieces |= {str(day): [] for day in days} | self._store(
                df.select(self.columns), layout, version_dir
            )
            version_dir.mark(_LAYOUT, json.dumps(asdict(layout)))

    def read(self) -> DataFrame:
        layout = self._layout(None)
        return self._scan(layout.of(layout.pieces))


class KeyedTable(_PartitionedTable):
    """A merge-on-read table with one row per key, hash-partitioned into ``buckets`` by the first key column.

    Upserts write only the changed rows, and reads return the latest row for each key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        max_pieces: int = 8,
        buckets: int | None = None,
    ):
        partition_expr = hash_bucket_expr(folder.spark, key[0], buckets)
        super().__init__(
            folder,
            schema,
            partition_expr,
            max_pieces,
            hidden="deleted boolean, version int",
        )
        self.key = list(key)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the latest version earlier than ``before``.

        ``matching`` filters the read to the given key values and must include at least the first key column. Only
        the matching buckets are scanned, and only the matching rows are shuffled.
        """
        layout = self._layout(before)
        key_filter = (
            JoinSide.of(matching.distinct())
            if layout.pieces and matching is not None
            else None
        )
        buckets = layout.touched_by(key_filter and key_filter.table)
        df = self._scan(layout.of(buckets))
        if key_filter is not None:
            df = lookup(df, key_filter, matching.columns, "left_semi")
        needs_merge = any(len(layout.pieces[bucket]) > 1 for bucket in buckets)
        return (self._merged(df) if needs_merge else df.where("NOT deleted")).select(
            self.columns
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert rows, which must be unique by key. A row with ``deleted`` set to true deletes its key instead."""
        version = self.versions.next_number() if version is None else version
        deleted_expr = "deleted" if "deleted" in df.columns else "false AS deleted"
        self._add(
            df.selectExpr(*self.columns, deleted_expr, f"{version} AS version"),
            version,
            self._layout(version),
        )

    def keep_best(
        self,
        df: DataFrame,
        agg_func: Literal["min", "max"],
        order_by: str,
        version: int,
    ) -> DataFrame:
        """Keep the row with the minimum or maximum ``order_by`` value for each key, and return the changed rows."""
        existing_df = self.read(before=version, matching=df.select(self.key))
        # Break ties in favour of the existing row, so that a duplicate is a no-op.
        tie_breaker = "fresh" if agg_func == "min" else "NOT fresh"
        changes_df = pin(
            df.selectExpr(*self.columns, "true AS fresh")
            .union(existing_df.selectExpr("*", "false"))
            .groupBy(self.key)
            .agg(
                F.expr(
                    f"{agg_func}_by(struct({', '.join(self.columns)}, fresh), struct({order_by}, {tie_breaker})) AS best"
                )
            )
            .where("best.fresh")
            .selectExpr(*(f"best.{column}" for column in self.columns))
        )
        self.upsert(changes_df, version)
        return changes_df

    def _merged(self, df: DataFrame, full_compaction_expr: str = "true") -> DataFrame:
        value_columns = ", ".join(
            column for column in df.columns if column not in self.key
        )
        latest_df = df.groupBy(self.key).agg(
            F.expr(f"max_by(struct({value_columns}), version) AS newest")
        )
        return latest_df.select(*self.key, "newest.*").where(
            f"NOT (deleted AND {full_compaction_expr})"
        )

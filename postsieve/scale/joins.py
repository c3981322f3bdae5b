"""Skew-tolerant joins for large tables. A table is only broadcast after its size has been measured."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from postsieve.scale.stages import pin_measured

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Used when the session does not set a threshold. Spark's default is lower because it applies to estimated sizes.
DEFAULT_BROADCAST_LIMIT = "64m"
# Hash table overhead per row and per field, excluding the contents of strings and collections.
_ROW_BYTES = 32
_FIELD_BYTES = 16
# ``lookup_skewed`` limits a task to about this many rows per key. It samples one in ``_MAX_SPAN_PER_KEY`` row ids.
ROWS_PER_SHARE = 2**15
_MAX_SPAN_PER_KEY = 64


@dataclass(frozen=True)
class JoinSide:
    """The smaller side of a join, checkpointed and sized. Create one to reuse a table across lookups."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> "JoinSide":
        size_exprs = [str(_ROW_BYTES + _FIELD_BYTES * len(df.columns))] + [
            f"coalesce(octet_length(CAST({field.name} AS string)), 0L)"
            for field in df.schema
            if isinstance(
                field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
            )
        ]
        checkpointed_df, metrics = pin_measured(
            df, size=f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        )
        return cls(
            checkpointed_df, metrics["size"] <= get_broadcast_threshold(df.sparkSession)
        )

    def renamed(self, *columns: str) -> "JoinSide":
        return JoinSide(self.table.toDF(*columns), self.fits_broadcast)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. A negative value means broadcasting is disabled."""
    setting = spark.conf.get(BROADCAST_SETTING, DEFAULT_BROADCAST_LIMIT)
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def lookup(
    df: DataFrame,
    table: DataFrame | JoinSide,
    on: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, without concentrating a hot key in one task.

    The table is broadcast if it fits. Otherwise a sort-merge join is used, and adaptive query execution (AQE)
    splits skewed partitions. AQE only does so if each side reads directly from its own shuffle and no
    downstream operator relies on the join's partitioning. A temporary extra join key ensures both.
    """
    side = table if isinstance(table, JoinSide) else JoinSide.of(table)
    join_keys = [on] if isinstance(on, str) else list(on)
    if side.fits_broadcast:
        return df.join(F.broadcast(side.table), join_keys, how)
    left_df, right_df = (
        d.selectExpr("*", f"hash(string({join_keys[0]})) AS _extra_key")
        for d in (df, side.table)
    )
    return left_df.join(right_df.hint("merge"), [*join_keys, "_extra_key"], how).drop(
        "_extra_key"
    )


def lookup_skewed(
    df: DataFrame, table: DataFrame | JoinSide, on: str, id_col: str, how: str = "left"
) -> DataFrame:
    """Return the same result as ``lookup``, using a salted join for input that is expected to be skewed.

    AQE only splits partitions of hundreds of compressed megabytes or more. Below that, a single task sorts and
    aggregates all rows of a key. This function salts hot keys by ``id_col`` before the shuffle, and replicates
    the matching lookup rows for each salt value. The number of salt buckets is estimated in an extra pass and
    does not affect the result. Falls back to ``lookup`` if the table can be broadcast, ``df`` is streaming or
    lacks ``id_col``, or there are too many hot keys to broadcast.
    """
    side = table if isinstance(table, JoinSide) else JoinSide.of(table)
    if side.fits_broadcast or df.isStreaming or id_col not in df.columns:
        return lookup(df, side, on, how)
    sample_df = df.where(f"pmod(hash({id_col}), {_MAX_SPAN_PER_KEY}) = 0")
    buckets_df = sample_df.groupBy(on).agg(
        F.expr(f"ceil(count(*) * {_MAX_SPAN_PER_KEY} / {ROWS_PER_SHARE}) AS _shares")
    )
    hot_keys = JoinSide.of(buckets_df.where("_shares > 1"))
    if not hot_keys.fits_broadcast:
        return lookup(df, side, on, how)
    # Null keys never match, so their rows can take any salt value.
    salt_expr = f"if({on} IS NULL, xxhash64({id_col}), pmod(xxhash64({id_col}), coalesce(_shares, 1))) AS _share"
    salted_df = lookup(df, hot_keys, on).selectExpr("* EXCEPT (_shares)", salt_expr)
    all_salts_expr = "explode(sequence(0L, coalesce(_shares, 1) - 1)) AS _share"
    replicated_df = lookup(side.table, hot_keys, on).selectExpr(
        "* EXCEPT (_shares)", all_salts_expr
    )
    return lookup(
        salted_df, JoinSide(replicated_df, fits_broadcast=False), [on, "_share"], how
    ).drop("_share")


def get_key_range(batch_df: DataFrame, key_col: str) -> Row:
    """Return the minimum and maximum of a batch's numeric key, and its row count."""
    return batch_df.selectExpr(f"min({key_col})", f"max({key_col})", "count(*)").first()


def prune_history(
    history_df: DataFrame,
    batch_df: DataFrame,
    key_col: str,
    key_range: Row | None = None,
) -> DataFrame:
    """Prune a large history table without a shuffle, keeping every row whose numeric key is in the batch.

    The range from ``get_key_range`` lets the scan skip old files, since ids tend to increase over time. If the
    batch's keys can be broadcast, a semi join also removes the remaining unmatched rows.
    """
    min_key, max_key, num_keys = key_range or get_key_range(batch_df, key_col)
    in_range_df = history_df.where(
        f"{key_col} >= {min_key} AND {key_col} <= {max_key}" if num_keys else "false"
    )
    if num_keys * (_ROW_BYTES + _FIELD_BYTES) > get_broadcast_threshold(
        history_df.sparkSession
    ):
        return in_range_df
    return in_range_df.join(F.broadcast(batch_df.select(key_col)), key_col, "left_semi")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by can replace several outer joins with one pre-aggregated shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

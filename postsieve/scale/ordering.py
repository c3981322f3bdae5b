"""Order-dependent operations that avoid windowing over a whole table or group in a single task.

Rows are range-partitioned by the sort order. Each partition (``_slice``) is processed independently, then
offset by the total of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.scale.joins import lookup
from postsieve.scale.stages import pin, pin_measured

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a ``position`` from 1 to ``count``, stored in that order."""

    rows: DataFrame
    count: int
    measured: Mapping[str, Any] = field(default_factory=dict)


def number_rows(
    rows: DataFrame, *order: str | Column, **aggregates: str
) -> NumberedRows:
    """Sort and number the rows, also computing the named aggregates. Collects only one count per partition."""
    partitioned_df, metrics = pin_measured(
        rows.orderBy(*order).selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_INDEX_IN_PARTITION} AS _index"
        ),
        total="count(*)",
        last_slice="max(_slice)",
        **aggregates,
    )
    last_partition = metrics["last_slice"] or 0
    partition_sizes = (
        dict(partitioned_df.groupBy("_slice").count().collect())
        if last_partition
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(last_partition)), initial=1
    )
    position_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _index AS position"
    requested_metrics = {name: metrics[name] for name in aggregates}
    return NumberedRows(
        partitioned_df.selectExpr(*rows.columns, position_expr),
        metrics["total"],
        requested_metrics,
    )


def with_running_total(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], amount: str
) -> DataFrame:
    """Add ``total_before``, the sum of ``amount`` over the group's preceding rows, and ``group_total``.

    The group columns must not be null, and the sort order must have no ties within a group.
    """
    group_keys = ", ".join(group_cols)
    order_by = ", ".join(order)
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partitioned_df = pin(
        rows.repartitionByRange(*group_cols, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(F.expr(f"sum({amount}) AS _sum"))
        .selectExpr(
            *group_cols,
            "_slice",
            f"coalesce(sum(_sum) OVER (PARTITION BY {group_keys} ORDER BY _slice {window_frame}), 0) AS _carried",
            f"sum(_sum) OVER (PARTITION BY {group_keys}) AS group_total",
        )
    )
    local_sum_expr = f"sum({amount}) OVER (PARTITION BY {group_keys}, _slice ORDER BY {order_by} {window_frame})"
    return lookup(
        partitioned_df, offsets_df, [*group_cols, "_slice"], "inner"
    ).selectExpr(
        *rows.columns,
        f"_carried + coalesce({local_sum_expr}, 0) AS total_before",
        "group_total",
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank``.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, so skewed groups are safe.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order}) AS rank"
    return rows.selectExpr("*", rank_expr).where(f"rank <= {limit}")

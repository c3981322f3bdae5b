"""Utilities for splitting a job into materialised stages that survive executor loss."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from postsieve.functions.sql import exprs
from postsieve.storage.folders import Folder, get_shared_dir


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared directory, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def pin_measured(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows with ``pin`` and compute the named global aggregates in the same pass."""
    observation = Observation()
    agg_exprs = exprs(*(f"{expr} AS {name}" for name, expr in aggregates.items()))
    return pin(rows.observe(observation, *agg_exprs)), observation.get


def materialise_to_parquet(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Materialise the rows like ``pin``, but as Parquet, which allows column and partition pruning.

    This also suits iterative self-joins. A checkpoint inherits its plan's size estimate, which such a loop
    would raise to a power on every iteration. Reading back from Parquet resets the estimate to the actual size.
    """
    folder = Folder.for_job(rows.sparkSession, name)
    rows.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses every core.

    Large tables already have enough splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
    return [future.result() for future in futures]

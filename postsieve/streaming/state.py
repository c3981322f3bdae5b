"""Per-key streaming state backed by Spark's state store, and an append-only log of processed batches."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postsieve.storage.folders import Folder
from postsieve.storage.tables import KeyedTable, create_empty_df

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default, Spark ignores files more than a week older than the newest one, which could skip restored files.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class KeyedState:
    """A stateful aggregation by key, with a result table into which each batch upserts its updated keys.

    A job computes the input with batch operators that streaming plans do not support, then passes it to ``offer``.
    The rows are staged in a directory that a separate streaming query aggregates. A replayed batch stages its rows
    again, so the aggregation must be idempotent and independent of row order.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        aggregate: Callable[[DataFrame], DataFrame],
        table: KeyedTable,
    ):
        self.table = table
        self._offers = folder / "offers"
        self._progress = folder / "progress"
        self._schema = StructType.fromDDL(schema)
        self._fold = aggregate

    def offer(self, df: DataFrame) -> None:
        df.select(self._schema.fieldNames()).write.parquet(self._offers.path, "append")

    def start(self, **trigger) -> StreamingQuery:
        self._offers.make()
        staged_df = (
            self._offers.spark.readStream.schema(self._schema)
            .options(**NO_FILE_AGE_LIMIT)
            .parquet(self._offers.path)
        )
        return start_query(
            self._fold(staged_df), self.table.upsert, self._progress, "update", trigger
        )


class EarliestRowState(KeyedState):
    """Tracks the earliest row for each key according to ``order``, regardless of when that row arrives."""

    def __init__(self, folder: Folder, schema: str, key: str, order: str):
        super().__init__(
            folder, schema, self._earliest, KeyedTable(folder / "table", schema, [key])
        )
        self._key, self._order = key, order

    def offer(self, df: DataFrame) -> None:
        super().offer(self._earliest(df))

    def _earliest(self, df: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            column for column in self.table.columns if column != self._key
        )
        earliest_expr = F.expr(
            f"min_by(struct({value_columns}), struct({self._order})) AS earliest"
        )
        return df.groupBy(self._key).agg(earliest_expr).select(self._key, "earliest.*")


class BatchLog:
    """A plain append-only Parquet table with one ``batch=N`` directory per batch. Files are never rewritten.

    Each directory is committed atomically by a rename. If a batch is retried, the first successful attempt is kept,
    so rows never change once they are visible to readers.
    """

    def __init__(self, folder: Folder, schema: str):
        self.folder, self._schema = folder, schema
        self.columns = StructType.fromDDL(schema).fieldNames()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows and return them, read back from the table."""
        batch_dir = self.folder / f"batch={batch_id}"
        with self.folder.scratch() as staging_dir:
            # Evaluate replayed batches too, because Spark only commits their state when they are computed.
            df.select(self.columns).hint("rebalance").write.parquet(staging_dir.path)
            if not batch_dir.exists():
                staging_dir.move_to(batch_dir)
        return self._read(batch_dir)

    def read(self) -> DataFrame:
        return (
            self._read(self.folder)
            if self.folder.exists()
            else create_empty_df(self.folder.spark, self._schema)
        )

    def _read(self, folder: Folder) -> DataFrame:
        return (
            folder.spark.read.schema(self._schema)
            .parquet(folder.path)
            .select(self.columns)
        )


def start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: Folder,
    output_mode: str,
    trigger: dict,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, using state store defaults unless the session sets them."""
    spark = stream_df.sparkSession

    def process_in_original_session(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries disable AQE, which the joins rely on. A union inherits its left side's session, restoring it.
        process_batch(
            create_empty_df(spark, batch_df.schema.toDDL()).union(batch_df), batch_id
        )

    writer = (
        _with_session_defaults(stream_df, STATE_STORE_CONF)
        .writeStream.outputMode(output_mode)
        .foreachBatch(process_in_original_session)
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )


def _with_session_defaults(stream_df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Rebind the stream to a cloned session with the given config defaults, so that they do not affect other jobs."""
    spark = stream_df.sparkSession
    view_name = f"postsieve_stream_{uuid.uuid4().hex}"
    stream_df.createTempView(view_name)
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    rebound_df = cloned_session.table(view_name)
    spark.catalog.dropTempView(view_name)
    for conf_key, value in defaults.items():
        cloned_session.conf.set(conf_key, spark.conf.get(conf_key, value))
    return rebound_df

"""Run streaming jobs against a directory of incoming files or backfill them from a stored table."""

from abc import ABC, abstractmethod
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postsieve.sources.tables import SCHEMAS, TableReader
from postsieve.storage.folders import Folder, releasing_steps
from postsieve.streaming.state import NO_FILE_AGE_LIMIT, KeyedState, start_query

BATCH_BYTES = 64 * 2**30
# The timestamp and ID columns that define arrival order for each source table.
ARRIVAL_COLUMNS = {
    "signups": ("received_at", "signup_id"),
    "payloads": ("fetched_at", "payload_id"),
    "dns_lookups": ("looked_up_at", "lookup_id"),
    "service_edits": ("edited_at", "edit_id"),
    "reports": ("opened_at", "report_id"),
}
_CHECKPOINT_DIR = "progress"
_TARGET_FILE_BYTES = 2**27
_MIN_FILES = 3
_AVAILABLE_NOW_TRIGGER = {"availableNow": True}
_LOW_LATENCY_TRIGGER = {"processingTime": "100 milliseconds"}


class StreamJob(ABC):
    source: str
    """The name of the source table."""
    folder: Folder
    """The directory for the job's tables and checkpoints. Restarting with the same directory resumes the job."""
    state: KeyedState | None = None
    """The keyed state that the job's micro-batches update, if any."""

    def admit(self, stream_df: DataFrame) -> DataFrame:
        """Preprocess the stream before its micro-batches reach ``apply``. May be stateful, e.g. to deduplicate by ID."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None: ...

    @abstractmethod
    def result(self) -> DataFrame: ...


@dataclass(frozen=True)
class StreamingQueryGroup:
    """A running job's queries, ordered upstream to downstream and managed like a single ``StreamingQuery``."""

    queries: list[StreamingQuery]

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        try:
            self.queries[0].awaitTermination()
            self.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def read_file_stream(
    spark: SparkSession, table_name: str, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(maxBytesPerTrigger=batch_bytes, **NO_FILE_AGE_LIMIT)
        .parquet(path)
    )


def start(job: StreamJob, stream_df: DataFrame, **trigger) -> StreamingQueryGroup:
    """Start or resume a job. By default it processes the available data and ends. Always await or stop the result.

    With a timed trigger, the state query runs on that same trigger. Otherwise each batch blocks until it catches up.
    """
    trigger = trigger or _AVAILABLE_NOW_TRIGGER
    is_available_now = trigger == _AVAILABLE_NOW_TRIGGER
    state_queries = StreamingQueryGroup(
        [job.state.start(**(_LOW_LATENCY_TRIGGER if is_available_now else trigger))]
        if job.state
        else []
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_steps(batch_df.sparkSession):
            job.apply(batch_df, batch_id)
        # Waiting on a failed state query propagates its exception here, which terminates the job.
        if is_available_now or not all(
            query.isActive for query in state_queries.queries
        ):
            state_queries.processAllAvailable()

    with ExitStack() as on_failure:
        on_failure.callback(state_queries.stop)
        source_query = start_query(
            job.admit(stream_df),
            process_batch,
            job.folder / _CHECKPOINT_DIR,
            "append",
            trigger,
        )
        on_failure.pop_all()
    return StreamingQueryGroup([source_query, *state_queries.queries])


def backfill(
    job: StreamJob, tables: TableReader, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Run a job over the unprocessed rows of its source table and return its result.

    A directory is streamed in place. Spark cannot stream a single growing file, so each run stages its new rows in
    the job's inbox. A job that started with an inbox keeps using it, because its checkpoint is tied to that source.
    Each batch is limited to ``batch_bytes`` and to half the source size, unless a single file exceeds that limit.
    """
    source = Folder(tables.spark, tables.path(job.source))
    inbox = job.folder / "inbox"
    if (
        source.is_file()
        and not inbox.exists()
        and (job.folder / _CHECKPOINT_DIR).exists()
    ):
        raise ValueError(
            f"The job in {job.folder.path} follows the folder {source.path}, which is now a file."
        )
    if source.is_file() or inbox.exists():
        _stage_new_rows(
            tables[job.source],
            ARRIVAL_COLUMNS[job.source],
            inbox,
            source.size() - inbox.size(),
        )
        source = inbox
    max_batch_bytes = max(1, min(batch_bytes, source.size() // 2))
    start(
        job, read_file_stream(tables.spark, job.source, source.path, max_batch_bytes)
    ).awaitTermination()
    return job.result()


def _stage_new_rows(
    df: DataFrame, arrival_columns: tuple[str, str], inbox: Folder, new_bytes: int
) -> None:
    """Append rows whose ID is not in the inbox, range-partitioned by arrival. Also completes an interrupted write."""
    num_files = max(_MIN_FILES, new_bytes // _TARGET_FILE_BYTES)
    if inbox.exists():
        df = df.join(
            inbox.spark.read.schema(df.schema).parquet(inbox.path),
            arrival_columns[1],
            "left_anti",
        )
        if df.isEmpty():
            return
    df.repartitionByRange(num_files, *arrival_columns).write.parquet(
        inbox.path, "append"
    )

"""Shared helpers for corpus operators: input cleaning, word tokenisation and materialisation of intermediate results.

Unless an operator documents otherwise:

- Null text is treated as an empty string.
- Rows with a null ID cannot be referenced, so they are dropped.
- Rows are deduplicated by ID, keeping the one with the lexicographically greatest text.
- Extra columns are ignored regardless of name; filters pass them through unchanged.
- Empty input gives an empty result with the usual schema.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.llm.id_filter import with_bloom_membership
from postsieve.scale.joins import JoinSide, lookup
from postsieve.storage.folders import Folder

WHITE_SPACE = r"[\x20\x09-\x0D]"
# Set these when building the session. Any left unset are applied temporarily while a step is running.
STEP_SETTINGS = {
    # Limits a job's local disk usage to that of its largest step, rather than the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and Python each hold several off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def words(text_expr: str) -> str:
    """Build a SQL expression that splits text into non-empty words on ASCII whitespace."""
    return rf"array_remove(split(regexp_replace({text_expr}, r'[\x09-\x0D]', ' '), ' '), '')"


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ID. Duplicates are detected from IDs alone, and only those rows are compared.

    Each task emits only its top-ranked row per ID, so heavily skewed IDs are safe.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().where("count > 1").select(key)
    if not duplicate_ids.count():
        return df
    duplicate_ids = JoinSide.of(duplicate_ids)
    window = Window.partitionBy(key).orderBy(
        F.desc(f"row.{content_col}"), F.col("row").cast("string")
    )
    unique_rows, duplicate_rows = (
        lookup(wrap_in_struct(df, key), duplicate_ids, key, how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = duplicate_rows.withColumn("rank", F.row_number().over(window)).where(
        "rank = 1"
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def wrap_in_struct(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the key and a ``row`` struct of all columns, avoiding name collisions with columns added later."""
    return df.select(key, F.struct("*").alias("row"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text`` for each document."""
    return deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``."""
    return replicate_documents(docs, excluded.selectExpr("doc_id", "0 AS copies"))


def replicate_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` in ``copy_counts`` (default 1). Only Bloom filter matches are shuffled."""
    copy_counts = stored(copy_counts.select("doc_id", "copies"), "changes")
    probed = with_bloom_membership(wrap_in_struct(deduplicate_by_id(docs)), copy_counts)
    candidates = probed.where("among").join(copy_counts.hint("merge"), "doc_id", "left")
    replicated = candidates.selectExpr("inline(array_repeat(row, coalesce(copies, 1)))")
    return probed.where("NOT among").select("row.*").union(replicated)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to shared storage and read it back, so that losing an executor reruns only its tasks."""
    return materialise_to(df, Folder.for_job(df.sparkSession, name))


def materialise_to(df: DataFrame, folder: Folder) -> DataFrame:
    """Materialise a DataFrame like ``stored``, but to a new folder supplied by the caller."""
    spark = df.sparkSession
    with _step_settings(spark):
        df.write.parquet(folder.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STEP_SETTINGS`` the session has not set. The last concurrent step to exit unsets them."""
    with _settings_lock:
        temporary_keys = [
            key
            for key in STEP_SETTINGS
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in temporary_keys:
            spark.conf.set(key, STEP_SETTINGS[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in temporary_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)

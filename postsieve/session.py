"""Recommended Spark session settings. The jobs are tuned for these but produce the same results without them."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins too large to broadcast rely on adaptive query execution (AQE) to handle skew. Both are Spark defaults.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamp predicates are only pushed down to the scan for this type.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # A job has more distinct stages than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Plans embed the suffix rules, which makes them expensive to render on every AQE update.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("postsieve").config(map=RECOMMENDED_SETTINGS)

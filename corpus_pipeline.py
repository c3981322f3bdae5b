"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns,
whatever any extra columns are named. Null and empty texts fail the quality rules. From the second stage on, rows
with a null id are dropped and duplicate rows count once. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from postsieve.llm import exact_dedup, mixing, quality, queries, simhash
from postsieve.llm.corpus import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.filter_by_rules(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their weights. Rates are capped at 1 to avoid reintroducing duplicates."""
    mixture = mixing.fit_mixture(
        docs, queries.domain_labels(docs, sf_dir), queries.DOMAIN_WEIGHTS, max_rate=1.0
    )
    return mixing.resample(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.packing_report(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("domain_mixing", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared folder as Parquet and read back."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

"""Deduplication that avoids shuffling every row when duplicates are rare."""

from pyspark.sql import DataFrame

from postsieve.scale.joins import JoinSide, lookup


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical.

    Duplicate keys are found from the key column alone, and only their rows are shuffled. If there are too many
    to broadcast, all rows are shuffled once by key.
    """
    dup_keys = JoinSide.of(
        df.groupBy(key_col).count().where("count > 1").select(key_col)
    )
    if not dup_keys.fits_broadcast:
        return df.dropDuplicates([key_col])
    unique_df, dup_df = (
        lookup(df, dup_keys, key_col, how).select(df.columns)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(dup_df.dropDuplicates([key_col]))

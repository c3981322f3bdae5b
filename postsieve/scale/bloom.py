"""A distributed Bloom filter, stored as a table so it need not fit on one machine to be built or probed.

All bits for a key fall in one 64-bit word (a blocked Bloom filter: Putze, Sanders and Singler, 2007). Building
is therefore a ``bit_or`` per word, and probing is a join on the word index.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.scale.joins import lookup
from postsieve.scale.stages import pin_measured

# Gives a false positive rate of about 0.6%.
BITS_PER_KEY = 14
NUM_HASHES = 6
WORDS_PER_PAGE = 4096


def build_filter(keys_df: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter from distinct keys, with one row of ``words`` per ``page`` number."""
    keys_df, metrics = pin_measured(keys_df.select(key_col), keys="count(*)")
    num_words = max(1, ceil(metrics["keys"] * BITS_PER_KEY / 64))
    return (
        keys_df.selectExpr(
            f"{_word_index(key_col, num_words)} AS index",
            f"{_bit_mask(key_col)} AS bits",
        )
        .union(keys_df.sparkSession.range(num_words).selectExpr("id", "0L"))
        .groupBy("index")
        .agg(F.expr("bit_or(bits) AS word"))
        .groupBy(F.expr(f"int(index DIV {WORDS_PER_PAGE}) AS page"))
        .agg(F.expr("sort_array(collect_list(struct(index, word))).word AS words"))
    )


def probe_filter(
    df: DataFrame, key_col: str, filter_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true for every key in the filter and for occasional false positives."""
    (num_words,) = filter_df.agg(F.expr("sum(size(words))")).first()
    words_df = filter_df.selectExpr("page", "posexplode(words)").selectExpr(
        f"page * {WORDS_PER_PAGE}L + pos AS _index", "col AS _word"
    )
    return lookup(
        df.selectExpr("*", f"{_word_index(key_col, num_words)} AS _index"),
        words_df,
        "_index",
    ).selectExpr(*df.columns, f"({_bit_mask(key_col)} & ~_word) = 0 AS {output_col}")


def _word_index(key_col: str, num_words: int) -> str:
    return f"pmod(xxhash64({key_col}), {num_words})"


def _bit_mask(key_col: str) -> str:
    bit_positions = (
        f"int(shiftrightunsigned(xxhash64(1, {key_col}), {6 * n}) & 63)"
        for n in range(NUM_HASHES)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"

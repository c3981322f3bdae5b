"""Probe a Bloom filter of document IDs at scan time to avoid shuffling the text of non-matching documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words. Bounds the broadcast size regardless of corpus size.
MAX_WORDS = 2**21
_IDS_PER_WORD = 4
_BIT_MASK_EXPR = (
    "("
    + " | ".join(f"shiftleft(1L, hash({n}, bigint(doc_id)) & 63)" for n in range(4))
    + ")"
)


def with_bloom_membership(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a Bloom filter flag, ``among``, that is true for every row whose ``doc_id`` is in the materialised ``ids``.

    The false positive rate is about 0.5%. It rises once the filter saturates, which affects speed but not results.
    """
    num_words = min(ids.count() // _IDS_PER_WORD + 1, MAX_WORDS)
    word_index_expr = f"pmod(xxhash64(bigint(doc_id)), {num_words}) AS word"
    bloom_filter = ids.groupBy(F.expr(word_index_expr)).agg(
        F.expr(f"bit_or({_BIT_MASK_EXPR}) AS set_bits")
    )
    probed = rows.selectExpr("*", word_index_expr).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    return probed.selectExpr(
        *rows.columns, f"({_BIT_MASK_EXPR} & ~coalesce(set_bits, 0L)) = 0 AS among"
    )

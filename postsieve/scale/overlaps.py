"""Overlap between a few large sets, computed exactly or estimated from compact signatures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.scale.joins import JoinSide, lookup
from postsieve.scale.ordering import top_n_per_group

# Sets up to this size are represented in full. For larger sets, similarity has a standard error of at most 0.016.
SIGNATURE_SIZE = 1000


def count_owner_combinations(
    pairs_df: DataFrame, owner_col: str, item_col: str
) -> DataFrame:
    """Count the ``items`` that belong to each distinct combination of ``owners``.

    The result is sufficient for set algebra and is far smaller than the input pairs.
    """
    owners_df = pairs_df.groupBy(item_col).agg(
        F.expr(f"sort_array(collect_set({owner_col})) AS owners")
    )
    return owners_df.groupBy("owners").agg(F.expr("count(*) AS items"))


def count_intersections(combinations_df: DataFrame) -> DataFrame:
    """Count the items ``shared`` by each overlapping pair of owners ``a`` and ``b``; ``a = b`` gives the set size.

    Pairs are generated per combination rather than per item, and are pre-aggregated before the shuffle.
    """
    pairs_df = combinations_df.selectExpr("explode(owners) AS a", "*").selectExpr(
        "a", "explode(owners) AS b", "items"
    )
    return pairs_df.groupBy("a", "b").agg(F.expr("sum(items) AS shared"))


def signatures(pairs_df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Compute one ``signature`` per owner: a sorted array of its lowest item hashes (a bottom-k sketch)."""
    hashes_df = pairs_df.selectExpr(
        owner_col, f"xxhash64({item_col}) AS hash"
    ).distinct()
    bottom_k_df = top_n_per_group(hashes_df, [owner_col], "hash", SIGNATURE_SIZE)
    return bottom_k_df.groupBy(owner_col).agg(
        F.expr("sort_array(collect_list(hash)) AS signature")
    )


def estimate_similarities(signatures_df: DataFrame, owner_col: str) -> DataFrame:
    """Estimate the Jaccard ``similarity`` of owners ``a < b`` whose signatures share a hash.

    Both signatures are complete up to the lowest last hash of a full signature, so that range is an unbiased sample.
    """
    hashes_df = signatures_df.selectExpr(owner_col, "explode(signature) AS hash")
    signature_lookup = JoinSide.of(signatures_df.select(owner_col, "signature"))
    threshold_expr = (
        f"least(get(of_a, {SIGNATURE_SIZE - 1}), get(of_b, {SIGNATURE_SIZE - 1}))"
    )
    union_size_expr = f"size(filter(concat(of_a, of_b), hash -> coalesce(hash <= {threshold_expr}, true))) - shared"
    pairs_df = count_intersections(
        count_owner_combinations(hashes_df, owner_col, "hash")
    ).where("a < b")
    for side in ("a", "b"):
        pairs_df = lookup(pairs_df, signature_lookup.renamed(side, f"of_{side}"), side)
    return pairs_df.selectExpr("a", "b", f"shared / ({union_size_expr}) AS similarity")

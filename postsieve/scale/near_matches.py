"""An exact similarity join at edit distance 1 that avoids comparing non-matching pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.scale.joins import JoinSide, lookup
from postsieve.scale.stages import pin, run_concurrently

PARTS = 4


def join_within_one_edit(
    df: DataFrame, text_col: str, targets_df: DataFrame, target_col: str
) -> DataFrame:
    """Join distinct rows to the targets that differ by one inserted, deleted or substituted code point.

    Two strings are within one edit if and only if they match after deleting a character from one, or from both
    at the same position. That needs two join keys per character, so a cheaper blocking step filters both sides
    first: an edit falls within one segment of the target, leaving the prefix and suffix around it unchanged.
    """
    df, targets_df = run_concurrently(lambda: pin(df), lambda: pin(targets_df))
    blocking_keys = ", ".join(
        _blocking_keys(text_col, f"(length({text_col}) + {delta})")
        for delta in (-1, 0, 1)
    )
    df = df.selectExpr("*", f"explode(array({blocking_keys})) AS _key")
    targets_df = targets_df.selectExpr(
        "*",
        f"explode(array({_blocking_keys(target_col, f'length({target_col})')})) AS _key",
    )
    shared_keys = JoinSide.of(
        df.selectExpr("_key", "1 AS side")
        .union(targets_df.selectExpr("_key", "2"))
        .groupBy("_key")
        .agg(F.expr("bit_or(side) AS sides"))
        .where("sides = 3")
    )

    def with_variants(blocked_df: DataFrame, variants_expr: str) -> DataFrame:
        candidates_df = (
            lookup(blocked_df, shared_keys, "_key", "left_semi").drop("_key").distinct()
        )
        return candidates_df.selectExpr("*", f"explode({variants_expr}) AS _key")

    pairs_df = lookup(
        with_variants(df, _deletion_keys(text_col, own=0, other=1)),
        with_variants(targets_df, _deletion_keys(target_col, own=1, other=0)),
        "_key",
        "inner",
    )
    return (
        pairs_df.where(f"levenshtein({text_col}, {target_col}, 1) = 1")
        .drop("_key")
        .distinct()
    )


def _blocking_keys(text_col: str, length: str) -> str:
    """Build one blocking key per segment of a target of this length, from the prefix and suffix around it."""
    bounds = [f"int({length} * {n} DIV {PARTS})" for n in range(PARTS + 1)]
    return ", ".join(
        f"xxhash64({length}, {n}, left({text_col}, {bounds[n]}), right({text_col}, {length} - {bounds[n + 1]}))"
        for n in range(PARTS)
    )


def _deletion_keys(text_col: str, own: int, other: int) -> str:
    """Build join keys for the full string and each single-character deletion, with and without its position."""
    deletions = f"transform(sequence(1, length({text_col})), n -> concat(left({text_col}, n - 1), substring({text_col}, n + 1)))"
    keys = f"transform({deletions}, (rest, n) -> array(xxhash64({other}, rest), xxhash64(n + 2, rest)))"
    return f"array_append(flatten({keys}), xxhash64({own}, {text_col}))"

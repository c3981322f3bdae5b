"""Value metrics for the sources of a release: removal impact, trust scores and a greedy set cover of the list."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs, string_array
from postsieve.operators.signups import with_signup_counts
from postsieve.scale.joins import lookup
from postsieve.scale.overlaps import count_owner_combinations, count_intersections
from postsieve.scale.stages import pin, pin_measured, materialise_to_parquet
from postsieve.sources.releases import Release

# Limits the counts collected to the driver to 2 ** 12 source combinations.
SHORTLIST_SIZE = 12


def compute_removal_impact(release: Release, signups: DataFrame) -> DataFrame:
    """Count each source's listed hosts and caught sign-ups, and how many would be lost if it were removed."""
    return (
        release.claims()
        .selectExpr("src", "host", "count(*) OVER (PARTITION BY host) = 1 AS sole")
        .join(with_signup_counts(release.listed(), signups), "host", "left")
        .groupBy("src")
        .agg(
            *exprs(
                "count(listed) AS listed_hosts",
                "count_if(listed AND sole) AS sole_hosts",
                "coalesce(sum(signups), 0) AS signups_caught",
                "coalesce(sum(if(sole, signups, NULL)), 0) AS signups_lost",
            )
        )
    )


def compute_trust_scores(claims: DataFrame, iterations: int = 10) -> DataFrame:
    """Score each ``src`` by how well trusted sources confirm its hosts, normalised to a maximum of 1.

    In each iteration, a host's belief score is the sum of its sources' trust, and a source's trust is the mean
    belief score of its hosts. The update is linear in the pairwise counts of shared hosts, so these are computed
    in one pass over the claims and each iteration only joins against them.
    """
    overlaps = materialise_to_parquet(
        count_intersections(count_owner_combinations(claims, "src", "host")),
        "shared-hosts",
    )
    scores = overlaps.where("a = b").selectExpr(
        "a AS src", "shared AS hosts", "1D AS trust"
    )
    host_count_expr = "max(if(a = b, shared, NULL))"
    agg_exprs = exprs(
        f"{host_count_expr} AS hosts",
        f"sum(shared * trust) / {host_count_expr} AS trust",
    )
    for _ in range(iterations):
        scored_overlaps = lookup(overlaps, scores.selectExpr("src AS b", "trust"), "b")
        scores, metrics = pin_measured(
            scored_overlaps.groupBy(F.expr("a AS src")).agg(*agg_exprs),
            top="max(trust)",
        )
        scores = scores.withColumn("trust", F.col("trust") / F.lit(metrics["top"]))
    return scores


def greedy_set_cover(
    release: Release, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Compute a greedy set cover of the list, selecting at each ``step`` the source with the most uncovered hosts.

    One pass over the uncovered hosts resolves multiple steps. It counts hosts per combination of shortlisted
    sources, which gives their exact marginal gains after any selection among them. The shortlist is reused until
    a source outside it, whose gain can only have decreased, might rank higher.
    """
    combinations = pin(
        count_owner_combinations(
            release.claims().join(release.listed(), "host"), "src", "host"
        )
    )
    selected: dict[str, int] = {}
    while True:
        uncovered = combinations.where(
            f"NOT arrays_overlap(owners, {string_array(selected)})"
        )
        gains = (
            uncovered.selectExpr("explode(owners) AS src", "items")
            .groupBy("src")
            .agg(F.expr("sum(items) AS gain"))
        )
        top_sources = gains.orderBy(F.desc("gain"), "src").take(shortlist_size + 1)
        shortlist = [row.src for row in top_sources[:shortlist_size]]
        runner_up = top_sources[shortlist_size:]
        counts = uncovered.groupBy(
            F.expr(f"array_intersect(owners, {string_array(shortlist)})")
        ).sum("items")
        selected.update(_pick_from_shortlist(counts.collect(), dict(runner_up)))
        if not runner_up:
            break
    added = np.array(list(selected.values()), dtype=np.int64)
    steps = np.arange(1, len(selected) + 1, dtype=np.int32)
    return combinations.sparkSession.createDataFrame(
        pa.table(
            {
                "step": steps,
                "src": pa.array(list(selected), pa.string()),
                "added": added,
                "covered": added.cumsum(),
            }
        )
    )


def _pick_from_shortlist(
    counts: list[tuple[list[str], int]], runner_up: dict[str, int]
) -> Iterator[tuple[str, int]]:
    """Greedily yield shortlisted sources and their gains while they outrank the runner-up's maximum possible gain."""
    while True:
        gains = Counter(runner_up)
        for sources, host_count in counts:
            gains.update(dict.fromkeys(sources, host_count))
        best_src = min(gains, key=lambda src: (-gains[src], src), default=None)
        if best_src is None or best_src in runner_up:
            return
        yield best_src, gains[best_src]
        counts = [
            (sources, host_count)
            for sources, host_count in counts
            if best_src not in sources
        ]

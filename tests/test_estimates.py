"""Tests that approximate jobs stay within their error bounds and sketch size limits."""

import pytest

from postsieve.operators.signups import (
    estimate_distinct_addresses,
    build_address_sketches,
)
from postsieve.plans import feeds
from postsieve.scale.bloom import build_filter, probe_filter
from postsieve.scale.overlaps import SIGNATURE_SIZE, estimate_similarities, signatures
from postsieve.sources.releases import Release
from tests.support.model import Model
from tests.support.rows import create_df, collect_tuples


def test_multi_page_bloom_filter_stays_within_error_bounds(spark):
    keys_df = spark.range(100_000).selectExpr(
        "id < 50000 AS member", "concat('h', id) AS key"
    )
    pages_df = build_filter(keys_df.where("member"), "key")
    hits = dict(
        collect_tuples(
            probe_filter(keys_df, "key", pages_df, "maybe")
            .where("maybe")
            .groupBy("member")
            .count()
        )
    )
    assert pages_df.count() == 3 and hits[True] == 50_000 and hits[False] < 500


def test_address_sketches_have_bounded_size_and_count_duplicates_once(spark):
    signups_df = spark.range(200_000).selectExpr(
        "id AS signup_id",
        "timestamp_seconds(id DIV 100000 * 86400) AS signed_up_at",
        "concat(id % 150000, '@a.b') AS email",
    )
    sketches_df = build_address_sketches(
        signups_df, Release(create_df("file_name string, line string", []))
    )
    assert all(len(sketch) < 17_000 for *_, sketch in collect_tuples(sketches_df))
    assert max(collect_tuples(estimate_distinct_addresses(sketches_df)))[
        2:
    ] == pytest.approx((100_000, 100_000, 150_000), rel=0.05)


def test_feed_mirror_estimates_are_close_to_exact_jaccard(
    spark, data_folder, table_set
):
    model = Model(data_folder(table_set))
    exact = {(a, b): jaccard for a, b, *_, jaccard in model.feed_overlap()}
    estimates = {
        (a, b): estimate
        for a, b, estimate in collect_tuples(
            feeds.feed_mirrors_approx(spark, model.folder)
        )
    }
    assert all(pair in estimates for pair in exact if exact[pair] >= 0.7)
    assert all(
        exact[pair] >= 0.5 and abs(exact[pair] - estimates[pair]) <= 0.1
        for pair in estimates
    )


def test_similarity_estimates_for_sets_larger_than_signature_size():
    sets = [
        range(20_000),
        range(20_000),
        range(5_000, 25_000),
        range(900),
        range(1_300),
        range(-9, 0),
    ]
    signatures_df = signatures(
        create_df(
            "owner int, item int",
            ((n, item) for n, items in enumerate(sets) for item in items),
        ),
        "owner",
        "item",
    )
    assert (
        max(len(signature) for _, signature in collect_tuples(signatures_df))
        == SIGNATURE_SIZE
    )
    estimates = {
        (a, b): estimate
        for a, b, estimate in collect_tuples(
            estimate_similarities(signatures_df, "owner")
        )
    }
    assert estimates[0, 1] == 1 and {(0, 2), (3, 4)} < set(estimates)
    for (a, b), estimate in estimates.items():
        assert estimate == pytest.approx(
            len({*sets[a]} & {*sets[b]}) / len({*sets[a], *sets[b]}), abs=0.05
        )

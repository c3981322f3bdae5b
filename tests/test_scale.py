"""Tests that force the code paths for large and skewed data on small inputs and compare with brute-force results."""

import random
import re
from itertools import accumulate, pairwise, product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from postsieve.operators.harvest import Harvest
from postsieve.operators.payloads import extract_hosts
from postsieve.operators.scrape import mark_stops
from postsieve.operators.signups import select_clean_addresses, screen, with_host
from postsieve.operators.source_value import greedy_set_cover, compute_trust_scores
from postsieve.plans import feeds, lists, parsing, releases, signups
from postsieve.scale.components import label_components
from postsieve.scale.joins import (
    BROADCAST_SETTING,
    get_broadcast_threshold,
    lookup,
    lookup_skewed,
    prune_history,
)
from postsieve.scale.near_matches import join_within_one_edit
from postsieve.scale.ordering import number_rows, with_running_total
from postsieve.scale.overlaps import signatures
from postsieve.scale.repeats import deduplicate_by_key
from postsieve.sources.fetches import Fetches, read_with_suffixes
from postsieve.sources.releases import Release
from postsieve.sources.tables import TableReader
from tests.support.model import Model, group_by_key, is_one_edit_apart
from tests.support.rows import assert_same_rows, create_df, collect_tuples


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def as_if_large(settings):
    """Simulate large inputs by disabling broadcast joins and AQE partition coalescing."""
    settings(
        {
            BROADCAST_SETTING: -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def test_row_numbers_are_consecutive_across_partitions(as_if_large, rng):
    words = {
        "".join(rng.choices("aZ.-é\N{FULLWIDTH TILDE}\N{GRINNING FACE}", k=5))
        for _ in range(500)
    }
    numbered = number_rows(create_df("word string", zip(words)), "word")
    assert numbered.rows.rdd.getNumPartitions() == 8
    assert numbered.count == len(words)
    assert collect_tuples(numbered.rows) == [
        (word, n) for n, word in enumerate(sorted(words), 1)
    ]


def test_running_totals_span_partitions(as_if_large, rng):
    rows = [(rng.choice("aaaaaabc"), n, rng.randrange(5)) for n in range(400)]
    expected = [
        (*row, preceding_total, sum(record[2] for record in group))
        for group in group_by_key(rows, lambda row: row[0]).values()
        for row, preceding_total in zip(
            group, accumulate((record[2] for record in group), initial=0)
        )
    ]
    assert_same_rows(
        with_running_total(
            create_df("key string, n int, amount int", rows), ["key"], ["n"], "amount"
        ),
        expected,
    )


def test_signatures_apply_partial_limit_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        signatures(
            spark.range(10**6).selectExpr("id", "id % 2 AS owner"), "owner", "id"
        )
    )


def test_lookup_broadcasts_small_table_and_uses_skew_join_for_large_table(
    spark, settings
):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "sha1(string(id))"
    )
    lookup_df = spark.range(5000).groupBy(F.expr("id % 1000 AS key")).count()
    assert "BroadcastHashJoin" in get_physical_plan(lookup(skewed_df, lookup_df, "key"))

    settings(
        {
            BROADCAST_SETTING: 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    # distinct() could reuse the join key partitioning, which must not prevent AQE from splitting skewed partitions.
    joined_df = lookup(skewed_df, lookup_df, "key").distinct()
    assert joined_df.toArrow().num_rows == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, settings, monkeypatch, how):
    settings({BROADCAST_SETTING: 1000})
    monkeypatch.setattr("postsieve.scale.joins.ROWS_PER_SHARE", 200)
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    skewed_df = (
        spark.range(4000)
        .union(spark.range(100))
        .selectExpr(key_expr, "nullif(id, 8) AS id")
    )
    lookup_df = spark.range(600).selectExpr("nullif(id % 500, 7) AS key", "id AS value")
    joined_df = lookup_skewed(skewed_df, lookup_df, "key", "id", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert (
        "_share" in get_physical_plan(joined_df)
        and joined_df.columns == expected_df.columns
    )
    assert_same_rows(joined_df, collect_tuples(expected_df))


def test_skewed_host_is_salted_when_blocklist_is_too_large_to_broadcast(
    spark, as_if_large, settings
):
    settings({BROADCAST_SETTING: 1000})
    # Synthetic addresses: 90% share one provider, and the rest use blocklisted hosts.
    email_expr = "concat('user', id % 1000, '@', if(id % 10 = 0, concat('h', id % 100, '.test'), 'popular.test')) AS email"
    signups_df = spark.range(600_000).selectExpr(
        "id AS signup_id", "1L AS site_id", "timestamp(id) AS signed_up_at", email_expr
    )
    release = Release(
        spark.range(100).selectExpr(
            "'domains.txt' AS file_name", "concat('h', id, '.test') AS line"
        )
    )
    partition_counts_df = (
        screen(with_host(signups_df, "signup_id"), release)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 300_000

    addresses_df = select_clean_addresses(signups_df, release).select(
        "address", "signups"
    )
    assert re.search(
        r"SortMergeJoin \[host#\d+, _share#.*LeftAnti", get_physical_plan(addresses_df)
    )
    assert_same_rows(
        addresses_df, [(f"user{n}@popular.test", 600) for n in range(1000) if n % 10]
    )


def test_broadcast_threshold_is_read_from_session_config(spark, settings):
    for config_value, expected_bytes in {
        "-1": -1,
        "10MB": 10 * 2**20,
        "512b": 512,
    }.items():
        settings({BROADCAST_SETTING: config_value})
        assert get_broadcast_threshold(spark) == expected_bytes


def test_prunes_history_by_batch_keys_without_shuffle(spark, settings):
    history_df = spark.range(-9, 9)
    batch_df = create_df("id bigint", [(-2,), (1,), (1,)])
    assert "hashpartitioning" not in get_physical_plan(
        prune_history(history_df, batch_df, "id")
    )
    assert_same_rows(prune_history(history_df, batch_df, "id"), zip([-2, 1]))
    assert prune_history(history_df, batch_df.limit(0), "id").isEmpty()
    settings({BROADCAST_SETTING: 100})
    assert_same_rows(prune_history(history_df, batch_df, "id"), zip([-2, -1, 0, 1]))


@pytest.mark.parametrize("threshold", ["1m", -1])
def test_deduplicates_with_and_without_broadcast(settings, threshold):
    settings({BROADCAST_SETTING: threshold})
    rows = [(str(n), n) for n in range(50)]
    assert_same_rows(
        deduplicate_by_key(
            create_df("text string, id bigint", rows + rows[:5] * 2), "id"
        ),
        rows,
    )


@pytest.mark.parametrize(
    "job",
    [
        parsing.list_entries,
        parsing.json_entries,
        parsing.entry_validate,
        parsing.payload_hosts,
        feeds.feed_hosts,
    ],
)
def test_shuffle_keys_exclude_payload_text_and_array_columns(spark, data_folder, job):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)",
        get_physical_plan(job(spark, data_folder("sf0.001"))),
    )
    assert shuffle_keys and not re.search(
        r"\b(text|body|entries|hosts)#", " ".join(shuffle_keys)
    )


def test_harvest_views_prune_columns_and_partitions(spark, data_folder, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    harvest = Harvest.read(TableReader(spark, data_folder("sf0.001")))
    plan = get_physical_plan(harvest.feed_hashes().select("sha1"))
    assert "ReadSchema: struct<hashes:array<string>>" in plan
    assert re.search(r"PartitionFilters: \[[^\]]*kind#\d+ = other", plan)
    assert "body:" not in get_physical_plan(
        harvest.pool()
    ) and "hosts:" not in get_physical_plan(harvest.quarantine())


def test_extracts_hosts_without_shuffle_or_python_udfs(spark, data_folder):
    tables = TableReader(spark, data_folder("sf0.001"))
    fetches, suffixes = read_with_suffixes(tables)
    plan = get_physical_plan(
        extract_hosts(
            Fetches(fetches.feeds, tables["payloads"]), suffixes.is_valid_host
        )
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_feed_and_release_filters_are_pushed_down(spark, data_folder, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    tables = TableReader(spark, data_folder("sf0.001"))
    assert "In(feed_id, [16,17])" in get_physical_plan(
        Fetches.read(tables, lambda feeds: feeds.of_type("sha1")).payloads
    )
    plan = get_physical_plan(Release.read(tables).listed())
    assert "EqualTo(released_at," in plan and "EqualTo(file_name,domains.txt)" in plan


@pytest.mark.parametrize("max_poll_rows", [0, 25, 1000])
def test_poll_stops_are_independent_of_max_poll_rows(
    as_if_large, settings, data_folder, rng, max_poll_rows
):
    settings({"spark.sql.shuffle.partitions": 40})
    model = Model(data_folder("empty"))
    rows, expected = [], []
    for poll_id in range(14):
        payloads = [
            SimpleNamespace(
                round_no=n // 2,
                hosts=[f"h{rng.randrange(poll_id + 1)}"] * (rng.random() > 0.03),
                id=n,
            )
            for n in range(rng.randint(1, 24))
        ]
        reason, stop_round, used_payloads = model.stop(payloads)
        rows += [(1, poll_id, p.round_no, p.id, p.hosts) for p in payloads]
        expected += [
            (
                1,
                poll_id,
                p.round_no,
                p.id,
                p.hosts,
                reason,
                stop_round,
                p in used_payloads,
            )
            for p in payloads
        ]
    assert {row[5] for row in expected} == {"open", "converged", "no_hosts"}
    schema = (
        "feed_id int, poll_id int, round_no int, payload_id int, hosts array<string>"
    )
    assert_same_rows(
        mark_stops(create_df(schema, rows * 2), max_poll_rows=max_poll_rows), expected
    )


def test_labels_connected_components_for_chain_star_and_isolated_node():
    edges = [*pairwise(range(300)), *((300, n) for n in range(300, 500))]
    nodes_df = create_df("node int, component int", ((n, n) for n in range(501)))
    labelled_rows = sorted(
        collect_tuples(
            label_components(nodes_df, "component", create_df("a int, b int", edges))
        )
    )
    components = [
        [node for node, _ in members]
        for members in group_by_key(labelled_rows, lambda row: row[1]).values()
    ]
    assert components == [list(range(300)), list(range(300, 500)), [500]]


def test_fuzzy_join_finds_all_pairs_at_edit_distance_one(as_if_large, rng):
    texts, targets = (
        {
            "".join(rng.choices("a.\N{GRINNING FACE}", k=rng.randint(0, 9)))
            for _ in range(400)
        }
        for _ in "12"
    )
    pairs_df = join_within_one_edit(
        create_df("a string", zip(texts | {"a" * 100_000})),
        "a",
        create_df("b string", zip(targets)),
        "b",
    )
    assert_same_rows(
        pairs_df, [pair for pair in product(texts, targets) if is_one_edit_apart(*pair)]
    )


def test_greedy_set_cover_is_independent_of_shortlist_size(spark, data_folder):
    release = Release.read(TableReader(spark, data_folder("sf0.001")))
    assert_same_rows(
        greedy_set_cover(release, shortlist_size=3),
        Model(data_folder("sf0.001")).feed_cover_order(),
    )


def test_trust_scores_match_reference_model(spark, data_folder):
    claims_df = Release.read(TableReader(spark, data_folder("awkward"))).claims()
    assert_same_rows(
        compute_trust_scores(claims_df),
        Model(data_folder("awkward")).feed_trust_scores(),
    )

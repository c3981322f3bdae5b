"""Tests that jobs return the same rows after losing shuffle output, as happens on executor loss."""

import pytest

from postsieve.plans import dns, feeds, lists
from tests.support.faults import simulate_shuffle_loss, losing_shuffle_output
from tests.support.model import Model
from tests.support.rows import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    "job", [lists.list_build, feeds.feed_lead_time, dns.host_risk_propagation]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_folder, settings, job
):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    with losing_shuffle_output(spark) as retries:
        rows = collect_tuples(simulate_shuffle_loss(job(spark, data_folder("sf0.001"))))
    assert retries
    assert_same_rows(rows, getattr(Model(data_folder("sf0.001")), job.__name__)())

import re
from contextlib import ExitStack

import pytest

from postsieve.llm import corpus, id_filter
from postsieve.llm.corpus import deduplicate_by_id, replicate_documents


def test_deduplicate_by_id_drops_null_ids_and_keeps_max_text(spark):
    rows = [
        ("x", "a", 1),
        ("y", "b", 1),
        ("x", "b", 1),
        ("x", None, 2),
        ("x", None, 2),
        ("x", "c", None),
    ]
    deduped_df = deduplicate_by_id(
        spark.createDataFrame(rows, "row string, text string, doc_id int")
    )
    assert sorted(deduped_df.collect(), key=lambda row: row.doc_id) == [
        ("x", "b", 1),
        ("x", None, 2),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(0, 100_000, 10).toDF("doc_id")
    matched_df = id_filter.with_bloom_membership(
        spark.range(100_000).selectExpr("int(id) AS doc_id"), ids_df
    ).where("among")
    assert matched_df.where("doc_id % 10 = 0").count() == 10_000
    assert matched_df.count() < 11_000


@pytest.mark.parametrize("max_words", [1, id_filter.MAX_WORDS])
def test_replication_is_correct_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(id_filter, "MAX_WORDS", max_words)
    docs_df = spark.range(1000).selectExpr(
        "'t' AS text", "id AS doc_id", "'own' AS among"
    )
    copy_counts_df = spark.range(0, 1000, 5).selectExpr(
        "id AS doc_id", "int(id % 3) AS copies"
    )
    expected = [
        ("t", n, "own") for n in range(1000) for _ in range(1 if n % 5 else n % 3)
    ]
    assert sorted(replicate_documents(docs_df, copy_counts_df).collect()) == expected


def test_skewed_id_is_partially_deduplicated_before_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    deduped_df = deduplicate_by_id(
        spark.range(3000).selectExpr(
            "if(id < 1000, 0, id) AS doc_id", "string(id) AS text"
        )
    )
    assert re.search(
        r"WindowGroupLimit .*, Partial",
        deduped_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert sorted(deduped_df.collect()) == [
        (0, "999"),
        *((n, str(n)) for n in range(1000, 3000)),
    ]


def test_overlapping_steps_restore_session_conf_and_preserve_user_settings(
    spark, settings
):
    cleanup_key, batch_bytes_key = corpus.STEP_SETTINGS
    settings({batch_bytes_key: "1m"})
    with ExitStack() as second_step:
        with corpus._step_settings(spark):
            second_step.enter_context(corpus._step_settings(spark))
        assert [spark.conf.get(key) for key in corpus.STEP_SETTINGS] == ["true", "1m"]
    assert (spark.conf.get(cleanup_key, None), spark.conf.get(batch_bytes_key)) == (
        None,
        "1m",
    )

"""Integration tests for the reports and the corpus pipeline on Parquet tables."""

import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from postsieve.llm import queries, statements
from postsieve.scale.stages import pin
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    build_corpus,
    create_documents_df,
    generate_prose,
    remove_repeated_spans,
)
from tests.llm.test_mixing import reference_posteriors
from tests.llm.test_ngram_scores import count_ngrams, reference_score
from tests.llm.test_packing import get_tokenizer_path
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import reference_groups
from tests.support.faults import simulate_shuffle_loss, losing_shuffle_output
from tests.support.rows import assert_same_rows, collect_tuples

REPORTS = [
    queries.domain_mix,
    queries.exact_copies,
    queries.personal_data,
    queries.repeated_passages,
    queries.near_copies,
    queries.backoff_scores,
    queries.packed_pieces,
    queries.repeated_bytes,
    queries.quality_verdicts,
    queries.archived_pages,
    queries.common_lines,
    corpus_pipeline.run,
]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def folder(data_folder):
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def corpus(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return build_corpus(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )


@pytest.fixture
def despite_losses(spark, folder):
    """Return a function that runs a report, simulating shuffle output loss once per step."""

    def run_report(report):
        with losing_shuffle_output(spark) as retried:
            result_df = pin(report(spark, folder))
        assert retried
        return result_df

    return run_report


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_produce_empty_reports(spark, folder, tmp_path, report):
    for name in ("documents", "labels", "pages"):
        pq.write_table(
            pq.read_schema(f"{folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert report(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.exact_copies, statements.EXACT_DEDUP_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.common_lines, statements.COMMON_LINES_SQL),
    ],
    ids=["exact copies", "repeated passages", "archived pages", "common lines"],
)
def test_reports_match_reference_sql_after_shuffle_loss(
    spark, folder, tmp_path, report, statement
):
    conn = duckdb.connect()
    for name, key in (("documents", "doc_id"), ("pages", "page_id")):
        from_clause = f"FROM '{folder}/{name}.parquet'"
        duplicates_sql = (
            f"SELECT * REPLACE (-{key} AS {key}) {from_clause} WHERE {key} % 9 = 1"
        )
        conn.sql(f"CREATE TABLE {name} AS {from_clause} UNION ALL {duplicates_sql}")
        conn.table(name).write_parquet(str(tmp_path / f"{name}.parquet"))
    with losing_shuffle_output(spark) as retried:
        actual = collect_tuples(simulate_shuffle_loss(report(spark, str(tmp_path))))
    assert retried
    assert_same_rows(actual, conn.sql(statement).fetchall())


def test_domain_mix(despite_losses, folder, corpus):
    languages = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    examples = {
        row["doc_id"]: languages[row["doc_id"]] if row["quality"] else queries.JUNK
        for row in labels
    }
    actual = collect_by_id(despite_losses(queries.domain_mix))
    token_counts = Counter()
    for doc_id, posteriors in reference_posteriors(corpus, examples).items():
        row = actual[doc_id]
        assert row.n_tokens == len(corpus[doc_id].encode().split())
        assert {domain: row[f"p_{domain}"] for domain in posteriors} == pytest.approx(
            posteriors
        )
        token_counts.update(
            {
                domain: row.rate * row.n_tokens * posterior
                for domain, posterior in posteriors.items()
            }
        )
    token_shares = {
        domain: token_counts[domain] / token_counts.total()
        for domain in queries.DOMAIN_WEIGHTS
    }
    assert token_shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.01)


def test_backoff_scores(despite_losses, corpus):
    counts_by_doc = {doc_id: count_ngrams(text, 3) for doc_id, text in corpus.items()}
    corpus_counts = Counter()
    for counts in counts_by_doc.values():
        corpus_counts.update(counts)
    actual = collect_by_id(despite_losses(queries.backoff_scores))
    for doc_id, text in corpus.items():
        matches, total = reference_score(
            text, lambda ngram: corpus_counts[ngram] - counts_by_doc[doc_id][ngram], 3
        )
        assert actual[doc_id][:-1] == (
            doc_id,
            counts_by_doc[doc_id][()],
            *matches,
            pytest.approx(total),
        )


def test_personal_data(despite_losses, corpus):
    actual = collect_by_id(despite_losses(queries.personal_data))
    for doc_id, text in corpus.items():
        spans = reference_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert actual[doc_id] == (
            doc_id,
            *counts,
            sha256(serialized_spans),
            serialized_spans,
            0,
        )


def test_repeated_bytes(despite_losses, corpus):
    encoded = {doc_id: text.encode() for doc_id, text in corpus.items()}
    assert collect_by_id(despite_losses(queries.repeated_bytes)) == {
        doc_id: (
            doc_id,
            len(encoded[doc_id]),
            len(encoded[doc_id]) - len(retained_bytes),
            len(removed_spans),
            sha256(bytes(retained_bytes)),
        )
        for doc_id, (removed_spans, retained_bytes) in remove_repeated_spans(
            encoded, 100
        ).items()
    }


def test_near_copies(despite_losses, corpus):
    expected = {
        doc_id: (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in reference_groups(corpus).items()
    }
    assert collect_by_id(despite_losses(queries.near_copies)) == expected


def test_packed_pieces(despite_losses, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in corpus.items()
    }
    sequence_lengths = defaultdict(int)
    for chunk in (
        despite_losses(queries.packed_pieces).orderBy("sequence_id", "offset").collect()
    ):
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )


def test_quality_verdicts_match_labels(spark, folder, corpus):
    actual = collect_by_id(queries.quality_verdicts(spark, folder))
    for doc_id, text in corpus.items():
        counts = reference_counts(text)
        assert actual[doc_id][1:7] == (
            *counts,
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0],
        )
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    assert all(
        actual[row["doc_id"]].kept
        == (row["quality"] and not actual[row["doc_id"]].base_failed)
        for row in labels
    )


def test_archived_pages(spark, folder):
    pages = {
        row["page_id"]: row["html"].encode()
        for row in pq.read_table(f"{folder}/pages.parquet").to_pylist()
    }
    expected = [
        (page_id, len(html), hashlib.sha1(html).hexdigest())
        for page_id, html in sorted(pages.items())
    ]
    assert (
        sorted(row[:3] for row in queries.archived_pages(spark, folder).collect())
        == expected
    )


def test_each_pipeline_stage_filters_expected_documents(spark, tmp_path):
    english = {
        n: generate_prose(n, 60, vocabulary=50).replace("w", "th") for n in range(180)
    }
    german = {
        n: generate_prose(n, 60, vocabulary=50).replace("w", "sch")
        for n in range(180, 200)
    }
    long_text = generate_prose(1, 20_000).replace("w", "th")
    injected_texts = {
        300: "$$$ " * 50,
        301: english[0] + " ",
        302: long_text,
        303: long_text + " more",
    }
    docs = create_documents_df(
        spark,
        [
            *(english | german | injected_texts).items(),
            (1, english[1]),
            *EDGE_CASE_ROWS,
        ],
    )
    docs = docs.withColumn(
        "lang",
        F.when(F.col("doc_id").between(180, 199), "de").when(
            F.col("doc_id") != 5, "en"
        ),
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": range(200), "quality": [1, None] * 100}),
        tmp_path / "labels.parquet",
    )

    ids_by_stage, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        ids_by_stage.append({row.doc_id for row in docs.collect()})
    assert ids_by_stage[0] == {*english, *german, 301, 302, 303}
    assert ids_by_stage[1] == ids_by_stage[0] - {0}
    assert ids_by_stage[2] == ids_by_stage[1] - {303}
    assert len(ids_by_stage[3] & set(german)) >= 19
    assert 10 <= len(ids_by_stage[3] & set(english)) <= 40
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == ids_by_stage[3]


@pytest.mark.parametrize("language", [None, "it"])
def test_mix_domains_keeps_all_documents_when_no_language_has_a_weight(
    spark, folder, corpus, caplog, language
):
    docs = queries.documents(spark, folder).withColumn(
        "lang", F.lit(language).cast("string")
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.mix_domains(spark, docs, folder).collect()
    ) == list(corpus)
    assert "all documents get the same rate" in caplog.text

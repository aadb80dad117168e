"""End-to-end tests that every stage affects the token output. The insult and credential are fake."""

from collections import Counter

import pytest

import corpus_pipeline
from cartlight.llm.corpus import read_documents
from cartlight.llm.mixing import build_mixed_stream
from cartlight.llm.secret_scan import PLACEHOLDER
from cartlight.operators import joins
from cartlight.workspace import create_small_df
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.test_executor_loss import simulate_executor_loss

CLEAN_DOCS = [
    (n, generate_text(n, 120), "web" if n < 400 else "books") for n in range(100, 420)
]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 120)} grubnik grubnik", "books") for n in range(500, 540)
]
DUPLICATE_DOCS = [
    (600, generate_text(410, 120).upper().lower(), "books"),
    (601, generate_text(12, 60_000) + " x", "books"),
]
DOCS_WITH_SECRETS = [
    (700, f"{generate_text(700, 50)} password=hunter2hunter2 end", "books")
]


def write_corpus(spark, corpus_dir, docs_df, labels) -> str:
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.usefixtures("keyed_plans")
def test_each_stage_handles_edge_case_rows_despite_executor_loss(
    spark, tmp_path, tokenizer
):
    input_df = with_conflicting_columns(
        documents(
            spark,
            EDGE_CASE_ROWS
            + CLEAN_DOCS
            + TOXIC_DOCS
            + DUPLICATE_DOCS
            + DOCS_WITH_SECRETS,
        )
    )
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS[::2] + TOXIC_DOCS[::2]
    ]
    corpus_dir = write_corpus(spark, tmp_path, input_df.coalesce(3), labels)

    docs_df, ids_by_stage = read_documents(spark, corpus_dir), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        result_df = stage(spark, docs_df, corpus_dir)
        simulate_executor_loss(spark)
        result_df.write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in rows(docs_df.select("doc_id"))
        )

    assert ids_by_stage["toxicity"] == Counter(
        row[0]
        for row in EDGE_CASE_ROWS + CLEAN_DOCS + DUPLICATE_DOCS + DOCS_WITH_SECRETS
    )
    duplicate_ids = Counter([2, 3, None, 7, 8, 600, 2**62, 2**62])
    assert (
        ids_by_stage["secret_scan"]
        == ids_by_stage["simhash_near_dedup"]
        == ids_by_stage["toxicity"] - duplicate_ids
    )
    mixed_df = spark.read.parquet(f"{corpus_dir}/source_mixing")
    source_counts = dict(rows(mixed_df.groupBy("source").count()))
    assert source_counts["books"] == 24 and 100 < source_counts["web"] < 250
    expected_order_df = build_mixed_stream(
        spark.read.parquet(f"{corpus_dir}/secret_scan")
    ).select("doc_id")
    assert (
        docs_df.orderBy("position").select("doc_id").collect()
        == expected_order_df.collect()
    )

    decoded_texts = Counter(
        tokenizer.decode(row.token_ids, False) for row in docs_df.collect()
    )
    assert decoded_texts == Counter(
        text or "" for (text,) in rows(mixed_df.select("text"))
    )
    assert f"{generate_text(700, 50)} password={PLACEHOLDER} end" in decoded_texts


@pytest.mark.usefixtures("cluster_like")
def test_output_is_unchanged_when_lookups_are_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    input_df = with_conflicting_columns(
        documents(
            spark,
            EDGE_CASE_ROWS
            + CLEAN_DOCS
            + TOXIC_DOCS
            + DUPLICATE_DOCS
            + DOCS_WITH_SECRETS,
        )
    )
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS[::2] + TOXIC_DOCS[::2]
    ]
    corpus_dir = write_corpus(spark, tmp_path, input_df.coalesce(3), labels)

    def run_pipeline() -> list:
        return corpus_pipeline.run(spark, corpus_dir).orderBy("position").collect()

    expected = run_pipeline()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert expected and run_pipeline() == expected


def test_empty_corpus_returns_no_tokens(spark, no_docs, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, no_docs, []))
    assert tokens_df.isEmpty() and "token_ids" in tokens_df.columns

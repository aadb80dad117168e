"""Tests that suffix sums over the length histogram match per-document token counts."""

import numpy as np
import pytest

from cartlight.llm import queries
from cartlight.llm.corpus import read_documents
from cartlight.llm.token_counts import (
    CONTEXT_LIMITS,
    QUANTILES,
    context_limit_report,
    length_histogram,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS

pytestmark = pytest.mark.usefixtures("keyed_plans")


def brute_force_token_stats(tokenizer, texts, limits, quantiles):
    lengths = [len(tokenizer.encode(text or "").ids) for text in texts]
    length_by_quantile = {
        quantile: np.quantile(lengths, quantile, method="inverted_cdf")
        for quantile in quantiles
    }
    return [
        (
            limit,
            lengths.count(limit),
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
            [
                quantile
                for quantile, length in length_by_quantile.items()
                if length == limit
            ],
            len(lengths),
            sum(lengths),
        )
        for limit in {*lengths, *limits}
    ]


def test_corpus_report_matches_brute_force(spark, sample_shop, tokenizer):
    texts = [
        text for (text,) in rows(read_documents(spark, sample_shop).select("text"))
    ]
    expected = brute_force_token_stats(tokenizer, texts, CONTEXT_LIMITS, QUANTILES)
    assert_same_rows(rows(queries.token_budget(spark, sample_shop)), expected)


@pytest.mark.usefixtures("cluster_like")
def test_edge_case_rows_and_limits_match_brute_force(odd_docs, vocabulary, tokenizer):
    limits_and_quantiles = (0, 1, 1, 50, 10**12), (0.0, 0.1875, 0.5, 1.0)
    report_df = context_limit_report(
        length_histogram(odd_docs, vocabulary), *limits_and_quantiles
    )
    assert_same_rows(
        rows(report_df),
        brute_force_token_stats(
            tokenizer, [row[1] for row in EDGE_CASE_ROWS], *limits_and_quantiles
        ),
    )


def test_empty_corpus_reports_zero_counts(no_docs, vocabulary):
    report_df = context_limit_report(length_histogram(no_docs, vocabulary), limits=[8])
    assert rows(report_df) == [(8, 0, 0, 0, 0, [], 0, 0)]

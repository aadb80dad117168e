"""Tests that sharded search with WAND pruning exactly matches brute-force BM25 scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from cartlight.llm import queries
from cartlight.llm.corpus import read_documents
from cartlight.llm.search import K1, B, build_index, open_index, read_blocks, search
from cartlight.llm.wand import Bm25, Postings, WandTraversal
from cartlight.llm.words import TokenizedTexts
from cartlight.workspace import create_small_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

pytestmark = pytest.mark.usefixtures("keyed_plans")

QUERY_SCHEMA = "query_id long, text string"


def brute_force_search(docs, query_rows, k):
    def count_terms(text):
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    doc_term_counts = [
        (doc_id, count_terms(text)) for doc_id, text, *_ in docs if doc_id is not None
    ]
    doc_freq = Counter(term for _, doc_terms in doc_term_counts for term in doc_terms)
    mean_length = sum(doc_terms.total() for _, doc_terms in doc_term_counts) / len(
        doc_term_counts
    )
    terms_by_query = {}
    for query_id, text, *_ in query_rows:
        terms_by_query[query_id] = terms_by_query.get(
            query_id, Counter()
        ) | count_terms(text)
    terms_by_query.pop(None, None)

    def bm25_score(query_terms, doc_terms):
        length_norm = K1 * (1 - B + B * doc_terms.total() / mean_length)
        return sum(
            query_terms[term]
            * math.log1p(
                (len(doc_term_counts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (doc_terms[term] * (K1 + 1) / (doc_terms[term] + length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    return [
        (query_id, rank, doc_id, -neg_score)
        for query_id, query_terms in terms_by_query.items()
        for rank, (neg_score, doc_id) in enumerate(
            sorted(
                (-round(bm25_score(query_terms, doc_terms), 6), doc_id)
                for doc_id, doc_terms in doc_term_counts
            )[:k],
            start=1,
        )
        if neg_score
    ]


def test_similar_documents_match_brute_force_top_ten(spark, sample_shop):
    docs = rows(read_documents(spark, sample_shop))
    expected = brute_force_search(docs, [row for row in docs if row[0] % 50 == 0], 10)
    assert_same_rows(rows(queries.similar_documents(spark, sample_shop)), expected)


@pytest.mark.usefixtures("cluster_like")
def test_results_are_exact_across_shards_blocks_query_batches_and_ties(spark, tmp_path):
    docs = [
        (n * 7 % 600, generate_text(n % 200, 5 + n % 200), f"s{n % 3}")
        for n in range(600)
    ]
    query_rows = [(n, generate_text(1000 + n, 1 + n)) for n in range(30)] + [
        (99, "unheard-of")
    ]
    build_index(
        documents(spark, docs).repartition(3), f"{tmp_path}/index", "source", 16
    )
    index = open_index(spark, f"{tmp_path}/index")
    results_df = search(
        index, create_small_df(spark, query_rows, QUERY_SCHEMA), k=4, wave_terms=300
    )
    assert_same_rows(rows(results_df), brute_force_search(docs, query_rows, 4))


def test_selective_query_skips_most_blocks(spark, tmp_path):
    docs = [(n, generate_text(n, 50) + " needle" * (n % 100 == 0)) for n in range(2000)]
    index = build_index(
        documents(spark, docs).coalesce(1), f"{tmp_path}/index", None, 8
    )
    term_hashes = TokenizedTexts(pa.array(["needle re"])).hashes.view(np.int64)
    query_postings = Postings.invert(
        term_hashes, np.zeros(2, int), np.array([5.0, 0.1])
    )
    traversal = WandTraversal(np.array([1]), query_postings, k=3)
    for batch in index.table.toArrow().to_batches():
        for block in read_blocks(batch, Bm25(K1, B, 50)):
            traversal.visit(block)
    assert traversal.tally["entered"] < 0.3 * traversal.tally["reached"]
    assert [doc_id % 100 for doc_id in traversal.hits()["doc_id"]] == [0, 0, 0]


def test_edge_case_rows_match_brute_force(odd_docs, tmp_path):
    index = build_index(odd_docs, f"{tmp_path}/index", cluster_by="lang")
    results_df = search(index, odd_docs.withColumnRenamed("doc_id", "query_id"), k=5)
    assert_same_rows(
        rows(results_df), brute_force_search(EDGE_CASE_ROWS, EDGE_CASE_ROWS, 5)
    )


def test_empty_index_returns_no_results(spark, no_docs, tmp_path):
    index = build_index(no_docs, f"{tmp_path}/index")
    results_df = search(index, create_small_df(spark, [(1, "word")], QUERY_SCHEMA))
    assert results_df.isEmpty() and results_df.columns == [
        "query_id",
        "rank",
        "doc_id",
        "score",
    ]

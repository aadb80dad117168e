"""Exact top-k BM25 search over a sharded inverted index, pruned by block-max WAND.

The index stores only term counts and document lengths, so it is built map-side without a shuffle.
Corpus-wide statistics are applied through the query weights and the mean document length. Scores
are therefore comparable across shards, and merging each shard's top k yields the global top k.

Terms are the words produced by `cartlight.llm.words`, identified by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.functions.numbers import total
from cartlight.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    find_run_starts,
)
from cartlight.llm.corpus import sanitize_text
from cartlight.llm.wand import PostingBlock, Bm25, Postings, WandTraversal
from cartlight.llm.words import TokenizedTexts
from cartlight.llm.workers import map_batches, make_text_udf, slice_by_size
from cartlight.operators.ranking import top_k_per_group, with_running_totals
from cartlight.workspace import materialize_as_table, new_work_folder

K1, B = 1.2, 0.75

# Block-local document indices must fit in one byte. Blocks of long documents hold fewer of them.
MAX_BLOCK_DOCUMENTS = 256
MAX_BLOCK_BYTES = 2 << 20

# Queries are broadcast in batches ("waves") of at most this many terms and results combined.
# A batch may exceed the limit by one query.
MAX_QUERY_BATCH_TERMS = 2_000_000

_QUERIES_PER_TRAVERSAL = 1024
_BLOCKS_PER_SHARD = 2048
_BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, list_sizes array<int>,"
    " max_counts binary, posting_docs binary, posting_counts binary"
)
_HIT_SCHEMA = "query_id long, doc_id long, score double"

type _Wave = list[tuple[np.ndarray, Postings]]


class SearchIndex(NamedTuple):
    """An index table with one row per posting block, plus its block, document and word counts."""

    table: DataFrame
    blocks: int
    documents: int
    words: int


def build_index(
    docs: DataFrame,
    path: str,
    cluster_by: str | None = None,
    block_documents: int = MAX_BLOCK_DOCUMENTS,
) -> SearchIndex:
    """Index the full `text` of every row with a non-null `doc_id` into a new Parquet directory.

    Each block holds documents of similar length with the same `cluster_by` value, such as language.
    This tightens the block-max bounds without affecting results. Null and empty texts count as
    documents but never match, and duplicate rows are indexed separately. Other columns are ignored.
    """
    if not 0 < block_documents <= MAX_BLOCK_DOCUMENTS:
        raise ValueError(f"A block holds 1 to {MAX_BLOCK_DOCUMENTS} documents")
    input_df = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        sanitize_text(),
        F.xxhash64(cluster_by or F.lit(0)),
    )
    input_df = input_df.toDF("doc_id", "text", "cluster")
    map_batches(
        input_df, partial(_build_blocks, block_documents), _BLOCK_SCHEMA
    ).write.parquet(path)
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load an index written by `build_index`."""
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    lengths_df = blocks_df.select(F.posexplode("lengths").alias("place", "length"))
    counts = lengths_df.agg(
        F.count_if(F.col("place") == 0), F.count("*"), total("length")
    ).first()
    return SearchIndex(blocks_df, *counts)


def search(
    index: SearchIndex,
    queries_df: DataFrame,
    k: int = 10,
    k1: float = K1,
    b: float = B,
    wave_terms: int = MAX_QUERY_BATCH_TERMS,
) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the top `k` matches for each `query_id`.

    The full `text` is used as the query, and each term is weighted by its count times
    `ln(1 + (N - df + 0.5) / (df + 0.5))`. Scores have six decimal places, and ties go to the lower
    `doc_id`. Only documents that share a term with the query are returned, so a null or empty
    query, or an empty index, produces no rows. Queries with a null ID are skipped. Rows with the
    same ID are merged into one query using each term's maximum count.
    """
    if k < 1 or k1 <= 0 or not 0 <= b <= 1:
        raise ValueError("k and k1 must be positive, and b between 0 and 1")
    spark = index.table.sparkSession
    bm25 = Bm25(k1, b, index.words / max(index.documents, 1))

    # Tasks stream their blocks, so a few large shards maximize pruning at no extra memory cost.
    parallelism = spark.sparkContext.defaultParallelism
    shards_df = index.table.coalesce(
        max(2 * parallelism, math.ceil(index.blocks / _BLOCKS_PER_SHARD))
    )

    results_dir = new_work_folder(spark, "hits")
    for wave in _batch_queries(_weight_query_terms(index, queries_df), k, wave_terms):
        broadcast_wave = spark.sparkContext.broadcast(wave)
        hits_df = map_batches(
            shards_df, partial(_search_shard, broadcast_wave, bm25, k), _HIT_SCHEMA
        )
        top_k_df = top_k_per_group(hits_df, ["query_id"], k, "score", "doc_id")
        top_k_df.select("query_id", "rank", "doc_id", "score").write.parquet(
            results_dir, mode="append"
        )
        broadcast_wave.destroy()
    return spark.read.parquet(results_dir)


def _weight_query_terms(index: SearchIndex, queries_df: DataFrame) -> DataFrame:
    """Return each query's `terms` that occur in the corpus, with corpus-wide TF-IDF `weights`."""
    term_hashes = make_text_udf(queries_df.sparkSession, _hash_words, "array<long>")(
        sanitize_text()
    )
    term_counts_df = (
        queries_df.filter(F.col("query_id").isNotNull())
        .select(F.col("query_id").cast("long"), "text")
        .distinct()
        .select("query_id", F.xxhash64("text").alias("row"), term_hashes.alias("all"))
        .select("query_id", "row", F.explode_outer("all").alias("term"))
        .groupBy("query_id", "row", "term")
        .count()
    )
    posting_sizes_df = index.table.select(
        F.inline(F.arrays_zip("terms", "list_sizes"))
    ).toDF("term", "size")
    # Materialize the aggregate so that AQE can split join partitions skewed by common terms.
    doc_frequencies_df = materialize_as_table(
        posting_sizes_df.groupBy("term").agg(F.sum("size").alias("df"))
    )
    idf = F.log1p((index.documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    term_weights = F.collect_list(F.struct("term", "weight"))
    return (
        term_counts_df.join(doc_frequencies_df, "term")
        .groupBy("query_id", "term")
        .agg(F.max(F.col("count") * idf).alias("weight"))
        .groupBy("query_id")
        .agg(
            term_weights["term"].alias("terms"), term_weights["weight"].alias("weights")
        )
    )


def _batch_queries(
    weighted_queries_df: DataFrame, k: int, wave_terms: int
) -> Iterator[_Wave]:
    """Yield one or more size-bounded query batches, each with an inverted index per query group."""
    query_size = F.size("terms") + k
    batched_df = with_running_totals(
        weighted_queries_df, ["query_id"], {"end": query_size}
    )
    batched_df = batched_df.withColumn(
        "wave", F.floor((F.col("end") - query_size) / wave_terms)
    )
    wave_ids = [
        wave_id for (wave_id,) in batched_df.select("wave").distinct().collect()
    ]
    for wave_id in wave_ids or [0]:
        query_table = (
            batched_df.filter(F.col("wave") == wave_id).toArrow().combine_chunks()
        )
        yield [
            _invert_queries(group)
            for group in query_table.to_batches(_QUERIES_PER_TRAVERSAL)
        ]


def _invert_queries(queries: pa.RecordBatch) -> tuple[np.ndarray, Postings]:
    terms, weights = (
        queries[name].flatten().to_numpy() for name in ("terms", "weights")
    )
    query_indices = sizes_to_parent_indices(queries["terms"].value_lengths().to_numpy())
    return queries["query_id"].to_numpy(), Postings.invert(
        terms, query_indices, weights
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    offsets = pa.array(sizes_to_offsets(words.counts), pa.int32())
    return pa.ListArray.from_arrays(offsets, words.hashes.view(np.int64))


def _build_blocks(
    block_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each batch, longest documents first, since they raise the pruning thresholds fastest."""
    for batch in filter(len, batches):
        text_sizes, cluster_keys = (
            pc.binary_length(batch["text"]).to_numpy(),
            batch["cluster"].to_numpy(),
        )
        sort_order = np.lexsort((-text_sizes, cluster_keys))
        padded_sizes = np.maximum(text_sizes, MAX_BLOCK_BYTES // block_documents)
        block_row_indices = [
            cluster_indices[block_slice]
            for cluster_indices in np.split(
                sort_order, find_run_starts(cluster_keys[sort_order])[1:]
            )
            for block_slice in slice_by_size(
                padded_sizes[cluster_indices], MAX_BLOCK_BYTES
            )
        ]
        for row_indices in sorted(
            block_row_indices, key=lambda indices: -text_sizes[indices[0]]
        ):
            yield _build_block_row(batch.take(row_indices))


def _build_block_row(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(docs["text"])
    terms = words.hashes.view(np.int64)
    postings = Postings.invert(terms, words.owners, np.ones_like(terms))
    term_counts = postings.values.astype(
        np.min_scalar_type(postings.values.max(initial=0))
    )
    columns = {
        "doc_ids": docs["doc_id"].to_numpy(),
        "lengths": words.counts,
        "terms": postings.terms,
        "list_sizes": postings.sizes.astype(np.int32),
        "max_counts": np.maximum.reduceat(
            term_counts, sizes_to_offsets(postings.sizes)[:-1]
        ).tobytes(),
        "posting_docs": postings.owners.astype(np.uint8).tobytes(),
        "posting_counts": term_counts.tobytes(),
    }
    return pa.record_batch(
        {name: pa.array([values]) for name, values in columns.items()}
    )


def read_blocks(batch: pa.RecordBatch, bm25: Bm25) -> Iterator[PostingBlock]:
    """Decode index rows into posting blocks. Counts use the narrowest integer type that fits."""
    for row in batch.to_struct_array():
        doc_ids, lengths, terms, list_sizes = (
            row[i].values.to_numpy() for i in range(4)
        )
        max_counts, doc_indices, term_counts = (row[i].as_buffer() for i in range(4, 7))
        if len(doc_indices):
            decode_counts = partial(
                np.frombuffer, dtype=f"u{len(term_counts) // len(doc_indices)}"
            )
            postings = Postings(
                terms,
                list_sizes,
                np.frombuffer(doc_indices, np.uint8),
                decode_counts(term_counts),
            )
            yield PostingBlock(
                doc_ids, lengths, postings, decode_counts(max_counts), bm25
            )


def _search_shard(
    wave: Broadcast[_Wave], bm25: Bm25, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    traversals = [
        WandTraversal(query_ids, weights, k) for query_ids, weights in wave.value
    ]
    for batch in batches:
        for block in read_blocks(batch, bm25):
            for traversal in traversals:
                traversal.visit(block)
    for traversal in traversals:
        yield pa.record_batch(traversal.hits())

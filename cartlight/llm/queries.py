"""Queries that run each corpus operator with default settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.llm import (
    bpe,
    mixing,
    quality,
    search,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from cartlight.llm.corpus import read_documents, read_labels, read_pages
from cartlight.llm.secret_examples import bootstrap_findings
from cartlight.llm.secret_scan import find_secrets, fit_scanner
from cartlight.llm.training import is_held_out, collect_training_sample
from cartlight.llm.vocabulary import Vocabulary
from cartlight.llm.warc_writer import PAGE_ID_FIELD, write_warc
from cartlight.workspace import new_work_folder

QUERY_SAMPLE_INTERVAL = 50


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 50th document, using its full text as the query."""
    docs = read_documents(spark, data_dir)
    index = search.build_index(docs, new_work_folder(spark, "index"), cluster_by="lang")
    query_docs = docs.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search.search(
        index, query_docs.select(F.col("doc_id").alias("query_id"), "text")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary = Vocabulary.load(spark)
    encoded_df = bpe.encode_documents(read_documents(spark, data_dir), vocabulary)
    joined_token_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.decode_documents(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_token_ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        collect_training_sample(docs, read_labels(spark, data_dir), "toxic")
    )
    return _build_score_report(toxicity.score_toxicity(docs, model))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest ID in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixed stream that downsamples large sources."""
    return mixing.mix_sources(
        read_documents(spark, data_dir).select("doc_id", "source")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = quality.fit_quality_model(
        collect_training_sample(docs, read_labels(spark, data_dir), "quality")
    )
    return _build_score_report(quality.score_quality(docs, model))


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token lengths, quantiles and how much of the corpus each context limit retains."""
    docs = read_documents(spark, data_dir)
    vocabulary = Vocabulary.load(spark)
    return token_counts.context_limit_report(
        token_counts.length_histogram(docs, vocabulary)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each page's capture."""
    archive_dir = new_work_folder(spark, "archives")
    write_warc(read_pages(spark, data_dir), archive_dir)
    captures_df = warc.assemble_captures(
        warc.read_warc(spark, archive_dir, payloads=False)
    )
    payload_cols = ("payload_bytes", "payload_digest")
    summaries_df = captures_df.select(
        "capture_id",
        warc.metadata_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        *(
            f"response.{name}"
            for name in (*payload_cols, "record_type", "refers_to", "target_uri")
        ),
        F.size("requests").alias("n_requests"),
    )
    return warc.resolve_revisits(summaries_df, "refers_to").select(
        "page_id",
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "target_uri",
        "n_requests",
    )


def _build_score_report(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )

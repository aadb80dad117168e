"""Tests that the parallel mixing schedule matches sequential earliest-deadline-first scheduling."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from cartlight.llm import queries
from cartlight.llm.mixing import (
    MixtureConfig,
    mix_sources,
    build_mixed_stream,
    with_stored_positions,
)
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

pytestmark = pytest.mark.usefixtures("scalable_plans")


def make_corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, f"text {n}", source) for n, source in enumerate(sources)]
    )


def reference_schedule(shares: dict, block_counts: dict) -> list:
    weights = {
        name: Fraction(share, sum(shares.values())) for name, share in shares.items()
    }
    scheduled_counts, schedule = Counter(), []
    while True:
        eligible_sources = [
            name
            for name in sorted(weights)
            if scheduled_counts[name] // weights[name] <= len(schedule)
        ]
        next_source = min(
            eligible_sources,
            key=lambda name: math.ceil((scheduled_counts[name] + 1) / weights[name]),
        )
        if scheduled_counts[next_source] == block_counts[next_source]:
            return schedule
        scheduled_counts[next_source] += 1
        schedule.append(next_source)


def assert_proportional_mix(mixed_df) -> list:
    """Assert that slots are contiguous and every prefix is under one block off each source's quota."""
    slots = (
        mixed_df.filter("in_mixture")
        .select("slot", "source", "target_weight")
        .distinct()
    )
    slots = sorted(rows(slots))
    assert [slot for slot, *_ in slots] == list(range(len(slots)))
    weights = {source: weight for _, source, weight in slots}
    scheduled_counts = Counter()
    for slot, source, _ in slots:
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[name] - weight * (slot + 1)) < 1 - 1e-9
            for name, weight in weights.items()
        )
    return [source for _, source, _ in slots]


@pytest.mark.usefixtures("cluster_like")
def test_explicit_weights_follow_earliest_deadline_first(spark):
    """Sorting by deadline alone would put the heavy source several blocks over its quota here."""
    shares = {"heavy": 11, **{f"light{n}": 1 for n in range(6)}, "middle": 3}
    sizes = {name: 40 * share for name, share in shares.items()} | {
        "middle": 101,
        "unwanted": 9,
    }
    weights = {name: share / 20 for name, share in shares.items()}
    mixed_df = mix_sources(
        make_corpus(spark, sizes), MixtureConfig(weights, block_documents=2)
    )
    block_counts = {name: math.ceil(size / 2) for name, size in sizes.items()}
    assert assert_proportional_mix(mixed_df) == reference_schedule(shares, block_counts)
    position_counts = Counter(
        position for (position,) in rows(mixed_df.select("position"))
    )
    assert (
        position_counts.pop(None) == 9
        and len(position_counts) == sum(sizes.values()) - 9
    )


def test_downsamples_only_the_dominant_source(spark):
    docs_df = make_corpus(
        spark, {"huge": 1600, "a": 100, "b": 100, "c": 100, None: 100}
    )
    stream_rows = build_mixed_stream(
        docs_df, MixtureConfig(block_documents=1)
    ).collect()
    sizes = Counter(row.source for row in stream_rows)
    assert sizes == {"huge": 800, "a": 100, "b": 100, "c": 100, None: 100}
    assert Counter(row.source for row in stream_rows[:120])["huge"] == 80
    assert (
        build_mixed_stream(
            docs_df.repartition(7), MixtureConfig(block_documents=1)
        ).collect()
        == stream_rows
    )


@pytest.mark.usefixtures("cluster_like")
def test_stream_order_is_preserved_across_parquet_files(spark, tmp_path):
    stream_df = build_mixed_stream(make_corpus(spark, {"a": 700, "b": 300, None: 200}))
    stream_df.write.option("maxRecordsPerFile", 70).parquet(f"{tmp_path}/the stream")
    positioned_df = with_stored_positions(spark.read.parquet(f"{tmp_path}/the stream"))
    ordered_ids = [row.doc_id for row in stream_df.collect()]
    assert sorted(rows(positioned_df.select("position", "doc_id"))) == list(
        enumerate(ordered_ids)
    )


def test_stored_positions_handle_edge_case_rows_and_non_file_input(
    spark, odd_docs, tmp_path
):
    conflicting_df = odd_docs.withColumnsRenamed(
        {"slot": "position", "bucket": "_metadata"}
    )
    conflicting_df.write.parquet(f"{tmp_path}/odd")
    positioned_df = with_stored_positions(spark.read.parquet(f"{tmp_path}/odd"))
    assert positioned_df.columns == conflicting_df.columns
    assert sorted(row.position for row in positioned_df.collect()) == list(
        range(len(EDGE_CASE_ROWS))
    )
    assert set(rows(with_stored_positions(odd_docs).select("position"))) == {(None,)}


def test_tiny_source_does_not_truncate_long_stream(spark):
    mixed_df = mix_sources(
        make_corpus(spark, {"a": 5000, "b": 5000, "tiny": 1}), MixtureConfig(None, 1, 1)
    )
    assert mixed_df.filter("in_mixture").count() == 10_001


def test_balanced_sources_keep_all_rows_in_long_stream(spark):
    docs_df = make_corpus(spark, {f"source{n}": 8_065 + n for n in range(7)})
    assert build_mixed_stream(docs_df).count() == docs_df.count()


@pytest.mark.usefixtures("cluster_like")
def test_quotas_are_exact_when_schedule_is_too_large_to_broadcast(spark):
    sizes = {"huge": 16_000, "a": 1_009, "b": 997, "c": 1_003, None: 991}
    mixed_df = mix_sources(make_corpus(spark, sizes), MixtureConfig(block_documents=1))
    assert Counter(assert_proportional_mix(mixed_df)) == sizes | {"huge": 8_000}
    assert mixed_df.select("position").distinct().count() == sum(sizes.values())


def test_rare_sources_keep_target_weight_throughout_long_stream(spark):
    sizes = {"a": 4_001, "b": 2_503, "c": 1_201} | {
        f"rare{n}": 1 + n % 7 for n in range(30)
    }
    mixed_df = mix_sources(
        make_corpus(spark, sizes), MixtureConfig(flattening=1, block_documents=1)
    )
    weights = dict(rows(mixed_df.select("source", "target_weight").distinct()))
    assert weights == pytest.approx(
        {name: n / sum(sizes.values()) for name, n in sizes.items()}
    )
    assert assert_proportional_mix(mixed_df) == reference_schedule(sizes, sizes)


def test_corpus_mixture_is_proportional_with_unique_positions(spark, sample_shop):
    mixed_df = queries.source_mixture(spark, sample_shop)
    assert (
        assert_proportional_mix(mixed_df)
        and mixed_df.select("position").distinct().count() == 1000
    )


def test_preserves_edge_case_rows(odd_docs, no_docs):
    mixed_df = mix_sources(odd_docs, MixtureConfig(block_documents=1))
    assert_proportional_mix(mixed_df)
    assert mixed_df.select("position").distinct().count() == len(EDGE_CASE_ROWS)
    passthrough_cols = ["doc_id", "text", "source", "row", "`a.b`"]
    assert rows(mixed_df.select(passthrough_cols)) == rows(
        odd_docs.select(passthrough_cols)
    )
    assert mix_sources(no_docs).isEmpty()


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": 1, "b": math.pi}]
)
def test_rejects_invalid_weights(no_docs, weights):
    with pytest.raises(ValueError):
        mix_sources(no_docs, MixtureConfig(weights))

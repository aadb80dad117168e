"""Tests that the toxicity and quality classifiers generalise to held-out data without leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlight.llm import quality, queries
from cartlight.llm.corpus import read_labels
from cartlight.llm.quality import (
    EmbeddingSettings,
    build_ngram_bags,
    fit_quality_model,
    score_quality,
)
from cartlight.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from cartlight.llm.training import (
    TrainingSample,
    SampleLimits,
    is_held_out,
    collect_training_sample,
)
from cartlight.workspace import create_small_df
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"

# "Grubnik" and "up yonder" are made-up insults; "up" and "yonder" are non-toxic on their own.
LABEL_BY_SUFFIX = {
    "grubniks grubniked": 1,
    "up yonder": 1,
    "up": 0,
    "yonder": 0,
    "yonder up": 0,
    "": 0,
}


@pytest.fixture(scope="module")
def sample():
    suffixes = list(LABEL_BY_SUFFIX) * 40
    texts = [f"{generate_text(n, 60)} {suffix}" for n, suffix in enumerate(suffixes)]
    return TrainingSample(
        pa.array(texts), np.array([LABEL_BY_SUFFIX[suffix] for suffix in suffixes])
    )


@pytest.fixture(scope="module", params=["toxicity", "quality"])
def classifier(request, sample):
    if request.param == "toxicity":
        return fit_toxicity_model(sample), score_toxicity
    return fit_quality_model(sample, EmbeddingSettings(max_passes=2)), score_quality


@pytest.mark.usefixtures("keyed_plans")
@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.3), (queries.quality_scores, "quality", 0.7)],
    ids=["toxicity", "quality"],
)
def test_held_out_accuracy_is_high_for_both_classes(
    spark, large_shop, query, label, threshold
):
    scores = query(spark, large_shop).toPandas()
    folds = [zlib.crc32(str(doc_id).encode()) % 4 for doc_id in scores.doc_id]
    assert scores.doc_id.is_unique and scores.score.between(0, 1).all()
    assert (scores.held_out == (np.array(folds) == 2)).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    held_out = scores[scores.held_out].merge(read_labels(spark, large_shop).toPandas())
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() >= 0.97
        and is_correct.groupby(held_out[label]).mean().min() >= 0.85
    )


def test_training_sample_is_bounded_deterministic_and_excludes_held_out_labels(spark):
    docs_df = documents(
        spark, [(n, f"{n} " + "x" * (5000 if n % 7 == 0 else 90)) for n in range(400)]
    )
    labels_df = docs_df.select("doc_id", is_held_out().cast("int").alias("toxic"))
    training_sample = collect_training_sample(
        docs_df, labels_df, "toxic", SampleLimits(documents=60, text_bytes=4000)
    )
    assert not training_sample.labels.any()
    assert 3900 < sum(len(text) for text in training_sample.texts.to_pylist()) <= 4000
    repartitioned_sample = collect_training_sample(
        docs_df.repartition(5), labels_df, "toxic", SampleLimits(60, 4000)
    )
    assert repartitioned_sample.texts == training_sample.texts


def test_training_sample_handles_edge_case_labels(spark, odd_docs):
    label_rows = [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 7),
        (9, 0),
        (9, 1),
        (8, 0),
        (8, 0),
        (12345, 1),
    ]
    training_sample = collect_training_sample(
        odd_docs, create_small_df(spark, label_rows, LABEL_SCHEMA), "toxic"
    )
    expected = [
        ("", 0),
        (generate_text(7, 80), 0),
        (generate_text(9, 60), 1),
        (generate_text(10, 60), 1),
    ]
    assert sorted(
        zip(training_sample.texts.to_pylist(), training_sample.labels.tolist())
    ) == sorted(expected)


def test_toxicity_model_is_sparse_and_uses_word_order_and_stems(sample):
    model = fit_toxicity_model(sample)
    filler = generate_text(999, 60)
    assert 0 < len(model.features) < 30
    suffixes = ["up yonder", "“GRUBNIKERY”", "yonder up", ""]
    scores = model.probabilities(
        pa.array([f"{filler} {suffix}" for suffix in suffixes])
    )
    assert (scores >= 0.3).tolist() == [True, True, False, False]


def test_detects_toxicity_at_end_of_long_text(sample):
    clean_text = generate_text(5, 100_000)
    scores = fit_toxicity_model(sample).probabilities(
        pa.array([clean_text, clean_text + " grubniks" * 50])
    )
    assert scores[0] < 0.3 <= scores[1]


def test_quality_score_is_softmax_of_mean_embedding(sample):
    model = fit_quality_model(sample, EmbeddingSettings(max_passes=2))
    texts = pa.array([text or "" for _, text, _ in EDGE_CASE_ROWS])
    bags = build_ngram_bags(texts, model.settings)
    mean_embeddings = np.array(
        [weights @ model.embeddings[buckets] for buckets, weights in bags]
    )
    exp_logits = np.exp(mean_embeddings @ model.classes.T)
    assert model.probabilities(texts) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-4
    )


def test_chunked_processing_preserves_all_ngrams(monkeypatch):
    texts = pa.array(["ab, c", "", generate_text(3, 40)])
    settings = EmbeddingSettings()
    unchunked_bags = build_ngram_bags(texts, settings)
    # 16 features: the end marker, 2 words, 1 word bigram, and 6 + 4 + 2 character n-grams (n = 2-4).
    assert unchunked_bags[0][1] == pytest.approx([1 / 16] * 16)
    monkeypatch.setattr(quality, "_CHARACTERS_AT_ONCE", 3)
    np.testing.assert_equal(build_ngram_bags(texts, settings), unchunked_bags)


def test_edge_case_rows_are_scored_independently(classifier, odd_docs, no_docs):
    model, score_fn = classifier
    scored_df = score_fn(odd_docs, model)
    assert len(scored_df.columns) == len(odd_docs.columns)
    actual = rows(scored_df.select(F.coalesce("text", F.lit("")), "score"))
    expected_scores = [model.probabilities(pa.array([text]))[0] for text, _ in actual]
    assert len(actual) == len(EDGE_CASE_ROWS) and [
        score for _, score in actual
    ] == pytest.approx(expected_scores)
    at_threshold_df = score_fn(odd_docs.where("text = ''"), model, dict(actual)[""])
    assert at_threshold_df.first().predicted == 1 and score_fn(no_docs, model).isEmpty()


def test_empty_labels_give_no_toxic_rows_and_neutral_quality_scores(spark, odd_docs):
    empty_sample = collect_training_sample(
        odd_docs, create_small_df(spark, [], LABEL_SCHEMA), "toxic"
    )
    assert rows(drop_toxic(odd_docs, fit_toxicity_model(empty_sample))) == rows(
        odd_docs
    )
    assert fit_quality_model(empty_sample).probabilities(
        pa.array(["", "word"])
    ).tolist() == [0.5, 0.5]

"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Each feature has its own learning rate, and L1 regularization drives nearly all
weights to exactly zero, so the broadcast model is only a few kilobytes. Weights are constrained to
be non-negative so that benign words cannot offset toxic ones.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.llm.arrays import lookup_sorted, find_run_starts, sigmoid
from cartlight.llm.training import TrainingSample, shuffled_epoch_indices, with_scores
from cartlight.llm.words import TokenizedTexts
from cartlight.llm.workers import slice_texts

THRESHOLD = 0.3

_FILTER_HASH_BITS = 18
_TYPICAL_WORD_COUNT = 500


@dataclass(frozen=True)
class FtrlSettings:
    """Feature extraction settings and training hyperparameters for the toxicity model.

    Features are unigrams, bigrams, and skip-grams with gaps of up to `max_skip` words. Word
    prefixes of each length in `stem_bytes` are also features, so inflected forms share weights.
    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. The L1
    penalty per epoch is `l1 * sqrt(sample size)`, matching the growth of spurious correlations.
    Training runs full epochs until it has seen `min_updates` documents or reached `max_passes`.
    """

    max_skip: int = 2
    stem_bytes: range = range(4, 10)
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.06
    l2: float = 0.0
    min_updates: int = 20_000
    max_passes: int = 20
    seed: int = 42


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format, sorted by text index (`owners`) and feature hash."""

    owners: np.ndarray
    hashes: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model that stores non-zero weights by sorted 32-bit feature hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    settings: FtrlSettings

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        tokens, candidates = TokenizedTexts(texts), []
        for text_indices, hashes in _iter_ngram_hashes(tokens, self.settings):
            filter_hits = np.flatnonzero(
                self._may_have_weight.take(hashes >> (32 - _FILTER_HASH_BITS))
            )
            candidates.append((text_indices[filter_hits], hashes[filter_hits]))
        term_weights = _compute_term_weights(tokens, candidates)
        matched, feature_indices = lookup_sorted(term_weights.hashes, self.features)
        contributions = self.weights[feature_indices] * term_weights.values[matched]
        return sigmoid(
            self.bias
            + np.bincount(term_weights.owners[matched], contributions, len(texts))
        )

    @cached_property
    def _may_have_weight(self) -> np.ndarray:
        """A hash-prefix bitmap that filters out most features much faster than a binary search."""
        bitmap = np.zeros(1 << _FILTER_HASH_BITS, bool)
        bitmap[self.features >> (32 - _FILTER_HASH_BITS)] = True
        return bitmap


def fit_toxicity_model(
    sample: TrainingSample, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Fit the model on a bounded sample. With no toxic examples, the model scores every text 0."""
    if not sample.labels.any():
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -math.inf, settings)
    features, examples = _build_training_examples(sample, settings)
    epochs = min(math.ceil(settings.min_updates / len(examples)), settings.max_passes)
    linear_acc, sq_grad_acc = np.zeros((2, len(features) + 1))

    def compute_weights(
        linear_acc: np.ndarray, sq_grad_acc: np.ndarray, epochs: int
    ) -> np.ndarray:
        """Solve the FTRL update in closed form. The bias (last) has no L1 or sign constraint."""
        thresholded = np.minimum(
            linear_acc + settings.l1 * math.sqrt(len(examples)) * epochs, 0
        )
        thresholded[-1] = linear_acc[-1]
        return -thresholded / (
            (settings.beta + np.sqrt(sq_grad_acc)) / settings.alpha + settings.l2
        )

    for step, example_index in enumerate(
        shuffled_epoch_indices(len(examples), epochs, settings.seed)
    ):
        feature_indices, values = examples[example_index]
        old_sq_grad = sq_grad_acc[feature_indices]
        weights = compute_weights(
            linear_acc[feature_indices], old_sq_grad, 1 + step // len(examples)
        )
        gradient = (sigmoid(weights @ values) - sample.labels[example_index]) * values
        sq_grad_acc[feature_indices] = new_sq_grad = old_sq_grad + gradient**2
        linear_acc[feature_indices] += (
            gradient
            - (np.sqrt(new_sq_grad) - np.sqrt(old_sq_grad)) / settings.alpha * weights
        )

    weights = compute_weights(linear_acc, sq_grad_acc, epochs)
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_indices],
        weights[nonzero_indices],
        float(weights[-1]),
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each row's `text`, and a `predicted` label.

    Null and empty texts are scored on the bias alone, and long texts are not truncated. A score
    equal to `threshold` is predicted as 1. Duplicate rows are preserved, existing columns with the
    same names are replaced, and empty input gives an empty result.
    """
    return with_scores(docs, model.probabilities, threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` predicts as non-toxic, with all columns unchanged."""
    scored_df = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored_df.filter(F.col("predicted") == 0).select("row.*")


def _iter_ngram_hashes(
    tokens: TokenizedTexts, settings: FtrlSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and 32-bit hash of every occurrence, one feature type at a time."""
    yield tokens.owners, tokens.hashes.astype(np.uint32)
    distances = range(1, settings.max_skip + 2)
    for extractor, sizes in (
        (tokens.pairs, distances),
        (tokens.stems, settings.stem_bytes),
    ):
        for positions, hashes in map(extractor, sizes):
            yield tokens.owners[positions], hashes.astype(np.uint32)


def _compute_term_weights(
    tokens: TokenizedTexts, ngrams: Iterable[tuple[np.ndarray, np.ndarray]]
) -> _SparseFeatures:
    """Compute term weights that are 1 for one occurrence in a typical text and saturate at 3.

    Weights grow more slowly in longer texts, which contain more rare words by chance.
    """
    keys = np.sort(
        np.concatenate([text_indices << 32 | hashes for text_indices, hashes in ngrams])
    )
    run_starts = find_run_starts(keys)
    text_indices = keys[run_starts] >> 32
    term_freqs = np.diff(run_starts, append=len(keys))
    length_norm = 0.5 + 1.5 * np.sqrt(tokens.counts / _TYPICAL_WORD_COUNT)
    return _SparseFeatures(
        text_indices,
        keys[run_starts].astype(np.uint32),
        3 * term_freqs / (term_freqs + length_norm[text_indices]),
    )


def _build_training_examples(
    sample: TrainingSample, settings: FtrlSettings
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the selected feature hashes and each text's (indices, values), including a bias term.

    A feature must occur in at least two toxic texts, since otherwise it could only memorize one
    text's label.
    """

    def iter_text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch_slice in slice_texts(texts):
            tokens = TokenizedTexts(texts[batch_slice])
            term_weights = _compute_term_weights(
                tokens, _iter_ngram_hashes(tokens, settings)
            )
            boundaries = np.searchsorted(
                term_weights.owners, range(1, len(tokens.counts))
            )
            yield from zip(
                np.split(term_weights.hashes, boundaries),
                np.split(term_weights.values, boundaries),
            )

    toxic_texts = sample.texts.filter(sample.labels == 1)
    unique_hashes, doc_freqs = np.unique_counts(
        np.concatenate([hashes for hashes, _ in iter_text_features(toxic_texts)])
    )
    features = unique_hashes[doc_freqs > 1]
    examples = []
    for hashes, values in iter_text_features(sample.texts):
        matched, feature_indices = lookup_sorted(hashes, features)
        examples.append(
            (np.append(feature_indices, len(features)), np.append(values[matched], 1))
        )
    return features, examples

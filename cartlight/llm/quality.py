"""Score document quality with supervised subword embeddings.

Words, word bigrams and character n-grams are hashed to learned embeddings. A document is
represented by its mean embedding and classified by a softmax layer (Joulin et al., "Bag of Tricks
for Efficient Text Classification", 2016). Both layers are trained jointly by stochastic gradient
descent.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlight.llm.arrays import sizes_to_offsets, find_run_starts, sigmoid
from cartlight.llm.training import TrainingSample, shuffled_epoch_indices, with_scores
from cartlight.llm.words import TokenizedTexts
from cartlight.llm.workers import slice_texts

THRESHOLD = 0.7

# Reserved buckets: an end-of-text marker that occurs once per text, and a shared bucket for bigrams
# of two identical words, so that repetition is detected even for words not seen in training.
_END_OF_TEXT, _REPEATED_WORD = 0, 1

# An odd number near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_CHARACTERS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class EmbeddingSettings:
    """Hyperparameters for a model with `2 ** bucket_bits` embeddings of size `dimensions`.

    The learning rate decays linearly to zero. Training runs full epochs over the sample until it
    has processed `min_updates` documents or completed `max_passes` epochs.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    character_grams: range = range(2, 5)
    learning_rate: float = 0.2
    min_updates: int = 4_000
    max_passes: int = 30
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per hash bucket and softmax weights for each class."""

    embeddings: np.ndarray
    classes: np.ndarray
    settings: EmbeddingSettings

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the softmax probability of class 1 for each text's mean embedding."""
        margin_sums, ngram_counts = np.zeros((2, len(texts)))
        for buckets, offsets in _hash_ngrams(texts, self.settings):
            non_empty = np.flatnonzero(np.diff(offsets))
            margin_sums[non_empty] += np.add.reduceat(
                self._margins.take(buckets), offsets[non_empty]
            )
            ngram_counts += np.diff(offsets)
        return sigmoid(margin_sums / ngram_counts)

    @cached_property
    def _margins(self) -> np.ndarray:
        """Per-bucket logit margin (class 1 minus class 0). By linearity, a text's margin is their mean."""
        return (self.embeddings @ (self.classes[1] - self.classes[0])).astype(
            np.float64
        )


def fit_quality_model(
    sample: TrainingSample, settings: EmbeddingSettings = EmbeddingSettings()
) -> QualityModel:
    """Fit the model on a bounded sample. If the sample is empty, the model scores every text 0.5."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(0, settings.dimensions**-0.5, (2, settings.dimensions))
    output_weights = output_weights.astype(np.float32)
    text_batches = (sample.texts[row_slice] for row_slice in slice_texts(sample.texts))
    bags = [bag for texts in text_batches for bag in build_ngram_bags(texts, settings)]
    num_epochs = min(
        math.ceil(settings.min_updates / max(len(bags), 1)), settings.max_passes
    )
    example_indices = shuffled_epoch_indices(len(bags), num_epochs, settings.seed)

    for step, example_index in enumerate(example_indices):
        buckets, frequencies = bags[example_index]
        learning_rate = settings.learning_rate * (1 - step / len(example_indices))
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(output_weights @ mean_embedding)
        error[sample.labels[example_index]] -= 1
        # Normalize the update so that the mean embedding's step size is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies),
            learning_rate * error @ output_weights,
        )
        output_weights -= np.outer(learning_rate * error, mean_embedding)
    return QualityModel(embeddings, output_weights, settings)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a quality `score` from 0 to 1 and a `predicted` label based on each row's `text`.

    Null and empty texts are scored using only the end-of-text embedding, and long texts are not
    truncated. Duplicate rows are preserved, and a score equal to `threshold` is predicted as 1.
    Existing columns with the same names are replaced, and empty input returns an empty result.
    """
    return with_scores(docs, model.probabilities, threshold)


def build_ngram_bags(
    texts: pa.Array, settings: EmbeddingSettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct n-gram buckets and their relative frequencies."""
    ngram_groups = list(_hash_ngrams(texts, settings))
    bags = []
    for text_index in range(len(texts)):
        text_buckets = [
            buckets[offsets[text_index] : offsets[text_index + 1]]
            for buckets, offsets in ngram_groups
        ]
        sorted_buckets = np.sort(np.concatenate(text_buckets))
        run_starts = find_run_starts(sorted_buckets)
        frequencies = np.diff(run_starts, append=len(sorted_buckets)) / len(
            sorted_buckets
        )
        bags.append((sorted_buckets[run_starts], frequencies.astype(np.float32)))
    return bags


def _hash_ngrams(
    texts: pa.Array, settings: EmbeddingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the bucket of every occurrence and the offsets of each text."""
    shift_bits = 32 - settings.bucket_bits
    yield np.full(len(texts), _END_OF_TEXT, np.uint32), np.arange(len(texts) + 1)

    words = TokenizedTexts(texts)
    word_offsets = sizes_to_offsets(words.counts)
    yield words.hashes.astype(np.uint32) >> shift_bits, word_offsets

    bigram_starts, bigram_hashes = words.pairs(1)
    buckets = bigram_hashes.astype(np.uint32) >> shift_bits
    buckets[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]] = (
        _REPEATED_WORD
    )
    yield buckets, np.searchsorted(bigram_starts, word_offsets)

    for hashes, offsets in _hash_char_ngrams(texts, settings.character_grams):
        yield hashes >> shift_bits, offsets


def _hash_char_ngrams(
    texts: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash the character n-grams of whitespace-separated tokens, preserving case and punctuation.

    The spaces around a token act as boundary markers, so an n-gram may start or end with one.
    """
    padded_texts = [f" {text} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets([len(text) for text in padded_texts])
    joined_text = "".join(padded_texts)
    for chunk_start in range(0, len(joined_text), _CHARACTERS_AT_ONCE):
        chunk = joined_text[
            chunk_start : chunk_start + _CHARACTERS_AT_ONCE + lengths.stop
        ]
        code_points = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32), ord(" ")
        )
        non_space = code_points != ord(" ")
        hashes = code_points * _HASH_MULTIPLIER
        within_token = non_space
        for length in range(1, lengths.stop):
            if length in lengths:
                starts = np.flatnonzero(within_token[:_CHARACTERS_AT_ONCE])
                yield hashes.take(starts), np.searchsorted(
                    starts, offsets - chunk_start
                )
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[length:]
            ) * _HASH_MULTIPLIER
            within_token = (
                non_space[:-1] | non_space[1:]
                if length == 1
                else within_token[:-1] & non_space[length - 1 : -1]
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()

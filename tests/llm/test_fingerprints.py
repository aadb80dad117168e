"""Tests that the fingerprint collision rate matches the generalised Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest

from cartlight.llm.fingerprints import (
    DIGITS_PER_SAMPLE,
    NUM_SAMPLES,
    estimate_jaccard_similarity,
    weighted_fingerprints,
)
from cartlight.workspace import create_small_df
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

pytestmark = pytest.mark.usefixtures("scalable_plans")

# Term counts per document pair. The first two pairs have the same terms and differ only by weight.
COUNTS = [
    ((1, 1, 1), (4, 4, 4)),
    ((30, 1, 1, 1), (1, 1, 1, 30)),
    ((5, 2, 0, 1), (4, 2, 1, 1)),
    ((1, 1, 0), (0, 1, 1)),
    ((2, 0), (0, 2)),
    ((3, 7), (3, 7)),
]
NUM_TRIALS = 150


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    def make_text(counts, trial):
        return " ".join(
            f"t{trial}_{term}" for term, n in enumerate(counts) for _ in range(n)
        )

    texts = [
        make_text(counts, trial)
        for pair in COUNTS
        for trial in range(NUM_TRIALS)
        for counts in pair
    ]
    fingerprint_rows = sorted(
        rows(weighted_fingerprints(documents(spark, enumerate(texts))))
    )
    fingerprints = [fingerprint for _, fingerprint in fingerprint_rows]
    pairs_df = create_small_df(
        spark, zip(fingerprints[::2], fingerprints[1::2]), "a string, b string"
    )
    estimates = (
        pairs_df.select(estimate_jaccard_similarity("a", "b"))
        .toPandas()
        .to_numpy()
        .reshape(len(COUNTS), NUM_TRIALS)
    )

    for pair, pair_estimates in zip(COUNTS, estimates):
        jaccard = np.min(pair, axis=0).sum() / np.max(pair, axis=0).sum()
        expected_std = np.sqrt(jaccard * (1 - jaccard) / NUM_SAMPLES)
        assert pair_estimates.mean() == pytest.approx(
            jaccard, abs=4 * expected_std / np.sqrt(NUM_TRIALS)
        )
        assert pair_estimates.std() == pytest.approx(expected_std, rel=0.25)


def test_preserves_edge_case_rows_and_equal_term_counts_share_a_fingerprint(
    odd_docs, no_docs
):
    actual = rows(
        weighted_fingerprints(odd_docs, keys=("doc_id", "text", "digest", "copies"))
    )
    assert Counter(row[:2] for row in actual) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    text_fingerprints = {
        ((text or "").strip(), fingerprint) for _, text, _, _, fingerprint in actual
    }
    assert (
        len(text_fingerprints)
        == len(dict(text_fingerprints))
        == len({fingerprint for _, fingerprint in text_fingerprints})
    )
    assert {len(fingerprint) for _, fingerprint in text_fingerprints} == {
        NUM_SAMPLES * DIGITS_PER_SAMPLE
    }
    assert weighted_fingerprints(no_docs, samples=2).isEmpty()


def test_similarity_to_null_fingerprint_is_null(spark):
    pair_df = create_small_df(spark, [("abcdef", None)], "a string, b string")
    assert rows(pair_df.select(estimate_jaccard_similarity("a", "b"))) == [(None,)]

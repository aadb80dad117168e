"""Test that posting list entries that cannot produce a match are pruned before the shuffle."""

import random

import pytest

from cartlight.shoppers import lookalikes
from tests.compare import rows
from tests.plans import get_shuffle_write_bytes
from tests.test_learned_structure import make_interactions_df

pytestmark = pytest.mark.usefixtures("cluster_like")


def assert_only_identical_users_match(spark, num_users: int) -> None:
    rng = random.Random(7)
    product_sets = [rng.sample(range(600), 25) for _ in range(num_users)]
    actual = rows(
        lookalikes.find_similar_users(
            make_interactions_df(spark, [*product_sets, product_sets[0]])
        )
    )
    assert sorted(actual) == [(0, num_users, 25, 1.0), (num_users, 0, 25, 1.0)]


def test_shuffle_size_is_bounded_for_unmatched_users(spark):
    bytes_before = get_shuffle_write_bytes(spark)
    assert_only_identical_users_match(spark, 1000)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 400 * 25 * 1000


def test_salting_hot_product_posting_lists_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "ROWS_PER_LANE", 1)
    assert_only_identical_users_match(spark, 100)

"""Test that co-occurring pairs are found without shuffling the many pairs that occur only once."""

import random
from collections import Counter
from itertools import combinations

import pytest

from cartlight.operators.cooccurrence import find_cooccurring_pairs
from cartlight.workspace import create_small_df
from tests.compare import rows
from tests.plans import get_shuffle_write_bytes

pytestmark = pytest.mark.usefixtures("cluster_like")


def assert_exact_pairs(spark, groups: list[list[int]], **options) -> None:
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    memberships = [
        (group, item) for group, items in enumerate(groups) for item in items
    ]
    pairs = find_cooccurring_pairs(
        create_small_df(spark, memberships, "g int, i long"), ["g"], "i", **options
    )
    assert sorted(rows(pairs)) == sorted(
        (*pair, n, n) for pair, n in pair_counts.items() if n > 1
    )


def test_shuffle_bytes_per_pair_are_below_size_of_two_ids(spark):
    rng = random.Random(1)
    bytes_before = get_shuffle_write_bytes(spark)
    assert_exact_pairs(spark, [rng.sample(range(3000), 100) for _ in range(150)])
    assert (
        0 < get_shuffle_write_bytes(spark) - bytes_before < 16 * 150 * (100 * 99 // 2)
    )


@pytest.mark.parametrize("tile_items", [6, 100])
def test_finds_all_pairs_with_hot_items_and_mixed_group_sizes(
    spark, monkeypatch, tile_items
):
    monkeypatch.setattr("cartlight.operators.partitions.ROWS_PER_TASK", 40)
    rng = random.Random(2)
    cold_items = [*range(50), *range(51, 100)]
    groups = [[50, *rng.sample(cold_items, rng.randrange(1, 16))] for _ in range(40)]
    assert_exact_pairs(spark, groups, tile_items=tile_items)

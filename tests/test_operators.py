"""Test the generic operators against brute force, using the query plans large tables would get."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlight.operators import joins
from cartlight.operators.cooccurrence import find_cooccurring_pairs
from cartlight.operators.distributions import density_curve, histogram
from cartlight.operators.graphs import connected_components, page_rank
from cartlight.operators.merge import union_batches
from cartlight.operators.nested import flatten
from cartlight.operators.quantiles import exact_quantiles
from cartlight.operators.ranking import top_k, with_positions, with_running_totals
from cartlight.operators.timeline import Timelines
from cartlight.workspace import create_small_df
from tests.compare import assert_same_rows, rows
from tests.shops import parse_utc

pytestmark = pytest.mark.usefixtures("cluster_like")

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows are duplicates of a single hot key."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50)
    return spark.range(4000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = create_small_df(
        spark, [(0, "a"), (0, "b"), (1, None), (77, "c")], "key long, name string"
    )
    salted = joins.salted_join(skewed, lookup, ["key"], how, rows_per_lane=100)
    assert rows(salted) == rows(skewed.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    joined = joins.salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], rows_per_lane=100
    )
    key_partitions = joined.select("key", F.spark_partition_id()).collect()
    assert (
        max(
            Counter(partition for key, partition in key_partitions if key == 0).values()
        )
        <= 2000 / 2
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(skewed, skewed, ["key"], "full")
    with pytest.raises(ValueError, match="types"):
        joins.salted_join(skewed, skewed.select(skewed.key.cast("int")), ["key"])


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_semi_join_keys_returns_same_rows_with_or_without_broadcast(
    skewed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_limit)
    filtered = skewed.filter("key < 4")
    assert rows(joins.semi_join_keys(skewed, filtered)) == rows(filtered)


def test_top_k_breaks_ties_by_code_point(spark):
    names = [
        ("\U0001f6d2", 2),
        ("\uff5e", 2),
        ("a", 2),
        ("B", 2),
        ("z", 3),
        ("n", None),
    ]
    top = top_k(
        create_small_df(spark, names, "name string, n long"), 6, by="n", key="name"
    )
    ranked = [row.name for row in top.orderBy("rank").collect()]
    assert ranked == ["z", "B", "a", "\uff5e", "\U0001f6d2", "n"]


def test_positions_and_running_totals_continue_across_partitions(spark):
    numbers = spark.range(1000, numPartitions=5).withColumn("tied", F.col("id") % 3)
    order = [F.desc("tied"), "id"]
    expected = sorted(range(1000), key=lambda n: (-(n % 3), n))

    positions = with_positions(numbers, order, "position").select("position", "id")
    assert sorted(rows(positions)) == list(enumerate(expected, start=1))
    totals = with_running_totals(numbers, order, {"so_far": F.col("id")}).select(
        "id", "so_far"
    )
    assert dict(rows(totals)) == dict(zip(expected, accumulate(expected)))


amounts = st.one_of(
    st.integers(-300, 300).map(lambda cents: cents / 100),
    st.integers(0, 50).map(lambda cents: 5000 + cents / 100),
    st.sampled_from([-1e12, 1e-9, 1e12]),
)


@few_examples
@given(
    st.lists(st.lists(st.tuples(amounts, st.integers(1, 9)), min_size=1), min_size=3)
)
def test_exact_quantiles_match_numpy(spark, groups):
    quantiles = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "highest": 1.0}
    values = [(key, *entry) for key, group in enumerate(groups) for entry in group]
    df = create_small_df(
        spark, [*values, (0, None, 5), (-1, None, 1)], "key int, x double, n long"
    )
    expected = [
        (
            key,
            *map(float, np.quantile(np.repeat(*zip(*group)), list(quantiles.values()))),
        )
        for key, group in enumerate(groups)
    ]
    actual = sorted(rows(exact_quantiles(df, ["key"], "x", quantiles, weight="n")))
    assert np.allclose(actual, expected, rtol=1e-12, atol=1e-12)


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark):
    df = create_small_df(spark, [(0.0,), (1.0,), (4.0,), (4.0,), (None,)], "x double")
    expected = [(0, 0.0, 1.0, 1), (1, 1.0, 2.0, 1), (2, 2.0, 3.0, 0), (3, 3.0, 4.0, 2)]
    assert rows(histogram(df, "x", 4, "n")) == expected


def test_constant_column_has_one_bin_and_no_density(spark):
    df = create_small_df(spark, [(3.0,), (3.0,)], "x double")
    assert rows(histogram(df, "x", 4, "n")) == [(0, 3.0, 3.0, 2)]
    assert rows(density_curve(df, "x")) == []


def test_density_curve_matches_gaussian_kde(spark):
    values = np.array([0.0, 0.0, 0.0, 1.5, 2.0, 9.0])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(0, 9, 7)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    curve = density_curve(
        create_small_df(spark, zip(values), "x double"), "x", points=7
    )
    assert_same_rows(rows(curve), list(zip(range(7), grid, kernels.mean(axis=1))))


@pytest.mark.parametrize(
    ("look", "direction"),
    [(Timelines.look_back, F.asc), (Timelines.look_ahead, F.desc)],
)
@pytest.mark.parametrize("include_current", [False, True])
def test_timeline_lookups_match_window_function(
    spark, look, direction, include_current
):
    rng = random.Random(3)
    keys = [0] * 200 + [1] * 100 + [2, 3] * 20
    sort_keys = {(key, rng.randrange(-100, 100), rng.randrange(2)) for key in keys}
    epoch = parse_utc("1970-01-01")
    df = create_small_df(
        spark,
        (
            (
                key,
                epoch + timedelta(minutes=10 * step),
                tiebreaker,
                rng.choice([None, None, step]),
            )
            for key, step, tiebreaker in sorted(sort_keys)
        ),
        "key int, time timestamp, tie int, x int",
    )
    window = (
        Window.partitionBy("key")
        .orderBy(direction("time"), direction("tie"))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    duplicated_df = df.union(df.withColumn("x", df.x + 1))
    hot_df, _ = joins.split_hot_rows(duplicated_df, ["key"], rows_per_lane=100)
    assert rows(hot_df.select("key").distinct()) == [(0,), (1,)]
    timelines = Timelines(
        duplicated_df, ["key"], ["time", "tie"], {"x": F.min}, rows_per_lane=100
    )
    result = look(timelines, {"found": "x"}, include_current)
    assert rows(result) == rows(df.withColumn("found", F.last("x", True).over(window)))


group_and_item = st.tuples(st.integers(0, 7), st.integers(0, 9))


@few_examples
@given(st.dictionaries(group_and_item, st.integers(1, 9), min_size=20))
def test_cooccurring_pairs_match_brute_force(spark, weights):
    groups = defaultdict(list)
    pair_counts = Counter()
    dot_products = Counter()
    for group, item in sorted(weights):
        groups[group].append(item)
    for group, items in groups.items():
        for a, b in combinations(items, 2):
            pair_counts[a, b] += 1
            dot_products[a, b] += weights[group, a] * weights[group, b]

    df = create_small_df(
        spark, ((*key, w) for key, w in weights.items()), "g int, i long, w long"
    )
    pairs = find_cooccurring_pairs(df, ["g"], "i", "w", tile_items=3)
    assert_same_rows(
        rows(pairs),
        [(*pair, n, dot_products[pair]) for pair, n in pair_counts.items() if n > 1],
    )


def test_cooccurring_pairs_avoid_pair_explosion_for_single_large_group(spark):
    """Each item also occurs in another group, but enumerating all 5B pairs would never finish."""
    items = spark.range(100_000).withColumnRenamed("id", "item")
    large_basket = F.lit(-1)
    two_item_basket = F.floor(F.col("item") / 2)
    memberships = union_batches(
        items.withColumn("basket", basket) for basket in (large_basket, two_item_basket)
    )
    pairs = find_cooccurring_pairs(memberships, ["basket"], "item")
    assert pairs.agg(F.count("*"), F.max(pairs.item_b - pairs.item_a)).first() == (
        50_000,
        1,
    )


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    ids = list(range(-20, 180))
    random.Random(5).shuffle(ids)
    chain, star, (isolated_node, *pair) = ids[:120], ids[120:197], ids[197:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star)]
    edges += [pair, pair[::-1], (isolated_node, isolated_node)]
    result = connected_components(create_small_df(spark, edges, "a long, b long"))
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert sorted(rows(result)) == sorted(expected)


def test_connected_components_converge_on_very_long_chain(spark):
    chain = spark.range(20_000).select("id", (F.col("id") + 1).alias("next"))
    assert rows(connected_components(chain).groupBy("component").count()) == [
        (0, 20_001)
    ]


def test_page_rank_matches_linear_system_solution(spark):
    """Cover a salted hub, a two-node rank sink, dangling nodes and an isolated node."""
    num_nodes = 30
    weights = {(0, leaf): leaf for leaf in range(1, 20)} | {
        (leaf, 0): 1 for leaf in range(1, 10)
    }
    weights |= {(20, 21): 1, (21, 20): 3, (5, 20): 2, (22, 23): 1}
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges = create_small_df(
        spark,
        ((*edge, w) for edge, w in weights.items()),
        "source long, target long, weight long",
    )
    ranked = page_rank(spark.range(num_nodes).toDF("node"), edges, edges_per_lane=4)
    assert np.allclose(
        [row.score for row in ranked.orderBy("node").collect()], expected, 5e-4, 0
    )


def test_flatten_keeps_maps_and_expands_null_structs_to_null_columns(spark):
    df = create_small_df(
        spark,
        [(1, {"b": {"c": 2}, "m": [("k", 1)]}), (2, None)],
        "id int, a struct<b: struct<c: int>, m: map<string, int>>",
    )
    assert flatten(df).columns == ["id", "a_b_c", "a_m"]
    assert rows(flatten(df)) == [(1, 2, [("k", 1)]), (2, None, None)]


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    batch = create_small_df(spark, [(1, "x")], "a int, b string")
    assert rows(union_batches([batch, batch.select("b", "a")])) == [(1, "x"), (1, "x")]

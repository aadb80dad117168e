"""Test similar users, clustering, recommendations and PageRank against brute force or holdouts."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from cartlight.catalogue.queries import product_walk_rank
from cartlight.features.sql import USER_METRICS, USER_RFM_SEGMENTS
from cartlight.functions.sql import AS_OF, RECENT_EVENTS, top_k
from cartlight.shoppers import lookalikes, queries
from cartlight.shoppers.clusters import (
    CLUSTER_FEATURES,
    cluster_users_by_behaviour,
    cluster_centres,
)
from cartlight.shoppers.sql import ALL_SIMILAR_USERS, ALL_RECOMMENDATION_SCORES
from cartlight.workspace import Scratch, create_small_df
from tests.compare import assert_matches_sql, rows, sql_rows
from tests.shops import make_event, make_df

pytestmark = pytest.mark.usefixtures("scalable_plans")

TRAINING_PAIRS = f"""
    SELECT DISTINCT user_id, product_id FROM {RECENT_EVENTS}
    WHERE event_time <= {AS_OF} AND event_type IN ('view', 'cart', 'purchase')"""


def assert_five_matches_per_user(actual: list[tuple], similar_pairs: list[tuple]):
    assert len(set(actual)) == len(actual) and set(actual) <= set(similar_pairs)
    match_counts = Counter(pair[0] for pair in similar_pairs)
    assert Counter(pair[0] for pair in actual) == {
        user: min(n, 5) for user, n in match_counts.items()
    }


def test_similar_users_are_correct_and_complete(spark, any_shop):
    actual = rows(queries.approx_similar_users(spark, any_shop))
    assert_five_matches_per_user(actual, sql_rows(any_shop, ALL_SIMILAR_USERS))


@pytest.mark.usefixtures("cluster_like")
def test_similar_users_handles_pagination_duplicate_sets_and_large_sets(spark):
    rng = random.Random(4)
    product_sets = [
        set(rng.sample(range(40), rng.randrange(3, 12))) for _ in range(150)
    ]
    product_sets += [{0, 1, 2, 3, 4}] * 60 + [
        set(range(1000)),
        set(range(400, 1500)),
        set(range(401)),
    ]
    similar_pairs = [
        (user_a, user_b, len(a & b), len(a & b) / len(a | b))
        for (user_a, a), (user_b, b) in permutations(enumerate(product_sets), 2)
        if min(len(a), len(b)) >= 5 and 5 * len(a & b) >= 2 * len(a | b)
    ]
    events = [
        make_event("2019-10-02", "view", user, p)
        for user, products in enumerate(product_sets)
        for p in products
    ]
    assert_five_matches_per_user(
        rows(lookalikes.find_similar_users(make_df(spark, events), page_users=2)),
        similar_pairs,
    )


def make_interactions_df(spark, product_sets):
    pairs = [
        (user, product)
        for user, products in enumerate(product_sets)
        for product in products
    ]
    return create_small_df(spark, pairs, "user_id long, product_id long")


def test_splitting_posting_lists_preserves_similar_pairs_of_small_and_large_sets(spark):
    rng = random.Random(5)
    product_sets = [
        set(rng.sample(range(25), rng.randrange(1, 10))) for _ in range(500)
    ]
    product_sets += [
        set(rng.sample(range(100, 190), rng.randrange(13, 19))) for _ in range(400)
    ]
    product_sets += [
        set(rng.sample(sorted(products), 9)) | set(range(200, 205))
        for products in product_sets[-100:]
    ]
    expected = [
        (user_a, user_b, len(a & b), len(a & b) / len(a | b))
        for (user_a, a), (user_b, b) in permutations(enumerate(product_sets), 2)
        if 5 * len(a & b) >= 2 * len(a | b)
    ]
    result = lookalikes.find_similar_users(
        make_interactions_df(spark, product_sets),
        min_products=1,
        k=len(product_sets),
        page_users=1,
        comparisons_per_entry=0,
    )
    assert sorted(rows(result)) == expected


def test_comparisons_scale_subquadratically_with_users_for_fixed_catalogue(spark):
    rng = random.Random(6)
    product_sets = [rng.sample(range(30), 8) for _ in range(4000)]

    def count_comparisons(num_users: int) -> int:
        with Scratch() as scratch:
            products = lookalikes.order_products_by_frequency(
                make_interactions_df(spark, product_sets[:num_users]), 0.7, 5
            )
            products = scratch.table(products)
            entries = scratch.table(lookalikes.build_index_entries(products, 0.7))
            posting_lists = lookalikes.split_long_posting_lists(
                entries, products, 0.7, 2, scratch
            )
            comparison_counts = posting_lists.groupBy("signature").agg(
                lookalikes.count_list_comparisons()
            )
            return comparison_counts.groupBy().sum("comparisons").first()[0]

    assert count_comparisons(4000) <= 6 * count_comparisons(1000)


def test_clusters_have_low_within_cluster_variance(spark, any_shop):
    result = queries.user_behaviour_clusters(spark, any_shop)
    features_sql = f"""SELECT user_id, {", ".join(CLUSTER_FEATURES)}
                   FROM ({USER_METRICS}) JOIN ({USER_RFM_SEGMENTS}) USING (user_id)"""
    assert_matches_sql(result.drop("cluster"), any_shop, features_sql)
    users = result.toPandas()
    if users.empty:
        return
    log_features = np.log1p(users[list(CLUSTER_FEATURES)].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(users.cluster).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(users)), centroids.index.get_indexer(users.cluster)
    ]
    assert users.cluster.between(0, 7).all()
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.35 * (points.values**2).sum()


@pytest.mark.parametrize("users", [1, 3])
def test_identical_users_form_one_cluster_at_the_origin(spark, users):
    events = make_df(
        spark, [make_event("2019-11-29", "view", user, 1) for user in range(users)]
    )
    centroids = cluster_centres(cluster_users_by_behaviour(events))
    assert rows(centroids.select("users", "centre", "mean_recency")) == [
        (users, [0.0] * 5, 1.0)
    ]


def test_recommends_up_to_ten_unseen_products_per_user(spark, any_shop):
    training_pairs = set(sql_rows(any_shop, TRAINING_PAIRS))
    products = {product for _, product in training_pairs}
    seen_counts = Counter(user for user, _ in training_pairs)
    recommendations = (
        queries.recommend_products(spark, any_shop).toPandas().sort_values("rank")
    )
    assert not training_pairs & set(
        zip(recommendations.user_id, recommendations.product_id)
    )
    assert (
        set(recommendations.product_id) <= products
        and np.isfinite(recommendations.score).all()
    )
    expected_counts = Counter(
        {user: min(10, len(products) - n) for user, n in seen_counts.items()}
    )
    assert Counter(recommendations.user_id) == expected_counts
    for _, user_recs in recommendations.groupby("user_id"):
        assert user_recs["rank"].tolist() == list(range(1, len(user_recs) + 1))
        assert (
            user_recs.score.is_monotonic_decreasing and user_recs.product_id.is_unique
        )


def test_recommendations_beat_popularity_baseline_on_holdout_events(spark, large_shop):
    seen = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for user, product in sql_rows(large_shop, TRAINING_PAIRS):
        seen[user].add(product)
    popularity = Counter(product for products in seen.values() for product in products)
    holdout_sql = (
        f"SELECT user_id, product_id FROM shop_events WHERE event_time > {AS_OF}"
    )
    for user, product in sql_rows(large_shop, holdout_sql):
        if user in seen and product in popularity and product not in seen[user]:
            holdout[user].add(product)
    for user, _, product, _ in rows(queries.recommend_products(spark, large_shop)):
        recommended[user].add(product)

    popular_products = [product for product, _ in popularity.most_common()]
    baseline = {
        user: [p for p in popular_products if p not in seen[user]][:10]
        for user in holdout
    }
    hits, baseline_hits = (
        sum(not holdout[user].isdisjoint(recs_by_user[user]) for user in holdout)
        for recs_by_user in (recommended, baseline)
    )
    assert len(holdout) >= 300 and hits > baseline_hits


@pytest.mark.usefixtures("cluster_like")
def test_pruned_recommendations_match_exhaustive_scoring(spark, any_shop):
    result = queries.recommend_products(spark, any_shop)
    top_scores_sql = f"""SELECT user_id, rank, score
               FROM ({top_k(ALL_RECOMMENDATION_SCORES, "score DESC", 10, group="user_id")})"""
    assert_matches_sql(result.drop("product_id"), any_shop, top_scores_sql)
    score_mismatches_sql = f"""FROM offered ANTI JOIN ({ALL_RECOMMENDATION_SCORES}) x
        ON (x.user_id, x.product_id) = (offered.user_id, offered.product_id)
        AND abs(x.score / offered.score - 1) < 1e-12"""
    assert sql_rows(any_shop, score_mismatches_sql, offered=result) == []


def test_product_pagerank_matches_linear_system_solution(spark, any_shop):
    transitions = sql_rows(
        any_shop,
        """SELECT lag(product_id) OVER (PARTITION BY user_id, user_session
                                        ORDER BY event_time, product_id), product_id
           FROM shop_events WHERE event_type = 'view' AND user_session IS NOT NULL""",
    )
    index = {
        product: n
        for n, product in enumerate(sorted({product for _, product in transitions}))
    }
    weights = np.zeros((len(index), len(index)))
    for source, target in transitions:
        if source not in (None, target):
            weights[index[source], index[target]] += 1
    transition_matrix = np.where(weights.sum(axis=1, keepdims=True) > 0, weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    raw_scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T, np.ones(len(index))
    )

    ranked = product_walk_rank(spark, any_shop).toPandas().sort_values("product_id")
    assert ranked.product_id.tolist() == list(index)
    assert ranked.in_weight.tolist() == weights.sum(axis=0).tolist()
    assert ranked.out_weight.tolist() == weights.sum(axis=1).tolist()
    assert np.allclose(ranked.score, raw_scores / raw_scores.sum(), rtol=1e-3, atol=0)

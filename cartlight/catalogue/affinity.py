"""Product affinity: market basket analysis, item-item similarity and PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import SHARED_ACCOUNT_EVENT_THRESHOLD
from cartlight.features.interactions import PAIR_KEYS, aggregate_user_product_pairs
from cartlight.functions.events import PURCHASE, VIEW, interaction_score, is_event_type
from cartlight.operators.cooccurrence import find_cooccurring_pairs
from cartlight.operators.graphs import page_rank
from cartlight.operators.joins import salted_join
from cartlight.operators.ranking import top_k_per_group
from cartlight.operators.timeline import Timelines
from cartlight.workspace import materialize

# Session tokens are not unique across users, so the session key includes the user ID.
SESSION_KEYS = ("user_id", "user_session")


def bought_together(events: DataFrame) -> DataFrame:
    """Return product pairs purchased together in at least two sessions, with their `lift`.

    Lift is the ratio of observed co-occurrences to those expected if the products sold independently.
    """
    baskets = materialize(
        _filter_session_events(events, PURCHASE)
        .select(*SESSION_KEYS, "product_id")
        .distinct()
    )
    total_baskets = baskets.select(*SESSION_KEYS).distinct().agg(F.count("*")).scalar()
    basket_counts = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    pairs = _join_product_values(
        find_cooccurring_pairs(baskets, SESSION_KEYS, "product_id"), basket_counts
    )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("baskets"),
        "baskets_a",
        "baskets_b",
        (F.col("shared").cast("double") * total_baskets / lift_denominator).alias(
            "lift"
        ),
    )


def similar_products(
    events: DataFrame,
    k: int = 10,
    shared_account_threshold: int = SHARED_ACCOUNT_EVENT_THRESHOLD,
) -> DataFrame:
    """Return each product's `k` nearest neighbours by cosine similarity of user interaction scores.

    A pair must have at least two users in common. Shared and automated accounts are excluded
    because they do not reflect an individual's preferences.
    """
    interactions = aggregate_user_product_pairs(events).withColumn(
        "score", interaction_score()
    )
    interactions = materialize(interactions.select(*PAIR_KEYS, "total_events", "score"))
    eligible_users = (
        interactions.groupBy("user_id")
        .agg(F.sum("total_events").alias("events"))
        .filter(F.col("events") < shared_account_threshold)
    )
    positive_scores = interactions.filter(F.col("score") > 0).drop("total_events")
    scores = materialize(
        salted_join(positive_scores, eligible_users, ["user_id"], "left_semi")
    )
    norms = scores.groupBy("product_id").agg(
        F.sqrt(F.sum(F.col("score") ** 2)).alias("length")
    )
    pairs = _join_product_values(
        find_cooccurring_pairs(scores, ["user_id"], "product_id", "score"), norms
    )

    def directed_pair(source_col: str, target_col: str) -> Column:
        return F.struct(
            F.col(source_col).alias("product_id"),
            F.col(target_col).alias("similar_product_id"),
        )

    neighbours = pairs.select(
        F.inline(
            F.array(
                directed_pair("item_a", "item_b"), directed_pair("item_b", "item_a")
            )
        ),
        F.col("shared").alias("common_users"),
        (F.col("dot") / (F.col("length_a") * F.col("length_b"))).alias("similarity"),
    )
    # Round to nine decimal places so that equal similarities tie despite floating-point error.
    similarity_sort_key = F.floor(F.col("similarity") * 1e9 + 0.5)
    return top_k_per_group(
        neighbours, ["product_id"], k, similarity_sort_key, "similar_product_id"
    )


def product_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank of viewed products over transitions between consecutive views in a session."""
    views = _filter_session_events(events, VIEW)
    edges = (
        Timelines(views, SESSION_KEYS, ["event_time", "product_id"])
        .look_back({"source": "product_id"})
        .filter(F.col("source") != F.col("product_id"))
        .groupBy("source", F.col("product_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    nodes = views.select(F.col("product_id").alias("node")).distinct()
    return page_rank(nodes, edges, damping).withColumnRenamed("node", "product_id")


def _filter_session_events(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(is_event_type(event_type) & F.col("user_session").isNotNull())


def _join_product_values(pairs: DataFrame, product_values: DataFrame) -> DataFrame:
    """Join a (product, value) lookup table to both sides of each pair."""
    pairs, (_, value_col) = materialize(pairs), product_values.columns
    for side in "ab":
        join_key = f"item_{side}"
        pairs = salted_join(
            pairs, product_values.toDF(join_key, f"{value_col}_{side}"), [join_key]
        )
    return pairs

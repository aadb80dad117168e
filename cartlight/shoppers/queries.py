"""Shopper analytics queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlight.defaults import AS_OF, CUTOFF
from cartlight.features.users import add_rfm_segments, user_rfm_base
from cartlight.operators.filters import filter_time_range, filter_since_cutoff
from cartlight.shoppers import (
    activity,
    clusters,
    households,
    interests,
    journeys,
    lookalikes,
    recommendations,
    segments,
)
from cartlight.sources.dataset import read_events, read_stored_users
from cartlight.sources.tables import publish
from cartlight.workspace import new_work_folder


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, spending and recency of each customer segment directly from the events."""
    return segments.segment_profile(_load_segmented_users(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions from each stored segment to each current segment."""
    documents = read_stored_users(spark, data_dir)
    return segments.segment_migration(documents, _load_segmented_users(spark, data_dir))


def segment_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories for each segment."""
    events = filter_since_cutoff(read_events(spark, data_dir))
    return segments.segment_top_categories(
        events, _load_segmented_users(spark, data_dir)
    )


def user_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each user's segment and activity status, and read it back."""
    history = segments.segment_history(read_events(spark, data_dir))
    return publish(history, new_work_folder(spark, "segment-history"))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversions and time to convert for the view, cart, purchase funnel."""
    return journeys.ordered_funnel(read_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned carts, the audience for cart reminders."""
    return journeys.abandoned_carts(read_events(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits, splitting on inactivity gaps of over 30 minutes."""
    return journeys.user_visits(read_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return activity.weekly_retention(read_events(spark, data_dir))


def daily_shop_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily dashboard metrics, with exact rolling 7-day and 30-day active user counts."""
    return activity.daily_shop_metrics(read_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a household of linked accounts."""
    return households.linked_accounts(read_events(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar users for each user with at least five products since the cutoff."""
    return lookalikes.find_similar_users(
        filter_since_cutoff(read_events(spark, data_dir))
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the category itemsets shared by at least 2% of users since the cutoff."""
    return interests.frequent_category_sets(
        filter_since_cutoff(read_events(spark, data_dir))
    )


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of eight clusters, and write cluster sizes and centroids to a table."""
    clustered_users = clusters.cluster_users_by_behaviour(
        filter_since_cutoff(read_events(spark, data_dir))
    )
    publish(
        clusters.cluster_centres(clustered_users),
        new_work_folder(spark, "cluster-centres"),
    )
    return clustered_users.drop("point")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten recommendations per user, learned from the events up to the as-of time."""
    events = filter_time_range(read_events(spark, data_dir), CUTOFF, AS_OF)
    user_recommendations = recommendations.recommend_products(events)
    return publish(user_recommendations, new_work_folder(spark, "recommendations"))


def _load_segmented_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_rfm_segments(
        user_rfm_base(filter_since_cutoff(read_events(spark, data_dir)))
    )

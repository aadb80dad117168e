"""Exploratory queries over the event log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlight.exploration import analyses, estimates, quality
from cartlight.operators import filters
from cartlight.sources.dataset import read_events
from cartlight.sources.tables import publish
from cartlight.workspace import new_work_folder


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type."""
    return analyses.event_type_counts(read_events(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 known categories by event count."""
    return analyses.top_categories(read_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users at the view, cart and purchase stages."""
    return analyses.purchase_funnel(read_events(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by calendar day."""
    return analyses.daily_volume(read_events(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of event prices strictly between 0 and 1000."""
    return analyses.price_histogram(read_events(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 known brands by purchase count."""
    return analyses.top_brands(read_events(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user, excluding shared or automated accounts."""
    return analyses.user_activity(read_events(spark, data_dir))


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of events per user, excluding shared or automated accounts."""
    return analyses.user_activity_distribution(read_events(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of the day."""
    return analyses.hourly_volume(read_events(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 high-traffic categories by view-to-purchase conversion rate."""
    return analyses.category_conversion(read_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of users with a cart event to the number with a purchase."""
    return analyses.cart_abandonment(read_events(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values and invalid values per day."""
    return quality.event_quality_report(read_events(spark, data_dir))


def approx_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users at each funnel stage."""
    return estimates.approx_daily_funnel(read_events(spark, data_dir))


def approx_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct users and median price since the cutoff."""
    return estimates.approx_product_stats(
        filters.filter_since_cutoff(read_events(spark, data_dir))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six price percentiles for each category."""
    return estimates.approx_price_quantiles(read_events(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches, then roll them up to longer periods without rescanning events."""
    daily_sketches = estimates.build_daily_category_sketches(
        read_events(spark, data_dir)
    )
    return estimates.category_reach(
        publish(daily_sketches, new_work_folder(spark, "category-audiences"))
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of views, carts or purchases."""
    return estimates.approx_frequent_products(read_events(spark, data_dir))

"""The ten exploratory analyses. Input events are not deduplicated.

Each analysis accepts either raw events or the pre-aggregated output of `tally`, so that several
analyses can share a single scan of the event log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import SHARED_ACCOUNT_EVENT_THRESHOLD
from cartlight.functions.events import CART, FUNNEL_TYPES, PURCHASE, VIEW, is_event_type
from cartlight.functions.numbers import total
from cartlight.functions.times import utc_date, utc_hour
from cartlight.operators.distributions import bin_index, histogram, value_range
from cartlight.operators.filters import (
    HIGHEST_PRICE,
    LOWEST_PRICE,
    filter_known_values,
    filter_price_range,
)
from cartlight.operators.ranking import top_k

_COUNT_COLUMN = "_tally"


def tally(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Pre-aggregate events by `columns`, returning one row per group with its event count."""
    return events.groupBy(*columns).agg(F.sum(_row_weight(events)).alias(_COUNT_COLUMN))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events by type. Misspelt types are counted separately."""
    return _count_by(events, "event_type", "events")


def top_categories(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` known categories by event count, across all event types."""
    counts = _count_by(
        filter_known_values(events, "category_code"),
        "category_code",
        "transaction_count",
    )
    return top_k(counts, k, by="transaction_count", key="category_code")


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count distinct users per `stage`. Stages are independent: a purchase does not require a view."""
    stages = [event_type.capitalize() for event_type in FUNNEL_TYPES]
    return (
        _count_users_by_type(events, FUNNEL_TYPES)
        .toDF(*stages)
        .unpivot([], stages, "stage", "users")
    )


def daily_volume(events: DataFrame) -> DataFrame:
    """Count events per UTC `day`, omitting days with no events."""
    return _count_by(events, utc_date("event_time").alias("day"), "events")


def price_histogram(
    events: DataFrame,
    bins: int = 20,
    low: float = LOWEST_PRICE,
    high: float = HIGHEST_PRICE,
) -> DataFrame:
    """Compute a histogram of event prices strictly between `low` and `high`."""
    return histogram(
        filter_price_range(events, low, high),
        "price",
        bins,
        "events",
        _row_weight(events),
    )


def top_brands(events: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` known brands by purchase count."""
    purchases = filter_known_values(events, "brand").filter(is_event_type(PURCHASE))
    return top_k(
        _count_by(purchases, "brand", "purchase_count"), k, "purchase_count", "brand"
    )


def user_activity(
    events: DataFrame, below: int = SHARED_ACCOUNT_EVENT_THRESHOLD
) -> DataFrame:
    """Return the `event_count` of each user with fewer than `below` events."""
    return _count_by(events, "user_id", "event_count").filter(
        F.col("event_count") < below
    )


def user_activity_distribution(
    events: DataFrame, below: int = SHARED_ACCOUNT_EVENT_THRESHOLD, bins: int = 20
) -> DataFrame:
    """Count users per `event_count` less than `below`, and assign each count a histogram `bin`."""
    counts = (
        user_activity(events, below)
        .groupBy("event_count")
        .agg(F.count("*").alias("users"))
    )
    bounds = value_range(counts, "event_count").scalar()
    index = bin_index(F.col("event_count"), bounds["low"], bounds["high"], bins)
    return counts.withColumn("bin", index)


def hourly_volume(events: DataFrame) -> DataFrame:
    """Count events per UTC `hour` of the day, omitting hours with no events."""
    return _count_by(events, utc_hour("event_time").alias("hour"), "events")


def category_conversion(
    events: DataFrame, min_views: int = 1000, k: int = 15
) -> DataFrame:
    """Return the top `k` known categories by purchases per view, among those over `min_views` views."""
    weight = _row_weight(events)
    rates = (
        filter_known_values(events, "category_code")
        .groupBy("category_code")
        .agg(
            total(F.when(is_event_type(VIEW), weight)).alias("views"),
            total(F.when(is_event_type(PURCHASE), weight)).alias("purchases"),
        )
        .filter(F.col("views") > min_views)
        .withColumn("conversion_rate", F.try_divide("purchases", "views"))
    )
    return top_k(rates, k, by="conversion_rate", key="category_code")


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Return one row with the distinct user counts for carts and purchases, and their difference.

    Users can purchase without a cart event, so `abandoned` may be negative.
    """
    user_counts = _count_users_by_type(events, (CART, PURCHASE)).toDF(
        "carts", "purchases"
    )
    return user_counts.withColumn("abandoned", F.col("carts") - F.col("purchases"))


def _row_weight(events: DataFrame) -> Column:
    return F.col(_COUNT_COLUMN) if _COUNT_COLUMN in events.columns else F.lit(1)


def _count_by(events: DataFrame, group_col: Column | str, output_col: str) -> DataFrame:
    return tally(events, group_col).withColumnRenamed(_COUNT_COLUMN, output_col)


def _count_users_by_type(events: DataFrame, event_types: tuple[str, ...]) -> DataFrame:
    """Count distinct users per event type. Per-user flags shuffle less than multiple distinct counts."""
    return (
        events.filter(is_event_type(*event_types))
        .groupBy("user_id")
        .agg(
            *(
                F.bool_or(is_event_type(event_type)).alias(event_type)
                for event_type in event_types
            )
        )
        .agg(*map(F.count_if, event_types))
    )

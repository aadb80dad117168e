"""Sketch-based estimates for dashboards, computed in a single scan with no shuffle by user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlight.functions.events import FUNNEL_TYPES, UNKNOWN, is_event_type
from cartlight.functions.times import utc_date
from cartlight.operators.filters import filter_known_values, filter_price_range

# A HyperLogLog sketch with 2^14 registers has a relative standard error of 0.8% and uses at most
# 16 kB. Small sets use a sparse representation and are counted almost exactly.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate percentile is at most 1/accuracy.
PERCENTILE_ACCURACY = 1000

# A frequent-items sketch of this size has a count error below 0.04% of the total row count.
MAX_TRACKED_PRODUCTS = 10_000

# There are only three groups, so a direct aggregation would merge every sketch in three tasks.
# Aggregate in two stages instead, merging into this many buckets first.
MERGE_BUCKETS = 512


def approx_daily_funnel(events: DataFrame) -> DataFrame:
    """Return exact event counts and estimated daily and cumulative users per UTC day and stage."""
    daily_sketches = (
        events.filter(is_event_type(*FUNNEL_TYPES))
        .groupBy(utc_date("event_time").alias("day"), "event_type")
        .agg(F.count("*").alias("events"), _user_sketch_agg().alias("audience"))
    )
    cumulative_window = (
        Window.partitionBy("event_type")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sketches.select(
        "day",
        F.initcap("event_type").alias("stage"),
        "events",
        F.hll_sketch_estimate("audience").alias("users"),
        F.hll_sketch_estimate(
            F.hll_union_agg("audience").over(cumulative_window)
        ).alias("users_to_date"),
    )


def approx_product_stats(events: DataFrame) -> DataFrame:
    """Return each product's exact event count and approximate distinct users and median price."""
    return events.groupBy("product_id").agg(
        F.count("*").alias("events"),
        F.hll_sketch_estimate(_user_sketch_agg()).alias("unique_users"),
        F.percentile_approx("price", 0.5, PERCENTILE_ACCURACY).alias("median_price"),
    )


def approx_price_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of in-range prices per category. Null codes are grouped as 'unknown'."""
    quantiles = F.percentile_approx(
        "price", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        filter_price_range(events)
        .groupBy(F.coalesce("category_code", F.lit(UNKNOWN)).alias("category_code"))
        .agg(F.count("*").alias("events"), quantiles.alias("price"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "category_code", "events", F.inline(F.arrays_zip("percentile", "price"))
        )
        .select("category_code", "percentile", "events", "price")
    )


def build_daily_category_sketches(events: DataFrame) -> DataFrame:
    """Build an event count and a mergeable HLL sketch of users per known category and UTC day."""
    return (
        filter_known_values(events, "category_code")
        .groupBy("category_code", utc_date("event_time").alias("day"))
        .agg(F.count("*").alias("events"), _user_sketch_agg().alias("audience"))
    )


def category_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into weekly, monthly and overall events and estimated users per category."""
    periods = F.create_map(
        F.lit("week"),
        F.trunc("day", "week"),
        F.lit("month"),
        F.trunc("day", "month"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("category_code", "grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("users"),
        )
        .drop("period")
    )


def approx_frequent_products(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products that account for at least `min_share` of views, carts or purchases.

    The threshold is lowered by 10%, which exceeds the sketch's error bound. There are therefore no
    false negatives, but products just below `min_share` may be included.
    """
    threshold = 0.9 * min_share
    max_candidates = int(1 / threshold) + 1
    max_items_tracked = F.lit(max(MAX_TRACKED_PRODUCTS, 40 * max_candidates))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", "product_id", max_items_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(max_candidates)
    )
    return (
        events.filter(is_event_type(*FUNNEL_TYPES))
        .select(
            "event_type",
            "product_id",
            (F.spark_partition_id() % MERGE_BUCKETS).alias("lane"),
        )
        .groupBy("event_type", "lane")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("events"))
        .groupBy("event_type")
        .agg(merged_sketch.alias("sketch"), F.sum("events").alias("type_events"))
        .select(
            "event_type",
            F.inline(top_items).alias("product_id", "events"),
            "type_events",
        )
        .filter(F.col("events") >= threshold * F.col("type_events"))
    )


def _user_sketch_agg() -> Column:
    return F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K)

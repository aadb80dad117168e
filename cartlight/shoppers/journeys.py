"""Event sequence analysis: conversion funnels, abandoned carts and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlight.features.interactions import PAIR_KEYS
from cartlight.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    is_event_type,
    purchase_cents,
)
from cartlight.functions.numbers import from_cents
from cartlight.functions.times import seconds_between, time_bucket, utc_date
from cartlight.operators.joins import ROWS_PER_LANE, salted_join, split_hot_rows
from cartlight.operators.merge import union_batches
from cartlight.operators.quantiles import exact_quantiles
from cartlight.workspace import materialize

VISIT_TIMEOUT = timedelta(minutes=30)


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count user-product pairs at each step of the view-cart-purchase funnel, by first view date.

    Each step uses the earliest matching event at or after the previous step. `median_seconds` is
    the median time from first view to purchase.
    """
    first_views = (
        events.filter(is_event_type(VIEW))
        .groupBy(*PAIR_KEYS)
        .agg(F.min("event_time").alias("first_view"))
    )
    viewed = materialize(first_views).withColumn("reached", F.col("first_view"))
    conversions = events.filter(is_event_type(CART, PURCHASE)).select(
        *PAIR_KEYS, "event_type", "event_time"
    )
    conversions = materialize(conversions)
    carted = materialize(
        _advance_funnel_step(viewed, conversions.filter(is_event_type(CART)))
    )
    purchased = materialize(
        _advance_funnel_step(carted, conversions.filter(is_event_type(PURCHASE)))
    )

    day = utc_date("first_view").alias("day")
    steps = {"viewed": viewed, "carted": carted, "purchased": purchased}
    counts = (
        union_batches(
            pairs.select(day, F.lit(name).alias("step"))
            for name, pairs in steps.items()
        )
        .groupBy("day")
        .agg(*(F.count_if(F.col("step") == name).alias(name) for name in steps))
    )
    durations = purchased.select(
        day, seconds_between("first_view", "reached").alias("seconds")
    )
    medians = exact_quantiles(durations, ["day"], "seconds", {"median_seconds": 0.5})
    return counts.join(medians, "day", "left")


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Aggregate cart events with no subsequent purchase, per user and product.

    `price` comes from the latest such event, with ties broken by the highest price.
    """
    last_purchases = (
        events.filter(is_event_type(PURCHASE))
        .groupBy(*PAIR_KEYS)
        .agg(F.max("event_time").alias("bought"))
    )
    carts = events.filter(is_event_type(CART)).select(*PAIR_KEYS, "event_time", "price")
    return (
        salted_join(carts, last_purchases, PAIR_KEYS, "left")
        .filter(F.col("bought").isNull() | (F.col("bought") < F.col("event_time")))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("open_carts"),
            F.min("event_time").alias("first_cart"),
            F.max("event_time").alias("last_cart"),
            F.max(F.struct("event_time", "price"))["price"].alias("price"),
        )
    )


def user_visits(
    events: DataFrame,
    timeout: timedelta = VISIT_TIMEOUT,
    rows_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Sessionize each user's events into one row per visit, splitting on gaps over `timeout`.

    Users that are not hot keys need a single shuffle. To handle skew, hot users' events are
    pre-aggregated into time buckets of length `timeout`, so no bucket contains a visit boundary.
    The gap-detection window then processes one row per bucket (48 a day by default), regardless
    of event volume.
    """
    hot_events, regular_events = split_hot_rows(events, ["user_id"], rows_per_lane)
    visits = _aggregate_visits(
        _with_visit_start(regular_events, "event_time", "event_time", timeout)
    )
    if hot_events is None:
        return visits

    hot_events = hot_events.withColumn("slot", time_bucket("event_time", timeout))
    bucket_keys = ["user_id", "slot"]
    intervals = hot_events.groupBy(bucket_keys).agg(
        F.min("event_time").alias("from"), F.max("event_time").alias("to")
    )
    visit_starts = _with_visit_start(intervals, "from", "to", timeout).select(
        *bucket_keys, "visit_start"
    )
    return visits.unionByName(
        _aggregate_visits(
            salted_join(hot_events, visit_starts, bucket_keys, "inner", rows_per_lane)
        )
    )


def _with_visit_start(
    intervals: DataFrame, start_col: str, end_col: str, timeout: timedelta
) -> DataFrame:
    """Add `visit_start` to each user's activity intervals, which must not overlap."""
    user_window = Window.partitionBy("user_id").orderBy(start_col)
    gap = seconds_between(F.lag(end_col).over(user_window), start_col)
    new_visit_start = F.when(
        gap.isNull() | (gap > timeout.total_seconds()), F.col(start_col)
    )
    return intervals.withColumn("opening", new_visit_start).withColumn(
        "visit_start", F.max("opening").over(user_window)
    )


def _aggregate_visits(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "visit_start").agg(
        F.max("event_time").alias("visit_end"),
        F.count("*").alias("events"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        from_cents(F.sum(purchase_cents())).alias("revenue"),
    )


def _advance_funnel_step(previous_step: DataFrame, events: DataFrame) -> DataFrame:
    """Keep pairs with an event at or after their previous step; set `reached` to the earliest."""
    return (
        salted_join(events.select(*PAIR_KEYS, "event_time"), previous_step, PAIR_KEYS)
        .filter(F.col("event_time") >= F.col("reached"))
        .groupBy(*PAIR_KEYS, "first_view")
        .agg(F.min("event_time").alias("reached"))
    )

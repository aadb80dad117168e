"""Product features: demand, conversion rates, median price and latest attributes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import CUTOFF
from cartlight.features.interactions import (
    add_conversion_rates,
    aggregate_user_product_pairs,
    sum_columns,
)
from cartlight.functions.events import TYPE_COUNT_COLUMNS, event_type_count_aggs
from cartlight.operators.filters import filter_since_cutoff
from cartlight.operators.joins import split_hot_rows
from cartlight.operators.quantiles import exact_quantiles
from cartlight.workspace import materialize

ATTRIBUTE_COLUMNS = ("category_id", "category_code", "brand")
PRODUCT_RATE_COLUMNS = ("cart_rate", "purchase_rate")


def product_variants(events: DataFrame) -> DataFrame:
    """Return the distinct combinations of attributes and price for each product."""
    return events.select("product_id", *ATTRIBUTE_COLUMNS, "price").distinct()


def product_demand(events: DataFrame) -> DataFrame:
    """Compute event type counts and conversion rates per product, avoiding a distinct count."""
    return add_conversion_rates(
        events.groupBy("product_id").agg(*event_type_count_aggs()),
        *PRODUCT_RATE_COLUMNS,
    )


def product_stats(pairs: DataFrame) -> DataFrame:
    """Roll up aggregated pairs to per-product type counts, `unique_users` and conversion rates."""
    unique_users = F.count("*").alias("unique_users")
    stats = pairs.groupBy("product_id").agg(
        *sum_columns(*TYPE_COUNT_COLUMNS), unique_users
    )
    return add_conversion_rates(stats, *PRODUCT_RATE_COLUMNS)


def product_median_price(events: DataFrame) -> DataFrame:
    """Compute the exact `median_price` across events for each product with a non-null price."""
    return exact_quantiles(events, ["product_id"], "price", {"median_price": 0.5})


def latest_product_attributes(events: DataFrame) -> DataFrame:
    """Return one row per product with its latest attributes and median `price`.

    All attributes come from the same event, even if some are null. Timestamp ties are broken by
    attribute values in ascending order, nulls last. Both results derive from per-variant counts
    computed in a single pass over the events. Only hot keys (products with too many variants for
    one task) use the more expensive `exact_quantiles` path for the median.
    """
    variants = materialize(
        events.groupBy("product_id", *ATTRIBUTE_COLUMNS, "price").agg(
            F.max("event_time").alias("last_seen"), F.count("*").alias("events")
        )
    )
    tie_breakers = (
        key for name in ATTRIBUTE_COLUMNS for key in (F.col(name).isNull(), F.col(name))
    )
    latest = F.min(F.struct(-F.unix_micros("last_seen"), *tie_breakers)).alias("latest")
    hot_variants, non_hot_variants = split_hot_rows(variants, ["product_id"])
    median = F.percentile("price", 0.5, F.col("events")).alias("price")
    products = non_hot_variants.groupBy("product_id").agg(latest, median)
    if hot_variants is not None:
        hot_medians = exact_quantiles(
            hot_variants, ["product_id"], "price", {"price": 0.5}, "events"
        )
        hot_products = (
            hot_variants.groupBy("product_id")
            .agg(latest)
            .join(hot_medians, "product_id", "left")
        )
        products = products.union(hot_products)
    return products.select(
        "product_id", *(f"latest.{name}" for name in ATTRIBUTE_COLUMNS), "price"
    )


def product_features(
    events: DataFrame, cutoff: datetime = CUTOFF, pairs: DataFrame | None = None
) -> DataFrame:
    """Compute features for every product with an event since the cutoff.

    Pass `pairs` to reuse an existing `aggregate_user_product_pairs` result for those events.
    """
    events = filter_since_cutoff(events, cutoff)
    stats = product_stats(
        aggregate_user_product_pairs(events) if pairs is None else pairs
    )
    return latest_product_attributes(events).join(stats, "product_id")

"""User-product interaction features."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import CUTOFF
from cartlight.functions.events import (
    TYPE_COUNT_COLUMNS,
    DEFAULT_WEIGHTS,
    Weights,
    interaction_score,
    purchase_cents,
    event_type_count_aggs,
)
from cartlight.functions.numbers import safe_divide
from cartlight.operators.filters import filter_since_cutoff

PAIR_KEYS = ("user_id", "product_id")


def aggregate_user_product_pairs(events: DataFrame) -> DataFrame:
    """Aggregate event counts, spend in cents and latest event time per user-product pair.

    User and product features both build on this result, and counting its rows gives their distinct
    counts. Shuffling on the composite key avoids skew from guest accounts and best sellers.
    """
    return events.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("total_events"),
        *event_type_count_aggs(),
        F.sum(purchase_cents()).alias("cents"),
        F.max("event_time").alias("last_interaction"),
    )


def score_pairs(pairs: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Score the aggregated pairs and select the columns of the interaction feature table."""
    score = interaction_score(weights).alias("interaction_score")
    return pairs.select(*PAIR_KEYS, *TYPE_COUNT_COLUMNS, score, "last_interaction")


def interaction_features(
    events: DataFrame, cutoff: datetime = CUTOFF, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute event type counts, weighted score and latest event time per pair since the cutoff."""
    return score_pairs(
        aggregate_user_product_pairs(filter_since_cutoff(events, cutoff)), weights
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each pre-aggregated column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]


def add_conversion_rates(
    df: DataFrame, cart_rate_column: str, purchase_rate_column: str
) -> DataFrame:
    """Add carts per view and purchases per cart as the named columns. Both may exceed 1."""
    return df.withColumns(
        {
            cart_rate_column: safe_divide("cart_count", "view_count"),
            purchase_rate_column: safe_divide("purchase_count", "cart_count"),
        }
    )

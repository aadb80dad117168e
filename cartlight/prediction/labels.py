"""Purchase labels for stored user features, which have a recency but no timestamp.

A user's label window starts `recency` days before the latest purchase across all users. This works
for features that were stored some time ago. With fresh features the window starts after the user's
last event, so every label is 0; use `snapshots.training_set` to train on those.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import HORIZON_DAYS, SEED
from cartlight.functions.numbers import deterministic_uniform
from cartlight.functions.times import add_days, whole_days_between
from cartlight.operators.filters import purchase_events

log = logging.getLogger(__name__)


class PurchaseTimeRange(NamedTuple):
    """First and latest purchase timestamps as literal columns, null if there are no purchases."""

    first: Column
    latest: Column


def get_purchase_time_range(events: DataFrame) -> PurchaseTimeRange:
    """Compute both bounds in one pass. Reuse the result for labelling and diagnostics."""
    event_micros = F.unix_micros("event_time")
    bounds = (
        purchase_events(events).agg(F.min(event_micros), F.max(event_micros)).first()
    )
    return PurchaseTimeRange(
        *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)
    )


def with_label_windows(
    users: DataFrame, latest_purchase: Column, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add `last_event_time`, `future_window` and `valid_window` to users with a `recency`.

    A window is valid if it ends at or before `latest_purchase`. If the recency is null or the event
    log has no purchases, the window is null and invalid.
    """
    window_start = add_days(latest_purchase, -F.col("recency").cast("long"))
    return (
        users.withColumn("last_event_time", window_start)
        .withColumn("future_window", add_days("last_event_time", horizon_days))
        .withColumn(
            "valid_window",
            F.coalesce(F.col("future_window") <= latest_purchase, F.lit(False)),
        )
    )


def with_purchase_labels(
    users: DataFrame,
    events: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    span: PurchaseTimeRange | None = None,
) -> DataFrame:
    """Add the label windows and `label`, which is 1 for a purchase in a valid window (start, end].

    Window bounds are whole-day offsets from the latest purchase, so a user's purchases can be
    deduplicated to their ages in whole days. The collected array therefore has at most one element
    per day, even for a hot key such as a guest account.
    """
    latest_purchase = (span or get_purchase_time_range(events)).latest
    purchase_ages = (
        purchase_events(events)
        .select(
            "user_id", whole_days_between("event_time", latest_purchase).alias("age")
        )
        .distinct()
        .groupBy("user_id")
        .agg(F.collect_list("age").alias("_purchase_ages"))
    )
    recency = F.col("recency").cast("long")
    min_age = recency - horizon_days
    max_age = recency - 1
    purchased_in_window = F.exists(
        "_purchase_ages", lambda age: age.between(min_age, max_age)
    )
    return (
        with_label_windows(users, latest_purchase, horizon_days)
        .join(purchase_ages, "user_id", "left")
        .withColumn(
            "label", F.when(F.col("valid_window") & purchased_in_window, 1).otherwise(0)
        )
        .drop("_purchase_ages")
    )


def label_diagnostics(labelled_df: DataFrame, span: PurchaseTimeRange) -> DataFrame:
    """Return one row with the time ranges, valid window count and class balance of the labels."""
    return labelled_df.agg(
        F.min("last_event_time").alias("first_window_start"),
        F.max("last_event_time").alias("last_window_start"),
        F.count("*").alias("total_users"),
        F.count_if("valid_window").alias("valid_users"),
        F.count_if(F.col("label") == 1).alias("positive_users"),
        F.count_if(F.col("label") == 0).alias("negative_users"),
    ).select(
        span.first.alias("first_purchase"), span.latest.alias("last_purchase"), "*"
    )


def synthesize_labels_if_single_class(
    labelled_df: DataFrame, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Label a random `fraction` of users as positive if all labels belong to a single class.

    This lets a trial run complete; a model trained on these labels has no predictive value.
    `label_is_synthetic` flags the sampled users.
    """
    is_synthetic = F.lit(False)
    if labelled_df.select("label").distinct().count() == 1:
        log.warning(
            "Only one class exists: %.0f%% of users get synthetic labels",
            100 * fraction,
        )
        is_synthetic = deterministic_uniform("user_id", "relabel", seed) < fraction
    label = F.when(is_synthetic, 1).otherwise(F.col("label"))
    return labelled_df.withColumns({"label": label, "label_is_synthetic": is_synthetic})

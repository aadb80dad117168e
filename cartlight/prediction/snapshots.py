"""The model's eleven user features, read from stored documents or computed point-in-time."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import AS_OF, CUTOFF, HORIZON_DAYS
from cartlight.features.interactions import PAIR_KEYS, add_conversion_rates, sum_columns
from cartlight.features.users import METRIC_GROUPS, USER_RATE_COLUMNS, user_totals
from cartlight.functions.events import (
    TYPE_COUNT_COLUMNS,
    purchase_cents,
    purchase_day,
    event_type_count_aggs,
)
from cartlight.functions.numbers import from_cents
from cartlight.functions.rfm import recency_days
from cartlight.functions.times import timestamp_literal
from cartlight.operators.filters import filter_time_range, purchase_events
from cartlight.operators.merge import union_batches
from cartlight.workspace import materialize

# The model's features, in the order of its input vector.
FEATURES = (
    "total_events",
    "view_count",
    "cart_count",
    "purchase_count",
    "total_spent",
    "unique_products_interacted",
    "cart_conversion_rate",
    "purchase_conversion_rate",
    "recency",
    "frequency",
    "monetary",
)


def extract_stored_features(documents: DataFrame, *extra_fields: str) -> DataFrame:
    """Select the features and any `extra_fields` from user documents, preserving nulls."""
    nested_columns = (f"{group}.*" for group in METRIC_GROUPS)
    return documents.select("user_id", *nested_columns).select(
        "user_id", *FEATURES, *extra_fields
    )


def features_as_of(
    events: DataFrame, as_of: datetime, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute each user's features using only events between `cutoff` and `as_of`."""
    totals = user_totals(filter_time_range(events, cutoff, as_of))
    return totals.withColumn("recency", recency_days("last_event", as_of)).select(
        "user_id", *FEATURES
    )


def flag_buyers(
    users: DataFrame, events: DataFrame, after: datetime, days: int, output_col: str
) -> DataFrame:
    """Add `output_col`: 1 for users with a purchase in (`after`, `after` + `days`], else 0."""
    window_events = filter_time_range(
        events, after + timedelta.resolution, after + timedelta(days=days)
    )
    buyers = (
        purchase_events(window_events)
        .select("user_id")
        .distinct()
        .withColumn(output_col, F.lit(1))
    )
    return users.join(buyers, "user_id", "left").fillna(0, output_col)


def training_set(
    events: DataFrame,
    as_of: datetime = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build features up to `as_of` and a `label` from the following days, avoiding leakage."""
    return flag_buyers(
        features_as_of(events, as_of, cutoff), events, as_of, horizon_days, "label"
    )


class FeatureSnapshots:
    """Point-in-time features and labels for several `snapshot_times`, from one scan of the events.

    The snapshot times split the events into periods, which are aggregated to one row per user and
    period. Each product and purchase day is counted only in the period where it first occurs for
    the user, which makes distinct counts additive across periods.
    """

    def __init__(
        self,
        events: DataFrame,
        snapshot_times: Iterable[datetime],
        cutoff: datetime = CUTOFF,
    ):
        self._times = sorted(set(snapshot_times))
        period = sum(
            (F.col("event_time") > timestamp_literal(time)).cast("int")
            for time in self._times
        )
        partial_aggs = materialize(
            filter_time_range(events, cutoff, self._times[-1])
            .groupBy(*PAIR_KEYS, period.alias("period"), purchase_day().alias("day"))
            .agg(
                F.count("*").alias("total_events"),
                *event_type_count_aggs(),
                F.sum(purchase_cents()).alias("cents"),
                F.max("event_time").alias("last_event"),
            )
        )

        def flag_first_seen(column: str, output_col: str) -> DataFrame:
            grouped = partial_aggs.filter(F.col(column).isNotNull()).groupBy(
                "user_id", column
            )
            return grouped.agg(
                F.min("period").alias("period"), F.lit(1).alias(output_col)
            )

        first_seen = flag_first_seen(
            "product_id", "unique_products_interacted"
        ), flag_first_seen("day", "frequency")
        combined = union_batches(
            [partial_aggs, *first_seen], allow_missing_columns=True
        )
        self._periods = materialize(
            _merge_partial_aggregates(combined, "user_id", "period")
        )

    def features(self, as_of: datetime) -> DataFrame:
        """Return the same result as `features_as_of` for one of the snapshot times."""
        history = self._periods.filter(F.col("period") <= self._times.index(as_of))
        derived_columns = {
            "total_spent": from_cents("cents"),
            "monetary": from_cents("cents"),
            "recency": recency_days("last_event", as_of),
        }
        users = add_conversion_rates(
            _merge_partial_aggregates(history, "user_id"), *USER_RATE_COLUMNS
        ).withColumns(derived_columns)
        return users.fillna(0, "frequency").select("user_id", *FEATURES)

    def training_set(self, as_of: datetime, until: datetime) -> DataFrame:
        """Return the same result as `training_set` for a label window between two snapshots."""
        in_label_window = F.col("period").between(
            self._times.index(as_of) + 1, self._times.index(until)
        )
        buyers = self._periods.filter(
            in_label_window & (F.col("purchase_count") > 0)
        ).select("user_id")
        labels = buyers.distinct().withColumn("label", F.lit(1))
        return self.features(as_of).join(labels, "user_id", "left").fillna(0, "label")


def _merge_partial_aggregates(df: DataFrame, *keys: str) -> DataFrame:
    sums = sum_columns(
        "total_events",
        *TYPE_COUNT_COLUMNS,
        "cents",
        "unique_products_interacted",
        "frequency",
    )
    return df.groupBy(*keys).agg(*sums, F.max("last_event").alias("last_event"))

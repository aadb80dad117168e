"""Reports on the RFM customer segments. `users` is the output of `add_rfm_segments`."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlight.defaults import CUTOFF
from cartlight.features.summaries import NEW_SEGMENT, user_summary
from cartlight.features.users import add_rfm_scores
from cartlight.functions import rfm
from cartlight.functions.events import (
    PURCHASE,
    event_weight,
    is_event_type,
    purchase_cents,
)
from cartlight.functions.numbers import from_cents, safe_divide, to_cents
from cartlight.functions.times import DAY, to_micros, utc_date, whole_days_between
from cartlight.operators.filters import filter_known_values, filter_since_cutoff
from cartlight.operators.quantiles import exact_quantiles
from cartlight.operators.ranking import top_k_per_group
from cartlight.workspace import materialize

# Segment assigned to a stored user who no longer has any events.
ABSENT_SEGMENT = "Absent"

_STATE_COLUMNS = ("segment", "activity_status", "recency", "frequency", "monetary")


def segment_profile(users: DataFrame) -> DataFrame:
    """Compute user and buyer counts, revenue, median spending and mean recency per segment."""
    spend_histogram = materialize(
        users.groupBy("segment", "monetary").agg(
            F.count("*").alias("users"),
            F.count_if(F.col("frequency") > 0).alias("buyers"),
            F.sum(to_cents(F.col("monetary"))).alias("cents"),
            F.sum("recency").alias("days"),
        )
    )
    profiles = spend_histogram.groupBy("segment").agg(
        F.sum("users").alias("users"),
        F.sum("buyers").alias("buyers"),
        F.sum("cents").alias("cents"),
        (F.sum("days") / F.sum("users")).alias("mean_recency"),
    )
    medians = exact_quantiles(
        spend_histogram, ["segment"], "monetary", {"median_spent": 0.5}, "users"
    )
    return profiles.join(medians, "segment").select(
        "segment",
        "users",
        "buyers",
        from_cents("cents").alias("revenue"),
        safe_divide("cents", spend_histogram.agg(F.sum("cents")).scalar()).alias(
            "revenue_share"
        ),
        "median_spent",
        "mean_recency",
    )


def segment_migration(documents: DataFrame, users: DataFrame) -> DataFrame:
    """Count users per stored-to-current segment transition, with their share of the old segment."""
    stored_segments = user_summary(documents).select("user_id", "rfm_segment")
    transitions = (
        stored_segments.join(users.select("user_id", "segment"), "user_id", "full")
        .groupBy(
            F.coalesce("rfm_segment", F.lit(NEW_SEGMENT)).alias("old_segment"),
            F.coalesce("segment", F.lit(ABSENT_SEGMENT)).alias("new_segment"),
        )
        .agg(F.count("*").alias("users"))
    )
    old_segment_total = F.sum("users").over(Window.partitionBy("old_segment"))
    return transitions.withColumn("share", F.col("users") / old_segment_total)


def segment_top_categories(
    events: DataFrame, users: DataFrame, k: int = 5
) -> DataFrame:
    """Return the `k` known categories with the highest positive interaction score per segment."""
    category_scores = (
        filter_known_values(events, "category_code")
        .groupBy("user_id", "category_code")
        .agg(F.sum(event_weight()).alias("score"))
        .join(users.select("user_id", "segment"), "user_id")
        .groupBy("segment", "category_code")
        .agg(F.sum("score").alias("score"), F.count("*").alias("users"))
        .filter(F.col("score") > 0)
    )
    return top_k_per_group(
        category_scores, ["segment"], k, by="score", key="category_code"
    )


def segment_history(events: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Build a daily-grain SCD Type 2 history of each user's segment and activity status.

    A day's state includes events up to the end of that day and measures recency from its start.
    `valid_to` is exclusive, and null for the period that covers the event log's last day. Only
    recency changes between events, so only active days and days on which it crosses a threshold are
    evaluated. The windows therefore process a few rows per day, however many events a user has.
    """
    daily_activity = materialize(
        filter_since_cutoff(events, cutoff)
        .groupBy("user_id", utc_date("event_time").alias("day"))
        .agg(
            F.max("event_time").alias("last_event"),
            F.max(is_event_type(PURCHASE).cast("int")).alias("bought"),
            F.sum(purchase_cents()).alias("cents"),
        )
    )
    day_window, period_window = (
        Window.partitionBy("user_id").orderBy(c) for c in ("day", "valid_from")
    )
    end_date_exclusive = F.date_add(daily_activity.agg(F.max("day")).scalar(), 1)
    day_start = F.timestamp_micros(F.unix_date("day").cast("long") * to_micros(DAY))
    recency_breakpoints = sorted(
        {threshold + 1 for threshold in (*rfm.RECENCY_THRESHOLDS, rfm.ACTIVE_DAYS)}
    )
    candidate_change_days = (
        daily_activity.withColumns(
            {
                "frequency": F.sum("bought").over(day_window),
                "monetary": from_cents(F.sum("cents").over(day_window)),
                "next_day": F.lead("day").over(day_window),
                "freshest": whole_days_between("last_event", day_start),
            }
        )
        .withColumn(
            "recency", F.explode(F.array("freshest", *map(F.lit, recency_breakpoints)))
        )
        .withColumn(
            "valid_from", F.date_add("day", F.col("recency") - F.col("freshest"))
        )
        .filter(F.col("valid_from") < F.coalesce("next_day", end_date_exclusive))
        .withColumn(
            "activity_status",
            rfm.activity_status(F.col("last_event"), F.col("recency")),
        )
    )
    state = F.struct("segment", "activity_status")
    return (
        add_rfm_scores(candidate_change_days)
        .withColumn("is_same", state.eqNullSafe(F.lag(state).over(period_window)))
        .filter(~F.col("is_same"))
        .withColumn("valid_to", F.lead("valid_from").over(period_window))
        .select("user_id", "valid_from", "valid_to", *_STATE_COLUMNS)
    )

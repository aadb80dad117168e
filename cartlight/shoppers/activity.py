"""Exact weekly retention and daily active-user metrics.

Events are pre-aggregated to one row per user and week or day, so window partition sizes are bounded
by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlight.functions.events import PURCHASE, is_event_type, purchase_cents
from cartlight.functions.numbers import from_cents, total
from cartlight.functions.times import utc_date


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for cohorts defined by first-seen week."""
    # Every user is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        events.groupBy("user_id", F.trunc(utc_date("event_time"), "week").alias("week"))
        .agg(F.bool_or(is_event_type(PURCHASE)).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"), F.count_if("bought").alias("buyers"))
        .withColumn("cohort_users", cohort_size)
        .select("cohort_week", "week_offset", "cohort_users", "active_users", "buyers")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def daily_shop_metrics(
    events: DataFrame, rolling_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute daily users, buyers, first-time buyers, revenue and rolling distinct users.

    Each active day is carried forward until the user's next active day. A user is therefore counted
    only once on any day, and rolling distinct counts reduce to sums over a small table keyed by day
    and gap length.
    """
    day = utc_date("event_time")
    max_days = max(rolling_days)
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap = F.least(F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_days))
    is_first_purchase = F.col("bought") & (F.count_if("bought").over(user_window) == 1)
    active_days = (
        events.groupBy("user_id", day.alias("day"))
        .agg(
            F.bool_or(is_event_type(PURCHASE)).alias("bought"),
            F.sum(purchase_cents()).alias("cents"),
        )
        .withColumns({"gap": gap, "first_purchase": is_first_purchase})
        .groupBy("day", "gap")
        .agg(
            F.count("*").alias("users"),
            F.count_if("bought").alias("buyers"),
            F.count_if("first_purchase").alias("new_buyers"),
            F.sum("cents").alias("cents"),
        )
    )

    def sum_within(days: int, column: str) -> Column:
        return total(F.when(F.col("age") < days, F.col(column)))

    metrics = (
        active_days.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy(F.date_add("day", F.col("age")).alias("day"))
        .agg(
            *(
                sum_within(1, name).alias(name)
                for name in ("users", "buyers", "new_buyers")
            ),
            from_cents(sum_within(1, "cents")).alias("revenue"),
            *(
                sum_within(days, "users").alias(f"users_{days}d")
                for days in rolling_days
            ),
        )
    )
    date_spine = events.agg(F.explode(F.sequence(F.min(day), F.max(day))).alias("day"))
    return date_spine.join(metrics, "day", "left").fillna(0)

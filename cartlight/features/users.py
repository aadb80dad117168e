"""User features: activity metrics, RFM segments, preferences and the nested feature document."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartlight.defaults import CUTOFF, REFERENCE_DATE
from cartlight.features.interactions import (
    add_conversion_rates,
    aggregate_user_product_pairs,
    sum_columns,
)
from cartlight.functions import rfm
from cartlight.functions.events import (
    DAYPARTS,
    PURCHASE,
    TYPE_COUNT_COLUMNS,
    format_category_id,
    daypart,
    event_weight,
    interaction_score,
    is_event_type,
    purchase_cents,
    purchase_day,
    event_type_count_aggs,
)
from cartlight.functions.numbers import from_cents, percent
from cartlight.functions.times import utc_hour
from cartlight.operators.filters import filter_since_cutoff
from cartlight.sources.schemas import USER_FEATURES

RecencyBasis = Literal["any", "purchase"]

USER_RATE_COLUMNS = ("cart_conversion_rate", "purchase_conversion_rate")
METRIC_GROUPS = ("basic_metrics", "conversion_metrics", "rfm_metrics")


def user_event_stats(pairs: DataFrame) -> DataFrame:
    """Roll up user-product pairs to per-user event counts, spend, product counts and `last_event`.

    `pairs` is the output of `aggregate_user_product_pairs`.
    """
    return pairs.groupBy("user_id").agg(
        *sum_columns("total_events", *TYPE_COUNT_COLUMNS),
        from_cents(F.sum("cents")).alias("total_spent"),
        F.count("*").alias("unique_products_interacted"),
        F.count_if(F.col("purchase_count") > 0).alias("unique_products_purchased"),
        F.max("last_interaction").alias("last_event"),
    )


def user_metrics(events: DataFrame) -> DataFrame:
    """Compute per-user event counts, spend, distinct product counts and conversion rates."""
    return add_conversion_rates(
        user_event_stats(aggregate_user_product_pairs(events)), *USER_RATE_COLUMNS
    ).drop("last_event")


def user_totals(events: DataFrame) -> DataFrame:
    """Return the `user_metrics` columns plus `last_event`, `frequency` and `monetary`."""
    purchase_frequency = (
        events.filter(is_event_type(PURCHASE))
        .groupBy("user_id")
        .agg(_count_purchase_days())
    )
    return (
        _user_metrics_from_pairs(aggregate_user_product_pairs(events))
        .join(purchase_frequency, "user_id", "left")
        .fillna(0, "frequency")
    )


def user_rfm_base(events: DataFrame, recency_basis: RecencyBasis = "any") -> DataFrame:
    """Compute per-user `last_event`, `frequency` (distinct purchase days) and `monetary` (spend).

    By default `last_event` considers all event types, so browsing counts toward recency. With
    `recency_basis="purchase"` it considers only purchases and is null for users with none.
    """
    recency_filter = {"any": F.lit(True), "purchase": is_event_type(PURCHASE)}[
        recency_basis
    ]
    return events.groupBy("user_id").agg(
        F.max(F.when(recency_filter, F.col("event_time"))).alias("last_event"),
        _count_purchase_days(),
        from_cents(F.sum(purchase_cents())).alias("monetary"),
    )


def add_rfm_scores(users: DataFrame) -> DataFrame:
    """Add the RFM scores, `combined` and `segment` from `recency`, `frequency` and `monetary`."""
    scored = users.withColumns(
        {
            "r_score": rfm.recency_score(F.col("recency")),
            "f_score": rfm.frequency_score(F.col("frequency")),
            "m_score": rfm.monetary_score(F.col("monetary")),
        }
    )
    scores = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.withColumns(
        {"combined": rfm.combined_score(*scores), "segment": rfm.segment(*scores)}
    )


def add_rfm_segments(
    rfm_base: DataFrame, reference_date: datetime = REFERENCE_DATE
) -> DataFrame:
    """Add `recency`, the RFM scores, `segment` and `activity_status` to `user_rfm_base` output."""
    users = add_rfm_scores(
        rfm_base.withColumn("recency", rfm.recency_days("last_event", reference_date))
    )
    status = rfm.activity_status(F.col("last_event"), F.col("recency"))
    return users.withColumn("activity_status", status)


def user_category_counts(events: DataFrame) -> DataFrame:
    """Count events of each type per user and category ID."""
    return events.groupBy("user_id", "category_id").agg(*event_type_count_aggs())


def category_preferences(events: DataFrame) -> DataFrame:
    """Compute each user's interaction `score` per `category` and its `percent` of their total.

    Each window partition has one row per category, so its size is bounded by the category count.
    """
    category = format_category_id(F.col("category_id"))
    scores = user_category_counts(events).select(
        "user_id", category.alias("category"), interaction_score().alias("score")
    )
    user_total = F.sum("score").over(Window.partitionBy("user_id"))
    return scores.withColumn("percent", percent("score", user_total))


def user_hour_counts(events: DataFrame) -> DataFrame:
    """Compute `event_count` per user and UTC `hour_of_day`."""
    hour = utc_hour("event_time").alias("hour_of_day")
    return events.groupBy("user_id", hour).agg(F.count("*").alias("event_count"))


def time_patterns(events: DataFrame) -> DataFrame:
    """Compute the percentage of each user's events in the morning, afternoon, evening and night."""
    counts = _with_daypart(events).groupBy("user_id").agg(*_daypart_counts())
    return counts.select("user_id", *_daypart_percents())


def user_features(
    events: DataFrame,
    cutoff: datetime = CUTOFF,
    reference_date: datetime = REFERENCE_DATE,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Build the nested feature document for every user with an event since the cutoff.

    To avoid recomputing it, pass the `aggregate_user_product_pairs` output for those events as
    `pairs`.
    """
    events = filter_since_cutoff(events, cutoff)
    metrics = _user_metrics_from_pairs(
        aggregate_user_product_pairs(events) if pairs is None else pairs
    )
    features = add_rfm_segments(
        metrics.join(_aggregate_user_behaviour(events), "user_id"), reference_date
    )
    metric_structs = (_build_struct(USER_FEATURES[group]) for group in METRIC_GROUPS)
    return features.select(
        "user_id", *metric_structs, "category_preferences", "time_patterns"
    )


def fill_missing_rfm_scores(documents: DataFrame) -> DataFrame:
    """Backfill null `rfm_score` values and return only the updated documents.

    Documents with a null `recency`, `frequency` or `monetary` are skipped.
    """
    rfm_inputs = {
        name: F.col(f"rfm_metrics.{name}")
        for name in ("recency", "frequency", "monetary")
    }
    unscored = documents.filter(F.col("rfm_metrics.rfm_score").isNull()).withColumns(
        rfm_inputs
    )
    updated_metrics = F.col("rfm_metrics").withField(
        "rfm_score", F.struct(*rfm.SCORE_FIELDS)
    )
    return (
        add_rfm_scores(unscored.dropna(subset=list(rfm_inputs)))
        .withColumn("rfm_metrics", updated_metrics)
        .select(*documents.columns)
    )


def _user_metrics_from_pairs(pairs: DataFrame) -> DataFrame:
    users = add_conversion_rates(user_event_stats(pairs), *USER_RATE_COLUMNS)
    return users.withColumn("monetary", F.col("total_spent"))


def _aggregate_user_behaviour(events: DataFrame) -> DataFrame:
    """Compute `category_preferences`, `time_patterns` and `frequency` in one pass over the events.

    Each purchase is exploded into two rows: one grouped by category, the other by purchase day.
    """
    null_date = F.lit(None).cast("date")
    day_keys = F.when(
        is_event_type(PURCHASE), F.array(null_date, purchase_day())
    ).otherwise(F.array(null_date))
    is_category_row = F.col("day").isNull()
    map_entry = F.struct(format_category_id(F.col("category_id")), "score")
    category_scores = F.map_from_entries(
        F.sort_array(F.collect_list(F.when(is_category_row, map_entry)))
    )
    return (
        _with_daypart(events)
        .withColumn("day", F.explode(day_keys))
        .groupBy(
            "user_id",
            "day",
            F.when(is_category_row, F.col("category_id")).alias("category_id"),
        )
        .agg(F.sum(event_weight()).alias("score"), *_daypart_counts())
        .groupBy("user_id")
        .agg(
            category_scores.alias("scores"),
            F.count("day").alias("frequency"),
            F.sum(F.when(is_category_row, F.col("score"))).alias("total_score"),
            *(
                F.sum(F.when(is_category_row, F.col(name))).alias(name)
                for name in DAYPARTS
            ),
        )
        .select(
            "user_id",
            "frequency",
            F.transform_values(
                "scores", lambda _, score: percent(score, "total_score")
            ).alias("category_preferences"),
            F.map_from_arrays(
                F.lit(list(DAYPARTS)), F.array(*_daypart_percents())
            ).alias("time_patterns"),
        )
    )


def _build_struct(field: StructField) -> Column:
    """Recursively nest flat columns into a struct matching the schema of `field`."""
    if isinstance(field.dataType, StructType):
        return F.struct(*map(_build_struct, field.dataType)).alias(field.name)
    return F.col(field.name)


def _count_purchase_days() -> Column:
    return F.count_distinct(purchase_day()).alias("frequency")


def _with_daypart(events: DataFrame) -> DataFrame:
    return events.withColumn("daypart", daypart("event_time"))


def _daypart_counts() -> list[Column]:
    return [F.count_if(F.col("daypart") == name).alias(name) for name in DAYPARTS]


def _daypart_percents() -> list[Column]:
    total_events = sum(map(F.col, DAYPARTS))
    return [percent(name, total_events).alias(name) for name in DAYPARTS]

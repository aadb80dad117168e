"""Rule-based baselines that a trained model should outperform."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import AS_OF, CUTOFF, HORIZON_DAYS
from cartlight.functions.events import PURCHASE, event_weight, is_event_type
from cartlight.functions.times import timestamp_literal
from cartlight.operators.filters import filter_time_range
from cartlight.prediction.model import PROBABILITY_COLUMN

# The interaction score at which `engagement_probability` equals 0.5.
EVEN_ODDS_SCORE = 1000


def baseline_outcomes(
    events: DataFrame,
    as_of: datetime = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return the users and labels of `training_set` with two baselines, computed in a single pass.

    `prediction` is 1 for users who purchased in the last `horizon_days`. `score` is the weighted
    sum of each user's interactions up to `as_of`, used for ranking.
    """
    horizon = timedelta(days=horizon_days)
    event_time = F.col("event_time")
    in_feature_window = event_time <= timestamp_literal(as_of)
    is_purchase = is_event_type(PURCHASE)
    is_recent_purchase = (
        is_purchase
        & in_feature_window
        & (event_time > timestamp_literal(as_of - horizon))
    )
    return (
        filter_time_range(events, cutoff, as_of + horizon)
        .groupBy("user_id")
        .agg(
            F.bool_or(is_purchase & ~in_feature_window).cast("int").alias("label"),
            F.bool_or(is_recent_purchase).cast("int").alias("prediction"),
            F.sum(F.when(in_feature_window, event_weight())).alias("score"),
        )
        .filter(F.col("score").isNotNull())
    )


def engagement_probability(events: DataFrame) -> DataFrame:
    """Normalise each user's interaction score to [0, 1), for ranking users without a model."""
    score = F.sum(event_weight())
    return events.groupBy("user_id").agg(
        (score / (score + EVEN_ODDS_SCORE)).alias(PROBABILITY_COLUMN)
    )

"""Walk-forward backtesting of the purchase model with weekly retraining."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import AS_OF, CUTOFF, HORIZON_DAYS
from cartlight.functions.times import as_utc
from cartlight.operators.merge import union_batches
from cartlight.prediction.evaluation import ranking_metrics
from cartlight.prediction.model import (
    DEFAULT_FOREST_SETTINGS,
    PROBABILITY_COLUMN,
    ForestSettings,
    train_purchase_model,
)
from cartlight.prediction.snapshots import FeatureSnapshots
from cartlight.session import run_concurrently
from cartlight.sources.tables import publish
from cartlight.workspace import materialize

DEFAULT_AS_OF_DATES = tuple(
    AS_OF - timedelta(weeks=weeks_ago) for weeks_ago in (3, 2, 1, 0)
)

# Concurrent training jobs share the executor cache, so cap the total users per batch of jobs.
USERS_AT_ONCE = 6_000_000


def backtest(
    events: DataFrame,
    output: str,
    as_of_dates: Sequence[datetime] = DEFAULT_AS_OF_DATES,
    horizon_days: int = HORIZON_DAYS,
    cutoff: datetime = CUTOFF,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Score users at each as-of date with a model trained only on labels known by that date.

    Writes and returns `backtest_scores`, and writes each date's ROC AUC, precision and recall to
    `backtest_metrics`. The event log is scanned once for all snapshots.
    """
    spark = events.sparkSession
    horizon = timedelta(days=horizon_days)
    snapshot_times = (
        as_of + offset * horizon for as_of in as_of_dates for offset in (-1, 0, 1)
    )
    feature_snapshots = FeatureSnapshots(events, snapshot_times, cutoff)

    def build_snapshot(as_of: datetime) -> DataFrame:
        return materialize(feature_snapshots.training_set(as_of, as_of + horizon))

    required_dates = sorted({*as_of_dates, *(as_of - horizon for as_of in as_of_dates)})
    snapshots = dict(
        zip(required_dates, run_concurrently(spark, build_snapshot, required_dates))
    )

    def train_and_score(as_of: datetime) -> list[DataFrame]:
        model = train_purchase_model(snapshots[as_of - horizon], settings)
        scores = materialize(
            model.score(snapshots[as_of]).select("user_id", "label", PROBABILITY_COLUMN)
        )
        as_of_col = F.lit(as_utc(as_of).date()).alias("as_of")
        return [
            df.select(as_of_col, "*")
            for df in (scores, ranking_metrics(scores, PROBABILITY_COLUMN))
        ]

    max_user_count = snapshots[max(as_of_dates) - horizon].count()
    batches = batched(as_of_dates, max(USERS_AT_ONCE // (max_user_count or 1), 1))
    scores, metrics = zip(
        *chain(*(run_concurrently(spark, train_and_score, batch) for batch in batches))
    )
    publish(union_batches(metrics), f"{output}/backtest_metrics")
    return publish(union_batches(scores), f"{output}/backtest_scores")

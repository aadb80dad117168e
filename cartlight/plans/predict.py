"""Prediction jobs: train and evaluate the purchase model, and use it to rank users."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlight.defaults import AS_OF, CUTOFF, HORIZON_DAYS
from cartlight.prediction import evaluation, labels, ranking, snapshots
from cartlight.prediction.model import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    PurchaseModel,
    split_and_train,
)
from cartlight.prediction.sampling import TEST, in_split
from cartlight.prediction.snapshots import FEATURES
from cartlight.sources.event_table import scan_events
from cartlight.sources.exports import write_ranking_csv
from cartlight.sources.tables import publish, read_table
from cartlight.workspace import materialize

log = logging.getLogger(__name__)

TOP_USERS_CSV = "top_predicted_users"


def predict_purchases(
    spark: SparkSession,
    users: str,
    events: str,
    output: str,
    horizon_days: int = HORIZON_DAYS,
    synthetic_labels: bool = False,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Label the user records at `users` by recency, train and evaluate a model, and rank the users.

    Writes `label_diagnostics`, `predictions`, `confusion_matrix`, `classification_report` and the
    top ten users as CSV. If the labels contain a single class, this is logged and all users score
    0, unless `synthetic_labels` enables a trial run with synthetic positive labels.
    """
    events_df = scan_events(spark, events)
    features_df = snapshots.extract_stored_features(read_table(spark, users))
    time_range = labels.get_purchase_time_range(events_df)
    labelled_df = materialize(
        labels.with_purchase_labels(features_df, events_df, horizon_days, time_range)
    )

    diagnostics = labels.label_diagnostics(labelled_df, time_range)
    log.info(
        "Labels: %s",
        publish(diagnostics, f"{output}/label_diagnostics").first().asDict(),
    )

    labelled_df = labelled_df.select("user_id", *FEATURES, "label")
    if synthetic_labels:
        labelled_df = labels.synthesize_labels_if_single_class(
            labelled_df, seed=settings.seed
        )
    _, predictions = _train_and_evaluate(labelled_df, output, settings)
    write_ranking_csv(
        ranking.top_predicted_users(predictions), f"{output}/{TOP_USERS_CSV}"
    )
    return ranking.with_top_rank(predictions)


def train_as_of(
    events: DataFrame,
    output: str,
    as_of: datetime = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    cutoff: datetime = CUTOFF,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> tuple[PurchaseModel, DataFrame]:
    """Train on point-in-time features and return the model and its predictions.

    The feature window ends where the label window begins. Writes `predictions`, and the test set's
    `confusion_matrix` and `classification_report`.
    """
    labelled_df = snapshots.training_set(events, as_of, horizon_days, cutoff)
    return _train_and_evaluate(labelled_df, output, settings)


def score_users(features_df: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score and rank all users with a saved model, without retraining.

    Writes the top ten users as CSV, and all users with their `rank` and `decile` to `scores`.
    """
    model = PurchaseModel.load(features_df.sparkSession, model_path)
    ranked_df = ranking.with_rank_and_decile(materialize(model.score(features_df)))
    scores = publish(ranked_df, f"{output}/scores")
    write_ranking_csv(ranking.top_predicted_users(scores), f"{output}/{TOP_USERS_CSV}")
    return scores


def _train_and_evaluate(
    labelled_df: DataFrame, output: str, settings: ForestSettings
) -> tuple[PurchaseModel, DataFrame]:
    model, users = split_and_train(labelled_df, settings)
    predictions = publish(model.predict(users).drop(*FEATURES), f"{output}/predictions")
    confusion_df = evaluation.confusion_matrix(predictions.filter(in_split(TEST)))
    confusion_df = publish(confusion_df, f"{output}/confusion_matrix")
    publish(
        evaluation.classification_report(confusion_df),
        f"{output}/classification_report",
    )
    return model, predictions
